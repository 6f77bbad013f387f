import datetime as dt

import pytest

from pyspark.sql import functions as F

from voxtally.operators.codes import CodeBook
from voxtally.operators.prepare import (
    deduplicate_raw_posts,
    drop_null_text,
    prepare_posts,
    profile_prepared,
)
from voxtally.schemas import RAW_POSTS
from voxtally.sources.files import read_prepared_csv, read_raw_csv, write_prepared_csv, write_raw_csv


def codes(spark):
    return CodeBook.from_table(spark.createDataFrame(
        [(1, "hartwig"), (2, "velde"), (3, "quist"), (4, "wendler")],
        "candidate_id int, politician string"))


def raw(spark, rows):
    return spark.createDataFrame(rows, RAW_POSTS)


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    texts = ['  "quoted", and\nsplit \r\n lines  ', "tab\there", "ünïcödé 😀", "NA", "null"]
    rows = [(i, f"2016-08-30 14:41:2{i}", "u", 2, t, 0, "en") for i, t in enumerate(texts)]
    write_raw_csv(raw(spark, rows), f"{scratch}/raw")
    back = read_raw_csv(spark, f"{scratch}/raw").orderBy("tweet_id").collect()
    assert [r["tweet_text"] for r in back] == texts
    prepared = prepare_posts(read_raw_csv(spark, f"{scratch}/raw"), codes(spark))
    write_prepared_csv(prepared, f"{scratch}/prepared")
    again = read_prepared_csv(spark, f"{scratch}/prepared").orderBy("date").collect()
    assert [r["text"] for r in again] == [t.replace(",", "") for t in texts]
    assert again[0]["date"] == dt.datetime(2016, 8, 30, 14, 41, 20)


def test_missing_text_and_codes(spark):
    rows = [(1, "2016-08-30 14:41:22", "u", 2, "", 0, None),
            (2, "2016-08-30 14:41:22", "u", 5, "NA", 0, None),
            (3, None, "u", None, ",", None, None),
            (4, "bad", "u", 3, None, 1, None)]
    df = raw(spark, rows)
    assert sorted(r["tweet_id"] for r in drop_null_text(df).collect()) == [2, 3]
    prepared = prepare_posts(df, codes(spark)).collect()
    assert [(r["text"], r["politician"], r["date"]) for r in prepared] == [
        ("NA", None, dt.datetime(2016, 8, 30, 14, 41, 22)), ("", None, None)]
    (profile,) = profile_prepared(prepare_posts(df, codes(spark), ordered=False)).collect()
    assert profile["n_rows"] == 2 and profile["first_date"] == profile["last_date"]


def test_deduplicate_prefers_most_reshared_copy(spark):
    rows = [(7, "b", "u", 1, "x", None, "en"), (7, "a", "u", 1, "x", 3, "en"),
            (7, "c", "u", 1, "x", 3, "en"), (8, None, "v", None, "y", None, None),
            (8, "z", "v", None, "y", None, None), (8, "z", "v", None, "y", None, None)]
    got = {r["tweet_id"]: r["created_at"] for r in deduplicate_raw_posts(raw(spark, rows)).collect()}
    assert got == {7: "a", 8: "z"}


def test_code_lookup_keeps_rows(spark):
    df = spark.createDataFrame([(2,), (5,), (None,)], "candidate_id int")
    got = [r[0] for r in df.select(codes(spark).name_of(F.col("candidate_id"))).collect()]
    assert got == ["velde", None, None]


def test_prepared_csv_keeps_empty_texts_and_carriage_returns(spark, scratch):
    texts = ["first\rsecond", ",,,", "third\r\nfourth\rfifth", "plain\nline"]
    rows = [(i, f"2016-08-30 14:41:2{i}", "u", 2, t, 0, "en") for i, t in enumerate(texts)]
    prepared = prepare_posts(raw(spark, rows), codes(spark)).coalesce(1)
    write_prepared_csv(prepared, f"{scratch}/prepared")
    again = read_prepared_csv(spark, f"{scratch}/prepared").orderBy("date").collect()
    assert [r["text"] for r in again] == [t.replace(",", "") for t in texts]


def test_csv_exports_prepare_like_the_table(spark, data_dir, scratch):
    from voxtally.plans.inputs import Inputs
    from voxtally.plans.preparation import prepare_raw_posts
    folder = f"{data_dir}/sf0.001"
    write_raw_csv(Inputs(spark, folder).raw_posts.repartition(3), f"{scratch}/export")
    table = prepare_raw_posts(spark, folder, f"{scratch}/a")
    files = prepare_raw_posts(spark, folder, f"{scratch}/b", export=f"{scratch}/export")
    assert table.count() > 0
    assert table.exceptAll(files).count() == files.exceptAll(table).count() == 0


# A made-up export: each file has its own column order and line ends.
HEADER = ["tweet_id", "created_at", "user_handle", "candidate_id", "tweet_text", "retweet_count", "lang"]
POSTS = [(1, "2016-08-30 14:41:22", "u", 2, 'says "no", then\nleaves', 0, "en"), (2, "NA", "é", None, "a\\b\r\nc\rd", None, None),
         (3, None, "u", 4, "  edge\t", 5, "null"), (3, None, "u", 4, "  edge\t", 5, "null"), (4, "x", "v", 1, None, 1, "de")]


def export_file(path, order, end, extra=False):
    def field(v):
        v = "" if v is None else str(v)
        return '"' + v.replace('"', '""') + '"' if any(c in v for c in ',"\r\n') else v
    rows = [HEADER, *POSTS]
    lines = [",".join([field(r[HEADER.index(c)]) for c in order] + (["note,x" if i == 0 else "1,"] if extra else []))
             for i, r in enumerate(rows)]
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("".join(line + end for line in lines))


@pytest.mark.parametrize("end", ["\n", "\r\n"], ids=["LF", "CRLF"])
@pytest.mark.parametrize("order", [HEADER, HEADER[::-1], sorted(HEADER)], ids=["declared", "reversed", "sorted"])
def test_columns_are_found_by_header(spark, scratch, end, order):
    export_file(f"{scratch}/a.csv", order, end)
    export_file(f"{scratch}/b c%20.csv", HEADER[3:] + HEADER[:3], end, extra=True)
    open(f"{scratch}/empty.csv", "w").close()
    back = read_raw_csv(spark, scratch)
    assert back.schema == RAW_POSTS
    assert sorted(map(repr, map(tuple, back.collect()))) == sorted(map(repr, 2 * POSTS))
    assert back.count() == 10 and read_raw_csv(spark, [f"{scratch}/a.csv"], ["lang"]).columns == ["lang"]


def test_missing_column_is_refused(spark, scratch):
    export_file(f"{scratch}/a.csv", HEADER[1:], "\n")
    with pytest.raises(ValueError, match="tweet_id"):
        read_raw_csv(spark, scratch)
