import re

from pyspark.sql import functions as F

from voxtally.llm.licenses import NOTICES, PHRASES, license_report, notice_table, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = []
    for label, phrase in PHRASES:
        need = phrase.split()
        found += [(i, label) for i in range(len(words)) if words[i:i + len(need)] == need]
    starts = [i for i, _ in found]
    return (len(words), len(found), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in found})))


# Invented texts around the phrases.
TEXTS = [None, "", " .,", "mit", "MIT License", "mit license mit license, MIT-license", "the GNU General\nPublic License.",
         "gnu general general public license", "CC BY-NC 4.0 and cc by", "über MİT license É mit license",
         "apache license " * 400, "nothing here at all", "x " * 30000 + "mit license"]


def test_copies_equal_a_plain_search(spark, scratch):
    rows = list(enumerate(TEXTS)) + [(None, "mit license"), (4, "MIT License")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(scratch + "/documents.parquet")
    got = [(r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in license_report(spark, scratch).collect()]
    assert sorted(map(repr, got)) == sorted(repr((i, *plain(t))) for i, t in rows)


def test_given_documents(spark, data_dir):
    for size in ("odd", "sf0.01"):
        docs = spark.read.parquet(f"{data_dir}/{size}/documents.parquet").collect()
        got = [(r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels)
               for r in license_report(spark, f"{data_dir}/{size}").collect()]
        assert sorted(map(repr, got)) == sorted(repr((d.doc_id, *plain(d.text))) for d in docs)


def test_changed_notices(spark):
    notice = dict(NOTICES)["bsd"].split()
    changed = notice[:6] + ["really"] + notice[6:]
    rows = [(1, "a b " + " ".join(notice)), (2, " ".join(changed)), (3, " ".join(notice[:7])), (4, " ".join(reversed(notice)))]
    df = spark.createDataFrame(rows, "notice long, text string")
    got = {r.row.notice: [s.label for s in r.spans] for r in scan_licenses(df).collect()}
    assert got == {1: ["bsd"], 2: ["bsd"], 3: [], 4: []}


def test_long_notices(spark):
    """An invented notice of 400 words: whole, with two words put in, and half of it."""
    notice = [f"term{i % 150} of{i}" for i in range(200)]
    changed = notice[:50] + ["indeed"] + notice[50:120] + ["really"] + notice[120:]
    rows = [(1, "so " + " ".join(notice)), (2, " ".join(changed)), (3, " ".join(notice[:100])), (4, None)]
    df = spark.createDataFrame(rows, "id long, text string")
    found = scan_licenses(df, notice_table(spark, notices=[("long", " ".join(notice))])).collect()
    got = {r.row.id: [(s.label, s.start, round(s.covered, 2)) for s in r.spans] for r in found}
    assert got == {1: [("long", 1, 1.0)], 2: [("long", 0, 0.99)], 3: [], 4: []}


def test_lists_of_notices(spark):
    bsd = dict((label, text) for label, text in NOTICES)["bsd"].replace("source", "code")
    rows = [(1, "CC BY, CC BY-SA, CC BY-NC"), (2, "CC BY-NC, CC BY-NC"), (3, "cc by, cc by"), (4, f"{bsd} redistribution and use in")]
    df = spark.createDataFrame(rows, "id long, text string")
    got = {r.row.id: sorted((s.label, s.start) for s in r.spans) for r in scan_licenses(df).collect()}
    assert got == {1: [("cc-by-nc", 5), ("cc-by-sa", 2)], 2: [("cc-by-nc", 0), ("cc-by-nc", 3)], 3: [], 4: [("bsd", 0)]}


def test_plan_has_no_python(spark, data_dir):
    plan = license_report(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().toString()
    assert not re.search("Python|Pandas|Arrow", plan)


def test_empty_table(spark):
    df = spark.createDataFrame([(1, "a")], "doc_id long, text string").where(F.lit(False))
    assert scan_licenses(df).count() == 0
