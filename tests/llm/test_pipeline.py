import os
import random

import pytest

import corpus_pipeline

SCHEMAS = {"documents": "doc_id long, text string, lang string, source string, n_chars long",
           "labels": "doc_id long, quality int, toxic int", "benchmark": "item_id long, text string"}


def write_tables(spark, folder, **rows):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(autouse=True)
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")


def test_only_good_and_new_documents_are_packed(spark, scratch):
    # Invented texts: plain words are good, signs are bad.
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(800)]
    good = [" ".join(rng.choices(vocabulary, k=80)) for _ in range(90)]
    bad = [" ".join("".join(rng.choices("#$%&*<>", k=5)) for _ in range(80)) for _ in range(40)]
    item = " ".join(rng.choices(vocabulary, k=20))
    texts = [*good, *bad, good[0], good[0] + " more", " ".join([good[1][:200], item, good[2][:200]])]
    write_tables(spark, scratch, documents=[(i, t, "en", "made up", len(t)) for i, t in enumerate(texts)],
                 labels=[(i, int(i < 90), 0) for i in range(130)], benchmark=[(1, item)])
    packed = corpus_pipeline.run(spark, scratch).collect()
    kept = {r.doc_id for r in packed}
    assert kept - {0, 130, 131} == set(range(1, 90))
    assert len(kept & {0, 130, 131}) == 1 and 132 not in kept
    places = sorted((r.sequence_id, r.offset, r.length) for r in packed)
    for (s, at, n), (t, after, _) in zip(places, places[1:]):
        assert after == (at + n if s == t else 0) and at + n <= 2048


def test_empty_tables(spark, scratch):
    write_tables(spark, scratch)
    assert corpus_pipeline.run(spark, scratch).count() == 0
