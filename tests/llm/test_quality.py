import numpy as np
import pytest
from pyspark.sql import functions as F

from voxtally.llm.byte_cnn import CHUNK, OVERLAP, chunks_of
from voxtally.llm.quality import fit_quality, keep_good, score_documents


@pytest.mark.parametrize("size", [0, 1, 64, 511, 512, 513, 960, 961, 5000])
def test_chunks_cover_every_byte(size):
    data = np.random.default_rng(size).integers(97, 122, size, dtype=np.uint8).tobytes()
    chunks = chunks_of(data.decode())
    whole = chunks[0].tobytes() + b"".join(c[OVERLAP:].tobytes() for c in chunks[1:])
    assert chunks.shape[1] == CHUNK and whole.rstrip(b"\0") == data


def test_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    scored = score_documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = scored.where("held_out").join(labels, "doc_id").select("predicted", "quality").collect()
    assert len(rows) > 500
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.97


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(i, "good words here " * 9 if i % 2 else "## $$ %% ## " * 9, i) for i in range(60)]
        + [(None, None, 1), (99, "", 2), (99, "", 2), (98, "x" * 300_000, 3)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(3, None), (None, 1)], "doc_id long, quality int")
    network = fit_quality(docs, labels)
    assert network.score(None) == network.score("")
    kept = keep_good(docs.where("doc_id < 60"), network)
    assert kept.columns == docs.columns
    assert kept.where(F.col("doc_id") % 2 == 0).count() == 0 and kept.count() == 30
    assert keep_good(docs.limit(0), network).count() == 0
    with pytest.raises(ValueError):
        fit_quality(docs, labels.limit(0))
