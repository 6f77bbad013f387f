import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from voxtally.llm.packing import CAPACITY, packed_documents
from voxtally.llm.packing_genes import best_fit, crossover, evolve, fitness, from_genome, to_genome
from voxtally.llm.token_ids import TokenEncoder, read_definition


def loads(bins, lengths):
    return [sum(lengths[i] for i in b) for b in bins]


@pytest.mark.parametrize("seed", range(4))
def test_every_solution_holds_each_document_once(seed):
    rng = np.random.default_rng(seed)
    lengths = rng.integers(1, 900, 400).tolist()
    a = best_fit(list(range(400)), lengths, 1000, [])
    b = best_fit(sorted(range(400), key=lambda i: -lengths[i]), lengths, 1000, [])
    for bins in (a, b, crossover(a, b, lengths, 1000, rng), crossover(b, a, lengths, 1000, rng),
                 evolve(lengths, 1000, [a], seed)):
        assert sorted(i for held in bins for i in held) == list(range(400))
        assert max(loads(bins, lengths)) <= 1000
    assert from_genome(to_genome(a, 400)) == [sorted(held) for held in a]


def test_evolution_saves_bins_that_best_fit_needs():
    rng = np.random.default_rng(2)
    lengths = []
    for _ in range(60):  # sixty bins that can be filled to the last place
        cuts = np.sort(rng.choice(np.arange(150, 850), 2, replace=False))
        lengths += [int(cuts[0]), int(cuts[1] - cuts[0]), int(1000 - cuts[1])]
    start = best_fit(sorted(range(180), key=lambda i: -lengths[i]), lengths, 1000, [])
    better = evolve(lengths, 1000, [start], 1, generations=300)
    assert fitness(better, lengths) < fitness(start, lengths)


def check_packing(rows, texts):
    ids = dict(zip([i for i, _ in texts], TokenEncoder(read_definition("byte_bpe_50k.json"), 0).encode(pa.array([t for _, t in texts]))))
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        documents[r.doc_id].append(r)
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][4 * r.start:4 * (r.start + r.length)])
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= CAPACITY
    for i, whole in ids.items():
        pieces = sorted(documents[i], key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(len(pieces)))
        assert sum(r.length for r in pieces) == len(whole) // 4
        assert all(r.length == CAPACITY for r in pieces[1:])
    return len(sequences), sum(map(len, ids.values())) // 4


def test_odd_documents(spark, scratch):
    texts = [(0, None), (1, ""), (2, "a b c"), (3, "many words " * 5000), (4, "x " * 2047), (5, "tie"), (6, "tie")]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(scratch + "/documents.parquet")
    check_packing(packed_documents(spark, scratch).collect(), texts)


def test_real_lengths_fill_nearly_all_places(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text")
    used, total = check_packing(packed_documents(spark, f"{data_dir}/sf0.01").collect(), [tuple(r) for r in docs.collect()])
    assert used <= 1.01 * total / CAPACITY + 1


def test_empty_table(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(scratch + "/documents.parquet")
    assert packed_documents(spark, scratch).count() == 0
