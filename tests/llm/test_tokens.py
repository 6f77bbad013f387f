import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from voxtally.llm.token_files import pack_ranks, read_token_files, token_file_digest, unpack_ranks, write_token_files
from voxtally.llm.token_ids import TokenEncoder, read_definition

# Invented texts with every kind of white space and odd characters.
ODD = [None, "", " ", "  ", "a", " a", "a ", "a  b", "a   b", "a \n b", "a\n b", "a \nb", "a\nb\n\nc d", "it's don't 'S",
       "Éa é ́x ΑΣ ΑΣ. İI", "x y   z", "  a  b", "<|endoftext|> <|startoftext|>", "a<|endoftext|>b c", "x <|startoftext|>", "<|ENDOFTEXT|> <|endoftext", "日本 語 12345 1 2",
       "a\x1cb \x1c c", "tab\tx \t y", "word " * 5000, "x" * 50000, "🙂 🙂🙂 a🙂", "a. a .a 1. 'tis. x'. ...'s a\n. b\n",
       "ﬁn Ǆ ǅ. ß? ×. É! ÷ ŉ ŉ. a_b_ __ (a) [b]` ~c~"]


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_those_of_whole_texts(file, data_dir):
    import pyarrow.parquet as pq
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))
    texts = ODD + pq.read_table(f"{data_dir}/odd/documents.parquet")["text"].to_pylist()
    ours = TokenEncoder(read_definition(file), end=7)
    for _ in range(2):
        for text, got in zip(texts, ours.encode(pa.array(texts, pa.string()))):
            want = whole.encode(text or "", add_special_tokens=False).ids + [7]
            assert np.frombuffer(got, dtype="<u4").tolist() == want, text


def test_rank_code_round_trip():
    rng = np.random.default_rng(1)
    for n in (0, 1, 3, 4, 5, 1000):
        ranks = (rng.integers(0, 2 ** 32, n) >> rng.integers(0, 32, n)).astype(np.uint32)
        control, data = pack_ranks(ranks)
        assert len(control) == -(-n // 4)
        assert unpack_ranks(control, data, n).tolist() == ranks.tolist()


def test_files_give_back_all_ids(spark, scratch):
    rows = [(i, t) for i, t in enumerate(ODD)][::-1] + [(3, "again"), (None, "no id")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(scratch + "/documents.parquet")
    whole = TokenEncoder(read_definition("word_bpe_49k.json"), end=1)
    got = sorted(token_file_digest(spark, scratch).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None] + sorted([i for i, _ in rows[:-1]])
    want = {(i, zlib.crc32(ids)): len(ids) // 4 for (i, _), ids in zip(rows, whole.encode(pa.array([t for _, t in rows])))}
    start = 0
    for r in got:
        assert r.start == start and want[r.doc_id, r.ids_crc32] == r.n_tokens
        start += r.n_tokens


def test_empty_table(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(scratch + "/documents.parquet")
    assert token_file_digest(spark, scratch).count() == 0


def test_an_id_of_most_rows_is_spread_over_files_in_order(spark, scratch):
    rows = [(7 if i % 3 else i, f"text {i}") for i in range(300)] + [(None, "none")] * 100
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    write_token_files(docs, scratch + "/files", read_definition("word_bpe_49k.json"), end=1)
    found = read_token_files(spark, scratch + "/files").orderBy("part", "place").collect()
    ids = [-1 if r.doc_id is None else r.doc_id for r in found]
    assert ids == sorted(-1 if i is None else i for i, _ in rows)
    assert len({r.part for r in found if r.doc_id == 7}) > 1
