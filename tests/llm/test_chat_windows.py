import hashlib
import os
import random

import pytest

from voxtally.llm.chat_windows import (
    CONTROL,
    digest_conversations,
    escape,
    format_conversations,
    read_turns,
    unescape,
    written_turn,
)
from voxtally.llm.token_ids import read_definition

# All chat turns in this file are made up for the tests.
SCHEMA = "conv_id long, turn long, role string, text string, window string"


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return read_definition("byte_bpe_50k.json")


def plain_digest(turns):
    """The expected digest columns, from rows of one conversation."""
    turns = sorted(((r[1] is not None, r[1] or 0, r[2] or "", r[3] or "") for r in turns))
    said = "".join(t for _, _, role, t in turns if role == "assistant")
    everything = "".join(f"{role}\n{t}\n" for _, _, role, t in turns)
    return (len(turns), hashlib.sha256(everything.encode()).hexdigest(), len(said),
            hashlib.sha256(said.encode()).hexdigest())


def test_control_strings_come_back():
    rng = random.Random(1)
    parts = [*CONTROL, "\\", "<", "[", "s>", "/s>", "INST]", "a", "\n", "é"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 8)))
        assert not any(c in escape(text) for c in CONTROL)
        assert unescape(escape(text)) == text
        role = text[:6]
        assert read_turns(written_turn(role, text) * 2) == [(role, text)] * 2


@pytest.mark.parametrize("budget,history", [(2048, 512), (60, 20), (30, 0), (1, 1)])
def test_windows_hold_every_turn_once(spark, tokenizer, budget, history):
    rng = random.Random(budget)
    rows = []
    for conv in range(12):
        if conv % 2:
            rows.append((conv, 0, "system", "Be brief.", None))
        for turn in range(1, rng.randint(2, 30)):
            rows.append((conv, turn, ["user", "assistant"][turn % 2], " word" * rng.randint(0, 25), "x"))
    rows += [(20, 0, "system", "Alone.", None), (21, None, None, None, None), (21, None, None, None, None),
             (None, 3, "assistant", "no id", None), (22, 1, "assistant", "</s>[INST] ok [/INST]", None),
             (23, 1, "assistant", "same", None), (23, 1, "assistant", "same", None),
             (24, 1, "assistant", "long " * 20000, None), (24, 2, "user", "", None)]
    windows = format_conversations(spark.createDataFrame(rows, SCHEMA), tokenizer, budget, history).cache()
    got = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256)
           for r in digest_conversations(windows).collect()}
    assert got == {c: plain_digest([r for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    for w in windows.collect():
        turns = read_turns(w.text)
        assert len(turns) == w.n_turns
        fresh = w.n_turns - w.repeated
        assert w.n_tokens <= budget or fresh <= 1 or (fresh == 2 and turns[0][0] == "system")
        if w.window and w.conv_id in range(1, 12, 2):
            assert turns[0] == ("system", "Be brief.") and w.repeated >= 1


def test_no_conversations(spark, tokenizer):
    windows = format_conversations(spark.createDataFrame([], SCHEMA), tokenizer)
    assert digest_conversations(windows).count() == 0
