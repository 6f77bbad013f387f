import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from voxtally.llm import hard_negatives
from voxtally.llm.hard_negatives import inner_products, mine_hard_negatives, pack_planes, subset_sums, unpack_planes

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def plain_negatives(rows, step):
    """Every pair scored with Python integers."""
    usable = [(i, l, [math.floor(256 * x) for x in v]) for i, l, v, _ in rows
              if l is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, l, v in usable:
        if i % step:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, m) for j, m, w in usable)
        for p, j, _ in [s for s in scored if s[2] == l and s[1] != i][:5]:
            fits = [s for s in scored if s[2] != l and 50 * -p <= 100 * -s[0] <= 95 * -p]
            out += [(i, j, rank, n, -p, -q) for rank, (q, n, _) in enumerate(fits[:3], 1)]
    return sorted(out)


def mined(spark, rows, step):
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id") % step == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    return sorted(tuple(r) for r in found.collect())


@pytest.mark.parametrize("bits,scale", [(2, 1), (9, 200), (40, 2 ** 38)])
def test_scores_equal_products(bits, scale):
    rng = np.random.default_rng(bits)
    a, b = rng.integers(-scale, scale, (5, 16)), rng.integers(-scale, scale, (7, 16))
    assert (unpack_planes(pack_planes(a, bits)) == a).all()
    with np.errstate(over="ignore"):
        assert (inner_products(subset_sums(a), pack_planes(b, bits)) == b @ a.T).all()


@pytest.mark.parametrize("width,block", [(3, 2048), (64, 4)])
def test_same_as_plain_search(spark, monkeypatch, width, block):
    monkeypatch.setattr(hard_negatives, "ANCHORS", block)
    rng = random.Random(width)
    rows = [(i, rng.randint(0, 3), [rng.gauss(0.1, 0.2) for _ in range(width)], "x") for i in range(150)]
    # Copies of one vector tie; other rows cannot be scored.
    rows += [(i, i % 2, rows[0][2], None) for i in range(150, 190)]
    rows += [(200, None, rows[0][2], None), (210, 1, None, None), (220, 1, [math.nan] * width, None),
             (230, 1, [math.inf] * width, None), (240, 1, [None] * width, None), (250, 2, [0.0] * width, None)]
    got = mined(spark, rows, 10)
    assert got == plain_negatives(rows, 10) and len(got) > 100


def test_few_or_no_rows(spark):
    assert mined(spark, [], 1) == []
    assert mined(spark, [(0, None, [1.0], None)], 1) == []
    assert mined(spark, [(0, 1, [1.0], None), (1, 1, [1.0], None)], 1) == []
    rows = [(0, 1, [1.0], None), (1, 1, [1.0, 9.0], None), (2, 2, [0.7], None), (3, 2, [], None)]
    assert mined(spark, rows, 2) == [(0, 1, 1, 2, 65536, 256 * 179)]
