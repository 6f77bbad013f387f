import hashlib

import pytest
from pyspark.sql import functions as F

from voxtally.llm import merkle
from voxtally.llm.merkle import build_manifest, prove, record_digest


def digest(*values):
    return hashlib.sha256("".join(values).encode()).hexdigest()


def written(v):
    return "-" if v is None else f"{len(str(v).encode())}:{v}"


def plain_tree(leaves):
    """Root of a list of digests, and each leaf's siblings on the way up."""
    proofs = [[] for _ in leaves]
    at, level = list(range(len(leaves))), leaves
    while len(level) > 1:
        for leaf, node in enumerate(at):
            run = node - node % 3
            proofs[leaf] += [level[i] for i in range(run, min(run + 3, len(level))) if i != node]
            at[leaf] = node // 3
        level = [digest(*level[i:i + 3]) for i in range(0, len(level), 3)]
    return level[0], proofs


def plain_manifest(rows):
    """``{row: [(leaf, subroot, root, proof digest)]}`` of ``(id, source, text)`` rows."""
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, digest(*map(written, row)), row))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([g[2] for g in sorted(groups[n], key=lambda g: g[:3])]) for n in names]
    root, above = plain_tree([t[0] for t in trees])
    found = {}
    for name, (subroot, proofs), up in zip(names, trees, above):
        for g, proof in zip(sorted(groups[name], key=lambda g: g[:3]), proofs):
            found.setdefault(g[3], []).append((g[2], subroot, root, digest(*proof, *up)))
    return found


@pytest.mark.parametrize("held", [30_000, 30, 0], ids=["all levels held", "upper levels held", "all joined"])
def test_every_row_is_proved_and_changes_show(spark, monkeypatch, held):
    monkeypatch.setattr(merkle, "UPPER_NODES", held)
    rows = [(i, f"s{i % 4 if i % 3 else 0}", f"text {i}") for i in range(100)]
    rows += [(i, None, None) for i in range(4)] + [(None, "é", ""), (None, "é", ""), (7, "", "alone"), (5, "z", "x" * 100_000)]
    df = (spark.createDataFrame(rows, "doc_id long, source string, text string")
          .withColumn("node", F.lit(1)).withColumn("group", F.lit("clash")))
    columns = [F.col(c) for c in ("doc_id", "source", "text")]
    manifest = build_manifest(df.withColumn("digest", record_digest(columns)), "source", ["doc_id"], "digest")
    leaves = manifest.leaves.cache()
    claims = leaves.select("leaf_id", F.when(F.col("row.doc_id") % 5 == 0, F.sha2("leaf", 256))
                           .otherwise(F.col("leaf")).alias("claim"))
    got = {}
    for r in leaves.join(prove(manifest, claims), "leaf_id").collect():
        row = (r["row"].doc_id, r["row"].source, r["row"].text)
        got.setdefault(row, []).append((r.leaf, r.subroot, manifest.root, r.proof_sha256))
        assert (r.folded_root == manifest.root) == (row[0] is None or row[0] % 5 != 0)
    want = plain_manifest(rows)
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}


def test_one_row_and_no_rows(spark):
    df = spark.createDataFrame([("a", 1, digest("x"))], "source string, id int, digest string")
    manifest = build_manifest(df, "source", ["id"], "digest")
    (r,) = prove(manifest, manifest.leaves.select("leaf_id", F.col("leaf").alias("claim"))).collect()
    assert manifest.root == r.folded_root == digest("x") and r.proof_sha256 == digest()
    empty = build_manifest(df.limit(0), "source", ["id"], "digest")
    assert empty.root is None
    assert prove(empty, empty.leaves.select("leaf_id", F.col("leaf").alias("claim"))).count() == 0
