from pyspark.sql import functions as F

from voxtally.functions.entities import (
    FEW_ENTITIES,
    EntitySet,
    dominant_entity,
    labels_agree,
    mention_array,
)

CASES = [
    ("@OttilieHartwig @realMariusVelde", "hartwig"),
    ("@realMariusVelde @OttilieHartwig", "velde"),
    ("Quist met Ludwig Wendler", "wendler"),
    ("ludwig joakim quist wendler", "wendler"),
    ("a VELDEET solo", "velde"),
    ("lunch at McMariuss", "velde"),
    ("nobody here", None),
    ("", None),
    (None, None),
    # Unicode letters never match ASCII alias letters (Kelvin sign, dotted I).
    ("Kİ VELDEİ", "velde"),
    ("obäma", None),
]


def test_dominant_entity_cases(spark, entities):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "i int, t string")
    got = [r["p"] for r in df.select("i", dominant_entity(F.col("t"), entities).alias("p"))
           .orderBy("i").collect()]
    assert got == [p for _, p in CASES]


def test_offsets_count_code_points(spark, entities):
    df = spark.createDataFrame([("\U0001F600\U0001F600 quist quist",)], "t string")
    (row,) = df.select(F.inline(mention_array(F.col("t"), entities))).collect()
    assert (row["politician"], row["mentions"], row["first_offset"]) == ("quist", 2, 3)


def test_counts_do_not_overlap(spark, entities):
    df = spark.createDataFrame([("veldeveldevelde mariusvelde",)], "t string")
    (row,) = df.select(F.inline(mention_array(F.col("t"), entities))).collect()
    assert row["mentions"] == 5


def test_label_agreement(spark):
    df = spark.createDataFrame([(0, "Velde", "velde"), (1, "quist", "velde"), (2, "quist", None),
                                (3, None, None), (4, "nan", "nan")], "i int, a string, b string")
    got = [r[0] for r in df.orderBy("i").select(labels_agree(F.col("a"), F.col("b"))).collect()]
    assert got == [True, False, False, False, True]


def test_large_sets_agree_with_small_ones(spark, entities):
    rows = [(e.name, e.order, list(e.aliases)) for e in entities.entities]
    rows += [(f"extra {i}", 10 + i, [f"zz{i:03d}zz", f"it's{i:03d}"]) for i in range(300)]
    large = EntitySet.from_table(spark.createDataFrame(
        rows, "politician string, entity_order int, aliases array<string>"))
    assert len(large.names) > FEW_ENTITIES
    texts = [t for t, _ in CASES] + ["veldeveldevelde mariusvelde", "\U0001F600 quist velde quist", "ab"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")

    def found(known):
        rows = df.select("i", dominant_entity(F.col("t"), known).alias("p"),
                         mention_array(F.col("t"), known).alias("m")).orderBy("i").collect()
        return [(r["p"], r["m"]) for r in rows]
    assert found(large) == found(entities)
    (row,) = spark.createDataFrame([("ZZ123ZZ it's299 zz123zz",)], "t string").select(
        dominant_entity(F.col("t"), large), mention_array(F.col("t"), large)).collect()
    assert row[0] == "extra 123" and sorted((m["politician"], m["mentions"], m["first_offset"]) for m in row[1]) == [
        ("extra 123", 2, 0), ("extra 299", 1, 8)]
