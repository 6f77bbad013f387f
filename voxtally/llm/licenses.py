"""Find licence notices in documents by diagonal voting.

Every pair of neighbouring words in a document is hashed and joined with the
pairs of the known notices.  A match votes for a diagonal: the place in the
document where the notice would begin.  A diagonal on which every pair of a
notice votes is a word-for-word copy.  Other votes on neighbouring diagonals
belong to a copy with words put in or left out; such a span counts when enough
of the notice is covered in a span of about its length.  In a longer span, as
in a list of notices, every diagonal counts that covers enough by itself.

All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a licence when they stand word for word.
PHRASES = [
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
]

#: Notices that may be changed a little.
NOTICES = [
    ("agpl", "gnu affero general public license"),
    ("lgpl", "gnu lesser general public license"),
    ("mpl", "subject to the terms of the mozilla public license"),
    ("cc-by-nc", "cc by nc"),
    ("cc-by-sa", "cc by sa"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"
            " as published by the free software foundation"),
    ("apache", "licensed under the apache license version 2 0 the license you may not use this file"
               " except in compliance with the license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"
            " and associated documentation files"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
]

#: Share of a notice that a span must cover, and how many places neighbouring
#: diagonals may lie apart.
COVERED, DRIFT = 0.8, 3


def _words(text):
    lower = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lower, _BETWEEN_WORDS), "")


def _pairs(words):
    """Hashes of all neighbouring words; none for fewer than two words."""
    following = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
    return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), following,
                      lambda a, b: F.xxhash64(a, b))


def notice_table(spark: SparkSession, phrases=None, notices=None) -> DataFrame:
    """One row per word pair of each known notice."""
    known = [(label, text, True) for label, text in (PHRASES if phrases is None else phrases)]
    known += [(label, text, False) for label, text in (NOTICES if notices is None else notices)]
    rows = F.array(*[F.struct(F.lit(i).alias("notice"), F.lit(label).alias("label"), F.lit(exact).alias("exact"),
                              F.lit(text).alias("text")) for i, (label, text, exact) in enumerate(known)])
    table = spark.range(1).select(F.inline(rows)).withColumn("pairs", _pairs(_words(F.col("text"))))
    return table.select("notice", "label", "exact", F.size("pairs").alias("n_pairs"),
                        F.posexplode("pairs").alias("at", "pair"))


def scan_licenses(docs: DataFrame, notices: DataFrame | None = None, text: str = "text") -> DataFrame:
    """Scan every row's whole text for the known notices.

    Returns ``row`` (a struct of the other columns), ``n_words``, ``copies``
    (the word-for-word phrases: ``label`` and ``start``, counted in words from
    0), ``spans`` (changed or unchanged notices: ``label``, ``start`` and
    ``covered``, the share found).  Null and empty texts have no words and
    empty lists; repeated rows are scanned each on its own.
    """
    notices = notice_table(docs.sparkSession) if notices is None else notices
    words = docs.select(F.monotonically_increasing_id().alias("node"),
                        F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("row"),
                        _words(F.col(f"`{text}`")).alias("words"))
    # Place -1 stands for the document itself, so that it stays without a match.
    pairs = words.select("node", "row", F.size("words").cast("bigint").alias("n_words"),
                         F.posexplode(F.concat(F.array(F.lit(None).cast("bigint")), _pairs(F.col("words")))).alias("place", "pair"))
    votes = (pairs.join(F.broadcast(notices), "pair", "left")
             .where("notice is not null or place = 0")
             .groupBy("node", "row", "n_words", "notice", "label", "exact", "n_pairs",
                      (F.col("place") - 1 - F.col("at")).alias("start"))
             .agg(F.collect_list("at").alias("seen")))
    # A diagonal meets each pair of a notice once; neighbouring ones may share some.
    covered = F.size("seen") / F.col("n_pairs")
    votes = votes.withColumn("whole", covered == 1)
    order = Window.partitionBy("node", "notice", "whole").orderBy("start")
    apart = F.coalesce(F.col("start") - F.lag("start").over(order) > DRIFT, F.lit(False)) | F.coalesce(F.col("exact") | F.col("whole"), F.lit(True))
    spans = (votes.withColumn("span", F.sum(apart.cast("int")).over(order))
             .groupBy("node", "row", "n_words", "notice", "label", "exact", "n_pairs", "whole", "span")
             .agg(F.collect_list(F.when(covered >= COVERED, F.struct("label", "start", covered.alias("covered")))).alias("alone"),
                  F.array_distinct(F.flatten(F.collect_list("seen"))).alias("seen"), F.min("start").alias("start"), F.max("start").alias("last")))
    fits = F.col("last") - F.col("start") <= F.greatest(F.col("n_pairs") / 4, F.lit(1))
    found = F.struct("label", "start", covered.alias("covered"))
    return spans.groupBy("node", "row", "n_words").agg(
        F.collect_list(F.when(F.col("exact") & (covered == 1), found)).alias("copies"),
        F.flatten(F.collect_list(F.when(~F.col("exact") & (covered >= COVERED), F.when(fits, F.array(found)).otherwise(F.col("alone"))))).alias("spans"),
    ).select(F.col("row").dropFields("_").alias("row"), "n_words", "copies", "spans")


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names found in every document, word for word and by notices."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    names = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    starts = F.col("copies.start")
    return scan_licenses(docs).select(
        "row.doc_id", "n_words", F.size("copies").cast("bigint").alias("n_base"),
        F.array_min(starts).cast("bigint").alias("first_word"), F.array_max(starts).cast("bigint").alias("last_word"),
        names(F.col("copies.label")).alias("base_labels"),
        names(F.concat(F.col("copies.label"), F.col("spans.label"))).alias("labels"),
        F.coalesce(F.array_max(F.concat(F.col("copies.covered"), F.col("spans.covered"))), F.lit(0.0)).alias("score"))
