"""Rule checks on stored facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtally.functions.entities import EntitySet, dominant_entity, labels_agree
from voxtally.operators.parallel import spread_for_cpu
from voxtally.schemas import FACT_COLUMNS


def validate_facts(facts: DataFrame, entities: EntitySet) -> DataFrame:
    """The six fact columns and ``reason``, one row per fact row and broken
    rule: ``null_timestamp``, ``rating_out_of_range`` (NaN or outside
    [-1, 1]), ``untracked_politician`` and ``flag_mismatch`` (the stored flag
    differs from a fresh label comparison)."""
    rating = F.col("rating")
    expected_flag = labels_agree(F.col("given_politician"), F.col("politician"))
    reasons = F.array(
        F.when(F.col("timestamp").isNull(), F.lit("null_timestamp")),
        F.when(F.isnan(rating) | (rating < -1) | (rating > 1), F.lit("rating_out_of_range")),
        F.when(F.col("politician").isNull() | ~F.col("politician").isin(entities.names),
               F.lit("untracked_politician")),
        F.when(~F.col("is_correct_politician").eqNullSafe(expected_flag), F.lit("flag_mismatch")),
    )
    return facts.select(*FACT_COLUMNS,
                        F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"))


def recheck_attribution(facts: DataFrame, entities: EntitySet) -> DataFrame:
    """``tweet, politician, detected`` for fact rows whose stored candidate
    differs from a fresh attribution of the text (NULL equals only NULL).

    The attribution is a projection of its own, so generated code lowers each
    text once and shares it between the aliases."""
    rows = spread_for_cpu(facts.select("tweet", "politician")).select(
        "tweet", "politician", dominant_entity(F.col("tweet"), entities).alias("named"))
    # The filter stays above this one-row generator.  Pushed below it, the filter
    # would lower and search the text anew for each alias.
    return (rows.select("tweet", "politician", F.explode(F.array("named")).alias("detected"))
            .where(~F.col("politician").eqNullSafe(F.col("detected"))))
