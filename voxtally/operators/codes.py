"""Candidate code dictionary: integer codes to candidate names."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxtally.bounded import TooLarge, collect_bounded
from voxtally.functions.sentiment import sql_string

MAX_CODES = 10_000


@dataclass(frozen=True)
class CodeBook:
    """Code to name, compiled into the plan when the table is small (at most
    ``MAX_CODES`` rows), otherwise kept as a table and joined."""

    names: dict[int, str] | None
    table: DataFrame | None = field(default=None, compare=False, repr=False)

    @classmethod
    def from_table(cls, codes: DataFrame, max_rows: int = MAX_CODES) -> "CodeBook":
        """Read ``candidate_id, politician`` rows with one capped collect;
        a larger table is kept for joining."""
        pairs = codes.select("candidate_id", "politician")
        try:
            rows = collect_bounded(pairs, max_rows, "candidate_codes")
        except TooLarge:
            return cls(None, pairs)
        return cls({int(r["candidate_id"]): r["politician"] for r in rows
                    if r["candidate_id"] is not None})

    def name_of(self, code: Column | str) -> Column:
        """The name of a code as an expression (compiled dictionaries only);
        an unknown or NULL code gives NULL.

        The dictionary is a map literal, so the lookup is a projection and
        the large side is never shuffled or joined.
        """
        if self.names is None:
            raise TooLarge("candidate_codes is too large to compile; use with_name")
        code = F.col(code) if isinstance(code, str) else code
        if not self.names:
            return F.lit(None).cast("string")
        items = ", ".join(f"{key}, {sql_string(self.names[key])}" for key in sorted(self.names))
        return F.try_element_at(F.expr(f"map({items})"), code.cast("int"))

    def with_name(self, df: DataFrame, code: str, out: str) -> DataFrame:
        """``df`` with a new column ``out``: the name of column ``code``,
        NULL for an unknown or NULL code; no row is lost or added.

        A compiled dictionary is a projection.  A large one is a left join
        with one name per code (the least, should a code repeat); adaptive
        execution broadcasts it when small enough and splits a hot code.
        """
        if self.names is not None:
            return df.withColumn(out, self.name_of(code))
        key = "_vx_code"
        names = (self.table.where(F.col("candidate_id").isNotNull())
                 .groupBy(F.col("candidate_id").cast("int").alias(key))
                 .agg(F.min("politician").alias(out)))
        return df.join(names, F.col(code).cast("int") == F.col(key), "left").drop(key)
