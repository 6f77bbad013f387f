"""Size-checked access to small dimension tables.

Dictionaries such as candidate codes, entity aliases and the sentiment
lexicon are compiled into column expressions, so their rows reach the
driver.  Each read is capped: a table over its cap is refused instead of
silently growing the plan, and the caller handles the larger case another
way (a join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


class TooLarge(ValueError):
    """A dictionary table holds more rows than its cap allows."""


def collect_bounded(df: DataFrame, max_rows: int, what: str) -> list[Row]:
    """Collect at most ``max_rows`` rows, or raise ``TooLarge``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise TooLarge(f"{what} has more than {max_rows} rows")
    return rows


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    A larger side is returned unmarked, so the planner picks a shuffle
    join for it.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
