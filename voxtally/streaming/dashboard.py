"""Dashboard refresh: recompute every panel over the whole fact table each
time new facts have arrived, at most every five seconds.

Late rows are never dropped, because each refresh reads the whole stored
table.  The panels are small, and each refresh is written as a version named
after the micro-batch id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from voxtally.functions.entities import EntitySet
from voxtally.operators.reports import LATEST_N, dashboard_panels
from voxtally.streaming.versions import VersionedTable

REFRESH_INTERVAL = "5 seconds"


def start_dashboard_refresh(arrivals: DataFrame, stored_facts: Callable[[], DataFrame],
                            entities: EntitySet, output: str, checkpoint: str,
                            n: int = LATEST_N, trigger: dict | None = None) -> StreamingQuery:
    """``arrivals`` is any stream that signals new facts (for example the
    fact table's own files); ``stored_facts`` reads the whole fact table."""
    panels = VersionedTable(arrivals.sparkSession, output)

    def refresh(_: DataFrame, batch_id: int) -> None:
        panels.write(dashboard_panels(stored_facts(), entities, n), batch_id)

    return (arrivals.writeStream.foreachBatch(refresh)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": REFRESH_INTERVAL})).start())
