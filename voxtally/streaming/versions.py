"""Tables stored as one folder per micro-batch id.

``<path>/batch=<id>`` holds the whole table as of that batch (see ``appended``
for tables that batches add rows to).  A writer overwrites
only its own batch's folder, so replaying a batch after a restart is
harmless.  Batches run one after the other, so only the newest folder can be
incomplete; it lacks Spark's ``_SUCCESS`` marker and readers ignore it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PREFIX = "batch="
#: Whole-table versions that stay: the newest, and the one before it for
#: readers and for replaying the newest batch.
KEPT_VERSIONS = 2


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._written: list[int] = []

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        return jvm, root, root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def versions(self) -> list[int]:
        """All versions, ascending; the newest may be incomplete."""
        _, root, fs = self._fs()
        if not fs.exists(root):
            return []
        names = [status.getPath().getName() for status in fs.listStatus(root)]
        return sorted(int(n[len(PREFIX):]) for n in names
                      if n.startswith(PREFIX) and n[len(PREFIX):].isdigit())

    def location(self, version: int) -> str:
        return f"{self.path}/{PREFIX}{version}"

    def latest(self, before: int | None = None) -> int | None:
        """The newest complete version."""
        jvm, _, fs = self._fs()
        for version in reversed(self.versions()):
            if (before is None or version < before) and fs.exists(
                    jvm.org.apache.hadoop.fs.Path(self.location(version), "_SUCCESS")):
                return version
        return None

    def read(self, version: int) -> DataFrame:
        return self.spark.read.parquet(self.location(version))

    def read_latest(self, before: int | None = None) -> DataFrame | None:
        version = self.latest(before)
        return None if version is None else self.read(version)

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(self.location(version))

    def replace(self, df: DataFrame, version: int) -> None:
        """Write the whole table as of ``version``.  Of the versions that this
        object wrote, all but the newest two are deleted."""
        self.write(df, version)
        self._written = [v for v in self._written if v != version] + [version]
        jvm, _, fs = self._fs()
        while len(self._written) > KEPT_VERSIONS:
            fs.delete(jvm.org.apache.hadoop.fs.Path(self.location(self._written.pop(0))), True)
