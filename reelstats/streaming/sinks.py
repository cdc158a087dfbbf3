"""Exactly-once micro-batch outputs.

``BatchFolders`` is a ``foreachBatch`` target: micro-batch ``n`` is written
to ``<path>/batch=<n>`` with overwrite and then recorded in ``<path>/_committed``.
Spark replays an unfinished batch with the same id and the same rows after a
restart, so a replay replaces the partial folder and no row is lost or written
twice. Readers list the records once and combine the folders: ``all_rows``
(append tables) or ``latest_snapshot`` (each batch holds the full current table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelstats.session import list_folder, remove_folder, write_marker


class BatchFolders:
    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self._snapshots: list[int] = []

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id:012d}"

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self.folder(batch_id))
        write_marker(df.sparkSession, f"{self.path}/_committed/{batch_id}")

    def write_snapshot(self, df: DataFrame, batch_id: int) -> None:
        """Write the full current table; of this run's earlier snapshots only the last stays, for its readers."""
        self.write(df, batch_id)
        self._snapshots.append(batch_id)
        while len(self._snapshots) > 2:
            old = self._snapshots.pop(0)
            for path in (f"{self.path}/_committed/{old}", self.folder(old)):
                remove_folder(df.sparkSession, path)

    def committed(self, spark: SparkSession) -> list[int]:
        return sorted(int(name) for name in list_folder(spark, f"{self.path}/_committed") if name.isdigit())

    def all_rows(self, spark: SparkSession, schema: T.StructType, before: int | None = None) -> DataFrame:
        """Rows of every committed batch (optionally only batches < ``before``)."""
        ids = [b for b in self.committed(spark) if before is None or b < before]
        if not ids:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*[self.folder(b) for b in ids])

    def latest_snapshot(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        ids = self.committed(spark)
        if not ids:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(self.folder(ids[-1]))
