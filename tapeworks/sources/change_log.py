"""A keyed merge-on-read table for streaming jobs, with write cost proportional to the rows changed."""

import time
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number

from tapeworks.sources.tables import ParquetTable, Partition


class ChangeLog:
    """An append-only log of changes, deduplicated on read to the latest ``version`` of each key.

    Keys are matched within a partition. Upserts are idempotent, so a batch can be replayed.
    Versions are wall-clock timestamps, so they keep increasing when a job starts from a new checkpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_column: str,
        key_columns: Sequence[str],
    ):
        self.files = ParquetTable(
            spark,
            path,
            f"version bigint, is_deleted boolean, {schema}",
            partition_column,
        )
        self.partition_column = partition_column
        self._keys = [*key_columns, partition_column]
        self._last_version = 0

    def partitions(self) -> list[Partition]:
        return self.files.partitions()

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the current rows of the whole table, or of the given partitions."""
        return self._current(self.files.read(partitions)).drop("version", "is_deleted")

    def matching(self, updates: DataFrame) -> DataFrame:
        """Return the current rows that an :meth:`upsert` of ``updates`` would replace."""
        return self._current(self.files.matching(updates, self._keys)).drop(
            "version", "is_deleted"
        )

    def upsert(self, updates: DataFrame) -> None:
        """Upsert one row per changed key. Rows with the optional ``is_deleted`` flag set act as tombstones."""
        self._last_version = max(time.time_ns(), self._last_version + 1)
        is_deleted = (
            col("is_deleted") if "is_deleted" in updates.columns else lit(False)
        )
        changes = updates.withColumns(
            {"version": lit(self._last_version), "is_deleted": is_deleted}
        )
        self.files.append(self.files.rebalanced(changes))

    def compact(self, partitions: Sequence[Partition]) -> None:
        """Rewrite the given partitions with only their current rows. Not safe with concurrent writes to them."""
        self.files.compact(partitions, self._keys, keep=self._current)

    def _current(self, changes: DataFrame) -> DataFrame:
        version_rank = row_number().over(
            Window.partitionBy(*self._keys).orderBy(desc("version"))
        )
        return (
            changes.withColumn("_age", version_rank)
            .filter((col("_age") == 1) & ~col("is_deleted"))
            .drop("_age")
        )
