"""Tables stored as plain Parquet directories with one partition column, readable by any engine."""

import logging
import time
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tapeworks.sources.files import Folder
from tapeworks.sources.parquet import empty_dataframe, write_parquet

Partition = str | None
"""A partition column value as a string, or ``None`` for the null partition."""

Rewrite = Callable[[DataFrame], DataFrame]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ADDED_COLUMNS_NAME = "_added_columns"
_BACKUP_DIR = "_safety_copies"
_RECOVERED_MARKER = "_recovered"

logger = logging.getLogger(__name__)


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class ParquetTable:
    """A partitioned Parquet table with a single writer.

    Updates rewrite only the affected partitions. Spark commits them after all tasks have
    succeeded, so a failed job or a lost executor leaves the existing data unchanged.
    """

    spark: SparkSession
    path: str
    declared_schema: str
    partition_column: str

    def declared(self) -> StructType:
        return StructType.fromDDL(self.declared_schema)

    def schema(self) -> StructType:
        """Return the declared schema, followed by any columns added through schema evolution."""
        schema = self.declared()
        added_columns_dir = Folder(self.spark, f"{self.path}/{_ADDED_COLUMNS_NAME}")
        if any(name.endswith(".parquet") for name in added_columns_dir.names()):
            for field in self.spark.read.parquet(
                f"{added_columns_dir.path}/*.parquet", mergeSchema=True
            ).schema:
                if field.name not in schema.names:
                    schema.add(field)
        return schema

    def partitions(self) -> list[Partition]:
        """Return the existing partition values without listing their data files."""
        return list(self._folders())

    def partitions_of(self, rows: DataFrame) -> list[Partition]:
        """Collect the distinct partition values in ``rows``, typically one per hour, day or month."""
        values_df = rows.select(self.partition_column).distinct()
        return [
            row[0]
            for row in values_df.select(
                col(self.partition_column).cast("string")
            ).collect()
        ]

    def fingerprint(self, partition: str) -> str:
        """Return an identifier that changes whenever the partition is appended to or rewritten."""
        folder = Folder(self.spark, f"{self.path}/{self.partition_column}={partition}")
        return f"{partition}-{folder.fingerprint()}"

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the others."""
        paths = list(self._folders(partitions).values())
        if not paths:
            return empty_dataframe(self.spark, self.schema())
        return (
            self.spark.read.schema(self.schema())
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def matching(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the existing rows that an :meth:`upsert` of ``rows`` would replace."""
        if not self.partitions():
            return self.read()
        existing_df = self.read(self.partitions_of(rows))
        return existing_df.join(rows, self._match_columns(keys), "left_semi").select(
            existing_df.columns
        )

    def create(self) -> None:
        """Initialize a new table with an empty Parquet file so that other readers can infer its schema."""
        if not self.partitions():
            self._write_nothing(
                f"{self.path}/{self.partition_column}={_NULL_PARTITION}"
            )

    def append(self, rows: DataFrame) -> None:
        """Append rows without rewriting existing data. New columns read as null for existing rows."""
        self._write(rows, "append")

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows`` and leave the others unchanged."""
        self._write(rows, "overwrite")

    def replace(
        self, rows: DataFrame, partitions: Iterable[Partition] | None = None
    ) -> None:
        """Overwrite the whole table, or the given partitions, truncating any that receive no rows."""
        folders = [
            Folder(self.spark, path) for path in self._folders(partitions).values()
        ]
        files_before = [folder.names() for folder in folders]
        self.replace_partitions(rows)
        for folder, files in zip(folders, files_before, strict=True):
            received_no_rows = folder.names() == files
            if received_no_rows:
                self._write_nothing(folder.path)

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], drop: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` by ``keys`` and delete the existing rows whose keys appear in ``drop``.

        Keys must be non-null and are matched within a partition, so ``drop`` must also include the
        partition column. Both inputs are evaluated more than once. The operation is idempotent.
        """
        self.recover()
        if not self.partitions():
            self.append(self.rebalanced(rows))
            return
        join_keys = self._match_columns(keys)
        changed_keys_df = (
            rows.select(join_keys)
            if drop is None
            else rows.select(join_keys).union(drop.select(join_keys))
        )
        affected_partitions = self.partitions_of(changed_keys_df)
        if affected_partitions:
            unchanged_df = self.read(affected_partitions).join(
                changed_keys_df, join_keys, "left_anti"
            )
            self._replace_from_copy(
                self.rebalanced(
                    rows.unionByName(unchanged_df, allowMissingColumns=True)
                ),
                affected_partitions,
            )

    def delete(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Delete the existing rows that match ``rows`` on ``keys`` and the partition column."""
        if self.partitions():
            self.upsert(empty_dataframe(self.spark, self.schema()), keys, drop=rows)

    def compact(
        self,
        partitions: Sequence[Partition],
        order: Sequence[str],
        keep: Rewrite = _identity,
    ) -> None:
        """Apply ``keep`` to the partitions and rewrite them as files range-partitioned and sorted by ``order``."""
        sort_keys = [self.partition_column, *order]

        def repartition_and_sort(rows: DataFrame) -> DataFrame:
            return rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)

        self.recover()
        self._replace_from_copy(
            keep(self.read(partitions)), partitions, repartition_and_sort
        )

    def recover(self) -> None:
        """Restore any partitions lost when an upsert or compaction failed mid-commit.

        Each leftover backup is applied only once, so partitions that expire later are not restored.
        """
        backup_root = Folder(self.spark, f"{self.path}/{_BACKUP_DIR}")
        for backup_dir in (
            backup_root / name for name in reversed(backup_root.names())
        ):
            if (backup_dir / "_SUCCESS").exists() and not (
                backup_dir / _RECOVERED_MARKER
            ).exists():
                if missing_partitions := set(self._at(backup_dir).partitions()) - set(
                    self.partitions()
                ):
                    self.replace_partitions(
                        self._at(backup_dir).read(missing_partitions)
                    )
                backup_dir.create_child(_RECOVERED_MARKER)

    def rebalanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows so that small partitions are written as one file and large ones are split by size."""
        return rows.hint("rebalance", self.partition_column)

    def _replace_from_copy(
        self,
        rows: DataFrame,
        partitions: Iterable[Partition],
        transform: Rewrite = _identity,
    ) -> None:
        """Overwrite partitions from a staged backup of ``rows``.

        Spark deletes a partition before moving its replacement in, so the backup covers a failure in between.
        """
        backup_dir = Folder(self.spark, f"{self.path}/{_BACKUP_DIR}").create_child(
            str(time.time_ns())
        )
        self._at(backup_dir).append(rows)
        self.replace(transform(self._at(backup_dir).read()), partitions)
        backup_dir.remove()

    def _write_nothing(self, partition_path: str) -> None:
        empty_df = empty_dataframe(self.spark, self.schema()).drop(
            self.partition_column
        )
        write_parquet(empty_df, partition_path, mode="overwrite")

    def _at(self, folder: Folder) -> "ParquetTable":
        return ParquetTable(
            self.spark, folder.path, self.declared_schema, self.partition_column
        )

    def _match_columns(self, keys: Sequence[str]) -> list[str]:
        return list(dict.fromkeys([*keys, self.partition_column]))

    def _write(self, rows: DataFrame, mode: str) -> None:
        self._admit_columns(rows.schema)
        start_time = time.monotonic()
        write_parquet(rows, self.path, [self.partition_column], mode)
        logger.info(
            "%s to %s took %.1f s", mode, self.path, time.monotonic() - start_time
        )

    def _admit_columns(self, incoming_schema: StructType) -> None:
        """Reject type changes and record new columns in an empty file, so readers need not open every footer."""
        existing_types = {field.name: field.dataType for field in self.schema()}
        for field in incoming_schema:
            if existing_types.get(field.name, field.dataType) != field.dataType:
                raise ValueError(
                    f"{self.path} stores {field.name} as {existing_types[field.name].simpleString()}, "
                    f"not as {field.dataType.simpleString()}"
                )
        new_fields = StructType(
            [field for field in incoming_schema if field.name not in existing_types]
        )
        if new_fields.names:
            write_parquet(
                empty_dataframe(self.spark, new_fields),
                f"{self.path}/{_ADDED_COLUMNS_NAME}",
            )

    def _folders(
        self, partitions: Iterable[Partition] | None = None
    ) -> dict[Partition, str]:
        partition_paths = {}
        for name in Folder(self.spark, self.path).names():
            column, _, value = name.partition("=")
            if column == self.partition_column:
                partition_paths[
                    None if value == _NULL_PARTITION else unquote(value)
                ] = f"{self.path}/{name}"
        if partitions is None:
            return partition_paths
        return {
            value: partition_paths[value]
            for value in partitions
            if value in partition_paths
        }
