"""Versioned snapshot table that supports atomic overwrites with concurrent readers."""

from collections import deque

from pyspark.sql import DataFrame, SparkSession

from tapeworks.sources.files import Folder, OwnedFolder
from tapeworks.sources.parquet import empty_dataframe, write_parquet

_VERSION_PREFIX = "version-"


class SnapshotTable:
    """A table that writes each snapshot to a new version directory and reads the latest committed one.

    A failed write leaves the previous snapshot readable. A writer retains its last
    ``versions_kept`` versions for in-flight readers and deletes the older ones that it
    wrote. Versions written by other runs are never deleted.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, versions_kept: int = 6
    ):
        if versions_kept < 1:
            raise ValueError("versions_kept must be at least 1")
        self._spark = spark
        self._root = Folder(spark, path)
        self._schema = schema
        self._versions_kept = versions_kept
        self._written: deque[OwnedFolder] = deque()

    def read(self) -> DataFrame:
        """Return the latest committed snapshot, or an empty DataFrame if there is none."""
        for name in reversed(self._versions()):
            version_dir = self._root / name
            if (version_dir / "_SUCCESS").exists():
                return self._spark.read.schema(self._schema).parquet(version_dir.path)
        return empty_dataframe(self._spark, self._schema)

    def write(self, rows: DataFrame) -> None:
        """Commit ``rows`` as a new snapshot. They may safely be derived from :meth:`read`."""
        versions = self._versions()
        next_version = (
            int(versions[-1].removeprefix(_VERSION_PREFIX)) + 1 if versions else 0
        )
        version_dir = self._root.create_child(f"{_VERSION_PREFIX}{next_version:012d}")
        write_parquet(rows, version_dir.path)
        if not (version_dir / "_SUCCESS").exists():
            raise OSError(
                f"{version_dir.path} has no _SUCCESS file; the committer must write one"
            )
        self._written.append(version_dir)
        while len(self._written) > self._versions_kept:
            self._written.popleft().remove()

    def _versions(self) -> list[str]:
        return [name for name in self._root.names() if name.startswith(_VERSION_PREFIX)]
