"""Durable serving store with optional replication to an external key-value service."""

from collections.abc import Callable, Iterator
from contextlib import closing
from itertools import islice
from typing import Protocol

from pyspark.sql import DataFrame, Row, SparkSession

from tapeworks.operators.serving import STORE_SCHEMA, upsert_records, parse_values
from tapeworks.sources.snapshots import SnapshotTable

_KEYS_PER_REQUEST = 1000


class KeyValueClient(Protocol):
    def mset(self, mapping: dict[str, str]) -> object: ...

    def close(self) -> object: ...


class ServingStore:
    """A key-value store in which each write atomically replaces the entire snapshot."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = SnapshotTable(spark, path, STORE_SCHEMA)

    def read(self) -> DataFrame:
        return self._table.read()

    def upsert(self, records: DataFrame) -> None:
        """Upsert price records. An older window never overwrites a newer one."""
        self._table.write(upsert_records(self.read(), records))

    def import_entries(self, entries: DataFrame) -> None:
        """Import ``(key, value)`` entries from another deployment, regardless of their contents."""
        self.upsert(parse_values(entries))

    def mirror_updates(self, client_factory: Callable[[], KeyValueClient]) -> None:
        """Send the entries changed by the last write from the executors to an external service."""

        def send_partition(rows: Iterator[Row]) -> None:
            with closing(client_factory()) as client:
                while batch := dict(islice(rows, _KEYS_PER_REQUEST)):
                    client.mset(batch)

        self.read().filter("updated").select("key", "value").foreachPartition(
            send_partition
        )
