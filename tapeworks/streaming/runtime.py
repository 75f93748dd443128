"""Helpers for starting streaming queries and making their micro-batch writes idempotent.

Every job takes ``every``: a trigger interval such as ``"10 seconds"`` to run until stopped, or None
to process all currently available data and then stop (the ``availableNow`` trigger).
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tapeworks.session import get_unset_defaults, is_local_mode, scoped_settings
from tapeworks.sources.files import Folder, OwnedFolder
from tapeworks.sources.parquet import WRITE_DEFAULTS, write_parquet

# By default Spark filters late events with the previous batch's watermark, to support chained stateful
# operators. These jobs have at most one such operator, and drop a tick as soon as its window has expired.
_SINGLE_WATERMARK_SETTINGS = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false"
}

_STREAMING_DEFAULTS = {
    # State grows with the number of symbols, so use RocksDB to keep it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # No-data micro-batches emit nothing in update mode; the next batch with data evicts expired state.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    **WRITE_DEFAULTS,
}
_AQE_ENABLED_SETTING = "spark.sql.adaptive.enabled"


def job_checkpoint_path(root: str, job_name: str) -> str:
    """Return the checkpoint location that stores the job's source offsets and state."""
    return f"{root.rstrip('/')}/streaming-checkpoints/{job_name}"


def read_query_id(spark: SparkSession, checkpoint: str) -> str:
    """Read a started query's ID from its checkpoint. The query ID and batch IDs last as long as the checkpoint."""
    return spark.read.schema("id string").json(f"{checkpoint}/metadata").first().id


def start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    defaults = dict(_STREAMING_DEFAULTS)
    if is_local_mode(spark):
        # State partitions are never coalesced, and one machine cannot commit the default 200 per trigger interval.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    # A query copies the session config on start, so the overrides are only needed until then.
    with scoped_settings(
        spark, {**get_unset_defaults(spark, defaults), **_SINGLE_WATERMARK_SETTINGS}
    ):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def start_batches(
    rows: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Start an update-mode query that calls ``batch_handler`` with each cached micro-batch and its batch ID.

    An error in ``batch_handler`` stops the query, and a restart replays that batch.
    """
    # Spark disables AQE for stateful queries, but the handler runs ordinary batch jobs that can use it.
    aqe_settings = {
        _AQE_ENABLED_SETTING: rows.sparkSession.conf.get(_AQE_ENABLED_SETTING)
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scoped_settings(batch_df.sparkSession, aqe_settings), cached(batch_df):
            batch_handler(batch_df, batch_id)

    writer = rows.writeStream.outputMode("update").foreachBatch(process_batch)
    return start_query(rows.sparkSession, writer, checkpoint, every)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the context. Lineage is preserved, so lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class ChangeJournal:
    """Write-ahead log that records a micro-batch's changes before they are applied to a table.

    Adding a batch to stored totals is not idempotent, but rewriting the resulting rows is.
    A replayed batch therefore reuses the rows recorded by its first attempt.
    """

    def __init__(self, spark: SparkSession, checkpoint: str, name: str):
        self._root = Folder(spark, f"{checkpoint}/journal/{name}")
        self._last_written: OwnedFolder | None = None

    def decide(self, batch_id: int, changes_df: DataFrame) -> DataFrame:
        """Return the journaled changes for this batch, evaluating ``changes_df`` only if no entry exists."""
        entry_dir = self.entry(batch_id, lambda path: write_parquet(changes_df, path))
        return changes_df.sparkSession.read.schema(changes_df.schema).parquet(
            entry_dir.path
        )

    def entry(self, batch_id: int, write_fn: Callable[[str], None]) -> Folder:
        """Return this batch's committed journal directory. If none exists, ``write_fn`` writes one with Spark."""
        prefix = f"batch-{batch_id}-"
        attempt_dirs = (
            self._root / name for name in self._root.names() if name.startswith(prefix)
        )
        entry_dir = next(
            (
                attempt_dir
                for attempt_dir in attempt_dirs
                if (attempt_dir / "_SUCCESS").exists()
            ),
            None,
        )
        if entry_dir is None:
            if self._last_written is not None:
                self._last_written.remove()
            entry_dir = self._last_written = self._root.create_child(
                prefix + uuid.uuid4().hex
            )
            write_fn(entry_dir.path)
            if not (entry_dir / "_SUCCESS").exists():
                raise OSError(
                    f"{entry_dir.path} has no _SUCCESS file; the committer must write one"
                )
        return entry_dir
