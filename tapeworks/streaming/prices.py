"""Streaming jobs that publish windowed average prices: the latest per symbol, or the history per window."""

import logging
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json
from pyspark.sql.streaming import StreamingQuery

from tapeworks.functions.times import format_utc_hour
from tapeworks.operators.serving import build_price_records
from tapeworks.operators.ticks import (
    AVERAGES_SCHEMA,
    decode_tick_fields,
    parse_live_ticks,
    watermarked_averages,
)
from tapeworks.sources.change_log import ChangeLog
from tapeworks.sources.serving_store import KeyValueClient, ServingStore
from tapeworks.streaming.runtime import job_checkpoint_path, start_batches

PUBLISH_INTERVAL = "10 seconds"

logger = logging.getLogger(__name__)


def start_live_prices(
    job_name: str,
    records: DataFrame,
    store: ServingStore,
    checkpoint_root: str,
    every: str | None = PUBLISH_INTERVAL,
    mirror: Callable[[], KeyValueClient] | None = None,
) -> StreamingQuery:
    """Start a query that upserts each symbol's latest ten-second average price into ``store``.

    ``mirror`` is an optional client factory for a key-value service that also receives the changed
    keys. A failed write to either sink stops the query, so the batch is republished on restart.
    """

    def publish_batch(averages: DataFrame, batch_id: int) -> None:
        if log_batch(job_name, averages, batch_id) == 0:
            return
        store.upsert(
            build_price_records(averages, batch_id, datetime.now(timezone.utc))
        )
        if mirror is not None:
            store.mirror_updates(mirror)

    averages = watermarked_averages(parse_live_ticks(decode_tick_fields(records)))
    return start_batches(
        averages, publish_batch, job_checkpoint_path(checkpoint_root, job_name), every
    )


def log_batch(job_name: str, batch_df: DataFrame, batch_id: int) -> int:
    """Log a micro-batch's row count and a sample row, and return the count."""
    row_count = batch_df.count()
    sample_row = (
        batch_df.select(to_json(struct("*"))).first()[0] if row_count else "none"
    )
    logger.info(
        "%s batch %d has %d rows; sample: %s", job_name, batch_id, row_count, sample_row
    )
    return row_count


def averages_table(spark: SparkSession, path: str) -> ChangeLog:
    return ChangeLog(
        spark,
        path,
        f"{AVERAGES_SCHEMA}, window_hour string",
        "window_hour",
        ["symbol", "window_start"],
    )


def start_average_history(
    averages: DataFrame,
    table: ChangeLog,
    checkpoint: str,
    every: str | None = PUBLISH_INTERVAL,
) -> StreamingQuery:
    """Start a query that upserts each window's latest value from a ``watermarked_averages`` stream into ``table``."""

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.upsert(
            batch_df.withColumn("window_hour", format_utc_hour(col("window_start")))
        )

    return start_batches(averages, upsert_batch, checkpoint, every)
