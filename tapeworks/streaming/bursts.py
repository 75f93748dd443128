"""Incrementally maintain trading bursts from the record stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_millis
from pyspark.sql.streaming import StreamingQuery

from tapeworks.functions.times import time_order, format_utc_hour
from tapeworks.operators.bursts import (
    BURST_COLUMNS,
    BURSTS_SCHEMA,
    GAP_MS,
    burst_changes,
)
from tapeworks.operators.relational import last_row_per_key
from tapeworks.operators.ticks import decode_tick_fields, parse_valid_ticks
from tapeworks.sources.change_log import ChangeLog
from tapeworks.streaming.runtime import ChangeJournal, start_batches

UPDATE_INTERVAL = "30 seconds"

_BURST_KEY = ["symbol", "burst_start"]


def bursts_table(spark: SparkSession, path: str) -> ChangeLog:
    """Return the bursts table, partitioned by end hour so that open bursts are in the latest partitions."""
    return ChangeLog(
        spark, path, f"{BURSTS_SCHEMA}, end_hour string", "end_hour", _BURST_KEY
    )


def start_bursts(
    records: DataFrame,
    table: ChangeLog,
    checkpoint: str,
    every: str | None = UPDATE_INTERVAL,
) -> StreamingQuery:
    """Start a query that extends, merges or creates bursts with each micro-batch.

    Spark's session windows would emit a burst only after it closes. Merging into the table also
    exposes open bursts and lets a late tick merge two bursts of any age.
    """
    journal = ChangeJournal(records.sparkSession, checkpoint, "bursts")

    def process_batch(ticks_df: DataFrame, batch_id: int) -> None:
        changes_df = burst_changes(_find_mergeable_bursts(table, ticks_df), ticks_df)
        changes_df = changes_df.withColumn(
            "end_hour", format_utc_hour(col("burst_end"))
        )
        # When an extended burst keeps its key and partition, keep the new row rather than the delete.
        changes_df = last_row_per_key(changes_df, [*_BURST_KEY, "end_hour"], ["is_new"])
        table.upsert(
            journal.decide(
                batch_id,
                changes_df.withColumn("is_deleted", ~col("is_new")).drop("is_new"),
            )
        )

    ticks_df = parse_valid_ticks(decode_tick_fields(records)).select(
        "symbol", "trade_time_ms", "price"
    )
    return start_batches(ticks_df, process_batch, checkpoint, every)


def _find_mergeable_bursts(table: ChangeLog, ticks_df: DataFrame) -> DataFrame:
    """Return the stored bursts that end no earlier than ``GAP_MS`` before their symbol's earliest new tick."""
    hours = table.partitions()
    if not hours:
        return table.read().select(*BURST_COLUMNS)
    cutoff = timestamp_millis(F.min("trade_time_ms") - GAP_MS)
    first_hour = ticks_df.agg(format_utc_hour(cutoff)).first()[0]
    recent_df = table.read(
        [
            hour
            for hour in hours
            if first_hour and time_order(hour) >= time_order(first_hour)
        ]
    )
    cutoffs_df = ticks_df.groupBy("symbol").agg(cutoff.alias("reach"))
    return (
        recent_df.join(cutoffs_df, "symbol")
        .filter(col("burst_end") >= col("reach"))
        .select(*BURST_COLUMNS)
    )
