"""Queries that run the streaming jobs over the stream's backlog or read the serving store."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tapeworks.functions.times import MINUTE, as_utc
from tapeworks.operators import serving
from tapeworks.operators.bursts import BURST_COLUMNS
from tapeworks.operators.candles import CANDLE_COLUMNS
from tapeworks.operators.ticks import (
    AVERAGE_COLUMNS,
    WINDOW_MS,
    decode_tick_fields,
    parse_live_ticks,
    parse_valid_ticks,
    watermarked_averages,
    window_averages,
)
from tapeworks.operators.trades import TRADE_COLUMNS
from tapeworks.sources.datasets import read_table, stream_table
from tapeworks.sources.parquet import write_parquet
from tapeworks.sources.records import read_record_stream
from tapeworks.sources.scratch import scratch_path
from tapeworks.sources.serving_store import ServingStore
from tapeworks.streaming.bursts import bursts_table, start_bursts
from tapeworks.streaming.candles import candles_table, start_candles
from tapeworks.streaming.facts import facts_table, quarantine_table, start_fact_load
from tapeworks.streaming.jumps import alerts_table, start_jump_alerts
from tapeworks.streaming.prices import (
    averages_table,
    start_average_history,
    start_live_prices,
)

RESTART_AT = datetime(2025, 1, 2, 4, 0, 5)
CATCH_UP_BATCH_ID = 100_000


def live_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live price job against an empty serving store, and return the record for each symbol."""
    root = scratch_path(spark, "live-prices")
    store = ServingStore(spark, f"{root}/store")
    records = stream_table(spark, data_dir, "stream_records")
    start_live_prices(
        "live-prices", records, store, root, every=None
    ).awaitTermination()
    return store.read().select(*serving.RECORD_COLUMNS)


def live_averages_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime = RESTART_AT
) -> DataFrame:
    """Return the final average of each window after stopping the live job at ``stop_at`` and restarting it.

    The second run restores the open windows and the watermark from the first run's checkpoint.
    """
    root = scratch_path(spark, "restart")
    table = averages_table(spark, f"{root}/averages")
    records = read_table(spark, data_dir, "stream_records")
    arrived_before_stop = col("arrival_ts") < lit(as_utc(stop_at))
    for batch in (
        records.filter(arrived_before_stop),
        records.filter(~arrived_before_stop),
    ):
        write_parquet(batch, f"{root}/stream")
        ticks = parse_live_ticks(
            decode_tick_fields(read_record_stream(spark, f"{root}/stream"))
        )
        query = start_average_history(
            watermarked_averages(ticks), table, f"{root}/checkpoint", every=None
        )
        query.awaitTermination()
    return table.read().select(*AVERAGE_COLUMNS)


def stream_sliding_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's average price over a one-minute window that slides every ten seconds."""
    root = scratch_path(spark, "sliding")
    table = averages_table(spark, f"{root}/averages")
    ticks = parse_valid_ticks(
        decode_tick_fields(stream_table(spark, data_dir, "stream_records"))
    )
    averages = watermarked_averages(ticks, width_ms=MINUTE, slide_ms=WINDOW_MS)
    start_average_history(
        averages, table, f"{root}/checkpoint", every=None
    ).awaitTermination()
    return table.read().select(*AVERAGE_COLUMNS)


def stream_unique_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table from the stream, deduplicating trades by keeping the first to arrive."""
    root = scratch_path(spark, "stream-facts")
    facts = facts_table(spark, f"{root}/facts")
    quarantine = quarantine_table(spark, f"{root}/quarantine")
    records = stream_table(spark, data_dir, "stream_records")
    start_fact_load(
        records, facts, quarantine, f"{root}/checkpoint", every=None
    ).awaitTermination()
    return facts.read().select(*TRADE_COLUMNS, "sequence_number")


def stream_hourly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly candles from the stream, including all late-arriving trades."""
    root = scratch_path(spark, "stream-candles")
    table = candles_table(spark, f"{root}/candles")
    records = stream_table(spark, data_dir, "stream_records")
    start_candles(records, table, f"{root}/checkpoint", every=None).awaitTermination()
    return table.read().select(*CANDLE_COLUMNS, "total_volume_usd")


def stream_trading_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's trades into bursts split by gaps of over 30 seconds, including open bursts."""
    root = scratch_path(spark, "bursts")
    table = bursts_table(spark, f"{root}/bursts")
    records = stream_table(spark, data_dir, "stream_records")
    start_bursts(records, table, f"{root}/checkpoint", every=None).awaitTermination()
    return table.read().select(*BURST_COLUMNS)


def stream_price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows whose average price changed by more than 1% from the symbol's previous window."""
    root = scratch_path(spark, "jumps")
    alerts = alerts_table(spark, f"{root}/alerts")
    records = stream_table(spark, data_dir, "stream_records")
    start_jump_alerts(
        records, alerts, f"{root}/checkpoint", every=None
    ).awaitTermination()
    return alerts.read().drop(alerts.partition_column)


def backfill_window_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the live pipeline's ten-second averages from the full archive, without dropping late ticks."""
    return window_averages(parse_live_ticks(read_table(spark, data_dir, "raw_trades")))


def upsert_serving_snapshot(
    spark: SparkSession, data_dir: str, batch_id: int = CATCH_UP_BATCH_ID
) -> DataFrame:
    """Import a serving store snapshot and upsert the stream's latest averages into it as a single batch."""
    store = ServingStore(spark, scratch_path(spark, "store"))
    store.import_entries(read_table(spark, data_dir, "serving_snapshot"))
    ticks = parse_live_ticks(
        decode_tick_fields(read_table(spark, data_dir, "stream_records"))
    )
    store.upsert(
        serving.build_price_records(
            window_averages(ticks), batch_id, datetime.now(timezone.utc)
        )
    )
    return store.read()


def lookup_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all average prices in the serving store, with their JSON values parsed into columns."""
    return serving.parse_served_prices(read_table(spark, data_dir, "serving_snapshot"))


def serving_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all keys in the serving store, including those of other applications, with the key count."""
    return serving.list_keys_with_count(read_table(spark, data_dir, "serving_snapshot"))


def stale_served_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each symbol's served price as current, stale, unreadable, missing or orphaned."""
    ticks = parse_live_ticks(read_table(spark, data_dir, "raw_trades"))
    return serving.check_price_staleness(
        read_table(spark, data_dir, "serving_snapshot"), ticks
    )
