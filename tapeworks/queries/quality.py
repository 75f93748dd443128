"""Data quality checks and audits of the feed, the streaming job and the scheduled loads."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from tapeworks.operators import feed_audit, freshness, lateness, load_audit, quality
from tapeworks.operators.codec import decode_messages
from tapeworks.operators.summary import hourly_summary
from tapeworks.operators.trades import (
    parse_loadable_trades,
    trade_facts,
    filter_valid_event_time,
)
from tapeworks.plans.warehouse import Warehouse
from tapeworks.queries.loads import TODAY
from tapeworks.sources.datasets import read_table
from tapeworks.sources.parquet import write_concurrently
from tapeworks.sources.scratch import scratch_path

FRESHNESS_CHECK_TIMES = (
    datetime(2025, 1, 2, 0, 10),
    datetime(2025, 1, 2, 0, 45),
    datetime(2025, 1, 2, 1, 30),
)
ALLOWED_LATENESS_SECONDS = (0, 10, 30, 60, 300, 3600, 86_400)


def quality_report(
    spark: SparkSession, data_dir: str, as_of: datetime = TODAY
) -> DataFrame:
    """Build the staging, fact and summary tables and run all of their data quality checks."""
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    raw = read_table(spark, data_dir, "raw_trades")
    write_concurrently(
        spark, lambda: warehouse.stage(raw, as_of), lambda: warehouse.rebuild_facts(raw)
    )
    warehouse.summary.replace(hourly_summary(warehouse.facts.read()))
    return warehouse.check()


def null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts that fail a not-null check, returning one row per fact and failing column."""
    facts = parse_loadable_trades(read_table(spark, data_dir, "raw_trades"))
    return quality.find_null_violations(facts, quality.REQUIRED_TRADE_COLUMNS)


def repeated_trade_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trade ids. One symbol indicates a redelivery; several indicate an id collision."""
    facts = parse_loadable_trades(read_table(spark, data_dir, "raw_trades"))
    return quality.find_duplicate_values(
        facts, "trade_id", count_distinct("symbol").alias("symbol_count")
    )


def unaccepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event types and trade sides that fail the accepted-values check."""
    raw = read_table(spark, data_dir, "raw_trades")
    invalid_sides = quality.find_unaccepted_values(
        trade_facts(parse_loadable_trades(raw)), "trade_side", quality.TRADE_SIDES
    )
    return quality.find_unaccepted_values(raw, "e", quality.EVENT_TYPES).union(
        invalid_sides
    )


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    moments: Sequence[datetime] = FRESHNESS_CHECK_TIMES,
) -> DataFrame:
    """Report the age of the latest raw trade at each check time: warn after 30 minutes, error after 60."""
    return freshness.freshness_at(read_table(spark, data_dir, "raw_trades"), moments)


def freshness_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw table's freshness at the start of each scheduled refresh."""
    runs = read_table(spark, data_dir, "refresh_runs")
    return freshness.freshness_at_runs(read_table(spark, data_dir, "raw_trades"), runs)


def scheduled_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each successful append refresh staged and loaded, and its resulting high-water mark."""
    return load_audit.run_load_history(
        _read_timestamped_trades(spark, data_dir),
        read_table(spark, data_dir, "refresh_runs"),
    )


def append_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trades that scheduled appends loaded or missed, by symbol and reason."""
    return load_audit.load_outcomes(
        _read_timestamped_trades(spark, data_dir),
        read_table(spark, data_dir, "refresh_runs"),
    )


def window_update_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every window average update that the streaming job emits with a ten-second trigger."""
    return lateness.update_log(read_table(spark, data_dir, "stream_records"))


def late_tick_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late ticks that the streaming job drops because their window has expired."""
    return lateness.late_ticks(read_table(spark, data_dir, "stream_records"))


def micro_batch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each ten-second micro-batch of the streaming job reads, drops and emits."""
    return lateness.batch_statistics(read_table(spark, data_dir, "stream_records"))


def lateness_tradeoff(
    spark: SparkSession,
    data_dir: str,
    allowances_seconds: Sequence[int] = ALLOWED_LATENESS_SECONDS,
) -> DataFrame:
    """Report the ticks that the streaming job would drop at each allowed lateness."""
    return lateness.dropped_ticks_by_allowed_lateness(
        read_table(spark, data_dir, "stream_records"), allowances_seconds
    )


def stream_archive_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stream with the raw table to find missing trades and price mismatches."""
    records = read_table(spark, data_dir, "stream_records")
    stream_trades = decode_messages(records, columns=("e_time", "s", "t", "p"))
    return feed_audit.reconcile_sources(
        stream_trades, read_table(spark, data_dir, "raw_trades")
    )


def trade_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the trade id sequence caused by reconnects and failed writes."""
    return feed_audit.find_id_gaps(read_table(spark, data_dir, "raw_trades"))


def conflicting_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades that were delivered more than once with conflicting values."""
    return feed_audit.find_conflicting_duplicates(
        read_table(spark, data_dir, "raw_trades")
    )


def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact hourly percentiles of the latency between a trade and its arrival."""
    return feed_audit.hourly_latency(read_table(spark, data_dir, "raw_trades"))


def landing_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the event hours in each landing partition, to help size the refresh lookback window."""
    return feed_audit.partition_drift(read_table(spark, data_dir, "raw_trades"))


def landing_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ingestion gaps longer than five minutes and the backlog that followed each."""
    return feed_audit.find_ingestion_gaps(read_table(spark, data_dir, "raw_trades"))


def _read_timestamped_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_loadable_trades(
        filter_valid_event_time(read_table(spark, data_dir, "raw_trades"))
    )
