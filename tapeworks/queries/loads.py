"""Batch queries: full builds, scheduled refreshes and backfills, each run in a new warehouse."""

import uuid
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tapeworks.functions.times import as_utc, partition_date
from tapeworks.operators.quality import count_rejections
from tapeworks.operators.summary import SUMMARY_COLUMNS
from tapeworks.operators.trades import TRADE_COLUMNS, parse_loadable_trades, trade_facts
from tapeworks.plans.backfill import backfill_facts
from tapeworks.plans.catalog import daily_inventory, register_tables
from tapeworks.plans.corrections import apply_corrections
from tapeworks.plans.refresh import (
    Strategy,
    land_then_refresh,
    load_delivery,
    load_facts,
    rebuild,
    refresh,
)
from tapeworks.plans.warehouse import Warehouse
from tapeworks.schemas import LANDING_PARTITION_COLUMNS
from tapeworks.sources.archive import (
    read_messages,
    restore_objects,
    filter_trade_objects,
    with_landing_partition,
)
from tapeworks.sources.datasets import read_table, restore_archive, stream_table
from tapeworks.sources.parquet import read_parquet, write_parquet, write_concurrently
from tapeworks.sources.scratch import scratch_path

TODAY = datetime(2025, 1, 1)
SCHEDULE = (
    datetime(2024, 12, 30, 23, 50),
    datetime(2024, 12, 31, 23, 50),
    datetime(2025, 1, 1, 12, 10),
    datetime(2025, 1, 1, 23, 50),
)

_MAIN_MEASURES = (
    "symbol",
    "trade_hour",
    "trade_count",
    "total_quantity",
    "total_volume_usd",
    "avg_price_usd",
    "low_price_usd",
    "high_price_usd",
)


def stage_trades(
    spark: SparkSession, data_dir: str, as_of: datetime = TODAY
) -> DataFrame:
    """Stage the trades that landed on the day of ``as_of``, with columns renamed and cast."""
    warehouse = _new_warehouse(spark)
    warehouse.stage(read_table(spark, data_dir, "raw_trades"), as_of)
    warehouse.quarantine_staged()
    return warehouse.staged()


def build_trade_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from the full history, including each trade's value and side."""
    warehouse = _new_warehouse(spark)
    warehouse.rebuild_facts(read_table(spark, data_dir, "raw_trades"))
    return warehouse.facts.read()


def build_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary from the full history: count, volume, prices and balance per symbol and hour."""
    warehouse = _new_warehouse(spark)
    warehouse.rebuild_summary(read_table(spark, data_dir, "raw_trades"))
    return warehouse.summary.read().select(*SUMMARY_COLUMNS)


def append_trade_facts(
    spark: SparkSession, data_dir: str, schedule: Sequence[datetime] = SCHEDULE
) -> DataFrame:
    """Return the facts after scheduled loads that append only trades past the high-water mark."""
    warehouse = _run_schedule(spark, data_dir, schedule, load_facts, Strategy.APPEND)
    return warehouse.facts.read().select(*TRADE_COLUMNS, *LANDING_PARTITION_COLUMNS)


def reconcile_trade_facts(
    spark: SparkSession, data_dir: str, schedule: Sequence[datetime] = SCHEDULE
) -> DataFrame:
    """Return the facts after scheduled loads that insert each trade exactly once."""
    warehouse = _run_schedule(spark, data_dir, schedule, load_facts, Strategy.RECONCILE)
    return warehouse.facts.read().select(*TRADE_COLUMNS)


def refresh_append(
    spark: SparkSession, data_dir: str, schedule: Sequence[datetime] = SCHEDULE
) -> DataFrame:
    """Return the summary after scheduled append-only refreshes, which duplicate each run's last hour."""
    warehouse = _run_schedule(spark, data_dir, schedule, refresh, Strategy.APPEND)
    return warehouse.summary.read().select(*_MAIN_MEASURES)


def refresh_reconcile(
    spark: SparkSession, data_dir: str, schedule: Sequence[datetime] = SCHEDULE
) -> DataFrame:
    """Return the summary after scheduled reconciling refreshes. It matches a rebuild from the final facts."""
    warehouse = _run_schedule(spark, data_dir, schedule, refresh, Strategy.RECONCILE)
    return warehouse.summary.read().select(*_MAIN_MEASURES)


def archive_to_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the summary from the delivered JSON files, through the staging and fact tables."""
    warehouse = _new_warehouse(spark)
    rebuild(warehouse, read_messages(spark, restore_archive(spark, data_dir)))
    return warehouse.summary.read().select(*_MAIN_MEASURES)


def land_and_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the record stream as files, refresh from those files and return the summary."""
    warehouse = _new_warehouse(spark)
    landing_dir = scratch_path(spark, "landing")
    records = stream_table(spark, data_dir, "stream_records")
    land_then_refresh(
        records,
        f"{landing_dir}/archive",
        f"{landing_dir}/checkpoint",
        warehouse,
        Strategy.APPEND,
    )
    return warehouse.summary.read().select(
        *_MAIN_MEASURES, "buy_quantity", "sell_quantity"
    )


def append_new_columns(
    spark: SparkSession, data_dir: str, widened_at: datetime = TODAY
) -> DataFrame:
    """Return the facts after a schema change at ``widened_at`` adds order ids, which are null in older rows."""
    warehouse = _new_warehouse(spark)
    raw = read_table(spark, data_dir, "raw_trades")
    order_id_columns = {"b": "buyer_order_id", "a": "seller_order_id"}
    trades = parse_loadable_trades(raw).withColumnsRenamed(order_id_columns)
    is_old_schema = col("arrival_ts") < lit(as_utc(widened_at))

    def append_both_schemas() -> None:
        warehouse.facts.append(
            trade_facts(trades.filter(is_old_schema), *LANDING_PARTITION_COLUMNS)
        )
        warehouse.facts.append(
            trade_facts(
                trades.filter(~is_old_schema),
                *LANDING_PARTITION_COLUMNS,
                *order_id_columns.values(),
            )
        )

    write_concurrently(
        spark, append_both_schemas, lambda: warehouse.quarantine_raw(raw)
    )
    return warehouse.facts.read().select(*TRADE_COLUMNS, *order_id_columns.values())


def backfill_missing_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the facts from delivered files, including failed deliveries, and return the inserted trades."""
    warehouse = _new_warehouse(spark)
    warehouse.rebuild_facts(read_table(spark, data_dir, "raw_trades"))
    inserted = backfill_facts(warehouse, read_table(spark, data_dir, "archive_objects"))
    return inserted.select(*TRADE_COLUMNS, "object_key")


def compact_trade_facts(
    spark: SparkSession, data_dir: str, schedule: Sequence[datetime] = SCHEDULE
) -> DataFrame:
    """Run scheduled appends, then compact the facts into a few files per day, sorted by symbol and time."""
    warehouse = _run_schedule(spark, data_dir, schedule, load_facts, Strategy.APPEND)
    warehouse.compact_facts()
    warehouse.register_views()
    return warehouse.facts.read().select(*TRADE_COLUMNS, "event_date")


def summary_drift_audit(
    spark: SparkSession, data_dir: str, schedule: Sequence[datetime] = SCHEDULE
) -> DataFrame:
    """Find summary hours that do not match the facts after scheduled append-only refreshes."""
    return _run_schedule(
        spark, data_dir, schedule, refresh, Strategy.APPEND
    ).audit_summary()


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows quarantined by a reconciling load of the full history, by landing day and reason."""
    warehouse = _new_warehouse(spark)
    warehouse.quarantine_raw(
        read_table(spark, data_dir, "raw_trades"), require_identity=True
    )
    return count_rejections(warehouse.quarantine.read())


def restate_corrected_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each trade's first version, apply its latest as a correction, and return the restated summary hours."""
    warehouse = _new_warehouse(spark)
    raw = read_table(spark, data_dir, "raw_trades")
    refresh(warehouse, raw, as_of=None)
    return apply_corrections(warehouse, raw)


def query_tables_by_name(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    registered_on: datetime = TODAY,
) -> DataFrame:
    """Register the tables in the catalog, load more data, then count daily rows and symbols from a new session."""
    database = database or f"tapeworks_{uuid.uuid4().hex[:12]}"
    warehouse = _new_warehouse(spark)
    archive_path = scratch_path(spark, "archive")
    objects = with_landing_partition(
        filter_trade_objects(read_table(spark, data_dir, "archive_objects"))
    )
    is_before_registration = partition_date() < f"{as_utc(registered_on):%Y-%m-%d}"

    def restore_and_load(partition_filter: Column) -> None:
        restore_objects(objects.filter(partition_filter), archive_path)
        latest_date = (
            objects.filter(partition_filter)
            .agg(F.max(partition_date().try_cast("date")))
            .first()[0]
        )
        load_delivery(
            warehouse,
            read_messages(spark, archive_path).filter(partition_filter),
            latest_date,
        )

    restore_and_load(is_before_registration)
    register_tables(spark, database, archive_path, warehouse)
    restore_and_load(~is_before_registration)

    report_path = scratch_path(spark, "inventory")
    counts = daily_inventory(spark.newSession(), database)
    write_parquet(counts, report_path)
    return read_parquet(spark, report_path, counts.schema)


def _new_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_path(spark, "warehouse"))


def _run_schedule(
    spark: SparkSession,
    data_dir: str,
    schedule: Sequence[datetime],
    job: Callable[[Warehouse, DataFrame, datetime, Strategy], None],
    strategy: Strategy,
) -> Warehouse:
    """Run ``job`` at each scheduled time on the rows that had landed by then."""
    warehouse = _new_warehouse(spark)
    raw = read_table(spark, data_dir, "raw_trades")
    for as_of in schedule:
        job(
            warehouse,
            raw.filter(col("arrival_ts") < lit(as_utc(as_of))),
            as_of,
            strategy,
        )
    warehouse.register_views()
    return warehouse
