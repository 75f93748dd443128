"""Apply trade corrections (trades resent with different values) to the fact and summary tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, struct

from tapeworks.operators.summary import SYMBOL_HOUR_KEY, trade_hour
from tapeworks.operators.trades import (
    TRADE_COLUMNS,
    TRADE_KEY,
    deduplicate_keep_last,
    parse_loadable_trades,
    trade_facts,
)
from tapeworks.plans.warehouse import Warehouse
from tapeworks.schemas import LANDING_PARTITION_COLUMNS
from tapeworks.sources.id_ranges import find_duplicate_candidates
from tapeworks.sources.parquet import write_and_observe
from tapeworks.sources.scratch import materialize, working_tables

_CONTENT_COLUMNS = ("price_usd", "quantity", "is_buyer_maker", "event_timestamp")
_LOCATOR_COLUMNS = (*TRADE_KEY, "event_timestamp", "event_date")


def apply_corrections(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Update stored trades that differ from their latest version in ``raw``, and restate the affected hours.

    Returns the number of corrected trades and the stored measures for each symbol-hour that contained
    a corrected trade before or after the update. The summary is written before the facts, so a rerun
    after a partial failure detects the same corrections and completes them. Once the facts are
    written, a rerun is a no-op.
    """
    warehouse.facts.recover()
    with working_tables(warehouse.spark) as write_temp:
        trades = parse_loadable_trades(raw, require_identity=True)
        versions = trades.select(
            *TRADE_KEY,
            *_CONTENT_COLUMNS,
            *LANDING_PARTITION_COLUMNS,
            "arrival_ts",
            "e_time",
        )
        date_col = col("event_date")
        latest, latest_dates = write_and_observe(
            write_temp,
            trade_facts(deduplicate_keep_last(versions), *LANDING_PARTITION_COLUMNS),
            event_date=date_col,
        )
        changes = write_temp(_find_changed_trades(warehouse, latest, latest_dates))
        old = changes.select("old.*")
        new = changes.select("new.*")
        affected, dates = write_and_observe(
            write_temp, old.union(new.select(*_LOCATOR_COLUMNS)), event_date=date_col
        )
        hourly_counts = affected.groupBy("symbol", trade_hour()).agg(
            count_distinct("trade_id").alias("corrected_trades")
        )

        before = warehouse.summary_of(affected, dates).withColumnRenamed(
            "total_volume_usd", "previous_volume_usd"
        )
        before = write_temp(before.select(*SYMBOL_HOUR_KEY, "previous_volume_usd"))
        warehouse.restate_summary(
            affected,
            lambda facts: facts.join(old, list(TRADE_KEY), "left_anti").unionByName(
                new
            ),
            dates,
        )
        warehouse.facts.upsert(new, TRADE_KEY, drop=old)

        after = warehouse.summary_of(affected, dates)
        after = after.select(
            *SYMBOL_HOUR_KEY, "trade_count", "total_quantity", "total_volume_usd"
        )
        report = hourly_counts.join(after, SYMBOL_HOUR_KEY, "left").join(
            before, SYMBOL_HOUR_KEY, "left"
        )
        return materialize(report.fillna({"trade_count": 0}))


def _find_changed_trades(
    warehouse: Warehouse, latest: DataFrame, dates: DataFrame
) -> DataFrame:
    """Return the ``old`` locator columns and ``new`` row of each changed trade, preserving columns added by loads."""
    stored = find_duplicate_candidates(warehouse.facts, latest, dates)
    updated_columns = {*TRADE_COLUMNS, *LANDING_PARTITION_COLUMNS, "event_date"}
    key_conditions = [
        col(f"stored.{name}") == col(f"latest.{name}") for name in TRADE_KEY
    ]
    stored_values, latest_values = (
        struct(*(f"{side}.{name}" for name in _CONTENT_COLUMNS))
        for side in ("stored", "latest")
    )
    old = struct(*(f"stored.{name}" for name in _LOCATOR_COLUMNS))
    new = struct(
        *(
            f"{'latest' if name in updated_columns else 'stored'}.{name}"
            for name in stored.columns
        )
    )
    changed = stored.alias("stored").join(
        latest.alias("latest"), [*key_conditions, stored_values != latest_values]
    )
    return changed.select(old.alias("old"), new.alias("new"))
