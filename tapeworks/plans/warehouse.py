"""Warehouse tables of the batch pipeline and their load operations."""

from collections.abc import Collection, Iterable, Mapping
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_millis, unix_millis, when

from tapeworks.functions.times import partition_date, time_order, utc_date
from tapeworks.operators.quality import WAREHOUSE_CHECKS, TableChecks, check_tables
from tapeworks.operators.summary import (
    SUMMARY_SCHEMA,
    SYMBOL_HOUR_KEY,
    find_changed_hours,
    hourly_summary,
    find_summary_drift,
    trade_hour,
)
from tapeworks.operators.trades import (
    STAGED_COLUMNS,
    TRADE_SCHEMA,
    TRADE_KEY,
    deduplicate_keep_first,
    filter_recent_landings,
    parse_loadable_trades,
    original_payload,
    validate_trades,
    trade_facts,
)
from tapeworks.schemas import LANDING_PARTITION_SCHEMA, LANDING_PARTITION_COLUMNS
from tapeworks.sources.id_ranges import find_duplicate_candidates
from tapeworks.sources.parquet import write_and_observe, write_concurrently
from tapeworks.sources.scratch import working_tables
from tapeworks.sources.tables import ParquetTable, Partition, Rewrite

_STAGING_SCHEMA = (
    "symbol string, price_usd double, quantity double, trade_id bigint, event_timestamp timestamp, "
    f"is_buyer_maker boolean, {LANDING_PARTITION_SCHEMA}, e_time bigint, arrival_ts timestamp, "
    "error_type string, payload string, verdict string"
)
_QUARANTINE_SCHEMA = f"error_type string, payload string, arrival_ts timestamp, {LANDING_PARTITION_SCHEMA}, landing_day string"
_FACTS_SCHEMA = f"{TRADE_SCHEMA}, {LANDING_PARTITION_SCHEMA}, event_date date"
_SUMMARY_SCHEMA = f"{SUMMARY_SCHEMA}, trade_month date"

ACCEPTED = "accepted"
REJECTED = "rejected"


class HighWaterMark(NamedTuple):
    """An epoch timestamp and its UTC date. Unlike ``datetime``, it is not limited to years 1 to 9999."""

    epoch_ms: int
    day: str


class Warehouse:
    """The staging, quarantine, trade fact and hourly summary tables, each in its own directory under ``root``.

    Each load is a separate write that derives its starting point from the stored data, so the next
    run completes an interrupted one.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.staging = ParquetTable(
            spark, f"{root}/staged_trades", _STAGING_SCHEMA, "verdict"
        )
        self.quarantine = ParquetTable(
            spark, f"{root}/quarantined_trades", _QUARANTINE_SCHEMA, "landing_day"
        )
        self.facts = ParquetTable(
            spark, f"{root}/trade_facts", _FACTS_SCHEMA, "event_date"
        )
        self.summary = ParquetTable(
            spark, f"{root}/hourly_summary", _SUMMARY_SCHEMA, "trade_month"
        )

    def staged(self) -> DataFrame:
        """Return the trades accepted by the last :meth:`stage` call."""
        return self.staging.read([ACCEPTED]).select(*STAGED_COLUMNS)

    def register_views(self) -> None:
        """Register the current contents of each table as a temp view named after its directory."""
        self.staged().createOrReplaceTempView("staged_trades")
        self.quarantine.read().createOrReplaceTempView("quarantined_trades")
        self.facts.read().createOrReplaceTempView("trade_facts")
        self.summary.read().createOrReplaceTempView("hourly_summary")

    def check(self, checks: Mapping[str, TableChecks] = WAREHOUSE_CHECKS) -> DataFrame:
        """Return the results of the column-level data quality checks on the staging, fact and summary tables."""
        tables = {
            "staging": self.staged(),
            "facts": self.facts.read(),
            "summary": self.summary.read(),
        }
        return check_tables(tables, checks)

    def audit_summary(self) -> DataFrame:
        """Return the symbol-hours where the summary does not count each stored fact exactly once."""
        return find_summary_drift(self.summary.read(), self.facts.read())

    def stage(
        self,
        raw: DataFrame,
        as_of: datetime | None = None,
        lookback_days: int = 0,
        require_identity: bool = False,
    ) -> DataFrame:
        """Overwrite staging with the trades that landed in the lookback window ending at ``as_of`` (all if None).

        Accepted and rejected rows are written in a single pass, so the raw text is parsed only once.
        Returns each staged ``landing_day`` paired with each ``event_date`` of its accepted trades.
        Downstream steps can take these ``dates`` to find their partitions without scanning staging.
        """
        if as_of is not None:
            raw = filter_recent_landings(raw, as_of, lookback_days)
        validated = _with_validation_status(raw, require_identity)
        event_date = when(
            col("verdict") == ACCEPTED, utc_date(unix_millis("event_timestamp"))
        )
        _, dates = write_and_observe(
            self.staging.replace,
            validated,
            landing_day=partition_date(),
            event_date=event_date,
        )
        return dates

    def quarantine_staged(self, dates: DataFrame | None = None) -> None:
        """Copy the rows rejected by :meth:`stage` to the quarantine table, which persists across runs."""
        self._keep_rejected(self.staging.read(), dates)

    def quarantine_raw(self, raw: DataFrame, require_identity: bool = False) -> None:
        """Quarantine invalid raw rows, for loads that bypass staging."""
        self._keep_rejected(_with_validation_status(raw, require_identity))

    def rebuild_facts(self, raw: DataFrame) -> None:
        """Overwrite the fact table with all loadable raw rows, without deduplicating."""
        facts = self._as_facts(parse_loadable_trades(raw))
        write_concurrently(
            self.spark,
            lambda: self.facts.replace(facts),
            lambda: self.quarantine_raw(raw),
        )

    def rebuild_summary(self, raw: DataFrame) -> None:
        """Rebuild the summary from all loadable raw rows, without deduplicating."""
        summary = hourly_summary(trade_facts(parse_loadable_trades(raw)))
        write_concurrently(
            self.spark,
            lambda: self.summary.replace(summary),
            lambda: self.quarantine_raw(raw),
        )

    def rebuild_from_staging(self) -> None:
        """Overwrite the fact table with the staged trades, then rebuild the summary from it."""
        self.facts.replace(self._as_facts(self.staged()))
        self.summary.replace(hourly_summary(self.facts.read()))

    def add_trades(self, raw: DataFrame) -> None:
        """Append all loadable raw rows regardless of event time, and rebuild the affected summary months."""
        with working_tables(self.spark) as write_temp:
            facts = write_temp(self._as_facts(parse_loadable_trades(raw)))
            self.facts.append(facts)
            self._build_months(
                {*map(_month_partition, self.facts.partitions_of(facts))}
            )

    def append_facts(self) -> None:
        """Append the staged trades that are newer than the fact table's high-water mark.

        This is cheap but lossy: late trades, and those in the latest stored second, are never loaded.
        """
        hwm = high_water_mark(self.facts, "event_timestamp")
        new_trades = self.staged().filter(_is_after_high_water_mark(hwm, self.facts))
        self.facts.append(self._as_facts(new_trades))

    def append_summary(self) -> None:
        """Aggregate and append the facts after the start of the latest summary hour, which duplicates that hour."""
        hwm = high_water_mark(self.summary, "trade_hour")
        days = self.facts.partitions()
        if hwm is not None:
            days = [
                day
                for day in days
                if day is not None and time_order(day) >= time_order(hwm.day)
            ]
        self.summary.append(
            hourly_summary(
                self.facts.read(days).filter(
                    _is_after_high_water_mark(hwm, self.summary)
                )
            )
        )

    def reconcile_facts(self, dates: DataFrame | None = None) -> None:
        """Deduplicate the staged trades and insert those missing from the fact table, regardless of event time."""
        staged = self.staging.read([ACCEPTED]).select(
            *STAGED_COLUMNS, "e_time", "arrival_ts"
        )
        new_trades = deduplicate_keep_first(staged).join(
            self.stored_keys(staged, dates), list(TRADE_KEY), "left_anti"
        )
        self.facts.append(self._as_facts(new_trades))

    def reconcile_summary(self, dates: DataFrame | None = None) -> None:
        """Recompute the symbol-hours of the staged trades from the fact table, leaving other hours unchanged.

        The hours come from staging rather than the newly inserted facts, so that a rerun also
        recovers from a failure between the fact and summary writes.
        """
        self.resummarise(trade_facts(self.staged()), dates)

    def resummarise(self, trades: DataFrame, dates: DataFrame | None = None) -> None:
        """Recompute the summary rows for the symbol-hours of ``trades`` from the fact table.

        Only the affected day partitions are read, and a month is rewritten only if one of those hours
        changed. A month missing from the summary (new, or lost in an interrupted swap) is built in full.
        Pass ``dates``, a small DataFrame of the trades' ``event_date`` values, to avoid an extra scan.
        """
        days, stored_months = self._days_of(trades, dates), self.summary.partitions()
        self._build_absent_months(days)
        if days := [day for day in days if _month_partition(day) in stored_months]:
            with working_tables(self.spark) as write_temp:
                recomputed = write_temp(
                    _filter_to_trade_hours(
                        hourly_summary(self.facts.read(days)), trades
                    )
                )
                stored = self.summary.read(map(_month_partition, days)).join(
                    recomputed, SYMBOL_HOUR_KEY, "left_semi"
                )
                self._replace_hours(
                    recomputed,
                    recomputed,
                    self.summary.partitions_of(find_changed_hours(stored, recomputed)),
                )

    def restate_summary(
        self, trades: DataFrame, correct_facts: Rewrite, dates: DataFrame | None = None
    ) -> None:
        """Recompute the symbol-hours of ``trades`` from the corrected facts, deleting any left with no trades."""
        days = self._days_of(trades, dates)
        self._build_absent_months(days)
        recomputed = _filter_to_trade_hours(
            hourly_summary(correct_facts(self.facts.read(days))), trades
        )
        self._replace_hours(
            _distinct_symbol_hours(trades), recomputed, {*map(_month_partition, days)}
        )

    def summary_of(
        self, trades: DataFrame, dates: DataFrame | None = None
    ) -> DataFrame:
        """Return the stored summary rows for the symbol-hours of ``trades``."""
        months = map(_month_partition, self._days_of(trades, dates))
        return self.summary.read(months).join(
            _distinct_symbol_hours(trades), SYMBOL_HOUR_KEY, "left_semi"
        )

    def compact_facts(self, days: Iterable[date] | None = None) -> None:
        """Compact the small files left by frequent loads in the given day partitions (all if None).

        Each file is sorted by symbol and event time to enable data skipping on either column.
        """
        partitions = (
            self.facts.partitions()
            if days is None
            else [day.isoformat() for day in days]
        )
        self.facts.compact(partitions, order=["symbol", "event_timestamp"])

    def stored_keys(
        self, incoming: DataFrame, dates: DataFrame | None = None
    ) -> DataFrame:
        """Return the distinct keys of the stored facts that ``incoming`` trades might duplicate."""
        return (
            find_duplicate_candidates(self.facts, trade_facts(incoming), dates)
            .select(*TRADE_KEY)
            .distinct()
        )

    def _as_facts(self, trades: DataFrame) -> DataFrame:
        return self.facts.rebalanced(trade_facts(trades, *LANDING_PARTITION_COLUMNS))

    def _days_of(self, trades: DataFrame, dates: DataFrame | None = None) -> list[str]:
        return [
            day
            for day in self.facts.partitions_of(trades if dates is None else dates)
            if day is not None
        ]

    def _build_absent_months(self, days: Iterable[str]) -> None:
        self._build_months(
            {*map(_month_partition, days)} - {*self.summary.partitions()}
        )

    def _build_months(self, months: Collection[Partition]) -> None:
        if months:
            facts = self.facts.read(
                day
                for day in self.facts.partitions()
                if _month_partition(day) in months
            )
            self.summary.replace_partitions(
                self.summary.rebalanced(hourly_summary(facts))
            )

    def _replace_hours(
        self,
        symbol_hours: DataFrame,
        recomputed: DataFrame,
        months: Collection[Partition],
    ) -> None:
        if months:
            unchanged = self.summary.read(months).join(
                symbol_hours, SYMBOL_HOUR_KEY, "left_anti"
            )
            updates = recomputed.filter(col("trade_month").cast("string").isin(*months))
            self.summary.replace(
                self.summary.rebalanced(
                    updates.unionByName(unchanged, allowMissingColumns=True)
                ),
                months,
            )

    def _keep_rejected(
        self, validated: DataFrame, dates: DataFrame | None = None
    ) -> None:
        """Overwrite the quarantine partition of each landing day, even with no rejected rows: runs validate whole days."""
        with_landing_day = validated.withColumn("landing_day", partition_date())
        rejected = with_landing_day.filter(col("verdict") == REJECTED).select(
            self.quarantine.declared().names
        )
        days = self.quarantine.partitions() and self.quarantine.partitions_of(
            with_landing_day if dates is None else dates
        )
        self.quarantine.replace(self.quarantine.rebalanced(rejected), days)


def high_water_mark(table: ParquetTable, column: str) -> HighWaterMark | None:
    """Return the maximum of ``column`` in a table partitioned by that time, reading only the latest populated partition."""
    max_epoch_ms = unix_millis(F.max(column))
    for partition in sorted(
        filter(None, table.partitions()), key=time_order, reverse=True
    ):
        hwm = HighWaterMark(
            *table.read([partition])
            .agg(max_epoch_ms, utc_date(max_epoch_ms).cast("string"))
            .first()
        )
        if hwm.epoch_ms is not None:
            return hwm
    return None


def _month_partition(day: Partition) -> Partition:
    return day and f"{day[:-2]}01"


def _distinct_symbol_hours(trades: DataFrame) -> DataFrame:
    return trades.select("symbol", trade_hour()).distinct()


def _filter_to_trade_hours(summary: DataFrame, trades: DataFrame) -> DataFrame:
    """Filter ``summary`` to the symbol-hours of ``trades``. Joining before aggregation would cause skew on busy hours."""
    return summary.join(
        _distinct_symbol_hours(trades), SYMBOL_HOUR_KEY, "left_semi"
    ).select(summary.columns)


def _is_after_high_water_mark(
    hwm: HighWaterMark | None, target: ParquetTable
) -> Column:
    """Return the filter for an incremental append. Null event times pass only if the target is empty."""
    if hwm is not None:
        return col("event_timestamp") > timestamp_millis(lit(hwm.epoch_ms))
    if not target.partitions() or target.read().isEmpty():
        return lit(True)
    return col("event_timestamp").isNotNull()


def _with_validation_status(
    raw: DataFrame, require_identity: bool = False
) -> DataFrame:
    is_rejected = col("error_type").isNotNull()
    return validate_trades(raw, require_identity).select(
        *STAGED_COLUMNS,
        "e_time",
        "arrival_ts",
        "error_type",
        when(is_rejected, original_payload(raw)).alias("payload"),
        when(is_rejected, REJECTED).otherwise(ACCEPTED).alias("verdict"),
    )
