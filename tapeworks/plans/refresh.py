"""Scheduled refresh of the staging, fact and summary tables, in that order. A failed step aborts the run."""

from datetime import date, datetime, time, timedelta
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame

from tapeworks.operators.trades import landing_days
from tapeworks.plans.warehouse import Warehouse
from tapeworks.sources.archive import HourRange, read_messages
from tapeworks.sources.parquet import write_concurrently
from tapeworks.streaming.landing import start_landing


class Strategy(Enum):
    """Strategy for loading staged trades into the fact and summary tables."""

    APPEND = "append"
    """Append only. Never rewrites a row, but drops late trades and duplicates summary hours."""

    RECONCILE = "reconcile"
    """Load each trade exactly once, and recompute the affected summary hours."""

    @property
    def lookback_days(self) -> int:
        """Default lookback. Reconciling restages the previous day to pick up data that landed after its last run."""
        return 1 if self is Strategy.RECONCILE else 0


def staging_hour_range(as_of: datetime, lookback_days: int) -> HourRange:
    """Return the range of landing hours staged by a run at ``as_of``, used to limit file listing."""
    first_hour = datetime.combine(landing_days(as_of, lookback_days)[0], time.min)
    return first_hour, first_hour + timedelta(days=lookback_days + 1)


def load_facts(
    warehouse: Warehouse,
    raw: DataFrame,
    as_of: datetime | None,
    strategy: Strategy = Strategy.RECONCILE,
    lookback_days: int | None = None,
) -> DataFrame:
    """Stage the lookback window ending at ``as_of`` (all landing days if None) and load the fact table.

    Returns the partition dates collected by :meth:`Warehouse.stage`.
    """
    is_reconcile = strategy is Strategy.RECONCILE
    lookback_days = strategy.lookback_days if lookback_days is None else lookback_days
    warehouse.facts.recover()
    dates = warehouse.stage(raw, as_of, lookback_days, require_identity=is_reconcile)
    write_facts = (
        partial(warehouse.reconcile_facts, dates)
        if is_reconcile
        else warehouse.append_facts
    )
    write_concurrently(
        warehouse.spark, write_facts, partial(warehouse.quarantine_staged, dates)
    )
    return dates


def refresh(
    warehouse: Warehouse,
    raw: DataFrame,
    as_of: datetime | None,
    strategy: Strategy = Strategy.RECONCILE,
    lookback_days: int | None = None,
) -> None:
    """Run :func:`load_facts`, then update the hourly summary."""
    dates = load_facts(warehouse, raw, as_of, strategy, lookback_days)
    if strategy is Strategy.RECONCILE:
        warehouse.reconcile_summary(dates)
    else:
        warehouse.append_summary()


def rebuild(warehouse: Warehouse, raw: DataFrame) -> None:
    """Fully refresh the staging, fact and summary tables from ``raw``, without deduplicating."""
    warehouse.stage(raw)
    write_concurrently(
        warehouse.spark, warehouse.rebuild_from_staging, warehouse.quarantine_staged
    )


def load_delivery(
    warehouse: Warehouse, raw: DataFrame, newest_day: date | None
) -> None:
    """Append all trades from previously unloaded folders without deduplicating, and stage their ``newest_day``."""
    if newest_day is not None:
        warehouse.stage(raw, datetime.combine(newest_day, time.min))
    write_concurrently(
        warehouse.spark,
        lambda: warehouse.add_trades(raw),
        lambda: warehouse.quarantine_raw(raw),
    )


def land_then_refresh(
    records: DataFrame,
    archive_path: str,
    checkpoint_path: str,
    warehouse: Warehouse,
    strategy: Strategy = Strategy.RECONCILE,
    as_of: datetime | None = None,
) -> None:
    """Archive the currently available stream records, then run :func:`refresh` on the archived files."""
    start_landing(records, archive_path, checkpoint_path, every=None).awaitTermination()
    hour_range = as_of and staging_hour_range(as_of, strategy.lookback_days)
    refresh(
        warehouse,
        read_messages(records.sparkSession, archive_path, hour_range),
        as_of,
        strategy,
    )
