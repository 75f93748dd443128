"""Backfill trades that were delivered as files but are missing from the fact table."""

from pyspark.sql import DataFrame

from tapeworks.operators.codec import explode_payloads, decode_messages
from tapeworks.operators.relational import first_row_per_key
from tapeworks.operators.trades import (
    STAGED_COLUMNS,
    TRADE_KEY,
    parse_loadable_trades,
    trade_facts,
)
from tapeworks.plans.warehouse import Warehouse
from tapeworks.schemas import LANDING_PARTITION_COLUMNS
from tapeworks.sources.archive import with_landing_partition
from tapeworks.sources.scratch import materialize

_DELIVERY_ORDER = ("written_at", "object_key", "position")


def backfill_facts(
    warehouse: Warehouse, objects: DataFrame, update_summary: bool = False
) -> DataFrame:
    """Insert the trades in ``objects`` that are not yet stored, keeping the earliest delivery of each.

    The backfill is idempotent and leaves existing facts unchanged. Returns the inserted facts with
    their source ``object_key``. ``update_summary`` recomputes the hourly summary for all delivered
    trades, not just the inserted ones, so that a retry completes an interrupted run.
    """
    warehouse.facts.recover()
    # Body sizes can be heavily skewed, so rebalance before parsing.
    payloads = explode_payloads(
        with_landing_partition(objects.hint("rebalance")), "body"
    )
    valid_trades = parse_loadable_trades(
        decode_messages(payloads, "payload"), require_identity=True
    )
    delivered_trades = materialize(
        first_row_per_key(
            valid_trades.select(*STAGED_COLUMNS, *_DELIVERY_ORDER),
            TRADE_KEY,
            _DELIVERY_ORDER,
        )
    )
    missing_trades = delivered_trades.join(
        warehouse.stored_keys(delivered_trades), list(TRADE_KEY), "left_anti"
    )
    new_facts = materialize(
        trade_facts(missing_trades, *LANDING_PARTITION_COLUMNS, "object_key")
    )
    warehouse.facts.append(warehouse.facts.rebalanced(new_facts.drop("object_key")))
    if update_summary:
        warehouse.resummarise(trade_facts(delivered_trades))
    return new_facts
