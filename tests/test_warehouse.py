"""Tests for the batch pipeline, using seven trades on which the append and reconcile strategies differ."""

import shutil

import pytest

from tapeworks.functions.times import DAY, HOUR, MINUTE
from tapeworks.operators.candles import hourly_candles
from tapeworks.operators.summary import hourly_summary
from tapeworks.operators.trades import parse_loadable_trades
from tapeworks.plans.backfill import backfill_facts
from tapeworks.plans.corrections import apply_corrections
from tapeworks.plans.refresh import Strategy, load_facts, rebuild, refresh
from tapeworks.plans.warehouse import Warehouse
from tapeworks.schemas import ARCHIVE_OBJECTS_SCHEMA
from tapeworks.sources.tables import ParquetTable
from tests.comparison import assert_same_rows, rows_of
from tests.made_up import at, create_dataframe, payload_of, trade

TRADES = [
    trade(1, 400, "102"),
    trade(2, 10 * MINUTE + 100, "100", q="2", m=True),
    trade(3, 10 * MINUTE + 900, "104", q="0.5"),
    trade(4, HOUR - 1, "101", q="0.5", m=None),
    trade(5, HOUR, "110", m=True),
    trade(6, 5 * MINUTE, "10", q="0", s="BBB"),
    trade(7, 6 * MINUTE, "1", s=None),
]
EXPECTED_FULL_SUMMARY = [
    (
        "AAA",
        at(0),
        4,
        4.0,
        404.5,
        101.75,
        100.0,
        104.0,
        100.0,
        104.0,
        4.0,
        1.5,
        2.0,
        0.375,
    ),
    (
        "AAA",
        at(HOUR),
        1,
        1.0,
        110.0,
        110.0,
        110.0,
        110.0,
        110.0,
        110.0,
        0.0,
        0.0,
        1.0,
        0.0,
    ),
    ("BBB", at(0), 1, 0.0, 0.0, 10.0, 10.0, 10.0, 10.0, 10.0, 0.0, 0.0, 0.0, 0.0),
]
NOON = at(12 * HOUR)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def read_fact_trade_ids(warehouse):
    return [
        trade_id for (trade_id,) in rows_of(warehouse.facts.read().select("trade_id"))
    ]


def read_summary_measures(warehouse):
    return warehouse.summary.read().drop("summary_id", "trade_month")


def get_failed_checks(warehouse):
    return rows_of(warehouse.check().filter("NOT passed").drop("passed"))


def test_rebuild_overwrites_existing_data(spark, warehouse):
    rebuild(warehouse, create_dataframe(spark, [trade(99, -40 * DAY)]))
    rebuild(warehouse, create_dataframe(spark, TRADES))
    assert read_fact_trade_ids(warehouse) == [1, 2, 3, 4, 5, 6]
    assert_same_rows(read_summary_measures(warehouse), EXPECTED_FULL_SUMMARY)


def test_hourly_candles_open_and_close_in_trade_order(spark):
    candles_df = hourly_candles(
        parse_loadable_trades(create_dataframe(spark, TRADES[:4]))
    )
    assert rows_of(candles_df.select("open_price_usd", "close_price_usd")) == [
        (102.0, 101.0)
    ]


def test_append_strategy_drops_late_trades_and_duplicates_last_hour(spark, warehouse):
    refresh(warehouse, create_dataframe(spark, TRADES[:2]), NOON, Strategy.APPEND)
    initial_files = set(warehouse.facts.read().inputFiles())
    refresh(warehouse, create_dataframe(spark, TRADES), NOON, Strategy.APPEND)

    assert read_fact_trade_ids(warehouse) == [1, 2, 4, 5]
    assert initial_files < set(warehouse.facts.read().inputFiles())
    hourly_df = read_summary_measures(warehouse).select("trade_hour", "total_quantity")
    assert rows_of(hourly_df) == [(at(0), 2.5), (at(0), 3.0), (at(HOUR), 1.0)]
    assert get_failed_checks(warehouse) == [("summary", "summary_id", "unique", 1)]
    assert rows_of(warehouse.audit_summary()) == [("AAA", at(0), 2, 4, 3, "repeated")]

    load_facts(warehouse, create_dataframe(spark, TRADES), NOON, Strategy.APPEND)
    assert read_fact_trade_ids(warehouse) == [1, 2, 4, 5]


def test_append_strategy_loads_new_trades_without_high_water_mark(spark, warehouse):
    null_time_trade = trade(1, 0, e_time=None)
    for raw_trades in ([], [null_time_trade], [null_time_trade, trade(2, 0)]):
        load_facts(
            warehouse, create_dataframe(spark, raw_trades), NOON, Strategy.APPEND
        )
    assert read_fact_trade_ids(warehouse) == [1, 2]


def test_reconcile_strategy_matches_full_rebuild_and_is_idempotent(spark, warehouse):
    redelivered_trade = trade(2, 30 * DAY, "999", landed_ms=2 * HOUR)
    refresh(warehouse, create_dataframe(spark, TRADES[:2]), NOON)
    for _ in range(2):
        refresh(
            warehouse,
            create_dataframe(spark, [*TRADES[2:], *TRADES[2:], redelivered_trade]),
            NOON,
        )
        assert read_fact_trade_ids(warehouse) == [1, 2, 3, 4, 5, 6]
        assert_same_rows(read_summary_measures(warehouse), EXPECTED_FULL_SUMMARY)
    # Staging is not deduplicated, so the four duplicate trades fail only its uniqueness check.
    assert get_failed_checks(warehouse) == [("staging", "trade_id", "unique", 4)]


def test_refresh_rewrites_only_month_partitions_with_changed_hours(spark, warehouse):
    def list_summary_files(month):
        return warehouse.summary.read([month]).inputFiles()

    raw_trades = [
        trade(8, -HOUR, "0.1"),
        trade(9, -HOUR, "NaN", s="BBB"),
        trade(10, -HOUR, None, s="CCC"),
        *TRADES,
    ]
    refresh(warehouse, create_dataframe(spark, raw_trades), NOON)
    december_files = list_summary_files("2024-12-01")
    january_files = list_summary_files("2025-01-01")
    refresh(warehouse, create_dataframe(spark, raw_trades), NOON)
    assert (list_summary_files("2024-12-01"), list_summary_files("2025-01-01")) == (
        december_files,
        january_files,
    )
    refresh(warehouse, create_dataframe(spark, [*raw_trades, trade(11, 0)]), NOON)
    assert (
        list_summary_files("2024-12-01") == december_files
        and list_summary_files("2025-01-01") != january_files
    )
    assert_same_rows(warehouse.summary.read(), hourly_summary(warehouse.facts.read()))


def test_corrected_row_is_removed_from_quarantine(spark, warehouse):
    rebuild(
        warehouse, create_dataframe(spark, [trade(1, -DAY, "n/a"), trade(2, 0, "n/a")])
    )
    rebuild(
        warehouse, create_dataframe(spark, [trade(1, -DAY, "n/a"), trade(2, 0, "5")])
    )
    assert rows_of(warehouse.quarantine.read().select("landing_day")) == [
        ("2024-12-31",)
    ]
    warehouse.rebuild_facts(
        create_dataframe(spark, [trade(1, -DAY, "4"), trade(2, 0, "5")])
    )
    assert warehouse.quarantine.read().isEmpty() and read_fact_trade_ids(warehouse) == [
        1,
        2,
    ]


def test_corrections_move_trades_delete_empty_hours_and_recover_from_crash(
    spark, warehouse, monkeypatch
):
    def fail_upsert(*_args, **_kwargs):
        raise OSError("power cut")

    corrections = [
        trade(5, 40 * DAY, "120", landed_ms=3 * HOUR),
        trade(1, 900, "102", landed_ms=3 * HOUR),
    ]
    raw_df = create_dataframe(spark, [*TRADES, *corrections])
    refresh(warehouse, raw_df, None)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(ParquetTable, "upsert", fail_upsert)
        apply_corrections(warehouse, raw_df)
    restated_df = apply_corrections(warehouse, raw_df).drop(
        "symbol", "total_quantity", "previous_volume_usd"
    )
    assert rows_of(restated_df) == [(at(HOUR), 1, 0, None), (at(40 * DAY), 1, 1, 120.0)]
    assert read_fact_trade_ids(warehouse) == [1, 2, 3, 4, 5, 6]
    assert_same_rows(warehouse.summary.read(), hourly_summary(warehouse.facts.read()))

    files_before = (
        warehouse.facts.read().inputFiles(),
        warehouse.summary.read().inputFiles(),
    )
    assert apply_corrections(warehouse, raw_df).isEmpty()
    assert (
        warehouse.facts.read().inputFiles(),
        warehouse.summary.read().inputFiles(),
    ) == files_before


def test_rerun_recovers_from_crash_between_fact_and_summary_writes(spark, warehouse):
    refresh(warehouse, create_dataframe(spark, [trade(9, 9 * DAY), *TRADES[:1]]), None)
    load_facts(warehouse, create_dataframe(spark, TRADES), NOON)
    refresh(warehouse, create_dataframe(spark, TRADES), NOON)
    assert read_fact_trade_ids(warehouse) == [1, 2, 3, 4, 5, 6, 9]
    assert_same_rows(warehouse.summary.read(), hourly_summary(warehouse.facts.read()))


def test_rerun_rebuilds_summary_partition_lost_in_interrupted_overwrite(
    spark, warehouse
):
    refresh(
        warehouse,
        create_dataframe(spark, [trade(8, -DAY), trade(9, 9 * DAY), *TRADES]),
        None,
    )
    shutil.rmtree(f"{warehouse.summary.path}/trade_month=2025-01-01")
    refresh(warehouse, create_dataframe(spark, TRADES), NOON)
    assert_same_rows(warehouse.summary.read(), hourly_summary(warehouse.facts.read()))


def test_audit_detects_stale_summary(spark, warehouse):
    warehouse.rebuild_summary(
        create_dataframe(
            spark, [TRADES[0], TRADES[5], trade(9, 0, s="GONE", e_time=None)]
        )
    )
    warehouse.rebuild_facts(create_dataframe(spark, TRADES))
    findings_df = warehouse.audit_summary().select("symbol", "trade_hour", "finding")
    assert rows_of(findings_df) == [
        ("AAA", at(0), "miscounted"),
        ("AAA", at(HOUR), "missing"),
        ("GONE", None, "orphan"),
    ]


def test_load_overwrites_staging_and_retains_quarantined_rows(spark, warehouse):
    raw_df = create_dataframe(
        spark,
        [
            trade(1, -DAY),
            trade(2, -DAY, "n/a"),
            trade(None, 0),
            trade(4, 0, e_time=None),
            TRADES[-1],
        ],
    )
    for as_of in (at(-DAY), NOON, NOON):
        load_facts(warehouse, raw_df, as_of, lookback_days=0)
    warehouse.register_views()

    assert spark.sql("SELECT * FROM staged_trades").isEmpty()
    rejected_df = spark.sql(
        "SELECT error_type, get_json_object(payload, '$.t') FROM quarantined_trades"
    )
    expected = [
        ("bad_number", "2"),
        ("missing_id", None),
        ("missing_symbol", "7"),
        ("missing_time", "4"),
    ]
    assert rows_of(rejected_df) == expected


def test_backfill_inserts_earliest_delivery_and_is_idempotent(spark, warehouse):
    rebuild(warehouse, create_dataframe(spark, [trade(1, 0, "1")]))
    earliest_payloads = "".join(
        map(payload_of, [trade(1, 0, "5"), trade(2, 0, "7"), trade(2, 0, "6")])
    )
    archive_df = create_dataframe(
        spark,
        [
            ("errors/z", at(0), earliest_payloads),
            ("raw/a", at(1), payload_of(trade(2, 0))),
        ],
        ARCHIVE_OBJECTS_SCHEMA,
    )

    assert rows_of(
        backfill_facts(warehouse, archive_df).select("trade_id", "object_key")
    ) == [(2, "errors/z")]
    assert backfill_facts(warehouse, archive_df, update_summary=True).isEmpty()
    assert rows_of(warehouse.facts.read().select("trade_id", "price_usd")) == [
        (1, 1.0),
        (2, 7.0),
    ]
    assert rows_of(read_summary_measures(warehouse).select("trade_count")) == [(2,)]
