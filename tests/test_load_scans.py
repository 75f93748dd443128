"""Tests that loads reuse results from earlier steps to avoid redundant scans and shuffles. All trades are synthetic."""

import re

import pytest
from pyspark.sql.functions import lit

from tapeworks.functions.times import DAY, HOUR
from tapeworks.operators.summary import hourly_summary
from tapeworks.operators.trades import trade_facts
from tapeworks.plans.corrections import apply_corrections
from tapeworks.plans.refresh import load_facts, rebuild, refresh
from tapeworks.plans.warehouse import Warehouse
from tapeworks.session import scoped_settings
from tapeworks.sources import scratch, tables
from tapeworks.sources.parquet import write_parquet
from tapeworks.sources.tables import ParquetTable
from tests.comparison import assert_same_rows, rows_of
from tests.made_up import at, create_dataframe, trade
from tests.test_plans import LARGE_TABLE_CONF

NOON = at(12 * HOUR)
MICROSECOND_TIMESTAMP = 1_735_689_600_000_000


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def searched(monkeypatch):
    """Record the input files scanned by each partition lookup."""
    scanned_files = []
    original_partitions_of = ParquetTable.partitions_of

    def spy_partitions_of(table, df):
        scanned_files.append(df.inputFiles())
        return original_partitions_of(table, df)

    monkeypatch.setattr(ParquetTable, "partitions_of", spy_partitions_of)
    return scanned_files


@pytest.fixture
def written(spark, monkeypatch, capsys):
    """Record the physical plan of each write, with auto-broadcast disabled to simulate large tables."""
    plans = []

    def spy_write_parquet(df, path, *args, **kwargs):
        df.explain()
        plans.append(capsys.readouterr().out)
        write_parquet(df, path, *args, **kwargs)

    for module in (scratch, tables):
        monkeypatch.setattr(module, "write_parquet", spy_write_parquet)
    with scoped_settings(spark, LARGE_TABLE_CONF):
        yield plans


def test_load_finds_partitions_without_scanning_staging(spark, warehouse, searched):
    load_facts(
        warehouse,
        create_dataframe(spark, [trade(1, 0, "5"), trade(2, -HOUR, "n/a")]),
        NOON,
    )
    duplicates = [trade(1, HOUR, "6"), trade(3, 0, None), trade(3, 0, None)]
    null_key_trades = [trade(None, 0), trade(4, 0, s=None), trade(5, 0, e_time=None)]
    load_facts(
        warehouse,
        create_dataframe(spark, [trade(2, -HOUR, "7"), *duplicates, *null_key_trades]),
        NOON,
    )

    assert searched and not any(searched)
    assert rows_of(warehouse.facts.read().select("trade_id", "price_usd")) == [
        (1, 5.0),
        (2, 7.0),
        (3, None),
    ]
    assert (
        rows_of(warehouse.quarantine.read().select("landing_day"))
        == [("2025-01-01",)] * 3
    )


def test_stage_returns_same_dates_as_full_scan(spark, warehouse):
    timestamp_edge_cases = [
        trade(1, 0, e_time=e_time)
        for e_time in (None, -1, MICROSECOND_TIMESTAMP, -MICROSECOND_TIMESTAMP)
    ]
    dates_df = warehouse.stage(
        create_dataframe(spark, [*timestamp_edge_cases, trade(2, -3 * DAY, "n/a")])
    )
    assert {*warehouse.facts.partitions_of(dates_df)} == {
        *warehouse.facts.partitions_of(trade_facts(warehouse.staged()))
    }
    assert sorted(warehouse.quarantine.partitions_of(dates_df)) == [
        "2024-12-29",
        "2025-01-01",
    ]


def test_empty_load_returns_no_dates_and_preserves_existing_rows(spark, warehouse):
    raw_df = create_dataframe(spark, [trade(1, 0), trade(2, 0, "n/a")])
    load_facts(warehouse, raw_df, NOON)
    assert load_facts(warehouse, raw_df, at(9 * DAY)).isEmpty()
    assert load_facts(warehouse, raw_df.filter(lit(False)), NOON).isEmpty()
    assert (warehouse.facts.read().count(), warehouse.quarantine.read().count()) == (
        1,
        1,
    )


def test_refresh_reuses_staged_dates_and_aggregates_before_join(
    spark, warehouse, searched, written
):
    refresh(warehouse, create_dataframe(spark, [trade(1, 0)]), NOON)
    edge_cases = [
        trade(2, 0, None),
        trade(2, 0, None),
        trade(3, HOUR, "NaN", s=""),
        trade(4, 0, s=None),
        trade(None, 0),
    ]
    refresh(warehouse, create_dataframe(spark, edge_cases), NOON)

    staging_scans = [
        files for files in searched if any("/staged_trades/" in file for file in files)
    ]
    assert not staging_scans
    (plan,) = (plan for plan in written if "LeftSemi" in plan and "partial_sum" in plan)
    assert plan.index("LeftSemi") < plan.index("partial_sum")
    assert rows_of(warehouse.summary.read().select("symbol", "trade_count")) == [
        ("", 1),
        ("AAA", 2),
    ]
    assert_same_rows(warehouse.summary.read(), hourly_summary(warehouse.facts.read()))


def test_refresh_preserves_same_day_hours_without_staged_trades(spark, warehouse):
    refresh(warehouse, create_dataframe(spark, [trade(1, 0), trade(2, HOUR)]), NOON)
    load_facts(
        warehouse, create_dataframe(spark, [trade(3, HOUR), trade(4, 2 * HOUR)]), NOON
    )
    refresh(warehouse, create_dataframe(spark, [trade(5, 0)]), NOON)
    refresh(warehouse, create_dataframe(spark, []), NOON)
    assert rows_of(warehouse.summary.read().select("trade_hour", "trade_count")) == [
        (at(0), 2),
        (at(HOUR), 1),
    ]


def test_corrections_reuse_dates_and_compare_only_content_columns(
    spark, warehouse, searched, written
):
    stored_trades = [
        trade(1, 0, None),
        trade(2, HOUR),
        trade(2, HOUR),
        trade(3, 0, "NaN"),
        trade(None, 0),
    ]
    rebuild(warehouse, create_dataframe(spark, stored_trades))
    searched.clear()
    written.clear()
    resent_trades = [
        trade(1, 0, "4", landed_ms=DAY),
        trade(2, 40 * DAY, "7", landed_ms=DAY),
        trade(3, 0, "1", s=None),
    ]
    report_df = apply_corrections(
        warehouse, create_dataframe(spark, [*stored_trades, *resent_trades])
    ).drop("symbol", "total_quantity")

    nan = float("nan")
    assert_same_rows(
        report_df,
        [
            (at(0), 1, 3, nan, nan),
            (at(HOUR), 1, 0, None, 20.0),
            (at(40 * DAY), 1, 2, 14.0, None),
        ],
    )
    assert_same_rows(warehouse.summary.read(), hourly_summary(warehouse.facts.read()))
    assert sum(map(bool, searched)) == 1
    (comparison_plan,) = (plan for plan in written if " AS old#" in plan)
    (scanned_columns,) = re.findall(
        r"FileScan parquet \[([^]]*)\].*/trade_facts", comparison_plan
    )
    assert "price_usd" in scanned_columns and not re.search(
        "trade_side|trade_value_usd|year", scanned_columns
    )
