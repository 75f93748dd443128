"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import DataFrame

from tapeworks.functions.times import DAY, HOUR
from tapeworks.operators.summary import hourly_summary
from tapeworks.operators.trades import (
    filter_recent_landings,
    parse_loadable_trades,
    trade_facts,
)
from tapeworks.queries import all_queries
from tapeworks.session import scoped_settings
from tapeworks.sources.archive import read_messages
from tapeworks.sources.datasets import read_table, restore_archive
from tests.made_up import at

# Disable auto-broadcast to simulate large tables, and print paths and filters without truncation.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "2000",
}

# Queries that reuse an intermediate result in several plan branches, mapped to their source table.
BRANCHING_QUERIES = {
    "alarm_incidents": "health_metrics",
    "alarm_notifications": "health_metrics",
    "lag_trade_impact": "health_metrics",
    "freshness_history": "raw_trades",
    "ingest_latency": "raw_trades",
    "landing_stalls": "raw_trades",
    "smoothed_prices": "raw_trades",
    "trade_id_gaps": "raw_trades",
}


@pytest.fixture
def final_plan(spark, capsys):
    """Provide a function that executes a DataFrame and returns its final adaptive query execution (AQE) plan."""

    def get_final_plan(df: DataFrame) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    with scoped_settings(spark, LARGE_TABLE_CONF):
        yield get_final_plan


@pytest.mark.parametrize(("name", "table"), BRANCHING_QUERIES.items())
def test_branching_queries_scan_once_and_use_equi_joins(
    spark, odd_data, final_plan, name, table
):
    plan = final_plan(all_queries()[name](spark, odd_data))
    assert plan.count(f"{table}.parquet") == 1
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


def test_summary_prunes_columns_and_shuffles_only_partial_aggregates(
    spark, odd_data, final_plan
):
    plan = final_plan(
        hourly_summary(
            trade_facts(
                parse_loadable_trades(read_table(spark, odd_data, "raw_trades"))
            )
        )
    )
    assert (
        "ReadSchema: struct<e_time:bigint,s:string,p:string,q:string,m:boolean>" in plan
    )
    assert "PushedFilters: [IsNotNull(s)]" in plan
    assert (
        plan.count("Exchange") == 1 and "partial_sum" in plan.partition("Exchange")[2]
    )


def test_landing_day_filter_is_pushed_down_to_parquet_scan(spark, odd_data, final_plan):
    plan = final_plan(
        parse_loadable_trades(
            filter_recent_landings(read_table(spark, odd_data, "raw_trades"), at(HOUR))
        )
    )
    assert "EqualTo(year,2025), EqualTo(month,01), EqualTo(day,01)" in plan


def test_landing_day_filter_prunes_archive_partitions(spark, odd_data, final_plan):
    plan = final_plan(
        filter_recent_landings(
            read_messages(spark, restore_archive(spark, odd_data)), at(-DAY)
        )
    )
    assert re.search(r"PartitionFilters: \[[^]]*\(day#\d+ = 31\)", plan)
