"""Tests that trades with pre-1970 or microsecond timestamps (parsed as the year 56971) are not dropped."""

import pytest
from pyspark.sql.functions import unix_date

from tapeworks.functions.times import DAY, HOUR
from tapeworks.plans.refresh import Strategy, refresh
from tapeworks.plans.warehouse import Warehouse
from tapeworks.queries import live, market, quality
from tests.comparison import rows_of
from tests.made_up import (
    BASE_TIME_MS,
    at,
    create_dataframe,
    payload_of,
    trade,
    write_tables,
)

MICROSECOND_TIMESTAMP_TRADE = trade(
    2, 0, e_time=BASE_TIME_MS * 1000, t_time=BASE_TIME_MS * 1000
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    pre_epoch_trades = [
        trade(1, 0, "10", t_time=-BASE_TIME_MS * 1000),
        trade(2, 0, "20", t_time=-25_000),
        trade(3, 0, "30", t_time=-1),
    ]
    stream_records = [
        (row["t"], payload_of(row).encode(), "key", at(0)) for row in pre_epoch_trades
    ]
    output_dir = tmp_path_factory.mktemp("clocks")
    return write_tables(
        output_dir,
        raw_trades=[trade(1, 0), MICROSECOND_TIMESTAMP_TRADE],
        stream_records=stream_records,
    )


@pytest.mark.parametrize(
    ("query", "total", "expected"),
    [
        (quality.ingest_latency, "sum(row_count)", 2),
        (market.traded_value_bars, "sum(trade_count)", 2),
        (market.infer_trade_side, "count(*)", 2),
        (market.approx_distinct_orders, "sum(trade_count)", 4),
        (market.hourly_ohlc, "sum(trade_count)", 2),
        (live.backfill_window_averages, "sum(tick_count)", 2),
        (live.live_prices, "max(avg_price + unix_millis(window_end))", 30),
        (live.live_averages_restart, "sum(tick_count)", 3),
        (live.stream_sliding_average, "sum(tick_count)", 18),
        (live.stream_price_jumps, "sum(price_ratio)", 3.5),
    ],
)
def test_queries_include_trades_with_extreme_timestamps(
    spark, data_dir, query, total, expected
):
    assert query(spark, data_dir).selectExpr(total).first()[0] == expected


def test_epoch_millis_analytics_accept_full_bigint_range(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        raw_trades=[trade(1, 0, e_time=ms, m=None) for ms in (-(2**63), 0, 2**63 - 1)],
    )
    assert market.traded_value_bars(spark, data_dir).first().trade_count == 3
    assert market.infer_trade_side(spark, data_dir).count() == 3


@pytest.mark.parametrize("strategy", Strategy)
def test_refresh_is_idempotent_for_far_future_trade(spark, tmp_path, strategy):
    warehouse = Warehouse(spark, str(tmp_path))
    for _ in range(2):
        refresh(
            warehouse,
            create_dataframe(spark, [trade(1, 0), MICROSECOND_TIMESTAMP_TRADE]),
            at(HOUR),
            strategy,
        )
    assert rows_of(warehouse.facts.read().select(unix_date("event_date"))) == [
        (BASE_TIME_MS // DAY,),
        (BASE_TIME_MS * 1000 // DAY,),
    ]
    assert warehouse.audit_summary().isEmpty()
