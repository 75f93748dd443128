"""Tests that approximate results stay within their documented error bounds."""

import logging
import random
from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tapeworks.functions.times import DAY, HOUR
from tapeworks.operators.peers import find_correlated_peers
from tapeworks.operators.sketches import (
    estimate_frequent_sizes,
    estimate_distinct_orders,
)
from tapeworks.queries import market
from tapeworks.queries.sql import load_shared_subquery
from tests.comparison import rows_of, run_sql
from tests.made_up import create_dataframe

RETURNS_SCHEMA = "symbol string, hour_ms bigint, log_return double"


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, sample_data, odd_data) -> str:
    return odd_data if request.param == "odd" else str(sample_data / "sf0.1")


def test_value_quantiles_are_within_rank_error(spark, data_dir):
    exact_sql = f"""SELECT symbol, list(trade_value_usd ORDER BY trade_value_usd) FROM ({load_shared_subquery("facts")})
                WHERE price_usd > 0 AND isfinite(price_usd) AND quantity > 0 AND isfinite(quantity) GROUP BY ALL"""
    values_by_symbol = dict(rows_of(run_sql(data_dir, exact_sql)))
    for (
        symbol,
        count,
        min_value,
        *quantiles,
        max_value,
    ) in market.approx_trade_value_quantiles(spark, data_dir).collect():
        values = values_by_symbol.pop(symbol)
        assert (count, min_value, max_value) == (len(values), values[0], values[-1])
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert any(
                abs(rank - probability * count) <= 0.002 * count + 1 for rank in ranks
            )
    assert not values_by_symbol


def test_distinct_order_counts_are_within_five_percent(spark, data_dir):
    exact_sql = """SELECT s, period, count(*), count(DISTINCT b), count(DISTINCT a)
               FROM (SELECT *, unnest([strftime(epoch_ms(e_time), '%Y-%m-%d'), 'all']) AS period FROM raw_trades)
               WHERE s IS NOT NULL AND e_time IS NOT NULL GROUP BY ALL"""
    estimates = rows_of(market.approx_distinct_orders(spark, data_dir))
    for actual, expected in zip(
        estimates, rows_of(run_sql(data_dir, exact_sql)), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05)


def test_multi_day_orders_are_counted_once_overall(spark):
    id_col = col("id")
    messages_df = spark.range(600_000).withColumns(
        {
            "s": lit("AAA"),
            "e_time": id_col % 3 * DAY,
            "b": id_col % 200_000,
            "a": lit(None).cast("bigint"),
        }
    )
    overall = estimate_distinct_orders(messages_df).filter("period = 'all'").first()
    assert (overall.buy_orders, overall.sell_orders) == pytest.approx(
        (200_000, 0), rel=0.03
    )


def assert_frequent_sizes_found(actual, exact_counts):
    totals = Counter()
    for (symbol, _), count in exact_counts.items():
        totals[symbol] += count
    for symbol, quantity, estimate, total in actual:
        assert total == totals[symbol]
        assert exact_counts[symbol, quantity] >= 0.01 * total
        assert abs(estimate - exact_counts[symbol, quantity]) <= 0.01 * total
    assert {
        key for key, count in exact_counts.items() if count >= 0.02 * totals[key[0]]
    } <= {row[:2] for row in actual}


def test_finds_all_frequent_sizes(spark, data_dir):
    sizes_sql = f"""SELECT symbol, quantity FROM ({load_shared_subquery("raw_numbers")})
                WHERE symbol IS NOT NULL AND quantity > 0 AND isfinite(quantity)"""
    exact_counts = Counter(
        zip(*run_sql(data_dir, sizes_sql).to_pydict().values(), strict=True)
    )
    assert_frequent_sizes_found(
        rows_of(market.approx_common_trade_sizes(spark, data_dir)), exact_counts
    )


def test_finds_frequent_sizes_in_long_tailed_data(spark):
    rng = random.Random(6)
    sizes = [1.0] * 1000 + [2.0] * 499 + [3 + rng.random() for _ in range(48_501)]
    trades = [("AAA", size) for size in sizes]
    actual = rows_of(
        estimate_frequent_sizes(
            create_dataframe(
                spark, trades, "symbol string, quantity double"
            ).repartition(7)
        )
    )
    assert_frequent_sizes_found(actual, Counter(trades))


def compute_correlation_gaps(actual, returns):
    """Assert that each reported correlation is correct and return its gap to the symbol's highest correlation."""
    hour_to_index = {
        hour: index for index, hour in enumerate({hour for _, hour, _ in returns})
    }
    returns_by_symbol = {}
    for symbol, hour, value in returns:
        returns_by_symbol.setdefault(symbol, {})[hour_to_index[hour]] = value
    symbols = sorted(
        symbol
        for symbol, values in returns_by_symbol.items()
        if len(values) >= 10 and len(set(values.values())) > 1
    )
    correlations = np.corrcoef(
        [
            [
                returns_by_symbol[symbol].get(index, 0.0)
                for index in range(len(hour_to_index))
            ]
            for symbol in symbols
        ]
    )
    np.fill_diagonal(correlations, -np.inf)

    assert [row[:2] for row in actual] == [
        (symbol, len(returns_by_symbol[symbol])) for symbol in symbols
    ]
    expected = [
        row[symbols.index(peer)]
        for row, (_, _, peer, _) in zip(correlations, actual, strict=True)
    ]
    assert [correlation for *_, correlation in actual] == pytest.approx(
        expected, abs=1e-9
    )
    return correlations.max(axis=1) - expected


def test_peer_correlations_are_within_tolerance_of_best(spark, data_dir):
    returns = rows_of(run_sql(data_dir, load_shared_subquery("hourly_returns")))
    assert (
        compute_correlation_gaps(
            rows_of(market.approx_correlated_peers(spark, data_dir)), returns
        ).max()
        <= 0.05
    )


def test_hashing_finds_near_optimal_peers_among_many_symbols(spark):
    rng = np.random.default_rng(7)
    sectors = rng.standard_normal((60, 24))
    series = [
        *(sectors[i % 60] + rng.standard_normal(24) * 0.5 for i in range(360)),
        *rng.standard_normal((60, 24)),
        *[sectors[0]] * 200,
    ]
    returns = [
        (f"S{n}", hour * HOUR, float(value))
        for n, row in enumerate(series)
        for hour, value in enumerate(row)
    ]
    actual = rows_of(
        find_correlated_peers(
            create_dataframe(spark, returns, RETURNS_SCHEMA), tile_size=32
        )
    )
    assert (compute_correlation_gaps(actual, returns) <= 0.05).mean() >= 0.98


def test_peer_search_avoids_all_pairs_comparison_for_uncorrelated_symbols(
    spark, caplog
):
    caplog.set_level(logging.INFO, "tapeworks")
    series = np.random.default_rng(8).standard_normal((2000, 24))
    returns = [
        (f"S{n}", hour * HOUR, float(value))
        for n, row in enumerate(series)
        for hour, value in enumerate(row)
    ]
    actual = rows_of(
        find_correlated_peers(
            create_dataframe(spark, returns, RETURNS_SCHEMA), tile_size=32
        )
    )
    assert (compute_correlation_gaps(actual, returns) <= 0.05).mean() >= 0.9
    assert caplog.records[-1].args[-1] < 2000**2 / 3


def test_single_symbol_has_no_peer(spark):
    assert find_correlated_peers(
        create_dataframe(
            spark,
            [("AAA", hour * HOUR, hour / 100) for hour in range(12)],
            RETURNS_SCHEMA,
        )
    ).isEmpty()
