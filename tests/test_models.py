"""Tests that the models beat naive baselines on held-out data, are deterministic and have no target leakage."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, unix_millis

from tapeworks.functions.times import HOUR, MINUTE
from tapeworks.models.activity import forecast_activity
from tapeworks.models.baselines import learn_thresholds, score_trading_hours
from tapeworks.models.profiles import trading_profiles
from tapeworks.models.trade_side import infer_sides
from tapeworks.operators.trades import market_trades, parse_valued_trades
from tapeworks.queries import health, market
from tapeworks.queries.sql import load_shared_subquery
from tapeworks.schemas import HEALTH_METRICS_SCHEMA
from tapeworks.sources.datasets import read_table
from tests.comparison import assert_same_rows, rows_of, run_sql
from tests.made_up import BASE_TIME, BASE_TIME_MS, at, create_dataframe, trade

HOURLY_COUNTS_SQL = """
    WITH counts AS (SELECT s, date_trunc('hour', epoch_ms(e_time)) AS start, count(*) AS n FROM raw_trades GROUP BY ALL)
    SELECT grid.s, slot, coalesce(now.n, 0), coalesce(before.n, 0)
    FROM (SELECT DISTINCT s, TIMESTAMP '2025-01-01' + to_hours(unnest(range(24))) AS slot
          FROM counts WHERE s IS NOT NULL AND start < TIMESTAMP '2025-01-01') AS grid
    LEFT JOIN counts AS now ON now.s = grid.s AND now.start = slot
    LEFT JOIN counts AS before ON before.s = grid.s AND before.start = slot - INTERVAL 1 HOUR"""
HELD_OUT_TRADES_SQL = f"""
    SELECT symbol, trade_id, e_time, if(m IS NULL, NULL, trade_side) FROM ({load_shared_subquery("market_trades")})
    WHERE m IS NULL OR event_timestamp >= TIMESTAMP '2025-01-01'"""
SYMBOL_FEATURES_SQL = f"""
    SELECT symbol, ln(count(*)), avg(ln(trade_value_usd)), ln(max(price_usd) / min(price_usd))
    FROM ({load_shared_subquery("facts")})
    WHERE price_usd > 0 AND isfinite(price_usd) AND quantity > 0 AND isfinite(quantity)
    GROUP BY symbol HAVING count(*) >= 20"""


@pytest.fixture(params=["sf0.001", "sf0.01"])
def data_dir(request, sample_data) -> str:
    return str(sample_data / request.param)


@pytest.fixture
def raw(spark, sample_data):
    return read_table(spark, str(sample_data / "sf0.001"), "raw_trades")


def test_forecasts_beat_previous_hour_baseline(spark, data_dir):
    forecasts = rows_of(market.hourly_activity_forecast(spark, data_dir))
    assert_same_rows(
        [row[:4] for row in forecasts], run_sql(data_dir, HOURLY_COUNTS_SQL)
    )
    actual, previous, predicted = np.log1p([row[2:] for row in forecasts]).T
    assert np.mean((predicted - actual) ** 2) < 0.8 * np.mean((previous - actual) ** 2)


def test_forecasts_do_not_depend_on_current_or_future_hours(raw):
    def forecast_until_noon(messages_df):
        forecasts_df = forecast_activity(messages_df, BASE_TIME.date()).filter(
            unix_millis("trade_hour") <= BASE_TIME_MS + 12 * HOUR
        )
        return rows_of(forecasts_df.drop("actual_count"))

    assert forecast_until_noon(raw) == forecast_until_noon(
        raw.filter(col("e_time") < BASE_TIME_MS + 12 * HOUR).repartition(5)
    )


def test_inferred_sides_beat_majority_class_baseline(spark, data_dir):
    predictions = rows_of(market.infer_trade_side(spark, data_dir))
    assert_same_rows(
        [row[:4] for row in predictions], run_sql(data_dir, HELD_OUT_TRADES_SQL)
    )
    assert all(
        0 <= probability <= 1 and (probability >= 0.5) == (side == "SELL")
        for *_, probability, side in predictions
    )
    labeled_predictions = [
        (label, predicted) for *_, label, _, predicted in predictions if label
    ]
    majority_count = max(Counter(label for label, _ in labeled_predictions).values())
    assert sum(
        label == predicted for label, predicted in labeled_predictions
    ) > majority_count + 0.15 * len(labeled_predictions)


def test_inferred_sides_do_not_depend_on_held_out_labels_or_order_ids(raw):
    def predict_sides(messages_df):
        return rows_of(
            infer_sides(market_trades(messages_df), BASE_TIME).drop("known_side")
        )

    flipped_df = raw.drop("a", "b").withColumn(
        "m", col("m") != (col("e_time") >= BASE_TIME_MS)
    )
    assert predict_sides(raw) == predict_sides(flipped_df.repartition(5))


def test_clusters_are_compact_and_converged(spark, data_dir):
    profiles = rows_of(market.symbol_clusters(spark, data_dir))
    assert_same_rows(
        [row[:4] for row in profiles], run_sql(data_dir, SYMBOL_FEATURES_SQL)
    )
    assert_cluster_quality(profiles)


def test_clusters_of_many_symbols_do_not_depend_on_partitioning(spark):
    rng = random.Random(8)
    sizes = {f"S{i}": rng.lognormvariate(0, 2) for i in range(5000)}
    trades = [
        (symbol, rng.uniform(1, 9), size)
        for symbol, size in sizes.items()
        for _ in range(2)
    ]
    trades_df = create_dataframe(
        spark, trades, "symbol string, price_usd double, quantity double"
    )
    profiles = rows_of(trading_profiles(trades_df, min_trades=2))
    assert_cluster_quality(profiles)
    assert_same_rows(trading_profiles(trades_df.repartition(3), min_trades=2), profiles)


def test_outliers_among_identical_symbols_form_singleton_clusters(spark):
    outlier_sizes = {7: 10.0, 15_000: 1000.0, 29_999: 1e6}
    trades = [(f"S{i}", 1.0, outlier_sizes.get(i, 1.0)) for i in range(30_000)]
    profiles_df = trading_profiles(
        create_dataframe(
            spark, trades, "symbol string, price_usd double, quantity double"
        ),
        min_trades=1,
    )
    assert rows_of(profiles_df.groupBy("cluster").count().select("count")) == [
        (1,),
        (1,),
        (1,),
        (29_997,),
    ]


def assert_cluster_quality(profiles):
    features = np.array([row[1:4] for row in profiles])
    clusters = np.array([row[4] for row in profiles])
    scaled_features = (features - features.mean(axis=0)) / np.where(
        np.ptp(features, axis=0), features.std(axis=0), np.inf
    )
    assert set(clusters) == {0, 1, 2, 3}
    centroids = [
        scaled_features[clusters == cluster].mean(axis=0) for cluster in range(4)
    ]
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == clusters).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(scaled_features)), clusters].sum()
        <= 0.6 * (scaled_features**2).sum()
    )


def test_identical_symbols_share_a_cluster(spark):
    trades_df = parse_valued_trades(
        create_dataframe(spark, [trade(1, 0, s=symbol) for symbol in "AB" * 20])
    )
    assert rows_of(trading_profiles(trades_df).select("cluster")) == [(0,), (0,)]


def test_flags_only_hours_with_injected_anomalies(spark):
    rng = random.Random(9)
    anomalies_by_hour = {10: {"q": "500"}, 20: {"m": True}}
    trades = [
        trade(
            n,
            hour * HOUR + n,
            f"{rng.uniform(99, 101):.2f}",
            **{"m": n % 6 == 0, **anomalies_by_hour.get(hour, {})},
        )
        for hour in range(48)
        for n in range(rng.randrange(25, 35))
    ]
    trades += [
        trade(99, 30 * HOUR, "160"),
        trade(1, 0, s="NEW"),
        trade(2, HOUR, s="NEW", q="9000"),
    ]
    unusual_df = score_trading_hours(
        market_trades(create_dataframe(spark, trades))
    ).filter("is_unusual")
    expected = [
        (at(10 * HOUR), "volume"),
        (at(20 * HOUR), "buy_ratio"),
        (at(30 * HOUR), "range"),
    ]
    assert rows_of(unusual_df.select("trade_hour", "main_reason")) == expected


def test_learned_thresholds_cover_held_out_samples_and_warn_before_fixed_limits(spark):
    rng = random.Random(10)
    lags = [rng.lognormvariate(6, 0.5) for _ in range(1000)]
    history = lags[:500] + [20_000.0] * 10 + [90_000.0] * 5
    samples = [
        ("consumer_lag_ms", "main", at(n * MINUTE), value)
        for n, value in enumerate(history)
    ]
    samples += [
        ("failed_runs", "main", at(n * MINUTE), float(n == 0)) for n in range(50)
    ]
    lag_limits, failure_limits = (
        learn_thresholds(create_dataframe(spark, samples, HEALTH_METRICS_SCHEMA))
        .orderBy("metric")
        .collect()
    )

    assert (
        np.mean(
            [
                lag_limits.lower_limit <= value <= lag_limits.upper_limit
                for value in lags[500:]
            ]
        )
        > 0.97
    )
    assert lag_limits.upper_limit < 20_000 < lag_limits.fixed_limit
    assert lag_limits.beyond_fixed_limit == 5 and 10 <= lag_limits.early_warnings <= 15
    assert (
        failure_limits.lower_limit,
        failure_limits.upper_limit,
        failure_limits.outside_band,
    ) == (0, 0, 1)


def test_models_cover_all_edge_case_rows(spark, odd_data):
    forecasts = rows_of(market.hourly_activity_forecast(spark, odd_data))
    assert_same_rows(
        [row[:4] for row in forecasts], run_sql(odd_data, HOURLY_COUNTS_SQL)
    )
    assert all(0 <= row[4] < np.inf for row in forecasts)
    sides = rows_of(market.infer_trade_side(spark, odd_data))
    assert_same_rows([row[:4] for row in sides], run_sql(odd_data, HELD_OUT_TRADES_SQL))
    assert_same_rows(
        market.symbol_clusters(spark, odd_data).drop("cluster"),
        run_sql(odd_data, SYMBOL_FEATURES_SQL),
    )

    hours_sql = f"SELECT symbol, trade_hour, count(*) FROM ({load_shared_subquery('market_trades')}) GROUP BY ALL"
    scored_df = market.unusual_trading_hours(spark, odd_data).filter("score >= 0")
    assert_same_rows(
        scored_df.select("symbol", "trade_hour", "trade_count"),
        run_sql(odd_data, hours_sql),
    )
    series_sql = f"SELECT metric, resource, count(*), quantile_disc(value, 0.5) FROM ({load_shared_subquery('samples')})"
    limits = rows_of(health.learned_alarm_limits(spark, odd_data))
    assert_same_rows(
        [row[:4] for row in limits], run_sql(odd_data, f"{series_sql} GROUP BY ALL")
    )
