"""Check that skew-safe operators match their single-task reference implementations."""

import math
import random
from collections import Counter, defaultdict
from itertools import groupby
from unittest import mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lag,
    row_number,
    size,
    spark_partition_id,
    when,
)

from tapeworks.functions.times import DAY
from tapeworks.operators import components
from tapeworks.operators.components import (
    component_labels,
    component_sizes,
    find_local_components,
)
from tapeworks.operators.ordered import (
    order_statistics,
    percentile_rank,
    with_preceding_max,
    with_preceding_sum,
    with_row_index,
    with_previous_row,
)
from tapeworks.operators.price_series import exponential_smoothing
from tapeworks.operators.relational import (
    ROWS_PER_TASK,
    broadcast_if_small,
    salted_join,
    repeat_rows,
)
from tapeworks.operators.ticks import WINDOW_MS
from tapeworks.operators.trades import market_trades
from tapeworks.operators.value_bars import build_segments, build_value_bars
from tapeworks.queries import market
from tapeworks.queries.sql import load_shared_subquery
from tapeworks.session import scoped_settings
from tapeworks.sources.datasets import read_table
from tests.comparison import assert_same_rows, rows_of, run_sql
from tests.made_up import at, create_dataframe

SMALL_TASK_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.mark.parametrize("keys", [["key"], []])
def test_blocked_windows_match_native_window_functions(spark, keys):
    rng = random.Random(1)
    steps = rng.sample(range(999), 150)
    rows = [
        (rng.choice("aaab"), step, rng.choice([None, rng.randrange(999)]))
        for step in steps
    ]
    df = create_dataframe(spark, rows, "key string, step bigint, value bigint")
    block = floor(col("step") / 25)
    window = Window.partitionBy(*keys).orderBy("step")

    lag_df = with_previous_row(df, keys, "step", block, ["value"]).select(
        "step", "previous.value"
    )
    assert_same_rows(lag_df, df.select("step", lag("value").over(window)))
    max_df = with_preceding_max(df, keys, "step", block, "peak", col("value")).select(
        "step", "peak"
    )
    assert_same_rows(
        max_df,
        df.select(
            "step",
            F.max("value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        ),
    )
    index_df = with_row_index(df, keys, "step", block, "position").select(
        "step", "position"
    )
    assert_same_rows(index_df, df.select("step", row_number().over(window) - 1))
    sum_df = with_preceding_sum(df, keys, "step", block, "total", col("step")).select(
        "step", "total"
    )
    assert_same_rows(
        sum_df, df.select("step", F.sum("step").over(window) - col("step"))
    )


def test_repeat_rows_assigns_contiguous_indexes(spark):
    counts = [0, 1, ROWS_PER_TASK, 2 * ROWS_PER_TASK + 1]
    repeated_df = repeat_rows(
        create_dataframe(spark, zip(counts), "times bigint"), col("times"), "number"
    )
    totals_df = repeated_df.groupBy("times").agg(F.count("*"), F.sum("number"))
    assert rows_of(totals_df) == [
        (count, count, count * (count - 1) // 2) for count in counts[1:]
    ]


def test_order_statistics_match_full_sort(spark):
    rng = random.Random(2)
    groups = {
        "single": [3.0],
        "tight": [100 + rng.random() / 1000 for _ in range(200)],
        "copies": [7.0] * 90 + [1.0, 9.0] * 5,
        "wide": [
            rng.choice([-1, 0, 1]) * 10.0 ** rng.randrange(-320, 308)
            for _ in range(301)
        ],
    }
    percentiles = (0, 1, 25, 50, 95, 100)
    df = create_dataframe(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key string, x double",
    )
    expected = [
        (
            key,
            len(values),
            *(
                sorted(values)[max(-(-len(values) * percent // 100), 1) - 1]
                for percent in percentiles
            ),
        )
        for key, values in groups.items()
    ]
    ranks = {f"p{percent}": percentile_rank(percent) for percent in percentiles}
    assert rows_of(order_statistics(df, ["key"], "x", **ranks)) == rows_of(expected)


def test_salted_join_spreads_hot_key_across_tasks(spark):
    df = spark.range(0, 3000, numPartitions=16).select(
        when(col("id") % 3 > 0, -1).otherwise(col("id"))
    )
    df = df.toDF("key")
    key_counts_df = df.groupBy("key").agg(F.count("*").alias("size"))
    with scoped_settings(spark, SMALL_TASK_CONF):
        joined_df = salted_join(df, key_counts_df, ["key"], "size", rows_per_task=100)
        rows_with_task = rows_of(joined_df.withColumn("task", spark_partition_id()))
    assert_same_rows([row[:2] for row in rows_with_task], df.join(key_counts_df, "key"))
    assert (
        max(Counter(task for key, _, task in rows_with_task if key == -1).values())
        < 1000
    )


@pytest.mark.parametrize("max_rows", [1000, 10])
def test_lookup_join_spreads_hot_key_with_or_without_broadcast(spark, max_rows):
    ids_df = spark.range(0, 30_000, numPartitions=16)
    skewed_df = ids_df.withColumn(
        "key", when(col("id") % 3 > 0, 0).otherwise(col("id") % 100)
    )
    lookup_df = spark.range(200).groupBy((col("id") % 100).alias("key")).count()
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with scoped_settings(spark, SMALL_TASK_CONF | skew_join_conf):
        rows_with_task = rows_of(
            skewed_df.join(broadcast_if_small(lookup_df, max_rows), "key").select(
                "id", spark_partition_id()
            )
        )
    assert len(rows_with_task) == 30_000
    assert max(Counter(task for _, task in rows_with_task).values()) < 6000


def reference_bars(trades, threshold):
    bars = []
    sorted_trades = sorted(
        trades, key=lambda row: (*row[:2], row[2] is not None, row[2] or 0, *row[3:])
    )
    for symbol, symbol_trades in groupby(sorted_trades, key=lambda row: row[0]):
        bar_number, count, total = 0, 0, 0.0
        for _, event_time, _, price, quantity in symbol_trades:
            if count == 0:
                bar_number = bar_number + 1
                start_time = event_time
                open_price = price
            else:
                bars.pop()
            count, total = count + 1, total + price * quantity
            bars.append(
                (
                    symbol,
                    bar_number,
                    start_time,
                    event_time,
                    open_price,
                    price,
                    count,
                    total,
                    total >= threshold,
                )
            )
            if total >= threshold:
                count, total = 0, 0.0
    return bars


def test_value_bars_match_sequential_reference_exactly(spark):
    rng = random.Random(3)
    quantity_samplers = {
        "mixed": lambda: rng.lognormvariate(-2, 1.5),
        "tenths": lambda: rng.choice([0.1, 0.1, 0.2, 0.3]),
        "exact": lambda: rng.choice([0.25, 0.5, 1.0]),
        "dust": lambda: rng.random() / 150,
        "extreme": lambda: rng.choice([1e-320, 1e-17, 0.999999999999999, 1e308]),
    }
    trades = [
        (
            symbol,
            rng.randrange(300),
            rng.choice([None, 1, 2]),
            rng.choice([1.0, 1.0, 2.0]),
            sample_quantity(),
        )
        for symbol, sample_quantity in quantity_samplers.items()
        for _ in range(700)
    ] + [("copies", 5, 1, 1.0, 0.1)] * 1500
    rng.shuffle(trades)
    df = create_dataframe(
        spark,
        trades,
        "symbol string, e_time bigint, trade_id bigint, price_usd double, quantity double",
    )
    with scoped_settings(spark, SMALL_TASK_CONF):
        assert rows_of(build_value_bars(df.repartition(5), threshold=1.0)) == rows_of(
            reference_bars(trades, 1.0)
        )


@pytest.mark.parametrize("value", [0.5, 0.1])
def test_segment_state_stays_bounded_when_bars_span_arrow_batches(spark, value):
    trades = [("HOT", ms, ms, 1.0, value) for ms in range(80_000)]
    df = create_dataframe(
        spark,
        trades,
        "symbol string, e_time bigint, trade_id bigint, price_usd double, quantity double",
    )
    with scoped_settings(spark, SMALL_TASK_CONF):
        assert rows_of(build_value_bars(df, threshold=200 * value)) == rows_of(
            reference_bars(trades, 200 * value)
        )
        state_size = sum(
            size(name) for name in ("head", "tail", "bars_after", "tail_start")
        )
        segment_count, total_state_size = (
            build_segments(df, 200 * value).agg(F.count("*"), F.sum(state_size)).first()
        )
    assert segment_count <= 8 and total_state_size <= 8 * 4 * 201


def test_value_bars_match_reference_on_edge_case_trades(spark, odd_data):
    trades_sql = f"SELECT symbol, e_time, trade_id, price_usd, quantity FROM ({load_shared_subquery('market_trades')})"
    expected = reference_bars(rows_of(run_sql(odd_data, trades_sql)), 10_000)
    assert rows_of(market.traded_value_bars(spark, odd_data)) == rows_of(expected)


def reference_connected_components(edges):
    neighbours = defaultdict(set)
    for symbol, left, right in edges:
        neighbours[symbol, left].add((symbol, right))
        neighbours[symbol, right].add((symbol, left))
    labels = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = root
                stack.extend(neighbours[node])
    edge_counts = Counter(labels[symbol, left] for symbol, left, _ in set(edges))
    return [
        (*label, node_count, edge_counts[label])
        for label, node_count in Counter(labels.values()).items()
    ]


def test_connected_components_handle_long_chains_and_high_degree_nodes(spark):
    rng = random.Random(4)
    node_ids = rng.sample(range(-(2**60), 2**60), 400)
    edges = {
        *(
            ("chain", left, right)
            for left, right in zip(node_ids, node_ids[1:], strict=False)
        ),
        *(("hub", 0, spoke) for spoke in node_ids[:200]),
        *(("sparse", rng.choice(node_ids), rng.choice(node_ids)) for _ in range(150)),
        ("loop", 1, 1),
    }
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        actual_df = component_sizes(
            create_dataframe(spark, edges, "symbol string, left bigint, right bigint"),
            links_per_piece=100,
        )
        assert_same_rows(actual_df, reference_connected_components(edges))


def test_star_graphs_converge_in_two_contraction_rounds(spark):
    edges_df = spark.range(20_000).select(
        (col("id") % 10).alias("left"), col("id").alias("right")
    )
    with mock.patch.object(
        components, "_contract", wraps=components._contract
    ) as contract_spy:
        labels_df = component_labels(edges_df)
    assert contract_spy.call_count == 2
    assert rows_of(labels_df.groupBy("label").count().select("count")) == [(2000,)] * 10
    assert labels_df.filter(col("label") % 10 != col("node") % 10).isEmpty()


def test_local_components_are_independent_of_edge_order(spark):
    rng = random.Random(6)
    edges = list({("AAA", rng.randrange(300), rng.randrange(300)) for _ in range(400)})
    edge_dfs = (
        create_dataframe(spark, rows, "symbol string, left bigint, right bigint")
        for rows in (edges, edges[::-1])
    )
    assert_same_rows(
        *(find_local_components(df, links_per_piece=50) for df in edge_dfs)
    )


def test_linked_orders_match_reference_on_edge_case_trades(spark, odd_data):
    edges = [
        row
        for row in rows_of(run_sql(odd_data, "SELECT s, b, a FROM raw_trades"))
        if None not in row
    ]
    assert_same_rows(
        market.linked_orders(spark, odd_data), reference_connected_components(edges)
    )


def reference_smoothing(averages, weight):
    smoothed, ema = [], {}
    for symbol, window_start, price in sorted(averages):
        ema[symbol] = (
            weight * price + (1 - weight) * ema[symbol] if symbol in ema else price
        )
        smoothed.append((symbol, window_start, price, ema[symbol]))
    return smoothed


@pytest.mark.parametrize("weight", [0.1, 0.9, 0.001])
def test_exponential_smoothing_matches_recurrence(spark, weight):
    rng = random.Random(5)
    averages = [
        *(
            (
                "dense",
                at(step * WINDOW_MS),
                100 + 50 * math.sin(step / 70) + rng.random(),
            )
            for step in range(13_000)
        ),
        *(
            ("sparse", at(step * 3 * DAY), 10.0 ** rng.randrange(-8, 30))
            for step in range(-20, 500)
        ),
    ]
    df = create_dataframe(
        spark, averages, "symbol string, window_start timestamp, avg_price double"
    )
    assert_same_rows(
        exponential_smoothing(df, weight), reference_smoothing(averages, weight)
    )


def test_exponential_smoothing_is_numerically_stable_for_extreme_values(spark):
    series = {
        "tiny": [1e-250] * 5,
        "huge": [1e308] * 5,
        "rising": [1e-300, 2e-300, 1.0, 1e300],
    }
    averages = [
        (symbol, at(n * WINDOW_MS), price)
        for symbol, prices in series.items()
        for n, price in enumerate(prices)
    ]
    df = create_dataframe(
        spark, averages, "symbol string, window_start timestamp, avg_price double"
    )
    actual = rows_of(exponential_smoothing(df))
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in reference_smoothing(averages, 0.1)], 1e-9, abs=0
    )


def test_smoothed_prices_match_reference_on_edge_case_trades(spark, odd_data):
    averages_sql = f"""SELECT symbol, window_start, avg(price) FROM ({load_shared_subquery("raw_ticks")})
                   WHERE price > 0 AND isfinite(price) GROUP BY ALL"""
    expected = reference_smoothing(rows_of(run_sql(odd_data, averages_sql)), 0.1)
    assert_same_rows(market.smoothed_prices(spark, odd_data), expected)
