"""Check queries on small inputs against hand-computed results."""

import math
from datetime import date

import pytest

from tapeworks.functions.times import DAY, HOUR, MINUTE, SECOND
from tapeworks.operators.alarms import STANDARD_RULES, alarm_states
from tapeworks.operators.stream_load import FEED_RULES
from tapeworks.queries import health, market, quality
from tests.comparison import assert_same_rows
from tests.made_up import BASE_TIME_MS, at, payload_of, trade, write_tables

NEW_YEAR = date(2025, 1, 1)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(tmp_path, **tables))


def at_minute(minutes: float):
    return at(minutes * MINUTE)


def second(seconds: float):
    return at(seconds * SECOND)


def samples(
    metric: str, *readings: tuple[float, float], resource: str = "a"
) -> list[tuple]:
    return [
        (metric, resource, at_minute(minute), float(value))
        for minute, value in readings
    ]


def records(*payloads: dict | tuple[str, float]) -> list[tuple]:
    """Build stream records from raw trade dicts or ``(payload text, arrival second)`` tuples."""
    pairs = [
        (
            (payload_of(p), p["arrival_ts"])
            if isinstance(p, dict)
            else (p[0], second(p[1]))
        )
        for p in payloads
    ]
    return [
        (sequence_number, text.encode(), "key", arrival_ts)
        for sequence_number, (text, arrival_ts) in enumerate(pairs)
    ]


METRICS = [
    *samples(
        "consumer_lag_ms",
        (0, 60_000),
        (1, 60_001),
        (1.5, 5),
        (3000, 90_000),
        (3001, 60_000),
    ),
    *samples(
        "delivery_success_pct",
        (0, 100),
        (4, 100),
        (5, 100),
        (9, 0),
        (10, 80),
        (15, 100),
    ),
    *samples("failed_tasks", (0, 0), (1, 0), (5, 0), (6, 1), (10, 2), (15, 0)),
    *samples("failed_runs", (0, 1), (5, 0), (10, 3), (15, math.nan)),
]


def test_only_lag_and_delivery_alarms_notify_on_recovery(run):
    expected = [
        ("lag", "a", at_minute(1), "ALARM", 60_001.0),
        ("lag", "a", at_minute(3001), "OK", 60_000.0),
        ("delivery", "a", at_minute(5), "ALARM", 50.0),
        ("delivery", "a", at_minute(15), "OK", 100.0),
        ("task_failure", "a", at_minute(5), "ALARM", 1.0),
        ("run_failure", "a", at_minute(0), "ALARM", 1.0),
        ("run_failure", "a", at_minute(10), "ALARM", 3.0),
    ]
    assert_same_rows(run(health.alarm_notifications, health_metrics=METRICS), expected)


def test_incidents_span_missing_data_and_can_remain_open(run):
    expected = [
        ("lag", "a", at_minute(1), at_minute(3001), 2, 90_000.0),
        ("delivery", "a", at_minute(5), at_minute(15), 2, 50.0),
        ("task_failure", "a", at_minute(5), at_minute(15), 2, 2.0),
        ("run_failure", "a", at_minute(0), at_minute(5), 1, 1.0),
        ("run_failure", "a", at_minute(10), None, 1, 3.0),
    ]
    assert_same_rows(run(health.alarm_incidents, health_metrics=METRICS), expected)


def test_sample_is_evaluated_by_multiple_rules(run):
    metrics = samples("load", (0, 2), (0.5, 4), (1, 9)) + samples(
        "load", (0, 1), resource="b"
    )
    rules = [
        ("mean", "load", "a", 60, "avg", "above", 3.0),
        ("few", "load", None, 120, "count", "below", 3.0),
        ("unknown", "load", None, 60, "median", "above", 0.0),
    ]
    expected = [
        ("mean", "a", at_minute(0), 3.0, "OK"),
        ("mean", "a", at_minute(1), 9.0, "ALARM"),
        ("few", "a", at_minute(0), 3.0, "OK"),
        ("few", "b", at_minute(0), 1.0, "ALARM"),
    ]
    assert_same_rows(
        run(health.rule_alarm_states, health_metrics=metrics, alarm_rules=rules),
        expected,
    )


def test_minute_without_samples_ends_lag_interval(run):
    metrics = samples(
        "consumer_lag_ms", (0, 70_000), (1, 70_000), (3, 70_000), (4, 60_000)
    )
    trades = [
        trade(1, -1),
        trade(2, 0, "10", landed_ms=MINUTE),
        trade(3, 2 * MINUTE - 1, "5", landed_ms=3 * MINUTE, q="3"),
        trade(4, 2 * MINUTE),
    ]
    expected = [
        ("a", at_minute(0), at_minute(2), 2, 25.0, 1),
        ("a", at_minute(3), at_minute(4), 0, 0.0, 0),
    ]
    assert_same_rows(
        run(health.lag_trade_impact, health_metrics=metrics, raw_trades=trades),
        expected,
    )


def test_stream_health_metrics_trigger_matching_alarms(run):
    stream_records = records(
        trade(1, 0),
        trade(2, -HOUR, landed_ms=1),
        trade(3, 0, landed_ms=5 * MINUTE),
        trade(4, 10 * MINUTE),
        ("cut sho", 601),
    )
    states_df = alarm_states(
        run(health.stream_health_metrics, stream_records=stream_records),
        (*STANDARD_RULES, *FEED_RULES),
    )
    alarms_df = states_df.filter("state = 'ALARM'").select(
        "alarm", "period_start", "value"
    )
    assert_same_rows(
        alarms_df,
        [("event_lag", at_minute(5), 100.0), ("bad_payloads", at_minute(10), 50.0)],
    )


# The first micro-batch advances the watermark to 20s, which closes the [10s, 20s) window but no later ones.
TICKS = records(
    trade(1, 30_900, "10", landed_ms=31 * SECOND),
    trade(2, 5 * SECOND, "20", landed_ms=39 * SECOND),
    trade(3, 19_999, "30", landed_ms=40 * SECOND),
    trade(4, 20 * SECOND, "40", landed_ms=41 * SECOND),
    trade(5, 39 * SECOND, "50", landed_ms=42 * SECOND),
    ("feed closed", 75),
)


def test_tick_is_late_once_watermark_reaches_window_end(run):
    assert_same_rows(
        run(quality.late_tick_audit, stream_records=TICKS),
        [(2, "AAA", second(19), second(20), 1)],
    )


def test_window_is_emitted_by_each_batch_that_updates_it(run):
    updates = [
        (30, 30, 1, 10.0),
        (30, 0, 1, 20.0),
        (40, 20, 1, 40.0),
        (40, 30, 2, 30.0),
    ]
    expected = [
        (second(batch), "AAA", second(window), *measures)
        for batch, window, *measures in updates
    ]
    assert_same_rows(run(quality.window_update_log, stream_records=TICKS), expected)


def test_micro_batch_stats_include_batches_without_ticks(run):
    expected = [
        (0, second(30), 2, 2, 0, 2),
        (1, second(40), 3, 3, 1, 2),
        (2, second(70), 1, 0, 0, 0),
    ]
    assert_same_rows(run(quality.micro_batch_stats, stream_records=TICKS), expected)


def test_longer_watermark_delay_drops_fewer_ticks(run):
    drop_rates_df = run(quality.lateness_tradeoff, stream_records=TICKS).filter(
        "allowance_seconds <= 30"
    )
    assert_same_rows(drop_rates_df, [(0, 5, 2, 0.4), (10, 5, 1, 0.2), (30, 5, 0, 0.0)])


LOAD_TABLES = {
    "raw_trades": [
        trade(1, 5 * MINUTE + 100),
        trade(2, 5 * MINUTE + 900, landed_ms=10 * MINUTE),
        trade(3, MINUTE, landed_ms=15 * MINUTE),
        trade(4, 25 * MINUTE),
        trade(5, -1),
        trade(6, 26 * MINUTE, "n/a"),
    ],
    "refresh_runs": [
        (9, at_minute(0), "SUCCEEDED"),
        (1, at_minute(10), "SUCCEEDED"),
        (2, at_minute(20), "FAILED"),
        (4, at_minute(30), "SUCCEEDED"),
        (3, at_minute(30), "SUCCEEDED"),
    ],
}


def test_run_ledger_tracks_high_water_mark_across_runs(run):
    expected = [
        (9, at_minute(0), 0, 0, None),
        (1, at_minute(10), 1, 1, at_minute(5)),
        (3, at_minute(30), 4, 1, at_minute(25)),
        (4, at_minute(30), 4, 0, at_minute(25)),
    ]
    assert_same_rows(run(quality.scheduled_run_ledger, **LOAD_TABLES), expected)


def test_append_loss_audit_counts_dropped_trades_by_reason(run):
    expected = [
        ("AAA", "loaded", 2),
        ("AAA", "same_second", 1),
        ("AAA", "late", 1),
        ("AAA", "never_staged", 1),
    ]
    assert_same_rows(run(quality.append_loss_audit, **LOAD_TABLES), expected)


def test_freshness_status_changes_just_above_each_threshold(run):
    status_by_age = {1800: "pass", 1801: "warn", 3600: "warn", 3601: "error"}
    runs = [(age, second(age), "FAILED") for age in (0, *status_by_age)]
    expected = [
        (age, second(age), second(0), age, status)
        for age, status in status_by_age.items()
    ]
    history_df = run(
        quality.freshness_history,
        raw_trades=[trade(1, 999, landed_ms=0)],
        refresh_runs=runs,
    )
    assert_same_rows(history_df, [(0, second(0), None, None, "error"), *expected])


def test_top_symbols_break_ties_by_name_and_compute_share_of_total_volume(run):
    trades = [trade(1, 0, "5", s=symbol) for symbol in "ABCDEFGHIJK"] + [
        trade(n, 0, "15", s="z") for n in range(3)
    ]
    tied_rows = [
        (at(0), rank, symbol, 1, 5.0, 0.05)
        for rank, symbol in enumerate("ABCDEFGHI", 2)
    ]
    assert_same_rows(
        run(market.top_symbols_by_hour, raw_trades=trades),
        [(at(0), 1, "z", 3, 45.0, 0.45), *tied_rows],
    )


def test_largest_trades_are_deduplicated(run):
    trades = (
        [trade(n, n, "2") for n in range(12)]
        + [trade(50, 99, "3", q="4")] * 2
        + [trade(None, 0, "2")]
    )
    expected = [
        (1, 50, BASE_TIME_MS + 99, 3.0, 4.0, 12.0),
        (2, None, BASE_TIME_MS, 2.0, 1.0, 2.0),
    ]
    expected += [(n + 3, n, BASE_TIME_MS + n, 2.0, 1.0, 2.0) for n in range(8)]
    assert_same_rows(
        run(market.largest_trades, raw_trades=trades),
        [("AAA", NEW_YEAR, *row) for row in expected],
    )


def test_volatility_uses_minute_closes_within_one_day(run):
    prices = {-1: "7", 0: "999", 1: "100", HOUR: "200", 2 * HOUR: "50"}
    trades = [trade(1, ms, price) for ms, price in prices.items()]
    expected = [
        ("AAA", date(2024, 12, 31), 1, None, 1.0),
        ("AAA", NEW_YEAR, 3, math.log(2) * math.sqrt(5), 0.25),
    ]
    assert_same_rows(run(market.realized_volatility, raw_trades=trades), expected)


def test_beta_equals_exponent_applied_to_median_symbol_price(run):
    exponents = {"CONTRARY": -1, "FLAT": 0, "MEDIAN": 1, "DOUBLE": 2, "TRIPLE": 3}
    base_prices = [1, 2, 4, 2, 8, 4, 1, 2, 1, 4, 8]
    trades = [
        trade(n, n * HOUR, str(x**exponent), s=s)
        for s, exponent in exponents.items()
        for n, x in enumerate(base_prices)
    ]
    expected = [
        (symbol, 10, float(exponent), 1.0 if exponent else None)
        for symbol, exponent in exponents.items()
    ]
    assert_same_rows(run(market.symbol_market_beta, raw_trades=trades), expected)


def test_markout_uses_last_price_at_or_before_horizon(run):
    trades = [
        trade(1, DAY - 5 * SECOND, "100", q="3"),
        trade(3, DAY + 5 * SECOND, "110", m=None),
        trade(2, DAY + 5 * SECOND, "500", m=None),
        trade(4, DAY + 55 * SECOND + 1, "90", m=True),
    ]
    buys = [
        ("AAA", NEW_YEAR, "BUY", horizon, 1, 300.0, ratio)
        for horizon, ratio in ((10, 1.1), (60, 1.1), (300, 0.9))
    ]
    sells = [
        ("AAA", date(2025, 1, 2), "SELL", horizon, 1, 90.0, 1.0)
        for horizon in (10, 60, 300)
    ]
    assert_same_rows(run(market.trade_markouts, raw_trades=trades), buys + sells)


def test_moving_average_crossover_buys_after_rise_and_sells_after_fall(run):
    closes = [10] * 20 + [12, 15, 1, 20]
    trades = [trade(n, n * HOUR, str(close)) for n, close in enumerate(closes)]
    expected = [
        ("AAA", fast_window, 20, 1, 1 / 12, 1 / 15, 2.0) for fast_window in (5, 10)
    ]
    expected += [("AAA", fast_window, 50, 0, 1.0, 1.0, 2.0) for fast_window in (5, 10)]
    assert_same_rows(
        run(market.backtest_average_crossover, raw_trades=trades), expected
    )
