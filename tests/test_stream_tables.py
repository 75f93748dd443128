"""Check that streaming tables match their batch SQL equivalents after restarts and micro-batch replays."""

import pytest
from pyspark.errors import StreamingQueryException

from tapeworks.functions.times import MINUTE, SECOND
from tapeworks.operators.ticks import (
    decode_tick_fields,
    parse_valid_ticks,
    watermarked_averages,
)
from tapeworks.queries.sql import load_statements
from tapeworks.streaming.alarm_status import start_alarm_status, status_table
from tapeworks.streaming.bursts import bursts_table, start_bursts
from tapeworks.streaming.candles import candles_table, start_candles
from tapeworks.streaming.facts import facts_table, quarantine_table, start_fact_load
from tapeworks.streaming.jumps import alerts_table, start_jump_alerts
from tapeworks.streaming.prices import averages_table, start_average_history
from tests.comparison import assert_same_rows, rows_of, run_sql
from tests.made_up import FileStreamSource, at, trade


@pytest.fixture
def follow(tmp_path, monkeypatch):
    """Return a helper that runs a streaming job once per input batch and checks its table after each run.

    The expected rows come from the SQL statement ``statement_name``. The second batch fails once,
    after the table's ``last_write`` method returns but before the commit, and is then replayed.
    """

    def run_and_verify(
        start_query, table, statement_name, deliver, batches, last_write="upsert"
    ):
        original_write = getattr(type(table), last_write)

        def write_then_fail(self, *args, **kwargs):
            original_write(self, *args, **kwargs)
            if self == table:
                raise OSError("stopped before the commit")

        for batch_index, batch in enumerate(batches):
            deliver(batch)
            if batch_index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="stopped before"
                ):
                    patch.setattr(type(table), last_write, write_then_fail)
                    start_query(str(tmp_path / "checkpoint")).awaitTermination()
            start_query(str(tmp_path / "checkpoint")).awaitTermination()
            expected = run_sql(tmp_path, load_statements()[statement_name])
            assert_same_rows(table.read().select(expected.column_names), expected)

    return run_and_verify


def ticks(*seconds_and_prices, symbol="AAA"):
    return [
        trade(None, int(second * SECOND), str(price), s=symbol)
        for second, price in seconds_and_prices
    ]


def compute_averages(records_df):
    return watermarked_averages(parse_valid_ticks(decode_tick_fields(records_df)))


def test_late_tick_rewrites_only_affected_burst_partition(spark, feed, tmp_path):
    table = bursts_table(spark, str(tmp_path / "bursts"))
    files_per_run = []
    for batch in (ticks((10, 1), (4000, 2)), ticks((20, 3))):
        feed.deliver(*batch)
        start_bursts(
            feed.stream(), table, str(tmp_path / "checkpoint"), None
        ).awaitTermination()
        files_per_run.append(table.read(["2025-01-01T01"]).inputFiles())
    assert files_per_run[0] == files_per_run[1] != []
    assert rows_of(table.read().select("tick_count")) == [(1,), (2,)]


@pytest.mark.parametrize(
    ("open_table", "start"),
    [
        (
            averages_table,
            lambda records_df, *args: start_average_history(
                compute_averages(records_df), *args
            ),
        ),
        (alerts_table, start_jump_alerts),
        (candles_table, start_candles),
        (bursts_table, start_bursts),
    ],
)
def test_new_tick_writes_one_row_regardless_of_partition_size(
    spark, feed, tmp_path, open_table, start
):
    table = open_table(spark, str(tmp_path / "table"))
    files_per_run = []
    initial_ticks = [
        tick
        for n in range(200)
        for tick in ticks((1, 10), (11, 20), (21, 30), symbol=f"S{n}")
    ]
    for batch in (initial_ticks, ticks((22, 50), symbol="S0")):
        feed.deliver(*batch)
        start(
            feed.stream(), table, str(tmp_path / "checkpoint"), None
        ).awaitTermination()
        files_per_run.append(set(table.files.read().inputFiles()))
    assert (
        files_per_run[0] < files_per_run[1]
        and spark.read.parquet(*files_per_run[1] - files_per_run[0]).count() == 1
    )


def test_new_sample_writes_one_period_regardless_of_partition_size(spark, tmp_path):
    metrics_source = FileStreamSource(spark, tmp_path / "metrics", "health_metrics")
    files_per_run = []
    table = status_table(spark, str(tmp_path / "status"))
    for minutes in (range(120), [119]):
        metrics_source.deliver_rows(
            ("consumer_lag_ms", "a", at(minute * MINUTE), 5.0) for minute in minutes
        )
        start_alarm_status(
            metrics_source.stream(), table, str(tmp_path / "checkpoint"), None
        ).awaitTermination()
        files_per_run.append(
            set(map(str, tmp_path.glob("checkpoint/periods/*/*.parquet")))
        )
    assert (
        files_per_run[0] < files_per_run[1]
        and spark.read.parquet(*files_per_run[1] - files_per_run[0]).count() == 1
    )
