"""Audit which rows the scheduled append load ingested or dropped, based on the scheduler's run log.

Runs are not replayed. A row can only be loaded by the first run that stages it, because that run
advances the high-water mark to at least the row's event time, so each row is joined to that run only.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    lag,
    lit,
    sequence,
    unix_date,
    unix_micros,
    unix_millis,
    when,
)

from tapeworks.functions.times import DAY, MINUTE, floor_to_multiple, utc_date
from tapeworks.operators.ordered import with_preceding_max
from tapeworks.operators.relational import broadcast_if_small
from tapeworks.sources.scratch import materialize

_DAY_US = DAY * 1000
_MINUTE_US = MINUTE * 1000


def run_load_history(trades: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the staged and appended row counts and resulting high-water mark of each successful run.

    The trades are scanned once and aggregated to a count per run and event second.
    """
    run_starts = _run_starts(runs)
    grouped_trades = _with_first_run(trades, run_starts, "inner").groupBy(
        "started_at", "event_timestamp"
    )
    counts_per_second = materialize(grouped_trades.agg(count("*").alias("trades")))
    watermarks = _with_watermark(run_starts, counts_per_second)
    day_window = Window.partitionBy("day_us").orderBy("start_us")
    run_totals = (
        watermarks.join(counts_per_second, "started_at", "left")
        .groupBy(*watermarks.columns)
        .agg(
            F.sum("trades").alias("new"),
            F.sum(when(_classify_load_outcome() == "loaded", col("trades"))).alias(
                "loaded"
            ),
        )
        .withColumn("staged", F.sum("new").over(day_window))
    )
    # When runs share a start time, all appended rows are attributed to the lowest run ID.
    appended_rows = when(col("run_id") == col("first_run_id"), col("loaded"))
    return run_totals.join(_filter_successful_runs(runs), "started_at").select(
        "run_id",
        "started_at",
        coalesce("staged", lit(0)).alias("staged_rows"),
        coalesce(appended_rows, lit(0)).alias("appended_rows"),
        greatest("mark", "newest").alias("high_water_mark"),
    )


def load_outcomes(trades: DataFrame, runs: DataFrame) -> DataFrame:
    """Count each symbol's trades as ``loaded``, ``same_second``, ``late`` or ``never_staged``.

    One pass computes the watermarks and a second classifies the trades. Both shuffle only aggregates.
    """
    run_starts = _run_starts(runs)
    watermarks = materialize(
        _with_watermark(run_starts, _with_first_run(trades, run_starts, "inner"))
    )
    trades_with_run = _with_first_run(trades, watermarks, "left")
    return trades_with_run.groupBy(
        "symbol", _classify_load_outcome().alias("outcome")
    ).agg(count("*").alias("trade_count"))


def _filter_successful_runs(runs: DataFrame) -> DataFrame:
    return runs.filter(col("status") == "SUCCEEDED")


def _run_starts(runs: DataFrame) -> DataFrame:
    """Return the distinct start times of successful runs, each with the previous start on that day."""
    return (
        _filter_successful_runs(runs)
        .groupBy("started_at")
        .agg(F.min("run_id").alias("first_run_id"))
        .withColumn("start_us", unix_micros("started_at"))
        .withColumn("day_us", floor_to_multiple(col("start_us"), _DAY_US))
        .withColumn(
            "previous_us",
            lag("start_us").over(Window.partitionBy("day_us").orderBy("start_us")),
        )
    )


def _with_watermark(run_starts: DataFrame, first_staged: DataFrame) -> DataFrame:
    """Add each run's max newly staged event time (``newest``) and its prior watermark (``mark``)."""
    max_event_times = first_staged.groupBy("started_at").agg(
        F.max("event_timestamp").alias("newest")
    )
    starts_with_max_time = run_starts.join(max_event_times, "started_at", "left")
    return with_preceding_max(
        starts_with_max_time, [], "start_us", col("day_us"), "mark", col("newest")
    )


def _with_first_run(trades: DataFrame, run_starts: DataFrame, how: str) -> DataFrame:
    """Join each trade to the first run of its landing day that started after it arrived.

    Each run is exploded to one row per minute since the previous run, about 1,440 rows per day in total.
    This turns the range join into an equi-join whose key is granular enough to avoid skew on busy days.
    """
    first_minute = floor_to_multiple(coalesce("previous_us", "day_us"), _MINUTE_US)
    minute_buckets = sequence(
        first_minute, floor_to_multiple(col("start_us"), _MINUTE_US), lit(_MINUTE_US)
    )
    run_date = utc_date(unix_millis("started_at")).cast("string")
    schedule = run_starts.select(
        "*", explode(minute_buckets).alias("minute_us"), run_date.alias("run_date")
    )

    arrival_us = unix_micros("arrival_ts")
    landing_date = concat_ws("-", "year", "month", "day")
    midnight_us = unix_date(landing_date.try_cast("date")).cast("bigint") * _DAY_US
    keyed_trades = trades.withColumns(
        {
            "landing_date": landing_date,
            "ready_us": floor_to_multiple(
                greatest(arrival_us, midnight_us), _MINUTE_US
            ),
        }
    )
    join_conditions = [
        col("ready_us") == col("minute_us"),
        col("landing_date") == col("run_date"),
        arrival_us < col("start_us"),
        col("previous_us").isNull() | (arrival_us >= col("previous_us")),
    ]
    return keyed_trades.join(broadcast_if_small(schedule), join_conditions, how)


def _classify_load_outcome() -> Column:
    event_time = col("event_timestamp")
    watermark = col("mark")
    return (
        when(col("start_us").isNull(), "never_staged")
        .when(event_time == watermark, "same_second")
        .when(event_time < watermark, "late")
        .otherwise("loaded")
    )
