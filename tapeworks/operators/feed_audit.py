"""Data quality audits of the feed: missing, duplicate, conflicting and delayed messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    shiftright,
    timestamp_millis,
    try_add,
    try_subtract,
    unix_millis,
    when,
)

from tapeworks.functions.numbers import is_finite, to_number
from tapeworks.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    valid_epoch_ms,
    floor_to_multiple,
    period_start,
)
from tapeworks.operators.ordered import (
    order_statistics,
    percentile_rank,
    value_counts,
    with_previous_row,
)
from tapeworks.operators.relational import evaluate_once
from tapeworks.operators.trades import TRADE_KEY
from tapeworks.schemas import LANDING_PARTITION_COLUMNS

# Gaps are detected within blocks of 65,536 consecutive ids, then across block boundaries.
_ID_BLOCK_BITS = 16


def find_id_gaps(raw: DataFrame) -> DataFrame:
    """Return each range of missing trade ids per symbol, with the event times before and after it."""
    trade_ids = (
        _select_keyed_trades(raw)
        .groupBy(*TRADE_KEY)
        .agg(F.min("e_time").alias("first_ms"), F.max("e_time").alias("last_ms"))
    )
    block = shiftright("trade_id", _ID_BLOCK_BITS)
    with_prev = with_previous_row(trade_ids, ["symbol"], "trade_id", block, ["last_ms"])
    first_missing = try_add("previous.trade_id", lit(1))
    return with_prev.filter(first_missing < col("trade_id")).select(
        "symbol",
        first_missing.alias("first_missing_id"),
        (col("trade_id") - 1).alias("last_missing_id"),
        try_subtract("trade_id", first_missing).alias("missing_count"),
        col("previous.last_ms").alias("before_ms"),
        col("first_ms").alias("after_ms"),
    )


def find_conflicting_duplicates(raw: DataFrame) -> DataFrame:
    """Return trades whose duplicates differ in event time, price string, quantity string or maker flag."""
    versions = (
        _select_keyed_trades(raw)
        .groupBy(*TRADE_KEY, "e_time", "p", "q", "m")
        .agg(
            count("*").alias("copies"),
            F.min("arrival_ts").alias("first"),
            F.max("arrival_ts").alias("last"),
        )
    )
    trades = versions.groupBy("symbol", "trade_id").agg(
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
        F.min("first").alias("first_arrival"),
        F.max("last").alias("last_arrival"),
    )
    return trades.filter(col("versions") > 1)


def reconcile_sources(streamed: DataFrame, raw: DataFrame) -> DataFrame:
    """Count trades found in both sources or only one, and price mismatches, per symbol and hour."""

    def tag_source(messages: DataFrame, from_stream: bool) -> DataFrame:
        return _select_keyed_trades(messages).select(
            *TRADE_KEY, "e_time", "p", lit(from_stream).alias("streamed")
        )

    combined = evaluate_once(
        tag_source(streamed, True).union(tag_source(raw, False)),
        price=to_number(col("p")),
    )
    is_streamed = col("streamed")
    price = when(is_finite(col("price")), col("price"))
    trades = combined.groupBy(*TRADE_KEY).agg(
        period_start(F.min(valid_epoch_ms(col("e_time"))), HOUR).alias("trade_hour"),
        bool_or(is_streamed).alias("in_stream"),
        bool_or(~is_streamed).alias("in_raw"),
        (F.min(when(is_streamed, price)) != F.min(when(~is_streamed, price))).alias(
            "differs"
        ),
    )
    return trades.groupBy("symbol", "trade_hour").agg(
        count_if(col("in_stream") & col("in_raw")).alias("in_both"),
        count_if(~col("in_raw")).alias("stream_only"),
        count_if(~col("in_stream")).alias("raw_only"),
        count_if("differs").alias("price_mismatches"),
    )


def hourly_latency(raw: DataFrame) -> DataFrame:
    """Compute exact percentiles of event-to-arrival latency, in milliseconds, per arrival hour."""
    arrival_ms = unix_millis("arrival_ts")
    latency = col("latency")
    latencies = raw.filter(col("e_time").isNotNull()).select(
        period_start(arrival_ms, HOUR).alias("arrival_hour"),
        try_subtract(arrival_ms, "e_time").alias("latency"),
    )
    ranks = {f"p{percent}_ms": percentile_rank(percent) for percent in (50, 95, 99)}
    percentiles = order_statistics(latencies, ["arrival_hour"], "latency", **ranks)
    latency_counts = value_counts(latencies, ["arrival_hour"], "latency")
    extremes = latency_counts.groupBy("arrival_hour").agg(
        F.min(latency).alias("min_ms"),
        F.max(latency).alias("max_ms"),
        F.sum(when(latency > MINUTE, col("copies")).otherwise(0)).alias("over_minute"),
    )
    return percentiles.join(extremes, "arrival_hour").select(
        "arrival_hour", "row_count", "min_ms", *ranks, "max_ms", "over_minute"
    )


def partition_drift(raw: DataFrame) -> DataFrame:
    """Count rows per landing partition and event hour, and how many have a different trade hour."""
    event_hour = period_start(valid_epoch_ms(col("e_time")), HOUR)
    trade_hour = period_start(valid_epoch_ms(col("t_time")), HOUR)
    return (
        raw.filter(col("s").isNotNull())
        .groupBy(*LANDING_PARTITION_COLUMNS, event_hour.alias("event_hour"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("s").alias("symbol_count"),
            count_if(trade_hour != event_hour).alias("other_trade_hour"),
        )
    )


def find_ingestion_gaps(raw: DataFrame, threshold_ms: int = 5 * MINUTE) -> DataFrame:
    """Return gaps in arrivals longer than ``threshold_ms``, with the row count of the minute ingestion resumed.

    A gap caused by an inactive market ends with a few recent trades. One caused by stalled delivery
    ends with a backlog whose ``oldest_event`` falls inside the gap.
    """
    if threshold_ms < MINUTE:
        raise ValueError("pauses shorter than a minute cannot be found")
    minutes = raw.groupBy(
        floor_to_multiple(unix_millis("arrival_ts"), MINUTE).alias("minute_ms")
    ).agg(
        F.min("arrival_ts").alias("resumed_at"),
        F.max("arrival_ts").alias("last_landing"),
        count("*").alias("rows_on_resuming"),
        timestamp_millis(F.min(valid_epoch_ms(col("e_time")))).alias("oldest_event"),
    )
    with_prev = with_previous_row(
        minutes,
        [],
        "minute_ms",
        floor_to_multiple(col("minute_ms"), DAY),
        ["last_landing"],
    )
    gap_ms = unix_millis("resumed_at") - unix_millis("previous.last_landing")
    return with_prev.filter(gap_ms > threshold_ms).select(
        "previous.last_landing",
        "resumed_at",
        gap_ms.alias("pause_ms"),
        "rows_on_resuming",
        "oldest_event",
    )


def _select_keyed_trades(messages: DataFrame) -> DataFrame:
    keyed = messages.filter(col("s").isNotNull() & col("t").isNotNull())
    return keyed.withColumnsRenamed({"s": "symbol", "t": "trade_id"})
