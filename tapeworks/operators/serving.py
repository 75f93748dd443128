"""Serving store records: one JSON value per key, holding a symbol's latest average price."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    from_json,
    json_object_keys,
    lit,
    max_by,
    regexp_replace,
    struct,
    substr,
    timestamp_millis,
    to_json,
    when,
)

from tapeworks.functions.times import (
    as_utc,
    floor_to_multiple,
    parse_iso_timestamp,
    parse_utc_timestamp,
    format_utc_timestamp,
)
from tapeworks.operators.relational import evaluate_once, last_row_per_key
from tapeworks.operators.ticks import WINDOW_MS

# Each key is this prefix followed by the symbol; each value is a JSON object with this schema.
PRICE_KEY_PREFIX = "avg_price:"
_PRICE_VALUE_SCHEMA = (
    "timestamp string, avg_price double, batch_id bigint, updated_at string"
)

STORE_SCHEMA = "key string, window_end timestamp, avg_price double, batch_id bigint, updated boolean, value string"
RECORD_COLUMNS = ("key", "window_end", "avg_price", "batch_id", "value")


def build_price_records(averages: DataFrame, batch_id: int, now: datetime) -> DataFrame:
    """Build one serving record per symbol from its latest window in ``averages``."""
    latest_averages = averages.groupBy("symbol").agg(
        F.max("window_end").alias("window_end"),
        max_by("avg_price", "window_end").alias("avg_price"),
    )
    value = struct(
        format_utc_timestamp(col("window_end")).alias("timestamp"),
        "avg_price",
        lit(batch_id).alias("batch_id"),
        lit(as_utc(now).isoformat(timespec="microseconds")).alias("updated_at"),
    )
    return latest_averages.select(
        concat(lit(PRICE_KEY_PREFIX), "symbol").alias("key"),
        "window_end",
        "avg_price",
        lit(batch_id).cast("bigint").alias("batch_id"),
        to_json(value).alias("value"),
    )


def parse_values(entries: DataFrame) -> DataFrame:
    """Parse the JSON value of ``(key, value)`` entries into columns. Missing or malformed fields are null."""
    value = col("value")
    is_object = json_object_keys(regexp_replace(value, "NaN|Infinity", "0")).isNotNull()
    fields = when(
        is_object, from_json(value, _PRICE_VALUE_SCHEMA, {"allowSingleQuotes": "false"})
    )
    return evaluate_once(entries, fields=fields).select(
        "key",
        "value",
        parse_utc_timestamp(col("fields.timestamp")).alias("window_end"),
        "fields.avg_price",
        "fields.batch_id",
        parse_iso_timestamp(col("fields.updated_at")).alias("updated_at"),
    )


def upsert_records(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``stored``, keeping the latest record per key by window, then batch ID.

    Updates take precedence on ties. ``updated`` flags the records that came from ``updates``. Keys
    without an update are unchanged.
    """
    candidates = (
        stored.select(*RECORD_COLUMNS, lit(False).alias("updated"))
        .unionByName(updates.select(*RECORD_COLUMNS, lit(True).alias("updated")))
        .select("key", "window_end", "avg_price", "batch_id", "updated", "value")
    )
    return last_row_per_key(candidates, ["key"], ["window_end", "batch_id", "updated"])


def parse_served_prices(entries: DataFrame) -> DataFrame:
    """Parse the symbol and fields of each price entry, ignoring other applications' keys in a shared store."""
    prices = parse_values(entries.filter(col("key").startswith(PRICE_KEY_PREFIX)))
    symbol = substr("key", lit(len(PRICE_KEY_PREFIX) + 1)).alias("symbol")
    return prices.select(
        "key", "value", symbol, "window_end", "avg_price", "batch_id", "updated_at"
    )


def list_keys_with_count(entries: DataFrame) -> DataFrame:
    """Return every key along with the total number of keys in the store."""
    return entries.select(
        "key", entries.select(count("*")).scalar().alias("total_keys")
    )


def check_price_staleness(entries: DataFrame, ticks: DataFrame) -> DataFrame:
    """Compare each symbol's served window with the latest window in which it traded."""
    last_window_end = timestamp_millis(
        floor_to_multiple(F.max("trade_time_ms"), WINDOW_MS) + WINDOW_MS
    )
    expected = ticks.groupBy("symbol").agg(last_window_end.alias("expected_end"))
    served = parse_served_prices(entries).select(
        "symbol", "key", col("window_end").alias("served_end")
    )
    status = (
        when(col("key").isNull(), "missing")
        .when(col("expected_end").isNull(), "orphan")
        .when(col("served_end").isNull(), "unreadable")
        .when(col("served_end") < col("expected_end"), "stale")
        .otherwise("current")
    )
    joined = expected.join(served, "symbol", "full")
    return joined.select("symbol", "expected_end", "served_end", status.alias("status"))
