"""Parsing, validation and deduplication of raw trade messages for the batch pipeline."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, unix_millis, when

from tapeworks.functions.messages import message_json
from tapeworks.functions.numbers import is_positive_finite, to_number
from tapeworks.functions.times import (
    as_utc,
    valid_epoch_ms,
    utc_date,
    truncate_to_second,
)
from tapeworks.operators.codec import BAD_NUMBER, MALFORMED_JSON
from tapeworks.operators.relational import (
    evaluate_once,
    last_row_per_key,
    first_row_per_key,
    nulls_last,
)
from tapeworks.schemas import LANDING_PARTITION_COLUMNS

BUY = "BUY"
SELL = "SELL"

MISSING_SYMBOL = "missing_symbol"
MISSING_ID = "missing_id"
MISSING_TIME = "missing_time"

# trade_id comes first because sorts and joins compare the leading key cheaply, and symbol has low cardinality.
TRADE_KEY = ("trade_id", "symbol")
STAGED_COLUMNS = (
    "symbol",
    "price_usd",
    "quantity",
    "trade_id",
    "event_timestamp",
    "is_buyer_maker",
    *LANDING_PARTITION_COLUMNS,
)
TRADE_COLUMNS = (
    "trade_id",
    "symbol",
    "price_usd",
    "quantity",
    "trade_value_usd",
    "event_timestamp",
    "is_buyer_maker",
    "trade_side",
)
TRADE_SCHEMA = (
    "trade_id bigint, symbol string, price_usd double, quantity double, trade_value_usd double, "
    "event_timestamp timestamp, is_buyer_maker boolean, trade_side string"
)


def landing_days(as_of: datetime, lookback_days: int) -> list[date]:
    """Return the UTC date of ``as_of`` and the preceding ``lookback_days`` dates, oldest first."""
    if lookback_days < 0:
        raise ValueError("lookback_days must not be negative")
    end_date = as_utc(as_of).date()
    return [
        end_date - timedelta(days=offset) for offset in range(lookback_days, -1, -1)
    ]


def filter_recent_landings(
    raw: DataFrame, as_of: datetime, lookback_days: int = 0
) -> DataFrame:
    """Filter to landing partitions within the lookback period. The predicate prunes partitions and row groups."""
    partition_filter = lit(False)
    for day in landing_days(as_of, lookback_days):
        partition_filter |= (
            (col("year") == f"{day:%Y}")
            & (col("month") == f"{day:%m}")
            & (col("day") == f"{day:%d}")
        )
    return raw.filter(partition_filter)


def with_trade_columns(messages: DataFrame) -> DataFrame:
    """Add typed trade columns with descriptive names. Non-numeric prices and quantities become null."""
    parsed = evaluate_once(
        messages, price_usd=to_number(col("p")), quantity=to_number(col("q"))
    )
    return parsed.withColumns(
        {
            "symbol": col("s"),
            "trade_id": col("t"),
            "event_timestamp": truncate_to_second(col("e_time")),
            "is_buyer_maker": col("m"),
        }
    )


def validate_trades(messages: DataFrame, require_identity: bool = False) -> DataFrame:
    """Add the typed trade columns and ``error_type``, which is null for valid rows.

    A missing price or quantity is allowed, but a non-numeric one is an error. With
    ``require_identity``, a trade must also have an ID and an event time.
    """
    is_corrupt = col("is_corrupt") if "is_corrupt" in messages.columns else lit(False)
    is_invalid_price = col("p").isNotNull() & col("price_usd").isNull()
    is_invalid_quantity = col("q").isNotNull() & col("quantity").isNull()
    null_symbol_error = when(is_corrupt, MALFORMED_JSON).otherwise(MISSING_SYMBOL)
    error_type = when(col("symbol").isNull(), null_symbol_error).when(
        is_invalid_price | is_invalid_quantity, BAD_NUMBER
    )
    if require_identity:
        error_type = error_type.when(col("trade_id").isNull(), MISSING_ID)
        error_type = error_type.when(col("event_timestamp").isNull(), MISSING_TIME)
    return with_trade_columns(messages).withColumn("error_type", error_type)


def parse_loadable_trades(
    messages: DataFrame, require_identity: bool = False
) -> DataFrame:
    """Return the typed trades that pass :func:`validate_trades`."""
    validated = validate_trades(messages.filter(col("s").isNotNull()), require_identity)
    return validated.filter(col("error_type").isNull()).drop("error_type")


def original_payload(messages: DataFrame) -> Column:
    """Return the payload to store for a rejected row: the ``payload`` column if present, else its fields as JSON."""
    return col("payload") if "payload" in messages.columns else message_json()


def trade_side(is_buyer_maker: Column) -> Column:
    """Return the taker's side. A null ``is_buyer_maker`` is treated as a buy."""
    return when(is_buyer_maker, SELL).otherwise(BUY)


def trade_facts(trades: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Convert typed trades to fact rows with the trade columns, any ``extra_cols`` and ``event_date``."""
    enriched = trades.withColumns(
        {
            "trade_value_usd": col("price_usd") * col("quantity"),
            "trade_side": trade_side(col("is_buyer_maker")),
            "event_date": utc_date(unix_millis("event_timestamp")),
        }
    )
    return enriched.select(*TRADE_COLUMNS, *extra_cols, "event_date")


def deduplicate_keep_first(staged: DataFrame) -> DataFrame:
    """Deduplicate by trade key, keeping the earliest arrival and breaking ties by column values."""
    return first_row_per_key(staged, TRADE_KEY, _landing_order())


def deduplicate_keep_last(staged: DataFrame) -> DataFrame:
    """Deduplicate by trade key, keeping the last row in the ordering used by :func:`deduplicate_keep_first`."""
    return last_row_per_key(staged, TRADE_KEY, _landing_order())


def parse_valued_trades(messages: DataFrame) -> DataFrame:
    """Return typed trades with a symbol and a positive, finite price and quantity, adding ``trade_value_usd``."""
    typed_trades = with_trade_columns(messages.filter(col("s").isNotNull()))
    valid_trades = typed_trades.filter(
        is_positive_finite(col("price_usd")) & is_positive_finite(col("quantity"))
    )
    return valid_trades.withColumn(
        "trade_value_usd", col("price_usd") * col("quantity")
    )


def filter_valid_event_time(messages: DataFrame) -> DataFrame:
    """Keep rows whose event time can be represented as a timestamp."""
    return messages.filter(
        col("e_time").isNotNull() & valid_epoch_ms(col("e_time")).isNotNull()
    )


def parse_trades_with_epoch_time(messages: DataFrame) -> DataFrame:
    """Apply :func:`parse_valued_trades` to rows with any non-null event time, for analytics that use it as an integer."""
    return parse_valued_trades(messages.filter(col("e_time").isNotNull()))


def market_trades(messages: DataFrame) -> DataFrame:
    """Build the market analytics input by applying :func:`parse_valued_trades` to rows with a valid event time."""
    return parse_valued_trades(filter_valid_event_time(messages))


def _landing_order() -> list[Column | str]:
    return [
        "arrival_ts",
        "e_time",
        *nulls_last("price_usd", "quantity", "is_buyer_maker"),
    ]
