"""Encode and decode trade message payloads in batch or streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, posexplode, sha2, when

from tapeworks.functions.messages import (
    message_field,
    message_json,
    parse_message,
    split_payloads,
    strip_whitespace,
)
from tapeworks.functions.numbers import to_number
from tapeworks.operators.relational import evaluate_once
from tapeworks.schemas import MESSAGE_COLUMNS

MALFORMED_JSON = "malformed_json"
BAD_NUMBER = "bad_number"


def encode_records(trades: DataFrame) -> DataFrame:
    """Serialize each trade to UTF-8 JSON in ``data`` and add its ``partition_key``."""
    return with_partition_key(trades.withColumn("data", message_json().cast("binary")))


def with_partition_key(records: DataFrame) -> DataFrame:
    """Add ``partition_key``: the event time or, if null, a hash of ``data`` that is stable across retries."""
    return records.withColumn(
        "partition_key", coalesce(col("e_time").cast("string"), sha2("data", 256))
    )


def decode_messages(
    df: DataFrame, payload_col: str = "data", columns: Sequence[str] = MESSAGE_COLUMNS
) -> DataFrame:
    """Parse the message ``columns`` from each payload and add ``is_corrupt``. No rows are dropped.

    A field with the wrong type becomes null without affecting the others. A payload that does not
    begin with a complete JSON object yields all nulls. Both are flagged as corrupt; a blank payload is not.
    """
    text_expr = f"cast({payload_col} AS string)"
    parsed = evaluate_once(df, _parsed=expr(parse_message(text_expr, columns)))
    fields = {name: expr(message_field(text_expr, "_parsed", name)) for name in columns}
    return parsed.withColumns(
        {**fields, "is_corrupt": col("_parsed.corrupt_text").isNotNull()}
    ).drop("_parsed")


def record_error() -> Column:
    """Return the error type of a decoded record that is corrupt or has an unparseable number, otherwise null."""
    p, q = col("p"), col("q")
    has_bad_number = (p.isNotNull() & to_number(p).isNull()) | (
        q.isNotNull() & to_number(q).isNull()
    )
    return when(col("is_corrupt"), MALFORMED_JSON).when(has_bad_number, BAD_NUMBER)


def validate_records(records: DataFrame) -> DataFrame:
    """Add each record's :func:`record_error` as ``error_type``."""
    return decode_messages(records).select(
        *records.columns, record_error().alias("error_type")
    )


def explode_payloads(df: DataFrame, text_col: str) -> DataFrame:
    """Explode ``text_col`` into one row per ``payload``, with its ``position`` in the text."""
    other_cols = [name for name in df.columns if name != text_col]
    exploded = df.select(
        *other_cols,
        posexplode(expr(split_payloads(text_col))).alias("position", "payload"),
    )
    return strip_payloads(exploded)


def strip_payloads(df: DataFrame) -> DataFrame:
    """Trim whitespace from each ``payload`` and drop rows where it is blank."""
    return df.withColumn("payload", expr(strip_whitespace("payload"))).filter(
        col("payload") != ""
    )
