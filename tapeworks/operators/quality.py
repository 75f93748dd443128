"""Data quality checks on the warehouse tables. Failures are reported but never alter data or fail a job."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from tapeworks.operators.trades import BUY, SELL


@dataclass(frozen=True)
class TableChecks:
    """The checks for one table. ``unique`` columns are checked within each ``unique_within`` group."""

    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()
    accepted_values: Mapping[str, Sequence[str]] = field(default_factory=dict)
    unique_within: Sequence[str] = ()


REQUIRED_TRADE_COLUMNS = (
    "symbol",
    "trade_id",
    "price_usd",
    "quantity",
    "event_timestamp",
)
TRADE_SIDES = (BUY, SELL)
EVENT_TYPES = ("trade",)

# The checks declared for each warehouse table.
WAREHOUSE_CHECKS = {
    "staging": TableChecks(REQUIRED_TRADE_COLUMNS, ["trade_id"]),
    "facts": TableChecks(
        REQUIRED_TRADE_COLUMNS, ["trade_id"], {"trade_side": TRADE_SIDES}
    ),
    "summary": TableChecks(["summary_id", "symbol", "trade_hour"], ["summary_id"]),
}
# The same checks for multi-symbol feeds, where trade IDs are unique only within a symbol.
PER_SYMBOL_CHECKS = {
    table: replace(checks, unique_within=["symbol"])
    for table, checks in WAREHOUSE_CHECKS.items()
}


def find_null_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per null value in ``columns``, with its ``column_name`` and the row's ``columns``."""
    null_column_names = array(*(when(col(name).isNull(), name) for name in columns))
    any_null = reduce(or_, (col(name).isNull() for name in columns))
    exploded = df.filter(any_null).select(
        explode(null_column_names).alias("column_name"), *columns
    )
    return exploded.filter(col("column_name").isNotNull())


def find_duplicate_values(
    df: DataFrame, column: str, *extra_aggs: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Return the non-null values that occur more than once, with ``row_count`` and any extra aggregates."""
    grouped = df.filter(col(column).isNotNull()).groupBy(column, *within)
    return grouped.agg(F.count("*").alias("row_count"), *extra_aggs).filter(
        col("row_count") > 1
    )


def find_unaccepted_values(
    df: DataFrame, column: str, accepted_values: Sequence[str]
) -> DataFrame:
    """Return the non-null values not in ``accepted_values``, as ``(column_name, value, row_count)``."""
    grouped = df.filter(~col(column).isin(*accepted_values)).groupBy(
        col(column).alias("value")
    )
    counts = grouped.agg(F.count("*").alias("row_count"))
    return counts.select(lit(column).alias("column_name"), "value", "row_count")


def count_rejections(quarantine: DataFrame) -> DataFrame:
    """Count rejected rows and distinct payloads per landing day and error type, with the arrival range."""
    return quarantine.groupBy("landing_day", "error_type").agg(
        F.count("*").alias("row_count"),
        count_distinct("payload").alias("distinct_payloads"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
    )


def check_tables(
    tables: Mapping[str, DataFrame],
    checks: Mapping[str, TableChecks] = WAREHOUSE_CHECKS,
) -> DataFrame:
    """Return one row per check. ``failures`` counts rows for ``not_null``, otherwise distinct failing values."""
    results = []
    for table_name, table_checks in checks.items():
        df = tables[table_name]
        if table_checks.not_null:
            null_counts = {
                name: count_if(col(name).isNull()) for name in table_checks.not_null
            }
            results.append(_evaluate_check(df, table_name, "not_null", null_counts))
        for name in table_checks.unique:
            duplicates = find_duplicate_values(
                df, name, within=table_checks.unique_within
            )
            results.append(
                _evaluate_check(duplicates, table_name, "unique", {name: F.count("*")})
            )
        for name, accepted_values in table_checks.accepted_values.items():
            invalid_values = find_unaccepted_values(df, name, accepted_values)
            results.append(
                _evaluate_check(
                    invalid_values, table_name, "accepted_values", {name: F.count("*")}
                )
            )
    return reduce(lambda left, right: left.union(right), results).withColumn(
        "passed", col("failures") == 0
    )


def _evaluate_check(
    df: DataFrame,
    table_name: str,
    check_name: str,
    failure_counts: Mapping[str, Column],
) -> DataFrame:
    """Evaluate one kind of check for several columns in a single pass."""
    results = [
        struct(
            lit(table_name).alias("table_name"),
            lit(name).alias("column_name"),
            lit(check_name).alias("check_name"),
            count.alias("failures"),
        )
        for name, count in failure_counts.items()
    ]
    return df.agg(array(*results).alias("results")).select(inline("results"))
