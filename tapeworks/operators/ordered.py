"""Order-dependent calculations that avoid sorting a whole series in one task.

A window partitioned by symbol would sort that symbol's entire history in a single task. These
operators split each series into blocks, such as days, and apply the window within each block. State
from earlier blocks comes from a second, small window over one or two rows per block.

``keys`` identify the series and may be empty. ``order_col`` must be unique within a series, and
``block`` must be non-decreasing in ``order_col``. Rows with a null in any of them are dropped.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    coalesce,
    col,
    floor,
    greatest,
    lag,
    lead,
    lit,
    log,
    row_number,
    struct,
    when,
)

from tapeworks.operators.relational import drop_null_keys

Rank = Callable[[Column], Column]
"""Maps a group's row count to a 1-based rank in ascending order."""

# Values within about 0.025 percent of each other are ranked in the same task.
_BLOCKS_PER_LOG_UNIT = 4096
# Lower bound on the natural logarithm of any positive double.
_LOG_UNDERFLOW_BOUND = -746.0


def with_previous_row(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's ``order_col`` and ``columns``, or null if none."""
    block_window = _block_window(keys, order_col)
    lagged = (
        _assign_blocks(rows, keys, order_col, block)
        .withColumn("_row", struct(order_col, *columns))
        .withColumns(
            {
                "previous": lag("_row").over(block_window),
                "_next": lead(order_col).over(block_window),
            }
        )
    )
    is_block_start = col("previous").isNull()
    # With only boundary rows kept, each block's first row directly follows the previous block's last row.
    first_rows = (
        lagged.filter(is_block_start | col("_next").isNull())
        .withColumn("_opens", is_block_start)
        .withColumn(
            "previous", lag("_row").over(Window.partitionBy(*keys).orderBy(order_col))
        )
        .filter("_opens")
    )
    output_cols = [*rows.columns, "previous"]
    return (
        lagged.filter(~is_block_start)
        .select(output_cols)
        .union(first_rows.select(output_cols))
    )


def with_preceding_max(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block: Column,
    output_col: str,
    value: Column,
) -> DataFrame:
    """Add ``output_col``, the maximum ``value`` over the strictly preceding rows of the series."""
    with_prefix = _with_block_prefix_aggregate(
        _assign_blocks(rows, keys, order_col, block), keys, F.max, value
    )
    preceding_window = _block_window(keys, order_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_max = greatest(F.max(value).over(preceding_window), "_carry")
    return with_prefix.withColumn(output_col, preceding_max).drop("_block", "_carry")


def with_preceding_sum(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block: Column,
    output_col: str,
    value: Column,
) -> DataFrame:
    """Add ``output_col``, the sum of the integer ``value`` over the strictly preceding rows of the series."""
    with_prefix = _with_block_prefix_aggregate(
        _assign_blocks(rows, keys, order_col, block), keys, F.sum, value
    )
    cumulative_window = _block_window(keys, order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_sum = (
        coalesce("_carry", lit(0)) + F.sum(value).over(cumulative_window) - value
    )
    return with_prefix.withColumn(output_col, preceding_sum).drop("_block", "_carry")


def with_row_index(
    rows: DataFrame, keys: Sequence[str], order_col: str, block: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``, the 0-based index of each row within its series."""
    with_prefix = _with_block_prefix_aggregate(
        _assign_blocks(rows, keys, order_col, block), keys, F.sum, lit(1)
    )
    row_index = (
        coalesce("_carry", lit(0))
        + row_number().over(_block_window(keys, order_col))
        - 1
    )
    return with_prefix.withColumn(output_col, row_index).drop("_block", "_carry")


def value_counts(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Count each non-null ``value`` per group as ``copies``, with partial aggregation before the shuffle."""
    return (
        drop_null_keys(rows, *keys, value)
        .groupBy(*keys, value)
        .agg(F.count("*").alias("copies"))
    )


def order_statistics(
    rows: DataFrame, keys: Sequence[str], value: str, **ranks: Rank
) -> DataFrame:
    """Return each group's ``row_count`` and the exact finite ``value`` at each of the named ranks.

    A fine-grained histogram of the :func:`value_counts` identifies the bins that contain a requested
    rank, and only those bins are sorted.
    """
    value_col = col(value)
    magnitude = floor(
        (log(F.abs(value_col.cast("double"))) - _LOG_UNDERFLOW_BOUND)
        * _BLOCKS_PER_LOG_UNIT
    )
    block = coalesce(when(value_col > 0, magnitude).otherwise(-magnitude), lit(0))
    counts = value_counts(rows, keys, value).withColumn("_block", block)

    group_window = Window.partitionBy(*keys)
    histogram = counts.groupBy(*keys, "_block").agg(F.sum("copies").alias("_size"))
    histogram = histogram.withColumns(
        {
            "_below": F.sum("_size").over(group_window.orderBy("_block"))
            - col("_size"),
            "row_count": F.sum("_size").over(group_window),
        }
    )
    offsets = {
        name: rank_fn(col("row_count")) - col("_below")
        for name, rank_fn in ranks.items()
    }
    contains_rank = array_contains(
        array(*(offset.between(1, col("_size")) for offset in offsets.values())), True
    )

    ranked = counts.join(histogram.filter(contains_rank), [*keys, "_block"]).withColumn(
        "_reached", F.sum("copies").over(_block_window(keys, value))
    )
    return ranked.groupBy(*keys).agg(
        F.max("row_count").alias("row_count"),
        *(
            F.min(when(col("_reached") >= offset, value_col)).alias(name)
            for name, offset in offsets.items()
        ),
    )


def percentile_rank(percent: int) -> Rank:
    """Return the rank function for the given percentile, using the nearest-rank method."""
    return lambda count: greatest(ceil(count * percent / 100), lit(1))


def _assign_blocks(
    rows: DataFrame, keys: Sequence[str], order_col: str, block: Column
) -> DataFrame:
    return drop_null_keys(rows.withColumn("_block", block), *keys, order_col, "_block")


def _with_block_prefix_aggregate(
    rows_with_block: DataFrame,
    keys: Sequence[str],
    agg_fn: Callable[[Column], Column],
    value: Column,
) -> DataFrame:
    """Add ``_carry``, the aggregate of ``value`` over all preceding blocks."""
    block_totals = rows_with_block.groupBy(*keys, "_block").agg(
        agg_fn(value).alias("_total")
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefixes = block_totals.select(
        *keys, "_block", agg_fn(col("_total")).over(preceding_window).alias("_carry")
    )
    return rows_with_block.join(prefixes, [*keys, "_block"])


def _block_window(keys: Sequence[str], order_col: str) -> WindowSpec:
    return Window.partitionBy(*keys, "_block").orderBy(order_col)
