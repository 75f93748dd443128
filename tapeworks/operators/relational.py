"""Relational building blocks that tolerate skewed keys."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    inline,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from tapeworks.sources.scratch import materialize

ROWS_PER_TASK = 500_000
BROADCAST_ROWS = 500_000

# Only the largest groups are salted. Any group beyond this limit holds under 1/10,000 of the rows.
_MAX_SALTED_GROUPS = 10_000


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as parsed text, so that downstream filters do not re-evaluate them.

    Predicate pushdown copies a projection's expressions into the filter. The optimizer does not do
    this for generator output, so the columns are wrapped in a generator that yields exactly one row.
    """
    aliased_cols = [column.alias(name) for name, column in columns.items()]
    return df.select("*", inline(array(struct(*aliased_cols))))


def drop_null_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Drop rows with a null key before a plan branches, where a join would drop them in only one branch.

    Spark reuses a scan and its shuffle across two branches only if their plans are identical.
    """
    return df.filter(reduce(and_, (col(key).isNotNull() for key in keys)))


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order_by`` (ascending, nulls first), using map-side aggregation."""
    return _pick_row_per_key(df, keys, F.min, order_by)


def last_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key by ``order_by`` (ascending, nulls first), using map-side aggregation."""
    return _pick_row_per_key(df, keys, F.max, order_by)


def nulls_last(*columns: str) -> list[Column | str]:
    """Build an ``order_by`` list that sorts these columns with nulls last."""
    return [sort_key for name in columns for sort_key in (col(name).isNull(), name)]


def repeat_rows(df: DataFrame, repeat_count: Column, index_col: str) -> DataFrame:
    """Repeat each row ``repeat_count`` times with a 0-based ``index_col``, splitting large counts across tasks."""
    last_index = repeat_count.cast("bigint") - 1
    chunks = df.filter(repeat_count > 0).withColumn(
        "_run", explode(sequence(lit(0), last_index, lit(ROWS_PER_TASK)))
    )
    indices = sequence("_run", least(col("_run") + (ROWS_PER_TASK - 1), last_index))
    return (
        chunks.repartition(*chunks.columns)
        .withColumn(index_col, explode(indices))
        .drop("_run")
    )


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Prepare a narrow table that is normally small, such as a schedule, for joining to a large one.

    The table is counted and broadcast if it has at most ``max_rows`` rows. Otherwise it is materialized,
    because Spark splits skewed join partitions only if both sides come directly from a shuffle.
    """
    return broadcast(df) if df.count() <= max_rows else materialize(df)


def salted_join(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    size_col: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Inner-join ``df`` to ``groups`` (one row per key), salting skewed keys to spread them across tasks.

    ``size_col`` in ``groups`` holds each group's row count. The largest groups are salted in proportion
    to it, and only the bounded list of those groups is explicitly broadcast.
    ``groups`` is read more than once, so it should be materialized.
    """
    keys = list(keys)
    skewed_groups = groups.filter(col(size_col) > rows_per_task)
    if skewed_groups.isEmpty():
        return df.join(groups, keys)

    salt_factors = (
        skewed_groups.groupBy(xxhash64(*keys).alias("_group"))
        .agg(ceil(F.max(size_col) / rows_per_task).alias("_ways"))
        .orderBy(desc("_ways"), "_group")
        .limit(_MAX_SALTED_GROUPS)
    )
    salt_factor = coalesce("_ways", lit(1))

    def add_salt(join_side: DataFrame, salt: Column) -> DataFrame:
        with_salt_factor = join_side.join(
            broadcast(salt_factors), xxhash64(*keys) == col("_group"), "left"
        )
        return with_salt_factor.withColumn("_salt", salt).drop("_group", "_ways")

    # Salting by input partition ID also spreads exact duplicate rows across tasks.
    salted_df = add_salt(df, spark_partition_id() % salt_factor)
    replicated_groups = add_salt(groups, explode(sequence(lit(0), salt_factor - 1)))
    return salted_df.join(replicated_groups, [*keys, "_salt"]).drop("_salt")


def _pick_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_fn: Callable[[Column], Column],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Select one row per key. The remaining columns break ties, so retries are deterministic."""
    key_and_sort_cols = {
        *keys,
        *(sort_key for sort_key in order_by if isinstance(sort_key, str)),
    }
    row_struct = struct(
        *order_by, *(name for name in df.columns if name not in key_and_sort_cols)
    )
    deduplicated = df.groupBy(*keys).agg(agg_fn(row_struct).alias("_row"))
    return deduplicated.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )
