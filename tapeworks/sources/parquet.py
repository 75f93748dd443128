"""Shared Parquet read and write helpers that apply the same settings to every table."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    collect_set,
    from_json,
    inline,
    lit,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType, StructType

from tapeworks.session import get_unset_defaults, scoped_settings
from tapeworks.sources.files import Folder

Written = TypeVar("Written")

WRITE_DEFAULTS = {
    # Unlike the legacy INT96, this type has statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Most tasks write only a few partitions, so concurrent writers avoid a sort by partition column.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}


def use_write_defaults(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply ``WRITE_DEFAULTS`` without overriding settings already set on the session."""
    return scoped_settings(spark, get_unset_defaults(spark, WRITE_DEFAULTS))


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "append"
) -> None:
    """Write ``rows`` as Parquet. Dynamic partition overwrite replaces only the partitions present in ``rows``."""
    spark = rows.sparkSession
    writer = rows.write.mode(mode).option("partitionOverwriteMode", "dynamic")
    with use_write_defaults(spark):
        writer.partitionBy(*partition_by).parquet(path)


def write_concurrently(spark: SparkSession, *write_fns: Callable[[], None]) -> None:
    """Write to different tables concurrently. Errors are raised only after all writes have finished."""
    with use_write_defaults(spark), ThreadPoolExecutor(len(write_fns)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write_fn))
            for write_fn in write_fns
        ]
    for future in futures:
        future.result()


def write_and_observe(
    write_fn: Callable[[DataFrame], Written], rows: DataFrame, **columns: Column
) -> tuple[Written, DataFrame]:
    """Return the result of ``write_fn(rows)`` and the distinct combinations of ``columns``, cast to strings.

    The values are observed during the write to avoid a second scan. They are collected on the
    driver, so use this only for low-cardinality columns such as dates.
    """
    string_columns = [
        column.cast("string").alias(name) for name, column in columns.items()
    ]
    observation = Observation()
    result = write_fn(
        rows.observe(
            observation, to_json(collect_set(struct(*string_columns))).alias("noted")
        )
    )
    observed_values = from_json(
        lit(observation.get["noted"]), ArrayType(rows.select(*string_columns).schema)
    )
    return result, rows.sparkSession.range(1, numPartitions=1).select(
        inline(observed_values)
    )


def read_parquet(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read a Parquet dataset, or return an empty DataFrame if the path does not exist yet."""
    if Folder(spark, path).exists():
        return spark.read.schema(schema).parquet(path)
    return empty_dataframe(spark, schema)


def empty_dataframe(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    row_type = f"struct<{schema}>" if isinstance(schema, str) else schema
    return spark.range(0).select(inline(array(lit(None).cast(row_type)))).limit(0)
