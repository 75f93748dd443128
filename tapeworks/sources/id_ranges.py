"""Look up stored duplicates of incoming trades without scanning the full fact table.

A resent trade may have a different event time, so its stored duplicate can be in any date partition.
Trade IDs increase within a symbol, however, so each partition covers a narrow ID range. Min/max ID
statistics are stored alongside the table, and a partition is read only if an incoming trade has
that date or an ID within the partition's ranges.

The statistics are a cache that writers do not need to maintain. They are keyed by a fingerprint of
the partition's files, so they are recomputed whenever those files change.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    create_map,
    exists,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tapeworks.sources.tables import ParquetTable

_ID_RANGE_STATS_SCHEMA = (
    "symbol string, least_id bigint, greatest_id bigint, fingerprint string"
)
_SYMBOL_HASH_BUCKETS = 65_536
# Incoming IDs are grouped into blocks of 4,096 consecutive values before joining to the range statistics.
_ID_BLOCK_BITS = 12


def find_duplicate_candidates(
    facts: ParquetTable, incoming_df: DataFrame, dates_df: DataFrame | None = None
) -> DataFrame:
    """Return a superset of the stored facts that match ``incoming_df`` on symbol and trade ID.

    To avoid an extra scan of ``incoming_df``, pass its ``event_date`` values as a small ``dates_df``.
    """
    stored_days = facts.partitions()
    if not stored_days:
        return facts.read()
    required_days = {
        None,
        *facts.partitions_of(incoming_df if dates_df is None else dates_df),
    }
    overlapping_days = _find_overlapping_days(
        facts, [day for day in stored_days if day not in required_days], incoming_df
    )
    return _filter_by_id_ranges(
        facts.read([*required_days, *overlapping_days]), incoming_df
    )


def _find_overlapping_days(
    facts: ParquetTable, days: Sequence[str], incoming_df: DataFrame
) -> list[str]:
    """Return the ``days`` on which a symbol's stored ID range contains one of its incoming IDs."""
    if not days:
        return []
    stats_table = ParquetTable(
        facts.spark, f"{facts.path}/_id_ranges", _ID_RANGE_STATS_SCHEMA, "fingerprint"
    )
    day_by_fingerprint = {facts.fingerprint(day): day for day in days}
    if uncached := day_by_fingerprint.keys() - stats_table.partitions():
        new_stats_df = _compute_id_range_stats(
            facts,
            {day_by_fingerprint[fingerprint]: fingerprint for fingerprint in uncached},
        )
        stats_table.replace_partitions(stats_table.rebalanced(new_stats_df))

    id_blocks_df = incoming_df.groupBy(
        "symbol", shiftright("trade_id", _ID_BLOCK_BITS)
    ).agg(
        F.min("trade_id").alias("from_id"),
        F.max("trade_id").alias("to_id"),
        collect_set("trade_id").alias("ids"),
    )
    min_id = col("least_id")
    max_id = col("greatest_id")
    ranges_overlap = (min_id <= col("to_id")) & (max_id >= col("from_id"))
    contains_id = exists("ids", lambda trade_id: trade_id.between(min_id, max_id))
    matched_df = (
        stats_table.read(day_by_fingerprint)
        .join(id_blocks_df, "symbol")
        .filter(ranges_overlap & contains_id)
    )
    return [
        day_by_fingerprint[fingerprint]
        for fingerprint in stats_table.partitions_of(matched_df)
    ]


def _compute_id_range_stats(
    facts: ParquetTable, fingerprint_by_day: Mapping[str, str]
) -> DataFrame:
    fingerprint_map = create_map(
        *(lit(value) for pair in fingerprint_by_day.items() for value in pair)
    )
    date_column = facts.partition_column
    ranges_df = _id_ranges(facts.read(fingerprint_by_day), "symbol", date_column)
    return ranges_df.withColumn(
        "fingerprint", fingerprint_map[col(date_column).cast("string")]
    ).drop(date_column)


def _filter_by_id_ranges(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Filter out stored facts outside the incoming trade ID ranges before any shuffle.

    Ranges are computed per symbol hash bucket to bound the size of the broadcast.
    """
    bucket = pmod(xxhash64("symbol"), _SYMBOL_HASH_BUCKETS)
    ranges_df = _id_ranges(incoming_df, bucket.alias("slot"))
    in_range = (bucket == col("slot")) & col("trade_id").between(
        col("least_id"), col("greatest_id")
    )
    return stored_df.join(broadcast(ranges_df), in_range, "left_semi")


def _id_ranges(facts_df: DataFrame, *keys: str | Column) -> DataFrame:
    return facts_df.groupBy(*keys).agg(
        F.min("trade_id").alias("least_id"), F.max("trade_id").alias("greatest_id")
    )
