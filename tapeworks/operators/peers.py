"""Approximate nearest-neighbour search for each symbol's most correlated peer by hourly returns.

Each hash table maps a series to a key of cross-polytope codes (Andoni et al., "Practical and
optimal LSH for angular distance", 2015). Sorting by that key places similar series close together,
and each is compared only within its *tile* of neighbours. This avoids an all-pairs comparison and
bounds the pairs per symbol and table, regardless of the data distribution. Tables are added until
enough symbols in a fixed-size audit sample are within tolerance of their exact maximum correlation.
"""

import logging
import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tapeworks.functions.times import DAY, floor_to_multiple
from tapeworks.operators.ordered import with_row_index
from tapeworks.operators.relational import last_row_per_key
from tapeworks.operators.risk import MIN_RETURNS
from tapeworks.sources.scratch import materialize, working_tables

# Pickle this module's helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SEED = 7
_INITIAL_HASH_TABLES = 4
# A code holds the index and sign of the largest-magnitude projection onto 16 random directions.
_DIRECTIONS, _CODE_BITS, _CODES = 16, 5, 6
# This sample size estimates a miss rate near 2 percent with a standard error of 0.7 percentage points.
_AUDIT_SAMPLE_SIZE = 400
# Densify series for hashing in chunks of about 64 MB, regardless of history length.
_MAX_DENSE_CELLS = 1 << 23
_PEERS_SCHEMA = pa.schema(
    {"symbol": pa.string(), "peer": pa.string(), "correlation": pa.float64()}
)

Batches = Iterator[pa.RecordBatch]

logger = logging.getLogger(__name__)


def find_correlated_peers(
    returns: DataFrame,
    tile_size: int = 64,
    tolerance: float = 0.05,
    miss_rate: float = 0.02,
) -> DataFrame:
    """Return ``(symbol, return_count, peer, correlation)`` per symbol with enough non-constant returns.

    The correlation is exact and covers every hour in which any symbol has a return, with missing returns
    treated as 0. The search continues until at most ``miss_rate`` of the audited symbols fall more than
    ``tolerance`` below their maximum correlation. ``returns`` is read more than once.
    """
    hours = returns.select("hour_ms").distinct()
    hour_count = hours.count()
    with working_tables(returns.sparkSession) as store:
        series = store(_build_return_vectors(returns, hours))
        symbol_count = series.count()
        ground_truth = store(
            _exact_max_correlations(
                series, math.ceil(symbol_count / _AUDIT_SAMPLE_SIZE), hour_count
            )
        )
        miss_rate_expr = avg(
            (col("possible") - col("correlation") > tolerance).cast("double")
        )

        best_peers, table_ids = None, range(_INITIAL_HASH_TABLES)
        while True:
            candidates = _search_hash_tables(series, table_ids, tile_size, hour_count)
            candidates = (
                candidates if best_peers is None else candidates.union(best_peers)
            )
            best_peers = store(
                last_row_per_key(candidates, ["symbol"], ["correlation", "peer"])
            )
            observed_miss_rate = (
                ground_truth.join(best_peers, "symbol").agg(miss_rate_expr).first()[0]
            )
            if symbol_count < 2 or (
                best_peers.count() == symbol_count and observed_miss_rate <= miss_rate
            ):
                break
            table_ids = range(
                table_ids.stop,
                table_ids.stop + max(table_ids.stop // 2, _INITIAL_HASH_TABLES),
            )

        max_comparisons = (
            table_ids.stop * symbol_count * (min(tile_size, symbol_count) - 1)
        )
        logger.info(
            "%d symbols took %d tables and at most %d comparisons",
            symbol_count,
            table_ids.stop,
            max_comparisons,
        )
        return materialize(
            series.select("symbol", "return_count").join(best_peers, "symbol")
        )


def _build_return_vectors(returns: DataFrame, hours: DataFrame) -> DataFrame:
    """Collect each symbol's returns into a sparse vector with at most one entry per hour."""
    hour_indices = with_row_index(
        hours, [], "hour_ms", floor_to_multiple(col("hour_ms"), 30 * DAY), "slot"
    )
    return (
        returns.join(
            hour_indices.withColumn("slot", col("slot").cast("int")), "hour_ms"
        )
        .groupBy("symbol")
        .agg(
            count("*").alias("return_count"),
            (F.min("log_return") < F.max("log_return")).alias("varies"),
            sort_array(collect_list(struct("slot", "log_return"))).alias("entries"),
        )
        .where((col("return_count") >= MIN_RETURNS) & col("varies"))
        .select("symbol", "return_count", "entries.slot", "entries.log_return")
    )


def _exact_max_correlations(
    series: DataFrame, block_count: int, hour_count: int
) -> DataFrame:
    """Compute each audited symbol's maximum correlation as ``possible``, by blockwise brute-force search."""

    def search_block(block: pa.Table) -> pa.Table:
        is_audited = block["is_audited"].to_numpy()
        return pa.Table.from_batches(
            [
                _find_best_matches(
                    block.filter(is_audited), block.filter(~is_audited), hour_count
                )
            ]
        )

    sample = series.orderBy(xxhash64(lit(_SEED), "symbol"), "symbol").limit(
        _AUDIT_SAMPLE_SIZE
    )
    query_cols = {
        "block": explode(sequence(lit(0), lit(block_count - 1))),
        "is_audited": lit(True),
    }
    candidate_cols = {
        "block": pmod(F.hash("symbol"), lit(block_count)),
        "is_audited": lit(False),
    }
    series_with_block = sample.withColumns(query_cols).union(
        series.withColumns(candidate_cols)
    )
    best_per_block = series_with_block.groupBy("block").applyInArrow(
        search_block, from_arrow_schema(_PEERS_SCHEMA)
    )
    return best_per_block.groupBy("symbol").agg(F.max("correlation").alias("possible"))


def _search_hash_tables(
    series: DataFrame, table_ids: range, tile_size: int, hour_count: int
) -> DataFrame:
    """Find each symbol's most correlated peer within its tile, for each of the given hash tables."""

    def add_hash_keys(batches: Batches) -> Batches:
        chunk_size = max(_MAX_DENSE_CELLS // hour_count, 1)
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            vectors = _unit_vectors(chunk, hour_count)
            for table_id in table_ids:
                yield chunk.append_column(
                    "key", pa.array(_lsh_sort_keys(vectors, table_id))
                )

    def search_tiles(batches: Batches) -> Batches:
        for batch in batches:
            table_bounds = np.flatnonzero(
                np.diff(
                    batch["key"].to_numpy() >> (_CODES * _CODE_BITS),
                    prepend=-1,
                    append=-1,
                )
            )
            for start, stop in zip(table_bounds[:-1], table_bounds[1:], strict=True):
                tiles = np.array_split(
                    np.arange(start, stop), math.ceil((stop - start) / tile_size)
                )
                yield pa.concat_batches(
                    [
                        _find_best_matches(tile, tile, hour_count)
                        for tile in map(batch.take, tiles)
                    ]
                )

    sparse_vectors = series.drop("return_count")
    # The tiebreaker orders series with equal codes differently in each table and lets them span partitions.
    sort_cols = ["key", xxhash64("key", "symbol")]
    return (
        sparse_vectors.mapInArrow(
            add_hash_keys,
            "symbol string, slot array<int>, log_return array<double>, key bigint",
        )
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(search_tiles, from_arrow_schema(_PEERS_SCHEMA))
    )


def _lsh_sort_keys(vectors: np.ndarray, table_id: int) -> np.ndarray:
    """Pack the table ID (high bits) and each vector's LSH codes for that table into a sort key."""
    directions = np.random.default_rng([_SEED, table_id]).standard_normal(
        (_CODES, vectors.shape[1], _DIRECTIONS)
    )
    keys = np.full(len(vectors), table_id, np.int64)
    for projections in vectors @ directions:
        keys = keys << _CODE_BITS | np.hstack([projections, -projections]).argmax(
            axis=1
        )
    return keys


def _find_best_matches(
    queries: pa.Table | pa.RecordBatch,
    candidates: pa.Table | pa.RecordBatch,
    hour_count: int,
) -> pa.RecordBatch:
    """Return the most correlated candidate, if any, for each query series, excluding self-matches."""
    query_symbols, candidate_symbols = (
        np.array(series["symbol"].to_pylist(), object)
        for series in (queries, candidates)
    )
    correlations = (
        _unit_vectors(queries, hour_count) @ _unit_vectors(candidates, hour_count).T
    ).clip(-1, 1)
    correlations[query_symbols[:, None] == candidate_symbols] = -np.inf
    has_peer = np.isfinite(correlations).any(axis=1)
    best_indices = (
        correlations[has_peer].argmax(axis=1)
        if has_peer.any()
        else np.empty(0, np.int64)
    )
    return pa.record_batch(
        [
            query_symbols[has_peer],
            candidate_symbols[best_indices],
            correlations[has_peer, best_indices],
        ],
        schema=_PEERS_SCHEMA,
    )


def _unit_vectors(series: pa.Table | pa.RecordBatch, hour_count: int) -> np.ndarray:
    """Return dense, mean-centred unit vectors whose dot products are Pearson correlations."""
    vectors = np.zeros((len(series), hour_count))
    row_indices = np.repeat(
        np.arange(len(series)), pc.list_value_length(series["slot"]).to_numpy()
    )
    vectors[row_indices, pc.list_flatten(series["slot"]).to_numpy()] = pc.list_flatten(
        series["log_return"]
    ).to_numpy()
    vectors -= vectors.mean(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
