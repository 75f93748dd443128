"""Cluster symbols into trading profiles with k-means."""

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    from_json,
    lit,
    log,
    min_by,
    posexplode,
    shiftrightunsigned,
    size,
    stddev_pop,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from tapeworks.functions.numbers import log_ratio
from tapeworks.sources.scratch import materialize

FEATURES = ("log_trades", "mean_log_value", "log_price_range")

_NUM_INITIALISATIONS = 8
_TRIAL_ITERATIONS = 3
# The fit has converged once an iteration reassigns at most this fraction of the symbols.
_CONVERGENCE_TOLERANCE = 0.01


def trading_profiles(
    trades: DataFrame, num_clusters: int = 4, min_trades: int = 20
) -> DataFrame:
    """Return the features and k-means ``cluster`` of each symbol with at least ``min_trades`` trades.

    Clustering uses standardised features. Initialisation and Lloyd iterations run as aggregations over all
    symbols. Random draws are hashes of the symbol, so the result does not depend on input partitioning.
    No cluster is empty, provided there are at least ``num_clusters`` distinct points.
    """
    price = col("price_usd")
    features_df = materialize(
        trades.groupBy("symbol")
        .agg(
            count("*").alias("trades"),
            avg(log(price) + log("quantity")).alias("mean_log_value"),
            log_ratio(F.max(price), F.min(price)).alias("log_price_range"),
        )
        .filter(col("trades") >= min_trades)
        .withColumn("log_trades", log("trades"))
        .select("symbol", *FEATURES)
    )
    if features_df.isEmpty():
        return features_df.withColumn("cluster", lit(0))
    points = materialize(
        features_df.withColumn("point", _standardise_features(features_df))
    )
    centroid_sets = _init_centroids(points, num_clusters)
    for _ in range(_TRIAL_ITERATIONS):
        centroid_sets, costs = _lloyd_iteration(points, centroid_sets)
    centroids = _run_until_converged(points, centroid_sets[costs.argmin()])
    return points.select(
        *features_df.columns,
        _nearest_centroid(_array_literal(centroids)).alias("cluster")
    )


def _standardise_features(features_df: DataFrame) -> Column:
    """Scale features to zero mean and unit variance, rounding off digits that depend on summation order."""
    moments = features_df.agg(
        *(array(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    return array(
        *(
            (
                F.round((col(name) - mean) / stddev, 8)
                if stddev and stddev > 1e-12
                else lit(0.0)
            )
            for name, (mean, stddev) in zip(FEATURES, moments, strict=True)
        )
    )


def _init_centroids(points: DataFrame, num_clusters: int) -> np.ndarray:
    """Run several k-means++ initialisations in parallel, with one aggregation per centroid.

    For weighted sampling, each symbol draws an exponential key with its squared distance as the rate, and
    the symbol with the smallest key is selected.
    """
    centroid_sets = np.empty((_NUM_INITIALISATIONS, 0, len(FEATURES)))
    for centroid_idx in range(num_clusters):
        uniform = (
            shiftrightunsigned(xxhash64("symbol", "attempt", lit(centroid_idx)), 11)
            + 0.5
        ) / 2.0**53
        sample_key = try_divide(
            -log(uniform),
            coalesce(array_min(_squared_distances(col("centres"))), lit(1.0)),
        )
        sampled = dict(
            _explode_attempts(points, centroid_sets)
            .groupBy("attempt")
            .agg(min_by("point", sample_key))
            .collect()
        )
        if None in sampled.values():
            break
        centroid_sets = np.hstack(
            [
                centroid_sets,
                [[sampled[attempt]] for attempt in range(_NUM_INITIALISATIONS)],
            ]
        )
    return centroid_sets


def _run_until_converged(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run Lloyd iterations until no cluster is empty and the reassigned fraction is within tolerance."""
    while True:
        (means,), _ = _lloyd_iteration(points, centroids[None])
        cluster = _nearest_centroid(_array_literal(centroids))
        is_reassigned = (cluster != _nearest_centroid(_array_literal(means))).cast(
            "double"
        )
        reassigned_fraction, num_nonempty = points.agg(
            avg(is_reassigned), size(collect_set(cluster))
        ).first()
        if reassigned_fraction <= _CONVERGENCE_TOLERANCE and num_nonempty == len(
            centroids
        ):
            return centroids
        centroids = means


def _lloyd_iteration(
    points: DataFrame, centroid_sets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cluster means and cost for each centroid set. Empty clusters are reseeded at the farthest point."""
    sq_distance = array_min(_squared_distances(col("centres")))
    mean = array(*(F.round(avg(col("point")[dim]), 10) for dim in range(len(FEATURES))))
    cluster_stats = (
        _explode_attempts(points, centroid_sets)
        .groupBy("attempt", _nearest_centroid(col("centres")).alias("cluster"))
        .agg(
            mean.alias("mean"),
            F.sum(sq_distance).alias("cost"),
            F.max(struct(sq_distance, "point")).alias("farthest"),
        )
        .collect()
    )
    means = np.empty_like(centroid_sets)
    costs = np.zeros(len(centroid_sets))
    for row in sorted(cluster_stats, key=lambda row: row.farthest):
        means[row.attempt] = row.farthest.point
    for row in cluster_stats:
        means[row.attempt, row.cluster] = row.mean
        costs[row.attempt] += row.cost
    # Cast to float32 to drop the digits that depend on summation order.
    return means, costs.astype(np.float32)


def _explode_attempts(points: DataFrame, centroid_sets: np.ndarray) -> DataFrame:
    return points.select(
        "symbol",
        "point",
        posexplode(_array_literal(centroid_sets)).alias("attempt", "centres"),
    )


def _nearest_centroid(centroids: Column) -> Column:
    distances = _squared_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _squared_distances(centroids: Column) -> Column:
    dims = range(len(FEATURES))
    return transform(
        centroids,
        lambda centroid: sum((col("point")[dim] - centroid[dim]) ** 2 for dim in dims),
    )


def _array_literal(values: np.ndarray) -> Column:
    return from_json(
        lit(json.dumps(values.tolist())),
        "array<" * values.ndim + "double" + ">" * values.ndim,
    )
