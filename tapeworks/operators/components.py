"""Connected components of per-symbol graphs with integer node ids.

Edges (``links``) between nearby ids are sent to the same partition, where local components are
computed independently. This leaves a much smaller graph of local components, which is solved by
randomized contraction (Boegeholz, Brand and Todor, "In-database connected component analysis",
2020). The number of iterations is logarithmic in the size of that graph, regardless of its diameter.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    first,
    greatest,
    least,
    lit,
    min_by,
    row_number,
    shiftright,
    stack,
    when,
    xxhash64,
)

from tapeworks.operators.relational import ROWS_PER_TASK, salted_join
from tapeworks.sources.scratch import materialize, working_tables

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Edges are partitioned by the 16,384-id ranges of their two endpoints. Using both endpoints
# reduces skew from high-degree nodes.
_ID_RANGE_BITS = 14

# After one pass a high-degree node takes the id with the lowest hash in its neighbourhood, so a second
# pass with the same seed merges all of its neighbours into it. A new seed would merge only half of them.
_PASSES_PER_SEED = 2


def component_sizes(
    links: DataFrame, links_per_piece: int = ROWS_PER_TASK
) -> DataFrame:
    """Aggregate distinct ``(symbol, left, right)`` edges to ``(symbol, least_node, nodes, links)`` per component."""
    # A node has one row per chunk it appears in, and is counted only under its smallest root.
    node_window = Window.partitionBy("symbol", "node").orderBy("root")
    local_components = materialize(
        find_local_components(links, links_per_piece)
        .withColumns(
            {
                "home": first("root").over(node_window),
                "seen": row_number().over(node_window),
            }
        )
        .groupBy("symbol", "root", "home")
        .agg(count_if(col("seen") == 1).alias("nodes"), F.sum("links").alias("links"))
    )
    cross_chunk_links = local_components.filter(col("root") != col("home"))
    labels = component_labels(
        cross_chunk_links.select("symbol", "root", "home").toDF(*links.columns),
        ["symbol"],
    )
    return (
        local_components.join(
            labels.withColumnRenamed("node", "root"), ["symbol", "root"], "left"
        )
        .groupBy("symbol", coalesce("label", "root").alias("label"))
        .agg(
            F.min("root").alias("least_node"),
            F.sum("nodes").alias("nodes"),
            F.sum("links").alias("links"),
        )
        .drop("label")
    )


def component_labels(links: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return ``(*keys, node, label)`` for each node in the ``(*keys, left, right)`` edges.

    The label is a representative node of the component. ``links`` is read more than once, so materialize it first.
    """
    with working_tables(links.sparkSession) as checkpoint:
        levels = []
        while not levels or not links.isEmpty():
            levels.append(
                checkpoint(
                    _select_leaders(links, keys, draw=len(levels) // _PASSES_PER_SEED)
                )
            )
            links = checkpoint(_contract(links, levels[-1], keys))

        labels = levels.pop().select(*keys, "node", col("leader").alias("label"))
        for leaders in reversed(levels):
            joined = leaders.join(
                labels.withColumnRenamed("node", "leader"), [*keys, "leader"], "left"
            )
            labels = joined.select(
                *keys, "node", coalesce("label", "leader").alias("label")
            )
        return materialize(labels)


def _select_leaders(links: DataFrame, keys: Sequence[str], draw: int) -> DataFrame:
    """Compute each node's ``degree`` and ``leader``: the node or neighbour with the lowest hash, seeded by ``draw``."""
    both_directions = stack(lit(2), "left", "right", "right", "left").alias(
        "node", "neighbour"
    )
    node_hash, neighbour_hash = (
        xxhash64(lit(draw), endpoint) for endpoint in ("node", "neighbour")
    )
    candidate = when(node_hash < neighbour_hash, col("node")).otherwise(
        col("neighbour")
    )
    return (
        links.select(*keys, both_directions)
        .groupBy(*keys, "node")
        .agg(
            min_by(candidate, least(node_hash, neighbour_hash)).alias("leader"),
            count("*").alias("degree"),
        )
    )


def _contract(links: DataFrame, leaders: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace each endpoint with its leader, then drop self-loops and duplicate edges."""
    for endpoint in ("left", "right"):
        with_leader = salted_join(
            links,
            leaders.withColumnRenamed("node", endpoint),
            [*keys, endpoint],
            "degree",
        )
        links = with_leader.withColumn(endpoint, col("leader")).select(
            *keys, "left", "right"
        )
    return (
        links.filter(col("left") != col("right"))
        .select(
            *keys,
            least("left", "right").alias("left"),
            greatest("left", "right").alias("right"),
        )
        .distinct()
    )


def find_local_components(links: DataFrame, links_per_piece: int) -> DataFrame:
    """Return each node's ``root`` (smallest connected node) and outgoing edge count within each chunk of edges.

    Sorted edges are split into chunks of ``links_per_piece``, so a retried task returns the same rows.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, remaining = [], links_per_piece
        for batch in batches:
            while len(batch) >= remaining:
                yield _find_batch_components(
                    pa.concat_batches([*chunk, batch[:remaining]])
                )
                batch = batch[remaining:]
                chunk = []
                remaining = links_per_piece
            chunk.append(batch)
            remaining -= len(batch)
        if remaining < links_per_piece:
            yield _find_batch_components(pa.concat_batches(chunk))

    return (
        links.repartition(
            "symbol",
            *(shiftright(endpoint, _ID_RANGE_BITS) for endpoint in ("left", "right")),
        )
        .sortWithinPartitions("symbol", "left", "right")
        .mapInArrow(
            process_partition, "symbol string, node bigint, root bigint, links bigint"
        )
    )


def _find_batch_components(links: pa.RecordBatch) -> pa.RecordBatch:
    symbols = links["symbol"].dictionary_encode()
    ids, id_ranks = np.unique(
        [links["left"].to_numpy(), links["right"].to_numpy()], return_inverse=True
    )
    # Nodes are indexed by symbol and then by id, so a component's smallest index is also its smallest id.
    codes = symbols.indices.to_numpy().astype(np.int64) * len(ids) + id_ranks.reshape(
        2, -1
    )
    nodes, endpoints = np.unique(codes, return_inverse=True)
    left, right = endpoints.reshape(2, -1)
    node_ids = ids[nodes % len(ids)]
    return pa.RecordBatch.from_pydict(
        {
            "symbol": symbols.dictionary.take(nodes // len(ids)),
            "node": node_ids,
            "root": node_ids[_find_component_roots(len(nodes), left, right)],
            "links": np.bincount(left, minlength=len(nodes)),
        }
    )


def _find_component_roots(
    node_count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run union-find: attach each root to its smallest adjacent root and compress paths until convergence."""
    root = np.arange(node_count)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, compressed := root[root]):
            root = compressed
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    return root
