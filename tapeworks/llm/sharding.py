"""Partition documents into balanced shards that co-locate linked documents, using label propagation.

The method follows Ugander and Backstrom, "Balanced label propagation for partitioning massive
graphs", 2013. Each pass proposes moving a linked document to the shard with most of its neighbors,
and each pair of shards accepts the highest-gain moves up to a byte quota. Unlinked documents do not
affect the edge cut, so they are assigned last to even out shard sizes.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    greatest,
    least,
    lit,
    octet_length,
    sha2,
    shiftright,
    stack,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tapeworks.llm.documents import (
    join_results,
    deduplicate_by_id,
    hint_shuffle_hash,
    with_seeded_offset,
)
from tapeworks.llm.text import null_to_empty
from tapeworks.operators.ordered import with_preceding_sum
from tapeworks.operators.relational import salted_join
from tapeworks.sources.parquet import write_parquet
from tapeworks.sources.scratch import Materializer, materialize, working_tables

# Bytes that each record occupies in a shard in addition to its text.
RECORD_OVERHEAD_BYTES = 8

# Split proposals of equal gain into 256 hash ranges that are processed independently.
_HASH_BUCKET_SHIFT = 56


@dataclass(frozen=True)
class ShardConfig:
    """Sharding settings. ``slack`` is the allowed relative deviation from the mean size, up to document granularity.

    Iteration stops once a pass reduces the edge cut by at most ``min_gain`` of all links, or after
    ``max_passes``. Stopping early leaves a larger edge cut but still assigns every document.
    """

    shards: int = 24
    slack: float = 0.01
    min_gain: float = 0.005
    max_passes: int = 20
    seed: int = 0


def assign_shards(
    docs: DataFrame, links: DataFrame, config: ShardConfig = ShardConfig()
) -> DataFrame:
    """Return ``(doc_id, size, shard, slot)`` given ``(left, right)`` links between ids. Slots are zero-based.

    ``size`` is the full byte length of the text (zero for null) plus the record overhead. A linked group
    too large for one shard fills one, and the remainder stays spread across others. Links are undirected
    and deduplicated; self-links and links to null or unknown ids are ignored. The seed breaks ties.
    Rows with a null id are dropped and ids are deduplicated. Other columns are ignored.
    Empty input produces empty output.
    """
    size = (
        octet_length(null_to_empty("text")).cast("bigint") + RECORD_OVERHEAD_BYTES
    ).alias("size")
    with working_tables(docs.sparkSession) as store:
        nodes = store(
            deduplicate_by_id(docs.select("doc_id", "text")).select("doc_id", size)
        )
        edges = store(_build_symmetric_edges(links, nodes))
        degrees = edges.groupBy("doc_id").agg(F.count("*").alias("degree"))
        nodes = store(nodes.join(degrees, "doc_id", "left"))
        linked = nodes.filter(col("degree").isNotNull())
        unlinked = nodes.filter(col("degree").isNull())
        linked_bytes = _total(linked, "size")
        unlinked_bytes = _total(unlinked, "size")

        assignments = store(
            _fill_least_loaded_shards(
                linked, linked_bytes, [0] * config.shards, config.seed
            )
        )
        # Unlinked documents can compensate for this much imbalance among the linked documents.
        max_imbalance = (
            unlinked_bytes + config.slack * (linked_bytes + unlinked_bytes)
        ) / config.shards
        assignments = _propagate_labels(
            assignments, edges, max_imbalance, config, store
        )
        all_assignments = store(
            assignments.union(
                _fill_least_loaded_shards(
                    unlinked,
                    unlinked_bytes,
                    _collect_shard_sizes(assignments, config.shards),
                    config.seed,
                )
            )
        )
        with_slots = with_seeded_offset(
            all_assignments, ["shard"], ["doc_id"], config.seed, "slot"
        )
        return materialize(with_slots.select("doc_id", "size", "shard", "slot"))


def write_shards(docs: DataFrame, assignments: DataFrame, output_dir: str) -> None:
    """Write documents to a new Parquet directory using the ``assignments`` from :func:`assign_shards`.

    Each shard is a ``shard=N`` partition written by multiple tasks. Reading its files in name order
    yields rows in slot order. Rows are filtered and deduplicated as in :func:`assign_shards` and keep
    all their columns, including null ones, except that ``shard`` and ``slot`` overwrite existing columns
    of the same name. Empty input writes no shards.
    """
    sharded_docs = join_results(
        deduplicate_by_id(docs),
        hint_shuffle_hash(assignments.select("doc_id", "shard", "slot")),
        how="inner",
    )
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    write_parquet(sorted_docs, output_dir, ["shard"], mode="errorifexists")


def exact_duplicate_links(docs: DataFrame) -> DataFrame:
    """Return ``(left, right)`` links from each text's smallest id to its duplicates. Null text counts as empty."""
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    digests = materialize(
        docs.select(
            col("doc_id").alias("right"),
            sha2(null_to_empty("text"), 256).alias("digest"),
        )
    )
    groups = digests.groupBy("digest").agg(
        F.min("right").alias("left"), F.count("*").alias("copies")
    )
    duplicates = salted_join(
        digests, materialize(groups.filter(col("copies") > 1)), ["digest"], "copies"
    )
    return duplicates.filter(col("left") != col("right")).select("left", "right")


def _build_symmetric_edges(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``(doc_id, neighbour)`` edges in both directions for every link between two distinct documents."""
    links = links.select("left", "right").filter(col("left") != col("right"))
    for endpoint in ("left", "right"):
        links = links.join(
            nodes.select(col("doc_id").alias(endpoint)), endpoint, "left_semi"
        )
    return links.select(
        stack(lit(2), "left", "right", "right", "left").alias("doc_id", "neighbour")
    ).distinct()


def _propagate_labels(
    assignments: DataFrame,
    edges: DataFrame,
    max_imbalance: float,
    config: ShardConfig,
    store: Materializer,
) -> DataFrame:
    num_links = edges.count() / 2
    for iteration in range(config.max_passes):
        proposals = store(_propose_moves(assignments, edges, iteration, config.seed))
        gain = 0
        if not proposals.isEmpty():
            moves = store(
                _accept_moves(
                    proposals,
                    _compute_move_quotas(
                        proposals,
                        _collect_shard_sizes(assignments, config.shards),
                        max_imbalance,
                    ),
                )
            )
            updated = assignments.join(moves, "doc_id", "left").withColumn(
                "shard", coalesce("target", "shard")
            )
            assignments = store(updated.select(assignments.columns))
            gain = _total(moves, "gain")
        if iteration > 0 and gain <= config.min_gain * num_links:
            break
    return assignments


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, iteration: int, seed: int
) -> DataFrame:
    """Propose a ``target`` shard where a document would have ``gain`` more neighbors than in its current one.

    Moving all neighbors at once would only swap their shards. To avoid this oscillation, even passes
    only move documents toward neighbors with smaller ids, which co-locates a star graph in one step.
    Odd passes let a random half of the documents move without that restriction.
    """
    neighbor_shards = assignments.select(
        col("doc_id").alias("neighbour"), col("shard").alias("target"), "degree"
    )
    neighbor_counts = (
        salted_join(edges, neighbor_shards, ["neighbour"], "degree")
        .groupBy("doc_id", "target")
        .agg(F.count("*").alias("votes"), F.min("neighbour").alias("eldest"))
    )
    seeded_hash = xxhash64(lit(seed), lit(iteration), "doc_id")
    can_move = seeded_hash > 0 if iteration % 2 else col("eldest") < col("doc_id")
    return (
        neighbor_counts.join(assignments, "doc_id")
        .groupBy("doc_id", "size", "shard")
        .agg(
            F.max(
                when(can_move, struct("votes", bitwise_not("eldest"), "target"))
            ).alias("best"),
            F.sum(when(col("target") == col("shard"), col("votes")).otherwise(0)).alias(
                "at_home"
            ),
        )
        .withColumns({"gain": col("best.votes") - col("at_home"), "draw": seeded_hash})
        .filter(col("gain") > 0)
        .select("doc_id", "size", "shard", "best.target", "gain", "draw")
    )


def _compute_move_quotas(
    proposals: DataFrame, shard_sizes: Sequence[int], max_imbalance: float
) -> DataFrame:
    """Compute how many bytes may move from each ``shard`` to each ``target``.

    Equal flows in both directions between two shards are always allowed. The surplus is scaled down so
    that the target ends at most ``max_imbalance`` above the mean size, and the origin at most that far below.
    """
    deviations = lit(
        [size - sum(shard_sizes) / len(shard_sizes) for size in shard_sizes]
    )
    pair_window = Window.partitionBy(
        least("shard", "target"), greatest("shard", "target")
    )
    exchanged = when(
        F.count("*").over(pair_window) == 2, F.min("wanted").over(pair_window)
    ).otherwise(0)
    flows = (
        proposals.groupBy("shard", "target")
        .agg(F.sum("size").alias("wanted"))
        .withColumn("exchanged", exchanged)
    )

    surplus = col("wanted") - col("exchanged")
    inflow_scale = try_divide(
        max_imbalance - deviations[col("target")],
        F.sum(surplus).over(Window.partitionBy("target")),
    )
    outflow_scale = try_divide(
        max_imbalance + deviations[col("shard")],
        F.sum(surplus).over(Window.partitionBy("shard")),
    )
    scale = greatest(least(inflow_scale, outflow_scale, lit(1.0)), lit(0.0))
    return flows.select(
        "shard", "target", (col("exchanged") + scale * surplus).alias("quota")
    )


def _accept_moves(proposals: DataFrame, quotas: DataFrame) -> DataFrame:
    """Accept proposals in descending gain order up to their quota, returning ``(doc_id, target, gain)``."""
    prioritized = proposals.withColumn("place", struct(-col("gain"), "draw", "doc_id"))
    range_bucket = struct(-col("gain"), shiftright("draw", _HASH_BUCKET_SHIFT))
    return (
        with_preceding_sum(
            prioritized,
            ["shard", "target"],
            "place",
            range_bucket,
            "ahead",
            col("size"),
        )
        .join(materialize(quotas), ["shard", "target"])
        .filter(col("ahead") + col("size") <= col("quota"))
        .select("doc_id", "target", "gain")
    )


def _fill_least_loaded_shards(
    nodes: DataFrame, total_bytes: int, shard_sizes: Sequence[int], seed: int
) -> DataFrame:
    """Add ``shard`` by water-filling: assign nodes in seeded order to bring the smallest shards to equal size."""
    fill_level = min(
        (total_bytes + prefix_sum) / count
        for count, prefix_sum in enumerate(accumulate(sorted(shard_sizes)), 1)
    )
    end_offsets = list(accumulate(max(fill_level - size, 0.0) for size in shard_sizes))
    midpoint = col("offset") + col("size") / 2
    shard = F.size(F.filter(lit(end_offsets), lambda end: end <= midpoint))
    with_offsets = with_seeded_offset(
        nodes, [], ["doc_id"], seed, "offset", col("size")
    )
    return with_offsets.select(*nodes.columns, shard.alias("shard"))


def _collect_shard_sizes(assignments: DataFrame, num_shards: int) -> list[int]:
    totals = dict(assignments.groupBy("shard").sum("size").collect())
    return [totals.get(shard, 0) for shard in range(num_shards)]


def _total(df: DataFrame, column: Column | str) -> int:
    return df.agg(F.sum(column)).first()[0] or 0
