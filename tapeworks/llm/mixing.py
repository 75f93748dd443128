"""Mix sources to target weights using Sainte-Lague apportionment of fixed-size word blocks.

Each source's documents are concatenated in a seeded order, repeated once per allowed epoch, and
split into blocks. Blocks are allocated in proportion to the source targets: a source with ``n``
blocks has the quotient ``target / (2n + 1)``, and the highest quotient gets the next block. Shards
take consecutive ranges of this allocation, so each shard and the overall mix are accurate to about
one block per source. A seeded permutation then assigns each source's blocks to its shard quotas.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lag,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from tapeworks.llm.documents import (
    join_results,
    deduplicate_by_id,
    hint_shuffle_hash,
    with_seeded_offset,
)
from tapeworks.llm.text import word_count
from tapeworks.operators.relational import salted_join, repeat_rows
from tapeworks.sources.scratch import materialize


@dataclass(frozen=True)
class MixConfig:
    """Mix settings. ``budget`` scales the corpus word count; ``shard_blocks`` is the target blocks per shard."""

    budget: float = 1.0
    max_epochs: int = 3
    shards: int = 16
    shard_blocks: int = 4096
    seed: int = 0


@dataclass(frozen=True)
class Mix:
    """The result of mixing sources.

    ``documents`` has ``(doc_id, source, size, source_size, target, taken)`` for every document, and
    ``quotas`` has ``(source, shard, blocks)``. ``spans`` is the index for a data loader: each row places
    ``words`` words of ``doc_id``, beginning at word ``start``, at ``block_offset`` in the block
    ``(shard, source, slot)``. ``epoch`` is the repetition number. All indices are zero-based.
    """

    documents: DataFrame
    quotas: DataFrame
    spans: DataFrame
    block_words: int


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> Mix:
    """Allocate the word budget across ``source`` values according to the ``(source, weight)`` rows.

    Targets are capped at ``max_epochs`` times the source size, and the excess is redistributed by weight.
    Only the last block of an exhausted source can be partial. The result is deterministic for a given seed.

    A null source is treated as its own source. Missing, null or negative weights count as zero, and
    duplicate weights are summed. Null and empty texts have size zero; long texts are not truncated.
    Quotient ties are broken by ascending source, nulls first. Rows with a null id are dropped and
    ids are deduplicated. Other columns are ignored. Empty input produces empty output.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text", "source"))
    sizes = materialize(
        docs.select("doc_id", _null_safe_source_key(), word_count("text").alias("size"))
    )
    sources = materialize(_compute_source_targets(sizes, weights, config))
    total_words = sources.agg(F.sum("target")).first()[0] or 0.0
    block_words = max(round(total_words) // (config.shards * config.shard_blocks), 1)
    quotas = materialize(
        allocate_sainte_lague(
            sources, round(round(total_words) / block_words), config.shards
        )
    )

    allocated_words = quotas.groupBy("key").agg(
        (F.sum("blocks") * block_words).alias("drawn")
    )
    sources = materialize(sources.join(allocated_words, "key", "left"))
    doc_offsets = materialize(
        with_seeded_offset(
            sizes, ["key"], ["doc_id"], config.seed, "offset", col("size")
        )
    )
    doc_offsets = salted_join(doc_offsets, sources, ["key"], "documents")
    spans = materialize(
        _split_into_blocks(doc_offsets, block_words, config).join(
            _assign_blocks(quotas, config), ["key", "block"]
        )
    )

    sampled_words = spans.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    documents = doc_offsets.join(sampled_words, "doc_id", "left").fillna({"taken": 0})
    return Mix(
        documents.select(
            "doc_id", "key.source", "size", "source_size", "target", "taken"
        ),
        quotas.select("key.source", "shard", "blocks"),
        spans.select(
            "shard",
            "key.source",
            "slot",
            "block_offset",
            "doc_id",
            "epoch",
            "start",
            "words",
        ),
        block_words,
    )


def mixed_documents(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return the mix as whole documents: one row per document and ``epoch``, with all input columns.

    A document cut off by its source's last block is included if at least half of it was sampled.
    """
    epoch_words = mix.spans.groupBy("doc_id", "epoch").agg(
        F.sum("words").alias("words")
    )
    selected = epoch_words.join(
        mix.documents.select("doc_id", "size"), "doc_id"
    ).filter(2 * col("words") >= col("size"))
    return join_results(
        deduplicate_by_id(docs),
        hint_shuffle_hash(selected.select("doc_id", "epoch")),
        how="inner",
    )


def round_robin_weights(
    docs: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)
) -> DataFrame:
    """Return ``(source, weight)``, assigning weights round-robin to sources in code-point order, nulls last."""
    weight_index = (
        row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    ) % len(weights)
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", lit(list(weights))[weight_index])
    )


def allocate_sainte_lague(
    targets: DataFrame, total_blocks: int, shards: int
) -> DataFrame:
    """Apportion blocks among ``(key, target)`` rows per shard, returning ``(key, shard, first_seat, blocks)``.

    For any total, a key's allocation is within a known margin of its exact share. Only the quotients
    within that margin are ranked, which is a few per key regardless of the number of blocks.
    """
    targets = targets.filter(col("target") > 0).select("key", "target")
    num_keys, total_target = targets.agg(count("*"), F.sum("target")).first()
    cumulative_blocks = lit(
        [total_blocks * (shard + 1) // shards for shard in range(shards)]
    ).cast("array<bigint>")

    def rounded_share(num_blocks: Column) -> Column:
        return floor(
            greatest(num_blocks, lit(0)) * col("target") / (total_target or 1.0) + 0.5
        )

    lower_bound = rounded_share(col("house") - num_keys)
    upper_bound = rounded_share(col("house") + num_keys)
    shard_window = Window.partitionBy("shard")
    rank = row_number().over(
        shard_window.orderBy(desc(col("target") / (2 * col("held") + 1)), "key")
    )
    remaining_blocks = col("house") - F.sum(
        when(col("held") == lower_bound, lower_bound)
    ).over(shard_window)
    totals = (
        targets.select("*", posexplode(cumulative_blocks).alias("shard", "house"))
        .withColumn("held", explode(sequence(lower_bound, upper_bound)))
        .withColumn("wins", rank <= remaining_blocks)
        .groupBy("key", "shard")
        .agg((F.min("held") + count_if("wins")).alias("seats"))
    )
    previous_total = lag("seats", default=0).over(
        Window.partitionBy("key").orderBy("shard")
    )
    return totals.select(
        "key",
        "shard",
        previous_total.alias("first_seat"),
        (col("seats") - previous_total).alias("blocks"),
    )


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to get a null-safe join key."""
    return struct("source").alias("key")


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's target word count, capping exhausted sources and splitting the rest by weight."""
    source_weights = weights.groupBy(_null_safe_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = (
        sizes.groupBy("key")
        .agg(count("*").alias("documents"), F.sum("size").alias("source_size"))
        .join(source_weights, "key", "left")
        .withColumn("weight", greatest("weight", lit(0.0)))
    )
    cap = col("source_size") * config.max_epochs
    global_window = Window.partitionBy()
    exhaustion_order = Window.orderBy(try_divide(cap, "weight").asc_nulls_last(), "key")
    remaining_words = F.sum("source_size").over(global_window) * config.budget - (
        F.sum(cap).over(exhaustion_order) - cap
    )
    remaining_weight = F.sum("weight").over(
        Window.orderBy(try_divide(cap, "weight").desc_nulls_first(), desc("key"))
    )
    source_rates = sources.withColumn(
        "rate", try_divide(remaining_words, remaining_weight)
    )
    rate = coalesce(F.max("rate").over(global_window), lit(0.0))
    return source_rates.select(
        "key",
        "documents",
        "source_size",
        least(cap, rate * col("weight")).alias("target"),
    )


def _split_into_blocks(
    doc_offsets: DataFrame, block_words: int, config: MixConfig
) -> DataFrame:
    """Split documents into spans, one for each allocated block that they overlap."""
    doc_start = col("epoch") * col("source_size") + col("offset")
    block_ids = sequence(
        expr(f"`begin` div {block_words}"), expr(f"(`end` - 1) div {block_words}")
    )
    block_start = col("block") * block_words
    span_start = greatest("begin", block_start)
    return (
        doc_offsets.withColumn(
            "epoch", explode(sequence(lit(0), lit(config.max_epochs - 1)))
        )
        .withColumns(
            {
                "begin": doc_start,
                "end": least(doc_start + col("size"), coalesce("drawn", lit(0))),
            }
        )
        .filter(col("begin") < col("end"))
        .withColumn("block", explode(block_ids))
        .select(
            "key",
            "block",
            "doc_id",
            "epoch",
            (span_start - block_start).alias("block_offset"),
            (span_start - col("begin")).alias("start"),
            (least("end", block_start + block_words) - span_start).alias("words"),
        )
    )


def _assign_blocks(quotas: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``(key, block, shard, slot)``, mapping each source's blocks to its slots by seeded permutation."""
    slots = repeat_rows(quotas, col("blocks"), "slot").withColumn(
        "seat", col("first_seat") + col("slot")
    )
    permuted = with_seeded_offset(
        slots.select("key", col("seat").alias("block")),
        ["key"],
        ["block"],
        config.seed,
        "seat",
    )
    return permuted.join(slots, ["key", "seat"]).select("key", "block", "shard", "slot")
