"""Exact Jaccard similarity join on word shingles, using adaptive prefix filtering.

With shingles sorted by ascending document frequency, two similar sets share at least one shingle in
their base prefixes. If the prefixes are extended by ``m - 1`` they share at least ``m`` (Wang, Li and
Feng, "Can we beat the prefix filtering?", 2012). Each set uses the ``m`` with the lowest estimated
cost. Candidate pairs come from a match in the base prefixes, and are verified only if the extended
prefixes have at least as many matches as the smaller ``m`` of the two sets.

Three optimizations keep large clusters cheap. Identical sets are deduplicated before the join.
Shingles unique to one document are only counted. For connected components, each set is first compared
with the leader (the most typical set) of each prefix shingle, after which only pairs that are not yet
connected are considered.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_min,
    bit_count,
    bit_xor,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tapeworks.llm.documents import deduplicate_by_id, hint_shuffle_hash
from tapeworks.llm.shared_keys import (
    Occurrences,
    find_shared_keys,
    word_count_upper_bound,
)
from tapeworks.llm.text import let
from tapeworks.llm.word_arrays import (
    Words,
    expand_runs,
    counts_to_offsets,
    run_bounds,
    slice_batches,
    limit_arrow_batch_size,
    window_hashes,
)
from tapeworks.operators.components import component_labels
from tapeworks.operators.relational import salted_join
from tapeworks.sources.scratch import Materializer, materialize, working_tables

_PAIRS_PER_TASK = 1_000_000
_SIGNATURE_WORDS = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate matching settings. ``max_matches`` caps prefix extension and does not affect results."""

    shingle_words: int = 5
    threshold: float = 0.75
    max_matches: int = 4

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and self.shingle_words > 0 and self.max_matches > 0
        ):
            raise ValueError(f"{self} needs a threshold in (0, 1] and positive counts")

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum number of shingles a set of this size must share with any similar set."""
        return _ceil_fraction(size, self._exact_threshold())

    def needed_overlap(self, size: Column, other_size: Column) -> Column:
        """Return the number of shingles two sets of these sizes must share to meet the threshold."""
        threshold = self._exact_threshold()
        return _ceil_fraction(size + other_size, threshold / (1 + threshold))

    def _exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)


def jaccard_components(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)``, labelling each connected component by its smallest id.

    A document's shingle set is its distinct n-grams of ``shingle_words`` words, with ASCII letters
    lowercased; a shorter text is a single shingle. Shingles are compared by 64-bit hash. The
    threshold is inclusive.

    Texts that are null or contain no words have no shingles and match nothing. Long texts are not
    truncated. Rows with a null id are dropped and duplicate ids are counted once. Other columns are
    ignored. Empty input produces empty output.
    """
    with working_tables(docs.sparkSession) as store, limit_arrow_batch_size(
        docs.sparkSession
    ):
        members, sets = _build_shingle_index(docs, config, store)
        prefixes = _build_prefixes(sets, config)
        groups = sets.select("set_id", col("set_id").alias("group"))
        for find_matches in (_matches_with_leaders, _matches_across_groups):
            matches = find_matches(prefixes.join(groups, "set_id"), store)
            groups = store(
                _merge_groups(groups, store(_verify_candidates(matches, sets, config)))
            )

        group_stats = store(
            groups.groupBy("group").agg(
                F.min("set_id").alias("least"), F.count("*").alias("sets")
            )
        )
        labelled = members.join(
            salted_join(groups, group_stats, ["group"], "sets"), "set_id", "left"
        )
        return materialize(
            labelled.select(
                "doc_id",
                "n_shingles",
                coalesce("least", "set_id").alias("component_id"),
            )
        )


def jaccard_links(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return similar pairs of distinct sets ``(left_id, right_id, jaccard)``, and ``(doc_id, n_shingles, set_id)``.

    A set's id is the smallest ``doc_id`` with that set. Input is handled as in :func:`jaccard_components`.
    Prefer that function for large near-duplicate clusters, where the number of pairs grows quadratically.
    """
    with working_tables(docs.sparkSession) as store, limit_arrow_batch_size(
        docs.sparkSession
    ):
        members, sets = _build_shingle_index(docs, config, store)
        prefixes = _build_prefixes(sets, config).withColumn("group", col("set_id"))
        links = _verify_candidates(
            _matches_across_groups(prefixes, store), sets, config
        )
        id_columns = least("left", "right").alias("left_id"), greatest(
            "left", "right"
        ).alias("right_id")
        return materialize(links.select(*id_columns, "jaccard")), materialize(members)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each of the :func:`jaccard_components`, with all its columns."""
    docs = deduplicate_by_id(docs)
    duplicates = jaccard_components(docs, config).filter(
        col("doc_id") != col("component_id")
    )
    return docs.join(hint_shuffle_hash(duplicates), "doc_id", "left_anti")


def _build_shingle_index(
    docs: DataFrame, config: SimilarityConfig, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the document-to-set mapping, and the sets with enough shared shingles to meet the threshold."""
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    shingle_words = config.shingle_words
    members = store(_assign_set_ids(docs, shingle_words, store))
    shared = find_shared_keys(
        docs,
        lambda batch: _shingle_occurrences(batch, shingle_words),
        word_count_upper_bound(docs),
    )
    shared = store(shared.select("doc_id", "key").toDF("set_id", "shingle"))
    sizes = members.filter(col("doc_id") == col("set_id")).select(
        "set_id", col("n_shingles").alias("size")
    )
    shared_counts = shared.groupBy("set_id").count().join(sizes, "set_id")
    eligible_sets = store(
        shared_counts.filter(col("count") >= config.least_overlap(col("size"))).drop(
            "count"
        )
    )
    return members, store(
        _order_shingles_by_frequency(
            store(shared.join(eligible_sets, "set_id")), config, store
        )
    )


def _assign_set_ids(
    docs: DataFrame, shingle_words: int, store: Materializer
) -> DataFrame:
    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = _shingle_sets(batch["text"], shingle_words)
            digests = [hashlib.sha256(shingles).digest()[:16] for shingles in sets]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": list(map(len, sets)),
                    "digest": digests,
                }
            )

    doc_digests = store(
        docs.mapInArrow(
            compute_digests, "doc_id bigint, n_shingles bigint, digest binary"
        )
    )
    digest_stats = store(
        doc_digests.groupBy("digest").agg(
            F.min("doc_id").alias("least"), F.count("*").alias("copies")
        )
    )
    set_id = when(col("n_shingles") > 0, col("least")).otherwise(col("doc_id"))
    return salted_join(doc_digests, digest_stats, ["digest"], "copies").select(
        "doc_id", "n_shingles", set_id.alias("set_id")
    )


def _shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    words = Words(texts, lower_ascii=True)
    hashes = words.hashes()
    window_counts = np.maximum(words.counts - shingle_words + 1, 0)
    text_idx, position = expand_runs(window_counts)
    sets = np.split(
        window_hashes(hashes, words.first[text_idx] + position, shingle_words),
        counts_to_offsets(window_counts)[1:-1],
    )
    for short_idx in np.flatnonzero(
        (words.counts > 0) & (words.counts < shingle_words)
    ):
        sets[short_idx] = window_hashes(
            hashes, words.first[[short_idx]], words.counts[short_idx]
        )
    return [
        sorted_hashes[run_bounds(sorted_hashes)[:-1]]
        for sorted_hashes in map(np.sort, sets)
    ]


def _shingle_occurrences(batch: pa.RecordBatch, shingle_words: int) -> Occurrences:
    sets = _shingle_sets(batch["text"], shingle_words)
    keys = np.concatenate(sets)
    doc_ids = np.repeat(batch["doc_id"].to_numpy(), list(map(len, sets)))
    return Occurrences(keys, keys, doc_ids, np.zeros(len(keys), np.int32))


def _order_shingles_by_frequency(
    set_shingles: DataFrame, config: SimilarityConfig, store: Materializer
) -> DataFrame:
    """Sort each set's shared shingles by frequency, and add its required prefix ``matches`` and ``typical`` score."""
    shingle_counts = store(
        set_shingles.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    min_overlap = config.least_overlap(col("size"))
    ranked = (
        salted_join(set_shingles, shingle_counts, ["shingle"], "holders")
        .repartition("set_id")
        .groupBy("set_id", "size")
        .agg(
            sort_array(collect_list(struct("holders", "shingle"))).alias("ranked"),
            (F.sum("holders") / col("size")).alias("typical"),
            _bitmap_signature(col("shingle")).alias("signature"),
        )
        .filter(F.size("ranked") >= min_overlap)
    )
    matches = let(
        col("ranked.holders"),
        lambda frequencies: optimal_prefix_matches(frequencies, min_overlap, config),
    )
    return ranked.withColumns(
        {"matches": matches, "shingles": col("ranked.shingle")}
    ).drop("ranked")


def _bitmap_signature(shingle: Column) -> Column:
    """Aggregate shingles into an XOR bitmap, one bit flip each (Sandes, Teodoro and Melo, "Bitmap filter", 2020).

    The Hamming distance between two signatures is a lower bound on the size of the sets' symmetric difference.
    """
    word_idx = pmod(shiftright(shingle, 6), lit(_SIGNATURE_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), shingle.bitwiseAND(63).cast("int")
    )
    return array(
        *(
            bit_xor(when(word_idx == i, bit_mask).otherwise(0))
            for i in range(_SIGNATURE_WORDS)
        )
    )


def optimal_prefix_matches(
    frequencies: Column, min_overlap: Column, config: SimilarityConfig
) -> Column:
    """Choose how many prefix matches a set requires, given the ascending ``frequencies`` of its shared shingles.

    Each candidate costs a prefix comparison, and each that passes the filter costs a full set comparison.
    Every other set containing a prefix shingle counts as a hit, and a passing candidate accounts for one
    hit per match. A longer prefix therefore lowers the cost unless the shingles it adds are frequent.
    """

    def prefix_length(matches: int) -> Column:
        return (F.size(frequencies) - min_overlap + matches).cast("int")

    def count_hits(matches: int) -> Column:
        return aggregate(
            F.slice(frequencies, 1, prefix_length(matches)),
            lit(0.0),
            lambda acc, count: acc + count - 1,
        )

    def estimate_cost(matches: int) -> Column:
        num_to_verify = least(count_hits(1), count_hits(matches) / matches)
        cost = count_hits(1) * prefix_length(matches) + num_to_verify * F.size(
            frequencies
        )
        return when(
            min_overlap >= matches,
            struct(cost.alias("cost"), lit(matches).alias("matches")),
        )

    return array_min(array(*map(estimate_cost, range(1, config.max_matches + 1))))[
        "matches"
    ]


def _build_prefixes(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Add each set's ``prefix``, omitting the unique shingles that sort first, and its ``shared`` shingle count."""
    prefix_length = (
        F.size("shingles") - config.least_overlap(col("size")) + col("matches")
    )
    prefix_columns = {
        "prefix": F.slice("shingles", 1, prefix_length.cast("int")),
        "shared": F.size("shingles"),
    }
    return sets.withColumns(prefix_columns).drop("shingles")


def _build_inverted_index(prefixes: DataFrame) -> DataFrame:
    """Return postings ``(shingle, b)``, where ``b`` describes a set and ``b.rest`` counts its shingles from this one on."""
    exploded = prefixes.select("*", posexplode("prefix").alias("rank", "shingle"))
    remaining = (col("shared") - col("rank")).alias("rest")
    posting = struct(
        "typical", "set_id", "group", "size", "shared", "signature", remaining
    )
    return exploded.select("shingle", posting.alias("b"))


def _matches_with_leaders(prefixes: DataFrame, store: Materializer) -> DataFrame:
    """Pair each posting ``b`` of a prefix shingle with its leader ``a``, the one with the highest ``typical`` score."""
    postings = _build_inverted_index(prefixes)
    leaders = postings.groupBy("shingle").agg(
        F.max("b").alias("a"), F.count("*").alias("holders")
    )
    return salted_join(
        postings, store(leaders.filter(col("holders") > 1)), ["shingle"], "holders"
    )


def _matches_across_groups(prefixes: DataFrame, store: Materializer) -> DataFrame:
    """Return ``(a, b)`` once per prefix shingle two sets share, unless both are in that shingle's largest group.

    Only sets outside that group probe the shingle's posting list, which is partitioned to bound the
    number of pairs per task.
    """
    postings = _build_inverted_index(prefixes)
    cross_group_shingles = store(
        postings.groupBy("shingle", "b.group")
        .count()
        .groupBy("shingle")
        .agg(
            F.max(struct("count", "group")).alias("largest"),
            F.sum("count").alias("holders"),
        )
        .filter(col("largest.count") < col("holders"))
    )
    num_pairs = col("holders").cast("double") * (col("holders") - col("largest.count"))
    posting_lists = store(
        salted_join(postings, cross_group_shingles, ["shingle"], "holders").select(
            "shingle",
            "b",
            (col("b.group") != col("largest.group")).alias("probes"),
            least(ceil(num_pairs / _PAIRS_PER_TASK), "holders").alias("parts"),
        )
    )
    partition_ids = explode(sequence(lit(0), col("parts") - 1))
    probes = posting_lists.filter("probes").select(
        "shingle", col("b").alias("a"), partition_ids.alias("part")
    )
    partitioned = posting_lists.withColumn("part", pmod(xxhash64("b.set_id"), "parts"))
    return probes.join(partitioned, ["shingle", "part"]).filter(
        ~col("probes") | (col("a.set_id") < col("b.set_id"))
    )


def _verify_candidates(
    matches: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the groups ``(left, right)`` and ``jaccard`` similarity of each candidate pair that meets the threshold."""
    required_overlap = config.needed_overlap(col("a.size"), col("b.size"))
    # Positional filter: from a similar pair's first shared shingle on, both sets have enough left to reach the overlap.
    first_matches = matches.filter(
        (col("a.group") != col("b.group"))
        & (least("a.rest", "b.rest") >= required_overlap)
    )
    candidates = (
        first_matches.filter(_overlap_upper_bound() >= required_overlap)
        .select(
            *(
                col(f"{side}.{field}").alias(f"{side}_{field}")
                for side in "ab"
                for field in ("set_id", "group", "size")
            ),
            required_overlap.alias("needed"),
        )
        .distinct()
    )

    required_matches = least("a_matches", "b_matches")
    suffix_length = (col("needed") - required_matches).cast("int")
    pair_prefixes = (
        F.slice(f"{side}_prefix", 1, col(f"{side}_shared") - suffix_length)
        for side in "ab"
    )
    with_prefixes = _join_pair_columns(
        candidates, _build_prefixes(sets, config), "prefix", "shared", "matches"
    )
    filtered = with_prefixes.filter(
        F.size(array_intersect(*pair_prefixes)) >= required_matches
    ).select(candidates.columns)

    overlap = F.size(array_intersect("a_shingles", "b_shingles"))
    jaccard = overlap / (col("a_size") + col("b_size") - overlap)
    verified = _join_pair_columns(filtered, sets, "shingles").filter(
        overlap >= col("needed")
    )
    return verified.select("a_group", "b_group", jaccard).toDF(
        "left", "right", "jaccard"
    )


def _overlap_upper_bound() -> Column:
    """Return an upper bound on the overlap of sets ``a`` and ``b``, based on their bitmap signatures."""
    xor_words = (
        col("a.signature")[i].bitwiseXOR(col("b.signature")[i])
        for i in range(_SIGNATURE_WORDS)
    )
    return (col("a.shared") + col("b.shared") - sum(map(bit_count, xor_words))) / 2


def _join_pair_columns(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    for side in "ab":
        aliased_sets = sets.select(
            *(col(name).alias(f"{side}_{name}") for name in ("set_id", *columns))
        )
        pairs = pairs.join(aliased_sets, f"{side}_set_id")
    return pairs


def _merge_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    labels = component_labels(links.select("left", "right")).withColumnRenamed(
        "node", "group"
    )
    return groups.join(labels, "group", "left").select(
        "set_id", coalesce("label", "group").alias("group")
    )


def _ceil_fraction(count: Column, fraction: Fraction) -> Column:
    return ceil(count * fraction.numerator / fraction.denominator)
