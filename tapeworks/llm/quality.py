"""Quality filters: per-document text statistics and per-host boilerplate line removal."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    flatten,
    get,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tapeworks.llm.documents import (
    join_results,
    deduplicate_by_id,
    hint_shuffle_hash,
    with_fields,
)
from tapeworks.llm.text import (
    WORD_PATTERN,
    let,
    lines,
    ngram_hashes,
    null_to_empty,
    remove_lines,
    words,
)
from tapeworks.operators.relational import evaluate_once, salted_join
from tapeworks.sources.scratch import materialize, working_tables

_SYMBOL = r"[#*$%&|<>]"
_REPEAT_NGRAM_SIZE = 3


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the base quality checks, boilerplate detection, and the share of words removed."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 4
    max_line_host_share: float = 0.005
    max_removed_percent: int = 50


def apply_quality_rules(
    docs: DataFrame,
    host_column: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Remove each host's boilerplate lines from ``text`` and add quality flags to every document.

    Lines are compared after lowercasing, collapsing whitespace and normalizing numbers. A line is removed
    if, within its ``host_column`` value, it appears in more than ``max_line_documents`` distinct documents
    and in more than ``max_line_host_share`` of them. Documents are counted by distinct text, so exact
    duplicates do not cause each other's lines to be flagged as boilerplate.

    Adds the :func:`text_statistics` of the input text, ``removed_lines`` (zero-based line numbers),
    ``n_removed_words``, ``base_failed`` (too short or too repetitive), ``depleted`` (more than
    ``max_removed_percent`` of its words removed) and ``kept`` (neither flag is set).

    Null and empty texts are unchanged, have all-zero counts and fail. Long texts are not truncated.
    Null hosts are grouped together. Values equal to a threshold pass. Rows with a null id are dropped
    and ids are deduplicated. Added columns overwrite existing ones of the same name.
    Empty input produces empty output.
    """
    docs = deduplicate_by_id(docs)
    removals = _find_boilerplate(
        docs.select("doc_id", xxhash64(host_column).alias("host"), "text"), limits
    )
    n_words = col("n_words")
    n_removed = coalesce("n_removed_words", lit(0))
    base_failed = (n_words < limits.min_words) | (
        100 * col("n_repeat_words") > limits.max_repeat_percent * n_words
    )
    exceeds_removal_limit = 100 * n_removed > limits.max_removed_percent * n_words
    return join_results(
        with_fields(docs, text_statistics(col("text"))), hint_shuffle_hash(removals)
    ).withColumns(
        {
            "text": remove_lines(col("text"), col("removed_lines")),
            "removed_lines": coalesce("removed_lines", array()),
            "n_removed_words": n_removed,
            "base_failed": base_failed,
            "depleted": exceeds_removal_limit,
            "kept": ~base_failed & ~exceeds_removal_limit,
        }
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of five text statistics.

    The fields are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``
    (lines that contain a word and duplicate an earlier line) and ``n_repeat_words`` (words covered by
    a trigram that occurs more than once in the text).
    """
    lines_with_words = F.filter(lines(text), lambda line: line.rlike(WORD_PATTERN))

    def compute_counts(tokens: Column) -> Column:
        counts = {
            "n_words": size(tokens),
            "word_chars": length(concat_ws("", tokens)),
            "n_symbols": regexp_count(null_to_empty(text), lit(_SYMBOL)),
            "n_dup_lines": let(
                lines_with_words, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": let(
                ngram_hashes(tokens, _REPEAT_NGRAM_SIZE), _count_repeated_ngram_words
            ),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    return let(words(text), compute_counts)


def _count_repeated_ngram_words(windows: Column) -> Column:
    """Count words covered by repeated n-grams. Sorting makes duplicates adjacent, keeping the cost near linear."""

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram["key"] == get(sorted_ngrams, i - 1)["key"]) | (
                ngram["key"] == get(sorted_ngrams, i + 1)["key"]
            )

        def word_positions(ngram: Column) -> Column:
            return array(
                *(ngram["at"] + offset for offset in range(_REPEAT_NGRAM_SIZE))
            )

        return size(
            array_distinct(
                flatten(
                    transform(F.filter(sorted_ngrams, is_duplicate), word_positions)
                )
            )
        )

    indexed_ngrams = transform(
        windows, lambda key, i: struct(key.alias("key"), i.alias("at"))
    )
    all_distinct = size(array_distinct(windows)) == size(windows)
    return when(all_distinct, 0).otherwise(
        let(sort_array(indexed_ngrams), count_covered_words)
    )


def _find_boilerplate(docs: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return ``(doc_id, removed_lines, n_removed_words)`` for documents with boilerplate. Shuffles only hashes."""
    with working_tables(docs.sparkSession) as store:
        line_hashes = store(_hash_lines(docs))
        doc_count = count_distinct("text_hash")
        host_counts = line_hashes.groupBy("host").agg(doc_count.alias("host_documents"))
        frequent_lines = store(
            line_hashes.groupBy("host", "line_hash")
            .agg(doc_count.alias("documents"), count("*").alias("occurrences"))
            .filter(col("documents") > limits.max_line_documents)
            .join(host_counts, "host")
            .filter(
                col("documents") > limits.max_line_host_share * col("host_documents")
            )
        )
        return materialize(
            salted_join(
                line_hashes, frequent_lines, ["host", "line_hash"], "occurrences"
            )
            .groupBy("doc_id")
            .agg(
                sort_array(collect_list("number")).alias("removed_lines"),
                F.sum("size").alias("n_removed_words"),
            )
        )


def _hash_lines(docs: DataFrame) -> DataFrame:
    doc_lines = evaluate_once(docs, text_hash=xxhash64("text")).select(
        "doc_id", "host", "text_hash", posexplode(lines("text")).alias("number", "line")
    )
    normalized_line = regexp_replace(lower(concat_ws(" ", "words")), "[0-9]+", "0")
    return (
        evaluate_once(doc_lines, words=words("line"))
        .withColumns({"line_hash": xxhash64(normalized_line), "size": size("words")})
        .filter(col("size") > 0)
        .drop("line", "words")
    )
