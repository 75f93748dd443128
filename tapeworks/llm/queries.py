"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and runs one operator over a full table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, crc32, lit, sha2, size

from tapeworks.llm.documents import deduplicate_by_id
from tapeworks.llm.exact import mark_exact_duplicates
from tapeworks.llm.jaccard import jaccard_components
from tapeworks.llm.licenses import fit_license_classifier, scan_licenses
from tapeworks.llm.line_templates import drop_template_lines
from tapeworks.llm.mixing import mix_sources, round_robin_weights
from tapeworks.llm.packing import pack_into_batches
from tapeworks.llm.quality import apply_quality_rules
from tapeworks.llm.sharding import assign_shards, exact_duplicate_links
from tapeworks.llm.substrings import remove_repeated_passages
from tapeworks.llm.text import null_to_empty, words
from tapeworks.llm.tokens import token_count
from tapeworks.llm.warc import extract_pages, read_warc, write_warc
from tapeworks.sources.scratch import scratch_path


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the ``documents`` or ``pages`` table from a data directory."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table}.parquet")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return word counts and a hash of the remaining text."""
    kept_sha256 = sha2(concat_ws(" ", words("text")), 256).alias("kept_sha256")
    deduplicated = remove_repeated_passages(read_corpus(spark, data_dir))
    return deduplicated.select("doc_id", "n_words", "n_removed", kept_sha256)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, boilerplate removal counts and quality flags."""
    return apply_quality_rules(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        size("removed_lines").cast("bigint").alias("n_removed_lines"),
        "n_removed_words",
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.75 on five-word shingles."""
    return jaccard_components(read_corpus(spark, data_dir))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained id and size of each document's exact-duplicate group."""
    marked = mark_exact_duplicates(read_corpus(spark, data_dir))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def length_bucket_packing(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Assign a batch and slot to each sequence of up to 4,096 tokens, using 16 buckets that minimize padding."""
    return pack_into_batches(
        read_corpus(spark, data_dir), token_count("text", vocabulary)
    )


def balanced_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of near-equal byte size, co-locating exact duplicates.

    ``law`` names the balancing criterion, bytes. Such an assignment depends on the whole corpus, so
    ``grown_shard`` (the document's shard if one more were added) is null.
    """
    docs = read_corpus(spark, data_dir)
    checksums = deduplicate_by_id(docs).select(
        "doc_id", crc32(null_to_empty("text").cast("binary")).alias("text_crc32")
    )
    return (
        assign_shards(docs, exact_duplicate_links(docs))
        .join(checksums, "doc_id")
        .withColumns({"law": lit("bytes"), "grown_shard": lit(None).cast("int")})
        .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license families each document declares and the paragraphs that declare them."""
    docs = read_corpus(spark, data_dir)
    return scan_licenses(docs, fit_license_classifier(docs)).select(
        "doc_id", "license", "licenses", "notices"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template occurs in ten or more documents, and report what was removed."""
    return drop_template_lines(read_corpus(spark, data_dir)).select(
        "doc_id", "text", "removed_lines", "templates"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a corpus-sized mix with round-robin source weights 1, 2, 3."""
    docs = read_corpus(spark, data_dir)
    return mix_sources(docs, round_robin_weights(docs)).documents.drop("source")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, with duplicate payloads as revisit records, then read back and describe each record."""
    archive_path = scratch_path(spark, "warc")
    write_warc(read_corpus(spark, data_dir, "pages"), archive_path)
    return extract_pages(read_warc(spark, archive_path)).drop("url", "payload")
