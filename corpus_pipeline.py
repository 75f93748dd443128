"""Pipeline from raw documents to training batches: filter, drop template lines, deduplicate, mix and pack.

Each stage is a function of ``(spark, docs, sf_dir)`` that processes all of ``docs``. Every stage but the
last returns the ``documents`` columns, with ``n_chars`` recomputed, and drops any other columns.
Null languages and sources pass through, long texts are not truncated, and empty input gives empty output.
Up to the mixing stage, rows with a null id are dropped and duplicate ids are reduced to one row.
"""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from tapeworks.llm.jaccard import drop_near_duplicates
from tapeworks.llm.line_templates import drop_template_lines
from tapeworks.llm.mixing import mix_sources, mixed_documents, round_robin_weights
from tapeworks.llm.packing import pack_into_batches
from tapeworks.llm.quality import apply_quality_rules
from tapeworks.llm.queries import read_corpus
from tapeworks.llm.text import WORD_PATTERN
from tapeworks.llm.tokens import token_count
from tapeworks.sources.files import Folder
from tapeworks.sources.parquet import write_parquet
from tapeworks.sources.scratch import materialize, working_tables


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate and drop texts that are null, short, repetitive or lose too much to stripping."""
    return _select_document_columns(apply_quality_rules(docs).filter("kept"))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each recurring line template only in its first document, and drop documents left with no words.

    Documents whose text was already null or empty are kept.
    """
    cleaned = drop_template_lines(docs, keep_first=True)
    return _select_document_columns(
        cleaned.filter((size("removed_lines") == 0) | col("text").rlike(WORD_PATTERN))
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each group of exact and near duplicates. Null texts and texts with no words are kept."""
    return _select_document_columns(drop_near_duplicates(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to round-robin source weights of 1, 2, 3. Null texts and texts with no words are dropped."""
    return _select_document_columns(
        mixed_documents(docs, mix_sources(docs, round_robin_weights(docs)))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row's tokens into batches, including duplicates and null ids. Null and empty texts get no batch."""
    return pack_into_batches(docs, token_count("text"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("source_mix", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing intermediate results as Parquet."""
    docs = read_corpus(spark, sf_dir)
    *intermediate_stages, (_, final_stage) = STAGES
    with working_tables(spark) as write_temp_table:
        for _, stage in intermediate_stages:
            docs = write_temp_table(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, checkpoint_dir: str
) -> dict[str, DataFrame]:
    """Like :func:`run`, but checkpoint each stage under ``checkpoint_dir`` and return the results by stage name.

    A rerun resumes after the last completed stage, so each corpus needs its own checkpoint directory.
    Each stage attempt writes to a subdirectory named after its start time, and is reused only if it is
    complete and newer than its input. Nothing is overwritten or deleted.
    """
    docs, attempt_id, results = read_corpus(spark, sf_dir), "", {}
    for name, stage in STAGES:
        stage_dir = Folder(spark, checkpoint_dir) / name
        reusable_ids = [
            entry
            for entry in stage_dir.names()
            if entry > attempt_id and (stage_dir / entry / "_SUCCESS").exists()
        ]
        attempt_id = max(reusable_ids, default=str(time.time_ns()))
        if not reusable_ids:
            write_parquet(
                stage(spark, docs, sf_dir),
                (stage_dir / attempt_id).path,
                mode="errorifexists",
            )
        docs = results[name] = spark.read.parquet((stage_dir / attempt_id).path)
    return results


def _select_document_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id",
        "text",
        "lang",
        "source",
        length("text").cast("bigint").alias("n_chars"),
    )
