"""Tests that sharding co-locates linked documents while keeping shard sizes balanced."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tapeworks.llm.queries import balanced_sharding, read_corpus
from tapeworks.llm.sharding import (
    ShardConfig,
    assign_shards,
    exact_duplicate_links,
    write_shards,
)
from tapeworks.session import scoped_settings
from tests.comparison import rows_of
from tests.llm.corpora import EPIC, OTHER_STORY, STORY, documents
from tests.made_up import create_dataframe

EDGES_SCHEMA = "left bigint, right bigint"
ASSIGNMENTS_SCHEMA = "doc_id bigint, shard int, slot bigint"


def get_shard_sizes(assignments):
    """Return the size of each shard in bytes, asserting that its slots are contiguous from zero."""
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for _, size, shard, slot in assignments:
        shard_sizes[shard] += size
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return shard_sizes


def test_query_colocates_duplicates_in_balanced_shards(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    texts = [
        text.encode()
        for _, text in rows_of(read_corpus(spark, data_dir).select("doc_id", "text"))
    ]
    rows = rows_of(balanced_sharding(spark, data_dir))
    assert [(*row[1:4], row[6]) for row in rows] == [
        (len(text) + 8, zlib.crc32(text), "bytes", None) for text in texts
    ]
    assert len({(text, row[4]) for text, row in zip(texts, rows, strict=True)}) == len(
        set(texts)
    )
    shard_sizes = get_shard_sizes((row[0], row[1], row[4], row[5]) for row in rows)
    assert sorted(shard_sizes) == list(range(24))
    assert all(
        abs(size - shard_sizes.total() / 24) <= max(map(len, texts))
        for size in shard_sizes.values()
    )


def test_colocates_communities_when_all_shards_are_full(spark):
    rng = random.Random(1)
    edges = [
        (n, rng.randrange(n % 40, 1200, 40)) for n in range(1200) for _ in range(4)
    ]
    docs_df = documents(spark, ["x" * 12] * 1200)
    config = ShardConfig(shards=4, slack=0.05)
    assignments = rows_of(
        assign_shards(docs_df, create_dataframe(spark, edges, EDGES_SCHEMA), config)
    )
    assert all(
        abs(size / 6000 - 1) <= 0.06 for size in get_shard_sizes(assignments).values()
    )
    assert sum(
        assignments[left][2] != assignments[right][2] for left, right in edges
    ) < 0.2 * len(edges), "by chance 75 percent"


def test_oversized_group_fills_one_shard_without_exceeding_capacity(spark):
    docs_df = documents(
        spark, ["copied text" if n % 3 == 0 else f"text {n:06}" for n in range(1800)]
    )
    assignments = rows_of(
        assign_shards(docs_df, exact_duplicate_links(docs_df), ShardConfig(shards=6))
    )
    assert all(
        abs(size / (300 * 19) - 1) <= 0.015
        for size in get_shard_sizes(assignments).values()
    )
    assert (
        Counter(
            shard for doc_id, _, shard, _ in assignments if doc_id % 3 == 0
        ).most_common(1)[0][1]
        >= 290
    )


def test_handles_edge_case_rows_and_links(spark, awkward):
    edges_df = create_dataframe(
        spark, [(1, 3), (3, 1), (1, 1), (1, None), (7, 99)], EDGES_SCHEMA
    ).union(exact_duplicate_links(awkward))
    assignments = rows_of(assign_shards(awkward, edges_df, ShardConfig(shards=2)))
    shard_by_id = {doc_id: shard for doc_id, _, shard, _ in assignments}
    assert [row[0] for row in assignments] == [1, 2, 3, 4, 5, 6, 7] and [
        row[1] for row in assignments[3:6]
    ] == [8, 8, 11]
    assert (
        shard_by_id[1] == shard_by_id[2] == shard_by_id[3]
        and shard_by_id[4] == shard_by_id[5]
        and get_shard_sizes(assignments).keys() <= {0, 1}
    )
    assert (
        rows_of(assign_shards(awkward.repartition(3), edges_df, ShardConfig(shards=2)))
        == assignments
    )


def test_shard_written_by_multiple_tasks_preserves_slot_order(spark, tmp_path):
    docs_df = documents(spark, map(str, range(600)))
    assignments_df = create_dataframe(
        spark, [(599 - n, n % 2, n // 2) for n in range(600)], ASSIGNMENTS_SCHEMA
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_shards(docs_df, assignments_df, str(tmp_path / "shards"))
    for shard in range(2):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        texts = [
            text for file in files for text in pq.read_table(file)["text"].to_pylist()
        ]
        assert len(files) > 1 and texts == [str(599 - n) for n in range(shard, 600, 2)]
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(docs_df, assignments_df, str(tmp_path / "shards"))


def test_writes_edge_case_rows_once_and_preserves_columns(spark, awkward, tmp_path):
    write_shards(
        awkward,
        create_dataframe(
            spark, [(n, n % 2, n // 2) for n in range(1, 8)], ASSIGNMENTS_SCHEMA
        ),
        str(tmp_path / "shards"),
    )
    written_df = spark.read.parquet(str(tmp_path / "shards")).select(
        "doc_id", "shard", "text", "size"
    )
    texts = [STORY, STORY, OTHER_STORY, None, "", " \n\t", EPIC]
    assert rows_of(written_df) == [
        (doc_id, doc_id % 2, text, "mine") for doc_id, text in enumerate(texts, 1)
    ]


def test_handles_empty_input(spark, no_documents, tmp_path):
    assignments_df = assign_shards(
        no_documents, create_dataframe(spark, [], EDGES_SCHEMA)
    )
    write_shards(no_documents, assignments_df, str(tmp_path / "shards"))
    assert assignments_df.collect() == [] and not list(tmp_path.glob("shards/shard=*"))
