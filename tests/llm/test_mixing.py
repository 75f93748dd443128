"""Tests for source mixing targets, quotas and blocks against sequential reference implementations."""

import random
from collections import Counter, defaultdict

import pytest

from tapeworks.llm.mixing import (
    MixConfig,
    mix_sources,
    mixed_documents,
    round_robin_weights,
    allocate_sainte_lague,
)
from tapeworks.llm.queries import read_corpus, source_mix
from tests.comparison import rows_of
from tests.llm.corpora import DOCUMENTS_SCHEMA
from tests.made_up import create_dataframe

WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(source_sizes, weights):
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        scale = (sum(source_sizes.values()) - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        newly_capped = {
            source: 3 * source_sizes[source]
            for source, weight in uncapped_weights.items()
            if scale * weight > 3 * source_sizes[source]
        }
        if not newly_capped:
            return capped_targets | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped


@pytest.mark.parametrize("seats", [0, 3, 1000])
def test_quotas_match_sequential_sainte_lague_allocation(spark, seats):
    targets = {
        "a": 53_000.0,
        "b": 24_000.0,
        "c": 24_000.0,
        "d": 8000.0,
        "e": 70.0,
        "f": 1.0,
    }
    allocated, expected = Counter(), Counter()
    for shard in range(7):
        for _ in range(seats * shard // 7, seats * (shard + 1) // 7):
            selected_key = max(
                targets, key=lambda key: targets[key] / (2 * allocated[key] + 1)
            )
            allocated[selected_key] += 1
            expected[selected_key, shard] += 1
    quotas_df = allocate_sainte_lague(
        create_dataframe(spark, targets.items(), "key string, target double"),
        seats,
        shards=7,
    )
    assert {
        (key, shard): num_blocks
        for key, shard, _, num_blocks in rows_of(quotas_df)
        if num_blocks
    } == expected


@pytest.mark.parametrize("corpus", ["sample", "odd"])
def test_each_source_is_within_one_block_of_target(
    spark, sample_data, odd_corpus, corpus
):
    data_dir = odd_corpus if corpus == "odd" else str(sample_data / "sf0.01")
    doc_rows = rows_of(read_corpus(spark, data_dir).select("doc_id", "source", "text"))
    mixed_rows = rows_of(source_mix(spark, data_dir))
    source_sizes = Counter()
    sampled_sizes = Counter()
    for (_, source, text), (_, doc_words, _, _, sampled_words) in zip(
        doc_rows, mixed_rows, strict=True
    ):
        assert (
            doc_words == len((text or "").encode().split())
            and 0 <= sampled_words <= 3 * doc_words
        )
        source_sizes[source] += doc_words
        sampled_sizes[source] += sampled_words
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        source_sizes,
        {source: 1 + index % 3 for index, source in enumerate(sorted_sources)},
    )
    assert [row[2:4] for row in mixed_rows] == [
        (source_sizes[source], pytest.approx(targets[source]))
        for _, source, _ in doc_rows
    ]
    assert sampled_sizes == pytest.approx(
        targets, abs=max(source_sizes.total() / 65_536, 1)
    )


def test_blocks_are_full_match_quotas_and_are_deterministic_per_seed(spark):
    rng = random.Random(2)
    rows = [
        (n, "w " * rng.randrange(90), None, "hot" if n % 10 else f"small {n % 3}", 0)
        for n in range(300)
    ]
    docs_df = create_dataframe(spark, rows, DOCUMENTS_SCHEMA)
    weights_df = create_dataframe(
        spark,
        {
            "hot": 2.0,
            "small 0": 1.0,
            "small 1": 0.1,
            "small 2": None,
            "gone": 9.0,
        }.items(),
        WEIGHTS_SCHEMA,
    )
    mix = mix_sources(docs_df, weights_df, MixConfig(shards=4, shard_blocks=50))

    block_offsets = defaultdict(list)
    doc_offsets = defaultdict(list)
    for shard, source, slot, offset, doc_id, epoch, start, num_words in rows_of(
        mix.spans
    ):
        block_offsets[source, shard, slot] += range(offset, offset + num_words)
        doc_offsets[doc_id, epoch] += range(start, start + num_words)
    partial_blocks = [
        key
        for key, offsets in block_offsets.items()
        if offsets != list(range(mix.block_words))
    ]
    assert [source for source, _, _ in partial_blocks] in ([], ["small 0"])
    assert all(
        sorted(offsets) == list(range(len(offsets))) for offsets in doc_offsets.values()
    )
    assert Counter(key[:2] for key in block_offsets) == {
        (source, shard): n for source, shard, n in rows_of(mix.quotas) if n
    }
    assert {source for source, _, _ in block_offsets} == {"hot", "small 0", "small 1"}
    assert max(epoch for _, epoch in doc_offsets) == 2

    def collect_spans(seed):
        return rows_of(
            mix_sources(
                docs_df.repartition(3),
                weights_df,
                MixConfig(shards=4, shard_blocks=50, seed=seed),
            ).spans
        )

    assert collect_spans(0) == rows_of(mix.spans) != collect_spans(1)


def test_edge_case_rows(awkward):
    mix = mix_sources(awkward, round_robin_weights(awkward))
    assert rows_of(mix.documents) == [
        (1, "web", 80, 160, 480.0, 240),
        (2, None, 80, 80, 240.0, 240),
        (3, "web", 80, 160, 480.0, 240),
        (4, None, 0, 80, 240.0, 0),
        (5, "", 0, 0, 0.0, 0),
        (6, "web", 0, 160, 480.0, 0),
        (7, "books", 120_000, 120_000, 119_520.0, 119_520),
    ]
    upsampled_rows = [
        (doc_id, epoch, "mine") for doc_id in (1, 2, 3) for epoch in range(3)
    ]
    assert rows_of(mixed_documents(awkward, mix).select("doc_id", "epoch", "size")) == [
        *upsampled_rows,
        (7, 0, "mine"),
    ]


def test_empty_input(no_documents):
    mix = mix_sources(no_documents, round_robin_weights(no_documents))
    assert mix.documents.collect() == mix.spans.collect() == []
