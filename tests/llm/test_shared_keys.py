"""Tests that keys shared across documents are found in a single shuffle, with buckets assigned to tasks round-robin."""

import numpy as np
import pytest

from tapeworks.llm.shared_keys import KEYS_PER_BUCKET, Occurrences, find_shared_keys
from tests.comparison import rows_of
from tests.llm.corpora import documents


@pytest.mark.parametrize("most_keys", [0, 100 * KEYS_PER_BUCKET])
def test_shared_keys_are_independent_of_bucket_count(
    spark, small_batches, capsys, most_keys
):
    def key_by_id_modulo_200(batch):
        ids = batch["doc_id"].to_numpy()
        keys = (ids % 200).astype(np.uint64)
        return Occurrences(keys, keys, ids, np.zeros(len(ids), np.int32))

    shared_keys_df = find_shared_keys(
        documents(spark, ["text"] * 300), key_by_id_modulo_200, most_keys
    )
    shared_keys_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "hashpartitioning" not in plan
    assert rows_of(shared_keys_df) == [
        (n, n < 200, n % 200, 0) for n in range(300) if n % 200 < 100
    ]
