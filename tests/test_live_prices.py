"""Tests for the live price streaming job and the serving store."""

import json
import logging
import uuid
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from tapeworks.functions.times import SECOND
from tapeworks.operators.serving import build_price_records
from tapeworks.operators.ticks import (
    decode_tick_fields,
    parse_live_ticks,
    watermarked_averages,
)
from tapeworks.queries.live import live_prices, upsert_serving_snapshot
from tapeworks.queries.sql import load_shared_subquery
from tapeworks.schemas import SERVING_SNAPSHOT_SCHEMA
from tapeworks.session import scoped_settings
from tapeworks.sources.serving_store import ServingStore
from tapeworks.streaming.prices import start_live_prices
from tapeworks.streaming.runtime import start_batches
from tests.comparison import assert_same_rows, rows_of, run_sql
from tests.made_up import at, create_dataframe, trade

LATEST_AVERAGES_SQL = f"""
    SELECT 'avg_price:' || symbol AS key, window_end, avg(price) AS avg_price
    FROM ({load_shared_subquery("stream_ticks")}) GROUP BY symbol, window_end
    QUALIFY window_end = max(window_end) OVER (PARTITION BY symbol)"""


def tick(second: int, price: int, symbol: str = "AAA") -> dict:
    return trade(None, second * SECOND, str(price), s=symbol)


def read_stored_averages(store: ServingStore) -> list[tuple]:
    return rows_of(store.read().select("key", "window_end", "avg_price"))


@pytest.fixture
def store(spark, tmp_path):
    return ServingStore(spark, str(tmp_path / "store"))


def test_store_contains_latest_average_per_symbol(spark, odd_data):
    records = rows_of(live_prices(spark, odd_data))
    assert_same_rows(
        [record[:3] for record in records], run_sql(odd_data, LATEST_AVERAGES_SQL)
    )
    values = [json.loads(value) for *_, value in records]
    decoded = [
        (datetime.fromisoformat(v["timestamp"]), float(v["avg_price"]), v["batch_id"])
        for v in values
    ]
    assert_same_rows(decoded, [record[1:4] for record in records])
    assert len({datetime.fromisoformat(value["updated_at"]) for value in values}) == 1


def test_upsert_into_snapshot_from_another_deployment(spark, odd_data):
    expected_sql = f"""
        SELECT * FROM (
            SELECT *, 100000 AS batch_id, true AS updated, NULL AS value FROM ({LATEST_AVERAGES_SQL})
            UNION ALL
            SELECT key, window_end, avg_price, batch_id, false, value FROM ({load_shared_subquery("served_values")}))
        QUALIFY row_number() OVER (PARTITION BY key ORDER BY window_end DESC, batch_id DESC, updated DESC) = 1"""
    merged = rows_of(upsert_serving_snapshot(spark, odd_data))
    assert_same_rows(
        [(*row[:5], None if row[4] else row[5]) for row in merged],
        run_sql(odd_data, expected_sql),
    )


def test_upsert_overwrites_on_tie_but_keeps_newer_records(spark, store):
    def make_entry(symbol, second, batch_id):
        fields = {
            "timestamp": str(at(second * SECOND)),
            "avg_price": 1,
            "batch_id": batch_id,
        }
        return f"avg_price:{symbol}", json.dumps(fields)

    entries = [
        make_entry("later_batch", 10, 6),
        make_entry("later_window", 20, 0),
        make_entry("older", 0, 9),
        make_entry("tie", 10, 5),
    ]
    store.import_entries(create_dataframe(spark, entries, SERVING_SNAPSHOT_SCHEMA))
    averages = [(key.partition(":")[2], at(10 * SECOND), 2.0) for key, _ in entries]
    records_df = build_price_records(
        create_dataframe(
            spark, averages, "symbol string, window_end timestamp, avg_price double"
        ),
        5,
        at(0),
    )
    for _ in range(2):
        store.upsert(records_df)
        assert [price for _, _, price in read_stored_averages(store)] == [
            1.0,
            1.0,
            2.0,
            2.0,
        ]


def test_running_job_emits_updated_windows_and_drops_late_ticks(feed, tmp_path):
    published = []

    def collect_batch(batch_df, _batch_id):
        published.append(
            [
                (start.second, price)
                for start, price in rows_of(
                    batch_df.select("window_start", "avg_price")
                )
            ]
        )

    averages_df = watermarked_averages(
        parse_live_ticks(decode_tick_fields(feed.stream()))
    )
    query = start_batches(
        averages_df,
        collect_batch,
        str(tmp_path / "checkpoint"),
        every="100 milliseconds",
    )
    try:
        for ticks in (
            [(1, 100), (9, 102)],
            [(12, 110), (5, 104)],
            [(30, 120)],
            [(19, 999), (20, 130)],
        ):
            feed.deliver(*(tick(*pair) for pair in ticks))
            query.processAllAvailable()
        open_window_count = [
            p.stateOperators[0].numRowsTotal
            for p in query.recentProgress
            if p.numInputRows
        ][-1]
    finally:
        query.stop()
    assert published == [[(0, 101)], [(0, 102), (10, 110)], [(30, 120)], [(20, 130)]]
    assert open_window_count == 2


def test_job_resumes_from_checkpoint_and_replays_failed_batch(
    feed, store, tmp_path, monkeypatch, caplog
):
    def run_job():
        start_live_prices(
            "prices", feed.stream(), store, str(tmp_path), every=None
        ).awaitTermination()

    def failing_upsert(_records):
        raise OSError("store is down")

    caplog.set_level(logging.INFO, "tapeworks")
    feed.deliver(tick(11, 10), tick(11, 7, "BBB"), tick(11, 3, "CCC"))
    run_job()
    feed.deliver(tick(12, 20), tick(9, 99, "BBB"))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="store is down"
    ):
        patch.setattr(store, "upsert", failing_upsert)
        run_job()
    run_job()

    window_end = at(20 * SECOND)
    assert read_stored_averages(store) == [
        ("avg_price:AAA", window_end, 15.0),
        ("avg_price:BBB", window_end, 7.0),
        ("avg_price:CCC", window_end, 3.0),
    ]
    assert (tmp_path / "streaming-checkpoints" / "prices" / "offsets").is_dir()
    assert 'prices batch 0 has 3 rows; sample: {"symbol"' in caplog.text

    files_before = store.read().inputFiles()
    feed.deliver(trade(None, 0, "n/a"))
    run_job()
    assert "prices batch 2 has 0 rows" in caplog.text
    assert store.read().inputFiles() == files_before


def test_local_job_uses_one_state_partition_per_core_unless_configured(
    spark, feed, store, tmp_path
):
    def count_state_partitions(job_name):
        query = start_live_prices(
            job_name, feed.stream(), store, str(tmp_path), every=None
        )
        query.awaitTermination()
        return query.lastProgress.stateOperators[0].numShufflePartitions

    feed.deliver(tick(1, 10))
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert count_state_partitions("chosen") == 3
        spark.conf.unset("spark.sql.shuffle.partitions")
        assert (
            count_state_partitions("default") == spark.sparkContext.defaultParallelism
        )


def test_only_changed_keys_are_mirrored(spark, feed, store, tmp_path):
    outbox_dir = tmp_path / "outbox"
    outbox_dir.mkdir()

    def create_fake_client():
        def mset(mapping):
            (outbox_dir / uuid.uuid4().hex).write_text(json.dumps(mapping))

        return SimpleNamespace(mset=mset, close=lambda: None)

    store.import_entries(
        create_dataframe(spark, [("lock", "1")], SERVING_SNAPSHOT_SCHEMA)
    )
    feed.deliver(tick(1, 10))
    start_live_prices(
        "prices", feed.stream(), store, str(tmp_path), None, create_fake_client
    ).awaitTermination()
    mirrored = {
        key: value
        for path in outbox_dir.iterdir()
        for key, value in json.loads(path.read_text()).items()
    }
    assert {key: json.loads(value)["avg_price"] for key, value in mirrored.items()} == {
        "avg_price:AAA": 10.0
    }
