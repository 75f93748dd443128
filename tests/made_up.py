"""Test data builders. All trades, payloads and metric samples are synthetic, including the corrupt ones."""

import json
import math
import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tapeworks.functions.times import DAY, HOUR, MINUTE, SECOND, epoch_ms
from tapeworks.schemas import INPUT_TABLE_SCHEMAS, MESSAGE_FIELDS, RAW_TRADES_SCHEMA

BASE_TIME = datetime(2025, 1, 1)
BASE_TIME_MS = epoch_ms(BASE_TIME)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_EDGE_CASE_NUMBERS = (
    *(
        "0",
        "-3.5",
        " 7.25 ",
        "+.5",
        "5.",
        "2.5e1",
        "NaN",
        "Infinity",
        "-Infinity",
        "1." + "3" * 60,
    ),
    *("", "n/a", "1,5", "1.2.3", "1d", "0x10", "inf", "nan", "\t1", "1\n", "1_0", "١"),
)
_EDGE_CASE_SYMBOLS = (
    "",
    " ",
    "hot",
    "HOT ",
    "a/b=c%",
    'q"\\',
    "雲",
    "\uffee",
    "\U0001f600",
    "L" * 3000,
)
_EDGE_CASE_PAYLOADS = (
    *(
        "",
        " ",
        "{}",
        "null",
        "[]",
        '[{"s":"HOT"}]',
        "feed closed",
        "{'s':'HOT'}",
        '{"s":"HOT","E":7,"t',
    ),
    *(
        '{"s":"HOT","p":{"a":}}',
        '{"s":"HOT","t":1.0}',
        '{"s":"HOT","t":9223372036854775808}',
        '{"m":1}',
    ),
    *(
        '{"s":"HOT","t":{"s":"X"},"p":2.5,"q":0.000012}',
        '{"s":7,"p":true}',
        '{"t":8}{"t":9}',
        '{"t":8} and more',
    ),
    *(
        ' {\r\n"s" : "\\u96f2",\n"E":"pending","p":"1"}',
        '{"S":"HOT","via":{"s":"X","p":"1","T":1}}',
    ),
    *(
        '{"s":"FIRST","E":1,"p":"1"}{"s":"SECOND","E":2,"p":"2"}',
        '{"s":"BRACES","note":"} {","E":3,"p":"3"}',
    ),
)


def at(ms: float) -> datetime:
    """Return the timestamp ``ms`` milliseconds after ``BASE_TIME``."""
    return BASE_TIME + timedelta(milliseconds=ms)


def create_arrow_table(rows: Iterable[tuple | dict], schema: str) -> pa.Table:
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[type_name])
            for name, type_name in map(str.split, schema.split(","))
        ]
    )
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_dataframe(
    spark: SparkSession, rows: Iterable[tuple | dict], schema: str = RAW_TRADES_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema))


def trade(
    t: int | None,
    ms: int,
    p: str | None = "10",
    landed_ms: float | None = None,
    **fields,
) -> dict:
    """Build a raw AAA trade row whose event time, and default arrival time, is ``ms`` after ``BASE_TIME``."""
    arrival_ts = at(ms if landed_ms is None else landed_ms)
    partition_values = dict(
        zip(
            ("year", "month", "day", "hour"),
            f"{arrival_ts:%Y %m %d %H}".split(),
            strict=True,
        )
    )
    defaults = {
        "e": "trade",
        "e_time": BASE_TIME_MS + ms,
        "s": "AAA",
        "t": t,
        "p": p,
        "q": "1",
        "t_time": BASE_TIME_MS + ms,
        "m": False,
    }
    return {**defaults, **partition_values, "arrival_ts": arrival_ts, **fields}


def payload_of(row: dict) -> str:
    return json.dumps({field.key: row.get(field.column) for field in MESSAGE_FIELDS})


class FileStreamSource:
    """A file-based streaming source that writes one Parquet file per delivered batch."""

    def __init__(
        self, spark: SparkSession, folder: Path, table: str = "stream_records"
    ):
        self.folder = folder
        self._spark = spark
        self._schema = INPUT_TABLE_SCHEMAS[table]
        self._deliveries = self._records = 0
        folder.mkdir()

    def stream(self) -> DataFrame:
        return self._spark.readStream.schema(self._schema).parquet(str(self.folder))

    def deliver_rows(self, rows: Iterable[tuple | dict]) -> None:
        self._deliveries += 1
        temp_path = self.folder / ".unfinished"
        pq.write_table(create_arrow_table(rows, self._schema), temp_path)
        temp_path.rename(self.folder / f"delivery-{self._deliveries}.parquet")

    def deliver(self, *trades: dict) -> None:
        numbered_trades = enumerate(trades, start=self._records)
        self.deliver_rows(
            (sequence_number, payload_of(row).encode(), "key", row["arrival_ts"])
            for sequence_number, row in numbered_trades
        )
        self._records += len(trades)


def write_tables(data_dir: Path, **tables: Iterable[tuple | dict]) -> str:
    """Write all input tables to ``data_dir``. Tables that are not provided are written empty."""
    for name, schema in INPUT_TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, ()), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def write_edge_case_tables(data_dir: Path) -> str:
    """Write small tables covering every kind of bad record, a skewed symbol distribution and many boundary values."""
    rng = random.Random(11)
    raw_trades = _generate_edge_case_trades(rng, 1500, -2 * DAY, DAY)
    stream_trades = (
        _generate_edge_case_trades(
            rng, 300, DAY + 4 * HOUR - 3 * MINUTE, DAY + 4 * HOUR + 3 * MINUTE
        )
        + raw_trades[-300:]
    )
    payloads = [(payload_of(row), row["arrival_ts"]) for row in stream_trades] + [
        (text, at(5)) for text in _EDGE_CASE_PAYLOADS
    ]
    sequence_numbers = rng.sample(range(10**6), len(payloads))
    return write_tables(
        data_dir,
        raw_trades=raw_trades + [raw_trades[7]] * 200 + _build_boundary_trades(),
        stream_records=[
            (n, text.encode(), "key", arrival_ts)
            for n, (text, arrival_ts) in zip(sequence_numbers, payloads, strict=True)
        ],
        archive_objects=_generate_edge_case_archive_objects(
            rng, raw_trades[:200] + _generate_edge_case_trades(rng, 200, -DAY, DAY)
        ),
        health_metrics=_generate_edge_case_metric_samples(rng),
        serving_snapshot=_build_edge_case_cache_entries(),
        refresh_runs=_generate_edge_case_runs(rng),
        alarm_rules=[
            ("lowest", "consumer_lag_ms", None, 7, "min", "above", 60_000.0),
            ("scoped", "consumer_lag_ms", "a", 86_400, "avg", "above", 100.0),
            ("sparse", "incoming_records", None, 2_147_483_647, "count", "below", 30.0),
            ("summed", "failed_runs", "", 600, "sum", "below", 1.0),
            ("no-period", "failed_runs", None, 0, "sum", "above", 0.0),
            ("no-statistic", "failed_runs", None, 60, "SUM", "above", 0.0),
            ("no-comparison", "failed_runs", None, 60, "max", "equal", 0.0),
        ],
    )


def _generate_edge_case_trades(
    rng: random.Random, count: int, start_ms: int, end_ms: int
) -> list[dict]:
    step = max((end_ms - start_ms) // 144, 10 * SECOND)
    event_times_ms = (
        rng.randrange(start_ms, end_ms, step)
        + rng.choice([0, 0, -1, 400, -9000, 30_000])
        for _ in range(count)
    )
    rows = []
    for index, ms in enumerate(sorted(event_times_ms)):
        row = trade(
            index // 2 + rng.choice([0, 0, 0, 70_000]),
            ms,
            (
                rng.choice(_EDGE_CASE_NUMBERS)
                if rng.random() < 0.05
                else f"{rng.lognormvariate(4, 0.3):.5f}"
            ),
            ms
            + rng.choice(
                [0, 0, 0, 0.5, -500, 9000, 60_000, 60_000.5, 25 * MINUTE, 30 * HOUR]
            ),
            s=rng.choice(
                ["HOT", "HOT", "HOT", "AAA", "BBB", rng.choice(_EDGE_CASE_SYMBOLS)]
            ),
            q=(
                rng.choice(_EDGE_CASE_NUMBERS)
                if rng.random() < 0.05
                else rng.choice(["1", "1.00", "2.5", "40", "130"])
            ),
            t_time=BASE_TIME_MS + ms - rng.choice([0, 0, 1, 1500]),
            b=index // 3 + rng.randrange(4),
            a=index // 3 + rng.randrange(4),
            m=rng.random() < 0.5,
        )
        rows.append(
            row
            | {field.column: None for field in MESSAGE_FIELDS if rng.random() < 0.03}
        )
    return rows


def _build_boundary_trades() -> list[dict]:
    return [
        trade(None, 0, None) | dict.fromkeys(field.column for field in MESSAGE_FIELDS),
        trade(1, 0, s="OLD", e_time=-1, t_time=-1),
        trade(3, 0, s="OLD", e_time=-DAY - 1500, t_time=-10_001),
        trade(-(2**61), 0, s="WIDE", b=-(2**63), a=2**63 - 1),
        trade(2**61, 0, s="WIDE", b=2**63 - 1, a=2**63 - 1),
        trade(1, HOUR, s="MISFILED", month="1", day="1"),
        trade(2, HOUR, s="MISFILED", year="later"),
        trade(3, -HOUR, s="MISFILED", year="2025", month="01", day="01"),
        trade(1, 12 * HOUR, s="ON_TIME", landed_ms=12 * HOUR + 10 * MINUTE),
        trade(1, -DAY - HOUR, s="MOVED"),
        trade(1, 5 * HOUR, s="MOVED"),
        *(trade(hour, hour * HOUR, s="FLAT") for hour in range(14)),
    ]


def _generate_edge_case_archive_objects(
    rng: random.Random, trades: list[dict]
) -> list[tuple]:
    payloads = [*map(payload_of, trades), *_EDGE_CASE_PAYLOADS]
    objects = []
    for index, hour in enumerate([-30, -7, -7, -6, -6, -1, 0, 0, 5, 6, 9]):
        partition_path = f"{at(hour * HOUR):year=%Y/month=%m/day=%d/hour=%H}"
        body = "".join(
            payload + rng.choice(["", "", "\n", "\r\n", " "])
            for payload in rng.sample(payloads, 90)
        )
        objects.append(
            (
                f"raw/trades/{partition_path}/file-{index}",
                at(hour * HOUR),
                "" if hour == 9 else body,
            )
        )
        if index % 4 == 0:
            objects.append(
                (
                    f"errors/{partition_path}/refused/file-{index}",
                    at(hour * HOUR),
                    "".join(rng.sample(payloads, 40)),
                )
            )
    return [
        *objects,
        ("raw/trades/year=2025/month=1/day=1/hour=0/unpadded", at(0), payloads[0]),
    ]


def _generate_edge_case_metric_samples(rng: random.Random) -> list[tuple]:
    values_by_metric = {
        "consumer_lag_ms": [5.0, 60_000.0, 60_001.0, 90_000.0],
        "delivery_success_pct": [100.0, 100.0, 100.0, 100.0, 87.5, 0.0],
        "failed_tasks": [0.0, 0.0, 1.0, -1.0],
        "failed_runs": [0.0, 0.0, 1.0],
        "FAILED_RUNS": [1.0],
        "incoming_records": [900.0, 1000.0, 1100.0],
    }
    sample_times_ms = [
        start + minute * MINUTE
        for start in (-DAY, 0, 5 * HOUR)
        for minute in range(-7, 7)
    ]
    return [
        (
            metric,
            rng.choice(["a", "a", "a", "b", "", None]),
            at(rng.choice(sample_times_ms) - rng.choice([0, 0.001])),
            rng.choice(
                [None, math.nan, math.inf, -math.inf]
                if rng.random() < 0.1
                else values_by_metric[metric]
            ),
        )
        for metric in rng.choices(list(values_by_metric), k=900)
    ]


def _build_edge_case_cache_entries() -> list[tuple]:
    def make_value(**fields) -> str:
        defaults = {"timestamp": "2025-01-01 00:00:10", "avg_price": 1.5, "batch_id": 3}
        return json.dumps(
            {**defaults, "updated_at": "2025-01-01T05:30:11.000250+05:30", **fields}
        )

    return [
        ("avg_price:HOT", make_value()),
        ("avg_price:AAA", make_value(timestamp="2030-01-01 00:00:00", avg_price=7)),
        ("avg_price:BBB", make_value()[:60]),
        (
            "avg_price:",
            make_value(
                timestamp="2025-02-30 00:00:00",
                avg_price="high",
                batch_id=1.5,
                updated_at="now",
            ),
        ),
        ("avg_price:雲", make_value(timestamp="2025-01-01", avg_price=math.nan)),
        ("avg_price:RETIRED", "{}"),
        ("avg_price:LIST", f"[{make_value()}]"),
        ("avg-price:HOT", make_value()),
        ("AVG_PRICE:HOT", make_value()),
        ("lock", "1"),
    ]


def _generate_edge_case_runs(rng: random.Random) -> list[tuple]:
    run_times_ms = [
        *rng.sample(range(-2 * DAY, DAY, 30 * MINUTE), 60),
        -3 * DAY,
        0,
        0,
        0.5,
        9000,
        40 * DAY,
    ]
    statuses = (
        rng.choices(["SUCCEEDED"] * 5 + ["FAILED", "succeeded"], k=60)
        + ["SUCCEEDED"] * 6
    )
    return list(
        zip(
            rng.sample(range(1000), len(run_times_ms)),
            map(at, run_times_ms),
            statuses,
            strict=True,
        )
    )
