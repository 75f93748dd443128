"""Tests for decoding and encoding trade messages. The malformed payloads are synthetic."""

import json
import math
from unittest.mock import MagicMock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, unix_millis

from tapeworks.functions.numbers import log_ratio, to_number
from tapeworks.functions.times import (
    partition_columns,
    parse_iso_timestamp,
    format_utc_timestamp,
    truncate_to_second,
)
from tapeworks.operators.codec import (
    explode_payloads,
    decode_messages,
    encode_records,
    validate_records,
)
from tapeworks.queries.ingest import publish_trade_records
from tapeworks.schemas import (
    MESSAGE_SCHEMA,
    MESSAGE_COLUMNS,
    MESSAGE_FIELDS,
    STREAM_RECORDS_SCHEMA,
)
from tapeworks.sources.parquet import read_parquet
from tapeworks.sources.records import from_kafka, from_kinesis, publish_records
from tests.comparison import assert_same_rows, rows_of, run_sql
from tests.made_up import BASE_TIME_MS, at, create_dataframe, trade

LONG_NUMBER = "7" * 1200

# Each case is (payload, expected non-null fields, expected is_corrupt flag).
DECODE_CASES = [
    (
        '{"e":"x","E":1,"t":2,"T":3,"m":true,"M":false}',
        dict(e="x", e_time=1, t=2, t_time=3, m=True, m_ignore=False),
        0,
    ),
    ('{"s":"AAA","E":7,"t', {}, 1),
    ('{"s":"AAA","p":{"a":}}', {}, 1),
    ('{"s":"AAA","E":"zz","t":2}', {"s": "AAA", "t": 2}, 1),
    ('{"t":9223372036854775808,"a":1.0,"m":1,"b":-4}', {"b": -4}, 1),
    ('[{"s":"AAA"}]', {}, 1),
    ("{'s':'AAA'}", {}, 1),
    ("{}", {}, 0),
    (" \t", {}, 0),
    ('{"p":2.5,"q":0.000012,"s":true}', {"p": "2.5", "q": "0.000012", "s": "true"}, 0),
    ('{"p":"1E5","s":" \\u96f2\\n"}', {"p": "1E5", "s": " 雲\n"}, 0),
    ('{"t":8}{"t":9}', {"t": 8}, 0),
    ('{"S":"AAA","via":{"s":"BBB"},"corrupt_text":"x"}', {}, 0),
    (
        '{"s":0.00001,"e" : -0.10 ,"p":1e999}',
        {"s": "0.00001", "e": "-0.10", "p": "1e999"},
        0,
    ),
    (
        '{"\\u0070":1234567890.123456789012,"t":5}',
        {"p": "1234567890.123456789012", "t": 5},
        0,
    ),
    (
        '{"s":{"p":1},"q":[2],"p":3,"e":"x\\"p\\":4,"}',
        {"s": '{"p":1}', "q": "[2]", "p": "3", "e": 'x"p":4,'},
        0,
    ),
    ('{"p":01}', {}, 1),
    (
        f'{{"x":[{LONG_NUMBER},-{LONG_NUMBER}],"s":":{LONG_NUMBER},","t":1}}',
        {"s": f":{LONG_NUMBER},", "t": 1},
        0,
    ),
    (f'{{"t":{LONG_NUMBER},"p":{LONG_NUMBER}}}', {"p": LONG_NUMBER}, 1),
]

FIELD_STRATEGIES = {
    "string": st.text(),
    "bigint": st.integers(-(2**63), 2**63 - 1),
    "boolean": st.booleans(),
}
MESSAGE_STRATEGY = st.tuples(
    *(st.none() | FIELD_STRATEGIES[field.type] for field in MESSAGE_FIELDS)
)


def test_decode_keeps_valid_fields_and_flags_corrupt_payloads(spark):
    payloads_df = create_dataframe(
        spark, [(payload,) for payload, _, _ in DECODE_CASES], "data string"
    )
    decoded = {row.data: row for row in decode_messages(payloads_df).collect()}
    for payload, expected_fields, is_corrupt in DECODE_CASES:
        actual_fields = {
            name: decoded[payload][name]
            for name in MESSAGE_COLUMNS
            if decoded[payload][name] is not None
        }
        assert (actual_fields, decoded[payload].is_corrupt) == (
            expected_fields,
            is_corrupt,
        ), payload


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(st.lists(MESSAGE_STRATEGY, min_size=5, max_size=30))
def test_encode_decode_round_trip(spark, messages):
    records_df = encode_records(
        create_dataframe(spark, messages, MESSAGE_SCHEMA)
    ).select("data")
    assert_same_rows(decode_messages(records_df).select(*MESSAGE_COLUMNS), messages)


def test_published_records_match_raw_trades(spark, odd_data):
    published = publish_trade_records(spark, odd_data).collect()
    expected = run_sql(odd_data, f"SELECT {', '.join(MESSAGE_COLUMNS)} FROM raw_trades")
    assert_same_rows([row[2:] for row in published], expected)
    for row in published:
        assert (
            tuple(json.loads(row.data).get(field.key) for field in MESSAGE_FIELDS)
            == row[2:]
        )
        assert b"\n" not in row.data
        assert (
            row.partition_key == str(row.e_time)
            if row.e_time is not None
            else len(row.partition_key) == 64
        )


def test_repeated_publish_continues_sequence_numbers(spark, tmp_path):
    records_df = encode_records(
        create_dataframe(spark, [trade(1, 0), trade(2, 0, e_time=None)])
    )
    for _ in range(2):
        publish_records(records_df, str(tmp_path / "stream"))
    published = read_parquet(
        spark, str(tmp_path / "stream"), STREAM_RECORDS_SCHEMA
    ).collect()
    assert len({row.sequence_number for row in published}) == 4
    assert len({row.partition_key for row in published}) == 2


def test_publish_raises_on_write_error(spark, tmp_path):
    (tmp_path / "file").write_text("")
    with pytest.raises(Py4JJavaError):
        publish_records(
            encode_records(create_dataframe(spark, [trade(1, 0)])),
            str(tmp_path / "file" / "stream"),
        )


def test_from_kafka_assigns_unique_sequence_numbers(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    kafka_df = create_dataframe(
        spark, [(b"k", b"{}", 0, 5, at(0)), (None, None, 1, 5, at(1))], schema
    )
    assert rows_of(from_kafka(kafka_df)) == [
        (5, b"{}", "k", at(0)),
        (2**48 + 5, b"", "", at(1)),
    ]


def test_from_kinesis_preserves_sequence_order(spark):
    schema = "data binary, partitionKey string, sequenceNumber string, approximateArrivalTimestamp timestamp"
    sequence_numbers = ["9", "10", *("4" * 55 + digit for digit in "01234")]
    records_df = from_kinesis(
        create_dataframe(
            spark, [(seq.encode(), "k", seq, at(0)) for seq in sequence_numbers], schema
        )
    )
    assert records_df.columns == [
        field.split()[0] for field in STREAM_RECORDS_SCHEMA.split(", ")
    ]
    assert [
        row.data.decode() for row in records_df.orderBy("sequence_number").collect()
    ] == sequence_numbers


def test_publish_maps_key_and_payload_to_broker_schema(spark, monkeypatch):
    records_df = create_dataframe(
        spark, [(1, b"{}", "k", at(0))], STREAM_RECORDS_SCHEMA
    )
    sent_rows = []
    writer = MagicMock()
    for method in (writer.format, writer.options, writer.mode):
        method.return_value = writer
    monkeypatch.setattr(
        type(records_df),
        "write",
        property(lambda df: sent_rows.append(df.first().asDict()) or writer),
    )
    for broker in ("kafka", "kinesis"):
        publish_records(records_df, "trades", broker, {"retries": "3"})
    assert sent_rows == [
        {"key": b"k", "value": b"{}"},
        {"partitionKey": "k", "data": b"{}"},
    ]
    options = [call.kwargs for call in writer.options.call_args_list]
    assert options == [
        {"topic": "trades"},
        {"retries": "3"},
        {"streamName": "trades"},
        {"retries": "3"},
    ]
    assert writer.save.call_count == 2


def test_publish_uses_given_sink_format_and_options(spark, tmp_path):
    records_df = create_dataframe(
        spark, [(1, b"{}", "k", at(0))], STREAM_RECORDS_SCHEMA
    ).coalesce(1)
    for _ in range(2):
        publish_records(
            records_df, str(tmp_path / "stream"), "json", {"compression": "gzip"}
        )
    published_df = spark.read.schema(STREAM_RECORDS_SCHEMA).json(
        f"{tmp_path}/stream/*.json.gz"
    )
    assert rows_of(published_df) == [(0, b"{}", "k", at(0)), (1, b"{}", "k", at(0))]
    publish_records(records_df, "not a folder", "noop")


def test_validation_prioritizes_malformed_json_over_bad_number(spark):
    expected = [
        ('{"p":"abc","t":"x"}', "malformed_json"),
        ('{"q":""}', "bad_number"),
        ('{"p":" NaN ","q":-1}', None),
        ("", None),
    ]
    assert_same_rows(
        validate_records(
            create_dataframe(spark, [row[:1] for row in expected], "data string")
        ),
        expected,
    )


def test_concatenated_payloads_are_split_in_order(spark):
    body_df = create_dataframe(
        spark, [('{"t":1}{"t":2} \t{"t":{}}\r\n\n plain \r{"t',)], "body string"
    )
    payloads = [payload for _, payload in rows_of(explode_payloads(body_df, "body"))]
    assert payloads == ['{"t":1}', '{"t":2}', '{"t":{}}', "plain", '{"t']


def test_to_number_parses_only_standard_numeric_strings(spark):
    valid_cases = [
        (" 1.5 ", 1.5),
        ("+.5", 0.5),
        ("5.", 5.0),
        ("-1E-2", -0.01),
        ("1e999", math.inf),
        ("NaN", math.nan),
    ]
    valid_cases += [("-Infinity", -math.inf), (" +Infinity", math.inf), ("007", 7.0)]
    invalid_inputs = [
        "",
        " ",
        ".",
        "-",
        "1e",
        "1d",
        "2f",
        "0x1p3",
        "inf",
        "nan",
        "-NaN",
        "1\n",
        "\t1",
        "1 2",
        "1.2.3",
        None,
    ]
    invalid_inputs += ["0X1P3", "1_0", "1,5", "1e1.5", "1\x001", "1\u0661"]
    expected = valid_cases + [(text, None) for text in invalid_inputs]
    input_df = create_dataframe(spark, [row[:1] for row in expected], "text string")
    assert_same_rows(input_df.select("text", to_number(col("text"))), expected)


def test_log_ratio_is_finite_when_ratio_overflows_or_underflows(spark):
    expected = [
        (6.0, 3.0, math.log(2)),
        (1e300, 1e-300, 600 * math.log(10)),
        (1e-300, 1e300, -600 * math.log(10)),
    ]
    input_df = create_dataframe(
        spark, [row[:2] for row in expected], "above double, below double"
    )
    assert_same_rows(
        input_df.select("*", log_ratio(col("above"), col("below"))), expected
    )


def test_truncate_to_second_floors_across_full_timestamp_range(spark):
    expected = [
        (BASE_TIME_MS + 999, BASE_TIME_MS),
        (-1, -1000),
        (BASE_TIME_MS * 1000 + 1, BASE_TIME_MS * 1000),
        (-9 * 10**15 - 1, -9 * 10**15 - 1000),
    ]
    expected += [(2**63 - 1, None), (-(2**63), None)]
    input_df = create_dataframe(spark, [row[:1] for row in expected], "ms bigint")
    assert_same_rows(
        input_df.select("ms", unix_millis(truncate_to_second(col("ms")))), expected
    )


def test_timestamps_are_parsed_and_formatted_in_utc(spark):
    input_df = create_dataframe(
        spark, [("2024-09-29T02:50:03",), ("2024-09-29T04:50:03+02:00",)], "text string"
    )
    timestamp_col = parse_iso_timestamp(col("text"))
    formatted_df = input_df.select(
        format_utc_timestamp(timestamp_col), *partition_columns(timestamp_col).values()
    )
    assert (
        rows_of(formatted_df) == [("2024-09-29 02:50:03", "2024", "09", "29", "02")] * 2
    )
