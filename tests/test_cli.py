"""End-to-end CLI tests that chain jobs as an operator would run them."""

import shlex

import pytest

from tapeworks.cli import build_parser, main
from tapeworks.functions.times import HOUR, SECOND
from tests.comparison import rows_of
from tests.made_up import FileStreamSource, at, payload_of, trade, write_tables

TRADES = [
    trade(1, 0, "10"),
    trade(1, 0, "10"),
    trade(2, 15 * SECOND, "20"),
    trade(3, -HOUR, "n/a"),
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, expanding ``~`` to the test's temporary directory."""
    return lambda command: main(shlex.split(command.replace("~", str(tmp_path))), spark)


def test_pipeline_runs_from_publish_to_data_quality_checks(
    spark, run, tmp_path, capsys
):
    write_tables(tmp_path, raw_trades=TRADES)
    run("publish --raw-table ~/raw_trades.parquet --stream ~/stream")
    run("land --stream ~/stream --archive ~/archive --checkpoint ~/landing --once")
    run(
        "compact --archive ~/archive --target ~/compacted --hours 2024-12-31T23 2025-01-01T01"
    )
    run(
        "refresh --archive ~/compacted --warehouse ~/warehouse --as-of 2025-01-01T00:10"
    )
    run("compact-facts --warehouse ~/warehouse 2025-01-01")
    run("audit --warehouse ~/warehouse --output ~/findings")
    assert spark.read.parquet(f"{tmp_path}/findings").isEmpty()
    run(
        "sql --warehouse ~/warehouse --output ~/result 'SELECT trade_count, avg_price_usd FROM hourly_summary'"
    )
    assert rows_of(spark.read.parquet(f"{tmp_path}/result")) == [(2, 15.0)]

    def run_checks(warehouse):
        exit_code = run(f"check --warehouse ~/{warehouse}")
        return exit_code, [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.endswith("failures")
        ]

    assert run_checks("warehouse") == (1, ["staging.trade_id unique: 1 failures"])
    run("rebuild --archive ~/archive --warehouse ~/warehouse")
    assert run_checks("warehouse") == (
        1,
        ["staging.trade_id unique: 1 failures", "facts.trade_id unique: 1 failures"],
    )

    run("backfill --bucket ~/compacted --warehouse ~/recovered")
    assert rows_of(
        spark.read.parquet(f"{tmp_path}/recovered/hourly_summary").select("trade_count")
    ) == [(2,)]
    assert run_checks("recovered") == (0, [])


def test_replays_bucket_registers_tables_and_applies_corrections(spark, run, tmp_path):
    (tmp_path / "bucket" / "errors").mkdir(parents=True)
    (tmp_path / "bucket" / "errors" / "file").write_text(
        f'{payload_of(TRADES[0])}{{"cut'
    )
    run(
        "replay --bucket ~/bucket --stream ~/stream --format json --quarantine ~/unreadable"
    )
    assert rows_of(spark.read.parquet(f"{tmp_path}/unreadable").drop("written_at")) == [
        ("errors/file", 1, '{"cut')
    ]

    path_args = "--archive ~/archive --warehouse ~/tables"
    run(
        f"land-and-refresh --stream ~/stream --format json --checkpoint ~/state {path_args}"
    )
    run(f"register {path_args} desk")
    write_tables(tmp_path, raw_trades=[trade(1, 0, "11")])
    run("correct --raw-table ~/raw_trades.parquet --warehouse ~/tables")
    assert rows_of(
        spark.newSession().sql("SELECT avg_price_usd FROM desk.summary")
    ) == [(11.0,)]


def test_compacts_streaming_output_table(spark, run, feed, tmp_path):
    for row in TRADES[:2]:
        feed.deliver(row)
        run(
            f"candles --once --table ~/out --stream {feed.folder} --checkpoint ~/checkpoint"
        )
    run("compact-log --table ~/out candles 2025-01-01T00")
    assert rows_of(spark.read.parquet(f"{tmp_path}/out").select("trade_count")) == [
        (2,)
    ]


def test_check_allows_shared_trade_ids_only_with_ids_per_symbol_flag(run, tmp_path):
    write_tables(tmp_path, raw_trades=[trade(1, 0), trade(1, 0, s="BBB")])
    run("rebuild --raw-table ~/raw_trades.parquet --warehouse ~/warehouse")
    assert (
        run("check --warehouse ~/warehouse"),
        run("check --warehouse ~/warehouse --ids-per-symbol"),
    ) == (1, 0)


@pytest.mark.parametrize(
    ("as_of", "status"),
    [
        ("00:30:15", "pass"),
        ("00:30:16", "warn"),
        ("01:00:15", "warn"),
        ("01:00:16", "error"),
    ],
)
def test_freshness_fails_only_when_data_is_over_an_hour_old(
    run, tmp_path, capsys, as_of, status
):
    write_tables(tmp_path, raw_trades=TRADES)
    assert run(
        f"freshness --raw-table ~/raw_trades.parquet --as-of 2025-01-01T{as_of}"
    ) == (status == "error")
    assert capsys.readouterr().out.startswith(status)


def test_lists_live_prices(run, feed, capsys):
    feed.deliver(*TRADES)
    run(
        f"live-prices --stream {feed.folder} --store ~/store --checkpoint-root ~ --once"
    )
    run("prices --store ~/store")
    run("keys --store ~/store")
    stdout = capsys.readouterr().out
    assert '"avg_price":20.0' in stdout and stdout.count("avg_price:AAA") == 2


@pytest.mark.parametrize(
    ("job", "row_count"),
    [
        ("route --once --output ~/out", 4),
        ("averages --once --table ~/out", 2),
        ("sliding-averages --once --table ~/out --width-seconds 20", 3),
        (
            "stream-facts --once --table ~/out --quarantine ~/bad --option maxFilesPerTrigger 1",
            2,
        ),
        ("candles --once --table ~/out", 1),
        ("bursts --once --table ~/out", 1),
        ("jumps --once --table ~/out", 1),
    ],
)
def test_streaming_jobs_write_plain_parquet_tables(
    spark, run, feed, tmp_path, job, row_count
):
    feed.deliver(*TRADES)
    run(f"{job} --stream {feed.folder} --checkpoint ~/checkpoint")
    assert spark.read.parquet(f"{tmp_path}/out").count() == row_count


def test_land_and_refresh_loads_fact_table(spark, run, feed, tmp_path):
    feed.deliver(*TRADES)
    run(
        f"land-and-refresh --stream {feed.folder} --archive ~/archive --checkpoint ~/checkpoint --warehouse ~/tables"
    )
    assert spark.read.parquet(f"{tmp_path}/tables/trade_facts").count() == 2


def test_land_and_refresh_with_append_strategy_stages_only_current_day(
    spark, run, feed, tmp_path
):
    feed.deliver(trade(1, -HOUR), trade(2, 0))
    path_args = f"--stream {feed.folder} --archive ~/archive --checkpoint ~/checkpoint --warehouse ~/tables"
    run(f"land-and-refresh {path_args} --strategy append --as-of 2025-01-01T00:10")
    assert rows_of(
        spark.read.parquet(f"{tmp_path}/tables/trade_facts").select("trade_id")
    ) == [(2,)]


def test_alarms_run_as_streaming_job_and_batch_query(spark, run, tmp_path, capsys):
    FileStreamSource(
        spark, tmp_path / "health_metrics.parquet", "health_metrics"
    ).deliver_rows([("failed_runs", "a", at(0), 1.0)])
    run(
        "alarm-status --metrics ~/health_metrics.parquet --table ~/status --checkpoint ~/checkpoint --once"
    )
    assert rows_of(
        spark.read.parquet(f"{tmp_path}/status").select("alarm", "state")
    ) == [("run_failure", "ALARM")]
    run("query run_failure_alarm --data-dir ~")
    assert "ALARM" in capsys.readouterr().out


def test_help_includes_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["query", "--help"])
    assert "hourly_ohlc: Hourly candles" in capsys.readouterr().out
