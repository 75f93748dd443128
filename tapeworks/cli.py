"""Run a tapeworks job. Scheduling, retries and cluster configuration are left to the orchestrator."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tapeworks.functions.times import SECOND
from tapeworks.operators.alarms import STANDARD_RULES
from tapeworks.operators.codec import encode_records
from tapeworks.operators.freshness import freshness_at
from tapeworks.operators.quality import PER_SYMBOL_CHECKS, WAREHOUSE_CHECKS
from tapeworks.operators.serving import list_keys_with_count, parse_served_prices
from tapeworks.operators.stream_load import FEED_RULES
from tapeworks.operators.ticks import (
    decode_tick_fields,
    parse_live_ticks,
    parse_valid_ticks,
    watermarked_averages,
)
from tapeworks.plans.backfill import backfill_facts
from tapeworks.plans.catalog import register_tables
from tapeworks.plans.compaction import compact_archive
from tapeworks.plans.corrections import apply_corrections
from tapeworks.plans.refresh import (
    Strategy,
    land_then_refresh,
    rebuild,
    refresh,
    staging_hour_range,
)
from tapeworks.plans.replay import replay_bucket
from tapeworks.plans.warehouse import Warehouse
from tapeworks.queries import all_queries
from tapeworks.schemas import HEALTH_METRICS_SCHEMA, RAW_TRADES_SCHEMA
from tapeworks.session import build_session
from tapeworks.sources.archive import (
    Framing,
    HourRange,
    read_messages,
    read_objects,
    register_raw_table,
)
from tapeworks.sources.parquet import write_parquet
from tapeworks.sources.records import publish_records, read_record_stream
from tapeworks.sources.serving_store import ServingStore
from tapeworks.streaming import (
    alarm_status,
    bursts,
    candles,
    facts,
    jumps,
    landing,
    prices,
)

Arguments = argparse.Namespace
Job = Callable[[SparkSession, Arguments], int | None]

_CHANGE_LOG_TABLES = {
    "averages": prices.averages_table,
    "bursts": bursts.bursts_table,
    "candles": candles.candles_table,
    "jumps": jumps.alerts_table,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the job named on the command line and return its exit status."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("tapeworks").setLevel(logging.INFO)
    return (
        arguments.job(
            spark or build_session(f"tapeworks {arguments.command}"), arguments
        )
        or 0
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tapeworks", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")

    def add_job(
        name: str,
        job: Job,
        *path_options: str,
        parents: Sequence[argparse.ArgumentParser] = (),
    ):
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__, parents=parents
        )
        for path_option in path_options:
            subparser.add_argument(f"--{path_option}", required=True, metavar="PATH")
        subparser.set_defaults(job=job)
        return subparser

    source, trigger, framing, as_of, strategy, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    framing.add_argument(
        "--framing",
        type=Framing,
        metavar="lines|joined",
        help="default: as the archive declares",
    )
    raw_input = argparse.ArgumentParser(add_help=False, parents=[framing])
    source.add_argument(
        "--stream",
        required=True,
        help="a folder of records, a Kafka topic or a Kinesis stream",
    )
    source.add_argument(
        "--format",
        default="parquet",
        help="the Spark source or sink (default: %(default)s)",
    )
    source.add_argument(
        "--option", action="append", default=[], nargs=2, metavar=("KEY", "VALUE")
    )
    trigger.add_argument(
        "--once", action="store_true", help="work off the backlog and stop"
    )
    trigger.add_argument(
        "--every",
        help='a trigger interval other than the usual one, such as "30 seconds"',
    )
    input_group = raw_input.add_mutually_exclusive_group(required=True)
    input_group.add_argument(
        "--archive", metavar="PATH", help="hourly folders of JSON text"
    )
    input_group.add_argument(
        "--raw-table", metavar="PATH", help="raw trades as Parquet"
    )
    as_of.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now(timezone.utc),
        help="a UTC time (default: now)",
    )
    strategy.add_argument(
        "--strategy",
        choices=[item.value for item in Strategy],
        default=Strategy.RECONCILE.value,
    )
    output.add_argument(
        "--output", metavar="PATH", help="write all rows to this new folder as Parquet"
    )
    output.add_argument(
        "--rows",
        type=int,
        default=50,
        help="rows to print otherwise (default: %(default)s)",
    )

    streaming = (source, trigger)
    add_job("publish", _publish, parents=[raw_input, source])
    add_job("replay", _replay, "bucket", "quarantine", parents=[source])
    add_job("land", _land, "archive", "checkpoint", parents=streaming)
    add_job("route", _route, "output", "checkpoint", parents=streaming)
    compact_parser = add_job(
        "compact", _compact, "archive", "target", parents=[framing, output]
    )
    compact_parser.add_argument(
        "--hours",
        nargs=2,
        type=datetime.fromisoformat,
        metavar=("FIRST", "END"),
        help="UTC times (default: all)",
    )

    live_prices_parser = add_job(
        "live-prices", _live_prices, "store", "checkpoint-root", parents=streaming
    )
    live_prices_parser.add_argument("--job-name", default="live-prices")
    live_prices_parser.add_argument(
        "--redis-url", help="also send changed keys to this Redis server"
    )
    add_job("averages", _averages, "table", "checkpoint", parents=streaming)
    sliding_parser = add_job(
        "sliding-averages", _sliding_averages, "table", "checkpoint", parents=streaming
    )
    sliding_parser.add_argument("--width-seconds", type=int, default=60)
    sliding_parser.add_argument("--slide-seconds", type=int, default=10)
    add_job(
        "stream-facts",
        _stream_facts,
        "table",
        "quarantine",
        "checkpoint",
        parents=streaming,
    )
    add_job("candles", _candles, "table", "checkpoint", parents=streaming)
    add_job("bursts", _bursts, "table", "checkpoint", parents=streaming)
    add_job("jumps", _jumps, "table", "checkpoint", parents=streaming)
    add_job(
        "alarm-status",
        _alarm_status,
        "metrics",
        "table",
        "checkpoint",
        parents=[trigger],
    )
    compact_log_parser = add_job("compact-log", _compact_log, "table")
    compact_log_parser.add_argument("kind", choices=sorted(_CHANGE_LOG_TABLES))
    compact_log_parser.add_argument(
        "partitions",
        nargs="+",
        metavar="PARTITION",
        help="an hour (2025-01-01T09) or, for jumps, a day",
    )

    refresh_parser = add_job(
        "refresh", _refresh, "warehouse", parents=[raw_input, as_of, strategy]
    )
    refresh_parser.add_argument(
        "--lookback-days", type=int, help="landing days to restage besides today"
    )
    add_job("rebuild", _rebuild, "warehouse", parents=[raw_input])
    land_refresh_parser = add_job(
        "land-and-refresh",
        _land_and_refresh,
        "archive",
        "checkpoint",
        "warehouse",
        parents=[source, strategy],
    )
    land_refresh_parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="stage as a refresh then would (default: all days)",
    )
    add_job("backfill", _backfill, "bucket", "warehouse", parents=[output])
    add_job("correct", _correct, "warehouse", parents=[raw_input, output])
    register_parser = add_job(
        "register", _register, "archive", "warehouse", parents=[framing]
    )
    register_parser.add_argument("database")
    compact_facts_parser = add_job("compact-facts", _compact_facts, "warehouse")
    compact_facts_parser.add_argument(
        "days", nargs="+", type=date.fromisoformat, metavar="DAY", help="an event date"
    )

    check_parser = add_job("check", _check, "warehouse")
    check_parser.add_argument(
        "--ids-per-symbol",
        action="store_true",
        help="let different symbols share a trade id",
    )
    add_job("audit", _audit, "warehouse", parents=[output])
    add_job("freshness", _freshness, parents=[raw_input, as_of])
    add_job("prices", _prices, "store", parents=[output])
    add_job("keys", _keys, "store", parents=[output])
    sql_parser = add_job("sql", _sql, "warehouse", parents=[output])
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--archive", metavar="PATH", help="also expose this archive as archived_trades"
    )
    query_parser = add_job("query", _query, "data-dir", parents=[output])
    query_parser.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="NAME",
        help="one of the queries below",
    )
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}: {inspect.getdoc(query).splitlines()[0]}"
        for name, query in all_queries().items()
    )
    return parser


def _publish(spark: SparkSession, arguments: Arguments) -> None:
    """Encode raw trades as records and append them to a stream."""
    publish_records(
        encode_records(_read_raw_trades(spark, arguments)),
        arguments.stream,
        arguments.format,
        dict(arguments.option),
    )


def _replay(spark: SparkSession, arguments: Arguments) -> None:
    """Republish the messages from a bucket of delivered files and quarantine malformed payloads."""
    options = dict(arguments.option)
    replay_bucket(
        spark,
        arguments.bucket,
        arguments.stream,
        arguments.quarantine,
        arguments.format,
        options,
    )


def _land(spark: SparkSession, arguments: Arguments) -> None:
    """Archive the record stream unchanged, partitioned by arrival hour."""
    records = _records(spark, arguments)
    landing.start_landing(
        records, arguments.archive, arguments.checkpoint, **_trigger_options(arguments)
    ).awaitTermination()


def _route(spark: SparkSession, arguments: Arguments) -> None:
    """Split the record stream into valid and failed records."""
    records = _records(spark, arguments)
    landing.start_routing(
        records, arguments.output, arguments.checkpoint, **_trigger_options(arguments)
    ).awaitTermination()


def _compact(spark: SparkSession, arguments: Arguments) -> None:
    """Write a compacted copy of an archive, with a few line-delimited files per hour."""
    _write_or_show(
        compact_archive(
            spark,
            arguments.archive,
            arguments.target,
            arguments.hours,
            arguments.framing,
        ),
        arguments,
    )


def _live_prices(spark: SparkSession, arguments: Arguments) -> None:
    """Serve each symbol's latest ten-second average price."""
    redis_client_factory = (
        partial(import_module("redis").from_url, arguments.redis_url)
        if arguments.redis_url
        else None
    )
    prices.start_live_prices(
        arguments.job_name,
        _records(spark, arguments),
        ServingStore(spark, arguments.store),
        arguments.checkpoint_root,
        mirror=redis_client_factory,
        **_trigger_options(arguments),
    ).awaitTermination()


def _averages(spark: SparkSession, arguments: Arguments) -> None:
    """Write every ten-second average price to a table."""
    averages = watermarked_averages(
        parse_live_ticks(decode_tick_fields(_records(spark, arguments)))
    )
    table = prices.averages_table(spark, arguments.table)
    prices.start_average_history(
        averages, table, arguments.checkpoint, **_trigger_options(arguments)
    ).awaitTermination()


def _sliding_averages(spark: SparkSession, arguments: Arguments) -> None:
    """Write sliding-window average prices to a table."""
    ticks = parse_valid_ticks(decode_tick_fields(_records(spark, arguments)))
    averages = watermarked_averages(
        ticks, arguments.width_seconds * SECOND, arguments.slide_seconds * SECOND
    )
    table = prices.averages_table(spark, arguments.table)
    prices.start_average_history(
        averages, table, arguments.checkpoint, **_trigger_options(arguments)
    ).awaitTermination()


def _stream_facts(spark: SparkSession, arguments: Arguments) -> None:
    """Load deduplicated trade facts from the record stream."""
    records = _records(spark, arguments)
    sequence_number_type = dict(records.dtypes)["sequence_number"]
    table = facts.facts_table(spark, arguments.table, sequence_number_type)
    quarantine = facts.quarantine_table(
        spark, arguments.quarantine, sequence_number_type
    )
    facts.start_fact_load(
        records, table, quarantine, arguments.checkpoint, **_trigger_options(arguments)
    ).awaitTermination()


def _candles(spark: SparkSession, arguments: Arguments) -> None:
    """Continuously update hourly candles from the record stream."""
    records = _records(spark, arguments)
    table = candles.candles_table(spark, arguments.table)
    candles.start_candles(
        records, table, arguments.checkpoint, **_trigger_options(arguments)
    ).awaitTermination()


def _bursts(spark: SparkSession, arguments: Arguments) -> None:
    """Continuously update each symbol's trading bursts from the record stream."""
    records = _records(spark, arguments)
    table = bursts.bursts_table(spark, arguments.table)
    bursts.start_bursts(
        records, table, arguments.checkpoint, **_trigger_options(arguments)
    ).awaitTermination()


def _jumps(spark: SparkSession, arguments: Arguments) -> None:
    """Record an alert when the live average price moves by more than one percent."""
    records = _records(spark, arguments)
    table = jumps.alerts_table(spark, arguments.table)
    jumps.start_jump_alerts(
        records, table, arguments.checkpoint, **_trigger_options(arguments)
    ).awaitTermination()


def _alarm_status(spark: SparkSession, arguments: Arguments) -> None:
    """Continuously update the state of the standard and feed alarms from a directory of metric samples."""
    metrics = spark.readStream.schema(HEALTH_METRICS_SCHEMA).parquet(arguments.metrics)
    table = alarm_status.status_table(spark, arguments.table)
    options = {"rules": (*STANDARD_RULES, *FEED_RULES), **_trigger_options(arguments)}
    alarm_status.start_alarm_status(
        metrics, table, arguments.checkpoint, **options
    ).awaitTermination()


def _compact_log(spark: SparkSession, arguments: Arguments) -> None:
    """Compact past partitions of a change log table, keeping only the latest change per key."""
    _CHANGE_LOG_TABLES[arguments.kind](spark, arguments.table).compact(
        arguments.partitions
    )


def _refresh(spark: SparkSession, arguments: Arguments) -> None:
    """Stage the latest landing days and load the fact and summary tables. Intended to run every ten minutes."""
    strategy = Strategy(arguments.strategy)
    lookback_days = (
        strategy.lookback_days
        if arguments.lookback_days is None
        else arguments.lookback_days
    )
    raw_trades = _read_raw_trades(
        spark, arguments, staging_hour_range(arguments.as_of, lookback_days)
    )
    refresh(
        Warehouse(spark, arguments.warehouse),
        raw_trades,
        arguments.as_of,
        strategy,
        lookback_days,
    )


def _rebuild(spark: SparkSession, arguments: Arguments) -> None:
    """Rebuild the staging, fact and summary tables from the full raw history, including duplicates."""
    rebuild(Warehouse(spark, arguments.warehouse), _read_raw_trades(spark, arguments))


def _land_and_refresh(spark: SparkSession, arguments: Arguments) -> None:
    """Archive the stream's backlog, then refresh the warehouse from the archive."""
    records = _records(spark, arguments)
    warehouse = Warehouse(spark, arguments.warehouse)
    strategy = Strategy(arguments.strategy)
    land_then_refresh(
        records,
        arguments.archive,
        arguments.checkpoint,
        warehouse,
        strategy,
        arguments.as_of,
    )


def _backfill(spark: SparkSession, arguments: Arguments) -> None:
    """Backfill missing trades into the fact table from a bucket of delivered files, and update the summary."""
    warehouse = Warehouse(spark, arguments.warehouse)
    _write_or_show(
        backfill_facts(
            warehouse, read_objects(spark, arguments.bucket), update_summary=True
        ),
        arguments,
    )


def _correct(spark: SparkSession, arguments: Arguments) -> None:
    """Replace stored trades that were resent with different values, and recompute the affected summary hours."""
    _write_or_show(
        apply_corrections(
            Warehouse(spark, arguments.warehouse), _read_raw_trades(spark, arguments)
        ),
        arguments,
    )


def _register(spark: SparkSession, arguments: Arguments) -> None:
    """Register the archive and the warehouse tables in a database of the session catalog."""
    warehouse = Warehouse(spark, arguments.warehouse)
    register_tables(
        spark, arguments.database, arguments.archive, warehouse, arguments.framing
    )


def _compact_facts(spark: SparkSession, arguments: Arguments) -> None:
    """Compact the given days of the fact table into a few sorted files. Run this between refreshes."""
    Warehouse(spark, arguments.warehouse).compact_facts(arguments.days)


def _check(spark: SparkSession, arguments: Arguments) -> int:
    """Run the warehouse's column-level data quality checks. Exits with status 1 if any check fails."""
    checks = PER_SYMBOL_CHECKS if arguments.ids_per_symbol else WAREHOUSE_CHECKS
    results = Warehouse(spark, arguments.warehouse).check(checks).collect()
    for result in results:
        status = "passed" if result.passed else f"{result.failures} failures"
        print(f"{result.table_name}.{result.column_name} {result.check_name}: {status}")
    return 0 if all(result.passed for result in results) else 1


def _audit(spark: SparkSession, arguments: Arguments) -> None:
    """List the summary hours that do not reconcile with the fact table."""
    _write_or_show(Warehouse(spark, arguments.warehouse).audit_summary(), arguments)


def _freshness(spark: SparkSession, arguments: Arguments) -> int:
    """Check the freshness of the raw trades. Exits with status 1 if the latest trade is over an hour old."""
    # Older archive partitions are parsed only if nothing has landed today or yesterday.
    for hour_range in (staging_hour_range(arguments.as_of, lookback_days=1), None):
        result = (
            freshness_at(
                _read_raw_trades(spark, arguments, hour_range), [arguments.as_of]
            )
            .select("age_seconds", "status")
            .first()
        )
        if result.age_seconds is not None:
            break
    age_message = (
        "there are no trades"
        if result.age_seconds is None
        else f"the newest trade is {result.age_seconds} s old"
    )
    print(f"{result.status}: {age_message}")
    return 1 if result.status == "error" else 0


def _prices(spark: SparkSession, arguments: Arguments) -> None:
    """List the prices in a serving store."""
    _write_or_show(
        parse_served_prices(ServingStore(spark, arguments.store).read()), arguments
    )


def _keys(spark: SparkSession, arguments: Arguments) -> None:
    """List and count all keys in a serving store."""
    _write_or_show(
        list_keys_with_count(ServingStore(spark, arguments.store).read()), arguments
    )


def _sql(spark: SparkSession, arguments: Arguments) -> None:
    """Run SQL over staged_trades, quarantined_trades, trade_facts and hourly_summary."""
    Warehouse(spark, arguments.warehouse).register_views()
    if arguments.archive:
        register_raw_table(spark, arguments.archive)
    _write_or_show(spark.sql(arguments.statement), arguments)


def _query(spark: SparkSession, arguments: Arguments) -> None:
    """Run a predefined query over a directory of input tables."""
    _write_or_show(all_queries()[arguments.name](spark, arguments.data_dir), arguments)


def _read_raw_trades(
    spark: SparkSession, arguments: Arguments, hour_range: HourRange | None = None
) -> DataFrame:
    if arguments.archive:
        return read_messages(spark, arguments.archive, hour_range, arguments.framing)
    return spark.read.schema(RAW_TRADES_SCHEMA).parquet(arguments.raw_table)


def _records(spark: SparkSession, arguments: Arguments) -> DataFrame:
    return read_record_stream(
        spark, arguments.stream, arguments.format, dict(arguments.option)
    )


def _trigger_options(arguments: Arguments) -> dict[str, str | None]:
    if arguments.once:
        return {"every": None}
    return {"every": arguments.every} if arguments.every else {}


def _write_or_show(df: DataFrame, arguments: Arguments) -> None:
    if arguments.output:
        write_parquet(df, arguments.output, mode="errorifexists")
    else:
        df.show(arguments.rows, truncate=False)
