"""Register the archive and warehouse tables in the Spark catalog so other sessions can query them."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, unix_millis

from tapeworks.functions.messages import (
    message_field,
    parse_message,
    split_payloads,
    strip_whitespace,
)
from tapeworks.functions.times import partition_date, utc_date
from tapeworks.operators.trades import STAGED_COLUMNS
from tapeworks.plans.warehouse import ACCEPTED, Warehouse
from tapeworks.schemas import LANDING_PARTITION_COLUMNS, MESSAGE_COLUMNS
from tapeworks.sources.archive import (
    HOUR_PARTITION_PATTERN,
    Framing,
    read_declared_framing,
)
from tapeworks.sources.files import Folder
from tapeworks.sources.tables import ParquetTable


def register_tables(
    spark: SparkSession,
    database: str,
    archive_path: str,
    warehouse: Warehouse,
    framing: Framing | None = None,
) -> None:
    """Create the ``raw``, ``staging``, ``facts``, ``summary`` and ``quarantine`` views in ``database``.

    These are permanent views over the data directories, so no data is copied and every query lists
    the files again. New deliveries and loads are visible immediately, whereas a table would need a
    partition repair and a cache refresh in every reader. Registration is idempotent. The views expose
    only the declared schema, not columns added later.
    """
    views = {
        "raw": _raw_view_sql(
            Folder(spark, archive_path),
            framing or read_declared_framing(spark, archive_path),
        ),
        "staging": f"SELECT {', '.join(STAGED_COLUMNS)} FROM ({_table_view_sql(warehouse.staging)}) WHERE verdict = '{ACCEPTED}'",
        "facts": _table_view_sql(warehouse.facts),
        "summary": _table_view_sql(warehouse.summary),
        "quarantine": _table_view_sql(warehouse.quarantine),
    }
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    for name, query in views.items():
        spark.sql(
            f"CREATE OR REPLACE VIEW {_quote_identifier(database)}.{name} AS {query}"
        )


def daily_inventory(spark: SparkSession, database: str) -> DataFrame:
    """Count rows and distinct symbols per day in the four main tables, reading them through the catalog.

    ``raw`` and ``staging`` are grouped by landing partition date, and the others by event date.
    """
    columns_by_table = {
        "raw": (partition_date().try_cast("date"), "s"),
        "staging": (partition_date().try_cast("date"), "symbol"),
        "facts": (col("event_date"), "symbol"),
        "summary": (utc_date(unix_millis("trade_hour")), "symbol"),
    }
    daily_counts = (
        spark.table(f"{_quote_identifier(database)}.{name}")
        .groupBy(lit(name).alias("table_name"), date_col.alias("data_date"))
        .agg(
            count("*").alias("row_count"),
            count_distinct(symbol_col).alias("symbol_count"),
        )
        for name, (date_col, symbol_col) in columns_by_table.items()
    )
    return reduce(DataFrame.union, daily_counts)


def _table_view_sql(table: ParquetTable) -> str:
    table.create()
    columns = (
        f"cast({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in table.declared()
    )
    return f"SELECT {', '.join(columns)} FROM parquet.{_quote_identifier(Folder(table.spark, table.path).qualified())}"


def _raw_view_sql(archive: Folder, framing: Framing) -> str:
    """Build the query for the ``raw`` view.

    Partition columns are extracted from each file's path, so filters on them prune files and the
    columns exist even when the archive is empty.
    """
    split_expr = "array(value)" if framing is Framing.LINES else split_payloads("value")
    field_exprs = (
        f"{message_field('payload', 'parsed', name)} AS {name}"
        for name in MESSAGE_COLUMNS
    )
    partition_exprs = (
        f"regexp_extract(file, r'{HOUR_PARTITION_PATTERN}', {n}) AS {name}"
        for n, name in enumerate(LANDING_PARTITION_COLUMNS, 1)
    )
    return f"""
        WITH pieces AS (
            SELECT _metadata.file_path AS file, explode({split_expr}) AS piece FROM text.{_quote_identifier(archive.qualified())}
        ), payloads AS (
            SELECT file, {strip_whitespace("piece")} AS payload FROM pieces
        ), messages AS (
            SELECT *, explode(array({parse_message("payload", MESSAGE_COLUMNS)})) AS parsed
            FROM payloads WHERE payload != ''
        )
        SELECT {", ".join([*field_exprs, *partition_exprs])} FROM messages"""


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
