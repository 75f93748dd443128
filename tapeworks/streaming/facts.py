"""Load deduplicated trade facts directly from the record stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from tapeworks.operators.codec import decode_messages
from tapeworks.operators.relational import first_row_per_key
from tapeworks.operators.trades import (
    TRADE_SCHEMA,
    TRADE_KEY,
    validate_trades,
    trade_facts,
)
from tapeworks.sources.id_ranges import find_duplicate_candidates
from tapeworks.sources.tables import ParquetTable
from tapeworks.streaming.runtime import start_batches

LOAD_INTERVAL = "60 seconds"

_ARRIVAL_SCHEMA_TEMPLATE = "arrival_ts timestamp, sequence_number {}"
_ARRIVAL_ORDER = ("arrival_ts", "sequence_number")


def facts_table(
    spark: SparkSession, path: str, sequence_type: str = "bigint"
) -> ParquetTable:
    """Return the fact table. As for the quarantine table, ``sequence_type`` is the source's sequence number type."""
    return ParquetTable(
        spark,
        path,
        f"{TRADE_SCHEMA}, {_ARRIVAL_SCHEMA_TEMPLATE.format(sequence_type)}, event_date date",
        "event_date",
    )


def quarantine_table(
    spark: SparkSession, path: str, sequence_type: str = "bigint"
) -> ParquetTable:
    schema = f"{_ARRIVAL_SCHEMA_TEMPLATE.format(sequence_type)}, error_type string, data binary, batch_id bigint"
    return ParquetTable(spark, path, schema, "batch_id")


def start_fact_load(
    records: DataFrame,
    facts: ParquetTable,
    quarantine: ParquetTable,
    checkpoint: str,
    every: str | None = LOAD_INTERVAL,
) -> StreamingQuery:
    """Start a query that stores the earliest arrival of each trade and quarantines invalid records.

    Duplicates can arrive arbitrarily far apart, so trades are deduplicated against the fact table.
    Streaming state would either grow without bound or miss duplicates after eviction.
    """
    facts.recover()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_rejected = col("error_type").isNotNull()
        rejected_df = batch_df.filter(is_rejected).select(
            *_ARRIVAL_ORDER,
            "error_type",
            "data",
            lit(batch_id).cast("bigint").alias("batch_id"),
        )
        quarantine.replace_partitions(quarantine.rebalanced(rejected_df))
        _upsert_first_arrivals(
            batch_df.filter(~is_rejected).drop("error_type", "data"), facts
        )

    validated_df = validate_trades(decode_messages(records), require_identity=True)
    rejected_payload = when(col("error_type").isNotNull(), col("data")).alias("data")
    return start_batches(
        trade_facts(validated_df, *_ARRIVAL_ORDER, "error_type", rejected_payload),
        process_batch,
        checkpoint,
        every,
    )


def _upsert_first_arrivals(incoming_df: DataFrame, facts: ParquetTable) -> None:
    """Append trades that are new or arrived before their stored duplicate, then delete the superseded rows.

    Appending first makes replays idempotent: they complete an interrupted batch and add nothing to a finished one.
    """
    deduplicated_df = first_row_per_key(incoming_df, TRADE_KEY, _ARRIVAL_ORDER).alias(
        "new"
    )
    stored_df = find_duplicate_candidates(facts, incoming_df).alias("old")
    key_conditions = [col(f"new.{name}") == col(f"old.{name}") for name in TRADE_KEY]
    new_arrival, old_arrival = (
        struct(*(f"{side}.{name}" for name in _ARRIVAL_ORDER))
        for side in ("new", "old")
    )

    facts.append(
        facts.rebalanced(
            deduplicated_df.join(
                stored_df, [*key_conditions, old_arrival <= new_arrival], "left_anti"
            )
        )
    )
    superseded_df = stored_df.join(
        deduplicated_df, [*key_conditions, old_arrival > new_arrival], "left_semi"
    )
    facts.delete(superseded_df, [*TRADE_KEY, *_ARRIVAL_ORDER])
