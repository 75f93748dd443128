"""Helpers shared by all operators: deduplication by id, adding result columns and seeded ordering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    max_by,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from tapeworks.operators.ordered import with_preceding_sum
from tapeworks.operators.relational import broadcast_if_small
from tapeworks.sources.scratch import materialize

# Prefix sums over a seeded order are computed in 4,096 independent buckets (the top 12 bits of the hash).
_HASH_BUCKET_SHIFT = 52


def deduplicate_by_id(
    rows: DataFrame, id_column: str = "doc_id", content_column: str = "text"
) -> DataFrame:
    """Drop rows with a null id and, for each duplicate id, keep the row with the greatest ``content_column``.

    Only the id column is scanned to find duplicates. If a count shows that the duplicate ids are few
    enough to broadcast, rows with a unique id are not shuffled.
    """
    valid_rows = rows.filter(col(id_column).isNotNull()).withColumn(
        id_column, col(id_column).cast("bigint")
    )
    duplicate_ids = (
        valid_rows.groupBy(id_column).count().filter(col("count") > 1).select(id_column)
    )
    if duplicate_ids.isEmpty():
        return valid_rows
    duplicate_ids = broadcast_if_small(materialize(duplicate_ids))
    row_structs = valid_rows.select(id_column, struct("*").alias("row"))
    max_row = max_by("row", struct(col("row")[content_column], to_json("row"))).alias(
        "row"
    )
    deduplicated = (
        row_structs.join(duplicate_ids, id_column, "left_semi")
        .groupBy(id_column)
        .agg(max_row)
    )
    unique_rows = valid_rows.join(duplicate_ids, id_column, "left_anti").select(
        *map(_quote_identifier, valid_rows.columns)
    )
    return unique_rows.union(deduplicated.select("row.*"))


def join_results(
    rows: DataFrame, results: DataFrame, on: str = "doc_id", how: str = "left"
) -> DataFrame:
    """Join ``results`` to ``rows``. Result columns replace input columns with the same name."""
    return rows.drop(*(name for name in results.columns if name != on)).join(
        results, on, how
    )


def hint_shuffle_hash(results: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a narrow table that grows with the corpus and is joined to the documents.

    The table is never broadcast. Each task builds a hash table from its partition, so the documents need no sort.
    """
    return results.hint("shuffle_hash")


def with_fields(rows: DataFrame, fields: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, replacing columns with the same name.

    The struct is expanded by a generator, which stops the optimizer from duplicating the expression in filters.
    """
    inlined_fields = inline(array(fields))
    added_columns = {name.lower() for name in rows.select(inlined_fields).columns}
    return rows.select(
        *(
            _quote_identifier(name)
            for name in rows.columns
            if name.lower() not in added_columns
        ),
        inlined_fields
    )


def with_seeded_offset(
    rows: DataFrame,
    keys: Sequence[str],
    id_columns: Sequence[str],
    seed: int,
    name: str,
    size: Column | int = 1,
) -> DataFrame:
    """Order each key's rows by a seeded hash and add column ``name``, the total ``size`` of the preceding rows.

    ``id_columns`` uniquely identify the rows within a key, and no other columns affect their order. No
    single task sorts all rows of a key. ``rows`` is evaluated twice, so it should be cheap to compute.
    """
    seeded_hash = xxhash64(lit(name), lit(seed), *keys, *id_columns)
    hashed_rows = rows.withColumn(
        "_turn", struct(seeded_hash.alias("draw"), *id_columns)
    )
    bucket = shiftright("_turn.draw", _HASH_BUCKET_SHIFT)
    return with_preceding_sum(hashed_rows, keys, "_turn", bucket, name, lit(size)).drop(
        "_turn"
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
