"""Column expressions for words and lines. Null text is treated as an empty string."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return size(words(text)).cast("bigint")


def lines(text: Column | str) -> Column:
    return split(null_to_empty(text), "\n")


def remove_lines(text: Column, line_indices: Column) -> Column:
    """Remove the lines at the given zero-based indices. The text is unchanged if there are no indices."""

    def join_remaining_lines(all_lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(all_lines) - 1), line_indices
        )
        return array_join(transform(remaining_indices, lambda i: all_lines[i]), "\n")

    return when(
        size(line_indices) > 0, let(lines(text), join_remaining_lines)
    ).otherwise(text)


def ngram_hashes(tokens: Column, n: int) -> Column:
    """Return a 64-bit hash of each n-gram, in order. ``tokens`` should be bound with :func:`let`."""
    start_tokens = F.slice(tokens, 1, greatest(size(tokens) - (n - 1), lit(0)))
    return transform(
        start_tokens,
        lambda token, i: xxhash64(token, *(tokens[i + k] for k in range(1, n))),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda references it for each element."""
    return transform(array(value), lambda bound: body(bound))[0]
