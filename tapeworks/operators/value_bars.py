"""Value bars (dollar bars), which close when a symbol's traded value reaches a threshold.

Each bar boundary depends on the previous one, so the definition is sequential. The computation is
still distributed evenly, regardless of skew across symbols, in three steps:

1. Range-partition the ordered trades. A symbol's trades within a partition form a *segment*,
   identified by the ``stretch`` column. A bar carried into a segment can only close within its first
   few trades, the *head*. For each head trade, precompute the exit state: how many bars would follow
   and where the final, open bar starts.
2. Scan these exit states once per symbol, reading about one bar's worth of values per segment, to
   determine each segment's entry state: the open bar's running total and bar number.
3. Build the bars of all segments in parallel, then merge the partial bars that span segments.

Totals are always accumulated in trade order, so they are bit-identical to those of a sequential loop.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from tapeworks.sources.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_KEY_FIELDS = [("symbol", pa.string()), ("stretch", pa.int64())]
_INTEGERS = pa.list_(pa.int64())
_DOUBLES = pa.list_(pa.float64())
_TRADE_FIELDS = {"times": _INTEGERS, "prices": _DOUBLES, "values": _DOUBLES}
_BOUNDARY_FIELDS = {
    "head": _DOUBLES,
    "tail": _DOUBLES,
    "bars_after": _INTEGERS,
    "tail_start": _INTEGERS,
}

_SEGMENT_SCHEMA = pa.schema(
    [*_KEY_FIELDS, *_TRADE_FIELDS.items(), *_BOUNDARY_FIELDS.items()]
)
_ENTRY_STATE_SCHEMA = pa.schema(
    [*_KEY_FIELDS, ("open_total", pa.float64()), ("first_bar", pa.int64())]
)
_PARTIAL_BAR_SCHEMA = pa.schema(
    [
        *_KEY_FIELDS,
        *(
            (name, pa.int64())
            for name in ("bar_number", "start_ms", "end_ms", "trade_count")
        ),
        *(
            (name, pa.float64())
            for name in ("open_price", "close_price", "total_so_far")
        ),
    ]
)

# Segments are held in memory, so start a new one after reaching this many trades.
_TRADES_PER_SEGMENT = 1_000_000
_SEGMENTS_PER_BATCH = 10_000

Batches = Iterator[pa.RecordBatch]


def build_value_bars(trades: DataFrame, threshold: float = 10_000.0) -> DataFrame:
    """Return one row per bar. Trades are not split, excess value does not carry over, and the last bar may be incomplete."""
    if not 0 < threshold < np.inf:
        raise ValueError("the threshold must be positive and finite")
    segments = materialize(build_segments(trades, threshold))
    entry_states = (
        segments.select("symbol", "stretch", *_BOUNDARY_FIELDS)
        .repartition("symbol")
        .sortWithinPartitions("symbol", "stretch")
        .mapInArrow(
            lambda batches: _propagate_entry_states(batches, threshold),
            from_arrow_schema(_ENTRY_STATE_SCHEMA),
        )
    )
    partial_bars = (
        segments.select("symbol", "stretch", *_TRADE_FIELDS)
        .join(entry_states, ["symbol", "stretch"], "left")
        .mapInArrow(
            lambda batches: _build_partial_bars(batches, threshold),
            from_arrow_schema(_PARTIAL_BAR_SCHEMA),
        )
    )
    return partial_bars.groupBy("symbol", "bar_number").agg(
        F.min("start_ms").alias("start_ms"),
        F.max("end_ms").alias("end_ms"),
        min_by("open_price", "stretch").alias("open_price"),
        max_by("close_price", "stretch").alias("close_price"),
        F.sum("trade_count").alias("trade_count"),
        F.max("total_so_far").alias("volume_usd"),
        (F.max("total_so_far") >= threshold).alias("is_complete"),
    )


def build_segments(trades: DataFrame, threshold: float) -> DataFrame:
    """Return one row per segment with its trades and exit states. The per-symbol scan reads only the exit states."""
    sort_cols = ["symbol", "e_time", "trade_id", "price_usd", "quantity"]
    # Exact duplicates are interchangeable, so the input partition ID can safely split them across ranges.
    return (
        trades.select(*sort_cols, spark_partition_id().alias("origin"))
        .repartitionByRange(*sort_cols, "origin")
        .sortWithinPartitions(*sort_cols)
        .select(
            "symbol",
            "e_time",
            "price_usd",
            (col("price_usd") * col("quantity")).alias("value"),
        )
        .mapInArrow(
            lambda batches: _split_into_segments(batches, threshold),
            from_arrow_schema(_SEGMENT_SCHEMA),
        )
    )


def _split_into_segments(batches: Batches, threshold: float) -> Batches:
    segment_id = TaskContext.get().partitionId() << 32
    for batch in _coalesce_batches(batches):
        times, prices, values = (
            batch[name].to_numpy() for name in ("e_time", "price_usd", "value")
        )
        symbol_runs = pc.run_end_encode(
            batch["symbol"].cast(pa.large_string()).combine_chunks()
        )
        segments, start = [], 0
        for symbol, end in zip(
            symbol_runs.values.to_pylist(),
            symbol_runs.run_ends.to_pylist(),
            strict=True,
        ):
            trades = {
                "times": times[start:end],
                "prices": prices[start:end],
                "values": values[start:end],
            }
            exit_states = _compute_exit_states(trades["values"], threshold)
            segments.append(
                {"symbol": symbol, "stretch": segment_id, **trades, **exit_states}
            )
            segment_id, start = segment_id + 1, end
            if len(segments) == _SEGMENTS_PER_BATCH or end == len(batch):
                yield pa.RecordBatch.from_pylist(segments, _SEGMENT_SCHEMA)
                segments = []


def _coalesce_batches(batches: Batches) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= _TRADES_PER_SEGMENT:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def _compute_exit_states(values: np.ndarray, threshold: float) -> dict[str, np.ndarray]:
    """Compute a segment's exit state for each head trade that could close the incoming bar."""
    jump_targets = _find_next_bar_starts(values, threshold)
    head_length = jump_targets[0] or len(values)
    bar_counts = (jump_targets != np.arange(len(jump_targets))).astype(np.int64)
    for _ in range(len(values).bit_length()):
        bar_counts = bar_counts + bar_counts[jump_targets]
        jump_targets = jump_targets[jump_targets]
    last_bar_starts = jump_targets[1 : head_length + 1]
    return {
        "head": values[:head_length],
        "tail": values[last_bar_starts.min() :],
        "bars_after": bar_counts[1 : head_length + 1],
        "tail_start": last_bar_starts - last_bar_starts.min(),
    }


def _propagate_entry_states(batches: Batches, threshold: float) -> Batches:
    current_symbol = None
    open_total = 0.0
    bar_number = 1
    for batch in batches:
        entry_states = []
        for symbol, segment_id, head, tail, bars_after, tail_start in _iter_rows(batch):
            if symbol != current_symbol:
                current_symbol = symbol
                open_total = 0.0
                bar_number = 1
            entry_states.append(
                {
                    "symbol": symbol,
                    "stretch": segment_id,
                    "open_total": open_total,
                    "first_bar": bar_number,
                }
            )
            head_totals = _running_totals(open_total, head)[1:]
            close_index = np.searchsorted(head_totals, threshold)
            if close_index == len(head):
                open_total = head_totals[-1]
            else:
                open_total = _running_totals(0.0, tail[tail_start[close_index] :])[-1]
                bar_number += 1 + bars_after[close_index]
        yield pa.RecordBatch.from_pylist(entry_states, _ENTRY_STATE_SCHEMA)


def _build_partial_bars(batches: Batches, threshold: float) -> Batches:
    for batch in batches:
        for (
            symbol,
            segment_id,
            times,
            prices,
            values,
            open_total,
            first_bar,
        ) in _iter_rows(batch):
            values = np.concatenate([[open_total + values[0]], values[1:]])
            next_starts = _find_next_bar_starts(values, threshold)
            start_indices = [0]
            while start_indices[-1] < next_starts[start_indices[-1]] < len(values):
                start_indices.append(next_starts[start_indices[-1]])
            trade_counts = np.diff(start_indices, append=len(values))
            end_indices = np.cumsum(trade_counts) - 1
            bar_offsets = np.arange(len(start_indices))
            partial_bars = {
                "symbol": [symbol] * len(bar_offsets),
                "stretch": np.full(len(bar_offsets), segment_id),
                "bar_number": first_bar + bar_offsets,
                "start_ms": times[start_indices],
                "end_ms": times[end_indices],
                "trade_count": trade_counts,
                "open_price": prices[start_indices],
                "close_price": prices[end_indices],
                # Unlike np.sum, np.bincount accumulates strictly from left to right.
                "total_so_far": np.bincount(
                    np.repeat(bar_offsets, trade_counts), weights=values
                ),
            }
            yield pa.RecordBatch.from_pydict(partial_bars, _PARTIAL_BAR_SCHEMA)


def _find_next_bar_starts(values: np.ndarray, threshold: float) -> np.ndarray:
    """For a bar starting at each index, return the next bar's start index, or its own if it never closes.

    Prefix sum differences resolve nearly every index. Where rounding error could change the result,
    the bar is summed sequentially instead, and only once within a run of equal trade values.
    """
    capped_values = np.minimum(values, 2 * threshold)
    prefix_sums = _running_totals(0.0, capped_values)
    ulp = np.spacing(prefix_sums[-1] + threshold)
    is_exact = threshold % ulp == 0 and not np.any(capped_values % ulp)
    error_bound = 0.0 if is_exact else 8 * len(prefix_sums) * ulp
    ends = np.searchsorted(prefix_sums, prefix_sums + threshold + error_bound)
    ambiguous_starts = np.flatnonzero(
        ends != np.searchsorted(prefix_sums, prefix_sums + threshold - error_bound)
    )
    run_ids = np.cumsum(np.concatenate([[True], values[1:] != values[:-1], [True]]))
    for start in ambiguous_starts:
        if (
            start
            and ends[start - 1] < len(values)
            and run_ids[start - 1] == run_ids[ends[start - 1]]
        ):
            ends[start] = ends[start - 1] + 1
        else:
            ends[start] = (
                start
                + 1
                + np.searchsorted(np.cumsum(values[start : ends[start]]), threshold)
            )
    return np.where(ends > len(values), np.arange(len(prefix_sums)), ends)


def _running_totals(initial: float, values: np.ndarray) -> np.ndarray:
    return np.cumsum(np.concatenate([[initial], values]))


def _iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over the rows of a batch, exposing list values as NumPy views."""
    columns = [
        (
            [cell.values.to_numpy() for cell in column]
            if pa.types.is_list(column.type)
            else column.to_pylist()
        )
        for column in batch.columns
    ]
    return zip(*columns, strict=True)
