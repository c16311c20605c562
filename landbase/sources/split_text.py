"""Parallel reading of text files with multi-line records.

A task that starts mid-file does not know its quote state or bracket depth, but both can be computed as
prefix sums. Spark splits the file into *blocks* (input splits), and each block into *fragments* at a separator.
Each block is summarized for both possible start states: outside quotes and inside. A window over the blocks then
resolves each block's actual start state, from which the task reading it derives the state at every fragment.
Only records that cross a block boundary, or an Arrow batch boundary within a block, are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from landbase.functions.columns import to_column_map, named, quoted
from landbase.functions.rings import to_list_array
from landbase.operators.skew import get_broadcast_limit
from landbase.workspace import materialize, materialize_as_table

QUOTE = quoted('"')

_BLOCK_KEYS = ["file", "block"]
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_BLOCK_SUMS_SCHEMA = "file string, block bigint, n_quotes bigint, ends_as bigint, if_unquoted bigint, if_quoted bigint"
_PARTIAL_RECORDS_SCHEMA = "file string, place bigint, is_rest boolean, is_edge boolean, total_before bigint, text string"


class FragmentDeltas(NamedTuple):
    """Each fragment's quote count and its change to the running total when starting outside or inside quotes.

    In formats that allow literal quotes, some fragments end in the same state regardless of their start state.
    ``ends_as`` holds that end state (1 inside quotes, 0 outside), or -1 if it depends on the start state.
    """

    n_quotes: np.ndarray
    ends_as: np.ndarray
    if_unquoted: np.ndarray
    if_quoted: np.ndarray

    @classmethod
    def listed_in(cls, batch: pa.RecordBatch) -> FragmentDeltas:
        """Build the deltas from the batch's columns of the same names, replacing nulls with -1."""
        return cls(*(batch[name].fill_null(-1).to_numpy() for name in cls._fields))

    def states_from(
        self, start_state: int, start_total: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the quote state and running total before each fragment and after the last one."""
        quote_counts = np.cumsum(np.append(0, self.n_quotes))
        known_states = np.append(start_state, self.ends_as)
        last_known_index = np.maximum.accumulate(
            np.where(known_states >= 0, np.arange(len(known_states)), 0)
        )
        states = (
            known_states[last_known_index]
            + quote_counts
            - quote_counts[last_known_index]
        ) & 1
        return states, np.cumsum(
            np.append(
                start_total, np.where(states[:-1], self.if_quoted, self.if_unquoted)
            )
        )


DeltaFunction = Callable[[pa.RecordBatch], FragmentDeltas]


def scan_fragments(
    spark: SparkSession, path: str | list[str], separator: str
) -> DataFrame:
    """Read text split on ``separator`` into ``file``, ``block``, an increasing ``row`` ID and ``text``."""
    position_cols = named(
        file="_metadata.file_path",
        block="_metadata.file_block_start",
        row="monotonically_increasing_id()",
    )
    return spark.read.text(path, lineSep=separator).select(
        *position_cols, *named(text="value")
    )


def compute_block_states(
    fragments_df: DataFrame, delta_fn: DeltaFunction = FragmentDeltas.listed_in
) -> DataFrame:
    """Materialize one row per block with its start state and its file's ``file_total`` and ``ends_quoted``.

    The fragments must retain the partitioning and ordering of the original scan.
    """

    def summarize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block_batches in _group_by_block(batches):
            candidate_states = [(0, 0), (1, 0)]
            for batch in block_batches:
                deltas = delta_fn(batch)
                candidate_states = [
                    [int(values[-1]) for values in deltas.states_from(*state)]
                    for state in candidate_states
                ]
            (end_if_unquoted, total_if_unquoted), (end_if_quoted, total_if_quoted) = (
                candidate_states
            )
            summary = (
                end_if_unquoted,
                end_if_quoted if end_if_quoted == end_if_unquoted else None,
                total_if_unquoted,
                total_if_quoted,
            )
            columns = [
                *(batch[name][:1] for name in _BLOCK_KEYS),
                *(pa.array([value], pa.int64()) for value in summary),
            ]
            yield pa.record_batch(
                columns, names=[*_BLOCK_KEYS, *FragmentDeltas._fields]
            )

    file_window = "OVER (PARTITION BY file)"
    file_aggs = named(
        file_total=f"sum(amount) {file_window}",
        ends_quoted=f"max_by(end_state, block) {file_window} = 1",
    )
    states_df = _running(fragments_df.mapInArrow(summarize_blocks, _BLOCK_SUMS_SCHEMA))
    return materialize(
        states_df.select(*_BLOCK_KEYS, "quotes_before", "total_before", *file_aggs)
    )


def assemble_records(
    fragments_df: DataFrame,
    states_df: DataFrame,
    max_total: float = np.inf,
    delta_fn: DeltaFunction = FragmentDeltas.listed_in,
) -> DataFrame:
    """Materialize the records of the files in ``states_df`` as ``file``, ``place``, ``total_before`` and ``text``.

    A fragment starts a record if it begins outside quotes with a running total of at most ``max_total``; a file's
    first fragment must qualify. ``place`` is the record's position: it starts at 1 and increases, with gaps.
    """

    def concat_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, block_offset), block_batches in _group_by_block(batches):
            # A block of n bytes has at most n + 1 fragments, so doubling the offset keeps positions unique.
            position = 2 * block_offset + 1
            previous_state = None
            for batch in block_batches:
                start_state = previous_state or (
                    batch["quotes_before"][0].as_py() % 2,
                    batch["total_before"][0].as_py(),
                )
                is_quoted, totals = delta_fn(batch).states_from(*start_state)
                yield _build_partial_records(
                    batch,
                    position,
                    totals,
                    ((is_quoted == 0) & (totals <= max_total))[:-1],
                )
                position = position + len(batch)
                previous_state = (is_quoted[-1], totals[-1])

    partials_df = materialize_as_table(
        _with_block_start_state(fragments_df, states_df).mapInArrow(
            concat_fragments, _PARTIAL_RECORDS_SCHEMA
        )
    )
    record_start_expr = f"last(if(is_rest, NULL, place), true) OVER (PARTITION BY file ORDER BY place {_CUMULATIVE_FRAME})"
    boundary_df = partials_df.where("is_edge").withColumns(
        to_column_map(row="place", place=record_start_expr)
    )
    merged_df = materialize(
        boundary_df.groupBy("file", "place").agg(*_concat_fragment_aggs())
    )
    return partials_df.where("NOT is_edge").select(*merged_df.columns).union(merged_df)


def _with_block_start_state(fragments_df: DataFrame, states_df: DataFrame) -> DataFrame:
    """Join each fragment to its block's start state, preserving fragment order within each block."""
    start_states_df = states_df.select(*_BLOCK_KEYS, "quotes_before", "total_before")
    if start_states_df.selectExpr("coalesce(sum(96 + octet_length(file)), 0)").first()[
        0
    ] <= get_broadcast_limit(start_states_df):
        return fragments_df.join(start_states_df.hint("broadcast"), _BLOCK_KEYS)
    joined_df = fragments_df.repartition(*_BLOCK_KEYS).join(
        start_states_df.hint("merge"), _BLOCK_KEYS
    )
    return joined_df.sortWithinPartitions(*_BLOCK_KEYS, "row")


def _group_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], Iterator[pa.RecordBatch]]]:
    """Group a partition's Arrow batches by (file, block), slicing batches that span multiple blocks."""

    def split_batches() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            key_changed = pc.or_(
                *(
                    pc.not_equal(batch[name][1:], batch[name][:-1])
                    for name in _BLOCK_KEYS
                )
            )
            for start, end in pairwise(
                [
                    0,
                    *np.flatnonzero(key_changed.to_numpy(zero_copy_only=False)) + 1,
                    len(batch),
                ]
            ):
                yield batch.slice(start, end - start)

    return groupby(
        split_batches(),
        lambda batch: tuple(batch[name][0].as_py() for name in _BLOCK_KEYS),
    )


def _build_partial_records(
    batch: pa.RecordBatch, position: int, totals: np.ndarray, starts_record: np.ndarray
) -> pa.RecordBatch:
    """Concatenate a batch's fragments into records. The first and last records may be incomplete."""
    start_indices = np.flatnonzero(np.append(True, starts_record[1:]))
    texts = to_list_array(batch["text"], np.diff(start_indices, append=len(batch)))
    is_continuation = ~starts_record[start_indices]
    return pa.record_batch(
        {
            "file": batch["file"].take(start_indices),
            "place": position + start_indices,
            "is_rest": is_continuation,
            "is_edge": is_continuation | (start_indices == start_indices[-1]),
            "total_before": totals[start_indices],
            "text": pc.binary_join(texts, pa.scalar("", batch["text"].type)),
        }
    )


def _running(blocks_df: DataFrame) -> DataFrame:
    """Add each block's per-file prefix sums (``quotes_before``, ``total_before``), ``amount`` and ``end_state``.

    A block with a non-null ``ends_as`` resets the quote state; ``settled`` corrects the parity for later blocks.
    """
    window = "PARTITION BY file ORDER BY block"

    def sum_preceding(column: str) -> str:
        return f"sum({column}) OVER ({window} {_CUMULATIVE_FRAME}) - {column}"

    return (
        blocks_df.withColumns(to_column_map(own_quotes=sum_preceding("n_quotes")))
        .withColumns(
            to_column_map(
                settled=f"last(own_quotes + n_quotes + ends_as, true) OVER ({window} {_PRECEDING_FRAME})"
            )
        )
        .withColumns(to_column_map(quotes_before="coalesce(settled, 0) + own_quotes"))
        .withColumns(
            to_column_map(amount="if(quotes_before % 2 = 1, if_quoted, if_unquoted)")
        )
        .withColumns(to_column_map(total_before=sum_preceding("amount")))
        .withColumns(
            to_column_map(end_state="coalesce(ends_as, (quotes_before + n_quotes) % 2)")
        )
    )


def _concat_fragment_aggs() -> list[Column]:
    sorted_texts_expr = "sort_array(collect_list(struct(row, text))).text"
    return named(
        total_before="min_by(total_before, row)",
        text=f"array_join({sorted_texts_expr}, '')",
    )
