"""Pack documents into training sequences with the sum-of-squares bin packing algorithm.

The algorithm (Csirik, Johnson, Kenyon, Orlin, Shor and Weber, "On the sum-of-squares algorithm for bin
packing", 2006) is online. It counts the partly filled windows at each fill level and places each
document so as to minimise the sum of the squared counts. This keeps gaps of many different sizes
available, so most documents fill one exactly.

Documents are hash-partitioned into streams of bounded size, and one task packs each stream. Duplicate
rows that would skew a stream are salted. Ordered input, such as a data mix, is instead range-partitioned
into consecutive streams and packed in order.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import count, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from landbase.functions.columns import to_column_map, named
from landbase.llm.arrays import split_batches_by_bytes
from landbase.llm.frames import SANITIZED_TEXT, select_texts
from landbase.llm.vocabulary import Encoder, Vocabulary
from landbase.operators.skew import broadcast_if_small, lookup_join
from landbase.workspace import materialize_as_table

_PIECE_TYPE = pa.struct(
    dict.fromkeys(("doc_id", "start", "length", "doc_tokens", "offset"), pa.int64())
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "token_ids": pa.binary(),
        "pieces": pa.list_(_PIECE_TYPE),
    }
)
_SEQUENCES_PER_BATCH = 256
_BYTES_PER_ROW = 128
_NO_WINDOW = 1 << 30


class Piece(NamedTuple):
    """A contiguous span of tokens from one document."""

    document: int
    start: int
    length: int


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    window: int = 4096,
    pad_id: int = 0,
    max_gap: int = 16,
    stream_bytes: int = 32 << 20,
    order: str | None = None,
) -> DataFrame:
    """Tokenise ``text``, append ``end_id`` to each document, and pack the documents into sequences.

    Returns one row per sequence: a unique ``sequence_id``, ``n_tokens`` before padding, ``token_ids`` as
    little-endian unsigned 32-bit integers, and the document ``pieces`` it contains. A sequence is padded
    to ``window`` unless its length is a power of two, in which case it can be batched as is.

    Documents longer than ``window`` are split into full windows and a remainder. The only other splits happen
    at the end of a stream, to fill open windows that have more than ``max_gap`` free tokens;
    ``max_gap=window`` disables this. Larger streams split fewer documents but use more memory.

    ``order`` names a column of evenly distributed integers, such as slots or row numbers. ``sequence_id`` then
    increases with it, so any long range of sequences covers a range of that column. Nulls sort last, and ties
    are broken by id and text.

    A null or empty text yields only ``end_id``, and empty input yields no sequences. Every row is packed, including
    duplicates and rows with a null ``doc_id``; other columns are ignored. Input partitioning does not affect the result.
    """
    if window < 1 or max_gap < 0:
        raise ValueError(
            "The window must be positive, and the gap must not be negative"
        )
    get_encoder = vocabulary.on_executors(docs.sparkSession)

    def pack_stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stream_id, stream_batches in groupby(
            split_batches_by_bytes(batches), lambda batch: batch["stream"][0].as_py()
        ):
            sequence_ids = count(stream_id << 32)
            for documents in _tokenize_batches(
                stream_batches, get_encoder(), end_id, 2 * stream_bytes
            ):
                if order is None:
                    # Duplicate rows arrive adjacent, so shuffle them to avoid packing them into the same sequence.
                    np.random.RandomState(stream_id).shuffle(documents)
                windows = pack_sum_of_squares(
                    [len(token_ids) for _, token_ids in documents], window
                )
                windows = fill_window_gaps(windows, window, max_gap)
                for batch_start in range(0, len(windows), _SEQUENCES_PER_BATCH):
                    sequences = [
                        {
                            "sequence_id": next(sequence_ids),
                            **_build_sequence(pieces, documents, window, pad_id),
                        }
                        for pieces in windows[
                            batch_start : batch_start + _SEQUENCES_PER_BATCH
                        ]
                    ]
                    yield pa.RecordBatch.from_pylist(sequences, _SEQUENCE_SCHEMA)

    streams = (
        _partition_by_hash(select_texts(docs), stream_bytes)
        if order is None
        else _partition_by_range(docs, order, stream_bytes)
    )
    return streams.mapInArrow(pack_stream, from_arrow_schema(_SEQUENCE_SCHEMA))


def explode_pieces(sequences: DataFrame, keep_ids: bool = False) -> DataFrame:
    """Return one row per document piece, with the CRC-32 of its token ids as stored in the sequence.

    ``keep_ids`` also includes the ids themselves, as ``token_ids``.
    """
    piece_ids_expr = (
        "substring(token_ids, int(4 * piece.offset + 1), int(4 * piece.length))"
    )
    explode_expr = f"inline(transform(pieces, piece -> struct(piece AS piece, {piece_ids_expr} AS token_ids)))"
    pieces = sequences.selectExpr("sequence_id", explode_expr).select(
        "piece.*", "*", *named(ids_crc32="crc32(token_ids)")
    )
    columns = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    return pieces.select(*columns, *(["token_ids"] if keep_ids else []))


def build_padding_report(sequences: DataFrame) -> DataFrame:
    """Return a single row with the counts of sequences, tokens, padding tokens and document splits."""
    return sequences.agg(
        *named(
            n_sequences="count(*)",
            n_tokens="coalesce(sum(n_tokens), 0)",
            n_padding="coalesce(sum(octet_length(token_ids) div 4 - n_tokens), 0)",
            n_cuts="coalesce(sum(size(filter(pieces, piece -> piece.start > 0))), 0)",
        )
    )


def pack_sum_of_squares(lengths: Iterable[int], window: int) -> list[list[Piece]]:
    """Pack documents in input order and return the pieces of each window. Ties go to the higher fill level."""
    windows: list[list[Piece]] = []
    level_counts = np.zeros(window + 1, np.int32)
    open_windows_by_level = defaultdict(list)
    for doc_index, length in enumerate(lengths):
        remainder = length % window
        windows.extend(
            [Piece(doc_index, start, window)]
            for start in range(0, length - remainder, window)
        )
        if not remainder:
            continue
        # Empty and full windows are excluded from the objective, so opening or completing one adds no cost.
        candidate_counts = level_counts[: window - remainder + 1]
        cost_deltas = np.where(
            candidate_counts > 0, 1 - 2 * candidate_counts, _NO_WINDOW
        )
        cost_deltas[0] = 0
        cost_deltas[:-1] += 2 * level_counts[remainder:-1] + 1
        level = len(cost_deltas) - 1 - int(cost_deltas[::-1].argmin())
        if level:
            pieces = open_windows_by_level[level].pop()
            level_counts[level] -= 1
        else:
            windows.append(pieces := [])
        pieces.append(Piece(doc_index, length - remainder, remainder))
        if level + remainder < window:
            open_windows_by_level[level + remainder].append(pieces)
            level_counts[level + remainder] += 1
    return windows


def fill_window_gaps(
    windows: list[list[Piece]], window: int, max_gap: int
) -> list[list[Piece]]:
    """Fill gaps larger than ``max_gap`` with tokens moved from the emptiest windows. At most one such gap remains."""

    def gap_size(pieces: list[Piece]) -> int:
        return window - sum(piece.length for piece in pieces)

    underfilled = deque(
        sorted(
            (pieces for pieces in windows if gap_size(pieces) > max_gap), key=gap_size
        )
    )
    while len(underfilled) > 1:
        fullest = underfilled[0]
        emptiest = underfilled[-1]
        n_free = gap_size(fullest)
        while n_free > max_gap and emptiest:
            doc_index, start, length = emptiest.pop()
            n_remaining = max(length - n_free, 0)
            if n_remaining:
                emptiest.append(Piece(doc_index, start, n_remaining))
            fullest.append(Piece(doc_index, start + n_remaining, length - n_remaining))
            n_free -= length - n_remaining
        if n_free <= max_gap:
            underfilled.popleft()
        if not emptiest:
            underfilled.pop()
    return [pieces for pieces in windows if pieces]


def _partition_by_hash(texts: DataFrame, stream_bytes: int) -> DataFrame:
    """Hash-partition the rows into one partition per ``stream``, sorted deterministically by their content."""
    hashed = texts.withColumn("draw", xxhash64("doc_id", "text"))
    size_aggs = named(
        n_copies="count(*)", n_bytes=f"sum(octet_length(text) + {_BYTES_PER_ROW})"
    )
    is_hot_key = f"n_bytes - n_bytes div n_copies > {stream_bytes}"
    key_sizes = hashed.groupBy("draw").agg(*size_aggs)
    n_bytes, n_hot_keys = key_sizes.selectExpr(
        "coalesce(sum(n_bytes), 0)", f"count_if({is_hot_key})"
    ).first()
    n_streams = n_bytes // stream_bytes + 1
    if n_hot_keys:
        hot_keys = broadcast_if_small(
            materialize_as_table(key_sizes.where(is_hot_key).select("draw")),
            _BYTES_PER_ROW,
        )
        regular_rows, skewed_rows = (
            lookup_join(hashed, hot_keys, ["draw"], how) for how in ("anti", "semi")
        )
        hashed = regular_rows.unionByName(_salt_duplicate_rows(skewed_rows, n_streams))
    streams = hashed.withColumns(to_column_map(stream=f"int(pmod(draw, {n_streams}))"))
    return streams.repartitionById(n_streams, "stream").sortWithinPartitions(
        "draw", "doc_id"
    )


def _partition_by_range(docs: DataFrame, order: str, stream_bytes: int) -> DataFrame:
    """Partition the rows into equal-width ranges of the ``order`` column, one sorted partition per ``stream``."""
    texts = docs.select(
        *named(doc_id="bigint(doc_id)", text=SANITIZED_TEXT, place=f"bigint(`{order}`)")
    )
    agg_exprs = (
        f"sum(octet_length(text) + {_BYTES_PER_ROW})",
        "min(place)",
        "max(place)",
    )
    n_bytes, min_key, max_key = texts.selectExpr(
        *(f"coalesce({agg_expr}, 0)" for agg_expr in agg_exprs)
    ).first()
    n_streams = n_bytes // stream_bytes + 1
    stream_expr = f"int(least((place - ({min_key}D)) / {max_key - min_key + 1}D * {n_streams}, {n_streams - 1}))"
    streams = texts.withColumns(to_column_map(stream=stream_expr)).repartitionById(
        n_streams, "stream"
    )
    return streams.sortWithinPartitions(asc_nulls_last("place"), "doc_id", "text")


def _salt_duplicate_rows(duplicates: DataFrame, n_partitions: int) -> DataFrame:
    """Salt the ``draw`` hash so that each duplicate row gets its own value, stable across task retries.

    The n duplicates of a row are counted map-side, then regenerated in buckets of about sqrt(n) rows.
    """
    n_buckets_expr = "ceil(sqrt(n_copies))"
    duplicate_counts = duplicates.groupBy("draw", "doc_id", "text").agg(
        *named(n_copies="count(*)")
    )
    buckets = duplicate_counts.withColumns(
        to_column_map(hand=f"explode(sequence(0, {n_buckets_expr} - 1))")
    )
    numbered = buckets.repartition(n_partitions, "draw", "hand").withColumns(
        to_column_map(copy=f"explode(sequence(hand, n_copies - 1, {n_buckets_expr}))")
    )
    return numbered.select("doc_id", "text", *named(draw="xxhash64(draw, copy)"))


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int, max_bytes: int
) -> Iterator[list[tuple[int | None, np.ndarray]]]:
    """Yield lists of ``(doc_id, token_ids)``. An oversized stream is split into chunks of about ``max_bytes``."""
    documents, n_bytes = [], 0
    for batch in batches:
        token_ids, offsets = encoder.encode(batch["text"], end_id)
        text_sizes = pc.binary_length(batch["text"]).to_pylist()
        for row, doc_id in enumerate(batch["doc_id"].to_pylist()):
            documents.append((doc_id, token_ids[offsets[row] : offsets[row + 1]]))
            n_bytes += text_sizes[row] + _BYTES_PER_ROW
            if n_bytes >= max_bytes:
                yield documents
                documents, n_bytes = [], 0
    yield documents


def _build_sequence(
    pieces: list[Piece],
    documents: list[tuple[int | None, np.ndarray]],
    window: int,
    pad_id: int,
) -> dict:
    tokens = np.full(window, pad_id, "<u4")
    piece_records = []
    offset = 0
    for doc_index, start, length in pieces:
        doc_id, token_ids = documents[doc_index]
        tokens[offset : offset + length] = token_ids[start : start + length]
        piece_records.append((doc_id, start, length, len(token_ids), offset))
        offset += length
    padded_length = offset if offset.bit_count() == 1 else window
    return {
        "n_tokens": offset,
        "token_ids": tokens[:padded_length].tobytes(),
        "pieces": piece_records,
    }
