"""Find signatures shared by multiple shingle sets and group those sets into candidate cells.

A corpus has about one signature per two words, and nearly all of them belong to a single set.
Signatures are shuffled as packed arrays, and only the shared ones are expanded into rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list

from landbase.functions.columns import named
from landbase.llm.arrays import split_batches_by_bytes, find_run_offsets
from landbase.llm.partenum import ENTRY_DTYPE, ShingleSets, SimilarityConfig
from landbase.operators.skew import lookup_join
from landbase.workspace import materialize_as_table

_ENTRIES_PER_TASK = 1_500_000
_ENTRIES_PER_DISPATCH = 500_000


def find_candidate_cells(
    texts: DataFrame, similarity: SimilarityConfig, n_signatures: int
) -> DataFrame:
    """Return ``cell``, ``set_key`` and ``signatures``. Any two matching sets share a signature in at least one cell.

    A cell groups all signatures with the same minimum set key, so sets that share hundreds of signatures
    are compared in only a few cells. Each set drops its ``spare`` most frequent signatures per band. This
    prunes signatures that come from common passages, and with them most sets that have no match.
    """
    shared_entries = materialize_as_table(
        _find_shared_entries(texts, similarity, n_signatures)
    )
    buckets = shared_entries.groupBy("signature").agg(
        *named(n_sets="count(*)", cell="min(set_key)")
    )
    # Duplicate sets produce duplicate entries, which are combined map-side before the shuffle.
    grouped_by_set = lookup_join(
        shared_entries, buckets, ["signature"], "inner"
    ).groupBy("set_key")
    ranked = grouped_by_set.agg(
        *named(
            entries="sort_array(collect_set(struct(band, n_sets, signature, cell, spare)))"
        )
    )
    per_band_expr = "explode(transform(array_distinct(entries.band), band -> filter(entries, e -> e.band = band)))"
    prefix_filter_expr = (
        "inline(slice(entries, 1, greatest(size(entries) - entries[0].spare, 0)))"
    )
    rarest_entries = ranked.select("set_key", *named(entries=per_band_expr)).selectExpr(
        "set_key", prefix_filter_expr
    )
    return rarest_entries.groupBy("set_key", "cell").agg(
        collect_list("signature").alias("signatures")
    )


def _find_shared_entries(
    texts: DataFrame, similarity: SimilarityConfig, n_signatures: int
) -> DataFrame:
    """Return every entry whose signature also occurs in another set. The result may contain duplicates."""
    n_shards = max(
        n_signatures // _ENTRIES_PER_TASK + 1,
        texts.sparkSession.sparkContext.defaultParallelism,
    )

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shingle_sets = (
            ShingleSets.of(batch["text"], similarity.shingle_words)
            for batch in split_batches_by_bytes(batches)
        )
        for entries in _rebatch_entries(
            map(similarity.signatures, shingle_sets), _ENTRIES_PER_DISPATCH
        ):
            yield _bundle_entries_by_shard(entries, n_shards)

    bundles = texts.select("text").mapInArrow(
        compute_signatures, "shard int, entries binary"
    )
    schema = "signature bigint, set_key bigint, spare int, band tinyint"
    return bundles.repartitionById(n_shards, "shard").mapInArrow(
        _emit_shared_entries, schema
    )


def _bundle_entries_by_shard(entries: np.ndarray, n_shards: int) -> pa.RecordBatch:
    """Pack entries into one binary bundle per destination shard.

    Only one entry per signature is routed to that signature's shard, so a hot signature cannot cause skew.
    Entries already known to share a signature are routed together, using a salted key.
    """
    first_indices, shared_indices = _find_first_and_shared_indices(entries)
    run_offsets = find_run_offsets(entries["signature"][shared_indices])
    salted_keys = entries["signature"][shared_indices] ^ np.repeat(
        entries["set_key"][shared_indices[run_offsets[:-1] + 1]], np.diff(run_offsets)
    )
    shard_ids = np.append(entries["signature"][first_indices], salted_keys) % n_shards
    # Keep each set's entries adjacent within a bundle so they compress well.
    packed_keys = np.sort(shard_ids << 32 | np.append(first_indices, shared_indices))
    shard_offsets = find_run_offsets(packed_keys >> 32)
    bundles = np.split(entries.take(packed_keys & 0xFFFFFFFF), shard_offsets[1:-1])
    shard_column = pa.array(packed_keys[shard_offsets[:-1]] >> 32, pa.int32())
    return pa.record_batch(
        {"shard": shard_column, "entries": [bundle.tobytes() for bundle in bundles]}
    )


def _emit_shared_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bundles = (
        np.frombuffer(bundle.as_buffer(), ENTRY_DTYPE)
        for batch in batches
        for bundle in batch["entries"]
    )
    seen = np.empty(0, ENTRY_DTYPE)
    for new_entries in _rebatch_entries(bundles, _ENTRIES_PER_TASK):
        entries = np.concatenate([seen, new_entries]) if len(seen) else new_entries
        first_indices, shared_indices = _find_first_and_shared_indices(entries)
        yield pa.record_batch(
            {field: entries[field][shared_indices] for field in ENTRY_DTYPE.names}
        )
        seen = entries.take(first_indices)


def _find_first_and_shared_indices(
    entries: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of one entry per signature, and of one entry per set for each shared signature."""
    signatures = entries["signature"]
    set_keys = entries["set_key"]
    order = np.argsort(signatures)
    run_offsets = find_run_offsets(signatures[order])
    repeated = order[np.repeat(np.diff(run_offsets) > 1, np.diff(run_offsets))]
    repeated = repeated[np.lexsort((set_keys[repeated], signatures[repeated]))]
    distinct = repeated[
        np.union1d(
            find_run_offsets(signatures[repeated]), find_run_offsets(set_keys[repeated])
        )[:-1]
    ]
    n_sets = np.diff(find_run_offsets(signatures[distinct]))
    return order[run_offsets[:-1]], distinct[np.repeat(n_sets > 1, n_sets)]


def _rebatch_entries(
    arrays: Iterator[np.ndarray], n_entries: int
) -> Iterator[np.ndarray]:
    """Rebatch entries into non-empty arrays of about ``n_entries`` each."""
    buffer = bytearray()
    for entries in arrays:
        buffer += entries.tobytes()
        if len(buffer) >= n_entries * ENTRY_DTYPE.itemsize:
            yield np.frombuffer(buffer, ENTRY_DTYPE)
            buffer = bytearray()
    if buffer:
        yield np.frombuffer(buffer, ENTRY_DTYPE)
