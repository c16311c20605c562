"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

Documents with identical shingle sets are processed once. PartEnum signatures group candidate sets into
cells, and a task verifies the sets in a cell that share a signature against their full texts. A cell with
too much text or too many pairs for one task is partitioned into tiles. No candidate is ever dropped.

For all functions in this module: a text that is null or has no words matches nothing, not even another
such text. Each row counts separately, even if it is a duplicate or its ``doc_id`` is null or not unique.
Only ``doc_id`` and ``text`` are read, and empty input produces empty output. Very long texts are compared
on all their shingles, and the similarity threshold is inclusive.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    min_by,
    octet_length,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from landbase.functions.columns import to_column_map, named
from landbase.llm.arrays import (
    sizes_to_offsets,
    from_arrow_lists,
    parent_indices,
    split_batches_by_bytes,
    concat_ranges,
)
from landbase.llm.frames import SANITIZED_TEXT, select_texts, pack_row
from landbase.llm.partenum import ShingleSets, SimilarityConfig
from landbase.llm.shared_signatures import find_candidate_cells
from landbase.operators.components import connected_components
from landbase.operators.skew import broadcast_if_small, lookup_join, rows_per_task
from landbase.workspace import materialize, materialize_as_table

TILE_BYTES = 8 << 20

# Memory overhead per shingle set in a tile, excluding its text.
_BYTES_PER_SET = 2_000
_ROW_KEY = f"concat_ws(':', bigint(doc_id), xxhash64({SANITIZED_TEXT}))"
_KEY_ROW_BYTES = 96
_SIMILAR_PAIR_SCHEMA = pa.schema(
    {"a": pa.binary(), "b": pa.binary(), "jaccard": pa.float64()}
)


def find_similar_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return each document's ``n_shingles`` and the smallest id and size of its connected component of similar documents."""
    grouped_df = _Candidates.of(docs, config, tile_bytes).grouped_rows()
    group_stats_df = grouped_df.groupBy("group").agg(
        *named(component_id="min(doc_id)", component_size="count(*)")
    )
    return lookup_join(grouped_df, group_stats_df, ["group"]).select(
        "doc_id", "n_shingles", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate group, with all columns unchanged."""
    grouped_df = _Candidates.of(docs, config, tile_bytes).grouped_rows()
    distinct_df = grouped_df.groupBy("group", "doc_id", "row_key").agg(
        *named(n_copies="count(*)")
    )
    canonical_df = distinct_df.groupBy("group").agg(
        *named(winner="min((isnull(doc_id), doc_id, row_key)).row_key")
    )
    flagged_df = lookup_join(distinct_df, canonical_df, ["group"]).withColumn(
        "stays", expr("row_key = winner")
    )
    affected_keys_df = materialize_as_table(
        flagged_df.where("NOT stays OR n_copies > 1").select("row_key", "stays")
    )

    keyed_df = docs.select(pack_row(), *named(row_key=_ROW_KEY))
    unaffected_df = keyed_df.join(
        broadcast_if_small(affected_keys_df, _KEY_ROW_BYTES), "row_key", "left_anti"
    ).select("row.*")
    if (duplicate_keys_df := affected_keys_df.where("stays")).isEmpty():
        return unaffected_df
    duplicates_df = keyed_df.join(
        broadcast_if_small(duplicate_keys_df, _KEY_ROW_BYTES), "row_key", "left_semi"
    )
    canonical_row = min_by("row", xxhash64(col("row").cast("string"))).alias("row")
    return unaffected_df.union(
        duplicates_df.groupBy("row_key").agg(canonical_row).select("row.*")
    )


def find_similar_pairs(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    tile_bytes: int = TILE_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping from documents to sets.

    A set is identified by its smallest ``doc_id``. The first DataFrame has ``set_a < set_b`` and their
    ``jaccard``; the second maps each ``doc_id`` to its ``set_id``. The number of pairs is quadratic in
    the size of a near-duplicate group; ``find_similar_groups`` avoids computing them all.
    """
    candidates = _Candidates.of(docs, config, tile_bytes)
    set_ids_df = materialize_as_table(
        candidates.rows.groupBy("fingerprint").agg(*named(set_id="min(doc_id)"))
    )
    edges_df = candidates.all_links()
    for side in "ab":
        edges_df = lookup_join(edges_df, set_ids_df.toDF(side, f"id_{side}"), [side])
    pairs_df = edges_df.select(
        *named(set_a="least(id_a, id_b)", set_b="greatest(id_a, id_b)"), "jaccard"
    )
    return pairs_df, lookup_join(candidates.rows, set_ids_df, ["fingerprint"]).select(
        "doc_id", "set_id"
    )


@dataclass(frozen=True)
class _Candidates:
    """Join candidates: each row's shingle set, the sets in each cell, and one representative text per candidate set."""

    similarity: SimilarityConfig
    tile_bytes: int
    rows: DataFrame
    members: DataFrame
    texts: DataFrame

    @classmethod
    def of(
        cls, docs: DataFrame, config: SimilarityConfig, tile_bytes: int
    ) -> _Candidates:
        texts_df = select_texts(docs).withColumns(to_column_map(row_key=_ROW_KEY))
        rows_df = materialize_as_table(
            _fingerprint_shingle_sets(texts_df, config.shingle_words)
        )
        signature_estimate = f"coalesce(bigint(sum(8 + n_shingles * {config.signatures_per_shingle()}d)), 0)"
        cells_df = find_candidate_cells(
            texts_df, config, rows_df.selectExpr(signature_estimate).first()[0]
        )

        # Give short texts a minimum weight so that the number of pairs per tile is also bounded.
        min_weight = tile_bytes // math.isqrt(rows_per_task(docs))
        shortest_text = f"min(struct(greatest(n_bytes + {_BYTES_PER_SET}, {min_weight}) AS weight, row_key))"
        sets_df = rows_df.groupBy("set_key", "fingerprint").agg(
            *named(text=shortest_text)
        )
        members_df = cells_df.join(sets_df, "set_key").select(
            "cell", "fingerprint", "signatures", "text.*"
        )
        members_df = materialize_as_table(members_df)
        member_texts_df = texts_df.join(
            broadcast_if_small(members_df.select("row_key"), _KEY_ROW_BYTES),
            "row_key",
            "left_semi",
        )
        return cls(
            config,
            tile_bytes,
            rows_df,
            members_df,
            member_texts_df.select("row_key", "text").dropDuplicates(["row_key"]),
        )

    def grouped_rows(self) -> DataFrame:
        """Return the rows with a ``group`` column that identifies their connected component.

        Each set in an oversized cell is first hashed twice into random tiles, which connects a cluster of
        near-duplicates in linear time. Only the sets outside the cell's largest component (those not
        marked ``settled``) are then compared with all the others.
        """
        oversized_cells_df = materialize(
            self._cell_weights().where(f"cell_weight > {self.tile_bytes}")
        )
        weighted_df = lookup_join(
            self.members,
            broadcast_if_small(oversized_cells_df, _KEY_ROW_BYTES),
            ["cell"],
        )
        n_tiles = f"coalesce({self._n_blocks('cell_weight')}, 1)"
        tile_exprs = ", ".join(
            f"pmod(xxhash64(fingerprint, {salt}), {n_tiles})" for salt in range(2)
        )
        tiled_df = weighted_df.withColumns(
            to_column_map(
                settled="false", tile=f"explode(array_distinct(array({tile_exprs})))"
            )
        )
        components_df = _materialize_components(self._links(tiled_df, spanning=True))

        if oversized_cells_df.count():
            grouped_df = _with_group(
                weighted_df.where("cell_weight IS NOT NULL"), components_df
            )
            group_sizes_df = grouped_df.groupBy("cell", "group").count()
            largest_groups_df = group_sizes_df.groupBy("cell").agg(
                *named(largest="max((count, group)).group")
            )
            flagged_df = lookup_join(
                grouped_df, largest_groups_df, ["cell"]
            ).withColumn("settled", expr("group = largest"))
            extra_edges_df = self._links(
                self._tiled(materialize_as_table(flagged_df)), spanning=True
            )
            components_df = _materialize_components(
                extra_edges_df.select("a", "b").union(components_df)
            )
        return _with_group(self.rows, components_df).select(
            "doc_id", "row_key", "n_shingles", "group"
        )

    def all_links(self) -> DataFrame:
        """Return each pair of similar sets exactly once."""
        weighted_df = lookup_join(self.members, self._cell_weights(), ["cell"])
        return self._links(
            self._tiled(weighted_df.withColumn("settled", lit(False))), spanning=False
        ).distinct()

    def _cell_weights(self) -> DataFrame:
        return self.members.groupBy("cell").agg(*named(cell_weight="sum(weight)"))

    def _n_blocks(self, weight_expr: str) -> str:
        return f"ceil(2 * {weight_expr} / {self.tile_bytes})"

    def _tiled(self, members_df: DataFrame) -> DataFrame:
        """Replicate sets across a grid of tiles so that each unsettled set shares a tile with every set in its cell."""
        grid_rows_df = (
            members_df.where("NOT settled")
            .groupBy("cell")
            .agg(*named(n_rows=self._n_blocks("sum(weight)")))
        )
        grid_df = lookup_join(members_df, grid_rows_df, ["cell"], "inner").withColumns(
            to_column_map(
                n_columns=self._n_blocks("cell_weight"), draw="xxhash64(fingerprint)"
            )
        )
        column_tiles = "transform(sequence(0, n_rows - 1), i -> i * n_columns + pmod(draw, n_columns))"
        row_tiles = "transform(sequence(0, n_columns - 1), j -> pmod(draw, n_rows) * n_columns + j)"
        tiles = f"if(settled, {column_tiles}, array_union({column_tiles}, {row_tiles}))"
        return grid_df.withColumn("tile", explode(expr(tiles)))

    def _links(self, tiled_df: DataFrame, spanning: bool) -> DataFrame:
        config = self.similarity
        projected_df = tiled_df.select(
            "cell", "tile", "fingerprint", "signatures", "settled", "row_key"
        )
        tiles = (
            projected_df.join(self.texts.hint("merge"), "row_key")
            .drop("row_key")
            .groupBy("cell", "tile")
        )
        return tiles.applyInArrow(
            lambda tile: _verify_tile_candidates(tile, config, spanning),
            from_arrow_schema(_SIMILAR_PAIR_SCHEMA),
        )


def _materialize_components(edges_df: DataFrame) -> DataFrame:
    return materialize_as_table(connected_components(edges_df))


def _with_group(sets_df: DataFrame, components_df: DataFrame) -> DataFrame:
    lookup_df = broadcast_if_small(
        components_df.withColumnRenamed("node", "fingerprint"), _KEY_ROW_BYTES
    )
    joined_df = lookup_join(sets_df, lookup_df, ["fingerprint"])
    return joined_df.withColumn("group", coalesce("component", "fingerprint")).drop(
        "component"
    )


def _fingerprint_shingle_sets(texts_df: DataFrame, shingle_words: int) -> DataFrame:
    """Fingerprint each row's shingle set. Empty sets use a hash of the row key so that they match no other set."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            sets = ShingleSets.of(batch["text"], shingle_words)
            fingerprints, keys = sets.fingerprints()
            passthrough_cols = {
                name: batch[name] for name in ("doc_id", "row_key", "n_bytes")
            }
            yield pa.record_batch(
                {
                    **passthrough_cols,
                    "n_shingles": sets.sizes,
                    "fingerprint": fingerprints,
                    "set_key": keys,
                }
            )

    schema = "doc_id bigint, row_key string, n_bytes int, n_shingles bigint, fingerprint binary, set_key bigint"
    fingerprinted_df = texts_df.withColumn("n_bytes", octet_length("text")).mapInArrow(
        fingerprint_batches, schema
    )
    return fingerprinted_df.withColumns(
        to_column_map(
            fingerprint="if(n_shingles > 0, fingerprint, unhex(md5(row_key)))",
            set_key="if(n_shingles > 0, set_key, NULL)",
        )
    )


def _verify_tile_candidates(
    tile: pa.Table, config: SimilarityConfig, spanning: bool
) -> pa.Table:
    """Return the similar pairs among a tile's sets that share a signature. Settled sets are already connected.

    With ``spanning``, sets already in the same component are not compared, so the edges form a spanning forest.
    """
    if len(tile) == 1:
        return _SIMILAR_PAIR_SCHEMA.empty_table()
    tile = tile.sort_by([("settled", "ascending"), ("fingerprint", "ascending")])
    fingerprints = tile["fingerprint"].to_pylist()
    n_unsettled = tile["settled"].to_pylist().count(False)
    sets = ShingleSets.of(tile["text"], config.shingle_words)
    sizes = sets.sizes
    shingles = _factorize(sets.shingles)
    signatures, signature_offsets = from_arrow_lists(tile["signatures"])
    buckets = _factorize(signatures)
    bucket_sizes = np.bincount(buckets)
    bucket_members = parent_indices(signature_offsets)[np.argsort(buckets)]
    bucket_starts = sizes_to_offsets(bucket_sizes)

    edges = []
    component_ids = np.minimum(np.arange(len(tile)), n_unsettled)
    in_probe_set = np.zeros(len(shingles), bool)
    for probe in range(n_unsettled):
        in_other_component = component_ids[probe + 1 :] != component_ids[probe]
        if not in_other_component.any():
            continue
        probe_buckets = buckets[signature_offsets[probe] : signature_offsets[probe + 1]]
        shares_signature = np.zeros(len(tile), bool)
        shares_signature[
            bucket_members[
                concat_ranges(bucket_starts[probe_buckets], bucket_sizes[probe_buckets])
            ]
        ] = True
        candidates = (
            probe
            + 1
            + np.flatnonzero(in_other_component & shares_signature[probe + 1 :])
        )

        probe_shingles = shingles[sets.bounds[probe] : sets.bounds[probe + 1]]
        in_probe_set[probe_shingles] = True
        is_shared = in_probe_set[
            shingles[concat_ranges(sets.bounds[candidates], sizes[candidates])]
        ]
        in_probe_set[probe_shingles] = False
        overlaps = np.add.reduceat(
            is_shared, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matches = np.flatnonzero(
            config.holds(overlaps, sizes[probe], sizes[candidates])
        )
        if spanning and len(matches):
            matched_components, first_indices = np.unique(
                component_ids[candidates[matches]], return_index=True
            )
            component_ids[np.isin(component_ids, matched_components)] = component_ids[
                probe
            ]
            matches = matches[first_indices]
        for candidate, overlap in zip(
            candidates[matches], overlaps[matches], strict=True
        ):
            jaccard = overlap / (sizes[probe] + sizes[candidate] - overlap)
            edges.append(
                {
                    "a": fingerprints[probe],
                    "b": fingerprints[candidate],
                    "jaccard": jaccard,
                }
            )
    return pa.Table.from_pylist(edges, _SIMILAR_PAIR_SCHEMA)


def _factorize(values: np.ndarray) -> np.ndarray:
    """Dictionary-encode the values as dense integer codes."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)
