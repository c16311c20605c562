"""Connected components of a graph of any size or diameter."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, xxhash64

from landbase.functions.columns import named
from landbase.operators.skew import lookup_join, rows_per_task
from landbase.workspace import materialize


def connected_components(edges: DataFrame, near: str | None = None) -> DataFrame:
    """Return ``node`` and ``component`` for every node in the edge columns ``a`` and ``b``.

    ``component`` is an arbitrary member of the component: group by it, but do not publish it.

    Each iteration applies star contraction to bounded chunks of edges. A node that belongs to two
    stars adds an edge between their centres, and those edges form the next iteration's graph. Centres
    are chosen by hash, so even a path graph shrinks by a steady factor. ``near`` names a partition
    column that a component's edges tend to share, which lets the first iteration resolve most components.
    Once the remaining edge count is below the chunk size, a final iteration runs in a single partition.
    """
    mappings, chunk_size = [], rows_per_task(edges)
    if near is None:
        edges = materialize(edges.select("a", "b"))
    for seed in count():
        if near is None and edges.count() < chunk_size:
            final_stars = _contract_partitions(edges.repartition(1), seed, chunk_size)
            mappings.append(
                materialize(final_stars.withColumnRenamed("centre", "component"))
            )
            break
        partition_key = col(near) if near else explode(array("a", "b"))
        partitioned = edges.select("a", "b", partition_key.alias("home")).hint(
            "rebalance", "home"
        )
        stars = materialize(
            _contract_partitions(
                partitioned.sortWithinPartitions("home"), seed, chunk_size
            )
        )
        mappings.append(stars.groupBy("node").agg(F.min("centre").alias("component")))
        min_centre = F.min("centre").over(Window.partitionBy("node"))
        centre_edges = stars.select(*named(a="centre", b=min_centre)).where("a != b")
        edges = materialize(centre_edges.distinct())
        near = None

    components = mappings.pop()
    for mapping in reversed(mappings):
        merged = components.select(*named(component="node", merged_into="component"))
        components = lookup_join(mapping, merged, ["component"]).select(
            "node", coalesce("merged_into", "component").alias("component")
        )
    return components


def _contract_partitions(edges: DataFrame, seed: int, chunk_size: int) -> DataFrame:
    """Apply star contraction within each partition, in chunks of about ``chunk_size`` edges."""
    ranks = {f"rank_{endpoint}": xxhash64(lit(seed), endpoint) for endpoint in "ab"}
    node_type = edges.schema["a"].dataType.simpleString()

    def contract_in_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= chunk_size:
                yield _contract_to_stars(pa.concat_batches(chunk))
                chunk = []
        if chunk:
            yield _contract_to_stars(pa.concat_batches(chunk))

    ranked = edges.select("a", "b", *named(**ranks))
    return ranked.mapInArrow(
        contract_in_chunks, f"node {node_type}, centre {node_type}"
    )


def _contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node to the lowest-ranked node of its connected component within the batch."""
    endpoints = pc.dictionary_encode(pa.concat_arrays([edges["a"], edges["b"]]))
    codes = endpoints.indices.to_numpy()
    rank = np.empty(len(endpoints.dictionary), np.int64)
    rank[codes] = np.append(edges["rank_a"], edges["rank_b"])
    rank_order = np.argsort(rank)
    a, b = np.argsort(rank_order)[codes].reshape(2, -1)

    parent = np.arange(len(rank))
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[a] != parent[b]
        a = parent[a[is_unmerged]]
        b = parent[b[is_unmerged]]
    nodes = endpoints.dictionary.take(rank_order)
    return pa.record_batch({"node": nodes, "centre": nodes.take(parent)})
