"""Cluster holdings into farm types with k-means on each crop group's share of their farmed area.

Clustering runs on deduplicated profiles weighted by holding count, so identical profiles get the same
type and a very common profile costs no more to process than any other.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, expr

from landbase.functions.columns import named
from landbase.operators.land_use import CROP_AREA_COLUMNS, CROP_GROUPS
from landbase.workspace import materialize, run_concurrently

SHARE_COLUMNS = tuple(f"{group}_share" for group in CROP_GROUPS)

Centroid = Sequence[float]

_SEEDS = (1, 2, 3)
_PROFILES_PER_PARTITION = 50_000
# Once no centroid moves further than this, no other centroid is closer to a profile by more than twice this value.
_CONVERGENCE_TOLERANCE = 0.005


def build_crop_profiles(crop_mix: DataFrame) -> DataFrame:
    """Return the farming holdings with their ``SHARE_COLUMNS``, which sum to 1. Negative areas count as 0."""
    areas = [f"double(greatest({area}, 0))" for area in CROP_AREA_COLUMNS]
    total = " + ".join(areas)
    # Round so that equal proportions give identical shares regardless of holding size.
    share_exprs = (f"coalesce(round({area} / ({total}), 12), 0)" for area in areas)
    shares = dict(zip(SHARE_COLUMNS, share_exprs, strict=True))
    return crop_mix.where("main_group IS NOT NULL").select(
        "holding_id", "main_group", *named(**shares)
    )


def farm_types(holdings: DataFrame, n_types: int) -> tuple[DataFrame, DataFrame]:
    """Return the holdings with ``farm_type`` and ``centre_distance``, and each cluster's size and centroid.

    Produces ``n_types`` non-empty clusters, unless there are fewer distinct profiles.
    """
    holdings = materialize(holdings)
    profiles = materialize(
        holdings.groupBy(*SHARE_COLUMNS).agg(*named(n_holdings="count(*)"))
    )
    n_profiles = profiles.count()
    if n_profiles <= n_types:
        centroids = sorted(map(tuple, profiles.select(*SHARE_COLUMNS).collect()))
    else:
        centroids = refine_centroids(
            profiles, _fit_k_means(profiles, n_profiles, n_types), n_types
        )

    clusters = materialize(
        _assign_clusters(profiles, centroids)
        .groupBy("farm_type")
        .agg(*_size_and_centroid_aggs())
    )
    # Safe to broadcast: there are at most n_types rows.
    assignments = _assign_clusters(holdings, centroids).join(
        broadcast(clusters), "farm_type"
    )
    distance = _distance_to_centroid([f"centre.{share}" for share in SHARE_COLUMNS])
    return (
        assignments.select(
            "holding_id", "main_group", "farm_type", *named(centre_distance=distance)
        ),
        clusters.select("farm_type", "n_holdings", "centre.*"),
    )


def refine_centroids(
    profiles: DataFrame, centroids: list[Centroid], k: int
) -> list[Centroid]:
    """Iterate until there are k non-empty clusters, each centred on its mean; MLlib guarantees neither.

    An empty cluster is reseeded with the profile furthest from the centroid of another cluster.
    """
    furthest = f"max_by(struct({', '.join(SHARE_COLUMNS)}), struct(distance, {', '.join(SHARE_COLUMNS)}))"
    while True:
        by_cluster = _assign_clusters(profiles, centroids).groupBy("farm_type")
        summary = by_cluster.agg(
            *_size_and_centroid_aggs(),
            *named(outlier=f"if(count(*) > 1, {furthest}, NULL)"),
        )
        clusters = sorted(summary.collect(), key=lambda row: row.farm_type)
        max_shift = max(
            math.dist(row.centre, centroids[row.farm_type]) for row in clusters
        )
        if len(clusters) == k and max_shift <= _CONVERGENCE_TOLERANCE:
            return centroids
        centroids = [
            *(row.centre for row in clusters),
            *(row.outlier for row in clusters if row.outlier),
        ][:k]


def _fit_k_means(profiles: DataFrame, n_profiles: int, k: int) -> list[Centroid]:
    """Return the lowest-cost centroids across seeds. Rows are partitioned and sorted by value for reproducibility."""
    n_partitions = math.ceil(n_profiles / _PROFILES_PER_PARTITION)
    partitioned = profiles.repartition(
        n_partitions, *SHARE_COLUMNS
    ).sortWithinPartitions(*SHARE_COLUMNS)
    points = materialize(
        partitioned.select(
            *named(features=array_to_vector(array(*SHARE_COLUMNS))), "n_holdings"
        )
    )
    estimators = (
        KMeans(k=k, weightCol="n_holdings", tol=_CONVERGENCE_TOLERANCE / 5, seed=seed)
        for seed in _SEEDS
    )
    models = run_concurrently(
        profiles.sparkSession,
        *(partial(estimator.fit, points) for estimator in estimators),
    )
    best_model = min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.9g}")
    )
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def _assign_clusters(df: DataFrame, centroids: Sequence[Centroid]) -> DataFrame:
    """Add the index of the nearest centroid as ``farm_type``, and the ``distance`` to it."""
    distances = (
        expr(_distance_to_centroid([f"{value}D" for value in centroid]))
        for centroid in centroids
    )
    with_distances = df.withColumn("distances", array(*distances).cast("array<double>"))
    nearest_cols = named(
        distance="array_min(distances)",
        farm_type="int(array_position(distances, array_min(distances)) - 1)",
    )
    return with_distances.select(*df.columns, *nearest_cols)


def _size_and_centroid_aggs() -> list[Column]:
    means = ", ".join(
        f"sum({share} * n_holdings) / sum(n_holdings) AS {share}"
        for share in SHARE_COLUMNS
    )
    return named(n_holdings="sum(n_holdings)", centre=f"struct({means})")


def _distance_to_centroid(centroid: Sequence[str]) -> str:
    deltas = (
        f"({share} - {value})"
        for share, value in zip(SHARE_COLUMNS, centroid, strict=True)
    )
    return f"sqrt({' + '.join(f'{delta} * {delta}' for delta in deltas)})"
