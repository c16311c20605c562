"""Tests for the ML jobs, covering held-out performance and per-row invariants."""

from __future__ import annotations

import shutil
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from landbase.models import typology
from landbase.operators.land_use import CROP_AREA_COLUMNS
from landbase.plans import learning
from landbase.workspace import materialize_with_metrics
from tests.support.awkward import CLASSES, LAT, LON
from tests.support.compare import assert_same_rows, query, rows, run_reference_sql
from tests.support.tables import timestamp_at_day, write_tables


def copy_with_replaced_table(zone: str, target_dir: Path, table: str, sql: str) -> str:
    """Copy a data directory, replace one table with a query result, and return the new path."""
    shutil.copytree(zone, target_dir)
    pq.write_table(query(zone, sql), target_dir / f"{table}.parquet")
    return str(target_dir)


def area_under_roc(pairs: pd.DataFrame) -> float:
    is_match = pairs.same_farm.astype(bool)
    margins = (
        pairs.score[is_match].to_numpy()[:, None] - pairs.score[~is_match].to_numpy()
    )
    return ((np.sign(margins) + 1) / 2).mean()


def test_link_model_meets_auc_threshold_on_test_set(spark, large_zone, tmp_path):
    scored = learning.farm_link_model(
        spark, large_zone, output_dir=str(tmp_path)
    ).toPandas()
    auc = area_under_roc(scored[scored.row_role == "test"])
    assert auc >= 0.95
    assert pd.read_parquet(
        tmp_path / "link_model_quality"
    ).area_under_roc.item() == pytest.approx(auc)


def test_link_model_scores_all_links_without_test_label_leakage(
    spark, awkward_zone, tmp_path
):
    scored = learning.farm_link_model(
        spark, awkward_zone, output_dir=str(tmp_path / "first")
    )
    expected_split_sql = """
        SELECT *, CASE WHEN same_farm IS NULL THEN 'pending' WHEN decnif_num % 5 = 0 THEN 'test'
                       ELSE 'train' END
        FROM farm_links"""
    assert_same_rows(scored.drop("score"), query(awkward_zone, expected_split_sql))
    assert all(0 <= score <= 1 for (score,) in rows(scored.select("score")))

    flip_labels_sql = "SELECT * REPLACE (if(decnif_num % 5 = 0, NOT same_farm, same_farm) AS same_farm) FROM farm_links"
    flipped_zone = copy_with_replaced_table(
        awkward_zone, tmp_path / "flipped", "farm_links", flip_labels_sql
    )
    assert_same_rows(
        learning.farm_link_model(spark, flipped_zone).drop("same_farm"),
        scored.drop("same_farm"),
    )

    clear_labels_sql = "SELECT * REPLACE (NULL::BOOLEAN AS same_farm) FROM farm_links"
    unlabeled_zone = copy_with_replaced_table(
        awkward_zone, tmp_path / "pending", "farm_links", clear_labels_sql
    )
    rescored = learning.farm_link_model(
        spark, unlabeled_zone, saved_model=str(tmp_path / "first" / "link_model")
    )
    assert_same_rows(
        rescored.select("link_id", "score"), scored.select("link_id", "score")
    )


def test_single_class_training_labels_give_neutral_scores(spark, tmp_path):
    labels = [(1, True), (2, True), (5, False), (3, None)]
    links = [
        {"link_id": n, "farm_code": "F", "decnif_num": n, "same_farm": label}
        for n, label in labels
    ]
    scored = learning.farm_link_model(spark, write_tables(tmp_path, farm_links=links))
    assert rows(scored.select("score")) == [(0.5,)] * 4


def check_types_and_get_explained_variance(
    assignments: pd.DataFrame, zone: str
) -> float:
    """Validate cluster assignments against the crop mix and return the explained variance ratio."""
    crop_mix = run_reference_sql("holding_crop_mix", zone).to_pandas().dropna()
    joined = crop_mix.merge(
        assignments, on=["holding_id", "main_group"], validate="one_to_one"
    )
    assert len(joined) == len(crop_mix) == len(assignments)
    areas = joined[list(CROP_AREA_COLUMNS)].clip(lower=0)
    profiles = areas.div(areas.sum(axis=1), axis=0).round(12)
    centroids = profiles.groupby(joined.farm_type).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    n_distinct = len(profiles.drop_duplicates())
    assert list(centroids.index) == list(range(min(5, n_distinct)))
    assert (
        len(profiles.assign(farm_type=joined.farm_type).drop_duplicates()) == n_distinct
    )
    assert joined.centre_distance.to_numpy() == pytest.approx(
        distances[joined.index, joined.farm_type], abs=1e-9
    )
    assert (joined.centre_distance - distances.min(axis=1)).max() <= 0.01
    return 1 - (joined.centre_distance**2).sum() / max(
        profiles.var(ddof=0).sum() * len(joined), 1e-9
    )


def test_farm_types_explain_most_crop_mix_variance(spark, sample_zone, tmp_path):
    assignments = learning.farm_typology(spark, sample_zone, output_dir=str(tmp_path))
    assert (
        check_types_and_get_explained_variance(assignments.toPandas(), sample_zone)
        >= 0.65
    )
    written = pq.read_table(
        tmp_path / "farm_types", columns=["farm_type", "n_holdings"]
    )
    assert_same_rows(assignments.groupBy("farm_type").count(), written)


def test_farm_types_do_not_depend_on_row_order(spark, awkward_zone, tmp_path):
    assignments = learning.farm_typology(spark, awkward_zone)
    check_types_and_get_explained_variance(assignments.toPandas(), awkward_zone)
    reorder_sql = "SELECT * FROM parcels ORDER BY hash(objectid)"
    reordered_zone = copy_with_replaced_table(
        awkward_zone, tmp_path / "zone", "parcels", reorder_sql
    )
    assert_same_rows(learning.farm_typology(spark, reordered_zone), assignments)


@pytest.mark.parametrize(
    "olive_areas", [[0, 0], [0, 1, 1, 3], [0, 1e-8, 2e-8, 3e-8, 4e-8, 1e6]]
)
def test_few_or_nearly_equal_profiles_produce_no_empty_clusters(
    spark, tmp_path, olive_areas
):
    parcels = [
        {"objectid": n, "itemid": f"P{n}", "decnif_num": n}
        for n in range(len(olive_areas))
    ]
    subparcels = [
        {
            "objectid": 2 * n + offset,
            "itemid_txt": f"P{n}",
            "ocsolo": cover,
            "areaha": area,
        }
        for n, olive_area in enumerate(olive_areas)
        for offset, (cover, area) in enumerate([("Vinha", 1.0), ("Olival", olive_area)])
    ]
    zone = write_tables(
        tmp_path, parcels=parcels, subparcels=subparcels, cover_classes=CLASSES
    )
    check_types_and_get_explained_variance(
        learning.farm_typology(spark, zone).toPandas(), zone
    )


def test_refine_centroids_recovers_from_poor_initialization(spark):
    collinear_rows = [(n / 10, 1 - n / 10, 0.0, 0.0, 0.0, 0.0, 1) for n in range(11)]
    profiles = spark.createDataFrame(
        collinear_rows, [*typology.SHARE_COLUMNS, "n_holdings"]
    )
    centroids = typology.refine_centroids(profiles, [[0.0] * 6, [9.0] * 6], 3)
    assert len({tuple(centroid) for centroid in centroids}) == 3


def test_nitrate_model_outperforms_training_mean_baseline(spark, large_zone, tmp_path):
    wells = learning.nitrate_level_model(
        spark, large_zone, output_dir=str(tmp_path)
    ).toPandas()
    log_observed = np.log1p(wells.observed_mg_l)
    is_test = wells.row_role == "test"
    rmsle = np.sqrt(
        ((np.log1p(wells.predicted_mg_l) - log_observed)[is_test] ** 2).mean()
    )
    baseline_rmsle = np.sqrt(
        (
            (log_observed[wells.row_role == "train"].mean() - log_observed[is_test])
            ** 2
        ).mean()
    )
    assert rmsle <= 0.7 * baseline_rmsle
    reported = pd.read_parquet(tmp_path / "nitrate_model_error").iloc[0]
    assert (reported.log_error, reported.log_error_of_mean) == pytest.approx(
        (rmsle, baseline_rmsle)
    )


def test_nitrate_model_predicts_all_located_wells_without_test_sample_leakage(
    spark, awkward_zone, tmp_path
):
    wells = learning.nitrate_level_model(spark, awkward_zone)
    observed = run_reference_sql("well_pressure", awkward_zone).select(
        ["well_id", "mean_nitrate"]
    )
    assert_same_rows(wells.select("well_id", "observed_mg_l"), observed)
    assert all(
        0 <= prediction < np.inf
        for (prediction,) in rows(wells.select("predicted_mg_l"))
    )

    scale_test_samples_sql = """
        SELECT * REPLACE (nitrate_mg_l * if(well_id % 5 = 0, 9, 1) AS nitrate_mg_l) FROM well_samples"""
    scaled_zone = copy_with_replaced_table(
        awkward_zone, tmp_path / "zone", "well_samples", scale_test_samples_sql
    )
    rescored = learning.nitrate_level_model(spark, scaled_zone)
    assert_same_rows(rescored.drop("observed_mg_l"), wells.drop("observed_mg_l"))


@pytest.mark.parametrize(("sampled_well", "predicted"), [(1, 30.0), (5, None)])
def test_nitrate_predictions_require_at_least_one_training_well(
    spark, tmp_path, sampled_well, predicted
):
    zone = write_tables(
        tmp_path,
        wells=[{"well_id": n, "lon": LON, "lat": LAT} for n in (1, 5)],
        well_samples=[
            {
                "sample_id": 1,
                "well_id": sampled_well,
                "sampled_at": timestamp_at_day(0),
                "nitrate_mg_l": 30.0,
            }
        ],
    )
    assert_same_rows(
        learning.nitrate_level_model(spark, zone).select("predicted_mg_l"),
        [(predicted,)] * 2,
    )


def test_model_can_be_applied_after_session_observes_metrics(spark, awkward_zone):
    materialize_with_metrics(spark.range(1), n_rows="count(*)")
    assert learning.farm_link_model(spark, awkward_zone).toArrow().num_rows == 40
