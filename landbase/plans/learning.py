"""Machine learning jobs: record linkage, farm type clustering and nitrate level prediction."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from landbase.config import PLATFORM, REGISTRY, PlatformSource, RegistrySource
from landbase.models import links, nitrate, typology
from landbase.operators import groundwater, land_use
from landbase.plans.inputs import Platform, Registry
from landbase.sources.folders import join_path, resolve_output_folder, write_table
from landbase.sources.tables import SAMPLES_FEED, read_wells
from landbase.workspace import materialize

log = logging.getLogger(__name__)


def farm_link_model(
    spark: SparkSession,
    data_dir: str,
    registry: RegistrySource = REGISTRY,
    platform: PlatformSource = PLATFORM,
    saved_model: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Score all candidate farm-holding pairs, including pending ones, with a model trained on manual reviews.

    Writes ``link_model`` and ``link_model_quality``, evaluated on a 20% holdout of the holdings.
    To score new pairs without retraining, pass the model's path as ``saved_model``.
    """
    platform_reader = Platform(spark, data_dir, platform)
    records = Registry(spark, data_dir, registry).records
    pairs = materialize(
        links.build_pair_features(platform_reader.links, platform_reader.plots, records)
    )
    folder = resolve_output_folder(spark, output_dir, "farm_link_model")
    scored = links.score(
        pairs,
        _load_or_train(
            saved_model, links.train, pairs, join_path(folder, "link_model")
        ),
    )
    _report_metrics(links.evaluate_link_model(scored), folder, "link_model_quality")
    return scored.drop(*links.FEATURES)


def farm_typology(
    spark: SparkSession,
    data_dir: str,
    registry: RegistrySource = REGISTRY,
    n_types: int = 5,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster the farming holdings into types by crop mix, regardless of size.

    Writes ``farm_types``, with each type's size and mean crop shares.
    """
    parcels = Registry(spark, data_dir, registry).parcels(
        extra_areas=land_use.crop_group_areas()
    )
    holdings, farm_types = typology.farm_types(
        typology.build_crop_profiles(land_use.holding_crop_mix(parcels)), n_types
    )
    write_table(
        farm_types,
        resolve_output_folder(spark, output_dir, "farm_typology"),
        "farm_types",
    )
    return holdings


def nitrate_level_model(
    spark: SparkSession,
    data_dir: str,
    registry: RegistrySource = REGISTRY,
    radius_m: float = 750,
    saved_model: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict the nitrate level of every well with coordinates, sampled or not, from depth and nearby crops.

    Writes ``nitrate_model`` and ``nitrate_model_error``, evaluated on a 20% holdout of the wells.
    To predict for other wells without retraining, pass the model's path as ``saved_model``.
    """
    wells = read_wells(spark, data_dir)
    valid_samples = groundwater.get_valid_samples(
        SAMPLES_FEED.read(spark, data_dir), wells
    )
    parcels = Registry(spark, data_dir, registry).parcels(
        extra_areas=land_use.crop_group_areas()
    )
    features = materialize(
        nitrate.build_well_features(wells, valid_samples, parcels, radius_m)
    )
    folder = resolve_output_folder(spark, output_dir, "nitrate_level_model")
    model = _load_or_train(
        saved_model, nitrate.train, features, join_path(folder, "nitrate_model")
    )
    predictions = nitrate.predict(features, model)
    _report_metrics(
        nitrate.evaluate_nitrate_model(predictions), folder, "nitrate_model_error"
    )
    return predictions.drop(*nitrate.FEATURES)


def _load_or_train(
    saved_model: str | None,
    train_fn: Callable[[DataFrame], PipelineModel | None],
    features: DataFrame,
    path: str,
) -> PipelineModel | None:
    if saved_model:
        return PipelineModel.load(saved_model)
    model = train_fn(features)
    if model is None:
        log.warning(
            "There is too little to learn from, so no model was saved in %s", path
        )
    else:
        model.write().overwrite().save(path)
    return model


def _report_metrics(metrics: DataFrame, folder: str, name: str) -> None:
    log.info("%s: %s", name, write_table(metrics, folder, name).first().asDict())
