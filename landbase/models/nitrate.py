"""Regression model that predicts a well's nitrate concentration from its attributes and nearby land use.

Concentrations are skewed and non-negative, so the target is log-transformed to ln(1 + mg/l).
"""

from __future__ import annotations

import sys

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, log1p

from landbase.functions.columns import named
from landbase.functions.numbers import exact_sum
from landbase.models.training import TEST, TRAIN, fit, row_role, filter_by_role
from landbase.operators.conform import round_measures
from landbase.operators.groundwater import filter_located_wells, mean_nitrate
from landbase.operators.land_use import CROP_AREA_COLUMNS, CROP_GROUPS
from landbase.operators.skew import lookup_join
from landbase.operators.surroundings import join_within_radius
from landbase.workspace import materialize_all

_HAS_DEPTH = "depth_m >= 0 AND depth_m < double('infinity')"

# Null features are imputed as 0.
FEATURES = {
    "has_depth": _HAS_DEPTH,
    "log_depth": f"if({_HAS_DEPTH}, log1p(depth_m), 0)",
    **{
        f"is_{kind}": f"well_kind = '{kind}'"
        for kind in ("well", "borehole", "station")
    },
    "log_farmed_ha": "log1p(farmed_ha)",
    **{f"{group}_share": f"try_divide({group}_ha, farmed_ha)" for group in CROP_GROUPS},
    **{f"log_{area}": f"log1p({area})" for area in CROP_AREA_COLUMNS},
}

# Wells and parcels are snapped to a grid of about 100 m, so dense clusters on either side cannot blow up the join.
_GRID_DECIMALS = {"lon": 3, "lat": 3}


def build_well_features(
    wells: DataFrame, valid_samples: DataFrame, parcels: DataFrame, radius_m: float
) -> DataFrame:
    """Return ``observed_mg_l``, ``row_role`` and the ``FEATURES`` for each well with coordinates.

    Features never use the samples, to avoid leakage. ``parcels`` must have coordinates and UAA by crop group.
    """
    snapped_wells = round_measures(filter_located_wells(wells), _GRID_DECIMALS)
    nearby_areas = _sum_nearby_crop_areas(
        snapped_wells.select("lon", "lat").distinct(), parcels, radius_m
    )
    enriched = lookup_join(snapped_wells, nearby_areas, ["lon", "lat"]).join(
        mean_nitrate(valid_samples), "well_id", "left"
    )
    return enriched.select(
        "well_id",
        *named(
            row_role=row_role("mean_nitrate", "well_id", unlabelled="unsampled"),
            observed_mg_l="mean_nitrate",
            **{name: f"coalesce(double({expr}), 0)" for name, expr in FEATURES.items()},
        ),
    )


def train(wells: DataFrame) -> PipelineModel | None:
    """Fit a ridge regression on the training split, or return ``None`` if it is empty."""
    if filter_by_role(wells, TRAIN).isEmpty():
        return None
    labelled = wells.withColumn("label", log1p("observed_mg_l"))
    return fit(LinearRegression(regParam=0.01), list(FEATURES), labelled)


def predict(wells: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``predicted_mg_l``, clamped to be finite and non-negative, or null if there is no model."""
    if model is None:
        return wells.withColumn("predicted_mg_l", lit(None).cast("double"))
    concentration = (
        f"round(least(greatest(expm1(prediction), 0), {sys.float_info.max}), 6)"
    )
    return model.transform(wells).select(
        *wells.columns, *named(predicted_mg_l=concentration)
    )


def evaluate_nitrate_model(predictions: DataFrame) -> DataFrame:
    """Return one row with the log-scale test RMSE of the model and of a baseline that predicts the training mean."""
    train_filter, test_filter = (
        f"FILTER (WHERE row_role = '{role}')" for role in (TRAIN, TEST)
    )
    bias = f"avg(level) {test_filter} - avg(level) {train_filter}"
    return predictions.withColumn("level", log1p("observed_mg_l")).agg(
        *named(
            n_train=f"count(*) {train_filter}",
            n_test=f"count(*) {test_filter}",
            log_error=f"sqrt(avg(pow(log1p(predicted_mg_l) - level, 2)) {test_filter})",
            log_error_of_mean=f"sqrt(var_pop(level) {test_filter} + pow({bias}, 2))",
        )
    )


def _sum_nearby_crop_areas(
    locations: DataFrame, parcels: DataFrame, radius_m: float
) -> DataFrame:
    """Sum hectares by crop group near each location, with distance weights that decay to zero at ``radius_m``."""
    snapped_parcels = round_measures(parcels.where("lon IS NOT NULL"), _GRID_DECIMALS)
    cells = snapped_parcels.groupBy("lon", "lat").agg(
        *named(
            **{area: exact_sum(f"greatest({area}, 0)") for area in CROP_AREA_COLUMNS}
        )
    )
    weight = f"greatest(1 - pow(distance_m / {radius_m}, 2), 0)"
    by_location = join_within_radius(
        *materialize_all(locations, cells), radius_m
    ).groupBy("lon", "lat")
    weighted_areas = by_location.agg(
        *named(**{area: f"sum({area} * {weight})" for area in CROP_AREA_COLUMNS})
    )
    return weighted_areas.withColumn("farmed_ha", F.expr(" + ".join(CROP_AREA_COLUMNS)))
