"""Jobs for the annual farmer survey: sampling, route planning and population estimates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from landbase.config import CURRENT_EDITION, LAND_SOURCES, LandSource
from landbase.operators.export import located_holdings
from landbase.operators.groundwater import get_valid_samples, with_well_indicators
from landbase.operators.routes import plan_visit_routes
from landbase.operators.sampling import (
    STRATUM_COLUMNS,
    estimate_totals,
    draw_stratified_sample,
)
from landbase.plans.inputs import HoldingUniverse
from landbase.sources.folders import resolve_output_folder, write_table
from landbase.sources.tables import SAMPLES_FEED, read_wells
from landbase.workspace import materialize


def survey_sample(
    spark: SparkSession,
    data_dir: str,
    sources: Sequence[LandSource] = LAND_SOURCES,
    year: int = CURRENT_EDITION,
    output_dir: str | None = None,
) -> DataFrame:
    """Draw a reproducible 10% sample of holdings, stratified by seat municipality and source, with weights.

    Writes ``farmer_sample``, with names and seat coordinates for the field teams.
    """
    sample = _draw_sample(HoldingUniverse(spark, data_dir, sources), year)
    stored = write_table(
        sample,
        resolve_output_folder(spark, output_dir, "survey_sample"),
        "farmer_sample",
    )
    return stored.select(
        "holding_id", *STRATUM_COLUMNS, "stratum_size", "sample_size", "weight"
    )


def survey_routes(
    spark: SparkSession,
    data_dir: str,
    sources: Sequence[LandSource] = LAND_SOURCES,
    year: int = CURRENT_EDITION,
) -> DataFrame:
    """Plan a short route through each municipality's located sampled holdings, using straight-line distance."""
    sample = _draw_sample(HoldingUniverse(spark, data_dir, sources), year)
    return plan_visit_routes(located_holdings(sample), team="seat_municipality")


def survey_estimates(
    spark: SparkSession,
    data_dir: str,
    sources: Sequence[LandSource] = LAND_SOURCES,
    year: int = CURRENT_EDITION,
) -> DataFrame:
    """Estimate total farmed area, well owners and wells over the limit from the sample, with standard errors."""
    wells = read_wells(spark, data_dir)
    holdings = (
        HoldingUniverse(spark, data_dir, sources)
        .baseline()
        .select("holding_id", *STRATUM_COLUMNS, "uaa_ha")
    )
    sampling_frame = materialize(
        with_well_indicators(
            holdings,
            wells,
            get_valid_samples(SAMPLES_FEED.read(spark, data_dir), wells),
        )
    )
    return estimate_totals(
        sampling_frame,
        draw_stratified_sample(sampling_frame, year),
        ["uaa_ha", "has_well", "over_limit"],
    )


def _draw_sample(universe: HoldingUniverse, year: int) -> DataFrame:
    contact_cols = ("holding_name", "seat_parish", "lat", "lon")
    return draw_stratified_sample(
        universe.baseline().select("holding_id", *STRATUM_COLUMNS, *contact_cols), year
    )
