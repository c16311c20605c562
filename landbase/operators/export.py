"""Export schema and output formats for the baseline."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit

from landbase.config import BASELINE_COLUMNS, PUBLISHED_COLUMN_NAMES
from landbase.functions.columns import make_struct
from landbase.operators.conform import round_measures

BASELINE_TYPES = {
    "holding_id": "bigint",
    "holding_name": "string",
    "uaa_ha": "double",
    "area_ha": "double",
    "non_uaa_ha": "double",
    "uaa_pct": "double",
    "n_parcels": "bigint",
    "n_uaa_parcels": "bigint",
    "n_subparcels": "bigint",
    "n_uaa_subparcels": "bigint",
    "seat_parish": "string",
    "seat_parish_uaa_ha": "double",
    "seat_parish_area_ha": "double",
    "seat_parish_n_parcels": "bigint",
    "seat_parcel_id": "string",
    "seat_parcel_label": "string",
    "seat_parcel_uaa_ha": "double",
    "seat_parcel_area_ha": "double",
    "lat": "double",
    "lon": "double",
}
BASELINE_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in BASELINE_TYPES.items())
PROPERTY_COLUMNS = tuple(
    name for name in BASELINE_COLUMNS if name not in ("lat", "lon")
)


def located_holdings(baseline: DataFrame) -> DataFrame:
    """Return the holdings whose seat has both coordinates."""
    return baseline.where("lat IS NOT NULL AND lon IS NOT NULL")


def select_export_columns(
    baseline: DataFrame, renames: Mapping[str, str] = PUBLISHED_COLUMN_NAMES
) -> DataFrame:
    """Select the twenty published columns in their fixed order and apply ``renames``."""
    ordered = baseline.select(*BASELINE_COLUMNS)
    return ordered.toDF(*(renames.get(name, name) for name in BASELINE_COLUMNS))


def build_point_features(baseline: DataFrame) -> DataFrame:
    """Return ``holding_id`` and a GeoJSON Point ``feature`` struct for every located holding."""
    located = round_measures(located_holdings(baseline), {"lon": 6, "lat": 6})
    feature = make_struct(
        type=lit("Feature"),
        geometry=make_struct(type=lit("Point"), coordinates=array("lon", "lat")),
        properties=make_struct(
            **{PUBLISHED_COLUMN_NAMES[name]: name for name in PROPERTY_COLUMNS}
        ),
    )
    return located.select("holding_id", feature.alias("feature"))
