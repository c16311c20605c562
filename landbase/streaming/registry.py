"""Streaming consumers of the registry's change feed: parcel state, daily activity and new land-cover labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landbase.functions.columns import to_column_map, named, make_struct
from landbase.functions.dates import utc_date
from landbase.functions.numbers import sum_counts, exact_sum, finite_or_null
from landbase.functions.projection import CoordinateSystem
from landbase.operators import edits
from landbase.operators.diagnostics import filter_unreviewed
from landbase.operators.geometry import parcel_centroids
from landbase.operators.skew import lookup_join
from landbase.sources.folders import join_path
from landbase.sources.stored import BatchLog, KeyedTable

LATE_THRESHOLD_HOURS = 168

_STATE_SCHEMA = (
    "parcel_id string, n_edits bigint, last_edit_id bigint, last_edited_at timestamp,"
    " is_deleted boolean, holding_id bigint, parish string, area_ha double,"
    " uaa_ha double, lon double, lat double"
)
_DAILY_EDITS_SCHEMA = (
    "edit_day date, municipality string, n_upserts bigint, n_deletes bigint, n_late bigint,"
    " upserted_area_ha double"
)
_LATE_EDITS_SCHEMA = (
    "edit_id bigint, edited_at timestamp, received_at timestamp, edit_kind string,"
    " parcel_id string, holding_id bigint, municipality string, area_ha double"
)
_ALERTS_SCHEMA = "land_cover string, first_edit_id bigint, first_received_at timestamp"
_LABELS_SCHEMA = f"{_ALERTS_SCHEMA}, n_edits bigint, n_pieces bigint, area_ha double"
