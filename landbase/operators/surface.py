"""Aggregate utilised agricultural area (UAA) from land-cover sub-parcels to one row per parcel.

*Records* are the conformed rows of the parcel layer and may have duplicate keys. *Parcels* have one
row per key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline_outer, isnotnull, when

from landbase.functions.columns import Expression, to_column_map, named
from landbase.functions.numbers import (
    exact_sum,
    finite_or_null,
    round_hectares,
    multiply_area,
)
from landbase.operators.skew import lookup_join, salted_join

PARCEL_TYPES = {
    "parcel_id": "string",
    "holding_id": "bigint",
    "holding_name": "string",
    "parcel_label": "string",
    "parish": "string",
    "municipality": "string",
    "area_ha": "double",
    "uaa_ha": "double",
    "n_subparcels": "bigint",
    "n_uaa_subparcels": "bigint",
    "lon": "double",
    "lat": "double",
}
SURFACE_COLUMNS = tuple(name for name in PARCEL_TYPES if name not in ("lon", "lat"))
IS_PARCEL = "parcel_id IS NOT NULL AND n_records IS NOT NULL"

# Aggregates over flagged sub-parcels: total UAA, count with a non-null id, and count of eligible ones.
COVER_MEASURES = {
    "uaa_ha": exact_sum("sub_area_ha", where="is_uaa"),
    "n_subparcels": "count(subparcel_id)",
    "n_uaa_subparcels": "count_if(is_uaa)",
}


class DuplicateKeyPolicy(Enum):
    """How to resolve a parcel key that appears in k records."""

    MULTIPLY = (
        "each attribute is the first non-null one, and the sub-parcels count k times"
    )
    MERGE = "each attribute is the first non-null one, and the sub-parcels count once"
    FIRST = "only the first record counts, with its own nulls"


def flag_eligible(df: DataFrame, cover_classes: DataFrame) -> DataFrame:
    """Add ``is_uaa``, true if ``land_cover`` exactly matches an eligible label, and its ``crop_group``."""
    eligible = cover_classes.where("eligible").select(
        *named(land_cover="cover_label", is_uaa="eligible", crop_group="crop_group")
    )
    flagged = lookup_join(df, eligible, ["land_cover"])
    return flagged.withColumn("is_uaa", isnotnull("is_uaa"))


def with_eligible_area(df: DataFrame) -> DataFrame:
    """Add ``sub_uaa_ha``: the flagged sub-parcel's area if it is eligible, otherwise 0."""
    return df.withColumn("sub_uaa_ha", expr("if(is_uaa, sub_area_ha, 0)"))


def drop_null_parcel_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``parcel_id``. An empty string is a valid key."""
    return df.where("parcel_id IS NOT NULL")


def drop_null_holdings(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``holding_id``."""
    return df.where("holding_id IS NOT NULL")


def deduplicate_records(
    records: DataFrame,
    duplicate_policy: DuplicateKeyPolicy = DuplicateKeyPolicy.MERGE,
    by: Sequence[str] = (),
    **measures: Expression,
) -> DataFrame:
    """Return one row per parcel key, with attributes resolved in ``objectid`` order and any ``measures``.

    ``by`` lists additional grouping columns, such as the edition.
    """
    return _aggregate_by_key(
        drop_null_parcel_keys(records), duplicate_policy, by, measures
    )


def roll_up_parcels(
    records: DataFrame,
    subparcels: DataFrame,
    cover_classes: DataFrame,
    duplicate_policy: DuplicateKeyPolicy = DuplicateKeyPolicy.MULTIPLY,
    extra_areas: Mapping[str, str] | None = None,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Return one row per parcel key with its attributes, UAA and sub-parcel counts.

    Declared area is taken once, never summed. Orphan sub-parcels are dropped. Each entry of
    ``extra_areas`` adds a column with the area of the flagged sub-parcels that meet its condition.
    Both layers are pre-aggregated to one row per key, so the join has no hot keys.

    With ``keep_unmatched``, null and orphan keys also get rows; filter on ``IS_PARCEL`` to exclude them.
    ``n_records`` and ``n_pieces`` then sum to the row counts of the two layers.
    """
    extra_aggs = {
        name: exact_sum("sub_area_ha", condition)
        for name, condition in (extra_areas or {}).items()
    }
    if not keep_unmatched:
        records = drop_null_parcel_keys(records)
        subparcels = drop_null_parcel_keys(subparcels)
    flagged = flag_eligible(subparcels, cover_classes)
    cover_totals = flagged.groupBy("parcel_id").agg(
        *named(**COVER_MEASURES, **extra_aggs, n_pieces="count(*)")
    )
    deduplicated = _aggregate_by_key(
        records, duplicate_policy, (), {"n_records": "count(*)"}
    )
    parcels = deduplicated.join(
        cover_totals, "parcel_id", "full" if keep_unmatched else "left"
    )

    factor = "n_records" if duplicate_policy is DuplicateKeyPolicy.MULTIPLY else "1"
    areas = {
        name: f"coalesce(if({factor} = 1, {name}, {multiply_area(name, factor)}), 0)"
        for name in ("uaa_ha", *extra_aggs)
    }
    counts = {
        name: f"coalesce({name}, 0) * {factor}"
        for name in ("n_subparcels", "n_uaa_subparcels")
    }
    return parcels.withColumns(to_column_map(**areas, **counts))


def add_missing_parcel_columns(parcels: DataFrame) -> DataFrame:
    """Add any columns missing from the parcel schema as typed nulls."""
    existing_cols = set(parcels.columns)
    missing_cols = {
        name: f"cast(NULL AS {dtype})"
        for name, dtype in PARCEL_TYPES.items()
        if name not in existing_cols
    }
    return parcels.withColumns(to_column_map(**missing_cols))


def join_subparcels(records: DataFrame, subparcels: DataFrame) -> DataFrame:
    """Left join the records that have a parcel key to their sub-parcels."""
    left = drop_null_parcel_keys(records).select(
        "parcel_id", *named(parcel_objectid="objectid"), "holding_id"
    )
    right = drop_null_parcel_keys(subparcels).withColumnRenamed(
        "objectid", "sub_objectid"
    )
    return salted_join(left, right, "parcel_id", "left")


def dropped_records(records: DataFrame) -> DataFrame:
    """Return the records dropped when keeping only the first per key, with the ``reason``."""
    first_ids = (
        drop_null_parcel_keys(records)
        .groupBy("parcel_id")
        .agg(F.min("objectid").alias("objectid"))
    )
    reason = when(col("parcel_id").isNull(), "no_key").otherwise("repeated_key")
    return records.join(first_ids, "objectid", "left_anti").withColumn("reason", reason)


def explode_pieces(df: DataFrame) -> DataFrame:
    """Explode ``pieces`` into one row per sub-parcel. A null or empty array gives one row with null fields."""
    exploded = df.select("*", inline_outer("pieces")).drop("pieces")
    return exploded.withColumns(
        to_column_map(sub_area_ha=finite_or_null("sub_area_ha"))
    )


def _aggregate_by_key(
    records: DataFrame,
    duplicate_policy: DuplicateKeyPolicy,
    by: Sequence[str],
    measures: Mapping[str, Expression],
) -> DataFrame:
    attribute_cols = [
        name for name in records.columns if name in PARCEL_TYPES and name != "parcel_id"
    ]
    first_aggs = {name: f"min_by({name}, objectid)" for name in attribute_cols}
    if duplicate_policy is not DuplicateKeyPolicy.FIRST:
        first_aggs = {
            name: f"{agg} FILTER (WHERE {name} IS NOT NULL)"
            for name, agg in first_aggs.items()
        }
    parcels = records.groupBy("parcel_id", *by).agg(*named(**first_aggs, **measures))
    return parcels.withColumns(to_column_map(area_ha=round_hectares("area_ha")))
