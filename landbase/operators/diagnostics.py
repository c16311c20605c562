"""Data profiling and data quality checks for the registry and the baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from landbase.functions.columns import (
    to_column_map,
    named,
    quoted,
    make_struct,
    inline_structs,
)
from landbase.functions.numbers import (
    SQUARE_METRES_PER_HECTARE,
    sum_counts,
    exact_sum,
    ratio,
    multiply_area,
)
from landbase.functions.shapes import planar_area
from landbase.functions.text import normalize_label
from landbase.operators.skew import lookup_join
from landbase.operators.surface import (
    COVER_MEASURES,
    IS_PARCEL,
    flag_eligible,
    drop_null_holdings,
    drop_null_parcel_keys,
)
from landbase.workspace import materialize

_ELIGIBILITY_AGGS = {
    name: sum_counts(name) for name in ("n_subparcels", "n_uaa_subparcels")
}
_COVERAGE_CONDITIONS = {
    "n_parcels": "true",
    "n_full": "n_uaa_subparcels = n_subparcels",
    "n_mixed": "n_uaa_subparcels > 0 AND n_uaa_subparcels < n_subparcels",
    "n_none": "n_uaa_subparcels = 0",
}

# Metrics for DataFrame.observe: LAYER_COUNTS on a rollup that keeps unmatched keys, STAGE_COUNTS on a baseline.
LAYER_COUNTS = {
    "n_parcel_rows": sum_counts("n_records"),
    "n_subparcel_rows": sum_counts("n_pieces"),
    **{
        name: f"count_if({IS_PARCEL} AND {condition})"
        for name, condition in _COVERAGE_CONDITIONS.items()
    },
    **{name: sum_counts(f"if({IS_PARCEL}, {name}, 0)") for name in _ELIGIBILITY_AGGS},
    "n_childless": f"count_if({IS_PARCEL} AND n_pieces IS NULL)",
    "n_orphans": sum_counts("if(n_records IS NULL, n_pieces, 0)"),
}
STAGE_COUNTS = {
    "n_holdings": "count(*)",
    "n_dominant_parishes": "count(seat_parish)",
    "n_seat_parcels": "count(seat_parcel_id)",
    "n_with_uaa": "count_if(uaa_ha > 0)",
    "n_located": "count(lon, lat)",
}


def profile_layer(layer: DataFrame, layer_name: str) -> DataFrame:
    """Return one row per field with its row, missing and distinct counts and maximum string length."""

    def profile_field(field: str, dtype: str, column: str) -> Column:
        value = (
            f"nanvl({column} + 0D, NULL)" if dtype in ("double", "float") else column
        )
        return make_struct(
            layer=quoted(layer_name),
            field_name=quoted(field),
            n_rows="count(*)",
            n_missing=f"count(*) - count({value})",
            n_distinct=f"count(DISTINCT {value})",
            max_length=f"max(length({value}))" if dtype == "string" else "int(NULL)",
        )

    aliased = layer.toDF(*(f"_{i}" for i in range(len(layer.columns))))
    return aliased.select(
        inline_structs(
            profile_field(*field, f"_{i}") for i, field in enumerate(layer.dtypes)
        )
    )


def profile_key_cardinality(layer: DataFrame, layer_name: str, key: str) -> DataFrame:
    """Return one row with a key's null, distinct and duplicate counts and its largest group size."""
    return (
        layer.groupBy(*named(key=key))
        .count()
        .agg(
            *named(
                layer=quoted(layer_name),
                key_name=quoted(key),
                n_rows=sum_counts("count"),
                n_null_keys=sum_counts("count", where="key IS NULL"),
                n_keys="count(key)",
                n_repeated_keys="count(key) FILTER (WHERE count > 1)",
                max_rows_per_key="coalesce(max(count) FILTER (WHERE key IS NOT NULL), 0)",
            )
        )
    )


def audit_join(
    records: DataFrame, subparcels: DataFrame, classes: DataFrame
) -> DataFrame:
    """Return one row of join statistics, derived from per-key counts without joining the full layers."""
    subparcel_stats = (
        flag_eligible(subparcels, classes)
        .groupBy("parcel_id")
        .agg(*named(**COVER_MEASURES, n_rows="count(*)", n_covers="count(land_cover)"))
    )
    record_counts = (
        drop_null_parcel_keys(records)
        .groupBy("parcel_id")
        .agg(*named(n_records="count(*)"))
    )
    return record_counts.join(subparcel_stats, "parcel_id", "full").agg(
        *named(
            n_joined_rows=sum_counts("n_records * coalesce(n_rows, 1)"),
            n_null_cover=sum_counts("n_records * coalesce(n_rows - n_covers, 1)"),
            n_subparcel_ids=sum_counts("n_records * n_subparcels"),
            n_uaa_subparcels=sum_counts("n_records * n_uaa_subparcels"),
            n_childless_parcels="count_if(n_rows IS NULL)",
            n_orphans=sum_counts("n_rows", where="n_records IS NULL"),
            orphan_uaa_ha=exact_sum("uaa_ha", where="n_records IS NULL"),
        )
    )


def get_unmatched_rows(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Return the rows whose parcel key is null or has no match in ``reference_df``."""
    reference_keys = drop_null_parcel_keys(reference_df).select("parcel_id").distinct()
    return lookup_join(df, reference_keys, ["parcel_id"], "left_anti")


def count_eligible_subparcels(parcels: DataFrame) -> DataFrame:
    """Count the sub-parcels matched to a parcel: those with an id and those that are eligible."""
    return parcels.agg(*named(**_ELIGIBILITY_AGGS))


def count_parcels_by_coverage(parcels: DataFrame) -> DataFrame:
    """Count the fully farmed, partly farmed and unfarmed parcels, based on sub-parcel counts.

    The conditions are evaluated independently. A parcel without sub-parcels counts in both ``n_full``
    and ``n_none``, and one with eligible sub-parcels that have no id may fall in no category.
    """
    return parcels.agg(
        *named(
            **{
                name: f"count_if({condition})"
                for name, condition in _COVERAGE_CONDITIONS.items()
            }
        )
    )


def count_holdings_by_stage(baseline: DataFrame) -> DataFrame:
    """Count all holdings, and those with a seat parish, a seat parcel, UAA and coordinates."""
    return baseline.agg(*named(**STAGE_COUNTS))


def zone_summary(baseline: DataFrame) -> DataFrame:
    """Return one row of totals. ``mean_uaa_pct`` is the mean over holdings, not the ratio of the totals."""
    return baseline.agg(
        *named(
            n_holdings="count(*)",
            n_with_uaa="count_if(uaa_ha > 0)",
            mean_uaa_ha=ratio(exact_sum("uaa_ha"), "count(*)"),
            max_uaa_ha="max(uaa_ha)",
            total_uaa_ha=exact_sum("uaa_ha"),
            total_area_ha=exact_sum("area_ha"),
            mean_uaa_pct="avg(uaa_pct)",
        )
    )


def filter_unreviewed(df: DataFrame, classes: DataFrame) -> DataFrame:
    """Return the rows whose non-null ``land_cover`` is not among the reviewed ``classes``."""
    reviewed = classes.selectExpr("cover_label AS land_cover")
    return df.where("land_cover IS NOT NULL").join(reviewed, "land_cover", "left_anti")


def summarize_unreviewed_classes(
    subparcels: DataFrame, classes: DataFrame
) -> DataFrame:
    """Return the affected rows, area and parcels per unreviewed label, and any reviewed label it may be a typo of."""
    label_stats = (
        filter_unreviewed(subparcels, classes)
        .groupBy("land_cover")
        .agg(
            *named(
                n_rows="count(*)",
                area_ha=exact_sum("sub_area_ha"),
                n_parcels="count(DISTINCT parcel_id)",
            )
        )
    )
    normalized_classes = classes.select(
        "cover_label", *named(folded=normalize_label("cover_label"))
    )
    suggestions = normalized_classes.groupBy("folded").agg(
        *named(lookalike="min(cover_label)")
    )
    normalized_stats = label_stats.withColumns(
        to_column_map(folded=normalize_label("land_cover"))
    )
    return lookup_join(normalized_stats, suggestions, ["folded"]).drop("folded")


def find_duplicate_parcel_keys(records: DataFrame, parcels: DataFrame) -> DataFrame:
    """Return each duplicate key with its overcounted UAA and how many claimants deduplication leaves with no parcel."""
    parcels = materialize(
        parcels.select("parcel_id", "holding_id", "n_records", "uaa_ha")
    )
    duplicates = parcels.where("n_records > 1")
    claims = drop_null_holdings(records).select("parcel_id", "holding_id").distinct()
    duplicate_claims = lookup_join(
        claims, duplicates.select("parcel_id"), ["parcel_id"], "left_semi"
    )
    holdings_with_parcels = parcels.selectExpr(
        "holding_id", "true AS holds_land"
    ).distinct()
    claimant_counts = (
        lookup_join(duplicate_claims, holdings_with_parcels, ["holding_id"])
        .groupBy("parcel_id")
        .agg(*named(n_claimants="count(*)", n_vanished="count_if(holds_land IS NULL)"))
    )
    return duplicates.join(claimant_counts, "parcel_id", "left").select(
        "parcel_id",
        "n_records",
        *named(
            n_claimants="zeroifnull(n_claimants)",
            kept_holding_id="holding_id",
            n_vanished="zeroifnull(n_vanished)",
            uaa_ha="uaa_ha",
            excess_uaa_ha=ratio(multiply_area("uaa_ha", "n_records - 1"), "n_records"),
        ),
    )


def reconcile_areas(
    records: DataFrame, subparcels: DataFrame, tolerance_pct: int = 5
) -> DataFrame:
    """Compare each record's declared area with its sub-parcel total and its geometry (coordinates in metres)."""
    subparcel_totals = (
        drop_null_parcel_keys(subparcels)
        .groupBy("parcel_id")
        .agg(
            *named(
                pieces_ha=f"if(count(sub_area_ha) > 0, {exact_sum('sub_area_ha')}, NULL)"
            )
        )
    )
    record_areas = records.select(
        "objectid",
        "parcel_id",
        *named(
            declared_ha="area_ha",
            drawn_ha=planar_area("geom") / SQUARE_METRES_PER_HECTARE,
        ),
    )

    def exceeds_tolerance(column: str) -> str:
        # Compare as decimals where they fit, so rounding error does not flag a value exactly at the tolerance.
        operands = (column, "declared_ha")
        format_condition = (
            f"abs({{0}} - {{1}}) * 100 > abs({{1}}) * {tolerance_pct}".format
        )
        return f"coalesce({format_condition(*(f'try_cast({c} AS decimal(28,12))' for c in operands))}, {format_condition(*operands)})"

    return lookup_join(record_areas, subparcel_totals, ["parcel_id"]).select(
        "objectid",
        "parcel_id",
        "declared_ha",
        "pieces_ha",
        "drawn_ha",
        *named(
            pieces_differ=exceeds_tolerance("pieces_ha"),
            drawn_differ=exceeds_tolerance("drawn_ha"),
        ),
    )
