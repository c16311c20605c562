"""Year-over-year analysis of the registry, applying the same method to every edition."""

from __future__ import annotations

from pyspark.sql import DataFrame

from landbase.functions.columns import to_column_map, named, make_struct, inline_structs
from landbase.functions.numbers import round_to_eight_places, exact_sum, percent
from landbase.operators.seats import holding_baseline
from landbase.operators.surface import (
    COVER_MEASURES,
    deduplicate_records,
    flag_eligible,
    explode_pieces,
    drop_null_holdings,
    drop_null_parcel_keys,
)

EDITION_PARCEL_COLUMNS = (
    "edition",
    "parcel_id",
    "holding_id",
    "parish",
    "municipality",
    "area_ha",
    "uaa_ha",
)


def build_edition_parcels(archive: DataFrame, classes: DataFrame) -> DataFrame:
    """Return one row per edition and parcel key. Sub-parcels are nested in records, so there is no join fan-out."""
    subparcels = flag_eligible(explode_pieces(archive), classes)
    return deduplicate_records(subparcels, by=["edition"], **COVER_MEASURES)


def build_edition_holdings(edition_parcels: DataFrame) -> DataFrame:
    """Return each holding's size and seat per edition."""
    return holding_baseline(edition_parcels, by=["edition"]).select(
        "edition",
        "holding_id",
        "uaa_ha",
        "area_ha",
        "n_parcels",
        "n_parishes",
        "seat_parish",
        "seat_municipality",
        "seat_parcel_id",
    )


def previous_year_value(value: str, key: str, year: str = "edition") -> str:
    """Return a window expression for a key's value exactly one year earlier. Assumes one row per key and year."""
    window = f"OVER (PARTITION BY {key} ORDER BY {year})"
    return f"if(lag({year}) {window} + 1 = {year}, lag({value}) {window}, NULL)"


def edition_series(edition_parcels: DataFrame) -> DataFrame:
    """Aggregate holdings, parcels and UAA per edition and municipality, with year-over-year changes."""
    yearly_totals = (
        drop_null_holdings(edition_parcels)
        .groupBy("edition", "municipality")
        .agg(
            *named(
                n_holdings="count(DISTINCT holding_id)",
                n_parcels="count(*)",
                uaa_ha=exact_sum("uaa_ha"),
            )
        )
    )
    previous_uaa = previous_year_value("uaa_ha", "municipality")
    uaa_change = round_to_eight_places(f"uaa_ha - {previous_uaa}")
    return yearly_totals.withColumns(
        to_column_map(
            holdings_change=f"n_holdings - {previous_year_value('n_holdings', 'municipality')}",
            uaa_change_ha=uaa_change,
            uaa_change_pct=percent(uaa_change, previous_uaa),
        )
    )


def holding_turnover(holdings: DataFrame) -> DataFrame:
    """Count the holdings that entered, left, stayed or moved seat between consecutive editions."""
    # Emit each row twice: as the current state of its own edition and as the previous state of the next.
    edition_tags = [
        make_struct(edition="edition", is_now="true"),
        make_struct(edition="edition + 1", is_now="false"),
    ]
    paired = (
        holdings.select(
            "holding_id",
            *named(state="struct(uaa_ha, seat_parish)"),
            inline_structs(edition_tags),
        )
        .groupBy("holding_id", "edition")
        .agg(
            *named(
                now="max(state) FILTER (WHERE is_now)",
                before="max(state) FILTER (WHERE NOT is_now)",
            )
        )
    )
    turnover = paired.groupBy("edition").agg(
        *named(
            n_entered="count_if(before IS NULL)",
            n_left="count_if(now IS NULL)",
            n_stayed="count(now, before)",
            n_seat_moved="count_if(now.seat_parish != before.seat_parish)",
            entered_uaa_ha=exact_sum("now.uaa_ha", where="before IS NULL"),
            left_uaa_ha=exact_sum("before.uaa_ha", where="now IS NULL"),
            stayed_change_ha=exact_sum("now.uaa_ha - before.uaa_ha"),
        )
    )
    return turnover.where("n_stayed + n_entered > 0 AND n_stayed + n_left > 0")


def land_cover_transitions(records: DataFrame, subparcels: DataFrame) -> DataFrame:
    """Aggregate parcel count and declared area by dominant land cover in consecutive editions.

    The dominant cover is the label with the largest area, regardless of eligibility. Ties are broken by name.
    """
    keys = ["parcel_id", "edition"]
    dominant_covers = (
        drop_null_parcel_keys(subparcels)
        .where("land_cover IS NOT NULL")
        .groupBy(*keys, "land_cover")
        .agg(*named(cover_ha=exact_sum("sub_area_ha")))
        .groupBy(*keys)
        .agg(*named(to_cover="min(struct(-cover_ha, land_cover)).land_cover"))
    )
    parcels = deduplicate_records(
        records.select(*keys, "objectid", "area_ha"), by=["edition"]
    )
    return (
        parcels.join(dominant_covers, keys, "left")
        .withColumns(
            to_column_map(
                before=previous_year_value("struct(to_cover AS cover)", "parcel_id")
            )
        )
        .where("before IS NOT NULL")
        .groupBy("edition", *named(from_cover="before.cover"), "to_cover")
        .agg(*named(n_parcels="count(*)", area_ha=exact_sum("area_ha")))
    )
