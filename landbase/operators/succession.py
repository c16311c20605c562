"""Track farms across editions when their land is transferred to a new tax number."""

from __future__ import annotations

from pyspark.sql import DataFrame

from landbase.functions.columns import to_column_map, named
from landbase.operators.components import connected_components
from landbase.operators.editions import previous_year_value
from landbase.operators.skew import lookup_join
from landbase.operators.surface import deduplicate_records, drop_null_holdings
from landbase.workspace import materialize


def holding_succession(records: DataFrame) -> DataFrame:
    """Return the ``status``, predecessor and origin of each holding in each edition.

    An entering holding succeeds an exiting one if the parcel keys transferred between them are more than
    half of each one's keys. The status is 'first' if the previous year has no holdings, otherwise 'stayed',
    'succeeded' or 'new'. The origin is the 'first' or 'new' row that starts the chain of stays and successions.
    """
    parcels = drop_null_holdings(deduplicate_records(records, by=["edition"]))
    transitions = materialize(
        parcels.withColumns(
            to_column_map(former_id=previous_year_value("holding_id", "parcel_id"))
        )
        .groupBy("edition", "holding_id", "former_id")
        .agg(*named(n_moved="count(*)"))
    )
    holdings = materialize(
        _with_active_periods(
            transitions.groupBy("edition", "holding_id").agg(
                *named(n_parcels="sum(n_moved)")
            )
        )
    )
    successions = materialize(_find_successions(transitions, holdings))

    farms = connected_components(
        successions.select(*named(a="spell", b="former_spell"))
    ).toDF("spell", "farm")
    next_editions = holdings.select(
        *named(edition="edition + 1", follows_another="true")
    ).distinct()
    with_farms = lookup_join(holdings, next_editions, ["edition"]).join(
        farms, "spell", "left"
    )
    status = """CASE WHEN follows_another IS NULL THEN 'first' WHEN NOT has_entered THEN 'stayed'
                     WHEN former_id IS NOT NULL THEN 'succeeded' ELSE 'new' END"""
    origin = (
        "min(struct(edition, holding_id)) OVER (PARTITION BY coalesce(farm, spell))"
    )
    return (
        with_farms.join(
            successions.select("edition", "holding_id", "former_id"),
            ["edition", "holding_id"],
            "left",
        )
        .withColumns(to_column_map(origin=origin))
        .select(
            "edition",
            "holding_id",
            "n_parcels",
            *named(status=status, predecessor_id="former_id"),
            *named(
                origin_edition="origin.edition", origin_holding_id="origin.holding_id"
            ),
        )
    )


def _with_active_periods(holdings: DataFrame) -> DataFrame:
    """Assign a ``spell`` id to each run of a holding's consecutive years, and flag its first and last year."""
    window = "OVER (PARTITION BY holding_id ORDER BY edition)"
    return holdings.withColumns(
        to_column_map(
            has_entered=f"NOT (lag(edition) {window} <=> edition - 1L)",
            will_leave=f"NOT (lead(edition) {window} <=> edition + 1L)",
            spell=f"concat_ws(':', holding_id, bigint(edition) - row_number() {window})",
        )
    )


def _find_successions(transitions: DataFrame, holdings: DataFrame) -> DataFrame:
    exiting = holdings.where("will_leave").select(
        *named(
            edition="edition + 1",
            former_id="holding_id",
            n_former="n_parcels",
            former_spell="spell",
        )
    )
    entering = lookup_join(
        transitions, holdings.where("has_entered"), ["edition", "holding_id"], "inner"
    )
    candidates = lookup_join(
        entering.where("2 * n_moved > n_parcels"),
        exiting,
        ["edition", "former_id"],
        "inner",
    )
    return candidates.where("2 * n_moved > n_former")
