"""Incrementally maintain holding totals from the registry's change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit

from landbase.functions.columns import to_column_map, named, make_struct, inline_structs
from landbase.functions.numbers import (
    AREA_PARTS_TYPE,
    to_area_parts,
    sum_counts,
    sum_area_parts,
    area_parts_to_double,
)
from landbase.operators.seats import dominant_parish_value
from landbase.operators.skew import lookup_join
from landbase.operators.surface import drop_null_holdings
from landbase.sources.folders import join_path
from landbase.sources.registry_store import ParcelStore
from landbase.sources.stored import TOMBSTONE_COL, KeyedTable
from landbase.streaming.runner import CATCH_UP, Pace, run_stream
from landbase.workspace import materialize, run_concurrently

_AREA_PARTS_COLUMNS = {"uaa_ha": "uaa_parts", "area_ha": "area_parts"}
_PARISHES_SCHEMA = f"holding_id bigint, parish string, n_parcels bigint, uaa_parts {AREA_PARTS_TYPE}, area_parts {AREA_PARTS_TYPE}"
_TOTALS_SCHEMA = "holding_id bigint, n_parcels bigint, uaa_ha double, area_ha double, seat_parish string"


class HoldingTotals:
    """Maintains ``holding_totals`` and its state tables, ``parcel_state`` and ``holding_parishes``.

    A changed parcel is subtracted from its old holding and parish and added to its new ones. Sums are
    exact, so totals never drift, and a large holding's unchanged parcels are not re-aggregated.
    """

    def __init__(self, spark: SparkSession, folder: str, classes: DataFrame):
        self._folder, self._classes = folder, classes
        self._parcels = ParcelStore(spark, folder)
        self._parishes = KeyedTable(
            spark,
            join_path(folder, "holding_parishes"),
            _PARISHES_SCHEMA,
            ["holding_id", "parish"],
        )
        self._totals = KeyedTable(
            spark, join_path(folder, "holding_totals"), _TOTALS_SCHEMA, ["holding_id"]
        )

    def start_from(self, parcels: DataFrame) -> None:
        """Commit an edition's parcels and totals as version 0, skipping tables that are already initialized."""
        self._parcels.start_from(parcels)
        initial_deltas = drop_null_holdings(self._parcels.parcels()).select(
            inline_structs([_build_parcel_delta("", 1)])
        )
        self._parishes.commit(
            0, initial_deltas.groupBy("holding_id", "parish").agg(*_build_sum_aggs())
        )
        self._totals.commit(0, _aggregate_by_holding(self._parishes.read(before=1)))

    def follow(self, feed: DataFrame, pace: Pace = CATCH_UP) -> None:
        """Consume the change feed and update the totals of the holdings affected by each micro-batch."""
        run_stream(feed.drop("geom"), self._folder, self._store, pace)

    def read(self) -> DataFrame:
        """Return the current totals and dominant parish of every holding with at least one parcel."""
        return self._totals.read()

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        changes = materialize(self._parcels.changes(batch, self._classes, version))
        delta_structs = [
            _build_parcel_delta("", 1),
            _build_parcel_delta("replaces.", -1),
        ]
        deltas = drop_null_holdings(
            changes.select(inline_structs(delta_structs))
        ).withColumn("has_moved", lit(True))

        affected_holdings = deltas.select("holding_id").distinct()
        stored_parishes = self._parishes.read(before=version, near=deltas)
        previous_parishes = lookup_join(
            stored_parishes, affected_holdings, ["holding_id"], "left_semi"
        )
        parishes = materialize(
            previous_parishes.unionByName(deltas, allowMissingColumns=True)
            .groupBy("holding_id", "parish")
            .agg(*_build_sum_aggs(), bool_or("has_moved").alias("has_moved"))
        )
        has_no_parcels = col("n_parcels") == 0
        changed_parishes = parishes.where("has_moved")
        totals = _aggregate_by_holding(parishes)
        run_concurrently(
            batch.sparkSession,
            lambda: self._parcels.commit(version, changes),
            lambda: self._parishes.commit(
                version, changed_parishes.withColumn(TOMBSTONE_COL, has_no_parcels)
            ),
            lambda: self._totals.commit(
                version, totals.withColumn(TOMBSTONE_COL, has_no_parcels)
            ),
        )


def _build_parcel_delta(prefix: str, sign: int) -> Column:
    """Build a parcel's signed count and area delta for its holding and parish from the columns under ``prefix``."""
    areas = {
        parts_col: to_area_parts(f"{sign} * {prefix}{name}")
        for name, parts_col in _AREA_PARTS_COLUMNS.items()
    }
    return make_struct(
        holding_id=f"{prefix}holding_id",
        parish=f"{prefix}parish",
        n_parcels=str(sign),
        **areas,
    )


def _build_sum_aggs() -> list[Column]:
    return named(
        n_parcels=sum_counts("n_parcels"),
        **{
            parts_col: sum_area_parts(parts_col)
            for parts_col in _AREA_PARTS_COLUMNS.values()
        },
    )


def _aggregate_by_holding(parishes: DataFrame) -> DataFrame:
    area_cols = to_column_map(
        **{
            name: area_parts_to_double(parts_col)
            for name, parts_col in _AREA_PARTS_COLUMNS.items()
        }
    )
    parish_totals = parishes.withColumns(
        area_cols | to_column_map(parish="if(n_parcels > 0, parish, NULL)")
    )
    holdings = parish_totals.groupBy("holding_id").agg(
        *_build_sum_aggs(), *named(seat_parish=dominant_parish_value("parish"))
    )
    return holdings.withColumns(area_cols)
