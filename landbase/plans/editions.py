"""Jobs that build and compare the registry's yearly editions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from landbase.config import REGISTRY, RegistrySource
from landbase.operators import editions, sketches, succession
from landbase.plans.inputs import Editions, Registry
from landbase.sources.fingerprints import has_fingerprint, write_fingerprint
from landbase.sources.folders import join_path, resolve_output_folder, write_table
from landbase.sources.tables import ARCHIVE_TABLE, read_archive
from landbase.workspace import run_concurrently


def edition_backfill(
    spark: SparkSession,
    data_dir: str,
    registry: RegistrySource = REGISTRY,
    rebuild: Sequence[int] = (),
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill the holdings of every edition using the same method, so that years are comparable.

    Writes ``edition_holdings`` and the class list used, ``edition_classes``, both partitioned by
    edition. Each edition is committed independently. A run builds only editions that are incomplete,
    whose layers, classes or settings have changed, or that are listed in ``rebuild``.
    """
    layers = Registry(spark, data_dir, registry)
    history = Editions(layers)
    holdings = editions.build_edition_holdings(history.parcels())
    folder = resolve_output_folder(spark, output_dir, "edition_backfill")
    table_path = join_path(folder, "edition_holdings")

    current_fingerprint = layers.fingerprint()
    archive_fingerprint = layers.fingerprint(ARCHIVE_TABLE)
    fingerprints = {
        year: current_fingerprint if year == registry.edition else archive_fingerprint
        for year in [*history.years(), *rebuild]
    }

    def write_edition(year: int) -> None:
        write_table(
            layers.classes, join_path(folder, "edition_classes"), f"edition={year}"
        )
        write_table(
            holdings.where(col("edition") == year).drop("edition"),
            table_path,
            f"edition={year}",
        )
        write_fingerprint(
            spark, join_path(table_path, f"edition={year}"), fingerprints[year]
        )

    up_to_date_years = {
        year
        for year in fingerprints
        if has_fingerprint(
            spark, join_path(table_path, f"edition={year}"), fingerprints[year]
        )
    }
    run_concurrently(
        spark,
        *(
            partial(write_edition, year)
            for year in fingerprints
            if year in rebuild or year not in up_to_date_years
        ),
    )
    stored = spark.read.schema(holdings.schema).parquet(table_path)
    return stored.where(col("edition").isin(list(fingerprints))).select(
        *holdings.columns
    )


def edition_series(
    spark: SparkSession, data_dir: str, registry: RegistrySource = REGISTRY
) -> DataFrame:
    """Return holding counts and farmed area per municipality and edition, with year-over-year changes."""
    return editions.edition_series(
        Editions(Registry(spark, data_dir, registry)).parcels()
    )


def holding_turnover(
    spark: SparkSession, data_dir: str, registry: RegistrySource = REGISTRY
) -> DataFrame:
    """Break down each year's change by holdings that entered, exited, stayed or moved their seat."""
    holdings = editions.build_edition_holdings(
        Editions(Registry(spark, data_dir, registry)).parcels()
    )
    return editions.holding_turnover(holdings)


def holding_succession(
    spark: SparkSession, data_dir: str, registry: RegistrySource = REGISTRY
) -> DataFrame:
    """Track each farm across editions, including when its land transfers to a new tax number."""
    return succession.holding_succession(
        Editions(Registry(spark, data_dir, registry)).records()
    )


def land_cover_transitions(
    spark: SparkSession, data_dir: str, registry: RegistrySource = REGISTRY
) -> DataFrame:
    """Compute transitions in parcels' dominant land cover between consecutive editions."""
    history = Editions(Registry(spark, data_dir, registry))
    return editions.land_cover_transitions(history.records(), history.subparcels())


def approx_holdings_by_territory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct holding counts per municipality and archived edition, including rollups.

    Writes ``holding_sketches``, which can later be merged into other groupings.
    """
    folder = resolve_output_folder(spark, output_dir, "approx_holdings_by_territory")
    holding_sketches = sketches.holding_sketches(read_archive(spark, data_dir))
    return sketches.approx_holdings(
        write_table(holding_sketches, folder, "holding_sketches")
    )
