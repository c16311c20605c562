"""Readers that load the registry's auxiliary fixed-schema tables with canonical column names."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip

from landbase.config import ParcelFields, SubparcelFields
from landbase.functions.columns import named
from landbase.functions.shapes import SHAPE_TYPE
from landbase.operators.conform import conform_columns
from landbase.sources.layers import locate_layer, read_table, create_stream_reader

ARCHIVE_TABLE = "past_parcels"

_PIECES_FIELD_DDL = (
    "pieces array<struct<subparcela:string,ocsolo:string,areaha:double>>"
)


@dataclass(frozen=True)
class Feed:
    """An append-only Parquet table that supports batch and streaming reads."""

    table: str
    schema: str
    conform: Callable[[DataFrame], DataFrame] = lambda df: df

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read all available files as a batch DataFrame."""
        return self.conform(read_table(spark, data_dir, self.table))

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream files as they arrive, oldest first."""
        path, file_format = locate_layer(spark, data_dir, self.table)
        reader = (
            create_stream_reader(spark, files_per_batch)
            .format(file_format)
            .schema(self.schema)
        )
        # Use a glob so that a single file also matches; a plain path must be a directory.
        return self.conform(reader.load(f"{path[:-1]}[{path[-1]}]"))


def conform_edits(feed: DataFrame) -> DataFrame:
    """Map the change feed to canonical column names and normalize its parcel and parent keys."""
    edit_mapping = {
        name: name for name in ("edit_id", "edited_at", "received_at", "edit_kind")
    }
    parcel_mapping = {**asdict(ParcelFields()), "geom": "geom", "pieces": "pieces"}
    return _conform_pieces_schema(
        conform_columns(
            feed, {**edit_mapping, "parent_id": "parent_itemid", **parcel_mapping}
        )
    )


EDITS_FEED = Feed(
    "registry_edits",
    "edit_id bigint, edited_at timestamp, received_at timestamp, edit_kind string, itemid string,"
    " parent_itemid string, decnif_num bigint, decnome string, numero_txt string, area_ha double,"
    f" freguesia_1 string, concelho_1 string, geom {SHAPE_TYPE}, {_PIECES_FIELD_DDL}",
    conform_edits,
)
SAMPLES_FEED = Feed(
    "well_samples",
    "sample_id bigint, well_id bigint, sampled_at timestamp, received_at timestamp,"
    " nitrate_mg_l double",
)
LINES_FEED = Feed(
    "export_lines",
    "line_id bigint, file_name string, layer string, epsg int, line_text string",
)


def read_classes(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the land-cover classification table. Flags are cast to boolean here so the source can be a CSV file."""
    flags = named(eligible="boolean(eligible)", doubtful="boolean(doubtful)")
    return read_table(spark, data_dir, table).select(
        "cover_label", *flags, "crop_group"
    )


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read parcel records from the archived editions, with land cover nested in ``pieces``."""
    fields = asdict(ParcelFields())
    parcel_cols = ("parcel_id", "holding_id", "area_ha", "parish", "municipality")
    mapping = {"objectid": "record_id", "edition": "edition", "pieces": "pieces"}
    archive = read_table(spark, data_dir, ARCHIVE_TABLE)
    return _conform_pieces_schema(
        conform_columns(archive, mapping | {name: fields[name] for name in parcel_cols})
    )


def read_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read wells, boreholes and stations, with the owning holding as ``owner_id``."""
    return read_table(spark, data_dir, "wells").withColumnRenamed(
        "decnif_num", "owner_id"
    )


def read_greenhouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read mapped greenhouse footprints, which use the registry's coordinate system."""
    return read_table(spark, data_dir, "greenhouses")


def read_declarations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read annual livestock declarations, with the declaring holding as ``holding_id``."""
    declarations = read_table(spark, data_dir, "herd_declarations")
    return declarations.withColumnRenamed("decnif_num", "holding_id")


def _conform_pieces_schema(df: DataFrame) -> DataFrame:
    fields = asdict(SubparcelFields())
    array_exprs = {
        name: f"pieces.{field}" for name, field in fields.items() if name != "parcel_id"
    }
    return df.withColumn("pieces", arrays_zip(*named(**array_exprs)))
