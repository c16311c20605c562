"""Readers for the named layers and tables in a data directory.

A layer is a file or directory named ``<name>.<format>``; without a suffix it is read as Parquet. Large files
are split across tasks in every format. Optional sidecar files declare the coordinate reference system (CRS)
in ``<name>.prj`` and the code page of a non-UTF-8 CSV layer in ``<name>.cpg``.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    element_at,
    explode_outer,
    expr,
    isnull,
    lit,
    map_keys,
    nullifzero,
    posexplode,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from landbase.functions.columns import to_column_map, named
from landbase.functions.numbers import sum_counts
from landbase.functions.projection import get_projection
from landbase.functions.shape_formats import (
    from_geojson,
    from_wkb,
    from_wkt,
    srid_of_wkt,
    hex_to_wkb,
)
from landbase.operators.skew import lookup_join
from landbase.sources.code_pages import CodePage
from landbase.sources.coordinate_systems import (
    CoordinateSystemError,
    declared_epsg,
    read_geoparquet_crs,
    read_projection_file,
)
from landbase.sources.csv_layers import scan_csv
from landbase.sources.feature_collections import scan_feature_collections
from landbase.sources.file_order import (
    FILE_POSITION_COL,
    add_file_order_row_number,
    build_file_position,
    with_file_position,
)
from landbase.sources.folders import (
    join_path,
    escape_glob,
    list_matching_paths,
    read_small_file,
)
from landbase.workspace import materialize_as_table, write_temp_files

log = logging.getLogger(__name__)

FORMATS = ("parquet", "orc", "csv", "geojsonl", "geojson")
UNREADABLE_SHAPE_COL = "unreadable_shape"

_FEATURE_SCHEMA = "properties map<string,string>, geometry string"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_MAX_FILES_PER_BATCH = 10_000
_MAX_PROPERTIES = 10_000
_MAX_EXAMPLES = 5


class MalformedLayerError(ValueError):
    """Raised when a layer's files do not match the format indicated by their extension."""


@dataclass(frozen=True)
class SpatialLayer:
    """A layer's rows and CRS metadata.

    ``rows`` holds the layer's columns plus ``unreadable_shape``, the raw geometry if it is not a parsable polygon.
    ``systems`` maps each declared EPSG code to its CRS definition, with a None key if part of the layer has no CRS.
    ``is_export`` is true if the geometries were encoded as text or binary rather than nested arrays.
    """

    name: str
    rows: DataFrame
    systems: Mapping[int | None, str | None]
    n_unreadable: int = 0
    is_export: bool = False

    def table(self) -> DataFrame:
        """Return the layer's rows and columns. Unparsable geometries are null, and a warning logs their count."""
        if self.n_unreadable:
            message = (
                "%d features of layer %s have a geometry that is no readable polygon"
            )
            log.warning(message, self.n_unreadable, self.name)
        return self.rows.drop(UNREADABLE_SHAPE_COL)

    def epsg(self, default: int | None) -> int:
        """Return the layer's EPSG code, falling back to ``default`` where none is declared.

        Raises ``CoordinateSystemError`` if the CRS is missing, inconsistent or unsupported.
        """
        codes = {default if code is None else code for code in self.systems or [None]}
        crs_definitions = "; ".join(crs or "nothing" for crs in self.systems.values())
        if None in codes:
            raise CoordinateSystemError(
                f"Layer {self.name} declares no coordinate system; add {self.name}.prj"
            )
        if len(codes) > 1:
            raise CoordinateSystemError(
                f"Parts of layer {self.name} declare different systems: {crs_definitions}"
            )
        (code,) = codes
        try:
            get_projection(code)
        except ValueError as error:
            raise CoordinateSystemError(
                f"Layer {self.name} declares {crs_definitions}. {error}"
            ) from None
        return code


def open_spatial_layer(
    spark: SparkSession,
    data_dir: str,
    layer: str,
    geometry_field: str = "geom",
    number_as: str | None = None,
    multi_line_csv: bool = True,
    fields_if_empty: Sequence[str] = (),
) -> SpatialLayer:
    """Open a layer whose geometries are nested arrays, WKT, WKB (raw or hex-encoded) or GeoJSON.

    Geometries are parsed into ``geometry_field``, and GeoJSON properties become string columns. Text and binary
    geometries are parsed once and materialized. ``number_as`` names an optional row number column in file order.
    GeoJSON without features has no properties to infer columns from, so ``fields_if_empty`` is used instead.

    A geometry's CRS comes from, in order of precedence: its own SRID or its collection's ``crs``, its
    file's GeoParquet footer, or the ``<layer>.prj`` sidecar file.
    """
    df, file_format = _scan(
        spark, data_dir, layer, multi_line_csv, is_placed=bool(number_as)
    )
    sidecar_crs = read_projection_file(spark, data_dir, layer)
    is_geojson = file_format.startswith("geojson")
    source_field = "geometry" if is_geojson else geometry_field
    encoding = "geojson" if is_geojson else dict(df.dtypes).get(geometry_field)
    if encoding not in ("geojson", "string", "binary"):
        native_df = _with_optional_row_number(df, number_as).withColumn(
            UNREADABLE_SHAPE_COL, expr("string(NULL)")
        )
        return SpatialLayer(
            layer, native_df, _resolve_declared_epsg(spark, sidecar_crs)
        )

    file_crs_list = [sidecar_crs]
    if encoding == "binary" and file_format == "parquet":
        file_crs_list = [
            crs or sidecar_crs for crs in read_geoparquet_crs(df, geometry_field)
        ]
    parsed_df = _with_parsed_shapes(df, source_field, encoding)
    crs_stats = _summarize_declared_crs(parsed_df, source_field, file_crs_list).take(
        _MAX_EXAMPLES
    )
    df = _with_optional_row_number(parsed_df.drop("_crs"), number_as)
    if is_geojson:
        df = _unpack_properties(
            df.withColumnRenamed(source_field, geometry_field), fields_if_empty
        )
    # Rows with a null geometry have no SRID and do not need one.
    used_crs_stats = [row for row in crs_stats if row.n_shapes] or crs_stats
    crs_by_epsg = {
        row.epsg: row.wording for row in used_crs_stats
    } or _resolve_declared_epsg(spark, file_crs_list[0])
    return SpatialLayer(
        layer,
        df,
        crs_by_epsg,
        sum(row.n_unreadable for row in crs_stats),
        is_export=bool(crs_stats),
    )


def scan_spatial_layer(
    spark: SparkSession, data_dir: str, layer: str, **options
) -> DataFrame:
    """Read a layer as a DataFrame with parsed geometries. See ``open_spatial_layer`` for the options."""
    return open_spatial_layer(spark, data_dir, layer, **options).table()


def scan_attribute_layer(
    spark: SparkSession,
    data_dir: str,
    layer: str,
    geometry_field: str = "geom",
    number_as: str | None = None,
    multi_line_csv: bool = True,
    fields_if_empty: Sequence[str] = (),
) -> DataFrame:
    """Read a layer's attribute columns, dropping any geometry without parsing it."""
    df, file_format = _scan(
        spark, data_dir, layer, multi_line_csv, is_placed=bool(number_as)
    )
    if file_format.startswith("geojson"):
        return _unpack_properties(
            _with_optional_row_number(df.drop("geometry", "_crs"), number_as),
            fields_if_empty,
        )
    return _with_optional_row_number(df.drop(geometry_field), number_as)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory, parsing its ``geom`` column if needed."""
    path, file_format = locate_layer(spark, data_dir, name)
    if file_format in ("parquet", "orc"):
        df = spark.read.format(file_format).load(path)
        if dict(df.dtypes).get("geom") not in ("string", "binary"):
            return df
    return scan_spatial_layer(spark, data_dir, name)


def read_delivered_files(
    spark: SparkSession, input_dir: str, epsg: int | None
) -> DataFrame:
    """Read delivered files as numbered text lines. ``input_dir`` has one subdirectory per layer.

    Each feature of a FeatureCollection becomes one line and uses the collection's CRS, if declared. A
    ``.geojson`` file that is not a valid FeatureCollection is read line by line, like any other file.
    """
    geojson_paths = (
        [join_path(input_dir, "*/*.geojson")]
        if list_matching_paths(spark, input_dir, "*/*.geojson")
        else []
    )
    return _read_numbered_lines(spark, [join_path(input_dir, "*")], geojson_paths, epsg)


def stream_new_file_paths(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``path`` of each newly delivered file without opening it, up to 10,000 per micro-batch."""
    reader = create_stream_reader(
        spark, min(files_per_batch or _MAX_FILES_PER_BATCH, _MAX_FILES_PER_BATCH)
    )
    return reader.load(
        join_path(input_dir, "*"), "binaryFile", _BINARY_FILE_SCHEMA
    ).select("path")


def read_file_batch(paths_df: DataFrame, epsg: int | None) -> DataFrame:
    """Read the files in one micro-batch of ``stream_new_file_paths``, as ``read_delivered_files`` does."""
    paths = [escape_glob(path) for (path,) in paths_df.collect()]
    return _read_numbered_lines(
        paths_df.sparkSession,
        paths,
        [path for path in paths if path.endswith(".geojson")],
        epsg,
    )


def create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader, optionally limited to ``files_per_batch`` files per trigger."""
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def locate_layer(spark: SparkSession, data_dir: str, layer: str) -> tuple[str, str]:
    """Return a layer's path and file format."""
    for name, file_format in [
        *((f"{layer}.{f}", f) for f in FORMATS),
        (layer, "parquet"),
    ]:
        if list_matching_paths(spark, data_dir, name):
            return join_path(data_dir, name), file_format
    raise FileNotFoundError(
        f"No layer '{layer}' in {data_dir} (formats: {', '.join(FORMATS)})"
    )


def list_layer_files(spark: SparkSession, data_dir: str, layer: str) -> list[str]:
    """Return the paths of a layer and its ``.prj`` and ``.cpg`` sidecar files, if any."""
    return [
        locate_layer(spark, data_dir, layer)[0],
        *list_matching_paths(spark, data_dir, layer + ".{prj,cpg}"),
    ]


def _scan(
    spark: SparkSession,
    data_dir: str,
    layer: str,
    multi_line_csv: bool,
    is_placed: bool,
) -> tuple[DataFrame, str]:
    """Return a layer's raw rows and file format, including each row's file position if ``is_placed`` is set.

    GeoJSON rows have ``properties``, ``geometry`` as a string, and the declared ``_crs``.
    """
    path, file_format = locate_layer(spark, data_dir, layer)
    if file_format == "geojson":
        df = _read_collection_features(spark, path)
    elif file_format == "geojsonl":
        features_df = spark.read.schema(_FEATURE_SCHEMA).json(path, mode="FAILFAST")
        df = with_file_position(features_df).withColumns(
            to_column_map(_crs="string(NULL)")
        )
    elif file_format == "csv":
        df = scan_csv(
            spark,
            path,
            multi_line_csv,
            CodePage.named(read_small_file(spark, data_dir, f"{layer}.cpg")),
        )
    else:
        source_df = spark.read.format(file_format).load(path)
        return (with_file_position(source_df) if is_placed else source_df), file_format
    return (df if is_placed else df.drop(FILE_POSITION_COL)), file_format


def _read_collection_features(spark: SparkSession, path: str) -> DataFrame:
    collections = scan_feature_collections(spark, path)
    if malformed_files := collections.files.where("NOT is_collection").take(
        _MAX_EXAMPLES
    ):
        raise MalformedLayerError(
            f"Not a complete FeatureCollection: {', '.join(row.file for row in malformed_files)}"
        )
    # Spark's JSON file reader preserves number formatting, whereas from_json would turn the key 1.50 into 1.5.
    single_line_expr = r"regexp_replace(feature, r'[\r\n]\s*+', ' ')"
    lines_df = collections.features.selectExpr(
        f"""concat('{{"origin":', to_json(struct(file, place, crs)), ',"feature":', {single_line_expr}, '}}')"""
    )
    reader = spark.read.schema(
        f"origin struct<file string, place bigint, crs string>, feature struct<{_FEATURE_SCHEMA}>"
    )
    parsed_df = reader.json(
        write_temp_files(lines_df, "text", "snappy"), mode="FAILFAST"
    )
    return parsed_df.select(
        "feature.*",
        build_file_position("origin.file", "origin.place"),
        *named(_crs="origin.crs"),
    )


def _with_parsed_shapes(df: DataFrame, geometry_field: str, encoding: str) -> DataFrame:
    """Parse ``geometry_field`` and materialize the result, with each row's ``_crs`` and any unparsable geometry."""
    # Use positional column names, since source names may contain dots or differ only in case.
    column_names = [name for name in df.columns if name != "_crs"]
    positional_df = df.toDF(
        *(
            name if name == "_crs" else f"_{index}"
            for index, name in enumerate(df.columns)
        )
    )
    geom_col = f"_{df.columns.index(geometry_field)}"
    if encoding == "geojson":
        parsed_df = positional_df.withColumn("shape", from_geojson(geom_col))
    else:
        parsed_geom = (
            from_wkb(geom_col)
            if encoding == "binary"
            else struct(*named(shape=from_wkt(geom_col), srid=srid_of_wkt(geom_col)))
        )
        column_exprs = to_column_map(
            shape="own.shape", _crs="'EPSG:' || nullifzero(own.srid)"
        )
        parsed_df = (
            positional_df.withColumn("own", parsed_geom)
            .withColumns(column_exprs)
            .drop("own")
        )
    text_expr = f"hex({geom_col})" if encoding == "binary" else geom_col
    unreadable_expr = (
        f"if(shape IS NULL AND btrim({text_expr}) != '', {text_expr}, NULL)"
    )
    columns = [
        col("shape").alias(geom_col) if name == geom_col else name
        for name in positional_df.drop("_crs").columns
    ]
    materialized_df = materialize_as_table(
        parsed_df.select(*columns, "_crs", *named(unreadable=unreadable_expr))
    )
    if encoding == "string":
        materialized_df = _parse_hex_wkb_shapes(materialized_df, geom_col)
    return materialized_df.toDF(*column_names, "_crs", UNREADABLE_SHAPE_COL)


def _parse_hex_wkb_shapes(df: DataFrame, geometry_field: str) -> DataFrame:
    """Retry ``unreadable`` values as hex-encoded WKB, in a separate pass so pure WKT layers need no Python workers."""
    wkb = hex_to_wkb("unreadable")
    if df.where(wkb.isNotNull()).isEmpty():
        return df
    column_exprs = {
        geometry_field: f"coalesce({geometry_field}, own.shape)",
        "_crs": "coalesce(_crs, 'EPSG:' || nullifzero(own.srid))",
        "unreadable": "if(own.shape IS NULL, unreadable, NULL)",
    }
    return materialize_as_table(
        df.withColumn("own", from_wkb(wkb))
        .withColumns(to_column_map(**column_exprs))
        .drop("own")
    )


def _summarize_declared_crs(
    df: DataFrame, geometry_field: str, file_crs_list: list[str | None]
) -> DataFrame:
    """Return one row per ``epsg`` with a CRS definition (``wording``), ``n_shapes`` and ``n_unreadable``.

    Rows without their own CRS fall back to ``file_crs_list``.
    """
    positional_df = df.toDF(
        *(f"_{index}" for index in range(len(df.columns) - 2)),
        "_crs",
        UNREADABLE_SHAPE_COL,
    )
    count_aggs = named(
        n_shapes=f"count(_{df.columns.index(geometry_field)})",
        n_unreadable=f"count({UNREADABLE_SHAPE_COL})",
    )
    crs_definitions = when(
        isnull("_crs"), lit(file_crs_list).cast("array<string>")
    ).otherwise(array("_crs"))
    unreadable_count_expr = sum_counts("n_unreadable", where="number = 0")
    return (
        positional_df.groupBy("_crs")
        .agg(*count_aggs)
        .select("*", posexplode(crs_definitions).alias("number", "wording"))
        .groupBy(declared_epsg("wording").alias("epsg"))
        .agg(
            *named(
                wording="min(wording)",
                n_shapes="sum(n_shapes)",
                n_unreadable=unreadable_count_expr,
            )
        )
    )


def _resolve_declared_epsg(
    spark: SparkSession, declared_crs: str | None
) -> dict[int | None, str | None]:
    if declared_crs is None:
        return {None: None}
    crs_df = spark.range(1, numPartitions=1).select(lit(declared_crs).alias("wording"))
    return {crs_df.select(declared_epsg("wording")).first()[0]: declared_crs}


def _with_optional_row_number(df: DataFrame, column_name: str | None) -> DataFrame:
    return add_file_order_row_number(df, column_name) if column_name else df


def _read_numbered_lines(
    spark: SparkSession, paths: list[str], geojson_paths: list[str], epsg: int | None
) -> DataFrame:
    """Read the files matching ``paths`` as numbered lines. ``geojson_paths`` matches the ``.geojson`` subset."""
    text_df = spark.read.text(paths)
    if not geojson_paths:
        return add_file_order_row_number(
            _to_line_records(with_file_position(text_df), epsg), "line_id"
        )

    collections = scan_feature_collections(spark, geojson_paths)
    features_df = collections.features.select(
        build_file_position("file", "place"), "crs", *named(value="feature")
    )
    is_geojson = expr("_metadata.file_name LIKE '%.geojson'")
    lines_df = with_file_position(text_df.where(~is_geojson))
    fallback_files_df = collections.files.where("NOT is_collection")
    if not fallback_files_df.isEmpty():
        geojson_lines_df = with_file_position(text_df.where(is_geojson)).withColumns(
            to_column_map(file=f"{FILE_POSITION_COL}.file")
        )
        lines_df = lines_df.unionByName(
            lookup_join(
                geojson_lines_df, fallback_files_df, ["file"], "left_semi"
            ).drop("file")
        )
    combined_df = _to_line_records(
        features_df.unionByName(lines_df, allowMissingColumns=True), epsg
    )
    resolved_epsg = when(isnull("crs"), col("epsg")).otherwise(
        nullifzero(declared_epsg("crs"))
    )
    return add_file_order_row_number(
        combined_df.withColumn("epsg", resolved_epsg).drop("crs"), "line_id"
    )


def _to_line_records(text_df: DataFrame, epsg: int | None) -> DataFrame:
    # Spark reports the path as a URI. Escape plus signs so that url_decode does not turn them into spaces.
    path_parts = expr(
        f"split(url_decode(replace({FILE_POSITION_COL}.file, '+', '%2B')), '/')"
    )
    metadata_cols = {
        "file_name": element_at(path_parts, -1),
        "layer": element_at(path_parts, -2),
        "epsg": lit(epsg).cast("int"),
    }
    return text_df.withColumns(metadata_cols | {"line_text": col("value")}).drop(
        "value"
    )


def _unpack_properties(
    features_df: DataFrame, fields_if_empty: Sequence[str]
) -> DataFrame:
    """Flatten the ``properties`` map into one string column per distinct key."""
    key_rows = (
        features_df.select(explode_outer(map_keys("properties")))
        .distinct()
        .take(_MAX_PROPERTIES + 2)
    )
    names = (
        {name for (name,) in key_rows} - {None}
        if key_rows
        else set(fields_if_empty) - set(features_df.columns)
    )
    if len(names) > _MAX_PROPERTIES:
        raise MalformedLayerError(
            f"A layer cannot have more than {_MAX_PROPERTIES} different properties"
        )
    property_cols = (col("properties")[name].alias(name) for name in sorted(names))
    return features_df.select(
        *property_cols,
        *(f"`{name}`" for name in features_df.drop("properties").columns),
    )
