"""Convert geometries to and from the GIS interchange formats WKT, WKB and GeoJSON.

The parsers accept polygons and multipolygons, and return null for anything else. Text formats use Spark SQL;
WKB has no SQL functions, so it uses Arrow UDFs. The serializers expect valid geometries. They drop empty
polygons and write a single-polygon geometry as a Polygon. Coordinates keep their full precision.
"""

from __future__ import annotations

import struct
from contextlib import suppress
from io import BytesIO
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

from landbase.functions.columns import Expression, quoted
from landbase.functions.rings import Rings, to_list_array
from landbase.functions.shapes import SHAPE_TYPE

_NUMBER_PATTERN = r"[-+]?+(?:\d++\.?+\d*+|\.\d++)(?:E[-+]?+\d++)?+"
_SRID_PATTERN = r"SRID\s*+=\s*+(\d++)\s*+;\s*+"
_HEX_WKB_PATTERN = r"(?i)^\s*+(?:\\x|0x)?+(0[01][0-9a-f]++)\s*+\z"

# WKB geometry type codes and EWKB flags.
_POLYGON, _MULTIPOLYGON = 3, 6
_HAS_Z = 1 << 31
_HAS_M = 1 << 30
_HAS_SRID = 1 << 29


def from_wkt(text: str) -> Column:
    """Parse WKT into a geometry, ignoring case and whitespace. Z and M values are dropped."""

    def list_pattern(item: str) -> str:
        return rf"(?:EMPTY|\(\s*+{item}(?:\s*+,\s*+{item})*+\s*+\))"

    polygon = list_pattern(
        list_pattern(rf"{_NUMBER_PATTERN}(?:\s++{_NUMBER_PATTERN}){{1,3}}+")
    )
    type_tag = r"POLYGON\s*+Z?+M?+\s*+"
    grammar = rf"(?i)^\s*+(?:{_SRID_PATTERN})?+(?:{type_tag}{polygon}|MULTI{type_tag}{list_pattern(polygon)})\s*+\z"
    vertex = rf"({_NUMBER_PATTERN})\s++({_NUMBER_PATTERN})(?:\s++{_NUMBER_PATTERN})*+"
    # Parse numbers as strings first, since JSON rejects literals such as "+1", ".5" and "2.".
    body = f"regexp_replace(upper({text}), {quoted(f'(?s)^.*?{type_tag}')}, '')"
    vertex_pairs = f"""regexp_replace({body}, {quoted(vertex)}, '["$1","$2"]')"""
    json_arrays = f"replace(translate({vertex_pairs}, '()', '[]'), 'EMPTY', '[]')"
    is_single_polygon = (
        f"{text} RLIKE {quoted(rf'(?i)^\s*+(?:{_SRID_PATTERN})?+{type_tag}\(')}"
    )
    polygons = f"if({is_single_polygon}, '[' || {json_arrays} || ']', {json_arrays})"
    parsed = f"from_json({polygons}, '{SHAPE_TYPE.replace('double', 'string')}')"
    general_case = (
        f"WHEN {text} RLIKE {quoted(grammar)} THEN cast({parsed} AS {SHAPE_TYPE})"
    )
    return expr(f"CASE {_when_plain_wkt(text)} {general_case} END")


def srid_of_wkt(text: str) -> Column:
    """Extract the EPSG code from an EWKT SRID prefix, or return null if there is none."""
    return expr(
        f"try_cast(regexp_extract(left({text}, 64), {quoted(rf'(?i)^\s*+{_SRID_PATTERN}')}) AS int)"
    )


def from_wkb(data: Expression) -> Column:
    """Parse ISO WKB or EWKB, in either byte order, into a struct of ``shape`` and ``srid``."""
    return arrow_udf(_parse_wkb_batch, f"shape {SHAPE_TYPE}, srid int")(data)


def hex_to_wkb(text: str) -> Column:
    """Decode hex-encoded WKB as exported by databases; return null for any other text."""
    return expr(
        f"unhex(nullif(regexp_extract({text}, {quoted(_HEX_WKB_PATTERN)}), ''))"
    )


def from_geojson(text: str) -> Column:
    """Parse a GeoJSON geometry object."""

    def parse_coordinates(data_type: str) -> str:
        return f"from_json({text}, 'coordinates {data_type}').coordinates"

    rings = parse_coordinates(SHAPE_TYPE.removeprefix("array<")[:-1])
    return expr(
        f"""CASE get_json_object({text}, '$.type')
            WHEN 'MultiPolygon' THEN {parse_coordinates(SHAPE_TYPE)}
            WHEN 'Polygon' THEN transform(array({rings}), rings -> if(rings IS NULL, NULL, array(rings)))[0] END"""
    )


def to_wkt(geom: str) -> Column:
    """Serialize a geometry as WKT."""
    vertex = quoted(r"\[([^\[,]++),([^\],]++)[^\]]*+\]")
    body = f"translate(regexp_replace({_coordinates_json(geom)}, {vertex}, '$1 $2'), '[]', '()')"
    return expr(
        f"upper({_geometry_type(geom)}) || ' ' || if(array_size({_non_empty_polygons(geom)}) = 0, 'EMPTY', {body})"
    )


def to_wkb(geom: str) -> Column:
    """Serialize a geometry as little-endian WKB."""
    return arrow_udf(_encode_wkb_batch, "binary")(expr(_non_empty_polygons(geom)))


def to_geojson(geom: str, margin: int = 0) -> Column:
    """Serialize a geometry as GeoJSON with one vertex per line and a base indent of ``margin`` spaces."""
    newline = "\n" + " " * margin
    vertices = f"replace({_coordinates_json(geom)}, '],', {quoted(f'],{newline}    ')})"
    prefix, separator, suffix = map(
        quoted,
        (f'{{{newline}  "type": "', f'",{newline}  "coordinates": ', f"{newline}}}"),
    )
    return expr(
        f"concat({prefix}, {_geometry_type(geom)}, {separator}, {vertices}, {suffix})"
    )


def _when_plain_wkt(text: str) -> str:
    """Build the WHEN clause for conventionally formatted WKT, which converts to JSON by replacing punctuation."""

    def list_pattern(item: str) -> str:
        return rf"\({item}(?:, ?+{item})*+\)"

    number = r"(?:-?+[1-9][0-9]{0,14}+|0|-0(?=\.))(?:\.[0-9]{1,30}+)?+"
    polygon = list_pattern(list_pattern(f"{number} {number}"))
    grammar = rf"^(?:POLYGON {polygon}|MULTIPOLYGON {list_pattern(polygon)})\z"
    json_arrays = f"{text} || if(startswith({text}, 'M'), ']', ']]')"
    replacements = {
        "MULTIPOLYGON ": "[",
        "POLYGON ": "[[",
        ", ": ",",
        ",": "],[",
        " ": ",",
        "(": "[",
        ")": "]",
    }
    for old, new in replacements.items():
        json_arrays = f"replace({json_arrays}, '{old}', '{new}')"
    return f"WHEN {text} RLIKE {quoted(grammar)} THEN from_json({json_arrays}, '{SHAPE_TYPE}')"


def _non_empty_polygons(geom: str) -> str:
    return f"filter({geom}, polygon -> array_size(polygon) > 0)"


def _geometry_type(geom: str) -> str:
    return f"if(array_size({_non_empty_polygons(geom)}) = 1, 'Polygon', 'MultiPolygon')"


def _coordinates_json(geom: str) -> str:
    return f"if(array_size({_non_empty_polygons(geom)}) = 1, to_json({_non_empty_polygons(geom)}[0]), to_json({_non_empty_polygons(geom)}))"


def _parse_wkb_batch(values: pa.Array) -> pa.Array:
    shapes, srids = zip(*map(_parse_wkb, values.to_pylist()), strict=True)
    polygons = [polygon for shape in shapes for polygon in shape or ()]
    rings = [ring for polygon in polygons for ring in polygon]
    vertices = np.concatenate([np.empty((0, 2)), *rings])
    nested = to_list_array(pa.array(vertices.ravel()), np.full(len(vertices), 2))
    for level in (rings, polygons):
        nested = to_list_array(nested, np.fromiter(map(len, level), int))
    sizes = [len(shape or ()) for shape in shapes]
    is_null = pa.array([shape is None for shape in shapes])
    return pa.StructArray.from_arrays(
        [to_list_array(nested, sizes, is_null), pa.array(srids, pa.int32())],
        ["shape", "srid"],
    )


def _parse_wkb(data: bytes | None) -> tuple[list | None, int | None]:
    with suppress(struct.error, ValueError):
        stream = BytesIO(data or b"")
        polygons, srid = _read_geometry(stream, (_POLYGON, _MULTIPOLYGON))
        if not stream.read(1):
            return polygons, srid
    return None, None


def _read_geometry(
    stream: BytesIO, allowed_types: tuple[int, ...]
) -> tuple[list[list[np.ndarray]], int | None]:
    byte_order = "><"[b"\0\1".index(stream.read(1))]

    def read_int(fmt: str = "I") -> int:
        return struct.unpack(byte_order + fmt, stream.read(4))[0]

    type_code = read_int()
    iso_dim_flags, geom_type = divmod(type_code & (_HAS_SRID - 1), 1000)
    if geom_type not in allowed_types or iso_dim_flags > 3:
        raise ValueError(f"Geometry type {type_code} is no polygon")
    srid = read_int("i") if type_code & _HAS_SRID else None
    if geom_type == _MULTIPOLYGON:
        return [
            _read_geometry(stream, (_POLYGON,))[0][0] for _ in range(read_int())
        ], srid
    n_dims = 2 + iso_dim_flags.bit_count() + (type_code & (_HAS_Z | _HAS_M)).bit_count()

    def read_ring(n_vertices: int) -> np.ndarray:
        return np.frombuffer(
            stream.read(8 * n_dims * n_vertices), byte_order + "f8"
        ).reshape(n_vertices, n_dims)[:, :2]

    return [[read_ring(read_int()) for _ in range(read_int())]], srid


def _encode_wkb_batch(shapes: pa.Array) -> pa.Array:
    rings = Rings(shapes)
    vertices = BytesIO(np.column_stack([rings.x, rings.y]).astype("<f8").tobytes())
    encoded_rings = (
        struct.pack("<I", size) + vertices.read(16 * size)
        for size in rings.size.tolist()
    )
    encoded_polygons = (
        struct.pack("<BII", 1, _POLYGON, size) + b"".join(islice(encoded_rings, size))
        for size in pc.list_value_length(pc.list_flatten(shapes)).to_numpy().tolist()
    )

    def encode_shape(n_polygons: int) -> bytes:
        header = (
            b""
            if n_polygons == 1
            else struct.pack("<BII", 1, _MULTIPOLYGON, n_polygons)
        )
        return header + b"".join(islice(encoded_polygons, n_polygons))

    sizes = pc.list_value_length(shapes).to_pylist()
    return pa.array(
        [None if size is None else encode_shape(size) for size in sizes], pa.binary()
    )
