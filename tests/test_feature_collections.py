"""Test that FeatureCollection parsing is independent of JSON formatting. Malformed files are synthetic."""

from __future__ import annotations

import json
import random
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from landbase.sources.feature_collections import scan_feature_collections
from landbase.sources.geojson_files import CRS_NAME
from landbase.sources.layers import (
    MalformedLayerError,
    read_delivered_files,
    scan_spatial_layer,
)
from landbase.sources.split_text import scan_fragments
from tests.support.compare import rows
from tests.support.exports import as_feature
from tests.support.settings import spark_settings
from tests.support.tables import ring
from tests.support.worked_example import PARCELS

COLLECTION_HEADER = f"""{{
"type": "FeatureCollection",
"name": "parcels",
"crs": {{ "type": "name", "properties": {{ "name": "{CRS_NAME}" }} }},
"bbox": [ -9.0, 41.0, -8.0, 42.0 ],
"features": [
"""
COLLECTION_FOOTER = "\n]\n}\n"
A, B, C = (json.dumps(as_feature({"key": key})) for key in "ABC")
SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "4k",
    "spark.sql.files.openCostInBytes": "0",
}


def write_and_scan_layer(spark, data_dir: Path, text: str, **options) -> DataFrame:
    data_dir.mkdir(exist_ok=True)
    (data_dir / "parcels.geojson").write_bytes(text.encode())
    return scan_spatial_layer(spark, str(data_dir), "parcels", **options)


def scan_collections_by_file(
    spark, data_dir: Path, file_contents: dict[str, str]
) -> dict[str, tuple | None]:
    """Write and scan the files, mapping each name to (CRS, features), or None if it is not a valid collection."""
    for name, text in file_contents.items():
        (data_dir / name).write_bytes(text.encode())
    with spark_settings(spark, SMALL_PARTITION_CONF):
        collections = scan_feature_collections(spark, str(data_dir))
    features = collections.features.orderBy("place").collect()
    return {
        Path(file).name: (
            (crs, [json.loads(f.feature) for f in features if f.file == file])
            if is_collection
            else None
        )
        for file, crs, is_collection in collections.files.select(
            "file", "crs", "is_collection"
        ).collect()
    }


def test_features_match_json_parser_regardless_of_split_boundaries(spark, tmp_path):
    rng = random.Random(1)
    tokens = [
        "{",
        "}",
        "},",
        '"',
        "\\",
        '\\"',
        "[",
        "]",
        '"features": [',
        "\n",
        "é",
        "😀",
        " ",
    ]
    features = [
        as_feature({"name": "".join(rng.choices(tokens, k=9)), "more": {"a": [{}]}})
        for _ in range(60)
    ]
    # These two features each span several input splits: one with no braces in them, the other with only braces.
    features[20] = as_feature({"geom": [[ring(*((n, n * n) for n in range(600)))]]})
    features[40] = as_feature({"name": "{{}" * 4_000})
    collection = {
        "name": "a}{b",
        "features": features,
        "crs": {"properties": {"name": "EPSG:3763"}},
        "x": [{}, {}, "}"],
    }
    file_contents = {
        "indented": json.dumps(collection, indent=1, ensure_ascii=False),
        "one_line": json.dumps(
            dict(reversed(collection.items())), separators=(",", ":")
        ),
        "marked": "\N{ZERO WIDTH NO-BREAK SPACE} "
        + json.dumps(collection, indent="\t").replace("\n", "\r\n")
        + "\r\n",
    }
    assert scan_collections_by_file(spark, tmp_path, file_contents) == dict.fromkeys(
        file_contents, ("EPSG:3763", features)
    )


def test_parses_irregular_formatting_and_detects_malformed_files(spark, tmp_path):
    valid = {
        "two_on_a_line": f"{A},\n{B},{C}{COLLECTION_FOOTER}",
        "one_on_two_lines": f"{A},\n{B[:-1]}\n}},\n{C}{COLLECTION_FOOTER}",
        "closed_on_the_last_line": f"{A},\n{B},\n{C}]}}",
        "a_second_list": f'{A},\n{B},\n{C}\n],\n"withdrawn": [\n{A},{B}{COLLECTION_FOOTER}',
    }
    malformed = {
        "file_cut_off": f"{A},\n{B},\n",
        "last_brace_missing": f"{A},\n{B}]",
        "line_cut_off": f"{A},\n{B[:30]}\n{C}{COLLECTION_FOOTER}",
        "comma_missing": f"{A}\n{B}{COLLECTION_FOOTER}",
        "comma_too_many": f"{A},\n{B},{COLLECTION_FOOTER}",
        "two_documents": f"{A}{COLLECTION_FOOTER}{COLLECTION_HEADER}{B}{COLLECTION_FOOTER}",
    }
    edge_cases = {
        "empty": '{"features":[]}',
        "stray": f'{{"features":[null,{A}],"crs":null}}',
        "lines": f"{A}\n{B}\n",
    }
    a, b, c = map(json.loads, (A, B, C))
    assert scan_collections_by_file(
        spark,
        tmp_path,
        {name: COLLECTION_HEADER + body for name, body in (valid | malformed).items()}
        | edge_cases,
    ) == {
        **dict.fromkeys(valid, (CRS_NAME, [a, b, c])),
        **dict.fromkeys([*malformed, "lines"]),
        "empty": (None, []),
        "stray": (None, [None, a]),
    }


def test_indented_geojson_is_split_across_partitions_and_matches_geojsonl(
    spark, tmp_path
):
    raw_feature = '{"properties": {"decnif_num": 123456789.0, "itemid": 1.50}, "geometry": null, "type": "Feature"}'
    lines, indented = (
        [json.dumps(as_feature(r), indent=n) for r in PARCELS * 3] + [raw_feature]
        for n in (None, 2)
    )
    (tmp_path / "lines.geojsonl").write_text("\n".join(lines))
    with spark_settings(spark, SMALL_PARTITION_CONF):
        layer = write_and_scan_layer(
            spark,
            tmp_path,
            COLLECTION_HEADER + ",\n".join(indented) + COLLECTION_FOOTER,
            number_as="n",
        )
        fragments = scan_fragments(spark, str(tmp_path / "parcels.geojson"), "{")
        assert fragments.selectExpr("spark_partition_id()").distinct().count() > 5
    assert layer.count() == len(lines)
    assert rows(layer) == rows(
        scan_spatial_layer(spark, str(tmp_path), "lines", number_as="n")
    )


def test_read_delivered_files_assigns_line_ids_in_file_order(spark, tmp_path):
    features = [json.dumps(as_feature(row), indent=2) for row in PARCELS * 2]
    (tmp_path / "parcels").mkdir()
    file_contents = {
        "a.geojsonl": A,
        "b.geojson": COLLECTION_HEADER + ",".join(features) + COLLECTION_FOOTER,
        "c.geojson": f"{B}\n{C}",
    }
    for name, text in file_contents.items():
        (tmp_path / "parcels" / name).write_text(text)
    with spark_settings(spark, SMALL_PARTITION_CONF):
        lines = (
            read_delivered_files(spark, str(tmp_path), 3763)
            .orderBy("line_id")
            .collect()
        )
    assert [line.line_id for line in lines] == list(range(1, len(features) + 4))
    assert [(line.file_name, line.epsg, line.line_text) for line in lines] == [
        ("a.geojsonl", 3763, A),
        *(("b.geojson", 4326, feature) for feature in features),
        *(("c.geojson", 3763, line) for line in (B, C)),
    ]


def test_malformed_file_raises_even_with_some_valid_features(spark, tmp_path):
    with pytest.raises(MalformedLayerError, match="parcels.geojson"):
        write_and_scan_layer(
            spark, tmp_path / "cut", f"{COLLECTION_HEADER}{A},\n{B},\n"
        )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        write_and_scan_layer(
            spark,
            tmp_path / "mistyped",
            f'{COLLECTION_HEADER}{A},\n{{"type": "Feature", "properties": 7}}{COLLECTION_FOOTER}',
        )
