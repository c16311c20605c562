"""Test that multiline records are reassembled in the partitions that read them, using synthetic files."""

from __future__ import annotations

import csv
import json
import random

import pytest

from landbase.functions.shape_formats import from_wkt
from landbase.operators.skew import BROADCAST_BYTES_SETTING
from landbase.sources.layers import scan_attribute_layer
from tests.support.exports import as_feature
from tests.support.settings import spark_settings
from tests.support.traffic import measure_shuffle_bytes

FILE_FORMATS = ["geojson", "csv"]
SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "4k",
    "spark.sql.files.openCostInBytes": "0",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    BROADCAST_BYTES_SETTING: "0",
}


def write_names(folder, file_format: str, n_names: int) -> list[str]:
    rng = random.Random(3)
    special_chars = ["{", "}", '"', "\\", "\n", ",", "é"]
    names = [
        f"{n}\n{''.join(rng.choices(special_chars, k=4))}{rng.randbytes(50).hex()}"
        for n in range(n_names)
    ]
    with (folder / f"parcels.{file_format}").open(
        "w", encoding="utf-8", newline=""
    ) as file:
        if file_format == "csv":
            csv.writer(file).writerows([("key", "name"), *enumerate(names)])
        else:
            json.dump(
                {"features": [as_feature({"name": name}) for name in names]},
                file,
                indent=2,
            )
    return names


def read_names(spark, folder) -> list[str]:
    return sorted(
        scan_attribute_layer(spark, str(folder), "parcels")
        .toArrow()["name"]
        .to_pylist()
    )


@pytest.mark.parametrize("form", FILE_FORMATS)
def test_layer_text_is_not_shuffled(spark, tmp_path, form):
    names = write_names(tmp_path, form, 3_000)
    actual = []
    assert measure_shuffle_bytes(
        spark, lambda: actual.extend(read_names(spark, tmp_path))
    ) < 10 * len(names)
    assert actual == sorted(names)


@pytest.mark.parametrize("form", FILE_FORMATS)
def test_records_are_reassembled_across_batches_with_broadcast_disabled(
    spark, tmp_path, form
):
    names = write_names(tmp_path, form, 100)
    with spark_settings(spark, SMALL_PARTITION_CONF):
        assert read_names(spark, tmp_path) == sorted(names)


def test_canonical_and_lowercase_wkt_parse_identically(spark):
    vertices = "-0.0 0,-12.345678901234567 123456789012345, 0.1 -0.25"
    wkts = [
        f"POLYGON (({vertices}), ({vertices}))",
        f"MULTIPOLYGON ((({vertices})),(({vertices}),(1 2)))",
    ]
    df = spark.createDataFrame(
        [(wkt, wkt.lower()) for wkt in [*wkts, "POLYGON ((-0 007))"]], ["a", "b"]
    )
    for canonical_geom, lowercase_geom in df.select(
        from_wkt("a"), from_wkt("b")
    ).collect():
        assert canonical_geom and repr(canonical_geom) == repr(lowercase_geom)
