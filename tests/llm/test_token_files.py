"""Test that token files round-trip exactly and their Parquet layout supports selective reads."""

from __future__ import annotations

import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter, SparkSession

from landbase.llm import jobs
from landbase.llm.token_files import ParquetLayout, TokenFiles, write_token_files
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_prose,
    records,
    read_table_rows,
    token_ids,
    with_conflicting_columns,
)
from tests.support.settings import spark_settings

VOCABULARY = jobs.EXPORT_VOCABULARY
ROWS = (
    make_edge_case_rows()
    + [(1000 - seed, generate_prose(seed, 200)) for seed in range(300)]
    + [(-5, "negative id")]
)


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def written(request, spark, tmp_path_factory) -> tuple[str, TokenFiles]:
    layout = ParquetLayout(
        request.param, row_group_bytes=20_000, page_bytes=4_000, rows_per_page=8
    )
    docs_df = with_conflicting_columns(
        documents(spark, ROWS), "shard", "start", "token_ids"
    ).repartition(4)
    output_dir = str(tmp_path_factory.mktemp("tokens"))
    return request.param, write_token_files(
        docs_df, output_dir, VOCABULARY, 0, layout, n_files=3
    )


def test_round_trips_in_doc_id_order(written):
    actual = sorted(records(written[1].documents()), key=lambda row: row["start"])
    assert [row["start"] for row in actual] == np.cumsum(
        [0] + [row["n_tokens"] for row in actual[:-1]]
    ).tolist()
    assert [row["doc_id"] for row in actual] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in ROWS if doc_id is not None),
    ]
    expected = [
        (doc_id, [*token_ids(VOCABULARY.path, text), 0]) for doc_id, text in ROWS
    ]
    assert sorted(
        ((row["doc_id"], row["token_ids"]) for row in actual), key=str
    ) == sorted(expected, key=str)


def test_files_have_expected_encoding_row_groups_and_page_indexes(written):
    encoding, files = written
    paths = sorted(Path(files.folder, "tokens").glob("*.parquet"))
    row_groups = [
        meta.row_group(n)
        for meta in map(pq.read_metadata, paths)
        for n in range(meta.num_row_groups)
    ]
    assert len(paths) == 3 < len(row_groups)
    token_id_columns = [group.column(5) for group in row_groups]
    assert all(column.has_offset_index for column in token_id_columns) and all(
        g.column(0).has_column_index for g in row_groups
    )
    expected_encoding = {
        "dictionary": "RLE_DICTIONARY",
        "delta": "DELTA_BINARY_PACKED",
    }[encoding]
    assert any(expected_encoding in column.encodings for column in token_id_columns)
    bounds = [
        bound
        for g in row_groups
        for bound in (g.column(0).statistics.min, g.column(0).statistics.max)
    ]
    assert bounds == sorted(bounds)


def test_reads_arbitrary_token_ranges(written):
    files = written[1]

    def collect_tokens(df) -> list[int]:
        return [
            token
            for row in sorted(records(df), key=lambda row: row["start"])
            for token in row["token_ids"]
        ]

    all_tokens = collect_tokens(files.documents())
    for start, stop in [
        (0, 1),
        (1_000, len(all_tokens) - 1_000),
        (len(all_tokens) - 3, len(all_tokens) + 9),
        (9, 9),
    ]:
        assert collect_tokens(files.between(start, stop)) == all_tokens[start:stop]


def test_size_query_prunes_token_ids_and_pushes_down_filter(written):
    plan = get_physical_plan(
        written[1].documents().where("doc_id = 900").select("start", "n_tokens")
    )
    assert "token_ids" not in plan and "EqualTo(doc_id,900)" in plan


def test_distributes_duplicate_rows_evenly_across_files(spark, tmp_path):
    duplicates_df = spark.range(600, numPartitions=12).selectExpr(
        "7 AS doc_id", "'same' AS text"
    )
    files = write_token_files(duplicates_df, str(tmp_path), VOCABULARY, 0, n_files=3)
    assert [row["n_docs"] for row in records(files.manifest())] == [200, 200, 200]
    assert sorted(row["start"] for row in records(files.documents())) == list(
        range(0, 1_200, 2)
    )


def test_write_respects_session_config_without_modifying_it(
    spark, tmp_path, monkeypatch
):
    legacy_format_values = set()
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer: DataFrameWriter, path: str) -> None:
        legacy_format_values.add(spark.conf.get("spark.sql.parquet.writeLegacyFormat"))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with spark_settings(spark, shuffle_conf):
        files = write_token_files(documents(spark, ROWS), str(tmp_path), VOCABULARY, 0)
    assert legacy_format_values == {"false"} and files.manifest().count() == 5
    assert (
        SparkSession.getActiveSession().conf.get("spark.sql.parquet.writeLegacyFormat")
        == "false"
    )


def test_does_not_overwrite_existing_files(spark, written):
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents(spark, []), written[1].folder, VOCABULARY, 0)


def test_empty_input_writes_no_rows(spark, tmp_path):
    files = write_token_files(documents(spark, []), str(tmp_path), VOCABULARY, 0)
    assert records(files.documents()) == records(files.between(0, 10)) == []


def test_job_returns_offsets_and_checksums(spark, sample_zone):
    expected, offset = [], 0
    for row in sorted(
        read_table_rows(sample_zone, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array([*token_ids(VOCABULARY.path, row["text"]), 0], "<u4")
        expected.append(
            {
                "doc_id": row["doc_id"],
                "start": offset,
                "n_tokens": len(ids),
                "ids_crc32": zlib.crc32(ids),
            }
        )
        offset += len(ids)
    assert (
        sorted(
            records(jobs.export_token_files(spark, sample_zone)),
            key=lambda row: row["doc_id"],
        )
        == expected
    )
