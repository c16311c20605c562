"""Test the pipeline end to end on a synthetic corpus with low-quality texts, duplicates and fake secrets."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from landbase.llm import jobs
from landbase.llm.frames import with_row_index
from landbase.sources.fingerprints import StaleOutputError
from landbase.workspace import shared_folder
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_df,
    generate_prose,
    records,
    token_ids,
    with_conflicting_columns,
    words_of,
)
from tests.support.settings import spark_settings
from tests.support.stops import InjectedFailure, inject_failure

SECRET_KEY = "5e884898da28047151d0e56f8dc6292773603d0d"


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean_rows = [(seed, generate_prose(seed, 150)) for seed in range(60)] + [
        (60, generate_prose(60, 9_000)),
        (None, generate_prose(61, 150)),
    ]
    secret_row = (
        70,
        f'{generate_prose(70, 150)} token = "{SECRET_KEY}" {generate_prose(71, 150)}',
    )
    duplicate_rows = [
        clean_rows[1],
        (80, clean_rows[2][1]),
        (81, f"{clean_rows[3][1]} one more line"),
    ]
    low_quality_rows = [
        *enumerate(EDGE_CASE_TEXTS[:5], 90),
        (98, "again " * 100),
        (99, generate_prose(99, 150).replace(" ", "### ")),
    ]
    input_rows = [
        (
            doc_id,
            text,
            "en" if i % 7 else None,
            ["a", "b", None][i % 3],
            text and len(text) or None,
        )
        for i, (doc_id, text) in enumerate(
            [*clean_rows, secret_row, *duplicate_rows, *low_quality_rows]
        )
    ]
    docs = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, input_rows), "kept", "size", "secrets"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    pieces = records(corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")))
    stages = [
        pq.read_table(stage_dir)
        for stage_dir in sorted(Path(tmp_path, "out").glob("[0-9]*"))
    ]
    assert [stage.column_names for stage in stages[:-1]] == [docs.columns] * 4
    filtered, deduplicated, masked, mixed = (stage.to_pylist() for stage in stages[:-1])

    assert Counter((row["doc_id"], row["text"]) for row in filtered) == Counter(
        [*clean_rows, secret_row, *duplicate_rows]
    )
    assert Counter((row["doc_id"], row["text"]) for row in deduplicated) == Counter(
        [*clean_rows, secret_row]
    )
    expected_texts = dict(
        [*clean_rows, (70, secret_row[1].replace(SECRET_KEY, "[SECRET]"))]
    )
    assert {row["doc_id"]: row["text"] for row in masked} == expected_texts
    assert all(row["n_chars"] == len(row["text"]) for row in masked) and all(
        row in masked for row in mixed
    )

    copy_counts = Counter(row["doc_id"] for row in mixed)
    assert set(copy_counts.values()) == {1, 2}
    assert sum(len(words_of(row["text"])) for row in mixed) > sum(
        len(words_of(text)) for text in expected_texts.values()
    )
    token_counts = Counter(
        (piece["doc_id"], *token)
        for piece in pieces
        for token in enumerate(
            np.frombuffer(piece["token_ids"], "<u4").tolist(), piece["start"]
        )
    )
    expected_ids = {
        doc_id: [*token_ids(jobs.PACKING_VOCABULARY.path, text), 2]
        for doc_id, text in expected_texts.items()
    }
    assert token_counts == Counter(
        (row["doc_id"], *token)
        for row in mixed
        for token in enumerate(expected_ids[row["doc_id"]])
    )


def test_source_proportions_hold_in_every_sequence_bucket(spark, tmp_path):
    input_rows = [
        (n, generate_prose(n, 100 + n % 200), "en", "abc"[n % 3], None)
        for n in range(3_000)
    ]
    mixed = corpus_pipeline.mix_sources(
        spark, create_df(spark, DOCUMENTS_SCHEMA, input_rows), ""
    )
    with spark_settings(spark, {"spark.sql.files.maxRecordsPerFile": "700"}):
        mixed.write.parquet(str(tmp_path / "mix"))
    pieces = (
        corpus_pipeline.pack(spark, spark.read.parquet(str(tmp_path / "mix")), "")
        .drop("token_ids")
        .toPandas()
    )

    bucket = (
        pieces.sequence_id.rank(method="dense").sub(1)
        * 12
        // pieces.sequence_id.nunique()
    )
    token_counts = pieces.groupby([bucket, pieces.doc_id % 3])["length"].sum().unstack()
    # Each bucket spans 36 schedule blocks, and a source may deviate from its target by two blocks.
    assert (
        np.abs(
            token_counts.div(token_counts.sum(axis=1), axis=0)
            - np.array([12, 10, 5]) / 27
        ).max(axis=None)
        < 2 / 36
    )
    mixed_doc_ids = (
        pq.read_table(tmp_path / "mix")["doc_id"].to_pandas().drop_duplicates().tolist()
    )
    assert (
        np.corrcoef(
            bucket.groupby(pieces.doc_id).min()[mixed_doc_ids],
            range(len(mixed_doc_ids)),
        )[0, 1]
        > 0.9
    )


def test_row_index_follows_write_order_when_larger_files_are_read_first(
    spark, tmp_path
):
    for file_index, (start, end) in enumerate([(0, 10), (10, 5_000), (5_000, 5_300)]):
        pq.write_table(
            spark.range(start, end).toArrow(),
            tmp_path / f"part-{file_index + 8}.parquet",
            row_group_size=500,
        )
    with spark_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "8k",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        for df in (
            spark.read.parquet(str(tmp_path)),
            spark.range(5_300, numPartitions=7),
        ):
            assert with_row_index(df, "place").where("place = id").count() == 5_300


def test_rerun_skips_completed_stages_and_rejects_changed_input(spark, tmp_path):
    docs = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, generate_prose(n, 100), "en", "a", None) for n in range(20)],
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    output_dir = tmp_path / "out"
    initial_temp_tables = set(Path(shared_folder(spark)).glob("*/table-*"))
    with inject_failure(corpus_pipeline, "pack_documents", call=1), pytest.raises(
        InjectedFailure
    ):
        corpus_pipeline.run(spark, str(tmp_path), str(output_dir))
    completed_files = set(output_dir.glob("[1-4]*/*"))
    (output_dir / "5_packing.1").mkdir()
    (output_dir / "5_packing.1/part-0.parquet").write_text("cut off")

    with inject_failure(corpus_pipeline, "drop_low_quality", call=1):
        pieces = corpus_pipeline.run(spark, str(tmp_path), str(output_dir))
    assert (
        pieces.select("doc_id").distinct().count() == 20
        and set(output_dir.glob("[1-4]*/*")) == completed_files
    )
    assert set(Path(shared_folder(spark)).glob("*/table-*")) == initial_temp_tables
    docs.write.parquet(str(tmp_path / "documents.parquet"), mode="append")
    with pytest.raises(StaleOutputError):
        corpus_pipeline.run(spark, str(tmp_path), str(output_dir))


def test_empty_input_returns_no_rows(spark, tmp_path):
    create_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert records(corpus_pipeline.run(spark, str(tmp_path))) == []
