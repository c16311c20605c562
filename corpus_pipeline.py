"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUT

Each stage reads the full output of the previous one and is written to Parquet before the next starts. All
stages but the last keep the ``documents`` schema. The first stage drops null, empty and very short texts,
and the second drops duplicate rows. Nulls in ``doc_id``, ``lang`` or ``source`` are preserved, extra columns
pass through unchanged, and empty input produces empty output. No stage truncates long texts.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from landbase.llm import jobs
from landbase.llm.frames import with_row_index
from landbase.llm.jaccard_join import drop_near_duplicates
from landbase.llm.markov import RandomnessModel, generate_labelled_samples
from landbase.llm.mixing import Mixture
from landbase.llm.packing import pack_documents, explode_pieces
from landbase.llm.partenum import SimilarityConfig
from landbase.llm.quality import drop_low_quality
from landbase.llm.secret_scan import SecretScanner, redact_secrets
from landbase.session import build_session
from landbase.sources.fingerprints import bind_folder_to_inputs, fingerprint
from landbase.sources.folders import (
    join_path,
    list_committed_folders,
    list_matching_paths,
    resolve_output_folder,
)
from landbase.sources.layers import locate_layer, read_table
from landbase.workspace import working_scope

NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(shingle_words=5, min_percent=80)


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules. Documents exactly at a threshold are kept."""
    return drop_low_quality(docs, jobs.FERTILITY_VOCABULARY)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of exact and near duplicates: the lowest ``doc_id``, or one of the rows tied on it."""
    return drop_near_duplicates(docs, NEAR_DUPLICATE_SIMILARITY)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` of affected documents. Tied or overlapping matches are masked once."""
    scanner = SecretScanner(RandomnessModel.fit(generate_labelled_samples(docs)))
    return redact_secrets(
        docs, scanner, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to meet each source's target, and return them in mixture order.

    Rows with the same id, source and size are counted separately.
    """
    return Mixture.of(docs, jobs.TRAINING_RECIPE).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack the mixture, returning one row per document piece with its position and token ids.

    Documents are packed in stored order, so any long range of ``sequence_id`` preserves the source proportions.
    Ties between fill levels are broken in favour of the fuller one.
    """
    indexed_docs = with_row_index(docs.select("doc_id", "text"), "place")
    sequences = pack_documents(
        indexed_docs, jobs.PACKING_VOCABULARY, jobs.PACKING_END_ID, order="place"
    )
    return explode_pieces(sequences, keep_ids=True)


STAGES = [
    ("quality_rules", keep_quality),
    ("jaccard_join", deduplicate),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the output of the last stage.

    Each stage writes to a numbered subfolder of ``output_dir``. A rerun skips committed stages and retries an
    interrupted one in a new subfolder. Raises ``StaleOutputError`` if the documents or settings have changed.
    """
    folder = resolve_output_folder(spark, output_dir, "corpus_pipeline")
    settings = (
        jobs.FERTILITY_VOCABULARY,
        NEAR_DUPLICATE_SIMILARITY,
        jobs.TRAINING_RECIPE,
        jobs.PACKING_VOCABULARY,
    )
    bind_folder_to_inputs(
        spark,
        folder,
        fingerprint(
            spark, [locate_layer(spark, sf_dir, "documents")[0]], repr(settings)
        ),
    )
    docs = read_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, start=1):
        attempt_glob = f"{number}_{name}.*"
        if not list_committed_folders(spark, folder, attempt_glob):
            path = join_path(
                folder,
                f"{number}_{name}.{len(list_matching_paths(spark, folder, attempt_glob)) + 1}",
            )
            with working_scope(spark):
                writer = stage(spark, docs, sf_dir).write
                writer.option(
                    "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
                ).parquet(path)
        docs = spark.read.parquet(
            join_path(folder, list_committed_folders(spark, folder, attempt_glob)[0])
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder or URI that holds the table 'documents'"
    )
    parser.add_argument("output_dir", help="where to write the result of each stage")
    options = parser.parse_args()
    run(build_session(), options.data_dir, options.output_dir)
