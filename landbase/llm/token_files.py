"""Parquet storage for a tokenised corpus, laid out for predicate pushdown and column pruning.

``tokens`` has one file (shard) per ``doc_id`` range and one row per document, with its token ids in a
list column. Rows are sorted within and across files, so row group statistics and page indexes can locate
a document or token position directly, and queries on sizes never read the ids. ``manifest`` has one row
per shard, with the shard's offset in the global token stream. It is written last, so a directory without
it is incomplete.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from landbase.functions.columns import named
from landbase.llm.arrays import to_arrow_lists, split_batches_by_bytes
from landbase.llm.frames import select_texts
from landbase.llm.vocabulary import Vocabulary
from landbase.operators.skew import broadcast_if_small
from landbase.sources.folders import join_path

_TOKEN_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("shard", pa.int32()),
        ("start_in_shard", pa.int64()),
        ("end_in_shard", pa.int64()),
        ("n_tokens", pa.int64()),
        ("token_ids", pa.list_(pa.field("element", pa.int32(), nullable=False))),
    ]
)
_LEGACY_PARQUET_FORMAT_SETTING = "spark.sql.parquet.writeLegacyFormat"
_MANIFEST_ROW_BYTES = 64


@dataclass(frozen=True)
class ParquetLayout:
    """Parquet encoding settings, and the row group and page sizes that control data skipping.

    ``dictionary`` bit-packs each id into as few bits as the vocabulary needs. ``delta`` stores differences
    between consecutive ids, and its pages can be decoded without fetching a dictionary first.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    rows_per_page: int = 128
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str | int | bool]:
        """Return the options for Spark's Parquet writer, which always adds column and offset indexes."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"The encoding is 'dictionary' or 'delta', not {self.encoding!r}"
            )
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.array": self.encoding == "dictionary",
            "parquet.column.statistics.enabled#token_ids.array": False,
            "parquet.size.statistics.enabled": False,
            "parquet.compression.codec.zstd.level": 1,
            "parquet.dictionary.page.size": 4 << 20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.rows_per_page,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.rows_per_page,
        }


def write_token_files(
    docs_df: DataFrame,
    output_dir: str,
    vocabulary: Vocabulary,
    end_id: int,
    layout: ParquetLayout = ParquetLayout(),
    n_files: int | None = None,
) -> TokenFiles:
    """Tokenise ``text``, append ``end_id`` to each document, and write the result sorted by ``doc_id``.

    If ``n_files`` is not set, Spark picks the partition count as for any shuffle. The write fails if
    ``output_dir`` already contains output.

    A null or empty text yields only ``end_id``. Every row is written: null ``doc_id`` values sort first,
    and ties on ``doc_id`` are broken by a hash of the text. Other columns are ignored, and empty input
    produces files with no rows. A very long text stays in one row, and its page grows to fit.
    """
    spark = docs_df.sparkSession
    options = layout.writer_options()
    get_encoder = vocabulary.on_executors(spark)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_offset = 0
        for batch in split_batches_by_bytes(batches):
            ids, offsets = get_encoder().encode(batch["text"], end_id)
            span_columns = [
                batch_offset + offsets[:-1],
                batch_offset + offsets[1:],
                np.diff(offsets),
            ]
            yield pa.record_batch(
                [
                    batch["doc_id"],
                    batch["shard"],
                    *span_columns,
                    to_arrow_lists(ids, offsets),
                ],
                schema=_TOKEN_SCHEMA,
            )
            batch_offset += len(ids)

    sort_keys = ["doc_id", xxhash64("text")]
    # Duplicate rows are interchangeable, so the source partition id can act as a salt to spread them across files.
    texts_df = select_texts(docs_df).withColumn("origin", spark_partition_id())
    partitioned_df = texts_df.repartitionByRange(
        *([n_files] if n_files else []), *sort_keys, "origin"
    ).drop("origin")
    sharded_df = partitioned_df.sortWithinPartitions(*sort_keys).withColumn(
        "shard", spark_partition_id()
    )
    with _use_legacy_list_format(
        sharded_df.mapInArrow(tokenize, from_arrow_schema(_TOKEN_SCHEMA))
    ) as tokenized_df:
        tokenized_df.write.options(**options).parquet(join_path(output_dir, "tokens"))

    token_files = TokenFiles(spark, output_dir)
    shard_stats = named(
        first_doc_id="min(doc_id)",
        last_doc_id="max(doc_id)",
        n_docs="count(*)",
        n_tokens="sum(n_tokens)",
    )
    shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    manifest_df = (
        token_files.rows()
        .groupBy("shard")
        .agg(*shard_stats)
        .withColumn("shard_start", shard_start)
    )
    manifest_df.write.parquet(join_path(output_dir, "manifest"))
    return token_files


@dataclass(frozen=True)
class TokenFiles:
    """Reader for a directory written by ``write_token_files``."""

    spark: SparkSession
    folder: str

    def rows(self) -> DataFrame:
        """Return the rows as stored, with token offsets relative to the start of their shard."""
        return self.spark.read.schema(from_arrow_schema(_TOKEN_SCHEMA)).parquet(
            join_path(self.folder, "tokens")
        )

    def manifest(self) -> DataFrame:
        """Return each shard's ``doc_id`` range, document and token counts, and global token offset."""
        return self.spark.read.parquet(join_path(self.folder, "manifest"))

    def documents(self) -> DataFrame:
        """Return ``doc_id``, the global ``start`` offset, ``n_tokens`` and ``token_ids`` for every document.

        A filter on ``doc_id`` skips files, row groups and pages. ``token_ids`` is read only if selected.
        """
        return self._placed(self.rows())

    def between(self, start: int, stop: int) -> DataFrame:
        """Return ``documents`` sliced to the global token range ``[start, stop)``."""
        overlapping_shards_df = self.manifest().where(
            f"shard_start < {stop} AND shard_start + n_tokens > {start}"
        )
        first, last = overlapping_shards_df.selectExpr(
            "min((shard, shard_start))", "max((shard, shard_start))"
        ).first()
        if first is None or start >= stop:
            return self.documents().limit(0)
        in_range_df = self.rows().where(
            f"(shard > {first.shard} OR shard = {first.shard} AND end_in_shard > {start - first.shard_start})"
            f" AND (shard < {last.shard} OR shard = {last.shard} AND start_in_shard < {stop - last.shard_start})"
        )
        slice_start = f"greatest(start, {start})"
        length = f"least(start + n_tokens, {stop}) - {slice_start}"
        sliced_columns = named(
            start=slice_start,
            n_tokens=length,
            token_ids=f"slice(token_ids, {slice_start} - start + 1, {length})",
        )
        return self._placed(in_range_df).select("doc_id", *sliced_columns)

    def _placed(self, rows_df: DataFrame) -> DataFrame:
        shard_offsets_df = broadcast_if_small(
            self.manifest().select("shard", "shard_start"), _MANIFEST_ROW_BYTES
        )
        joined_df = rows_df.join(shard_offsets_df, "shard")
        return joined_df.select(
            "doc_id",
            *named(start="shard_start + start_in_shard"),
            "n_tokens",
            "token_ids",
        )


@contextmanager
def _use_legacy_list_format(table: DataFrame) -> Iterator[DataFrame]:
    """Yield ``table`` in a separate session that writes Parquet lists in the legacy format.

    The legacy format stores a list as one repeated field; the standard group per element doubles the work.
    This is a session config rather than a writer option, so it must be isolated from the caller's other writes.
    """
    spark = table.sparkSession
    view_name = f"tokens_{uuid.uuid4().hex}"
    write_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - write_session.conf.getAll.items():
        if write_session.conf.isModifiable(name) or not name.startswith("spark."):
            write_session.conf.set(name, value)
    write_session.conf.set(_LEGACY_PARQUET_FORMAT_SETTING, "true")
    table.createGlobalTempView(view_name)
    try:
        yield write_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
