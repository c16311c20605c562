"""Test helpers and small corpora. All text is synthetic."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  two  spaces   and\ttabs \n\n end ",
    "no break     spaces\u0085 here 　",
    "İstanbul ΟΔΟΣ Straße é ́ it's 'll 12 345",
    "😀 emoji 👩‍👩‍👧 and 東京都 and \x00 nul ﻿",
    "tilde ~ alone ~~ and a~b ▁ 1 ~",
    "spelt <|endoftext|> out <s> </s>",
]


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return create_df(spark, "doc_id bigint, text string", rows)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's intermediate and output columns."""
    return df.withColumns(
        {name: lit("extra") for name in ("row", "count", "odd name", *names)}
    )


def generate_prose(seed: int, n_words: int) -> str:
    """Generate words from random syllables, with occasional full stops and line breaks."""
    rng = random.Random(seed)
    syllables = (
        "the an er in on re at en nd ti es or ing tion ly ble st ou ea ha".split()
    )
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [40, 3, 1])[0] for word in words
    ).strip()


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering edge-case texts, a very long text, a duplicate row, an ID with two texts, and null IDs."""
    extra_rows = [
        (50, generate_prose(50, 60_000)),
        (51, generate_prose(51, 40)),
        (51, generate_prose(51, 40)),
        (52, generate_prose(52, 30)),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *extra_rows,
        (52, generate_prose(53, 30)),
        (None, generate_prose(54, 25)),
        (None, None),
    ]


def words_of(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def tokenizer(name: str) -> Tokenizer:
    """Load a tokenizer from ``TOKENIZER_DIR`` using the ``tokenizers`` library."""
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def token_ids(name: str, text: str | None) -> list[int]:
    """Return reference token IDs by encoding the full text directly with ``tokenizers``."""
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dictionaries."""
    return df.toArrow().to_pylist()


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    """Read a Parquet table from the data directory as a list of dictionaries."""
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def run_duckdb_sql(statement: str, documents: pa.Table) -> pa.Table:
    """Run DuckDB SQL over a table of documents."""
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.register("documents", documents)
        return connection.sql(statement).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
