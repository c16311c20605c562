"""Extract the main text of web pages by removing each site's template.

Every element subtree is hashed and counted across the pages of its host, and recurring subtrees are removed.
This detects menus, notices and footers regardless of how they are named. Non-recurring boilerplate, such as
reader comments or the menu of a single-page host, is removed based on its markup.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from landbase.functions.columns import named
from landbase.llm.arrays import split_batches_by_rows
from landbase.llm.html_page import Page, stable_hash
from landbase.llm.main_text import SubtreeFrequency, extract_page_text
from landbase.llm.urls import extract_host
from landbase.operators.skew import broadcast_if_small, lookup_join
from landbase.workspace import materialize_as_table

_PAGE_HASHES_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "page": pa.int64(),
        "article": pa.int64(),
        "subtrees": pa.list_(pa.int64()),
    }
)
_EXTRACTED_TEXT_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
    | dict.fromkeys(("n_chars", "n_template_chars"), pa.int64())
)
_PAGES_PER_BATCH = 256


@dataclass(frozen=True)
class RecurrenceThresholds:
    """Minimum number and share of a host's pages that must contain a subtree for it to count as template.

    A subtree on at least ``ample_pages`` pages qualifies regardless of share, because sections of a large host can
    have their own templates. Articles quote each other and reuse lines, so a subtree inside an article must be
    widespread, and a paragraph in a marked-up article must be site-wide. Pages with the same article count once.
    """

    min_pages: int = 3
    min_share: float = 0.01
    ample_pages: int = 100
    widespread_pages: int = 20
    widespread_share: float = 0.2
    site_wide_pages: int = 5
    site_wide_share: float = 0.8


def learn_templates(
    pages: DataFrame, thresholds: RecurrenceThresholds = RecurrenceThresholds()
) -> DataFrame:
    """Return one row per ``host`` and recurring ``subtree``, with ``n_pages`` and ``spread`` (``SubtreeFrequency``)."""
    return _find_recurring_subtrees(_compute_page_hashes(pages), thresholds)


def extract_main_text(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text``, its ``n_chars`` and the number of template characters removed.

    ``templates`` is the output of ``learn_templates`` for these pages or an earlier crawl. Character references
    are decoded, whitespace within a block is collapsed to a single space, and blocks are joined with newlines.

    Null or empty ``html`` and template-only pages produce empty text. Pages without a URL or host have no template.
    Each input row, including duplicates, produces one output row, so empty input produces empty output. Other columns
    are ignored. Long pages are never truncated. If two blocks tie for the most text, the first is the article.
    """
    return _extract_with_templates(pages, _compute_page_hashes(pages), templates)


def remove_templates(
    pages: DataFrame, thresholds: RecurrenceThresholds = RecurrenceThresholds()
) -> DataFrame:
    """Learn templates from ``pages`` and apply them as in ``extract_main_text``, hashing the pages only once."""
    page_hashes = materialize_as_table(_compute_page_hashes(pages))
    return _extract_with_templates(
        pages, page_hashes, _find_recurring_subtrees(page_hashes, thresholds)
    )


def _with_host(pages: DataFrame) -> DataFrame:
    url = "make_valid_utf8(url)"
    html = "coalesce(make_valid_utf8(html), '')"
    pages = pages.select(
        *named(page_id="bigint(page_id)", url=url, host=extract_host(url), html=html)
    )
    return pages.withColumn("page", xxhash64("host", "html"))


def _compute_page_hashes(pages: DataFrame) -> DataFrame:
    pages_with_host = (
        _with_host(pages).where("host IS NOT NULL").select("host", "page", "html")
    )
    return pages_with_host.mapInArrow(
        _hash_pages, from_arrow_schema(_PAGE_HASHES_SCHEMA)
    )


def _find_recurring_subtrees(
    page_hashes: DataFrame, thresholds: RecurrenceThresholds
) -> DataFrame:
    distinct_articles = materialize_as_table(
        page_hashes.groupBy("host", "article").agg(F.max("subtrees").alias("subtrees"))
    )
    host_counts = distinct_articles.groupBy("host").agg(*named(host_pages="count(*)"))
    subtree_counts = (
        distinct_articles.select("host", explode("subtrees").alias("subtree"))
        .groupBy("host", "subtree")
        .count()
    )
    recurring = lookup_join(
        subtree_counts.where(f"count >= {thresholds.min_pages}"), host_counts, ["host"]
    ).where(
        f"count >= least({thresholds.ample_pages}, {thresholds.min_share} * host_pages)"
    )
    frequency_expr = f"""CASE
        WHEN count >= greatest({thresholds.site_wide_pages}, {thresholds.site_wide_share} * host_pages)
            THEN {SubtreeFrequency.SITE_WIDE}
        WHEN count >= greatest({thresholds.widespread_pages}, {thresholds.widespread_share} * host_pages)
            THEN {SubtreeFrequency.WIDESPREAD}
        ELSE {SubtreeFrequency.RECURRING} END"""
    return recurring.select(
        "host", "subtree", *named(n_pages="count", spread=frequency_expr)
    )


def _extract_with_templates(
    pages: DataFrame, page_hashes: DataFrame, templates: DataFrame
) -> DataFrame:
    """Extract text, joining each page to only the template subtrees it contains so templates can be any size."""
    templates = broadcast_if_small(
        materialize_as_table(templates), "64 + 2 * octet_length(host)"
    )
    subtrees = page_hashes.select("host", "page", explode("subtrees").alias("subtree"))
    matches_by_page = lookup_join(
        subtrees, templates, ["host", "subtree"], "inner"
    ).groupBy("page")
    page_templates = matches_by_page.agg(
        *named(own="collect_set(struct(subtree, spread))")
    ).select("page", "own.subtree", "own.spread")
    page_templates = broadcast_if_small(
        materialize_as_table(page_templates), "64 + 12 * size(subtree)"
    )
    return lookup_join(_with_host(pages), page_templates, ["page"]).mapInArrow(
        _extract_pages, from_arrow_schema(_EXTRACTED_TEXT_SCHEMA)
    )


def _hash_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_rows(batches, _PAGES_PER_BATCH):
        article_hashes, subtree_hashes = [], []
        for page in map(Page.of, batch["html"].to_pylist()):
            article_hashes.append(stable_hash(extract_page_text(page, {})[0]))
            subtree_hashes.append(sorted(page.digests()))
        yield pa.record_batch(
            [batch["host"], batch["page"], article_hashes, subtree_hashes],
            schema=_PAGE_HASHES_SCHEMA,
        )


def _extract_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_rows(batches, _PAGES_PER_BATCH):
        rows = zip(
            *(batch[name].to_pylist() for name in ("html", "subtree", "spread")),
            strict=True,
        )
        extracted = [
            extract_page_text(
                Page.of(html), dict(zip(subtrees or (), frequencies or (), strict=True))
            )
            for html, subtrees, frequencies in rows
        ]
        texts, n_template_chars = map(list, zip(*extracted, strict=True))
        columns = [
            batch["page_id"],
            batch["url"],
            texts,
            [len(text) for text in texts],
            n_template_chars,
        ]
        yield pa.record_batch(columns, schema=_EXTRACTED_TEXT_SCHEMA)
