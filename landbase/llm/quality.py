"""Quality filters: two fixed thresholds, plus tolerance bands on how well a public vocabulary tokenises a text.

Low-quality text shows up in token statistics. All-caps text, symbols and mojibake split into short tokens
or raw bytes, while lists and repetitive text reuse a few tokens. Typical values depend on the language,
so bands are fitted per language over all of its documents. Exact and near duplicates are removed before
fitting, so that a heavily duplicated text cannot skew the bands.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from landbase.functions.columns import to_column_map, named
from landbase.llm.frames import unpack_row, pack_row
from landbase.llm.text_measures import (
    MINHASH_BAND_COLUMNS,
    METRIC_TYPES,
    compute_text_metrics,
)
from landbase.llm.vocabulary import Vocabulary
from landbase.operators.skew import broadcast_if_small, lookup_join
from landbase.workspace import materialize_as_table

_BANDED_METRICS = ("chars_per_token", "fallback_share", "token_entropy")

# A normal distribution's quartiles lie this many standard deviations from its median.
_MAD_PER_SIGMA = 0.6745
_BAND_ROW_BYTES = "128 + octet_length(band)"


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A band extends ``sigmas`` robust standard deviations from its group's median.

    The ``least_*_reach`` fields set a minimum half-width, so that a low-variance group does not reject all
    other texts. Short texts and small groups have more sampling noise, so the variance that a band allows
    doubles at ``steady_tokens`` tokens, and again at ``steady_documents`` documents.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    min_token_entropy: float = 0.3
    sigmas: float = 4.0
    least_chars_per_token_reach: float = 0.15
    least_fallback_reach: float = 0.05
    least_entropy_reach: float = 0.033
    steady_tokens: int = 100
    steady_documents: int = 10


def evaluate_quality(
    docs: DataFrame,
    vocabulary: Vocabulary,
    rules: QualityRules = QualityRules(),
    bands: DataFrame | None = None,
    keep_text: bool = True,
) -> DataFrame:
    """Add the ``compute_text_metrics`` columns, ``base_failed``, ``kept`` and the rejection ``reason``.

    ``base_failed`` flags texts with too few words or too many repeated words. The rest are checked against
    the bands for their ``lang``, or for their script if ``lang`` is null or missing. Characters per token
    must lie within the band; byte fallback has only an upper bound, and entropy only a lower bound.
    Pass ``bands`` from ``fit_bands`` on another corpus to use those instead of fitting on this one; groups
    missing from them are checked against the fixed thresholds only.

    A null or empty text has no words and fails, and long texts are measured in full. Rows are evaluated
    independently, so duplicates get the same result. Band limits are inclusive. Empty input gives empty output.
    Existing columns named like an output column are overwritten. ``keep_text=False`` drops the ``text``
    column, which avoids materialising it between the two passes.
    """
    metrics = _compute_metrics(docs, vocabulary, rules, keep_text)
    bands = materialize_as_table(
        _compute_bands(metrics, rules) if bands is None else bands
    )
    with_bands = lookup_join(
        metrics, broadcast_if_small(bands, _BAND_ROW_BYTES), ["band"]
    )

    def deviation_expr(metric: str) -> str:
        widening_factor = f"sqrt(1 + {rules.steady_tokens} / greatest(n_tokens, 1))"
        return f"try_divide({metric} - {metric}_median, {metric}_reach * {widening_factor})"

    reason_expr = f"""CASE
        WHEN n_words < {rules.min_words} THEN 'few_words'
        WHEN base_failed THEN 'repeated_words'
        WHEN {deviation_expr("fallback_share")} > 1 THEN 'byte_fallback'
        WHEN abs({deviation_expr("chars_per_token")}) > 1 THEN 'chars_per_token'
        WHEN {deviation_expr("token_entropy")} < -1 OR token_entropy < {rules.min_token_entropy} THEN 'token_entropy'
    END"""
    output_columns = {name: name for name in (*METRIC_TYPES, "base_failed")}
    return unpack_row(
        with_bands.withColumns(to_column_map(reason=reason_expr)),
        **output_columns,
        kept="isnull(reason)",
        reason="reason",
    )


def drop_low_quality(
    docs: DataFrame, vocabulary: Vocabulary, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with their original columns unchanged."""
    packed = docs.select(
        pack_row().alias("document"), "text", *named(lang=_language_expr(docs))
    )
    return (
        evaluate_quality(packed, vocabulary, rules, keep_text=False)
        .where("kept")
        .select("document.*")
    )


def fit_bands(
    docs: DataFrame, vocabulary: Vocabulary, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return one row per language or script, with each metric's median and band half-width (``*_reach``).

    ``n_documents`` is the document count after deduplication.
    """
    return _compute_bands(
        _compute_metrics(docs, vocabulary, rules, keep_text=False), rules
    )


def _language_expr(docs: DataFrame) -> str:
    return "string(lang)" if "lang" in docs.columns else "string(NULL)"


def _compute_metrics(
    docs: DataFrame, vocabulary: Vocabulary, rules: QualityRules, keep_text: bool
) -> DataFrame:
    row_struct = (
        pack_row()
        if keep_text or docs.columns == ["text"]
        else struct("*").dropFields("text")
    )
    metrics = docs.select(
        *named(
            row=row_struct,
            lang=_language_expr(docs),
            found=compute_text_metrics(docs.sparkSession, vocabulary),
        )
    )
    derived_columns = to_column_map(
        band="coalesce('lang:' || lang, 'script:' || script)",
        base_failed=f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words",
    )
    return materialize_as_table(
        metrics.select("row", "lang", "found.*")
        .withColumns(derived_columns)
        .drop("lang")
    )


def _drop_near_duplicates(metrics: DataFrame) -> DataFrame:
    """Keep one row per near-duplicate cluster within each ``band``, regardless of row order.

    Near duplicates missed by one MinHash key are caught by a later one. Each step aggregates map-side
    before its shuffle, so a large cluster does not overload a single task.
    """
    deduplicated = metrics.select(
        "band", struct(*MINHASH_BAND_COLUMNS, *_BANDED_METRICS).alias("found")
    )
    for minhash_key in MINHASH_BAND_COLUMNS:
        deduplicated = deduplicated.groupBy("band", col("found")[minhash_key]).agg(
            F.min("found").alias("found")
        )
    return deduplicated.select("band", "found.*")


def _compute_bands(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    # Rounding limits the cardinality, so exact quartiles need only a small histogram from each task.
    quartile_exprs = {
        name: f"percentile(round({name}, 3), array(0.25, 0.5, 0.75))"
        for name in _BANDED_METRICS
    }
    deduplicated = _drop_near_duplicates(metrics.where("NOT base_failed"))
    group_stats = deduplicated.groupBy("band").agg(
        *named(n_documents="count(*)", **quartile_exprs)
    )
    min_half_widths = {
        "chars_per_token": f"{rules.least_chars_per_token_reach} * chars_per_token[1]",
        "fallback_share": rules.least_fallback_reach,
        "token_entropy": rules.least_entropy_reach,
    }
    band_exprs = {}
    for name, min_half_width in min_half_widths.items():
        # Low-quality text skews one side of the distribution, so estimate the spread from the narrower side.
        sigma = (
            f"least({name}[1] - {name}[0], {name}[2] - {name}[1]) / {_MAD_PER_SIGMA}"
        )
        widening_factor = f"sqrt(1 + {rules.steady_documents} / n_documents)"
        band_exprs[f"{name}_median"] = f"{name}[1]"
        band_exprs[f"{name}_reach"] = (
            f"greatest({rules.sigmas} * {sigma}, {min_half_width}) * {widening_factor}"
        )
    return group_stats.select("band", "n_documents", *named(**band_exprs))
