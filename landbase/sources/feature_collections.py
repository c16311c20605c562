"""Read GeoJSON FeatureCollections of any size and formatting, with multiple tasks per file.

A collection is one JSON document, which Spark's built-in reader would parse in a single task. This reader splits
files at every opening brace, so line breaks and indentation do not matter. The running brace depth outside strings
marks the start of each *member*: an object nested directly in the collection or in one of its arrays. Nearly all
members are followed by just a comma. The rest, with their surrounding text, form the file's *envelope*: a small
document with the same structure in which one placeholder replaces each run of members. The envelope determines
whether the file is a collection, which runs are its features, and which CRS it declares.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from landbase.functions.columns import to_column_map, named, quoted
from landbase.operators.skew import broadcast_if_small, lookup_join
from landbase.sources.split_text import (
    FragmentDeltas,
    compute_block_states,
    assemble_records,
    scan_fragments,
)
from landbase.workspace import materialize

# The text before the collection is also prefixed with a brace, so the collection opens at depth 1.
_COLLECTION_DEPTH, _MEMBER_DEPTH = 1, 2

# A file with a larger envelope is assumed to be in another format, such as newline-delimited GeoJSON.
_MAX_ENVELOPE_CHARS = 1 << 24
_STUB_CHARS = 64

_TRAILING_COMMA_PATTERN = r"(?s)^(.*\})\s*+,\s*+\z"
_UP_TO_CLOSING_BRACE_PATTERN = (
    r'(?s)^(?:(?:[^"}]++|"(?:[^"\\]++|\\.)*+")*+\}(?!\s*+\z))*+'
)


@dataclass(frozen=True)
class FeatureCollectionScan:
    """Scan result. ``files`` has one row per ``file``, with ``is_collection`` and the declared ``crs``, if any.

    ``features`` has one row per collection feature: ``file``, an ascending ``place``, ``crs`` and ``feature`` as text.
    """

    files: DataFrame
    features: DataFrame


def scan_feature_collections(
    spark: SparkSession, path: str | list[str]
) -> FeatureCollectionScan:
    """Extract features from files, folders or globs. The files are scanned twice, and their text is not shuffled."""
    fragments = scan_fragments(spark, path, "{").withColumns(
        to_column_map(text="'{' || text")
    )
    states = compute_block_states(fragments, _compute_depth_deltas)
    balanced_states = states.where(
        f"NOT ends_quoted AND file_total = {_COLLECTION_DEPTH}"
    )
    records = _split_member_and_tail(
        assemble_records(
            fragments, balanced_states, _MEMBER_DEPTH, _compute_depth_deltas
        )
    )
    file_metadata = (
        states.select("file").distinct().join(_parse_envelopes(records), "file", "left")
    )
    files = materialize(
        file_metadata.withColumns(to_column_map(is_collection="listed IS NOT NULL"))
    )

    entries = files.selectExpr(
        "file", "crs", "posexplode(listed) AS (position, entry)"
    ).withColumns(
        to_column_map(
            **{
                bound: f"try_variant_get(entry, '$.{bound}', 'bigint')"
                for bound in ("first", "last")
            }
        )
    )
    feature_ranges = entries.where("last IS NOT NULL").select(
        "file", "crs", "first", "last"
    )
    feature_ranges = broadcast_if_small(
        feature_ranges, "96 + octet_length(concat_ws('', file, crs))"
    )
    members = lookup_join(records, feature_ranges, ["file"], "inner").where(
        "place BETWEEN first AND last"
    )
    # Pass through non-object entries of the features array so that the caller can reject them.
    non_objects = entries.where("last IS NULL").selectExpr(
        "file", "-bigint(position)", "crs", "to_json(entry)"
    )
    features = members.select("file", "place", "crs", *named(feature="member")).union(
        non_objects
    )
    return FeatureCollectionScan(files.drop("listed"), features)


def _compute_depth_deltas(fragments: pa.RecordBatch) -> FragmentDeltas:
    """Compute each fragment's change in brace depth. A fragment's only opening brace is its first character."""
    texts = fragments["text"].cast(pa.large_binary())
    offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    chars = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    bounds = offsets - offsets[0]
    quotes, close_braces, backslashes = (
        np.flatnonzero(chars == byte) for byte in b'"}\\'
    )

    run_starts = np.maximum.accumulate(
        np.where(np.diff(backslashes, prepend=-2) > 1, backslashes, 0)
    )
    is_unescaped = np.ones(len(chars) + 1, bool)
    is_unescaped[backslashes[(backslashes - run_starts) % 2 == 0] + 1] = False
    quotes = quotes[is_unescaped[quotes]]
    close_braces = close_braces[is_unescaped[close_braces]]

    quotes_before = np.searchsorted(quotes, bounds)
    row_idx = np.searchsorted(bounds, close_braces, side="right") - 1
    parity = (np.searchsorted(quotes, close_braces) - quotes_before[row_idx]) % 2
    from_outside, from_inside = (
        np.bincount(row_idx[parity == state], minlength=len(texts)) for state in (0, 1)
    )
    return FragmentDeltas(
        np.diff(quotes_before), np.full(len(texts), -1), 1 - from_outside, -from_inside
    )


def _split_member_and_tail(records: DataFrame) -> DataFrame:
    """Split each record into its ``member`` and the ``tail`` after it, which is null if it is just a comma."""
    extract_expr = f"if(total_before = {_MEMBER_DEPTH}, regexp_extract(text, {{}}, {{}}), '')".format
    member_expr = f"if(before_comma = '', {extract_expr(quoted(_UP_TO_CLOSING_BRACE_PATTERN), 0)}, before_comma)"
    return (
        records.withColumns(
            to_column_map(before_comma=extract_expr(quoted(_TRAILING_COMMA_PATTERN), 1))
        )
        .withColumns(to_column_map(member=member_expr))
        .withColumns(
            to_column_map(
                tail="if(before_comma = '', substring(text, length(member) + 1), NULL)"
            )
        )
        .select("file", "place", "member", "tail")
    )


def _parse_envelopes(records: DataFrame) -> DataFrame:
    """Return each file's ``crs`` and features array (``listed``, null unless the envelope is one valid document)."""
    name, code = (
        f"get_json_object(member, '$.properties.{field}')" for field in ("name", "code")
    )
    metadata_cols = named(
        is_member="member != ''", name=f"coalesce({name}, 'EPSG:' || {code})"
    )
    parts = materialize(
        records.where("tail IS NOT NULL").select(
            "file", "place", "tail", *metadata_cols
        )
    )
    sizes = parts.groupBy("file").agg(
        *named(n_chars=f"sum(length(concat_ws('', tail, name)) + {_STUB_CHARS})")
    )
    parts_within_limit = lookup_join(
        parts, sizes.where(f"n_chars <= {_MAX_ENVELOPE_CHARS}"), ["file"], "left_semi"
    )

    placeholder = "to_json(struct(lag(place) OVER (PARTITION BY file ORDER BY place) + 1 AS first, place AS last, name))"
    with_placeholders = parts_within_limit.withColumns(
        to_column_map(part=f"if(is_member, {placeholder}, '') || tail")
    )
    envelope_expr = "substring(array_join(sort_array(collect_list(struct(place, part))).part, ''), 2)"
    # Wrap the envelope in an array so that the parser cannot ignore content after the first document.
    envelopes = with_placeholders.groupBy("file").agg(
        *named(parsed=f"try_parse_json('[' || {envelope_expr} || ']')")
    )
    get_field = "try_variant_get(parsed, '${}', '{}')".format
    return envelopes.select(
        "file",
        *named(
            crs=f"coalesce({get_field('[0].crs.name', 'string')}, {get_field('[0].crs', 'string')})",
            listed=f"if({get_field('[1]', 'variant')} IS NULL, {get_field('[0].features', 'array<variant>')}, NULL)",
        ),
    )
