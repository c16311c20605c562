"""Point-in-time matching of captures against URL blocklists and allowlists, in pure Spark SQL.

A list is a change log of ``list_name``, ``verdict`` ('block' or 'allow'), ``pattern``, ``action`` ('add' or
'remove') and ``dated_at``. A pattern is a domain, which also matches its subdomains, plus an optional
path, which matches as a prefix of whole segments: ``example.com/forum`` matches
``https://www.example.com/forum/1`` but not ``https://example.com/forums``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, explode, expr, lit, unix_micros

from landbase.functions.columns import to_column_map, named
from landbase.llm.frames import unpack_row, pack_row
from landbase.llm.urls import extract_host, extract_path_segments
from landbase.operators.ordering import OrderedGroups
from landbase.operators.skew import (
    broadcast_if_small,
    lookup_join,
    repartition_across_cores,
)
from landbase.workspace import materialize_as_table

_ENTRY_COLUMNS = ("list_name", "verdict", "pattern", "n_labels", "n_segments")
_BARE_PATTERN = r"regexp_replace(pattern, r'^\s*\*\.', '')"
_IS_VALID_ENTRY = (
    f"coalesce({extract_host(_BARE_PATTERN)} IS NOT NULL AND dated_at IS NOT NULL"
    " AND verdict IN ('block', 'allow') AND action IN ('add', 'remove'), false)"
)

# Sentinel later than any real timestamp, in microseconds.
_MAX_TIMESTAMP = 2**60

# Time buckets at each scale are 2 ** 4 times as wide as those at the previous scale.
_BITS_PER_SCALE = 4


def get_invalid_entries(entries_df: DataFrame) -> DataFrame:
    """Return the log rows that are ignored because they lack a host, a date, or a valid verdict or action."""
    return entries_df.where(f"NOT {_IS_VALID_ENTRY}")


def build_validity_intervals(entries_df: DataFrame) -> DataFrame:
    """Return the ``[valid_from, valid_to)`` intervals during which each pattern was on each list.

    ``valid_to`` is null if the pattern is still listed. Adding a listed pattern or removing an unlisted
    one is a no-op, so duplicate rows have no effect. If a pattern is added and removed at the same
    timestamp, the add wins. A null ``list_name`` is treated like any other name.
    """
    parsed_columns = named(
        host=extract_host(_BARE_PATTERN),
        segments=extract_path_segments(_BARE_PATTERN),
        at="timestamp(dated_at)",
    )
    normalized_columns = named(
        pattern="concat_ws('/', host, segments)",
        n_labels="size(split(host, '[.]'))",
        n_segments="size(segments)",
    )
    states_df = (
        entries_df.where(_IS_VALID_ENTRY)
        .select("list_name", "verdict", "action", *parsed_columns)
        .groupBy("list_name", "verdict", *normalized_columns, "at")
        .agg(*named(listed="bool_or(action = 'add')"))
    )
    history_df = (
        OrderedGroups.of(states_df, _ENTRY_COLUMNS, ["at"])
        .previous("was_listed", col("listed"))
        .rows()
    )
    changes_df = history_df.where("listed != coalesce(was_listed, false)").withColumn(
        "age", -unix_micros("at")
    )
    intervals_df = (
        OrderedGroups.of(changes_df, _ENTRY_COLUMNS, ["age"])
        .previous("valid_to", col("at"))
        .rows()
    )
    return intervals_df.where("listed").select(
        *_ENTRY_COLUMNS, *named(valid_from="at"), "valid_to"
    )


def flag_blocked_captures(captures_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Add a ``blocked`` flag and the deciding list entry to each capture, based on ``url`` and ``fetched_at``.

    Of the ``n_entries`` that match the URL at fetch time, the one with the longest domain and then the
    longest path takes precedence. Ties go to 'allow', and then to the first list by name. ``list_name``,
    ``pattern``, ``valid_from`` and ``valid_to`` come from that entry, or are null if nothing matches.

    A capture with a null ``fetched_at`` is matched against the currently active entries. One with no URL or
    host is not blocked. Very long URLs are matched normally. Duplicate rows get the same verdict, empty input
    gives empty output, and empty lists block nothing. Input columns named like an output column are overwritten.
    """
    intervals_df = materialize_as_table(build_validity_intervals(entries_df))
    fetch_micros = f"coalesce(unix_micros(timestamp(fetched_at)), {_MAX_TIMESTAMP - 1})"
    keyed_df = captures_df.select(pack_row(), "url", *named(instant=fetch_micros))

    precedence = "struct(-n_labels, -n_segments, verdict, list_name, pattern, valid_from, valid_to)"
    distinct_keys_df = repartition_across_cores(
        keyed_df.select("url", "instant").distinct()
    )
    decisions_df = materialize_as_table(
        _as_of_join(
            _explode_candidate_patterns(distinct_keys_df, intervals_df), intervals_df
        )
        .groupBy("url", "instant")
        .agg(*named(n_entries="count(*)", entry=f"min({precedence})"))
    )
    row_bytes = (
        "160 + 3 * octet_length(url) + coalesce(octet_length(entry.list_name), 0)"
    )
    return unpack_row(
        lookup_join(
            keyed_df, broadcast_if_small(decisions_df, row_bytes), ["url", "instant"]
        ),
        blocked="entry.verdict <=> 'block'",
        n_entries="coalesce(n_entries, 0)",
        **{
            name: f"entry.{name}"
            for name in ("list_name", "pattern", "valid_from", "valid_to")
        },
    )


def _explode_candidate_patterns(
    captures_df: DataFrame, intervals_df: DataFrame
) -> DataFrame:
    """Explode each capture into every pattern that could match it, up to the maximum depth on any list."""
    max_depths_df = intervals_df.selectExpr(
        "coalesce(max(n_labels), 1)", "coalesce(max(n_segments), 0)"
    )
    max_labels, max_segments = max_depths_df.first()
    parsed_df = captures_df.withColumns(
        to_column_map(
            labels=f"split({extract_host('url')}, '[.]')",
            segments=extract_path_segments("url"),
        )
    )
    domain_suffixes = f"transform(sequence(1, least(size(labels), {max_labels})), n -> array_join(slice(labels, -n, n), '.'))"
    path_prefixes = f"transform(sequence(0, least(size(segments), {max_segments})), n -> slice(segments, 1, n))"
    return (
        parsed_df.where("labels IS NOT NULL")
        .withColumn("domain", explode(expr(domain_suffixes)))
        .withColumn("path", explode(expr(path_prefixes)))
        .select("url", "instant", *named(pattern="concat_ws('/', domain, path)"))
    )


def _as_of_join(candidates_df: DataFrame, intervals_df: DataFrame) -> DataFrame:
    """Join each candidate to the intervals that have the same ``pattern`` and contain its ``instant``.

    Joining on the pattern alone would pair every capture of a hot host with that host's entire history.
    Instead, each interval is assigned to the one or two time buckets (``cell``) that it overlaps, at the
    finest scale whose buckets are at least as long as the interval. A candidate is then compared only
    with the few intervals in its own bucket at each scale in use.
    """
    ranges_df = intervals_df.withColumns(
        to_column_map(
            begin="unix_micros(valid_from)",
            stop=f"coalesce(unix_micros(valid_to), {_MAX_TIMESTAMP})",
        )
    )
    scale_bits = f"least(int(ceil(length(bin(stop - begin)) / {_BITS_PER_SCALE})) * {_BITS_PER_SCALE}, 62)"
    scaled_df = ranges_df.withColumns(to_column_map(scale=scale_bits))
    buckets = "explode(sequence(shiftright(begin, scale), shiftright(stop - 1, scale)))"
    row_bytes = "160 + 2 * octet_length(pattern) + coalesce(octet_length(list_name), 0)"
    bucketed_intervals_df = broadcast_if_small(
        scaled_df.withColumns(to_column_map(cell=buckets)), row_bytes
    )
    scales_in_use = lit(scaled_df.agg(collect_set("scale")).first()[0]).cast(
        "array<int>"
    )

    matched_df = lookup_join(
        candidates_df, bucketed_intervals_df.select("pattern"), ["pattern"], "left_semi"
    )
    per_scale_df = matched_df.withColumn("scale", explode(scales_in_use))
    bucketed_candidates_df = per_scale_df.withColumns(
        to_column_map(cell="shiftright(instant, scale)")
    )
    return lookup_join(
        bucketed_candidates_df,
        bucketed_intervals_df,
        ["pattern", "scale", "cell"],
        "inner",
    ).where("instant BETWEEN begin AND stop - 1")
