"""Spark SQL expressions for parsing URLs. They never fail on malformed input, and the scheme is optional."""

from __future__ import annotations

from landbase.functions.columns import quoted

# Skips the scheme and credentials; group 1 captures the host and group 2 the path.
_URL_REGEX = quoted(
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
)


def extract_host(url: str) -> str:
    """Return SQL for the lowercased host, without the port or leading and trailing dots; null if there is none."""
    return f"nullif(btrim(lower(regexp_extract({url}, {_URL_REGEX}, 1)), '.'), '')"


def extract_path_segments(url: str) -> str:
    """Return SQL for the non-empty path segments, without normalisation. Excludes the query and fragment."""
    return f"array_remove(split(regexp_extract({url}, {_URL_REGEX}, 2), '/'), '')"
