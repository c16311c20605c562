"""Spark SQL expression builders for normalizing keys, labels, names and manually entered tax numbers."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from landbase.functions.columns import quoted

# All Unicode whitespace characters; the highest is U+3000. Spark's built-in ``trim`` only removes ASCII spaces.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_COMBINING_MARKS_PATTERN = r"\p{M}+"


def normalize_key(key: str) -> str:
    """Trim whitespace from a string key, preserving case, leading zeros and nulls."""
    # This form lets a downstream null check be pushed down to the scan and run on the untrimmed column.
    return (
        f"if({key} IS NOT NULL, btrim(coalesce({key}, ''), {quoted(WHITESPACE)}), NULL)"
    )


def extract_digits(text: str) -> str:
    """Remove all characters except ASCII digits."""
    return f"regexp_replace({text}, '[^0-9]+', '')"


def parse_tax_number(text: str) -> str:
    """Parse the text's ASCII digits as a bigint; return null unless there are 1 to 18 digits."""
    return f"if(length({extract_digits(text)}) <= 18, bigint(nullif({extract_digits(text)}, '')), NULL)"


def normalize_label(label: str) -> str:
    """Trim and lowercase a label, and strip its accents."""
    return _lowercase_and_strip_accents(normalize_key(label))


def normalize_name(name: str) -> str:
    """Normalize a name to lowercase, unaccented alphanumeric words separated by single spaces."""
    return (
        f"trim(regexp_replace({_lowercase_and_strip_accents(name)}, '[^a-z0-9]+', ' '))"
    )


def _lowercase_and_strip_accents(text: str) -> str:
    composed_chars, base_chars = map(quoted, _build_accent_translation())
    return f"lower(regexp_replace(translate({text}, {composed_chars}, {base_chars}), {quoted(_COMBINING_MARKS_PATTERN)}, ''))"


@cache
def _build_accent_translation() -> tuple[str, str]:
    """Return the characters whose NFD form is one different base character plus any marks, and their bases.

    Spark has no Unicode normalization, but passing these to ``translate`` does the job inside the JVM.
    """
    base_by_char = {}
    for composed in filter(
        unicodedata.decomposition, map(chr, range(sys.maxunicode + 1))
    ):
        decomposed = unicodedata.normalize("NFD", composed)
        base = "".join(
            char
            for char in decomposed
            if not unicodedata.category(char).startswith("M")
        )
        if len(base) == 1 and base != composed:
            base_by_char[composed] = base
    return "".join(base_by_char), "".join(base_by_char.values())
