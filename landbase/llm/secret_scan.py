"""Detect and redact secrets in text using only Spark SQL, without a shuffle.

Three regex patterns detect secrets by their format or by the name they are assigned to. Any other long
sequence of key-like characters is flagged if it is much more likely under a Markov model of random strings
than under a model of ordinary identifiers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, length

from landbase.functions.columns import named, quoted
from landbase.llm.frames import SANITIZED_TEXT, let, unpack_row, pack_row
from landbase.llm.markov import CHARACTER_PATTERN, RandomnessModel

RANDOM_KIND = "random"


@dataclass(frozen=True)
class SecretPattern:
    """A regex for one kind of secret: capture ``group``, which must end each leftmost match and meet ``min_length``."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 0


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)


@dataclass(frozen=True)
class SecretScanner:
    """Patterns and thresholds for secret detection.

    The model scores every sequence of at least ``min_length`` key-like characters. A sequence is classified as random
    if its log-likelihood ratio is at least ``min_log_ratio`` in total and ``min_log_ratio_per_char`` per character.
    If ``whole_matches`` is set, spans cover the full regex match, such as the name before an assigned value.
    """

    model: RandomnessModel
    min_length: int = 16
    min_log_ratio: float = 12.0
    min_log_ratio_per_char: float = 0.4
    patterns: tuple[SecretPattern, ...] = SECRET_PATTERNS
    whole_matches: bool = False

    def spans(self) -> str:
        """Return a Spark SQL expression for the secret spans in ``text``, sorted by start, then by pattern order."""
        random_pattern = SecretPattern(
            RANDOM_KIND, f"{CHARACTER_PATTERN}{{{self.min_length},}}={{0,2}}"
        )
        threshold_expr = f"greatest({self.min_log_ratio}, {self.min_log_ratio_per_char} * length(secret))"
        rules = [
            (pattern, f"length(secret) >= {pattern.min_length}")
            for pattern in self.patterns
        ]
        rules.append(
            (random_pattern, f"{self.model.log_ratio('secret')} >= {threshold_expr}")
        )
        span_exprs = ", ".join(
            _find_match_spans(*rule, rank, self.whole_matches)
            for rank, rule in enumerate(rules)
        )
        return f"transform(sort_array(concat({span_exprs})), span -> struct(span.kind, span.start, span.end))"


def find_secrets(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Add a ``secrets`` column with each secret's ``kind``, ``start`` and exclusive ``end``, in 0-based code points.

    Spans of different kinds may overlap; those with the same start follow pattern order. Null or empty text has no
    secrets, and long text is never truncated. Rows are scanned independently, so duplicates get the same result and
    empty input produces empty output. An existing ``secrets`` column is replaced.
    """
    return unpack_row(_with_sanitized_text(docs), secrets=scanner.spans())


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner,
    mask: str = "[SECRET]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, in ``text`` with ``mask``, keeping all rows and columns.

    If given, ``length_column`` is set to the new text length in redacted rows. Rows without secrets are
    unchanged, including those with null text.
    """
    running_max_ends = _running("secrets.end", "greatest")
    # UTF-32 is fixed-width, which makes slicing cheap. Prepend a byte-order mark because decoding strips one.
    gap_text = "decode(concat(X'0000FEFF', substring(wide, 4 * after + 1, 4 * (before - after))), 'UTF-32')"
    gaps = (
        f"zip_with(concat(array(0), {running_max_ends}), concat(secrets.start, array(length(text))),"
        f" (after, before) -> if(before >= after, {gap_text}, NULL))"
    )
    masked = let(
        "wide", "encode(text, 'UTF-32')", f"array_join({gaps}, {quoted(mask)})"
    )
    redacted = let("secrets", scanner.spans(), f"if(size(secrets) > 0, {masked}, NULL)")
    updated_columns = {"text": "coalesce(redacted, row.text)"}
    if length_column:
        updated_columns[length_column] = coalesce(
            length("redacted"), col("row")[length_column]
        )
    return unpack_row(
        _with_sanitized_text(docs).select("row", *named(redacted=redacted)),
        **updated_columns,
    )


def _with_sanitized_text(docs: DataFrame) -> DataFrame:
    return docs.select(pack_row(), *named(text=SANITIZED_TEXT))


def _find_match_spans(
    pattern: SecretPattern, condition: str, rank: int, whole_matches: bool
) -> str:
    """Build SQL for match spans. Spark returns no match offsets, so they are summed from match and gap lengths."""
    regex = quoted(pattern.regex)
    secrets = (
        f"transform(matches, match -> regexp_extract(match, {regex}, {pattern.group}))"
    )
    lengths = f"transform({secrets if pattern.group else 'matches'}, secret -> if({condition}, length(secret), 0))"
    if whole_matches and pattern.group:
        lengths = (
            f"zip_with({lengths}, matches, (n, match) -> if(n > 0, length(match), 0))"
        )
    gaps = f"slice(split(text, {regex}), 1, size(matches))"
    end_offsets = _running(
        f"zip_with({gaps}, matches, (gap, match) -> length(gap) + length(match))",
        "try_add",
    )
    span = f"struct(stop - n AS start, {rank} AS rank, stop AS end, {quoted(pattern.kind)} AS kind)"
    spans = f"filter(zip_with(lengths, {end_offsets}, (n, stop) -> {span}), span -> span.end > span.start)"
    spans_or_empty = let(
        "lengths", lengths, f"if(array_max(lengths) > 0, {spans}, array())"
    )
    return let("matches", f"regexp_extract_all(text, {regex}, 0)", spans_or_empty)


def _running(values: str, combine_fn: str) -> str:
    """Build SQL for a running sum or max of non-negative numbers. Stride doubling makes it O(n log n), not O(n^2)."""
    rounds = "sequence(0, length(bin(size(initial))) - 1)"
    scan_step = f"transform(so_far, (own, i) -> {combine_fn}(own, coalesce(get(so_far, i - shiftleft(1, round)), 0)))"
    return let(
        "initial",
        values,
        f"aggregate({rounds}, initial, (so_far, round) -> {scan_step})",
    )
