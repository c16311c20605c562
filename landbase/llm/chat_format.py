"""Format selected reply tree branches as training text with a loss mask, using only DataFrame operations."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    inline,
    monotonically_increasing_id,
    struct,
    when,
)

from landbase.functions.columns import to_column_map, named, quoted
from landbase.llm.frames import SANITIZED_TEXT, let
from landbase.llm.markers import validate_markers
from landbase.llm.reply_trees import MESSAGE_KEYS, select_best_branches
from landbase.operators.ordering import OrderedGroups
from landbase.operators.skew import (
    broadcast_if_small,
    find_hot_keys,
    lookup_join,
    rows_per_task,
)

_DEFAULT_ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
_BYTES_PER_CODE_POINT = 4

_CONVERSATION = ["tree_id", "branch"]
_TURN_ORDER = ["depth", "role", "text"]
_TURN_LENGTH_EXPR = "length(opening) + length(text) + length(closing)"


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a conversation as ``begin`` followed by each text wrapped in its role's opening and closing markers.

    Roles not in ``roles`` use the three ``other`` markers: before the role name, before the text and after the text.
    The loss mask covers the texts of ``trained_roles``, plus their closing markers if ``train_on_end`` is set.

    A marker inside a text is escaped by inserting a backslash after its first character, even if there are already
    backslashes there. This prevents turn injection, is reversible, and leaves all other text unchanged.
    """

    begin: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(
        default_factory=_DEFAULT_ROLE_MARKERS.copy
    )
    other: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    trained_roles: Sequence[str] = ("assistant",)
    train_on_end: bool = False

    def __post_init__(self) -> None:
        if not self.roles or any("\\" in marker for marker in self._markers):
            raise ValueError(
                "A template needs at least one role, and markers without backslashes"
            )
        validate_markers(self._markers)

    def escaped(self, text: str) -> str:
        """Return SQL that escapes every marker in the text."""
        return (
            f"regexp_replace({text}, {quoted(self._marker_start)}, {quoted(r'$1\\')})"
        )

    def unescaped(self, text: str) -> str:
        """Return SQL that reverses ``escaped``."""
        return f"regexp_replace({text}, {quoted(self._marker_start + r'\\')}, '$1')"

    def turns(self) -> Column:
        """Parse the ``formatted`` column back into the ``role`` and ``text`` of each turn."""

        def extract_between(opening: str, closing: str) -> str:
            return self.unescaped(
                f"substring_index(substring_index(t, {quoted(opening)}, -1), {quoted(closing)}, 1)"
            )

        known_role_cases = " ".join(
            f"WHEN startswith(t, {quoted(markers[0])}) THEN ({quoted(role)} AS role, {extract_between(*markers)} AS text)"
            for role, markers in self.roles.items()
        )
        fallback = f"({extract_between(*self.other[:2])} AS role, {extract_between(*self.other[1:])} AS text)"
        split_pattern = quoted(f"(?={'|'.join(map(re.escape, self._openings))})")
        raw_turns = (
            f"filter(split(formatted, {split_pattern}), (piece, number) -> number > 0)"
        )
        return expr(
            f"transform({raw_turns}, t -> CASE {known_role_cases} ELSE {fallback} END)"
        )

    def masked_texts(self) -> Column:
        """Extract the unescaped substring of ``formatted`` covered by each of the ``loss_spans``."""
        # Fixed-width UTF-32 allows slicing without counting characters. Prepending a BOM preserves the text's own BOM.
        byte_offset, n_bytes = (
            f"{_BYTES_PER_CODE_POINT} * int({chars})"
            for chars in ("span.start", "span.end - span.start")
        )
        span_text = f"decode(X'0000FEFF' || substring(wide, {byte_offset} + 1, {n_bytes}), 'UTF-32')"
        texts = f"transform(loss_spans, span -> {self.unescaped(span_text)})"
        return expr(let("wide", "encode(formatted, 'UTF-32')", texts))

    def around_turn(self, role: str) -> tuple[str, str]:
        """Return SQL for the prefix and suffix that wrap a turn of the given role."""

        def marker_case_expr(marker_index: int, default: str) -> str:
            cases = (
                f"WHEN {quoted(name)} THEN {quoted(markers[marker_index])}"
                for name, markers in self.roles.items()
            )
            return f"CASE {role} {' '.join(cases)} ELSE {default} END"

        role_prefix, text_prefix, text_suffix = map(quoted, self.other)
        return marker_case_expr(
            0, f"concat({role_prefix}, {self.escaped(role)}, {text_prefix})"
        ), marker_case_expr(1, text_suffix)

    @property
    def _openings(self) -> list[str]:
        return [markers[0] for markers in (*self.roles.values(), self.other)]

    @property
    def _markers(self) -> list[str]:
        closings = dict.fromkeys(
            markers[-1] for markers in (*self.roles.values(), self.other)
        )
        return [self.begin, *self._openings, self.other[1], *closings]

    @property
    def _marker_start(self) -> str:
        """Regex matching the first character of a marker, whether or not backslashes follow it."""
        suffixes_by_char = defaultdict(list)
        for marker in self._markers:
            suffixes_by_char[re.escape(marker[0])].append(re.escape(marker[1:]))
        return (
            "("
            + "|".join(
                rf"{char}(?=\\*+(?:{'|'.join(suffixes)}))"
                for char, suffixes in suffixes_by_char.items()
            )
            + ")"
        )


def format_reply_trees(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    n_branches: int | None = 1,
    rank_by: str = "mean",
) -> DataFrame:
    """Run ``select_best_branches`` and ``format_branches`` on one DataFrame holding both reply links and texts."""
    return format_branches(
        messages, select_best_branches(messages, n_branches, rank_by), template
    )


def format_branches(
    messages: DataFrame, branches: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return one conversation per branch: ``tree_id``, ``branch``, ``branch_score``, ``formatted`` and ``loss_spans``.

    ``messages`` must have ``tree_id``, ``message_id``, ``role`` and ``text``; other columns are ignored. Each span
    has a ``start`` and an exclusive ``end`` in code points. A null role or text becomes an empty string. Rows with
    the same message id, including exact duplicates, are all kept as consecutive turns ordered by role and text.
    Long texts are never truncated. Each conversation is a single row, so use ``format_in_parts`` for those too
    large for one task. Empty input returns an empty DataFrame.
    """
    return _concatenate_turns(
        _add_role_markers(_assign_messages_to_branches(messages, branches), template),
        _CONVERSATION,
        template,
    )


def format_in_parts(
    messages: DataFrame,
    branches: DataFrame,
    part_chars: int,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Like ``format_branches``, but return one row per ``part`` to support conversations of any length.

    Part n (zero-based) contains the turns that start in the n-th interval of ``part_chars`` code points. Turns are
    never split, so a part exceeds that size by less than its last turn, and part numbers are skipped after a very
    long turn. Each part starts with the template's ``begin`` marker and has its own ``loss_spans``. A long
    conversation is distributed across tasks, even if it consists of duplicates of one message.
    """
    if part_chars < 1:
        raise ValueError("A part has at least one character")
    branch_positions = branches.select(
        *MESSAGE_KEYS, "branch", "branch_score", "depth"
    ).hint("merge")
    turns = _add_role_markers(
        lookup_join(
            _select_message_texts(messages), branch_positions, MESSAGE_KEYS, "inner"
        ),
        template,
    )
    # Only identical turns tie, so a non-deterministic tiebreaker does not affect the result.
    with_tiebreaker = turns.withColumn("copy", monotonically_increasing_id())
    ordered_turns = OrderedGroups.of(
        with_tiebreaker, _CONVERSATION, [*_TURN_ORDER, "copy"]
    )
    with_running_length = ordered_turns.running_total(
        "n_chars", expr(_TURN_LENGTH_EXPR)
    ).rows()
    with_part = with_running_length.withColumns(
        to_column_map(part=f"(n_chars - ({_TURN_LENGTH_EXPR})) div {part_chars}")
    )
    return _concatenate_turns(with_part, [*_CONVERSATION, "part"], template)


def _select_message_texts(messages: DataFrame) -> DataFrame:
    return messages.select(
        *MESSAGE_KEYS,
        *named(role="coalesce(make_valid_utf8(role), '')", text=SANITIZED_TEXT),
    )


def _add_role_markers(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    opening, closing = template.around_turn("role")
    return turns.withColumns(
        to_column_map(opening=opening, text=template.escaped("text"), closing=closing)
    )


def _concatenate_turns(
    turns: DataFrame, keys: Sequence[str], template: ChatTemplate
) -> DataFrame:
    """Concatenate turns and their markers into one text per group of ``keys``, and collect its loss mask spans."""
    turn_window = Window.partitionBy(*keys).orderBy(*_TURN_ORDER)
    running_length = F.sum(expr(_TURN_LENGTH_EXPR))
    turn_end = len(template.begin) + running_length.over(
        turn_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    span = struct(
        *named(
            start="turn_end - length(closing) - length(text)",
            end="turn_end" if template.train_on_end else "turn_end - length(closing)",
        )
    )
    with_spans = turns.withColumn("turn_end", turn_end).withColumn(
        "span", when(col("role").isin(*template.trained_roles), span)
    )
    sorted_turns = "sort_array(collect_list((turn_end, concat(opening, text, closing) AS piece))).piece"
    return with_spans.groupBy(*keys, "branch_score").agg(
        *named(
            formatted=f"{quoted(template.begin)} || array_join({sorted_turns}, '')",
            loss_spans="sort_array(collect_list(span))",
        )
    )


def _assign_messages_to_branches(messages: DataFrame, branches: DataFrame) -> DataFrame:
    """Return one row per message and branch containing it, partitioned by tree.

    A join would shuffle the texts twice: by message, then by conversation. Unioning them with the branches and
    repartitioning by tree shuffles them once. To limit skew, large trees are first filtered to their selected
    messages with a semi join that is spread across tasks.
    """
    texts = _select_message_texts(messages)
    hot_keys = find_hot_keys(texts, "tree_id", rows_per_task(texts))
    if not hot_keys.isEmpty():
        hot_keys = broadcast_if_small(
            hot_keys, "64 + coalesce(octet_length(string(tree_id)), 0)"
        )
        regular_texts, skewed_texts = (
            lookup_join(texts, hot_keys, ["tree_id"], how)
            for how in ("left_anti", "left_semi")
        )
        selected_keys = branches.select(*MESSAGE_KEYS).distinct().hint("merge")
        texts = regular_texts.unionByName(
            lookup_join(skewed_texts, selected_keys, MESSAGE_KEYS, "left_semi")
        )
    branch_positions = branches.select(
        *MESSAGE_KEYS, struct("branch", "branch_score", "depth").alias("place")
    )
    combined = texts.unionByName(
        branch_positions, allowMissingColumns=True
    ).repartition("tree_id")
    with_positions = combined.withColumn(
        "places", collect_list("place").over(Window.partitionBy(*MESSAGE_KEYS))
    )
    return with_positions.where("place IS NULL").select(
        "tree_id", "role", "text", inline("places")
    )
