"""Select conversations from reply trees using only DataFrame operations.

The input ``links`` table has ``tree_id``, ``message_id``, ``parent_id`` and ``score``. Self-joins build jump
tables that span 2, 4, 8, ... messages towards the root (binary lifting), so depth d takes log d self-joins.
Traversing these tables from each leaf scores every root-to-leaf path. The paths are then ranked, and the
selected ones are expanded into messages using the same tables. No row stores a full path or any message
text, so trees can be of any size and shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql.functions import col, lit, row_number

from landbase.functions.columns import to_column_map, named
from landbase.functions.numbers import finite_or_null
from landbase.operators.ordering import OrderedGroups
from landbase.operators.skew import lookup_join
from landbase.workspace import materialize_as_table

MESSAGE_KEYS = ["tree_id", "message_id"]

_NULL_TURN_SENTINEL = 2**63 - 1
_PATH_SCORES = {"mean": "score / n_messages", "sum": "score"}


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` to messages. Null turns sort last."""
    id_columns = named(
        tree_id="conv_id", message_id=f"coalesce(bigint(turn), {_NULL_TURN_SENTINEL})"
    )
    return turns.select(*id_columns, "role", "text")


def build_chain_links(messages: DataFrame) -> DataFrame:
    """Build links for linear conversations, where each message's parent is the previous message by id."""
    ordered_messages = OrderedGroups.of(
        messages.select(*MESSAGE_KEYS).distinct(), ["tree_id"], ["message_id"]
    )
    return (
        ordered_messages.previous("parent_id", col("message_id"))
        .rows()
        .withColumn("score", lit(0.0))
    )


def find_root_to_leaf_paths(links: DataFrame) -> DataFrame:
    """Return one row per root-to-leaf path, with ``tree_id``, ``leaf_id``, ``n_messages`` and total ``score``."""
    return _compute_leaf_paths(*_build_jump_tables(links))


def select_best_branches(
    links: DataFrame, n_branches: int | None = 1, rank_by: str = "mean"
) -> DataFrame:
    """Return one row per message on each tree's top root-to-leaf paths, or on all paths if ``n_branches`` is None.

    The output has ``tree_id``, ``branch`` (1-based), ``branch_score``, ``depth`` (0-based) and ``message_id``. Paths
    are ranked by the 'mean' or 'sum' of their scores. Ties go to the longer path, then to the smaller leaf id.

    A message with a null or unknown parent is a root. Null and non-finite scores count as 0. Duplicate rows for a
    message are merged into one link with the smallest parent id and the highest score. A null ``tree_id`` is treated
    as a regular tree. Rows with a null ``message_id`` and messages whose ancestors form a cycle are excluded.
    Empty input produces empty output, and other columns are ignored.
    """
    if rank_by not in _PATH_SCORES or (n_branches is not None and n_branches < 1):
        raise ValueError(
            f"Choose at least one branch, by one of: {', '.join(_PATH_SCORES)}"
        )
    jump_tables, rootless = _build_jump_tables(links)
    paths = _compute_leaf_paths(jump_tables, rootless).withColumns(
        to_column_map(branch_score=_PATH_SCORES[rank_by])
    )
    path_messages = materialize_as_table(_rank_paths(paths, n_branches)).select(
        "tree_id",
        "branch",
        "branch_score",
        *named(depth="n_messages - 1", message_id="leaf_id"),
    )
    for length, jump_table in reversed(jump_tables.items()):
        expand_expr = f"inline(array((depth, message_id), (depth - {length} AS depth, above AS message_id)))"
        path_messages = (
            _join_without_broadcast(path_messages, jump_table)
            .selectExpr("tree_id", "branch", "branch_score", expand_expr)
            .where("depth >= 0")
        )
    return materialize_as_table(path_messages)


def _build_jump_tables(
    links: DataFrame,
) -> tuple[dict[int, DataFrame], DataFrame | None]:
    """Build jump tables keyed by jump length, with each jump's total ``score`` and target ancestor (``above``).

    Each doubling drops the messages that are too close to their root. If an iteration drops none, the remaining
    messages have no root and are returned as the second value.
    """
    aggregations = named(
        above="min(parent_id)",
        score=f"coalesce(max({finite_or_null('double(score)')}), 0)",
    )
    jump_table, n_rows = _materialize_and_count(
        links.where("message_id IS NOT NULL").groupBy(*MESSAGE_KEYS).agg(*aggregations)
    )
    jump_tables = {1: jump_table}
    while True:
        first_jump = jump_table.select(
            "tree_id",
            *named(bottom="message_id", message_id="above", lower_score="score"),
        )
        joined = _join_without_broadcast(
            first_jump.where("message_id IS NOT NULL"), jump_table, "inner"
        )
        doubled = joined.select(
            "tree_id",
            *named(message_id="bottom", above="above", score="lower_score + score"),
        )
        jump_table, n_remaining = _materialize_and_count(doubled)
        if n_remaining in (0, n_rows):
            return jump_tables, jump_table if n_remaining else None
        jump_tables[2 * max(jump_tables)], n_rows = jump_table, n_remaining


def _compute_leaf_paths(
    jump_tables: dict[int, DataFrame], rootless: DataFrame | None
) -> DataFrame:
    """Compute each leaf's path length and score by taking every jump that fits, longest first."""
    parents = (
        jump_tables[1]
        .where("above IS NOT NULL")
        .select("tree_id", *named(message_id="above"))
        .distinct()
    )
    excluded = (
        parents if rootless is None else parents.union(rootless.select(*MESSAGE_KEYS))
    )
    leaves = _join_without_broadcast(
        jump_tables[1].select(*MESSAGE_KEYS), excluded, "left_anti"
    )
    paths = leaves.withColumns(
        to_column_map(leaf_id="message_id", n_messages="0L", total="0D")
    )
    for length, jump_table in reversed(jump_tables.items()):
        updated_columns = named(
            message_id="if(score IS NULL, message_id, above)",
            n_messages=f"n_messages + if(score IS NULL, 0, {length})",
            total="total + coalesce(score, 0)",
        )
        paths = _join_without_broadcast(paths, jump_table).select(
            "tree_id", "leaf_id", *updated_columns
        )
    return paths.select("tree_id", "leaf_id", "n_messages", *named(score="total"))


def _rank_paths(paths: DataFrame, n_branches: int | None) -> DataFrame:
    sort_keys = [-col("branch_score"), -col("n_messages"), col("leaf_id")]
    if n_branches is None:
        return OrderedGroups.of(paths, ["tree_id"], sort_keys).numbered("branch").rows()
    # Spark applies the rank limit per task before the shuffle, so a large tree does not end up in a single task.
    branch = row_number().over(Window.partitionBy("tree_id").orderBy(*sort_keys))
    top_paths = paths.withColumn("branch", branch).where(f"branch <= {n_branches}")
    return top_paths.withColumns(to_column_map(branch="bigint(branch)"))


def _join_without_broadcast(
    df: DataFrame, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Force a sort-merge join, because ids compress so well that file size is a poor estimate of row count."""
    return lookup_join(df, lookup_df.hint("merge"), MESSAGE_KEYS, how)


def _materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    observation = Observation()
    return (
        materialize_as_table(df.observe(observation, *named(n_rows="count(*)"))),
        observation.get["n_rows"],
    )
