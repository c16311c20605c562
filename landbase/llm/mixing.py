"""Weighted mixing of sources on a low-discrepancy schedule, using only DataFrame operations.

Each source's documents are shuffled once per epoch and split into fixed-size blocks. The van der Corput
sequence is mapped through the sources' cumulative weights to assign a source to every slot of the mixture,
and a source's n-th slot gets its n-th block. Any contiguous range of the mixture then matches the target
proportions to within a few blocks, whereas random sampling would deviate by the square root of its length.

There may be as many sources as hosts in a crawl, so their row numbers and running totals are computed in slices.
No other window partition holds more than about the square root of one source's document count.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, struct, xxhash64

from landbase.functions.columns import Expression, to_column_map, named, quoted
from landbase.llm.frames import unpack_row, pack_row
from landbase.operators.ordering import OrderedGroups
from landbase.operators.skew import broadcast_if_small, lookup_join
from landbase.workspace import materialize, materialize_as_table

WORD_COUNT = r"regexp_count(text, r'[^\x20\x09-\x0D]+')"

_POINTS_PER_CELL = 256
_SOURCE_ROW_BYTES = "128 + coalesce(octet_length(source), 0)"


@dataclass(frozen=True)
class MixtureConfig:
    """Settings that control how much of each source is sampled.

    ``weights`` maps sources to weights; unlisted sources get 0. If it is a sequence, the weights are assigned
    round-robin to the sources in name order, nulls last. The total budget is ``total_share`` times the corpus
    size, split by weight. Each source is capped at ``max_epochs`` times its own size, and any shortfall is
    redistributed among the remaining sources.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_share: float = 1.0
    max_epochs: int = 1
    block_size: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.total_share < 0:
            raise ValueError(
                "A recipe needs weights, and neither they nor the share may be negative"
            )
        if self.max_epochs < 1 or self.block_size < 1:
            raise ValueError("The number of epochs and the block size must be positive")


@dataclass(frozen=True)
class Mixture:
    """A sampling plan for a mixture of sources.

    ``sources`` has each source's ``source_size``, ``weight`` and ``target``. ``pieces`` lists the segments in
    each ``slot``: ``length`` units from position ``start`` of row ``row_id``, placed at ``offset`` in the block.
    A source contributes exactly its rounded target, so its last block may be partial and end mid-document.
    """

    rows: DataFrame
    sources: DataFrame
    pieces: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        config: MixtureConfig,
        size: Expression = WORD_COUNT,
        keep_text: bool = True,
    ) -> Mixture:
        """Plan the mixture for a DataFrame with ``doc_id``, ``source`` and any columns that ``size`` references.

        A null source is treated as a regular source. Null or negative sizes count as 0, and such rows are never
        sampled. Rows are counted individually, including duplicates and rows with a null ``doc_id``. The result is
        deterministic regardless of partitioning, except that rows with the same id, source and size may swap places.
        A very long text spans as many blocks as it needs, and empty input gives an empty mixture.
        ``keep_text=False`` drops the ``text`` column to avoid materializing it.
        """
        packed_rows = docs.select(
            *named(
                row=pack_row() if keep_text else struct("*").dropFields("text"),
                size=size,
            )
        )
        rows = materialize_as_table(
            packed_rows.withColumns(
                to_column_map(
                    size="greatest(bigint(size), 0)",
                    source="string(row.source)",
                    draw=f"xxhash64({config.seed}, row.doc_id)",
                    row_id="monotonically_increasing_id()",
                )
            )
        )
        sources = materialize_as_table(
            _with_block_ranges(_compute_source_targets(rows, config), config.block_size)
        )
        segments = _split_into_blocks(rows, sources, config.block_size).join(
            _build_schedule(sources), ["source_no", "block"]
        )
        return cls(
            rows,
            sources,
            segments.select(
                "slot", "offset", "source", "row_id", "epoch", "start", "length"
            ),
        )

    def taken(self) -> DataFrame:
        """Return every input row with its ``size``, ``source_size``, source ``target`` and the units ``taken``.

        ``taken`` is summed over all epochs. Existing columns with these names are replaced.
        """
        totals = self.pieces.groupBy("row_id").agg(F.sum("length").alias("taken"))
        rows = _join_sources(self.rows.join(totals, "row_id", "left"), self.sources)
        return unpack_row(
            rows,
            size="size",
            source_size="source_size",
            target="target",
            taken="coalesce(taken, 0)",
        )

    def documents(self) -> DataFrame:
        """Return the unchanged input rows in mixture order, once for each epoch in which they are sampled.

        A document that straddles its source's target is included in full if at least half of it fits, else dropped.
        """
        occurrences = self.pieces.groupBy("row_id", "epoch").agg(
            *named(place="min((slot, offset))", taken="sum(length)")
        )
        sampled_rows = self.rows.join(
            broadcast_if_small(materialize_as_table(occurrences), 64), "row_id"
        )
        return (
            sampled_rows.where("2 * taken >= size")
            .orderBy("place.slot", "place.offset")
            .select("row.*")
        )


def _join_sources(rows: DataFrame, sources: DataFrame) -> DataFrame:
    return lookup_join(rows, broadcast_if_small(sources, _SOURCE_ROW_BYTES), ["source"])


def _compute_source_targets(rows: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute targets by water-filling: every source gets the same amount per unit of weight, up to its cap."""
    source_sizes = rows.groupBy("source").agg(
        *named(source_size="sum(size)", n_documents="count(*)")
    )
    numbered_sources = (
        OrderedGroups.of(source_sizes, [], [isnull("source"), "source"])
        .numbered("source_no")
        .rows()
    )
    weighted_sources = numbered_sources.withColumn(
        "weight", _source_weight(config.weights)
    )
    capped_sources = materialize(
        weighted_sources.withColumns(
            to_column_map(most=f"if(weight > 0, {config.max_epochs} * source_size, 0)")
        )
    )
    target = f"least(double(most), weight * {_solve_amount_per_weight(capped_sources, config.total_share)}d)"
    return capped_sources.withColumns(to_column_map(target=target)).drop("most")


def _solve_amount_per_weight(sources: DataFrame, total_share: float) -> float:
    """Solve for the amount per unit of weight, redistributing any shortfall until no more sources hit their cap.

    This is Newton's method, so it converges in a few passes regardless of the number of sources. Each pass collects
    one row of integer aggregates per distinct weight, so the result does not depend on summation order.
    """
    amount = 0.0
    while True:
        is_capped = f"weight * {amount}d > most"
        aggregations = named(
            size="sum(source_size)",
            given=f"sum(if({is_capped}, most, 0))",
            n_open=f"count_if(NOT {is_capped})",
        )
        totals_by_weight = sources.groupBy("weight").agg(*aggregations).collect()
        remaining_budget = total_share * sum(
            row.size for row in totals_by_weight
        ) - sum(row.given for row in totals_by_weight)
        uncapped_weight = math.fsum(row.weight * row.n_open for row in totals_by_weight)
        if not uncapped_weight or remaining_budget / uncapped_weight <= amount:
            return amount
        amount = remaining_budget / uncapped_weight


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if not isinstance(weights, Mapping):
        return lit([float(weight) for weight in weights])[
            expr(f"int((source_no - 1) % {len(weights)})")
        ]
    map_entries = ", ".join(
        f"{quoted(name)}, {float(weight)}d"
        for name, weight in weights.items()
        if name is not None
    )
    weight_lookup = f"coalesce(try_element_at(cast(map({map_entries}) AS map<string, double>), source), 0)"
    return expr(f"if(source IS NULL, {float(weights.get(None, 0))}d, {weight_lookup})")


def _with_block_ranges(sources: DataFrame, block_size: int) -> DataFrame:
    """Add each source's ``quota`` and its cumulative range ``[first_point, end_point)``, in whole blocks."""
    n_blocks = f"(quota + {block_size - 1}) div {block_size}"
    with_quota = sources.withColumns(to_column_map(quota="bigint(round(target))"))
    with_end_point = (
        OrderedGroups.of(with_quota, [], ["source_no"])
        .running_total("end_point", expr(n_blocks))
        .rows()
    )
    return with_end_point.withColumns(
        to_column_map(first_point=f"end_point - {n_blocks}")
    )


def _build_schedule(sources: DataFrame) -> DataFrame:
    """Return each slot with its source, and its rank among that source's slots as ``block``.

    Point i is the bit reversal of i. Points beyond the last source's range are skipped, so every
    source gets exactly as many slots as it has blocks.
    """
    n_slots = sources.selectExpr("coalesce(max(end_point), 0)").first()[0]
    bits = range(max(n_slots - 1, 1).bit_length())
    point = " + ".join(
        f"shiftleft(bigint(getbit(id, {bit})), {bits[-1] - bit})" for bit in bits
    )
    points = (
        sources.sparkSession.range(2 ** len(bits))
        .select(*named(point=point))
        .where(f"point < {n_slots}")
    )

    def rank_in_range(start: str, end: str) -> str:
        """Return SQL that counts the points in ``[start, end)`` that precede this one in the sequence.

        An earlier point matches this one below some bit, at which it has 0 and this one has 1.
        """

        def count_below(limit: str, bit: int) -> str:
            return f"shiftright({limit} - 1 - (point & {2**bit - 1}), {bit + 1})"

        return " + ".join(
            f"getbit(point, {bit}) * ({count_below(end, bit)} - {count_below(start, bit)})"
            for bit in bits
        )

    cells = f"explode(sequence(first_point div {_POINTS_PER_CELL}, (end_point - 1) div {_POINTS_PER_CELL}))"
    source_ranges = sources.where("quota > 0").select(
        "source_no", "first_point", "end_point", *named(cell=cells)
    )
    joined = points.withColumns(
        to_column_map(cell=f"point div {_POINTS_PER_CELL}")
    ).join(source_ranges.hint("merge"), "cell")
    ranks = named(
        slot=rank_in_range("0", str(n_slots)),
        block=rank_in_range("first_point", "end_point"),
    )
    return joined.where("point >= first_point AND point < end_point").select(
        "source_no", *ranks
    )


def _salt_duplicate_rows(rows: DataFrame) -> DataFrame:
    """Salt rows with the same id, source and size, which would otherwise stay adjacent and skew one task."""
    duplicate_keys = ["source", "size", "draw"]
    if not rows.groupBy(*duplicate_keys).count().where("count > 1").count():
        return rows
    numbered_rows = (
        OrderedGroups.of(rows, duplicate_keys, ["row_id"]).numbered("copy").rows()
    )
    return numbered_rows.withColumns(
        to_column_map(draw="if(copy = 1, draw, xxhash64(draw, copy))")
    ).drop("copy")


def _split_into_blocks(
    rows: DataFrame, sources: DataFrame, block_size: int
) -> DataFrame:
    """Concatenate each source's shuffled epochs up to its quota, and split the result into blocks."""
    salted_rows = _salt_duplicate_rows(
        rows.where("size > 0").select("row_id", "source", "size", "draw")
    )
    epoch_rows = (
        _join_sources(salted_rows, sources)
        .where("quota > 0")
        .withColumn("epoch", expr("explode(sequence(0, (quota - 1) div source_size))"))
        .withColumn("draw", xxhash64("draw", "size", "epoch"))
        .withColumn("hand", expr("pmod(draw, ceil(sqrt(n_documents)))"))
    )
    bucket_keys = ["source_no", "epoch", "hand"]
    bucket_sizes = epoch_rows.groupBy(*bucket_keys).agg(
        F.sum("size").alias("hand_size")
    )
    bucket_offset = (
        "sum(hand_size) OVER (PARTITION BY source_no ORDER BY epoch, hand) - hand_size"
    )
    offset_in_bucket = F.sum("size").over(
        Window.partitionBy(*bucket_keys).orderBy("draw", "row_id")
    ) - col("size")
    segments = (
        epoch_rows.withColumn("in_hand", offset_in_bucket)
        .join(
            bucket_sizes.select(*bucket_keys, *named(before_hand=bucket_offset)),
            bucket_keys,
        )
        .withColumns(
            to_column_map(
                begin="before_hand + in_hand",
                stop="least(before_hand + in_hand + size, quota)",
            )
        )
        .where("begin < quota")
        .withColumn(
            "block",
            expr(
                f"explode(sequence(begin div {block_size}, (stop - 1) div {block_size}))"
            ),
        )
    )
    segment_start = f"greatest(begin, block * {block_size})"
    segment_columns = named(
        offset=f"{segment_start} % {block_size}",
        start=f"{segment_start} - begin",
        length=f"least(stop, (block + 1) * {block_size}) - {segment_start}",
    )
    return segments.select(
        "source_no", "block", "source", "row_id", "epoch", *segment_columns
    )
