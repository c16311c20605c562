"""Row numbers, running totals and previous values in groups of any size.

A window sends each group to one task. Here a group too large for that is cut by range into
consecutive slices, the window runs per slice, and one summary row per slice carries the result on.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from landbase.functions.columns import Expression
from landbase.operators.skew import (
    broadcast_if_small,
    find_hot_keys,
    lookup_join,
    rows_per_task,
)
from landbase.workspace import materialize

# Beyond this many tasks, slices grow instead.
_MAX_SLICES = 50_000


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys``, each group ascending by ``order``, which must leave no ties."""

    keys: Sequence[str]
    order: Sequence[Expression]
    ordinary: DataFrame
    sliced: DataFrame | None

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[Expression]
    ) -> OrderedGroups:
        """Store the rows, count each group and slice the hot ones. Null is a key like any other."""
        rows, limit = materialize(rows), rows_per_task(rows)
        tagged = rows.withColumn("_group", xxhash64(lit(0), *keys))
        hot = find_hot_keys(tagged, "_group", limit)
        (n_hot_rows,) = hot.agg(F.sum("count")).first()
        if not n_hot_rows:
            return cls(["_group", *keys], order, tagged, None)

        hot = broadcast_if_small(hot.select("_group"), 64)
        ordinary, crowded = (
            lookup_join(tagged, hot, ["_group"], how) for how in ("anti", "semi")
        )
        ranges = crowded.repartitionByRange(
            min(n_hot_rows // limit + 1, _MAX_SLICES), *keys, *order
        )
        # Range bounds differ from one evaluation to the next, so the slices are fixed on storage.
        sliced = materialize(ranges.withColumn("_slice", spark_partition_id()))
        return cls(["_group", *keys], order, ordinary, sliced)

    def numbered(self, name: str) -> OrderedGroups:
        """Add each row's place in its group, from 1."""
        return self.running_count(name, lit(True))

    def sized(self, name: str) -> OrderedGroups:
        """Add the number of rows in each row's group."""
        whole = (Window.unboundedPreceding, Window.unboundedFollowing)
        ordinary = self.ordinary.withColumn(
            name, count("*").over(self._rows().rowsBetween(*whole))
        )
        if self.sliced is None:
            return replace(self, ordinary=ordinary)
        total = F.sum("_summary").over(self._slices().rowsBetween(*whole))
        sliced = self._carry(count("*"), total).withColumnRenamed("_carried", name)
        return replace(self, ordinary=ordinary, sliced=sliced)

    def running_count(self, name: str, condition: Column) -> OrderedGroups:
        """Add how many rows of the group meet a condition, up to and including each row."""
        return self._running(name, count_if(condition))

    def running_total(self, name: str, amount: Column) -> OrderedGroups:
        """Add the group's sum of an amount that is never null, up to and including each row."""
        return self._running(name, F.sum(amount))

    def previous(self, name: str, value: Column) -> OrderedGroups:
        """Add the value that the row before has; null on a group's first row."""
        ordinary = self.ordinary.withColumn(name, lag(value).over(self._rows()))
        if self.sliced is None:
            return replace(self, ordinary=ordinary)
        in_slice = self._rows("_slice")
        last = max_by(value, struct(*self.order))
        before = when(row_number().over(in_slice) == 1, col("_carried"))
        sliced = self._carry(last, lag("_summary").over(self._slices())).withColumn(
            name, before.otherwise(lag(value).over(in_slice))
        )
        return replace(self, ordinary=ordinary, sliced=sliced.drop("_carried"))

    def rows(self) -> DataFrame:
        """All rows, with the columns added so far."""
        if self.sliced is None:
            return self.ordinary.drop("_group")
        return self.ordinary.unionByName(self.sliced.drop("_slice")).drop("_group")

    def _running(self, name: str, additive: Column) -> OrderedGroups:
        so_far = (Window.unboundedPreceding, Window.currentRow)
        ordinary = self.ordinary.withColumn(
            name, additive.over(self._rows().rowsBetween(*so_far))
        )
        if self.sliced is None:
            return replace(self, ordinary=ordinary)
        earlier = F.sum("_summary").over(self._slices().rowsBetween(*so_far)) - col(
            "_summary"
        )
        total = col("_carried") + additive.over(
            self._rows("_slice").rowsBetween(*so_far)
        )
        sliced = self._carry(additive, earlier).withColumn(name, total)
        return replace(self, ordinary=ordinary, sliced=sliced.drop("_carried"))

    def _rows(self, *within: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *within).orderBy(*self.order)

    def _slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("_slice")

    def _carry(self, summary: Column, from_earlier_slices: Column) -> DataFrame:
        slice_keys = [*self.keys, "_slice"]
        summaries = self.sliced.groupBy(*slice_keys).agg(summary.alias("_summary"))
        carried = materialize(
            summaries.select(*slice_keys, from_earlier_slices.alias("_carried"))
        )
        return lookup_join(
            self.sliced,
            broadcast_if_small(carried, "64 + length(string(struct(*)))"),
            slice_keys,
        )
