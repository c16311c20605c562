"""Streaming detection of nitrate episodes: consecutive samples that exceed the limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from landbase.operators.groundwater import (
    validate_samples,
    find_nitrate_episodes,
    sample_fault_reason,
)
from landbase.operators.skew import lookup_join
from landbase.sources.folders import join_path
from landbase.sources.stored import TOMBSTONE_COL, BatchLog, KeyedTable
from landbase.sources.tables import SAMPLES_FEED
from landbase.streaming.runner import CATCH_UP, Pace, first_deliveries, run_stream

_EPISODES_SCHEMA = (
    "well_id bigint, first_sample_id bigint, started_at timestamp, ended_at timestamp,"
    " n_samples bigint, peak_mg_l double, is_open boolean, holding_id bigint"
)


class NitrateEpisodes:
    """Maintains ``episodes``. Appends deduplicated samples to ``samples``, and invalid ones also to ``quarantine``.

    A late-arriving sample may extend, create or split an episode anywhere in a well's history, so episodes
    are recomputed for every well in a micro-batch from ``usable_samples``, which stores valid samples by well.
    """

    def __init__(self, spark: SparkSession, folder: str, wells: DataFrame):
        self._folder, self._wells = folder, wells
        self._samples = BatchLog(
            spark, join_path(folder, "samples"), SAMPLES_FEED.schema
        )
        self.quarantine = BatchLog(
            spark,
            join_path(folder, "quarantine"),
            f"{SAMPLES_FEED.schema}, fault string",
        )
        self._usable = KeyedTable(
            spark,
            join_path(folder, "usable_samples"),
            SAMPLES_FEED.schema,
            ["well_id", "sample_id"],
        )
        self._episodes = KeyedTable(
            spark,
            join_path(folder, "episodes"),
            _EPISODES_SCHEMA,
            ["well_id", "first_sample_id"],
        )

    def follow(self, samples: DataFrame, pace: Pace = CATCH_UP) -> None:
        """Consume the sample stream and update the episodes table after each micro-batch."""
        run_stream(
            first_deliveries(samples, ["sample_id"]), self._folder, self._store, pace
        )

    def read(self) -> DataFrame:
        """Return the episodes detected so far, with the well's owner as ``holding_id``."""
        return self._episodes.read()

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        # Write the batch before any join: the streaming session cannot use AQE to split a skewed well_id.
        new_samples = self._samples.append(batch_id, batch)
        self.quarantine.append(
            batch_id,
            validate_samples(new_samples, self._wells).where("fault IS NOT NULL"),
        )

        affected_wells = self._wells.join(
            new_samples.select("well_id").distinct(), "well_id"
        )
        owners = affected_wells.select("well_id", col("owner_id").alias("holding_id"))
        self._usable.commit(batch_id, new_samples.where(sample_fault_reason().isNull()))
        history = lookup_join(
            self._usable.read(near=new_samples), owners, ["well_id"], "left_semi"
        )
        current_episodes = lookup_join(
            find_nitrate_episodes(history.drop("received_at")), owners, ["well_id"]
        )
        keys = list(self._episodes.keys)
        stored_episodes = self._episodes.read(before=batch_id, near=new_samples)
        previous_episodes = lookup_join(
            stored_episodes, owners, ["well_id"], "left_semi"
        )
        changes = current_episodes.join(previous_episodes.select(*keys), keys, "full")
        self._episodes.commit(
            batch_id, changes.withColumn(TOMBSTONE_COL, isnull("n_samples"))
        )
