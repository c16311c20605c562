"""Stratified sampling and estimation for the annual farmer survey."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, concat, greatest, least, lit, sha2

from landbase.functions.columns import named, quoted, make_struct, inline_structs
from landbase.functions.numbers import sum_counts, exact_sum
from landbase.operators.ordering import OrderedGroups

STRATUM_COLUMNS = ("seat_municipality", "source")


def draw_stratified_sample(
    sampling_frame: DataFrame, year: int, one_in: int = 10, min_sample_size: int = 2
) -> DataFrame:
    """Sample one in ``one_in`` holdings per stratum, adding ``stratum_size``, ``sample_size`` and ``weight``.

    The holdings with the smallest SHA-256 hash of "year:holding" are selected, so the sample is
    deterministic and auditable, and each year gets an independent draw.
    """
    sampling_hash = sha2(concat(lit(f"{year}:"), col("holding_id").cast("string")), 256)
    ordered_strata = OrderedGroups.of(
        sampling_frame.withColumn("ticket", sampling_hash), STRATUM_COLUMNS, ["ticket"]
    )
    stratum_size = col("stratum_size")
    sample_size = least(
        stratum_size, greatest(ceil(stratum_size / one_in), lit(min_sample_size))
    )
    return (
        ordered_strata.numbered("turn")
        .sized("stratum_size")
        .rows()
        .withColumns({"sample_size": sample_size, "weight": stratum_size / sample_size})
        .where(col("turn") <= col("sample_size"))
        .drop("ticket", "turn")
    )


def estimate_totals(
    sampling_frame: DataFrame, sample: DataFrame, indicators: Sequence[str]
) -> DataFrame:
    """Return each indicator's estimated total, standard error and sampling frame total, by municipality and zone.

    A stratum of N holdings with sample size n and sample variance v adds N * (N - n) * v / n to the variance.
    """
    sample_aggregates = {"n_sampled": "count(*)"}
    for name in indicators:
        variance_factor = (
            "max(double(stratum_size) * (stratum_size - sample_size) / sample_size)"
        )
        sample_aggregates[f"{name}_estimate"] = f"max(weight) * {exact_sum(name)}"
        sample_aggregates[f"{name}_variance"] = (
            f"{variance_factor} * coalesce(var_samp(double({name})), 0)"
        )
    sample_stats = sample.groupBy(*STRATUM_COLUMNS).agg(*named(**sample_aggregates))
    frame_totals = sampling_frame.groupBy(*STRATUM_COLUMNS).agg(
        *named(**{f"{name}_total": exact_sum(name) for name in indicators})
    )
    strata = sample_stats.unionByName(frame_totals, allowMissingColumns=True)

    frame_aggregates = {
        name: exact_sum(name) for name in frame_totals.drop(*STRATUM_COLUMNS).columns
    }
    sums = named(
        **{name: sum_counts(name) for name in sample_aggregates}, **frame_aggregates
    )
    municipalities = strata.groupBy("seat_municipality").agg(
        *named(level="'municipality'"), *sums
    )
    levels = municipalities.unionByName(
        strata.agg(*named(level="'zone'"), *sums), allowMissingColumns=True
    )
    estimates = (
        make_struct(
            indicator=quoted(name),
            n_sampled="n_sampled",
            estimate=f"{name}_estimate",
            std_error=f"if(sqrt({name}_variance) < 1e-6, 0, sqrt({name}_variance))",
            frame_total=f"double({name}_total)",
        )
        for name in indicators
    )
    return levels.select("level", "seat_municipality", inline_structs(estimates))
