"""Shared helpers for the supervised models: a deterministic train/test split and pipeline fitting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, when

TRAIN, TEST = "train", "test"

_HOLDOUT_MODULUS = 5


def row_role(label_col: str, group_col: str, unlabelled: str) -> Column:
    """Assign 'train', 'test' or ``unlabelled``. Labelled rows with the same ``group_col`` value share a split."""
    is_held_out = col(group_col) % _HOLDOUT_MODULUS == 0
    return when(isnull(label_col), unlabelled).when(is_held_out, TEST).otherwise(TRAIN)


def filter_by_role(df: DataFrame, role: str) -> DataFrame:
    """Return the rows with the given ``row_role``."""
    return df.where(col("row_role") == role)


def fit(
    estimator: Estimator, feature_cols: Sequence[str], df: DataFrame
) -> PipelineModel:
    """Assemble the numeric feature columns and fit the estimator on the training split only."""
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    model = Pipeline(stages=[assembler, estimator]).fit(filter_by_role(df, TRAIN))
    # Drop the training summary: it references the session, which is not serializable once it has observed a metric.
    model.stages[-1]._java_obj.setSummary(df.sparkSession._jvm.scala.Option.empty())
    return model
