"""Record linkage classifier that matches platform farms to registry holdings, trained on clerical review labels.

Each side is first aggregated to its most frequent name, location and tax number. Each pair then
needs only one comparison, regardless of how many plots and parcels it has.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, array_size, col, lit

from landbase.functions.columns import to_column_map, named, make_struct
from landbase.functions.text import extract_digits, normalize_name
from landbase.models.training import TEST, TRAIN, fit, row_role, filter_by_role
from landbase.operators.skew import lookup_join

# Null features are imputed as 0; the last two features are missing-value indicators.
FEATURES = {
    "farm_name_covered": "try_divide(n_shared_trigrams, array_size(farm_trigrams))",
    "holding_name_covered": "try_divide(n_shared_trigrams, array_size(holding_trigrams))",
    "tax_number_equal": "farm.tax_digits = string(holding_id)",
    "tax_number_included": "contains(farm.tax_digits, string(holding_id))",
    "tax_number_close": "levenshtein(farm.tax_digits, string(holding_id), 1) >= 0",
    "same_parish": "farm.parish = holding.parish",
    "same_municipality": "farm.municipality = holding.municipality",
    "name_unknown": "n_shared_trigrams IS NULL",
    "tax_number_unknown": "farm.tax_digits IS NULL",
}


def build_pair_features(
    links: DataFrame, plots: DataFrame, records: DataFrame
) -> DataFrame:
    """Add ``row_role`` and the ``FEATURES`` to each link. Features never use the labels, to avoid leakage."""
    common_fields = {
        "name": "holding_name",
        "parish": "lower(trim(parish))",
        "municipality": "lower(trim(municipality))",
    }
    farms = _get_most_frequent_values(
        plots.distinct(),
        "farm_code",
        "farm",
        **common_fields,
        tax_digits=extract_digits("tax_ref"),
    )
    holdings = _get_most_frequent_values(
        records, "holding_id", "holding", **common_fields
    )
    pairs = lookup_join(
        lookup_join(links, farms, ["farm_code"]), holdings, ["holding_id"]
    )
    trigrams = {
        f"{side}_trigrams": _trigrams(f"{side}.name") for side in ("farm", "holding")
    }
    with_trigrams = pairs.withColumns(to_column_map(**trigrams)).withColumn(
        "n_shared_trigrams", array_size(array_intersect(*trigrams))
    )
    return with_trigrams.select(
        *links.columns,
        *named(row_role=row_role("same_farm", "holding_id", unlabelled="pending")),
        *named(
            **{name: f"coalesce(double({expr}), 0)" for name, expr in FEATURES.items()}
        ),
    )


def train(pairs: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression on the training split, or return ``None`` if it lacks either class."""
    if filter_by_role(pairs, TRAIN).select("same_farm").distinct().count() < 2:
        return None
    return fit(
        LogisticRegression(regParam=0.001, tol=1e-5), list(FEATURES), _with_label(pairs)
    )


def score(pairs: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``score``, the probability that a pair is a match. Defaults to 0.5 if there is no model."""
    if model is None:
        return pairs.withColumn("score", lit(0.5))
    match_probability = F.round(vector_to_array(col("probability"))[1], 9)
    return model.transform(pairs).select(
        *pairs.columns, match_probability.alias("score")
    )


def evaluate_link_model(scored_pairs: DataFrame) -> DataFrame:
    """Return one row with the test split's class counts and ROC AUC, which is null unless both classes occur."""
    test_df = _with_label(filter_by_role(scored_pairs, TEST))
    class_counts = test_df.agg(
        *named(n_same="count_if(same_farm)", n_different="count_if(NOT same_farm)")
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    auc = evaluator.evaluate(test_df) if all(class_counts.first()) else None
    return class_counts.withColumn("area_under_roc", lit(auc).cast("double"))


def _get_most_frequent_values(
    df: DataFrame, key: str, side: str, **fields: str
) -> DataFrame:
    """Return each text field's mode per key, in a struct named ``side``. Ties go to the smallest value."""
    unpivoted = df.select(key, *named(**fields)).unpivot(
        key, list(fields), "field", "value"
    )
    value_counts = unpivoted.where("value != ''").groupBy(key, "field", "value").count()
    mode_expr = "min_by(value, struct(-count, value))"
    modes = {field: f"{mode_expr} FILTER (WHERE field = '{field}')" for field in fields}
    return value_counts.groupBy(key).agg(make_struct(**modes).alias(side))


def _trigrams(name: str) -> str:
    """Return SQL for the normalized name's distinct character trigrams, which tolerate typos and reordering."""
    return f"array_distinct(regexp_extract_all(concat(' ', {normalize_name(name)}, ' '), '(?=(...))', 1))"


def _with_label(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("label", col("same_farm").cast("double"))
