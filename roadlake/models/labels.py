"""Prediction of missing or invalid labels from a reading's measures.

The model is naive Bayes on binned measures. It is trained in one scan from a fixed-size table of
counts, and does not depend on row order or partitioning.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_max, coalesce, col, get, lit, struct

from roadlake.feeds import CONGESTION_LEVELS, TRAFFIC, WEATHER, WEATHER_CONDITIONS, Feed
from roadlake.functions.labels import replace_invalid_label
from roadlake.functions.numbers import double_array_literal
from roadlake.functions.text import respell
from roadlake.models.features import band, role
from roadlake.operators.cleaning import survivors
from roadlake.operators.columns import stack
from roadlake.registry import job
from roadlake.rules import Measure
from roadlake.sources.inputs import read_feed

_NUM_BINS = 32
_SMOOTHING = 0.5


def train_label_classifier(
    train_df: DataFrame,
    measures: Sequence[Measure],
    classes: Sequence[str],
    default: str,
) -> Column:
    """Train the classifier and return an expression for the most likely ``label``.

    Falls back to ``default`` if the training set is empty. Null measures add no evidence.
    """
    bins = {
        measure.name: band(col(measure.name), measure, _NUM_BINS)
        for measure in measures
    }
    binned_df = stack(train_df, bins, keep=["label"])
    bin_counts = binned_df.groupBy("label", "column_name", "value").count().collect()
    if not bin_counts:
        return lit(default)

    def class_log_score(label: str) -> Column:
        class_rows = [row for row in bin_counts if row.label == label]
        score = lit(float(np.log(sum(row["count"] for row in class_rows))))
        for name, bin_index in bins.items():
            counts = np.full(_NUM_BINS + 1, _SMOOTHING)
            for row in class_rows:
                if row.column_name == name and row.value is not None:
                    counts[row.value] += row["count"]
            log_likelihood = get(
                double_array_literal(np.log(counts / counts.sum())), bin_index
            )
            score += coalesce(log_likelihood, lit(0.0))
        return score

    seen = [label for label in classes if any(row.label == label for row in bin_counts)]
    scores = [
        struct(class_log_score(c).alias("score"), lit(c).alias("label")) for c in seen
    ]
    return array_max(array(*scores))["label"]


def predict_label(
    raw_df: DataFrame,
    feed: Feed,
    column: str,
    classes: Sequence[str],
    default: str,
    predictors: Sequence[str],
) -> DataFrame:
    """Return the split role, reported label (null if invalid) and prediction per cleaned row."""
    reported = replace_invalid_label(
        respell(col(f"raw_{column}"), classes), classes, None
    )
    df = (
        survivors(
            raw_df, feed, ["row_seq", "date_time", *predictors], keep_raw=[column]
        )
        .withColumn("label", reported)
        .withColumn("role", role(col("label"), col("date_time")))
    )
    measures = [feed.measure(name) for name in predictors]
    predicted = train_label_classifier(
        df.filter("role = 'train'"), measures, classes, default
    )
    return df.select("row_seq", "role", "label", predicted.alias("predicted"))


@job
def predict_congestion_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict congestion levels from volume and speed, improving on mode imputation."""
    raw_df = read_feed(spark, data_dir, TRAFFIC)
    predictors = ["vehicle_count", "avg_speed_kmh"]
    return predict_label(
        raw_df, TRAFFIC, "congestion_level", CONGESTION_LEVELS, "Medium", predictors
    )


@job
def predict_weather_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict weather conditions from the six measures, improving on the default of Clear."""
    raw_df = read_feed(spark, data_dir, WEATHER)
    predictors = WEATHER.measure_names
    return predict_label(
        raw_df, WEATHER, "weather_condition", WEATHER_CONDITIONS, "Clear", predictors
    )
