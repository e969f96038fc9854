"""Weather regimes: k-means clustering initialized from the reported conditions.

MLlib's k-means supports neither custom initial centroids nor named clusters, so each iteration is
implemented as an aggregation. Only the centroids are carried between iterations.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    stddev_pop,
    struct,
    when,
)

from roadlake.feeds import WEATHER
from roadlake.operators.columns import evaluate_once
from roadlake.plans.silver import clean_weather
from roadlake.registry import job
from roadlake.sources.inputs import create_small_df

Centroids = Mapping[str, Mapping[str, float]]


def fit_centroids(
    df: DataFrame, label_col: str, scales: Mapping[str, float], iterations: int
) -> Centroids:
    """Run k-means and return the centroids for the final assignment step, keyed by name.

    Each label gets one centroid, initialized to the mean of its rows, so ``label_col`` must have
    low cardinality. An empty cluster keeps its previous centroid.
    """
    assigned_df = df.withColumn("regime", col(label_col))
    centroids: Centroids = {}
    for _ in range(iterations):
        means_df = assigned_df.groupBy("regime").agg(
            count("*"), *(avg(m).alias(m) for m in scales)
        )
        updated = {
            **centroids,
            **{row.regime: {m: row[m] for m in scales} for row in means_df.collect()},
        }
        if updated == centroids:
            break
        centroids = updated
        assigned_df = df.withColumn("regime", _nearest_centroid(centroids, scales))
    return centroids


@job
def weather_regimes(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Cluster weather readings by their measures and count matches with reported conditions."""
    measures = WEATHER.measure_names
    label_col = "weather_condition"
    weather_df = clean_weather(spark, data_dir, [label_col, *measures])
    scales = _compute_scales(weather_df, measures)
    centroids = fit_centroids(weather_df, label_col, scales, iterations)
    cluster_stats_df = (
        weather_df.withColumn(
            "regime", evaluate_once(_nearest_centroid(centroids, scales))
        )
        .groupBy("regime")
        .agg(
            count("*").alias("readings"),
            count_if(col(label_col) == col("regime")).alias("same_label"),
            *(avg(name).alias(name) for name in measures),
        )
    )
    regimes_df = create_small_df(
        spark, [(name,) for name in centroids], "regime string"
    )
    return regimes_df.join(cluster_stats_df, "regime", "left").fillna(
        0, ["readings", "same_label"]
    )


def _compute_scales(df: DataFrame, measures: Sequence[str]) -> dict[str, float]:
    """Return each measure's standard deviation, omitting constants as they add no distance."""
    stddevs = [when(F.min(m) < F.max(m), stddev_pop(m)).alias(m) for m in measures]
    return {
        name: scale
        for name, scale in df.agg(*stddevs).first().asDict().items()
        if scale
    }


def _nearest_centroid(centroids: Centroids, scales: Mapping[str, float]) -> Column:
    """Return the name of the nearest centroid by standardized distance, breaking ties by name."""

    def distance_struct(name: str) -> Column:
        deltas = [
            f"((`{m}` - {mean!r}D) * {1 / scales[m]!r}D)"
            for m, mean in centroids[name].items()
        ]
        distance = expr(" + ".join(["0D", *(f"{delta} * {delta}" for delta in deltas)]))
        return struct(distance.alias("distance"), lit(name).alias("name"))

    if not centroids:
        return lit(None).cast("string")
    return array_min(array(*map(distance_struct, centroids)))["name"]
