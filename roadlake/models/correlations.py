"""Correlations between weather and traffic measures.

Each traffic reading is paired with the mean weather for its hour. Because that mean is constant
within the hour, reading-level correlations can be computed exactly from hourly aggregates: total
covariance is the covariance of the hourly means plus the mean within-hour covariance.
"""

import sys
from itertools import combinations, combinations_with_replacement, product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    covar_pop,
    expr,
    greatest,
    inline_outer,
    least,
    lit,
    struct,
    when,
)

from roadlake.feeds import WEATHER
from roadlake.plans.enrichment import TRAFFIC_FLOW_MEASURES, HOURLY_MEASURES
from roadlake.plans.silver import clean_all_feeds
from roadlake.plans.weather import CITY_HOUR_KEYS, compute_hourly_means, with_hour
from roadlake.registry import job
from roadlake.sources.inputs import create_small_df


@job
def weather_traffic_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each weather measure with each traffic measure, per area."""
    pairs = [
        struct(
            lit(weather).alias("weather_measure"),
            lit(traffic).alias("traffic_measure"),
            expr(f"sum(nvl2({weather} + {traffic}, readings, 0))").alias("readings"),
            _pearson(traffic, weather).alias("correlation"),
        )
        for weather, traffic in product(HOURLY_MEASURES, TRAFFIC_FLOW_MEASURES)
    ]
    return (
        _centred_hourly_means(spark, data_dir, ["area"])
        .groupBy("area")
        .agg(array(*pairs).alias("pairs"))
        .select("area", inline_outer("pairs"))
    )


@job
def weather_traffic_factors(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Compute the top ``count`` principal components of the nine weather and traffic measures.

    Spark aggregates the readings into a 9 x 9 correlation matrix, which NumPy then decomposes.
    """
    measures = [*TRAFFIC_FLOW_MEASURES, *HOURLY_MEASURES]
    hourly_means = _centred_hourly_means(spark, data_dir, [])
    correlations = list(
        hourly_means.agg(
            *(_pearson(x, y) for x, y in combinations(measures, 2))
        ).first()
    )

    loadings = []
    if None not in correlations:
        matrix = np.eye(len(measures))
        matrix[np.triu_indices(len(measures), k=1)] = correlations
        eigenvalues, eigenvectors = np.linalg.eigh(matrix, UPLO="U")
        for factor in range(1, count + 1):
            eigenvector, variance_share = eigenvectors[:, -factor], eigenvalues[
                -factor
            ] / len(measures)
            component = eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
            loadings += [
                (factor, name, loading, variance_share)
                for name, loading in zip(measures, component)
            ]
    schema = "factor int, measure string, loading double, variance_share double"
    return create_small_df(spark, loadings, schema)


def _centred_hourly_means(
    spark: SparkSession, data_dir: str, keys: list[str]
) -> DataFrame:
    """Return hourly means centred on the group mean, and the count of ``readings`` with weather."""
    base_columns = ["city", "date_time"]
    traffic, weather = clean_all_feeds(
        spark,
        data_dir,
        [*keys, *base_columns, *TRAFFIC_FLOW_MEASURES],
        [*base_columns, *WEATHER.measure_names],
    )
    traffic_pairs = combinations_with_replacement(TRAFFIC_FLOW_MEASURES, 2)
    hourly_traffic = (
        with_hour(traffic)
        .groupBy(*keys, *CITY_HOUR_KEYS)
        .agg(
            F.count("*").alias("readings"),
            *(avg(name).alias(name) for name in TRAFFIC_FLOW_MEASURES),
            *(covar_pop(x, y).alias(f"{x}_with_{y}") for x, y in traffic_pairs),
            *(
                _extremes(name, F.min(name), F.max(name))
                for name in TRAFFIC_FLOW_MEASURES
            ),
        )
    )
    readings = col("readings")
    window = Window.partitionBy("city", *keys)
    centred = {
        name: col(name)
        - F.sum(readings * col(name)).over(window) / F.sum(readings).over(window)
        for name in (*TRAFFIC_FLOW_MEASURES, *HOURLY_MEASURES)
    }
    hourly_weather = compute_hourly_means(
        weather, *map(_mean_bounds, WEATHER.measure_names)
    )
    return (
        hourly_traffic.join(hourly_weather, CITY_HOUR_KEYS, "left")
        .withColumn("readings", when(col("weather_rows") > 0, readings))
        .withColumns(centred)
        # Centre a second time to remove the rounding error of the first mean.
        .withColumns(centred)
    )


def _extremes(measure: str, low: Column, high: Column) -> Column:
    """Build a struct of hourly bounds: the minimum is <= ``low`` and the maximum is >= ``high``."""
    return struct(low.alias("low"), high.alias("high")).alias(f"{measure}_extremes")


def _mean_bounds(name: str) -> Column:
    """Bound an hourly weather mean, allowing one ULP of rounding error per summed reading."""
    mean = avg(name)
    min_value = F.min(name)
    max_value = F.max(name)
    error = (
        F.count(name)
        * sys.float_info.epsilon
        * greatest(F.abs(min_value), F.abs(max_value))
    )
    measure = name if name in HOURLY_MEASURES else f"weather_{name}"
    return _extremes(
        measure, least(mean + error, max_value), greatest(mean - error, min_value)
    )


def _pearson(x: str, y: str) -> Column:
    """Aggregate centred hourly means into a Pearson correlation; null if a measure is constant."""

    def covariance_sql(a: str, b: str) -> str:
        within_hour_cov = (
            f"{a}_with_{b}" if {a, b} <= set(TRAFFIC_FLOW_MEASURES) else "0"
        )
        return f"(sum(readings * ({a} * {b} + {within_hour_cov})) / sum(readings))"

    def has_variance_sql(measure: str) -> str:
        filter_clause = "FILTER (WHERE readings IS NOT NULL)"
        return f"min({measure}_extremes.low) {filter_clause} < max({measure}_extremes.high) {filter_clause}"

    correlation = f"try_divide({covariance_sql(x, y)}, sqrt({covariance_sql(x, x)} * {covariance_sql(y, y)}))"
    return expr(
        f"CASE WHEN {has_variance_sql(x)} AND {has_variance_sql(y)} THEN {correlation} END"
    )
