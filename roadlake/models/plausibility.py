"""Anomaly detection for readings whose values are in range but mutually inconsistent.

Each check compares one value with its distribution over all readings in the same context. The
surprisal is the log of how much rarer the value is than the most typical one: 0 for the most
typical value, about 7 for one that is a thousand times rarer.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, hour, lit, log, log1p, when

from roadlake.feeds import (
    AREAS,
    CONGESTION_LEVELS,
    ROAD_CONDITIONS,
    TRAFFIC,
    WEATHER,
    WEATHER_CONDITIONS,
)
from roadlake.functions.labels import classify, replace_invalid_label
from roadlake.functions.numbers import null_as_zero
from roadlake.functions.times import is_weekend
from roadlake.models.features import band
from roadlake.operators.cleaning import survivors
from roadlake.operators.joins import Lookup
from roadlake.operators.quantiles import exact_quantiles
from roadlake.plans.enrichment import CONDITION_INPUT_COLUMNS, add_hourly_weather
from roadlake.plans.silver import clean_weather
from roadlake.registry import job
from roadlake.session import run_concurrently
from roadlake.sources.inputs import read_feed
from roadlake.sources.scratch import materialize

# Flag a reading if any of its values is over roughly 150 times rarer than the most typical one.
_SURPRISAL_THRESHOLD = 5.0

# Log-transformed measures are modeled with Student's t, whose heavy tails tolerate outliers.
_DEGREES_OF_FREEDOM = 8
_IQR_TO_SCALE_DIVISOR = 1.41
_MIN_SCALE = 0.15


@job
def implausible_reading_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each clean traffic reading for inconsistency among its values and the hourly weather.

    ``score`` is the total surprisal of all checks, ``main_reason`` names the highest-scoring
    check, and ``implausible`` is true if that check exceeds the threshold. Values that cleaning
    has to repair anyway are not scored.
    """
    raw_df = read_feed(spark, data_dir, TRAFFIC)
    columns = [
        "row_seq",
        "city",
        "area",
        "date_time",
        "congestion_level",
        "road_condition",
    ]
    traffic_df, weather_df = run_concurrently(
        spark,
        lambda: survivors(raw_df, TRAFFIC, columns, keep_raw=TRAFFIC.measure_names),
        lambda: clean_weather(
            spark, data_dir, [*CONDITION_INPUT_COLUMNS, "visibility_m"]
        ),
    )
    df = materialize(_extract_features(add_hourly_weather(traffic_df, weather_df)))
    checks = {
        "speed_for_volume": partial(
            _numeric_surprisal, df, "speed", ["volume_band", "road"]
        ),
        "volume_for_time": partial(
            _numeric_surprisal, df, "volume", ["place", "weekend", "hour"]
        ),
        "congestion_for_flow": partial(
            _categorical_surprisal, df, "level", ["volume_band", "speed_band"]
        ),
        "accidents_for_volume": partial(
            _categorical_surprisal, df, "accident_band", ["volume_band", "road"]
        ),
        "road_for_weather": partial(_categorical_surprisal, df, "road", ["sky"]),
        "visibility_for_weather": partial(
            _categorical_surprisal, df, "visibility_band", ["haze_band"]
        ),
    }
    for name, (baseline, surprisal) in zip(
        checks, run_concurrently(spark, *checks.values())
    ):
        df = baseline.join_to(df).select(
            *df.columns, null_as_zero(surprisal).alias(name)
        )

    max_score = col("worst")
    reason = classify(
        [(max_score == 0, None), *((col(name) == max_score, name) for name in checks)]
    )
    return df.withColumn("worst", greatest(*checks)).select(
        "row_seq",
        "date_time",
        sum(map(col, checks), lit(0.0)).alias("score"),
        reason.alias("main_reason"),
        (max_score > _SURPRISAL_THRESHOLD).alias("implausible"),
        *checks,
    )


def _categorical_surprisal(
    rows: DataFrame, trait: str, circumstances: list[str]
) -> tuple[Lookup, Column]:
    """Return a frequency lookup and a surprisal expression for a low-cardinality column."""
    keys = [*circumstances, trait]
    counts_df = rows.dropna(subset=keys).groupBy(*keys).count()
    baseline_df = counts_df.withColumn(
        "most", F.max("count").over(Window.partitionBy(*circumstances))
    )
    return Lookup(baseline_df, keys), log((col("most") + 1) / (col("count") + 1))


def _numeric_surprisal(
    rows: DataFrame, measure: str, circumstances: list[str]
) -> tuple[Lookup, Column]:
    """Return a baseline lookup and a surprisal expression for a measure's ratio to its median."""
    quartiles = {"lower": 0.25, "middle": 0.5, "upper": 0.75}
    scale = greatest(
        (log1p("upper") - log1p("lower")) / _IQR_TO_SCALE_DIVISOR, lit(_MIN_SCALE)
    )
    baseline_df = (
        rows.dropna(subset=circumstances)
        .transform(exact_quantiles, circumstances, measure, quartiles)
        .select(*circumstances, log1p("middle").alias("usual"), scale.alias("spread"))
    )
    z_score = (log1p(measure) - col("usual")) / col("spread")
    surprisal = (
        (_DEGREES_OF_FREEDOM + 1) / 2 * log1p(F.pow(z_score, 2) / _DEGREES_OF_FREEDOM)
    )
    return Lookup(baseline_df, circumstances), surprisal


def _extract_features(readings_df: DataFrame) -> DataFrame:
    """Select the features used by the checks. Missing or invalid values become null."""

    def valid_raw_value(name: str) -> Column:
        value = col(f"raw_{name}")
        measure = TRAFFIC.measure(name)
        return when(value.between(measure.low, measure.high), value)

    def bin_measure(name: str, num_bins: int) -> Column:
        return band(valid_raw_value(name), TRAFFIC.measure(name), num_bins)

    return readings_df.select(
        "row_seq",
        "date_time",
        is_weekend(col("date_time")).alias("weekend"),
        hour("date_time").alias("hour"),
        replace_invalid_label(col("area"), AREAS, None).alias("place"),
        valid_raw_value("vehicle_count").alias("volume"),
        valid_raw_value("avg_speed_kmh").alias("speed"),
        bin_measure("vehicle_count", 16).alias("volume_band"),
        bin_measure("avg_speed_kmh", 16).alias("speed_band"),
        bin_measure("accident_count", 3).alias("accident_band"),
        bin_measure("visibility_m", 8).alias("visibility_band"),
        replace_invalid_label(col("congestion_level"), CONGESTION_LEVELS, None).alias(
            "level"
        ),
        replace_invalid_label(col("road_condition"), ROAD_CONDITIONS, None).alias(
            "road"
        ),
        replace_invalid_label(col("weather_condition"), WEATHER_CONDITIONS, None).alias(
            "sky"
        ),
        band(col("weather_visibility_m"), WEATHER.measure("visibility_m"), 24).alias(
            "haze_band"
        ),
    )
