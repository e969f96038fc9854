"""Regression models for speed and accident rates."""

import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, exp, greatest, lit, log, when

from roadlake.feeds import AREAS, ROAD_CONDITIONS, TRAFFIC, WEATHER_CONDITIONS
from roadlake.functions.numbers import clip, finite, null_as_zero
from roadlake.models.features import indicator, role
from roadlake.operators.cleaning import clean
from roadlake.operators.joins import lookup_join
from roadlake.plans.enrichment import CONDITION_INPUT_COLUMNS
from roadlake.plans.silver import clean_weather
from roadlake.plans.weather import CITY_HOUR_KEYS, compute_hourly_condition, with_hour
from roadlake.registry import job
from roadlake.session import run_concurrently
from roadlake.sources.inputs import read_feed, create_small_df

# Knots of the piecewise linear volume effect, in thousands of vehicles.
_VOLUME_KNOTS = (0, 0.5, 1, 1.5, 2, 3, 4, 5, 7)

# Just enough L2 regularization to make the solution unique when features are collinear.
_RIDGE_PENALTY = 1e-5


@job
def predict_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict speed from volume, area, road and weather, improving on median imputation.

    The effects are multiplicative, so a linear model is fitted to log speed.
    """
    raw_df = read_feed(spark, data_dir, TRAFFIC)
    speed = TRAFFIC.measure("avg_speed_kmh")
    columns = ["row_seq", "city", "date_time", "area", "road_condition"]
    traffic_df, conditions_df = run_concurrently(
        spark,
        lambda: clean(
            raw_df, TRAFFIC, [*columns, "vehicle_count", "visibility_m"], [speed.name]
        ),
        lambda: compute_hourly_condition(
            clean_weather(spark, data_dir, CONDITION_INPUT_COLUMNS)
        ),
    )
    raw_speed = col(f"raw_{speed.name}")
    df = (
        lookup_join(with_hour(traffic_df), conditions_df, CITY_HOUR_KEYS)
        .withColumn("label", when(raw_speed.between(speed.low, speed.high), raw_speed))
        .withColumn("role", role(col("label"), col("date_time")))
    )

    features = _speed_features()
    train_df = df.filter("role = 'train'")
    fitted = lit(None).cast("double")
    if not train_df.isEmpty():
        regression = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY)
        model = regression.fit(_build_training_set(train_df, features, log("label")))
        effects = (
            feature * weight
            for feature, weight in zip(features, model.coefficients.toArray())
        )
        fitted = exp(sum(effects, lit(model.intercept)))
    predicted = clip(col("fitted"), speed.low, speed.high).alias("predicted")
    return df.withColumn("fitted", fitted).select("row_seq", "role", "label", predicted)


@job
def accident_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate accident rate ratios per 1,000 vehicles, 10 km/h and adverse road condition.

    The ratios come from a Poisson regression on readings whose raw accident count is within
    bounds. They are null if the training data contains no accidents.
    """
    accidents = TRAFFIC.measure("accident_count")
    raw_accidents = col(f"raw_{accidents.name}")
    measures = ["vehicle_count", "avg_speed_kmh"]
    raw_df = read_feed(spark, data_dir, TRAFFIC)
    train_df = (
        clean(raw_df, TRAFFIC, [*measures, "road_condition"], keep_raw=[accidents.name])
        .filter(raw_accidents.between(accidents.low, accidents.high))
        .dropna(subset=measures)
    )
    features = {
        "vehicles": col("vehicle_count") / 1000,
        "speed": col("avg_speed_kmh") / 10,
        "wet": indicator(col("road_condition") == "Wet"),
        "snowy": indicator(col("road_condition") == "Snowy"),
        "damaged": indicator(col("road_condition") == "Damaged"),
    }

    num_readings, total_accidents = train_df.agg(
        count("*"), F.sum(raw_accidents)
    ).first()
    weights = [math.nan] * (1 + len(features))
    if total_accidents:
        regression = GeneralizedLinearRegression(
            family="poisson", link="log", maxIter=100
        )
        model = regression.fit(
            _build_training_set(train_df, list(features.values()), raw_accidents)
        )
        weights = [model.intercept, *model.coefficients.toArray()]
    weights_df = create_small_df(
        spark, zip(["intercept", *features], weights), "term string, weight double"
    )
    return weights_df.select(
        "term",
        finite(exp("weight")).alias("rate_ratio"),
        lit(num_readings).cast("long").alias("readings"),
    )


def _speed_features() -> list[Column]:
    volume = col("vehicle_count") / 1000
    visibility = col("visibility_m")
    categories = {
        "area": AREAS,
        "road_condition": ROAD_CONDITIONS,
        "weather_condition": WEATHER_CONDITIONS,
    }
    return [
        *(greatest(volume - knot, lit(0.0)) for knot in _VOLUME_KNOTS),
        null_as_zero(log(visibility)),
        indicator(visibility < 1000),
        *(
            indicator(col(name) == value)
            for name, values in categories.items()
            for value in values
        ),
    ]


def _build_training_set(
    df: DataFrame, features: Sequence[Column], target: Column
) -> DataFrame:
    return df.select(
        array_to_vector(array(*features)).alias("features"), target.alias("label")
    )
