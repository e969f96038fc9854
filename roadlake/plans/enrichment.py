"""Enrich traffic readings with weather data, without join fan-out."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    hour,
    lit,
    row_number,
    sequence,
    try_divide,
    when,
    year,
)

from roadlake.feeds import WEATHER
from roadlake.functions.labels import UNKNOWN, classify, null_as_unknown
from roadlake.functions.means import pooled_mean, sum_and_count
from roadlake.functions.numbers import null_as_zero
from roadlake.functions.times import add_hours, seconds_between
from roadlake.operators.columns import all_columns
from roadlake.operators.frequencies import group_mode
from roadlake.operators.joins import join_latest, lookup_join
from roadlake.operators.sequences import sessionize
from roadlake.plans.silver import clean_all_feeds
from roadlake.plans.weather import (
    CITY_HOUR_KEYS,
    compute_hourly_condition,
    compute_hourly_means,
    with_day,
    with_hour,
)
from roadlake.registry import job

TRAFFIC_FLOW_MEASURES = ("vehicle_count", "avg_speed_kmh", "accident_count")
HOURLY_MEASURES = (
    "temperature_c",
    "humidity",
    "rain_mm",
    "wind_speed_kmh",
    "air_pressure_hpa",
    "weather_visibility_m",
)
CONDITION_INPUT_COLUMNS = ("city", "date_time", "weather_condition")
HOURLY_INPUT_COLUMNS = (*CONDITION_INPUT_COLUMNS, *WEATHER.measure_names)
SEVERE_CONDITIONS = ["Storm", "Snow"]


def add_hourly_weather(traffic_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Add the weather row count, means and most frequent condition for each reading's hour."""
    hourly_df = compute_hourly_means(weather_df).join(
        compute_hourly_condition(weather_df), CITY_HOUR_KEYS
    )
    mean_columns = [name for name in HOURLY_MEASURES if name in hourly_df.columns]
    return (
        lookup_join(with_hour(traffic_df), hourly_df, CITY_HOUR_KEYS)
        .fillna({"weather_rows": 0, "weather_condition": UNKNOWN})
        .select(
            *all_columns(traffic_df), "weather_rows", *mean_columns, "weather_condition"
        )
    )


@job
def traffic_with_hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each traffic reading to its hourly weather to build the base table for analysis."""
    traffic_columns = ["row_seq", "city", "area", "date_time", *TRAFFIC_FLOW_MEASURES]
    return add_hourly_weather(
        *clean_all_feeds(spark, data_dir, traffic_columns, HOURLY_INPUT_COLUMNS)
    ).drop("city")


@job
def traffic_with_latest_weather(
    spark: SparkSession, data_dir: str, max_age_hours: int = 3
) -> DataFrame:
    """As-of join each traffic reading to the latest weather at most ``max_age_hours`` old."""
    common_columns = ["row_seq", "city", "date_time"]
    weather_columns = ["temperature_c", "rain_mm", "weather_condition"]
    traffic_df, weather_df = clean_all_feeds(
        spark, data_dir, [*common_columns, "area"], [*common_columns, *weather_columns]
    )
    joined_df = join_latest(
        traffic_df, weather_df, ["city"], "date_time", "row_seq", max_age_hours * 3600
    )
    latest = col("latest")
    return joined_df.select(
        "row_seq",
        "area",
        "date_time",
        latest["row_seq"].alias("weather_row_seq"),
        seconds_between(latest["date_time"], col("date_time")).alias("age_seconds"),
        *(latest[name].alias(name) for name in weather_columns),
    )


@job
def weather_impact_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report speed, congestion and accident rate per area and weather condition."""
    traffic_columns = [
        "city",
        "area",
        "date_time",
        "congestion_level",
        *TRAFFIC_FLOW_MEASURES,
    ]
    return compute_weather_impact(
        *clean_all_feeds(spark, data_dir, traffic_columns, CONDITION_INPUT_COLUMNS)
    )


def compute_weather_impact(traffic_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Compute the impact of each weather condition on each area from clean traffic and weather.

    Speed is compared with a clear-weather baseline for the same hour of day, so that a condition
    that mostly occurs at night does not appear to speed up traffic.
    """
    hourly_stats_df = (
        lookup_join(
            with_hour(traffic_df), compute_hourly_condition(weather_df), CITY_HOUR_KEYS
        )
        .fillna({"weather_condition": UNKNOWN})
        .groupBy("area", "weather_condition", hour("date_time").alias("hour_of_day"))
        .agg(
            F.count("*").alias("readings"),
            count_if(col("congestion_level") == "High").alias("high"),
            F.sum("accident_count").alias("accidents"),
            F.sum("vehicle_count").alias("vehicles"),
            *sum_and_count("avg_speed_kmh"),
        )
    )
    is_clear = (col("weather_condition") == "Clear").cast("int")
    area_hour_window = Window.partitionBy("area", "hour_of_day")
    baseline = col("baseline")
    speed_sum = F.sum(when(baseline.isNotNull(), col("avg_speed_kmh_sum")))
    baseline_sum = F.sum(baseline * col("avg_speed_kmh_count"))
    return (
        hourly_stats_df.withColumn(
            "baseline", pooled_mean("avg_speed_kmh", is_clear, over=area_hour_window)
        )
        .groupBy("area", "weather_condition")
        .agg(
            F.sum("readings").alias("readings"),
            pooled_mean("avg_speed_kmh").alias("avg_speed"),
            (F.sum("high") / F.sum("readings")).alias("high_share"),
            try_divide(F.sum("accidents") * 1e3, F.sum("vehicles")).alias(
                "accidents_per_1000"
            ),
            try_divide(speed_sum, baseline_sum).alias("speed_ratio"),
        )
    )


@job
def traffic_around_storms(
    spark: SparkSession, data_dir: str, margin_hours: int = 3
) -> DataFrame:
    """Aggregate traffic for the hours before, during and after each spell of storm or snow."""
    traffic_columns = ["city", "date_time", *TRAFFIC_FLOW_MEASURES]
    traffic_df, weather_df = clean_all_feeds(
        spark, data_dir, traffic_columns, CONDITION_INPUT_COLUMNS
    )
    severe_hours_df = compute_hourly_condition(weather_df).filter(
        col("weather_condition").isin(SEVERE_CONDITIONS)
    )
    offset = col("offset")
    duration = col("spell_hours")
    phase = classify([(offset < 0, "before"), (offset < duration, "during")], "after")
    offsets = sequence(lit(-margin_hours), duration + margin_hours - 1)
    spell_hours_df = (
        sessionize(
            severe_hours_df, ["city"], "hour_start", "hour_start", max_gap_seconds=3600
        )
        .groupBy("city", col("run_start").alias("spell_start"))
        .agg(F.count("*").alias("spell_hours"))
        .withColumn("offset", explode(offsets))
        .withColumns(
            {"hour_start": add_hours(col("spell_start"), offset), "phase": phase}
        )
    )
    hourly_traffic_df = (
        with_hour(traffic_df)
        .groupBy(*CITY_HOUR_KEYS)
        .agg(
            F.count("*").alias("readings"),
            F.sum("accident_count").alias("accidents"),
            *sum_and_count("avg_speed_kmh"),
            *sum_and_count("vehicle_count"),
        )
    )
    return (
        spell_hours_df.join(hourly_traffic_df, CITY_HOUR_KEYS, "left")
        .groupBy("spell_start", "phase", "spell_hours")
        .agg(
            null_as_zero(F.sum("readings")).alias("readings"),
            null_as_zero(F.sum("accidents")).alias("total_accidents"),
            pooled_mean("avg_speed_kmh").alias("avg_speed"),
            pooled_mean("vehicle_count").alias("avg_vehicles"),
        )
    )


@job
def worst_accident_days(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` days by accidents per area and year, with each day's weather."""
    traffic_df, weather_df = clean_all_feeds(
        spark,
        data_dir,
        ["area", "date_time", "accident_count"],
        ["date_time", "weather_condition"],
    )
    rank_window = Window.partitionBy("area", "year").orderBy(
        desc("total_accidents"), "day"
    )
    top_days_df = (
        with_day(traffic_df)
        .groupBy("area", "day")
        .agg(
            F.count("*").alias("readings"),
            F.sum(null_as_zero("accident_count")).alias("total_accidents"),
        )
        .withColumn("year", year("day"))
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= count)
    )
    daily_conditions_df = group_mode(with_day(weather_df), ["day"], "weather_condition")
    return top_days_df.join(daily_conditions_df, "day", "left").select(
        "area",
        "year",
        "position",
        "day",
        "readings",
        "total_accidents",
        null_as_unknown("weather_condition").alias("day_condition"),
    )
