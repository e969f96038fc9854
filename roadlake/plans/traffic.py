"""Traffic analytics: congestion, hourly profiles, trends, outliers and drift."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    broadcast,
    col,
    count,
    count_if,
    expr,
    hour,
    try_divide,
    unix_date,
    weekday,
    when,
)

from roadlake.feeds import CONGESTION_LEVELS, TRAFFIC
from roadlake.functions.labels import congestion_level
from roadlake.functions.means import pooled_mean, sum_and_count
from roadlake.functions.numbers import finite
from roadlake.functions.text import empty_as_null, respell
from roadlake.functions.times import month_start_date
from roadlake.operators.cleaning import clean
from roadlake.operators.columns import stack
from roadlake.operators.quantiles import exact_quantiles
from roadlake.operators.sequences import sessionize, add_running_totals
from roadlake.plans.silver import clean_traffic
from roadlake.plans.weather import with_day, with_hour
from roadlake.registry import job
from roadlake.sources.inputs import read_feed, read_typed_feed
from roadlake.sources.scratch import materialize

# The median absolute deviation of a standard normal distribution.
_MAD_SCALE_FACTOR = 0.6745

# Exactly 52 weeks, so the comparison falls on the same weekday.
_YEAR_OVER_YEAR_LAG_DAYS = 364


@job
def classify_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each raw reading's congestion level from thresholds and check the reported level."""
    derived = congestion_level(col("vehicle_count"), col("avg_speed_kmh"))
    reported = respell(empty_as_null(col("congestion_level")), CONGESTION_LEVELS)
    return read_typed_feed(spark, data_dir, TRAFFIC).select(
        "row_seq", derived.alias("derived_level"), (reported == derived).alias("agrees")
    )


@job
def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each area's runs of consecutive hours in which most readings report High congestion."""
    columns = [
        "area",
        "date_time",
        "congestion_level",
        "avg_speed_kmh",
        "accident_count",
    ]
    congested_hours = (
        with_hour(clean_traffic(spark, data_dir, columns))
        .groupBy("area", "hour_start")
        .agg(
            count("*").alias("readings"),
            count_if(col("congestion_level") == "High").alias("high"),
            *sum_and_count("avg_speed_kmh"),
            F.sum("accident_count").alias("accidents"),
        )
        .filter(2 * col("high") > col("readings"))
    )
    return (
        sessionize(
            congested_hours, ["area"], "hour_start", "hour_start", max_gap_seconds=3600
        )
        .groupBy("area", col("run_start").alias("first_hour"))
        .agg(
            count("*").alias("hour_count"),
            F.sum("readings").alias("readings"),
            pooled_mean("avg_speed_kmh").alias("avg_speed"),
            F.sum("accidents").alias("total_accidents"),
        )
    )


@job
def rush_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average volume and speed percentiles by area, weekday and hour of day."""
    columns = ["area", "date_time", "vehicle_count", "avg_speed_kmh"]
    return compute_rush_hour_profile(clean_traffic(spark, data_dir, columns))


def compute_rush_hour_profile(traffic: DataFrame) -> DataFrame:
    """Compute the rush hour profile from a clean traffic DataFrame."""
    group_keys = ["area", "weekday", "hour_of_day"]
    enriched_df = traffic.withColumns(
        {"weekday": weekday("date_time") + 1, "hour_of_day": hour("date_time")}
    )
    readings = materialize(
        enriched_df.select(*group_keys, "vehicle_count", "avg_speed_kmh")
    )
    volumes = readings.groupBy(*group_keys).agg(
        count("*").alias("readings"), avg("vehicle_count").alias("avg_vehicles")
    )
    quantiles = {"speed_p15": 0.15, "speed_p50": 0.5, "speed_p85": 0.85}
    speeds = exact_quantiles(
        readings, group_keys, "avg_speed_kmh", quantiles, readings.count()
    )
    return volumes.join(speeds, group_keys, "left")


@job
def rolling_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily traffic per area, with 7-day rolling metrics and a 52-week comparison."""
    columns = ["area", "date_time", "vehicle_count", "avg_speed_kmh", "accident_count"]
    daily_df = (
        with_day(clean_traffic(spark, data_dir, columns))
        .groupBy("area", "day")
        .agg(
            count("*").alias("readings"),
            avg("vehicle_count").alias("avg_vehicles"),
            *sum_and_count("avg_speed_kmh"),
            F.sum("accident_count").alias("accidents"),
        )
    )
    area_window = Window.partitionBy("area").orderBy(unix_date("day"))
    week_window = area_window.rangeBetween(-6, 0)
    yoy_window = area_window.rangeBetween(
        -_YEAR_OVER_YEAR_LAG_DAYS, -_YEAR_OVER_YEAR_LAG_DAYS
    )
    return daily_df.select(
        "area",
        "day",
        "readings",
        "avg_vehicles",
        F.sum("readings").over(week_window).alias("week_readings"),
        pooled_mean("avg_speed_kmh", over=week_window).alias("week_avg_speed"),
        F.sum("accidents").over(week_window).alias("week_accidents"),
        F.max("avg_vehicles").over(yoy_window).alias("avg_vehicles_year_before"),
    )


@job
def speed_outliers(
    spark: SparkSession, data_dir: str, threshold: float = 3.5
) -> DataFrame:
    """Find outliers in raw speeds using the modified z-score per area and hour of day."""
    raw = read_feed(spark, data_dir, TRAFFIC)
    group_keys = ["area", "hour_of_day"]
    traffic = clean(
        raw, TRAFFIC, ["row_seq", "area", "date_time"], keep_raw=["avg_speed_kmh"]
    )
    speeds = traffic.select(
        "row_seq",
        "area",
        hour("date_time").alias("hour_of_day"),
        finite(col("raw_avg_speed_kmh")).alias("speed"),
    )
    residual = col("speed") - col("median_speed")

    # Safe to broadcast: clean traffic has at most six areas, so at most 144 rows per stats table.
    medians = exact_quantiles(speeds, group_keys, "speed", {"median_speed": 0.5})
    centred = speeds.join(broadcast(medians), group_keys).withColumn(
        "distance", F.abs(residual)
    )
    deviations = exact_quantiles(centred, group_keys, "distance", {"deviation": 0.5})
    return (
        centred.join(broadcast(deviations), group_keys)
        .withColumn("score", try_divide(_MAD_SCALE_FACTOR * residual, "deviation"))
        .filter(F.abs("score") > threshold)
        .select(*speeds.columns, "median_speed", "deviation", "score")
    )


@job
def monthly_measure_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month distribution drift for each measure and area.

    The distance is the exact two-sample Kolmogorov-Smirnov statistic, computed from value counts.
    """
    traffic = clean_traffic(
        spark, data_dir, ["area", "date_time", *TRAFFIC.measure_names]
    )
    measures = {name: col(name).cast("double") for name in TRAFFIC.measure_names}
    group_keys = ["area", "column_name", "month"]
    counts = (
        traffic.withColumn("month", month_start_date(col("date_time")))
        .transform(stack, measures, keep=["area", "month"])
        .dropna(subset="value")
        .groupBy(*group_keys, "value")
        .count()
    )

    # Emit each count twice: as its own month's sample and as the next month's baseline.
    samples = expr("stack(2, count, 0L, 0L, count)").alias("now", "past")
    month = when(col("past") > 0, add_months("month", 1)).otherwise(col("month"))
    aligned_df = (
        materialize(counts)
        .select(*group_keys, "value", samples)
        .withColumn("month", month)
    )
    cdf, prev_cdf = (
        col(f"{side}_so_far") / col(f"{side}_total") for side in ("now", "past")
    )
    return (
        add_running_totals(aligned_df, group_keys, "value", ["now", "past"])
        .filter("now_total > 0 AND past_total > 0")
        .groupBy(*group_keys)
        .agg(
            F.sum("now").alias("value_count"),
            F.sum("past").alias("previous_count"),
            F.max(F.abs(cdf - prev_cdf)).alias("distance"),
        )
    )
