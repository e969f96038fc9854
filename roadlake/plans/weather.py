"""Weather time series: hourly and daily aggregation, imputation and interpolation."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    inline,
    lead,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from roadlake.feeds import WEATHER
from roadlake.functions.means import clamped_mean
from roadlake.functions.times import add_hours, hours_between, time_bucket
from roadlake.operators.cleaning import survivors
from roadlake.operators.columns import union_all
from roadlake.operators.frequencies import group_mode
from roadlake.operators.joins import lookup_join
from roadlake.operators.quantiles import exact_quantiles
from roadlake.plans.silver import clean_legacy_weather, clean_weather
from roadlake.registry import job
from roadlake.session import run_concurrently
from roadlake.sources.inputs import read_feed

CITY_HOUR_KEYS = ["city", "hour_start"]


def with_hour(readings_df: DataFrame) -> DataFrame:
    """Add ``hour_start``, each reading's timestamp truncated to the hour."""
    return readings_df.withColumn("hour_start", time_bucket(col("date_time"), "hour"))


def with_day(readings_df: DataFrame) -> DataFrame:
    """Add ``day``, the date of each reading."""
    return readings_df.withColumn("day", col("date_time").cast("date"))


def compute_hourly_condition(weather_df: DataFrame) -> DataFrame:
    """Return the most frequent condition per city and hour in the cleaned weather data."""
    return group_mode(with_hour(weather_df), CITY_HOUR_KEYS, "weather_condition")


def compute_hourly_means(weather_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``weather_rows``, each measure's mean and any extra aggregates per city and hour."""
    measures = [name for name in WEATHER.measure_names if name in weather_df.columns]
    means = [clamped_mean(name).alias(name) for name in measures]
    row_count = count("*").alias("weather_rows")
    hourly_df = (
        with_hour(weather_df)
        .groupBy(*CITY_HOUR_KEYS)
        .agg(row_count, *means, *extra_aggs)
    )
    return hourly_df.withColumnRenamed("visibility_m", "weather_visibility_m")


@job
def daily_weather_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the legacy and current weather feeds by day, deduplicating their overlap."""
    join_keys = ["weather_id", "date_time"]
    columns = ["row_seq", *join_keys, "temperature_c", "rain_mm", "weather_condition"]
    current_df, legacy_df = run_concurrently(
        spark,
        lambda: clean_weather(spark, data_dir, columns),
        lambda: clean_legacy_weather(spark, data_dir, columns),
    )
    overlap_df = current_df.filter(
        col("date_time") <= legacy_df.agg(F.max("date_time")).scalar()
    )
    overlap_keys_df = overlap_df.select(*join_keys).dropna().distinct()
    legacy_only_df = lookup_join(
        legacy_df, overlap_keys_df, join_keys, "left_anti"
    ).withColumn("old", lit(True))

    history_df = with_day(union_all([current_df, legacy_only_df]))
    daily_df = history_df.groupBy("day").agg(
        count("*").alias("readings"),
        count("old").alias("legacy_readings"),
        F.min("temperature_c").alias("min_temperature"),
        F.max("temperature_c").alias("max_temperature"),
        avg("temperature_c").alias("avg_temperature"),
        F.sum("rain_mm").alias("total_rainfall"),
    )
    conditions_df = group_mode(history_df, ["day"], "weather_condition")
    return daily_df.join(conditions_df.toDF("day", "most_common_condition"), "day")


@job
def impute_temperature_locally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing temperatures with the hourly median, falling back to daily, then global."""
    raw_df = read_feed(spark, data_dir, WEATHER)
    readings_df = with_hour(
        survivors(raw_df, WEATHER, ["row_seq", "date_time", "temperature_c"])
    )
    is_measured = col("temperature_c").isNotNull()

    scope_keys = ["breadth", "origin", "since"]
    exploded_df = readings_df.select(
        "row_seq", "temperature_c", _explode_time_scopes(col("hour_start"))
    )
    medians_df = exact_quantiles(
        exploded_df, scope_keys, "temperature_c", {"median": 0.5}
    )
    gap_hours_df = readings_df.filter(~is_measured).select("hour_start").distinct()
    fill_values_df = (
        gap_hours_df.select("hour_start", _explode_time_scopes(col("hour_start")))
        .join(medians_df, scope_keys)
        .groupBy("hour_start")
        .agg(min_by(struct("origin", "median"), "breadth").alias("fill"))
    )
    origin = when(is_measured, "measured").otherwise(
        coalesce("fill.origin", lit("none"))
    )
    return lookup_join(readings_df, fill_values_df, ["hour_start"]).select(
        "row_seq",
        "date_time",
        coalesce("temperature_c", "fill.median").alias("temperature_c"),
        origin.alias("origin"),
    )


@job
def resample_weather_hourly(
    spark: SparkSession, data_dir: str, max_gap_hours: int = 6
) -> DataFrame:
    """Resample temperature and pressure to hourly means, linearly interpolating short gaps."""
    measures = ["temperature_c", "air_pressure_hpa"]
    hourly_df = compute_hourly_means(
        clean_weather(spark, data_dir, ["city", "date_time", *measures])
    )
    city_window = Window.partitionBy("city").orderBy("hour_start")
    hourly_df = hourly_df.withColumn(
        "next", lead(struct("hour_start", *measures)).over(city_window)
    )

    hours_to_next = hours_between(col("hour_start"), col("next.hour_start"))
    step = col("step")
    hours_to_fill = when(
        hours_to_next - 1 <= max_gap_hours, hours_to_next - 1
    ).otherwise(0)

    def interpolate(name: str) -> Column:
        delta = (col("next")[name] - col(name)) * step / hours_to_next
        return when(step == 0, col(name)).otherwise(col(name) + delta).alias(name)

    return hourly_df.withColumn(
        "step", explode(sequence(lit(0), hours_to_fill))
    ).select(
        add_hours(col("hour_start"), step).alias("hour_start"),
        when(step == 0, col("weather_rows")).otherwise(0).alias("readings"),
        *map(interpolate, measures),
    )


def _explode_time_scopes(hour_start: Column) -> Column:
    """Explode an hour into one row per scope (hour, day, table) with its rank, name and start."""
    scope_starts = {
        "hour": hour_start,
        "day": time_bucket(hour_start, "day"),
        "table": lit("0001-01-01").cast("timestamp_ntz"),
    }
    scopes = [
        struct(
            lit(rank).alias("breadth"), lit(name).alias("origin"), start.alias("since")
        )
        for rank, (name, start) in enumerate(scope_starts.items())
    ]
    return inline(array(*scopes))
