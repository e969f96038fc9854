"""Test data for pipeline runs: synthetic feeds, and real feeds with injected faults."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_list, lit, nvl2, sort_array

from roadlake.feeds import MISSING_ID, TRAFFIC, WEATHER
from roadlake.functions.draws import KeyedRandom
from roadlake.operators import faults
from roadlake.operators.cleaning import reading_time
from roadlake.registry import job
from roadlake.sources.inputs import read_feed, read_typed_feed
from roadlake.sources.synthetic import (
    REUSED_ID_POOL_SIZE,
    VISIBILITY_WORDS,
    generate_traffic,
    generate_weather,
)


@job
def synth_weather(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Generate dirty synthetic weather data with the same row count as the real feed."""
    return generate_weather(
        spark, read_feed(spark, data_dir, WEATHER).count(), seed=seed
    )


@job
def synth_traffic(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Generate dirty synthetic traffic data with the same row count as the real feed."""
    return generate_traffic(
        spark, read_feed(spark, data_dir, TRAFFIC).count(), seed=seed
    )


@job
def inject_nulls(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Set 2% of the vehicle counts in raw traffic to null to test missing-value handling."""
    return (
        read_typed_feed(spark, data_dir, TRAFFIC)
        .transform(
            faults.inject_nulls, "vehicle_count", 0.02, KeyedRandom(seed), flag="hit"
        )
        .select("row_seq", "area", "hit", "vehicle_count")
    )


@job
def inject_outliers(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Inject out-of-range humidity and wind speed values into raw weather to test clipping."""
    df = read_typed_feed(spark, data_dir, WEATHER)
    rng = KeyedRandom(seed)
    df = faults.inject_outliers(
        df, "humidity", 0.005, rng, values=[-10, 150], flag="humidity_hit"
    )
    df = faults.inject_outliers(
        df, "wind_speed_kmh", 0.002, rng, between=(200, 250), flag="wind_hit"
    )
    return df.select(
        "row_seq", "date_time", "humidity_hit", "humidity", "wind_hit", "wind_speed_kmh"
    )


@job
def inject_tokens(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Cast raw traffic visibility to string and replace 1% with words to test numeric parsing."""
    df = read_feed(spark, data_dir, TRAFFIC).withColumn(
        "visibility_text", col("visibility_m")
    )
    df = faults.inject_tokens(
        df, "visibility_text", 0.01, VISIBILITY_WORDS, KeyedRandom(seed), "hit"
    )
    return df.select("row_seq", "visibility_m", "hit", "visibility_text")


@job
def inject_time_formats(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Rewrite each valid raw weather timestamp in a random format to test timestamp parsing."""
    df = read_feed(spark, data_dir, WEATHER).withColumn(
        "reading_time", reading_time(WEATHER)
    )
    df = df.withColumn("rewritten", col("reading_time"))
    format_rates = {"iso_minutes": 0.10, "day_first": 0.09}
    return faults.inject_time_formats(
        df, "rewritten", format_rates, KeyedRandom(seed), "drawn"
    ).select(
        "row_seq",
        "reading_time",
        nvl2("reading_time", "drawn", lit("none")).alias("layout"),
        coalesce("rewritten", "date_time").alias("date_time"),
    )


@job
def inject_id_reuse(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Assign an existing ID to 10% of raw weather rows to expose jobs that assume unique IDs."""
    raw = read_typed_feed(spark, data_dir, WEATHER)
    weather_id = col("weather_id")
    lowest_ids_df = (
        raw.select(weather_id)
        .filter(weather_id != MISSING_ID)
        .distinct()
        .orderBy(weather_id)
        .limit(REUSED_ID_POOL_SIZE)
    )
    id_pool = lowest_ids_df.agg(sort_array(collect_list(weather_id))).scalar()
    return (
        raw.withColumn("original_id", weather_id)
        .transform(
            faults.inject_id_reuse,
            "weather_id",
            0.1,
            id_pool,
            KeyedRandom(seed),
            flag="hit",
        )
        .select("row_seq", "original_id", "hit", "weather_id")
    )
