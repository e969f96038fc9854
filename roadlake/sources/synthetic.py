"""Synthetic feeds of any size with injected data quality issues.

Output is deterministic for a given seed, regardless of the number of executors.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, sequence

from roadlake.feeds import TRAFFIC, WEATHER, Feed
from roadlake.functions.draws import KeyedRandom
from roadlake.functions.labels import classify, congestion_level
from roadlake.functions.times import add_seconds, season
from roadlake.operators.faults import (
    inject_id_reuse,
    inject_nulls,
    inject_outliers,
    inject_time_formats,
    inject_tokens,
)

# Temperature range per season before outliers are injected, in degrees Celsius.
SEASON_TEMPERATURE_RANGES = {
    "Winter": (-5, 15),
    "Spring": (5, 20),
    "Summer": (15, 35),
    "Autumn": (0, 25),
}

# Sampling weights for the categorical columns.
CONDITION_WEIGHTS = {
    "Clear": 0.40,
    "Rain": 0.20,
    "Fog": 0.15,
    "Storm": 0.05,
    "Snow": 0.20,
}
ROAD_CONDITION_WEIGHTS = {"Dry": 0.70, "Wet": 0.20, "Snowy": 0.05, "Damaged": 0.05}
AREA_WEIGHTS = {
    "Camden": 0.15,
    "Chelsea": 0.20,
    "Islington": 0.15,
    "Southwark": 0.15,
    "Kensington": 0.25,
    "Westminster": 0.10,
}

# Areas with higher traffic volume.
BUSY_AREAS = ["Chelsea", "Westminster", "Kensington"]

# Non-numeric values that upstream sources send in the visibility column.
VISIBILITY_WORDS = ["low", "unknown", "N/A", "high"]

# Duplicate IDs are sampled from this many of the lowest IDs.
REUSED_ID_POOL_SIZE = 1000

_ROWS_PER_TASK = 2_000_000


def generate_weather(
    spark: SparkSession,
    row_count: int = 5000,
    city: str = "London",
    seed: int = 0,
    start: datetime = datetime(2022, 1, 1),
    end: datetime = datetime(2024, 12, 31),
) -> DataFrame:
    """Generate a raw weather table with minute-granularity timestamps in ``[start, end)``."""
    rng = KeyedRandom(seed)
    temperature_cases = [
        (col("season") == name, rng.decimal("temperature", low, high))
        for name, (low, high) in SEASON_TEMPERATURE_RANGES.items()
    ]
    base_df = (
        _generate_rows_with_ids(spark, row_count, WEATHER, 5001, rng)
        .withColumn(
            "date_time",
            _random_timestamp(rng, "weather time", start, end, step_seconds=60),
        )
        .withColumn("season", season(col("date_time")))
        .withColumns(
            {
                "temperature_c": classify(temperature_cases),
                "humidity": rng.integer("humidity", 20, 100),
                "rain_mm": rng.decimal("rain", 0, 50),
                "wind_speed_kmh": rng.decimal("wind", 0, 80),
                "visibility_m": rng.integer("weather visibility", 50, 10_000),
                "weather_condition": rng.weighted("condition", CONDITION_WEIGHTS),
                "air_pressure_hpa": rng.decimal("pressure", 950, 1050),
                "city": lit(city),
            }
        )
    )
    dirty_df = (
        base_df.transform(
            inject_outliers, "temperature_c", 0.005, rng, values=[-30, 60]
        )
        .transform(inject_outliers, "humidity", 0.005, rng, values=[-10, 150])
        .transform(inject_outliers, "rain_mm", 0.002, rng, between=(120, 150))
        .transform(inject_outliers, "wind_speed_kmh", 0.002, rng, between=(200, 250))
        .transform(inject_outliers, "visibility_m", 0.001, rng, values=[50_000])
        .transform(inject_nulls, "season", 0.03, rng)
    )
    for column in [*WEATHER.measure_names, "city"]:
        dirty_df = inject_nulls(dirty_df, column, 0.02, rng)
    format_rates = {"day_first": 0.09, "iso_minutes": 0.10}
    invalid_timestamps = ["25/:61", "2099-13-40", "nan", "unknown"]
    return (
        dirty_df.transform(inject_time_formats, "date_time", format_rates, rng)
        .transform(inject_tokens, "date_time", 0.04, invalid_timestamps, rng)
        .transform(inject_tokens, "visibility_m", 0.01, VISIBILITY_WORDS, rng)
        .transform(inject_tokens, "weather_condition", 0.03, ["nan"], rng)
        .transform(inject_tokens, "city", 0.01, ["unknown"], rng)
        .select(*WEATHER.schema.names)
    )


def generate_traffic(
    spark: SparkSession,
    row_count: int = 5000,
    city: str = "London",
    seed: int = 0,
    start: datetime = datetime(2023, 1, 1),
    end: datetime = datetime(2024, 12, 31),
) -> DataFrame:
    """Generate a raw traffic table with timestamps in ``[start, end)``.

    Vehicle count depends on the area, and speed depends on the reported vehicle count. Congestion
    level and accident rate depend on both count and speed.
    """
    rng = KeyedRandom(seed)
    vehicle_count = col("vehicle_count")
    speed = col("avg_speed_kmh")
    vehicle_count_expr = classify(
        [(col("area").isin(BUSY_AREAS), rng.integer("vehicles", 100, 5000))],
        rng.integer("vehicles", 0, 3000),
    )
    speed_expr = classify(
        [
            (vehicle_count > 3000, rng.decimal("speed", 3, 30)),
            (vehicle_count < 500, rng.decimal("speed", 40, 100)),
        ],
        rng.decimal("speed", 3, 120),
    )
    accident_count_expr = classify(
        [((vehicle_count > 4000) | (speed < 10), rng.poisson("accidents", 2))],
        rng.poisson("accidents", 1, most=10),
    )
    format_rates = {"day_first": 0.09, "iso_seconds": 0.10}
    return (
        _generate_rows_with_ids(spark, row_count, TRAFFIC, 9001, rng)
        .withColumns(
            {
                "area": rng.weighted("area", AREA_WEIGHTS),
                "date_time": _random_timestamp(
                    rng, "traffic time", start, end, step_seconds=1
                ),
                "road_condition": rng.weighted("road", ROAD_CONDITION_WEIGHTS),
                "visibility_m": rng.integer("road visibility", 50, 10_000),
                "city": lit(city),
            }
        )
        .withColumn("vehicle_count", vehicle_count_expr)
        .transform(
            inject_outliers, "vehicle_count", 0.003, rng, between=(20_000, 29_999)
        )
        .transform(inject_nulls, "vehicle_count", 0.02, rng)
        .withColumn("avg_speed_kmh", speed_expr)
        .transform(inject_outliers, "avg_speed_kmh", 0.005, rng, between=(-10, -1))
        .transform(inject_nulls, "avg_speed_kmh", 0.02, rng)
        .withColumn("accident_count", accident_count_expr)
        .transform(inject_outliers, "accident_count", 0.001, rng, between=(50, 69))
        .transform(inject_nulls, "accident_count", 0.02, rng)
        .withColumn("congestion_level", congestion_level(vehicle_count, speed))
        .transform(inject_nulls, "congestion_level", 0.03, rng)
        .transform(inject_nulls, "area", 0.02, rng)
        .transform(inject_nulls, "visibility_m", 0.02, rng)
        .transform(inject_nulls, "city", 0.01, rng)
        .transform(inject_tokens, "road_condition", 0.03, ["nan"], rng)
        .transform(inject_time_formats, "date_time", format_rates, rng)
        .transform(inject_tokens, "date_time", 0.01, ["TBD", "2099-00-00 99:99"], rng)
        .transform(inject_tokens, "date_time", 0.01, ["nan"], rng)
        .select(*TRAFFIC.schema.names)
    )


def _generate_rows_with_ids(
    spark: SparkSession, row_count: int, feed: Feed, first_id: int, rng: KeyedRandom
) -> DataFrame:
    """Generate rows with sequential IDs from ``first_id``, then inject duplicate and null IDs."""
    num_partitions = max(
        spark.sparkContext.defaultParallelism, row_count // _ROWS_PER_TASK
    )
    id_pool = sequence(
        lit(first_id), lit(first_id + min(row_count, REUSED_ID_POOL_SIZE) - 1)
    )
    return (
        spark.range(0, row_count, numPartitions=num_partitions)
        .select(
            col("id").alias("row_seq"), (col("id") + first_id).alias(feed.id_column)
        )
        .transform(inject_id_reuse, feed.id_column, 0.1, id_pool, rng)
        .transform(inject_nulls, feed.id_column, 0.005, rng)
    )


def _random_timestamp(
    rng: KeyedRandom, name: str, start: datetime, end: datetime, step_seconds: int
) -> Column:
    num_steps = int((end - start).total_seconds()) // step_seconds
    if num_steps < 1:
        raise ValueError(f"end ({end}) must lie after start ({start})")
    start_ts = lit(start.isoformat()).cast("timestamp_ntz")
    return add_seconds(start_ts, rng.integer(name, 0, num_steps - 1) * step_seconds)
