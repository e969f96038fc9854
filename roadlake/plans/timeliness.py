"""Feed timeliness reports: timestamp formats, late-arriving data and outages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, day, greatest, lead, lit, month

from roadlake.feeds import Feed
from roadlake.functions.labels import classify
from roadlake.functions.text import empty_as_null
from roadlake.functions.times import (
    add_hours,
    hours_between,
    detect_timestamp_format,
    parse_timestamp,
    seconds_between,
    time_bucket,
)
from roadlake.operators.cleaning import reading_time
from roadlake.operators.columns import union_all
from roadlake.operators.sequences import add_preceding_max
from roadlake.plans.silver import clean_all_feeds
from roadlake.registry import job
from roadlake.sources.inputs import union_feed_reports, read_input

# Inclusive upper bound of each lateness band, in seconds.
LATENESS_BANDS = {
    "in_order": 0,
    "minute": 60,
    "hour": 3600,
    "day": 86_400,
    "week": 604_800,
}


@job
def time_layout_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by raw table and timestamp format, and dates with an ambiguous day/month order."""
    raw_time = col("date_time")
    timestamp = col("time")
    timestamps_df = union_all(
        read_input(spark, data_dir, table).select(
            lit(table).alias("table_name"), raw_time
        )
        for table in ("raw_traffic", "raw_weather", "legacy_weather")
    ).withColumn("time", parse_timestamp(raw_time))
    error_cases = [
        (empty_as_null(raw_time).isNull(), "missing"),
        (timestamp.isNull(), "invalid"),
    ]
    is_ambiguous = (day(timestamp) <= 12) & (day(timestamp) != month(timestamp))
    return (
        timestamps_df.withColumn(
            "layout", classify(error_cases, detect_timestamp_format(raw_time))
        )
        .groupBy("table_name", "layout")
        .agg(
            count("*").alias("row_count"),
            F.min(timestamp).alias("earliest"),
            F.max(timestamp).alias("latest"),
            count_if((col("layout") == "day_first") & is_ambiguous).alias(
                "ambiguous_rows"
            ),
        )
    )


def lateness_bands(raw: DataFrame, feed: Feed) -> DataFrame:
    """Count rows per lateness band, measured against the maximum event time of earlier arrivals."""
    arrivals = raw.select("row_seq", reading_time(feed).alias("time"))
    lateness = greatest(seconds_between(col("time"), col("latest")), lit(0))
    seconds = col("seconds")
    band = classify(
        [(seconds <= bound, name) for name, bound in LATENESS_BANDS.items()], "longer"
    )
    return (
        add_preceding_max(arrivals, order="row_seq", value="time", name="latest")
        .dropna(subset="time")
        .withColumn("seconds", lateness)
        .groupBy(band.alias("band"))
        .agg(count("*").alias("row_count"), F.max(seconds).alias("max_seconds"))
    )


@job
def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far out of order readings arrive, to help choose a watermark delay."""
    return union_feed_reports(spark, data_dir, lateness_bands)


@job
def feed_outages(spark: SparkSession, data_dir: str, min_hours: int = 3) -> DataFrame:
    """Find gaps of at least ``min_hours`` hours in clean weather or in an area's clean traffic."""
    traffic, weather = clean_all_feeds(
        spark, data_dir, ["area", "date_time"], ["date_time"]
    )
    readings = union_all(
        [
            traffic.withColumn("feed", lit("traffic")),
            weather.withColumns({"feed": lit("weather"), "area": lit("all")}),
        ]
    )
    hour = col("hour")
    next_active_hour = col("resumed")
    return (
        readings.select(
            "feed", "area", time_bucket(col("date_time"), "hour").alias("hour")
        )
        .distinct()
        .withColumn(
            "resumed", lead(hour).over(Window.partitionBy("feed", "area").orderBy(hour))
        )
        .select(
            "feed",
            "area",
            add_hours(hour, 1).alias("first_hour"),
            add_hours(next_active_hour, -1).alias("last_hour"),
            (hours_between(hour, next_active_hour) - 1).alias("hour_count"),
        )
        .filter(col("hour_count") >= min_hours)
    )
