"""Silver layer tables: clean traffic, clean weather and the join of the two."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when
from pyspark.sql.types import DateType

from roadlake.feeds import TRAFFIC, WEATHER, Feed
from roadlake.functions.numbers import null_as_zero
from roadlake.functions.times import matches_timestamp_format, month_start_date
from roadlake.operators.cleaning import clean, survivors
from roadlake.operators.columns import stack
from roadlake.operators.joins import repeat_per_match
from roadlake.operators.repair import FillValues, compute_fill_values, filled
from roadlake.registry import job
from roadlake.schemas import CLEAN_TRAFFIC, build_schema
from roadlake.session import run_concurrently
from roadlake.sources.inputs import union_feed_reports, read_feed, read_input
from roadlake.sources.partitioned import PartitionedTable
from roadlake.sources.scratch import output_root, store


@job
def clean_traffic(
    spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate traffic, drop invalid rows, and repair measures and labels."""
    return clean(read_feed(spark, data_dir, TRAFFIC), TRAFFIC, columns)


@job
def clean_weather(
    spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate weather, drop invalid rows, and repair measures, seasons and conditions."""
    return clean(read_feed(spark, data_dir, WEATHER), WEATHER, columns)


@job
def clean_legacy_weather(
    spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Clean the legacy all-string weather export with the same rules as the current feed.

    The missing pressure column is added, and the extra remark column is passed through.
    """
    return clean(read_input(spark, data_dir, "legacy_weather"), WEATHER, columns)


def clean_all_feeds(
    spark: SparkSession,
    data_dir: str,
    traffic_columns: Sequence[str] | None = None,
    weather_columns: Sequence[str] | None = None,
) -> list[DataFrame]:
    """Clean traffic and weather concurrently and return them in that order."""
    return run_concurrently(
        spark,
        lambda: clean_traffic(spark, data_dir, traffic_columns),
        lambda: clean_weather(spark, data_dir, weather_columns),
    )


def join_on_timestamp(weather_df: DataFrame, traffic_df: DataFrame) -> DataFrame:
    """Left join weather to traffic on timestamp and city, keeping only the weather columns."""
    return repeat_per_match(weather_df, traffic_df, ["date_time", "city"])


@job
def merge_weather_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean weather, repeated for each traffic reading with the same timestamp and city."""
    traffic_df, weather_df = clean_all_feeds(spark, data_dir, ["date_time", "city"])
    return join_on_timestamp(weather_df, traffic_df)


@job
def clean_traffic_strict_times(
    spark: SparkSession, data_dir: str, layouts: Sequence[str] = ("canonical",)
) -> DataFrame:
    """Compare monthly row and vehicle totals under strict and lenient timestamp parsing.

    Strict parsing accepts only the formats in ``layouts``; lenient parsing accepts all of them.
    Duplicates share a timestamp format, so a single deduplication pass serves both.
    """
    raw = read_feed(spark, data_dir, TRAFFIC)
    valid_df = survivors(
        raw, TRAFFIC, ["date_time", "vehicle_count"], keep_raw=["date_time"]
    )
    matches_format = matches_timestamp_format(col("raw_date_time"), layouts)
    fills_per_mode = run_concurrently(
        spark,
        lambda: compute_fill_values(valid_df.filter(matches_format), TRAFFIC.rules),
        lambda: compute_fill_values(valid_df, TRAFFIC.rules),
    )
    strict_count, lenient_count = (
        filled(TRAFFIC.measure("vehicle_count"), fills) for fills in fills_per_mode
    )
    return valid_df.groupBy(month_start_date(col("date_time")).alias("month")).agg(
        count_if(matches_format).alias("strict_rows"),
        count("*").alias("all_rows"),
        null_as_zero(F.sum(when(matches_format, strict_count))).alias(
            "strict_vehicles"
        ),
        null_as_zero(F.sum(lenient_count)).alias("all_vehicles"),
    )


def describe_fills(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return the fill value and missing-row count of each column imputed with a statistic."""
    label_names = [label.name for label in feed.labels if label.default is None]
    valid_df = survivors(
        raw, feed, [*feed.measure_names, *label_names], keep_raw=label_names
    )
    fill_values = compute_fill_values(valid_df, feed.rules)
    source_columns = {
        name: col(f"raw_{name}" if name in label_names else name)
        for name in fill_values
    }
    null_counts_df = valid_df.agg(
        *(
            count_if(value.isNull()).alias(name)
            for name, value in source_columns.items()
        )
    )
    column_stats = {
        name: struct(
            lit(None if name in label_names else value)
            .cast("double")
            .alias("fill_number"),
            lit(value if name in label_names else None)
            .cast("string")
            .alias("fill_label"),
            col(name).alias("missing_rows"),
        )
        for name, value in fill_values.items()
    }
    return stack(null_counts_df, column_stats).select("column_name", "value.*")


def read_fill_values(statistics_df: DataFrame) -> FillValues:
    """Collect one feed's published fill statistics into a mapping for use in cleaning."""
    rows = statistics_df.select("column_name", "fill_number", "fill_label").collect()
    return {name: label if number is None else number for name, number, label in rows}


@job
def fill_statistics(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store the medians and modes used for imputation so that later loads can reuse them."""
    statistics_df = union_feed_reports(spark, data_dir, describe_fills)
    return store(statistics_df, f"{output_root(spark, root)}/silver/fill_statistics")


@job
def store_silver_by_month(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write clean traffic partitioned by month, backfill the latest month and total each month."""
    path = f"{output_root(spark, root)}/silver/traffic_by_month"
    table = PartitionedTable(
        spark, path, build_schema(CLEAN_TRAFFIC, month=DateType()), "month"
    )
    traffic_df = clean_traffic(spark, data_dir).withColumn(
        "month", month_start_date(col("date_time"))
    )
    table.overwrite(traffic_df)

    backfill_df = traffic_df.filter(
        col("month") == traffic_df.agg(F.max("month")).scalar()
    )
    table.replace(touched=backfill_df, rows=backfill_df)

    by_month = table.read().groupBy("month")
    return by_month.agg(
        count("*").alias("row_count"),
        null_as_zero(F.sum("vehicle_count")).alias("total_vehicles"),
        F.min("date_time").alias("first_time"),
        F.max("date_time").alias("last_time"),
    )
