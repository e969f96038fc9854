"""Data profiling of the raw feeds before cleaning."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    coalesce,
    col,
    count,
    levenshtein,
    lit,
    lower,
    struct,
    transform,
    try_divide,
    when,
)

from roadlake.feeds import TRAFFIC, WEATHER, Feed
from roadlake.functions.labels import classify
from roadlake.functions.numbers import finite, null_as_zero
from roadlake.functions.text import respell, strip
from roadlake.operators.columns import numeric_value, evaluate_once, stack, union_all
from roadlake.operators.frequencies import (
    count_values,
    extreme_values,
    top_k_rows,
    tail_values,
    top_values,
)
from roadlake.registry import job
from roadlake.sources.csv_tables import write_csv
from roadlake.sources.inputs import union_feed_reports, read_feed, create_small_df
from roadlake.sources.scratch import output_root


def preview_rows(raw: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first rows in arrival order, with their ``position``."""
    return top_k_rows(raw, [col("row_seq")], num_rows)


def build_overview(
    raw: DataFrame, feed: Feed, rankings: Mapping[str, DataFrame]
) -> DataFrame:
    """Build report sections for row count, schema, head, top timestamps, top IDs and rankings."""
    column_types = [
        (i, f"{name}:{dtype}") for i, (name, dtype) in enumerate(raw.dtypes, start=1)
    ]
    sections = {
        "rows": raw.agg(
            lit(1).alias("position"),
            lit(None).alias("value"),
            count("*").alias("row_count"),
        ),
        "types": create_small_df(
            raw.sparkSession, column_types, "position int, value string"
        ),
        "head": preview_rows(raw.select("row_seq")).withColumnRenamed(
            "row_seq", "value"
        ),
        "top_date_time": top_values(raw, "date_time"),
        f"top_{feed.id_column}": top_values(raw, feed.id_column),
        **rankings,
    }
    return union_all(
        df.withColumns({"section": lit(name), "value": col("value").cast("string")})
        for name, df in sections.items()
    ).select("section", "position", "value", "row_count")


@job
def profile_weather(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Print the first raw weather rows, export the table as CSV and return an overview."""
    raw = _show_and_export(spark, data_dir, root, WEATHER)
    rankings = {
        "low_humidity": extreme_values(raw, "humidity"),
        "high_humidity": extreme_values(raw, "humidity", highest=True),
    }
    return build_overview(raw, WEATHER, rankings)


@job
def profile_traffic(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Print the first raw traffic rows, export the table as CSV and return an overview."""
    raw = _show_and_export(spark, data_dir, root, TRAFFIC)
    return build_overview(
        raw, TRAFFIC, {"tail_vehicle_count": tail_values(raw, "vehicle_count")}
    )


def count_labels(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return the count and share of each raw label value, reporting nulls as empty strings."""
    labels_df = stack(raw, {name: coalesce(name, lit("")) for name in feed.label_names})
    counts_df = labels_df.groupBy("column_name", "value").agg(
        count("*").alias("row_count")
    )
    return counts_df.withColumn(
        "share", col("row_count") / raw.agg(count("*")).scalar()
    )


@job
def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw label value to reveal spelling variants and invalid values."""
    return union_feed_reports(spark, data_dir, count_labels)


def near_misses(raw: DataFrame, feed: Feed, max_edits: int = 1) -> DataFrame:
    """Return values that cleaning rejects but that are within ``max_edits`` of an allowed label.

    The Levenshtein distance ignores case and surrounding whitespace. It is computed per distinct
    value rather than per row.
    """
    rules = [label for label in feed.labels if label.allowed]
    value = col("value")
    column_name = col("column_name")
    allowed_labels = classify(
        [(column_name == rule.name, lit(list(rule.allowed))) for rule in rules]
    )
    should_normalize = column_name.isin([rule.name for rule in rules if rule.respell])

    def score_suggestion(label: Column) -> Column:
        edit_distance = levenshtein(lower(strip(value)), lower(label))
        return struct(edit_distance.alias("edits"), label.alias("suggestion"))

    return (
        stack(raw, {rule.name: col(rule.name) for rule in rules})
        .groupBy("column_name", "value")
        .agg(count("*").alias("row_count"))
        .withColumn("allowed", evaluate_once(allowed_labels))
        .filter(
            ~array_contains(
                "allowed", when(should_normalize, respell(value)).otherwise(value)
            )
        )
        .withColumn("nearest", array_min(transform("allowed", score_suggestion)))
        .filter(col("nearest.edits") <= max_edits)
        .select(
            "column_name", "value", "nearest.suggestion", "nearest.edits", "row_count"
        )
    )


@job
def suggest_label_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for misspelled labels that cleaning overwrites, to add as synonyms."""
    return union_feed_reports(spark, data_dir, near_misses)


def describe_columns(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return the completeness, exact distinct count and numeric range of each column.

    Each column is scanned and aggregated separately, so a task holds only one column's values.
    """

    def describe_column(name: str) -> DataFrame:
        counts_df = count_values(raw, name)
        is_measure = lit(name in feed.measure_names)
        finite_value = when(is_measure, finite(numeric_value(counts_df, "value")))
        row_count = col("row_count")
        number = col("number")
        finite_count = null_as_zero(F.sum(when(number.isNotNull(), row_count)))
        return counts_df.withColumn("number", finite_value).agg(
            lit(name).alias("column_name"),
            null_as_zero(F.sum(row_count)).alias("row_count"),
            null_as_zero(F.sum(when(col("value").isNull(), row_count))).alias(
                "missing_count"
            ),
            count("value").alias("distinct_count"),
            when(is_measure, finite_count).alias("finite_count"),
            F.min(number).alias("min_value"),
            F.max(number).alias("max_value"),
            try_divide(F.sum(number * row_count), finite_count).alias("mean_value"),
        )

    return union_all(map(describe_column, feed.sent_columns))


@job
def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and distinct counts per raw column, and the range and mean per measure."""
    return union_feed_reports(spark, data_dir, describe_columns)


def _show_and_export(
    spark: SparkSession, data_dir: str, root: str | None, feed: Feed
) -> DataFrame:
    raw = read_feed(spark, data_dir, feed)
    preview_rows(raw).show(truncate=False)
    write_csv(raw, f"{output_root(spark, root)}/exports/{feed.raw_table}")
    return raw
