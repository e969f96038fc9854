"""Audit reports on the rows that cleaning drops and the values it modifies."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    lit,
    min_by,
    struct,
    when,
)

from roadlake.feeds import TRAFFIC, Feed
from roadlake.functions.labels import classify
from roadlake.functions.numbers import finite, null_as_zero
from roadlake.functions.text import respell
from roadlake.functions.times import month_start_date
from roadlake.operators.cleaning import (
    accepted_city,
    clean,
    has_id,
    reading_time,
    survivors,
)
from roadlake.operators.columns import all_columns, numeric_value, stack, union_all
from roadlake.operators.dedup import group_copies, mark_repeats, payload, split_singles
from roadlake.registry import job
from roadlake.sources.inputs import union_feed_reports, read_feed
from roadlake.sources.scratch import output_root, store


def rejected_rows(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return the raw rows that cleaning drops, each with the first ``reason`` that applies.

    For duplicates, ``first_row_seq`` identifies the row that deduplication kept.
    """
    reason = classify(
        [
            (col("original").isNotNull(), "repeat"),
            (~has_id(raw, feed), "no_id"),
            (reading_time(feed).isNull(), "bad_time"),
            (accepted_city(feed).isNull(), "other_city"),
        ]
    )
    first_row_seq = col("original.row_seq").alias("first_row_seq")
    return (
        mark_repeats(raw, "row_seq", ignore=[feed.id_column])
        .select(*all_columns(raw), reason.alias("reason"), first_row_seq)
        .dropna(subset="reason")
    )


@job
def quarantine_rejected_rows(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write rejected raw rows and their rejection reasons for inspection and replay."""
    quarantine_dir = f"{output_root(spark, root)}/quarantine"

    def quarantine_feed(raw: DataFrame, feed: Feed) -> DataFrame:
        quarantined_df = store(
            rejected_rows(raw, feed), f"{quarantine_dir}/{feed.raw_table}"
        )
        return quarantined_df.select("row_seq", "reason", "first_row_seq")

    return union_feed_reports(spark, data_dir, quarantine_feed)


def count_steps(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return a single row with the row count remaining after each cleaning step."""
    ignored_columns = ["row_seq", feed.id_column]
    id_present = has_id(raw, feed)
    candidates_df, unique_df = split_singles(raw, ignored_columns)
    grouped_df = group_copies(
        candidates_df,
        [payload(raw, ignored_columns)],
        count("*").alias("copies"),
        min_by(id_present, "row_seq").alias("first_has_id"),
        bool_or(id_present).alias("any_has_id"),
    )
    singletons_df = unique_df.select(
        payload(raw, ignored_columns), lit(1), id_present, id_present
    ).toDF(*grouped_df.columns)
    deduplicated_df = union_all([grouped_df, singletons_df])
    flagged_df = deduplicated_df.select("*", "payload.*").withColumns(
        {
            "timed": reading_time(feed).isNotNull(),
            "placed": accepted_city(feed).isNotNull(),
        }
    )
    first_has_id = col("first_has_id")
    valid_time = col("timed")
    valid_city = col("placed")
    return flagged_df.agg(
        null_as_zero(F.sum("copies")).alias("raw_rows"),
        count("*").alias("after_repeats"),
        count_if(first_has_id).alias("after_id"),
        count_if(first_has_id & valid_time).alias("after_time"),
        count_if(first_has_id & valid_time & valid_city).alias("clean_rows"),
        count_if(~first_has_id & col("any_has_id") & valid_time & valid_city).alias(
            "lost_readings"
        ),
    )


@job
def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per cleaning step, and readings lost because their first occurrence had no ID."""
    return union_feed_reports(spark, data_dir, count_steps)


def lost_readings(raw: DataFrame, feed: Feed) -> DataFrame:
    """Find otherwise valid readings whose first occurrence has no ID.

    Each is returned with the earliest duplicate that does have an ID.
    """
    row_seq_with_id = when(has_id(raw, feed), col("row_seq"))
    candidates_df, _ = split_singles(raw, ["row_seq", feed.id_column])
    return (
        group_copies(
            candidates_df,
            [payload(raw, ["row_seq", feed.id_column])],
            F.min("row_seq").alias("first_row_seq"),
            F.min(row_seq_with_id).alias("usable_row_seq"),
            min_by(feed.id_column, row_seq_with_id).alias("reading_id"),
        )
        .filter("usable_row_seq > first_row_seq")
        .select("*", "payload.*")
        .withColumn("date_time", reading_time(feed))
        .filter(col("date_time").isNotNull() & accepted_city(feed).isNotNull())
        .select("first_row_seq", "usable_row_seq", "reading_id", "date_time")
    )


@job
def recover_lost_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List readings dropped for a missing ID, with the duplicates that could replace them.

    Withdrawing the occurrences before ``usable_row_seq`` lets the reading reach the silver layer.
    """
    return union_feed_reports(spark, data_dir, lost_readings)


def repaired_cells(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per measure or label value that cleaning modified in a retained row."""
    columns = [*feed.measure_names, *feed.label_names]
    clean_df = clean(raw, feed, ["row_seq", *columns], keep_raw=columns)
    old, new = col("value.old"), col("value.new")

    def find_changes(
        kind: str, raw_values: dict[str, Column], cast_to: str, action: Column
    ) -> DataFrame:
        value_pairs = {
            name: struct(value.alias("old"), col(name).cast(cast_to).alias("new"))
            for name, value in raw_values.items()
        }
        return (
            stack(clean_df, value_pairs, keep=["row_seq"])
            .filter(~old.eqNullSafe(new))
            .withColumn("action", when(old.isNull(), "filled").otherwise(action))
            .withColumns({f"old_{kind}": old, f"new_{kind}": new})
            .drop("value")
        )

    raw_measures = {
        name: numeric_value(clean_df, f"raw_{name}") for name in feed.measure_names
    }
    raw_labels = {name: col(f"raw_{name}") for name in feed.label_names}
    label_action = when(respell(old) == new, "respelt").otherwise("replaced")
    return union_all(
        [
            find_changes("number", raw_measures, "double", lit("clipped")),
            find_changes("label", raw_labels, "string", label_action),
        ]
    )


@job
def cell_repair_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the old and new traffic values for every imputed, clipped or relabelled cell."""
    return repaired_cells(read_feed(spark, data_dir, TRAFFIC), TRAFFIC)


def clipping_by_month(raw: DataFrame, feed: Feed) -> DataFrame:
    """Count the finite values clipped at each bound, and the mean shift, per measure and month."""
    valid_df = survivors(
        raw, feed, ["date_time", *feed.measure_names], keep_raw=feed.measure_names
    )
    value_pairs = {
        name: struct(
            numeric_value(valid_df, f"raw_{name}").alias("sent"),
            col(name).alias("kept"),
        )
        for name in feed.measure_names
    }
    raw_value = col("value.sent")
    clipped_value = col("value.kept")
    return (
        stack(
            valid_df.withColumn("month", month_start_date(col("date_time"))),
            value_pairs,
            keep=["month"],
        )
        .filter(finite(raw_value).isNotNull())
        .groupBy("column_name", "month")
        .agg(
            count("*").alias("value_count"),
            count_if(raw_value < clipped_value).alias("raised_count"),
            count_if(raw_value > clipped_value).alias("lowered_count"),
            avg(greatest(clipped_value - raw_value, lit(0))).alias("mean_raised_by"),
            avg(greatest(raw_value - clipped_value, lit(0))).alias("mean_lowered_by"),
            avg(clipped_value).alias("clipped_mean"),
        )
    )


@job
def clipping_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often values are clipped and how far that shifts each monthly mean.

    This exposes bias from the bounds, such as sub-zero temperatures being masked.
    """
    return union_feed_reports(spark, data_dir, clipping_by_month)
