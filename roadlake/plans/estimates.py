"""Approximate statistics from fixed-size sketches, for when exact results are too expensive."""

import math
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    xxhash64,
)

from roadlake.feeds import TRAFFIC, Feed
from roadlake.functions.numbers import finite, double_array_literal
from roadlake.functions.sketches import estimate_distinct_count, distinct_sketch
from roadlake.functions.times import format_month
from roadlake.operators.columns import numeric_value, value_or_null, stack, union_all
from roadlake.operators.joins import lookup_join
from roadlake.operators.portions import in_portions
from roadlake.plans.silver import clean_traffic
from roadlake.plans.weather import with_day
from roadlake.registry import job
from roadlake.session import get_shuffle_partitions
from roadlake.sources.inputs import union_feed_reports, read_feed, create_small_df
from roadlake.sources.scratch import materialize, output_root, store

RANK_PERCENTS = (1, 25, 50, 75, 99)

# Each bucket's sketch has a rank error of 1 / _RANK_ACCURACY; its points add half their spacing.
_RANK_ACCURACY = 4000
_POINTS_PER_BUCKET = 2000


def estimate_quantiles(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return the count and approximate quantiles of each measure's finite values in one scan.

    Per-task sketches are merged by bucket. Each bucket emits evenly spaced quantile points
    weighted by its value count, and the final quantiles are computed from those weighted points.
    """
    measures = feed.measure_names
    num_points = _POINTS_PER_BUCKET
    probabilities = double_array_literal(
        (i + 0.5) / num_points for i in range(num_points)
    )
    values_df = raw.select(
        _bucket_id(raw), *(finite(numeric_value(raw, n)).alias(n) for n in measures)
    )
    buckets_df = values_df.groupBy("stripe").agg(
        *(
            struct(
                count(name).alias("weight"),
                percentile_approx(name, probabilities, _RANK_ACCURACY).alias("points"),
            ).alias(name)
            for name in measures
        )
    )
    measure_window = Window.partitionBy("column_name")
    ranked_df = (
        stack(buckets_df, {name: col(name) for name in measures})
        .select("column_name", "value.weight", explode("value.points").alias("point"))
        .withColumn("so_far", F.sum("weight").over(measure_window.orderBy("point")))
        .withColumn("total", F.sum("weight").over(measure_window))
        .withColumn("rank_percent", explode(lit(list(RANK_PERCENTS))))
    )
    keys = ["column_name", "rank_percent"]
    quantiles_df = (
        ranked_df.filter("so_far / total >= rank_percent / 100")
        .groupBy(*keys)
        .agg(
            expr(f"max(total) div {num_points} AS value_count"),
            F.min("point").alias("estimate"),
        )
    )
    key_pairs = product(measures, RANK_PERCENTS)
    all_keys_df = create_small_df(
        raw.sparkSession, key_pairs, "column_name string, rank_percent int"
    )
    return all_keys_df.join(quantiles_df, keys, "left").fillna({"value_count": 0})


@job
def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, quartiles and tail percentiles of every raw measure."""
    return union_feed_reports(spark, data_dir, estimate_quantiles)


@job
def approx_distinct_ids(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store daily ID sketches per area and estimate distinct IDs by month, year and overall."""
    daily_sketches_df = (
        with_day(clean_traffic(spark, data_dir, ["traffic_id", "area", "date_time"]))
        .transform(in_portions, ["day", "area"])
        .groupBy("day", "area")
        .agg(count("*").alias("readings"), distinct_sketch("traffic_id").alias("ids"))
    )
    month = format_month(col("day"))
    return (
        store(daily_sketches_df, f"{output_root(spark, root)}/gold/daily_id_sketches")
        .withColumn("period", explode(array(month, month.substr(1, 4), lit("all"))))
        .groupBy("area", "period")
        .agg(
            F.sum("readings").alias("readings"),
            estimate_distinct_count("ids").alias("distinct_ids"),
        )
    )


def find_frequent_values(
    df: DataFrame, columns: list[str], min_share: float
) -> DataFrame:
    """Return the values that make up at least ``min_share`` of a column, with exact row counts.

    The first scan keeps ``4 / min_share`` counters per column and bucket. A value that meets the
    threshold overall also meets it in at least one bucket, so it cannot be missed. The second
    scan counts only these candidates, so shuffle size does not grow with column cardinality.
    """
    num_counters = math.ceil(4 / min_share)
    hashed_df = df.select(
        _bucket_id(df), *(xxhash64(name).alias(name) for name in columns)
    )
    top_k_aggs = (
        expr(f"approx_top_k({n}, {num_counters}, {num_counters}) AS {n}")
        for n in columns
    )
    candidates_df = materialize(hashed_df.groupBy("stripe").agg(*top_k_aggs))

    def count_candidates(name: str) -> DataFrame:
        hashes_df = candidates_df.select(
            explode(col(name)["item"]).alias("hash")
        ).distinct()
        values_df = df.select(value_or_null(df, name).alias("value")).dropna()
        return (
            lookup_join(
                values_df.withColumn("hash", xxhash64("value")),
                hashes_df,
                ["hash"],
                "inner",
            )
            .groupBy("value")
            .count()
            .select(
                lit(name).alias("column_name"), col("value").cast("string"), "count"
            )
        )

    share = col("count") / df.agg(count("*")).scalar()
    return union_all(map(count_candidates, columns)).filter(share >= min_share)


@job
def approx_frequent_values(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find heavy-hitter IDs and timestamps in raw traffic without counting every value."""
    raw = read_feed(spark, data_dir, TRAFFIC)
    frequent_df = find_frequent_values(raw, ["traffic_id", "date_time"], min_share)
    return frequent_df.withColumnRenamed("count", "estimate")


def _bucket_id(df: DataFrame) -> Column:
    """Bucket partitions so that each merge level combines about sqrt(partitions) sketches."""
    num_buckets = math.isqrt(get_shuffle_partitions(df.sparkSession)) + 1
    return (spark_partition_id() % num_buckets).alias("stripe")
