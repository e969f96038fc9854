"""Reports on IDs reused across readings and on readings duplicated under different IDs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from roadlake.feeds import TRAFFIC, Feed
from roadlake.operators.cleaning import has_id
from roadlake.operators.columns import union_all
from roadlake.operators.components import connected_components
from roadlake.operators.dedup import group_copies, mark_repeats, payload, split_singles
from roadlake.operators.joins import lookup_join
from roadlake.plans.silver import clean_traffic
from roadlake.registry import job
from roadlake.sources.inputs import union_feed_reports, read_feed
from roadlake.sources.scratch import materialize


def ambiguous_ids(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return the IDs assigned to two or more distinct readings.

    Grouping by ID and payload first avoids skew when one ID covers a large share of the rows.
    """
    candidates_df, unique_df = split_singles(raw.filter(has_id(raw, feed)), ["row_seq"])
    grouped_df = group_copies(
        candidates_df,
        [feed.id_column, payload(raw, ["row_seq", feed.id_column])],
        count("*").alias("copies"),
        F.min("row_seq").alias("first_copy"),
        F.max("row_seq").alias("last_copy"),
    )
    unique_stats = {
        "copies": lit(1),
        "first_copy": col("row_seq"),
        "last_copy": col("row_seq"),
    }
    return (
        union_all(
            [
                grouped_df,
                unique_df.withColumns(unique_stats).select(
                    feed.id_column, *unique_stats
                ),
            ]
        )
        .groupBy(col(feed.id_column).alias("reading_id"))
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("payload_count"),
            F.min("first_copy").alias("first_row_seq"),
            F.max("last_copy").alias("last_row_seq"),
        )
        .filter("payload_count > 1")
    )


@job
def reused_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report IDs shared by different readings, which cause distinct counts to be too low."""
    return union_feed_reports(spark, data_dir, ambiguous_ids)


@job
def repeats_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic rows that duplicate an earlier row only as a result of cleaning."""
    marked_df = mark_repeats(
        clean_traffic(spark, data_dir), "row_seq", ignore=["traffic_id"]
    )
    return marked_df.dropna(subset="original").select(
        "row_seq",
        col("original.row_seq").alias("first_row_seq"),
        col("original.copies").alias("group_size"),
        (col("traffic_id") == col("original.traffic_id")).alias("same_id"),
    )


def assign_duplicate_groups(raw: DataFrame, feed: Feed) -> DataFrame:
    """Assign each row to a group, transitively linking rows that share an ID or a payload.

    No pairwise comparison is needed. The graph has one node per ID and an edge wherever duplicates
    of a reading have different IDs, so it is far smaller than the table. A row without an ID
    inherits one from a duplicate; if none of the duplicates has an ID, they form their own group.
    """
    columns = (
        "row_seq",
        when(has_id(raw, feed), col(feed.id_column)).alias("sent_id"),
        payload(raw, ["row_seq", feed.id_column]).alias("reading"),
    )
    splits = split_singles(raw, ["row_seq", feed.id_column])
    candidates_df, unique_df = (df.select(*columns) for df in splits)
    duplicates_df = group_copies(
        candidates_df,
        ["reading"],
        F.min("sent_id").alias("other"),
        F.min("row_seq").alias("first_copy"),
        count("*").alias("copies"),
    ).filter("copies > 1")
    node_id = coalesce("sent_id", "other")
    linked_df = materialize(
        union_all(
            [lookup_join(candidates_df, duplicates_df, ["reading"]), unique_df]
        ).select(
            "row_seq",
            node_id.alias("node"),
            "other",
            when(node_id.isNull(), coalesce("first_copy", "row_seq")).alias(
                "unidentified"
            ),
        )
    )

    components_df = connected_components(linked_df.select("node", "other"))
    group_keys = ["component", "unidentified"]
    grouped_df = materialize(
        lookup_join(linked_df, components_df, ["node"], sparse=True)
        .withColumn("component", coalesce("component", "node"))
        .select("row_seq", *group_keys)
    )
    sizes_df = grouped_df.groupBy(*group_keys).agg(
        F.min("row_seq").alias("first"), count("*").alias("rows")
    )
    return lookup_join(
        grouped_df, sizes_df.filter("rows > 1"), group_keys, sparse=True
    ).select(
        "row_seq",
        coalesce("first", "row_seq").alias("group_seq"),
        coalesce("rows", lit(1)).alias("group_size"),
    )


@job
def linked_reading_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group raw traffic rows that are linked by duplicate payloads or reused IDs."""
    return assign_duplicate_groups(read_feed(spark, data_dir, TRAFFIC), TRAFFIC)
