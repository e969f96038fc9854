"""Streaming deduplication of readings, with no limit on how late a duplicate can arrive.

State can never expire, so it holds only a SHA-256 digest and a few numbers per reading. Full rows
bypass the state store and are selected by ``row_seq`` when a micro-batch is written.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
)

from roadlake.feeds import Feed
from roadlake.operators.columns import value_or_null, union_all
from roadlake.operators.joins import lookup_join
from roadlake.schemas import DOUBLE
from roadlake.sources.scratch import materialize


def union_with_dedup_markers(*streams: tuple[Feed, DataFrame]) -> DataFrame:
    """Union all feeds into one stream, adding a marker row for each reading's first occurrence.

    ``dropDuplicates`` would keep an arbitrary row among the duplicates in a micro-batch. This uses
    an aggregation instead, which also combines duplicates map-side before the shuffle, and emits a
    marker only in the micro-batch where a reading first appears. The marker identifies the
    reading's lowest ``row_seq``, provided that micro-batches follow arrival order.
    """
    records_df = union_all(
        stream_df.select(
            lit(feed_index).alias("feed"),
            "row_seq",
            _dedup_hash(stream_df, feed).alias("digest"),
            struct("*").alias(feed.name),
        )
        for feed_index, (feed, stream_df) in enumerate(streams)
    )
    by_digest = records_df.withColumn("batch_time", current_timestamp()).groupBy(
        "digest"
    )
    markers_df = by_digest.agg(
        F.min("feed").alias("feed"),
        F.min("row_seq").alias("row_seq"),
        (F.min("batch_time") == F.max("batch_time")).alias("is_mark"),
    )
    dfs = [records_df.withColumn("is_mark", lit(False)), markers_df.filter("is_mark")]
    return union_all(dfs).drop("digest")


def select_first_occurrences(
    spark: SparkSession, batch_df: DataFrame, *feeds: Feed
) -> list[DataFrame]:
    """Return each feed's marked rows, unmodified, from a ``union_with_dedup_markers`` micro-batch.

    Nearly all rows have a marker, so only the keys are joined to find the few duplicates. The
    results are bound to ``spark``, because a stateful stream's own session has adaptive query
    execution disabled.
    """
    batch_df = materialize(batch_df, spark, "zstd")
    join_keys = ["feed", "row_seq"]
    records_df = batch_df.filter("NOT is_mark")
    markers_df = batch_df.filter("is_mark").select(*join_keys)
    duplicates_df = records_df.select(*join_keys).join(
        markers_df.hint("merge"), join_keys, "left_anti"
    )
    deduped_df = lookup_join(
        records_df, duplicates_df, join_keys, "left_anti", sparse=True
    )
    return [
        deduped_df.filter(col("feed") == feed_index).select(f"{feed.name}.*")
        for feed_index, feed in enumerate(feeds)
    ]


def _dedup_hash(stream_df: DataFrame, feed: Feed) -> Column:
    """Hash a reading's values, excluding ``row_seq`` and the ID, so that duplicates match.

    Missing values are normalized to null, and adding zero normalizes -0.0 to 0.0.
    """
    values = []
    for field in stream_df.drop("row_seq", feed.id_column).schema:
        value = value_or_null(stream_df, field.name)
        values.append(
            (value + 0.0 if field.dataType == DOUBLE else value).cast("string")
        )
    return unhex(sha2(to_json(array(lit(feed.name), *values)), 256))
