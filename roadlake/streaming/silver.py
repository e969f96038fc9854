"""Streaming deduplication and cleaning.

When started without a trigger interval, these jobs also serve as the incremental batch load:
each run processes only the data that arrived since the previous run and never rereads history.
"""

from pyspark.sql import DataFrame, SparkSession

from roadlake.feeds import TRAFFIC, WEATHER, Feed
from roadlake.operators.cleaning import clean_each_row, learn_fills
from roadlake.operators.repair import FillValues
from roadlake.registry import job
from roadlake.sources.batch_log import BatchLog
from roadlake.sources.inputs import read_input, read_typed_feed
from roadlake.sources.scratch import output_root
from roadlake.streaming.base import StreamJob
from roadlake.streaming.dedup import select_first_occurrences, union_with_dedup_markers
from roadlake.streaming.replay import replay


class DistinctReadings(StreamJob):
    """Appends a feed's deduplicated raw readings, no matter how late the duplicates arrive."""

    state_outgrows_memory = True

    def __init__(self, spark: SparkSession, root: str, feed: Feed) -> None:
        super().__init__(spark, root, f"distinct_{feed.name}")
        self._feed = feed
        self._table = BatchLog(spark, f"{root}/bronze/{self.name}", feed.schema)

    def changes(self, raw_df: DataFrame) -> DataFrame:
        return union_with_dedup_markers((self._feed, raw_df))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        (deduplicated_df,) = select_first_occurrences(self.spark, batch_df, self._feed)
        self._table.append(deduplicated_df, batch_id)

    def result(self) -> DataFrame:
        return self._table.read()

    def compact(self) -> None:
        self._table.compact()


class CleanReadings(StreamJob):
    """Appends a feed's cleaned readings, imputing missing values with precomputed fill values."""

    state_outgrows_memory = True

    def __init__(
        self, spark: SparkSession, root: str, feed: Feed, fill_values: FillValues
    ) -> None:
        super().__init__(spark, root, f"live_{feed.name}")
        self._feed = feed
        self._fills = fill_values
        self._table = BatchLog(spark, f"{root}/silver/{self.name}", feed.clean_schema)

    def changes(self, raw_df: DataFrame) -> DataFrame:
        return union_with_dedup_markers((self._feed, raw_df))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        (deduplicated_df,) = select_first_occurrences(self.spark, batch_df, self._feed)
        self._table.append(
            clean_each_row(deduplicated_df, self._feed, self._fills), batch_id
        )

    def result(self) -> DataFrame:
        return self._table.read()

    def compact(self) -> None:
        self._table.compact()


@job
def stream_dedup_traffic(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream raw traffic into a table that keeps only the first occurrence of each reading."""
    dedup_job = DistinctReadings(spark, output_root(spark, root), TRAFFIC)
    return replay(dedup_job, read_typed_feed(spark, data_dir, TRAFFIC))


@job
def stream_clean_weather(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream raw weather into silver, imputing missing values with the legacy export's medians."""
    fill_values = learn_fills(read_input(spark, data_dir, "legacy_weather"), WEATHER)
    cleaning_job = CleanReadings(spark, output_root(spark, root), WEATHER, fill_values)
    return replay(cleaning_job, read_typed_feed(spark, data_dir, WEATHER))


@job
def stream_clean_traffic(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream raw traffic into silver, imputing missing values from its historical statistics."""
    history_df = read_typed_feed(spark, data_dir, TRAFFIC)
    cleaning_job = CleanReadings(
        spark, output_root(spark, root), TRAFFIC, learn_fills(history_df, TRAFFIC)
    )
    return replay(cleaning_job, history_df)
