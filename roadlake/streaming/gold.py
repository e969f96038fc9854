"""Incremental updates of the combined traffic and weather report from two streaming feeds."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, StructType

from roadlake.feeds import TRAFFIC, WEATHER, Feed
from roadlake.operators.cleaning import clean_each_row, learn_fills
from roadlake.operators.columns import union_all
from roadlake.operators.repair import FillValues
from roadlake.plans.combined import TRAFFIC_INPUT, WEATHER_INPUT, combine
from roadlake.plans.daily_report import add_day_partition, get_daily_report_table
from roadlake.registry import job
from roadlake.schemas import build_schema
from roadlake.session import run_concurrently
from roadlake.sources.batch_log import BatchLog
from roadlake.sources.inputs import read_typed_feed
from roadlake.sources.partitioned import get_partition_values
from roadlake.sources.scratch import materialize, output_root
from roadlake.streaming.base import StreamJob
from roadlake.streaming.dedup import select_first_occurrences, union_with_dedup_markers
from roadlake.streaming.replay import replay


class CombinedAnalysis(StreamJob):
    """Appends both feeds to silver and recomputes the report for the days a micro-batch affects.

    A stream-stream join would keep every reading in state and emit every matching pair.
    Recomputing from silver avoids both, and tolerates any amount of lag between the feeds.
    """

    state_outgrows_memory = True

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        traffic_fills: FillValues,
        weather_fills: FillValues,
    ) -> None:
        super().__init__(spark, root, "live_combined_analysis")
        self._sides = [
            _FeedStore(spark, root, TRAFFIC, TRAFFIC_INPUT, traffic_fills),
            _FeedStore(spark, root, WEATHER, WEATHER_INPUT, weather_fills),
        ]
        self._report = get_daily_report_table(spark, f"{root}/gold/{self.name}")

    def changes(self, traffic_df: DataFrame, weather_df: DataFrame) -> DataFrame:
        return union_with_dedup_markers((TRAFFIC, traffic_df), (WEATHER, weather_df))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        feed_batches = zip(
            self._sides,
            select_first_occurrences(self.spark, batch_df, TRAFFIC, WEATHER),
            strict=True,
        )
        append_tasks = (
            partial(feed_store.append, df, batch_id) for feed_store, df in feed_batches
        )
        appended_df = union_all(run_concurrently(self.spark, *append_tasks))
        affected_days_df = materialize(appended_df.select("day").distinct())
        days = get_partition_values(affected_days_df, "day")
        report_df = combine(*(feed_store.log.read(days) for feed_store in self._sides))
        self._report.replace(
            affected_days_df, add_day_partition(report_df, col("analysis_day"))
        )

    def result(self) -> DataFrame:
        return self._report.read().drop("day")

    def compact(self) -> None:
        run_concurrently(
            self.spark, *(feed_store.log.compact for feed_store in self._sides)
        )


class _FeedStore:
    """Stores one feed's cleaned readings in silver, with only the columns the report needs."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        feed: Feed,
        columns: Sequence[str],
        fill_values: FillValues,
    ) -> None:
        projected_schema = StructType([feed.clean_schema[name] for name in columns])
        schema = build_schema(projected_schema, day=DateType())
        self._feed = feed
        self._fills = fill_values
        self.log = BatchLog(spark, f"{root}/silver/paired_{feed.name}", schema, "day")

    def append(self, readings_df: DataFrame, batch_id: int) -> DataFrame:
        clean_df = clean_each_row(readings_df, self._feed, self._fills)
        return self.log.append(add_day_partition(clean_df, col("date_time")), batch_id)


@job
def stream_combined_analysis(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream both feeds into the combined report, using precomputed fill values."""
    traffic_df, weather_df = (
        read_typed_feed(spark, data_dir, feed) for feed in (TRAFFIC, WEATHER)
    )
    fill_values = run_concurrently(
        spark,
        lambda: learn_fills(traffic_df, TRAFFIC, TRAFFIC_INPUT),
        lambda: learn_fills(weather_df, WEATHER, WEATHER_INPUT),
    )
    return replay(
        CombinedAnalysis(spark, output_root(spark, root), *fill_values),
        traffic_df,
        weather_df,
    )
