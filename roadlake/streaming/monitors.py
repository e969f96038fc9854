"""Streaming aggregations for traffic monitoring.

All valid rows are counted, including duplicates and late arrivals. Missing values are not imputed.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, lit, pmod, struct, xxhash64
from pyspark.sql.types import DateType, StructType

from roadlake.feeds import AREAS, TRAFFIC
from roadlake.functions.labels import UNKNOWN
from roadlake.functions.numbers import null_as_zero
from roadlake.functions.times import month_start_date, seconds_between, time_bucket
from roadlake.operators.cleaning import clean_each_row
from roadlake.operators.sequences import sessionize
from roadlake.plans.weather import with_hour
from roadlake.registry import job
from roadlake.rules import Label
from roadlake.schemas import DOUBLE, LONG, TEXT, TIME, build_schema
from roadlake.sources.inputs import read_typed_feed
from roadlake.sources.partitioned import PartitionedTable
from roadlake.sources.scratch import output_root
from roadlake.streaming.base import StreamJob
from roadlake.streaming.replay import replay

_STANDARD_AREA_FEED = replace(
    TRAFFIC, labels=(Label("area", AREAS, respell=True, default=UNKNOWN),)
)
_ANY_AREA_FEED = replace(
    TRAFFIC,
    labels=(Label("area", respell=True, default=UNKNOWN), Label("congestion_level")),
)


class _StreamingAggregateJob(StreamJob):
    """A streaming aggregate whose changed rows are upserted into a gold table."""

    name: str
    schema: StructType
    keys: tuple[str, ...]
    partition: str

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, self.name)
        self.table = PartitionedTable(
            spark,
            f"{root}/gold/{self.name}",
            self.schema,
            self.partition,
            small_partitions=True,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, self.keys)

    def result(self) -> DataFrame:
        return self.table.read().drop(self.partition)


class HourlyTraffic(_StreamingAggregateJob):
    """Aggregates traffic by hour and standard area. Late readings update their event-time hour."""

    name = "hourly_traffic"
    schema = build_schema(
        hour_start=TIME,
        area=TEXT,
        readings=LONG,
        total_vehicles=LONG,
        total_accidents=LONG,
        avg_speed=DOUBLE,
        month=DateType(),
    )
    keys = ("hour_start", "area")
    partition = "month"

    def changes(self, traffic_df: DataFrame) -> DataFrame:
        return (
            with_hour(clean_each_row(traffic_df, _STANDARD_AREA_FEED))
            .groupBy(*self.keys)
            .agg(
                count("*").alias("readings"),
                F.sum(null_as_zero("vehicle_count")).alias("total_vehicles"),
                F.sum(null_as_zero("accident_count")).alias("total_accidents"),
                avg("avg_speed_kmh").alias("avg_speed"),
            )
            .withColumn("month", month_start_date(col("hour_start")))
        )


class LatestAreaState(_StreamingAggregateJob):
    """Tracks the latest reading per area by event time, so older rows never overwrite it."""

    name = "latest_area_state"
    schema = build_schema(
        area=TEXT,
        readings=LONG,
        row_seq=LONG,
        date_time=TIME,
        vehicle_count=LONG,
        avg_speed_kmh=DOUBLE,
        congestion_level=TEXT,
        bucket=LONG,
    )
    keys = ("area",)
    partition = "bucket"
    buckets = 16

    def changes(self, traffic_df: DataFrame) -> DataFrame:
        state_cols = [
            "date_time",
            "row_seq",
            "vehicle_count",
            "avg_speed_kmh",
            "congestion_level",
        ]
        return (
            clean_each_row(traffic_df, _ANY_AREA_FEED)
            .groupBy("area")
            .agg(
                count("*").alias("readings"), F.max(struct(*state_cols)).alias("newest")
            )
            .select("area", "readings", "newest.*")
            .withColumn("bucket", pmod(xxhash64("area"), lit(self.buckets)))
        )


class SlowdownIncidents(_StreamingAggregateJob):
    """Sessionizes low-speed readings into incidents per area.

    A session window would sort all of an area's readings in one task. Instead, readings are
    pre-aggregated into time slots as long as the maximum gap, so all readings in a slot belong to
    the same incident, and the slots are sessionized at read time. A late reading that merges two
    incidents only updates its own slot.
    """

    name = "slowdown_slots"
    schema = build_schema(
        area=TEXT,
        slot=LONG,
        first_time=TIME,
        last_time=TIME,
        readings=LONG,
        min_speed=DOUBLE,
        month=DateType(),
    )
    keys = ("area", "month", "slot")
    partition = "month"
    crawl_kmh = 15
    max_gap_seconds = 1800

    def changes(self, traffic_df: DataFrame) -> DataFrame:
        event_time = col("date_time")
        speed = col("avg_speed_kmh")
        slot = floor(
            seconds_between(time_bucket(event_time, "month"), event_time)
            / self.max_gap_seconds
        )
        return (
            clean_each_row(traffic_df, replace(_ANY_AREA_FEED, measures=()))
            .filter((speed >= 0) & (speed < self.crawl_kmh))
            .groupBy(
                "area", month_start_date(event_time).alias("month"), slot.alias("slot")
            )
            .agg(
                F.min(event_time).alias("first_time"),
                F.max(event_time).alias("last_time"),
                count("*").alias("readings"),
                F.min(speed).alias("min_speed"),
            )
        )

    def result(self) -> DataFrame:
        return (
            sessionize(
                self.table.read(),
                ["area"],
                "first_time",
                "last_time",
                self.max_gap_seconds,
            )
            .groupBy("area", "run_start")
            .agg(
                F.max("last_time").alias("last_time"),
                F.sum("readings").alias("readings"),
                F.min("min_speed").alias("min_speed"),
            )
            .withColumnRenamed("run_start", "first_time")
        )


@job
def stream_hourly_traffic(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream raw traffic into hourly totals per area, updating past hours for late readings."""
    stream_job = HourlyTraffic(spark, output_root(spark, root))
    return replay(stream_job, read_typed_feed(spark, data_dir, TRAFFIC))


@job
def stream_latest_area_state(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream raw traffic into a table of the latest reading per area."""
    stream_job = LatestAreaState(spark, output_root(spark, root))
    return replay(stream_job, read_typed_feed(spark, data_dir, TRAFFIC))


@job
def stream_slowdown_incidents(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream raw traffic into a table of slowdown incidents per area."""
    stream_job = SlowdownIncidents(spark, output_root(spark, root))
    return replay(stream_job, read_typed_feed(spark, data_dir, TRAFFIC))
