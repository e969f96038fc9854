"""The combined report partitioned by day, so corrections recompute only affected partitions."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, StructType

from roadlake.feeds import TRAFFIC, WEATHER
from roadlake.operators.cleaning import reading_time, survivors
from roadlake.operators.columns import union_all
from roadlake.operators.joins import Lookup, lookup_join
from roadlake.operators.repair import fill, compute_fill_values
from roadlake.plans.combined import TRAFFIC_INPUT, WEATHER_INPUT, combine
from roadlake.plans.corrections import read_corrections
from roadlake.plans.silver import clean_weather
from roadlake.registry import job
from roadlake.schemas import COMBINED_ANALYSIS, LONG, build_schema
from roadlake.session import run_concurrently
from roadlake.sources.batch_log import BatchLog
from roadlake.sources.correctable import build_correction_schema, get_latest_corrections
from roadlake.sources.folders import Folder
from roadlake.sources.inputs import read_typed_feed
from roadlake.sources.partitioned import PartitionedTable, get_partition_values
from roadlake.sources.scratch import materialize, output_root, short_lived


def get_daily_report_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the combined report table, partitioned by ``day``."""
    schema = build_schema(COMBINED_ANALYSIS, day=DateType())
    return PartitionedTable(spark, path, schema, "day", small_partitions=True)


def add_day_partition(df: DataFrame, timestamp: Column) -> DataFrame:
    """Add a ``day`` partition column derived from ``timestamp``."""
    return df.withColumn("day", timestamp.cast("date"))


class DailyReport:
    """The report and its raw traffic and clean weather inputs, all partitioned by day.

    Duplicates share a timestamp, so each day can be cleaned independently. A narrow index sorted
    by ``row_seq`` maps a corrected row to its original day, and a log retains all corrections.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        def create_log(
            name: str, schema: StructType, partition_column: str | None = None
        ) -> BatchLog:
            return BatchLog(
                spark,
                f"{root}/{name}",
                build_schema(schema, day=DateType()),
                partition_column,
            )

        weather_schema = StructType(
            [WEATHER.clean_schema[name] for name in WEATHER_INPUT]
        )
        self._traffic = create_log("bronze/traffic_by_day", TRAFFIC.schema, "day")
        self._index = create_log("bronze/traffic_days", build_schema(row_seq=LONG))
        self._corrections = create_log(
            "bronze/traffic_corrections", build_correction_schema(TRAFFIC.schema)
        )
        self._weather = create_log("silver/weather_by_day", weather_schema, "day")
        self.table = get_daily_report_table(
            spark, f"{root}/gold/combined_analysis_by_day"
        )
        self._notes = Folder(spark, self.table.path)

    @short_lived()
    def build(self, raw_traffic_df: DataFrame, weather_df: DataFrame) -> None:
        """Run a full rebuild and persist the fill values that all later revisions reuse."""
        traffic_by_day_df = add_day_partition(raw_traffic_df, reading_time(TRAFFIC))

        def write_report() -> None:
            traffic_df = survivors(raw_traffic_df, TRAFFIC, TRAFFIC_INPUT)
            fills = compute_fill_values(traffic_df, TRAFFIC.rules)
            report_df = combine(fill(traffic_df, TRAFFIC.rules, fills), weather_df)
            self.table.overwrite(add_day_partition(report_df, col("analysis_day")))
            self._notes.write_note("_fills.json", json.dumps(fills))

        spark = raw_traffic_df.sparkSession
        index_df = traffic_by_day_df.select("row_seq", "day")
        run_concurrently(
            spark,
            write_report,
            lambda: self._traffic.replace(traffic_by_day_df.dropna(subset="day")),
            lambda: self._index.replace(index_df.sortWithinPartitions("row_seq")),
            lambda: self._weather.replace(
                add_day_partition(weather_df, col("date_time"))
            ),
            lambda: self._corrections.replace(self._corrections.read().limit(0)),
        )

    @short_lived()
    def revise(self, corrections_df: DataFrame) -> None:
        """Apply corrections idempotently, in any order, and recompute the affected days."""
        batch_df = self._corrections.append(
            add_day_partition(corrections_df, reading_time(TRAFFIC))
        )
        all_corrections_df = self._corrections.read()
        batch_keys = Lookup(
            batch_df.select("row_seq").distinct(), ["row_seq"], sparse=True
        )
        min_row_seq, max_row_seq = batch_keys.rows.agg(
            F.min("row_seq"), F.max("row_seq")
        ).first()
        index_df = self._index.read().filter(
            col("row_seq").between(min_row_seq, max_row_seq)
        )
        row_days_df = union_all(
            [index_df, all_corrections_df.select("row_seq", "day")]
        ).dropna()
        affected_days_df = materialize(
            batch_keys.join_to(row_days_df, "left_semi").select("day").distinct()
        )
        affected_days = get_partition_values(affected_days_df, "day")

        corrected_keys = Lookup(
            all_corrections_df.select("row_seq").distinct(), ["row_seq"], sparse=True
        )
        unchanged_df = corrected_keys.join_to(
            self._traffic.read(affected_days), "left_anti"
        )
        upserts_df = get_latest_corrections(all_corrections_df).filter(
            ~col("withdrawn")
        )
        raw_df = union_all(
            [
                unchanged_df,
                lookup_join(upserts_df, affected_days_df, ["day"], "left_semi"),
            ]
        )
        traffic_df = survivors(
            raw_df.select(*TRAFFIC.schema.names), TRAFFIC, TRAFFIC_INPUT
        )
        fills = json.loads(self._notes.read_note("_fills.json"))
        report_df = combine(
            fill(traffic_df, TRAFFIC.rules, fills), self._weather.read(affected_days)
        )
        self.table.replace(
            affected_days_df, add_day_partition(report_df, col("analysis_day"))
        )

    def read(self) -> DataFrame:
        """Read the stored report without its partition column."""
        return self.table.read().drop("day")


@job
def refresh_gold_incrementally(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the combined report by day, then overwrite only partitions affected by corrections."""
    report = DailyReport(spark, output_root(spark, root))
    with short_lived():
        weather_df = clean_weather(spark, data_dir, WEATHER_INPUT)
        report.build(read_typed_feed(spark, data_dir, TRAFFIC), weather_df)
    report.revise(read_corrections(spark, data_dir))
    return report.read()
