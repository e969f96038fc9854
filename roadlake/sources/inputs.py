"""Readers for the input tables, each a Parquet file or directory named ``<table>.parquet``."""

from collections.abc import Callable, Iterable, Sequence
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadlake.feeds import FEEDS, Feed
from roadlake.operators.columns import cast_columns, union_all
from roadlake.session import run_concurrently


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one input table."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's raw table without casting. Imported tables store numbers as strings."""
    return read_input(spark, data_dir, feed.raw_table)


def read_typed_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's raw table and cast it to the feed schema. Unparseable numbers become null."""
    return cast_columns(read_feed(spark, data_dir, feed), feed.schema)


def union_feed_reports(
    spark: SparkSession,
    data_dir: str,
    report_fn: Callable[[DataFrame, Feed], DataFrame],
) -> DataFrame:
    """Apply ``report_fn(raw_df, feed)`` to both feeds and union the results with a ``feed`` column."""

    def build_feed_report(feed: Feed) -> DataFrame:
        report_df = report_fn(read_feed(spark, data_dir, feed), feed)
        return report_df.select(lit(feed.name).alias("feed"), "*")

    return union_all(
        run_concurrently(spark, *(partial(build_feed_report, feed) for feed in FEEDS))
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
