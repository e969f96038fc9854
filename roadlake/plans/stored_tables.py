"""Jobs that store user-defined tables and CSV files in the lake and profile its contents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import StructField

from roadlake.feeds import FEEDS
from roadlake.functions.numbers import null_as_zero
from roadlake.operators.columns import column, union_all
from roadlake.plans.refresh import refresh
from roadlake.plans.silver import clean_weather
from roadlake.plans.uploads import (
    SOURCE_NAME_KEY,
    land_uploads,
    read_landed_uploads,
    to_raw_table_with_extra_columns,
)
from roadlake.registry import job
from roadlake.schemas import LONG
from roadlake.session import run_concurrently
from roadlake.sources.csv_tables import TYPE_NAMES, read_csv
from roadlake.sources.inputs import read_input
from roadlake.sources.lake import LAYERS, Lake
from roadlake.sources.scratch import materialize, output_root, short_lived

_MEASURE_NAMES = {name for feed in FEEDS for name in feed.measure_names}


def describe_columns(
    lake: Lake, build_aggs: Callable[[str, StructField], dict[str, Column]]
) -> DataFrame:
    """Profile every column of every table in the lake, scanning each table once.

    Returns one row per column with ``layer``, ``table_name``, ``column_name``, ``position``, the
    table's ``row_count``, and the aggregates ``build_aggs`` returns for that layer and column.
    """

    def describe_table(layer: str, table: str) -> DataFrame:
        df = lake.read(layer, table)
        column_stats = [
            struct(
                lit(field.metadata.get(SOURCE_NAME_KEY, field.name)).alias(
                    "column_name"
                ),
                lit(position).alias("position"),
                count("*").alias("row_count"),
                *(agg.alias(name) for name, agg in build_aggs(layer, field).items()),
            )
            for position, field in enumerate(df.schema, 1)
        ]
        return df.agg(array(*column_stats).alias("entries")).select(
            lit(layer).alias("layer"), lit(table).alias("table_name"), inline("entries")
        )

    return union_all(
        describe_table(layer, table) for layer in LAYERS for table in lake.tables(layer)
    )


@job
def store_named_tables(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store the legacy export, its notes and the corrections as named tables, and profile the lake.

    Writes overwrite any table of the same name, so the notes replace one with a different schema.
    """
    lake = Lake(spark, output_root(spark, root))
    legacy = read_input(spark, data_dir, "legacy_weather")
    lake.write("bronze", "archive", legacy)
    lake.write("silver", "archive", read_input(spark, data_dir, "traffic_corrections"))
    lake.write("gold", "notes", read_input(spark, data_dir, "raw_weather"))
    lake.write(
        "gold", "notes", legacy.select(col("station_note").alias("station.note"))
    )
    return describe_columns(lake, _null_and_distinct_counts)


@job
def import_csv_lake(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    file_format: str = "csv",
) -> DataFrame:
    """Build all three layers from the landed CSV files and profile the stored columns.

    Values remain strings until cleaning parses them. Extra columns added upstream are part of
    the deduplication key and pass through to silver unchanged.
    """
    lake = Lake(spark, output_root(spark, root), file_format)
    with short_lived():
        land_uploads(read_input(spark, data_dir, "csv_uploads"), lake.root)
        uploads = materialize(read_landed_uploads(spark, lake.root))
        tasks = (
            lambda feed=feed: to_raw_table_with_extra_columns(uploads, feed)
            for feed in FEEDS
        )
        refresh(lake, *run_concurrently(spark, *tasks))
    is_internal_column = (col("column_name") == "row_seq") & (col("position") == 1)
    built_in_tables = [
        f"{layer}/{table}" for layer in LAYERS for table in LAYERS[layer]
    ]
    is_built_in = concat_ws("/", "layer", "table_name").isin(built_in_tables)
    profile_df = describe_columns(lake, _non_null_count_and_total)
    return profile_df.filter(is_built_in & ~is_internal_column).drop("position")


@job
def scan_csv_inferred(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write clean weather as CSV, read it back by path, and report the inferred schema."""
    lake = Lake(spark, output_root(spark, root))
    with short_lived():
        lake.write("silver", "clean_weather", clean_weather(spark, data_dir))
    csv_df = read_csv(spark, lake.path("silver", "clean_weather"))
    inferred_types = ",".join(
        f"{field.name}:{TYPE_NAMES[field.dataType]}" for field in csv_df.schema
    )
    # An all-null column is inferred as a string, so cast back to the declared schema.
    casts = [
        col(field.name).cast(field.dataType)
        for field in LAYERS["silver"]["clean_weather"]
    ]
    return csv_df.select(*casts, lit(inferred_types).alias("inferred_types"))


def _null_and_distinct_counts(_: str, field: StructField) -> dict[str, Column]:
    value = column(field.name)
    return {
        "missing_count": count_if(value.isNull()),
        "distinct_count": count_distinct(value),
    }


def _non_null_count_and_total(layer: str, field: StructField) -> dict[str, Column]:
    value = column(field.name)
    is_measure = field.name in _MEASURE_NAMES and SOURCE_NAME_KEY not in field.metadata
    should_sum = {
        "bronze": False,
        "silver": is_measure,
        "gold": field.dataType == LONG,
    }[layer]
    total = null_as_zero(F.sum(value)) if should_sum else lit(None)
    return {"filled_count": count(value), "column_total": total.cast("double")}
