"""Ingestion, validation and cleaning jobs for uploaded CSV files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    col,
    count,
    format_string,
    lit,
    octet_length,
    pmod,
    posexplode,
    posexplode_outer,
    sha2,
    sort_array,
    to_json,
)

from roadlake.feeds import FEEDS, TRAFFIC, WEATHER, Feed
from roadlake.functions.labels import classify
from roadlake.functions.numbers import null_as_zero
from roadlake.functions.type_names import common_type, infer_type
from roadlake.operators.cleaning import clean, clean_with
from roadlake.operators.columns import cast_columns, deduplicate_names
from roadlake.plans.gold import summarize_weather
from roadlake.plans.silver import describe_fills, read_fill_values
from roadlake.registry import job
from roadlake.sources.exact_files import read_files, write_files
from roadlake.sources.inputs import read_feed, read_input
from roadlake.sources.scratch import materialize, output_root, store
from roadlake.sources.uploads import (
    find_extra_columns,
    get_latest_upload_ids,
    get_latest_uploads,
    extract_data_lines,
    header_names,
    read_columns,
    read_fields,
    split_lines,
    unquote,
)

SOURCE_NAME_KEY = "sent_name"

_UPLOAD_KEY_COLUMNS = ("feed", "file_name", "upload_id")
# An upload is a single string under 2 GiB, so its line count is always below this bound.
_MAX_LINES_PER_UPLOAD = 10**10


def parse_uploaded_lines(uploads_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse the well-formed lines of a feed's latest uploads into the feed's columns as strings."""
    latest_df = get_latest_uploads(uploads_df.filter(col("feed") == feed.name))
    return read_columns(latest_df, feed.sent_columns)


def land_uploads(uploads_df: DataFrame, root: str) -> None:
    """Write the latest version of each upload to its own file in the bronze layer.

    Files are named by a hash of the feed and file name, so any user-supplied name is safe and a
    re-upload overwrites the previous version. An index table maps files back to uploads.
    """
    name_hash = sha2(to_json(array("feed", "file_name")), 256)
    files_df = get_latest_uploads(uploads_df).select(
        *_UPLOAD_KEY_COLUMNS,
        format_string("%s/%s.csv", name_hash.substr(1, 2), name_hash).alias(
            "stored_name"
        ),
        col("csv_text").cast("binary").alias("content"),
    )
    write_files(files_df, f"{root}/bronze/uploads", f"{root}/bronze/uploads_index")


def read_landed_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Read the landed uploads from bronze, with each file's content in ``csv_text``."""
    files_df = read_files(
        spark.read.parquet(f"{root}/bronze/uploads_index"), f"{root}/bronze/uploads"
    )
    return files_df.select(
        *_UPLOAD_KEY_COLUMNS, col("content").cast("string").alias("csv_text")
    )


def to_raw_table_with_extra_columns(uploads_df: DataFrame, feed: Feed) -> DataFrame:
    """Convert a feed's uploads to a raw table of strings, including columns not in its schema.

    Spark column names are case-insensitive, and the cleaner's internal columns start with an
    underscore, so an extra column may be renamed. Its metadata preserves the source name.
    """
    feed_df = uploads_df.filter(col("feed") == feed.name)
    expected_cols = feed.sent_columns
    extra_cols = find_extra_columns(feed_df, feed.sent_columns)
    escaped_names = (
        f"sent{name}" if name.startswith("_") else name for name in extra_cols
    )
    names = deduplicate_names(["row_seq", *expected_cols, *escaped_names])[1:]
    metadata = [{}] * len(expected_cols) + [
        {SOURCE_NAME_KEY: name} for name in extra_cols
    ]
    value_cols = (
        col(f"value_{i}").alias(name, metadata=metadata[i])
        for i, name in enumerate(names)
    )
    return read_fields(feed_df, [*expected_cols, *extra_cols]).select(
        _encode_arrival_key(), *value_cols
    )


@job
def land_csv_text(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Land the latest uploads in bronze byte for byte and return their sizes and checksums."""
    root = output_root(spark, root)
    land_uploads(_uploads(spark, data_dir), root)
    return read_landed_uploads(spark, root).select(
        *_UPLOAD_KEY_COLUMNS,
        octet_length("csv_text").cast("long").alias("byte_count"),
        sha2("csv_text", 256).alias("digest"),
    )


@job
def read_traffic_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest traffic uploads into one typed table, regardless of header differences."""
    return cast_columns(
        parse_uploaded_lines(_uploads(spark, data_dir), TRAFFIC), TRAFFIC.schema
    )


@job
def validate_uploads(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Validate each upload's header and line syntax, and quarantine malformed lines."""
    uploads_df = _uploads(spark, data_dir)
    malformed_df = split_lines(uploads_df).filter(col("fields").isNull()).drop("fields")
    malformed_df = store(
        malformed_df, f"{output_root(spark, root)}/quarantine/upload_lines"
    )
    error_stats_df = malformed_df.groupBy("upload_id").agg(
        count("*").alias("bad_lines"), F.min("line_no").alias("first_bad_line")
    )

    feed_cases = [(col("feed") == feed.name, lit(feed.sent_columns)) for feed in FEEDS]
    headers_df = uploads_df.select(
        "upload_id",
        classify(feed_cases, array()).alias("expected"),
        header_names().alias("sent"),
    )
    return (
        headers_df.join(
            get_latest_upload_ids(uploads_df).withColumn("current", lit(True)),
            "upload_id",
            "left",
        )
        .join(
            extract_data_lines(uploads_df).groupBy("upload_id").count(),
            "upload_id",
            "left",
        )
        .join(error_stats_df, "upload_id", "left")
        .select(
            "upload_id",
            col("current").isNotNull().alias("is_current"),
            _format_name_difference("expected", "sent").alias("absent_columns"),
            _format_name_difference("sent", "expected").alias("extra_columns"),
            (null_as_zero("count") - null_as_zero("bad_lines")).alias("good_lines"),
            null_as_zero("bad_lines").alias("bad_lines"),
            "first_bad_line",
        )
    )


@job
def infer_upload_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and narrowest inferred type of each upload's columns, without sampling."""
    uploads_df = _uploads(spark, data_dir)
    value = col("value")
    column_stats_df = (
        split_lines(uploads_df)
        .select("upload_id", posexplode_outer("fields"))
        .withColumn("value", unquote(col("col")))
        .filter(value != "")
        .withColumn("kind", infer_type(value))
        .groupBy("upload_id", "pos")
        .agg(
            count("*").alias("filled_count"),
            common_type(col("kind")).alias("inferred_type"),
        )
    )
    columns_df = uploads_df.select(
        "upload_id", posexplode(header_names()).alias("pos", "column_name")
    )
    return (
        columns_df.join(column_stats_df, ["upload_id", "pos"], "left")
        .fillna({"inferred_type": "empty", "filled_count": 0})
        .withColumn("position", col("pos") + 1)
        .select("upload_id", "position", "column_name", "inferred_type", "filled_count")
    )


@job
def weather_uploads_to_summary(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Clean the latest weather uploads into silver and write their seasonal summary to gold."""
    root = output_root(spark, root)
    raw_df = _to_raw_table(_uploads(spark, data_dir), WEATHER)
    cleaned_df = clean(raw_df, WEATHER).select(
        *_decode_arrival_key(), *WEATHER.sent_columns
    )
    silver_df = store(cleaned_df, f"{root}/silver/uploaded_weather")
    return store(summarize_weather(silver_df), f"{root}/gold/uploaded_weather_summary")


@job
def clean_traffic_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the latest traffic uploads, reusing the main feed's fill values for consistency."""
    fill_values = read_fill_values(
        describe_fills(read_feed(spark, data_dir, TRAFFIC), TRAFFIC)
    )
    raw_df = _to_raw_table(_uploads(spark, data_dir), TRAFFIC)
    return clean_with(raw_df, TRAFFIC, fill_values).select(
        *_decode_arrival_key(), *TRAFFIC.sent_columns
    )


def _to_raw_table(uploads_df: DataFrame, feed: Feed) -> DataFrame:
    """Convert uploads to the cleaner's input format, with ``row_seq`` by upload, then line."""
    return materialize(parse_uploaded_lines(uploads_df, feed)).select(
        _encode_arrival_key(), *feed.sent_columns
    )


def _encode_arrival_key() -> Column:
    """Pack upload ID and line number into one number.

    Unlike a struct, a numeric key can be aggregated without a sort.
    """
    upload_id = col("upload_id").cast("decimal(20, 0)")
    return (upload_id * _MAX_LINES_PER_UPLOAD + col("line_no")).alias("row_seq")


def _decode_arrival_key() -> list[Column]:
    line_no = pmod("row_seq", lit(_MAX_LINES_PER_UPLOAD))
    upload_id = (col("row_seq") - line_no) / _MAX_LINES_PER_UPLOAD
    return [
        upload_id.cast("long").alias("upload_id"),
        line_no.cast("long").alias("line_no"),
    ]


def _uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "csv_uploads")


def _format_name_difference(left_col: str, right_col: str) -> Column:
    return array_join(sort_array(array_except(left_col, right_col)), ",")
