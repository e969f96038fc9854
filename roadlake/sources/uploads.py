"""Parse uploaded CSV files, stored one file per row, into DataFrames with one row per line.

Spark's CSV reader maps columns by position, uses one header for all files and tolerates malformed
quoting. Uploads need mapping by name, per-file headers and strict quoting, so they are parsed with
column expressions instead. Fields are either unquoted or fully quoted with embedded quotes doubled.
Multiline fields are not supported.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    floor,
    get,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)

from roadlake.functions.text import empty_as_null
from roadlake.operators.columns import evaluate_once
from roadlake.operators.joins import lookup_join
from roadlake.session import get_shuffle_partitions

_BYTE_ORDER_MARK = "\ufeff"
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^,"]*+'
_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_LINES_PER_BLOCK = 2000
_MAX_EXTRA_COLUMNS = 20_000


def get_latest_upload_ids(uploads_df: DataFrame) -> DataFrame:
    """Return the latest ``upload_id`` per feed and file name, breaking ties by highest ID."""
    latest_id = F.max(struct("uploaded_at", "upload_id"))["upload_id"].alias(
        "upload_id"
    )
    return uploads_df.groupBy("feed", "file_name").agg(latest_id).select("upload_id")


def get_latest_uploads(uploads_df: DataFrame) -> DataFrame:
    """Filter out superseded uploads, identifying them without reading the file contents."""
    superseded_df = uploads_df.select("upload_id").join(
        get_latest_upload_ids(uploads_df), "upload_id", "left_anti"
    )
    return lookup_join(uploads_df, superseded_df, ["upload_id"], "left_anti")


def header_names() -> Column:
    """Return an upload's column names, or an empty array if its header is empty or malformed."""
    header = _extract_header_line()
    names = transform(when(header != "", _split_fields(header)), unquote)
    return coalesce(names, array())


def extract_data_lines(uploads_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode uploads into ``line_no`` and ``line``, skipping empty lines and all header lines."""
    line = col("line")
    return (
        uploads_df.withColumn("_header", _extract_header_line())
        .select("*", posexplode(split("csv_text", r"\r?\n")).alias("_index", "line"))
        .filter((col("_index") > 0) & (line != "") & (line != col("_header")))
        .select(
            "upload_id", *keep, (col("_index") + 1).cast("long").alias("line_no"), line
        )
    )


def split_lines(uploads_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Split data lines into a ``fields`` array, with quotes intact, or null for malformed lines.

    Lines are repartitioned in blocks first. The shuffle is cheap compared with parsing, and
    prevents one very large upload from skewing the job.
    """
    files_df = uploads_df.withColumn("_width", size(header_names()))
    block_id = floor(col("line_no") / _LINES_PER_BLOCK)
    return (
        extract_data_lines(files_df, [*keep, "_width"])
        .repartition(
            get_shuffle_partitions(uploads_df.sparkSession), "upload_id", block_id
        )
        .withColumn("fields", evaluate_once(_split_fields(col("line"))))
        .withColumn(
            "fields", when(array_size("fields") == col("_width"), col("fields"))
        )
        .drop("_width")
    )


def read_fields(uploads_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse well-formed lines, returning ``columns`` as ``value_0``, ``value_1`` and so on.

    Each column maps to the first matching header field. Missing columns and empty fields are null.
    """
    with_header_df = uploads_df.withColumn("_names", header_names())
    index_cols = {
        f"value_{i}": (array_position("_names", name) - 1).cast("int")
        for i, name in enumerate(columns)
    }
    lines_df = split_lines(
        with_header_df.withColumns(index_cols), list(index_cols)
    ).dropna(subset="fields")
    value_cols = [
        empty_as_null(unquote(get("fields", name))).alias(name) for name in index_cols
    ]
    return lines_df.select("upload_id", "line_no", *value_cols)


def read_columns(uploads_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse lines like ``read_fields``, but name the output columns after their headers."""
    return read_fields(uploads_df, columns).toDF("upload_id", "line_no", *columns)


def find_extra_columns(
    uploads_df: DataFrame, expected_columns: Sequence[str]
) -> list[str]:
    """Return the sorted, non-empty header names that are not in ``expected_columns``."""
    names_df = uploads_df.select(explode(header_names()).alias("name")).distinct()
    extra_columns = names_df.filter(~col("name").isin("", *expected_columns)).take(
        _MAX_EXTRA_COLUMNS + 1
    )
    if len(extra_columns) > _MAX_EXTRA_COLUMNS:
        raise ValueError(
            f"no table can take the over {_MAX_EXTRA_COLUMNS} added columns"
        )
    return sorted(name for (name,) in extra_columns)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a CSV field and unescape doubled quotes."""
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def _extract_header_line() -> Column:
    return regexp_extract(
        "csv_text", rf"\A{_BYTE_ORDER_MARK}?+([^\n]*?)(?:\r?\n|\z)", 1
    )


def _split_fields(line: Column) -> Column:
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_LINE_PATTERN), quoted_fields
    )
