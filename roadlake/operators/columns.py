"""Operators that depend on a DataFrame's schema."""

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, xxhash64
from pyspark.sql.types import DoubleType, FloatType, LongType, StringType, StructType

from roadlake.functions.numbers import nan_as_null, to_integer, to_number
from roadlake.functions.text import empty_as_null


def column(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots, brackets or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def all_columns(rows: DataFrame) -> list[Column]:
    """Return references to all columns, usable on any DataFrame that has the same names."""
    return [column(name) for name in rows.columns]


def row_hash(rows: DataFrame) -> Column:
    """Hash all columns. Spark cannot hash maps or variants, so those are cast to string."""
    unhashable = {
        name for name, dtype in rows.dtypes if re.search(r"\b(map<|variant\b)", dtype)
    }
    values = (
        column(n).cast("string") if n in unhashable else column(n) for n in rows.columns
    )
    return xxhash64(*values)


def deduplicate_names(names: Iterable[str]) -> list[str]:
    """Make names unique by adding a numeric suffix to case-insensitive duplicates."""
    unique_names: dict[str, str] = {}
    for name in names:
        candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
        unique_name = next(c for c in candidates if c.lower() not in unique_names)
        unique_names[unique_name.lower()] = unique_name
    return list(unique_names.values())


def value_or_null(rows: DataFrame, name: str) -> Column:
    """Return a column with NaN and empty strings normalized to null."""
    dtype = rows.schema[name].dataType
    if isinstance(dtype, StringType):
        return empty_as_null(column(name))
    if isinstance(dtype, DoubleType | FloatType):
        return nan_as_null(column(name))
    return column(name)


def numeric_value(rows: DataFrame, name: str) -> Column:
    """Convert a numeric or string column to double. Missing or unparseable values become null."""
    if isinstance(rows.schema[name].dataType, StringType):
        return to_number(column(name))
    return value_or_null(rows, name).cast("double")


def missing_as_null(rows: DataFrame) -> DataFrame:
    """Replace NaN and empty strings with null in all columns."""
    return rows.select(
        *(value_or_null(rows, name).alias(name) for name in rows.columns)
    )


def cast_columns(rows: DataFrame, schema: StructType) -> DataFrame:
    """Parse string columns that the schema declares numeric. Unparseable values become null."""
    parsers = {LongType(): to_integer, DoubleType(): to_number}
    string_cols = {
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    }
    numeric_fields = [
        field
        for field in schema
        if field.name in string_cols and field.dataType in parsers
    ]
    return rows.withColumns(
        {f.name: parsers[f.dataType](column(f.name)) for f in numeric_fields}
    )


def ensure_columns(rows: DataFrame, schema: StructType) -> DataFrame:
    """Put the schema's columns first, adding missing ones as null. Extra columns follow."""
    expected = [
        (
            column(field.name)
            if field.name in rows.columns
            else lit(None).cast(field.dataType).alias(field.name)
        )
        for field in schema
    ]
    extra = [column(name) for name in rows.columns if name not in schema.names]
    return rows.select(*expected, *extra)


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression for ``withColumn`` so that it is evaluated only once per row.

    Predicate pushdown otherwise inlines the expression into every filter pushed past it, which
    multiplies the cost of parsing.
    """
    return explode(array(expr))


def stack(
    rows: DataFrame, values: Mapping[str, Column], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``values`` into ``column_name`` and ``value``, retaining the ``keep`` columns.

    The long format allows many columns to be processed in a single pass and a single shuffle.
    """
    wide_df = rows.select(*keep, *(value.alias(name) for name, value in values.items()))
    dtype = wide_df.schema.fields[-1].dataType
    if isinstance(dtype, StructType):
        # unpivot would infer the nullability of struct fields from the first column only.
        wide_df = wide_df.withColumns(
            {name: col(name).cast(dtype.toNullable()) for name in values}
        )
    return wide_df.unpivot(list(keep), list(values), "column_name", "value")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
