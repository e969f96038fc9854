"""Deterministic fault injection into any table, for testing downstream jobs.

Each row is sampled independently, regardless of its values. ``flag`` names an extra column that
records the fault applied to the row.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, size, when
from pyspark.sql.types import IntegralType

from roadlake.functions.draws import KeyedRandom
from roadlake.functions.labels import classify
from roadlake.functions.times import format_timestamp


def inject_nulls(
    rows: DataFrame,
    column: str,
    rate: float,
    draws: KeyedRandom,
    flag: str | None = None,
) -> DataFrame:
    """Set a fraction of a column's values to null."""
    return _inject_fault(
        rows, column, draws.chance(f"{column} null", rate), lit(None), flag
    )


def inject_outliers(
    rows: DataFrame,
    column: str,
    rate: float,
    draws: KeyedRandom,
    *,
    values: Sequence[float] | None = None,
    between: tuple[float, float] | None = None,
    flag: str | None = None,
) -> DataFrame:
    """Replace a fraction of a measure with outliers from ``values`` or the ``between`` range."""
    if (values is None) == (between is None):
        raise ValueError("give either values or between")
    draw_name = f"{column} outlier value"
    if values is not None:
        outlier = draws.one_of(draw_name, values)
    elif isinstance(rows.schema[column].dataType, IntegralType):
        outlier = draws.integer(draw_name, *between)
    else:
        outlier = draws.decimal(draw_name, *between)
    return _inject_fault(
        rows, column, draws.chance(f"{column} outlier", rate), outlier, flag
    )


def inject_tokens(
    rows: DataFrame,
    column: str,
    rate: float,
    tokens: Sequence[str],
    draws: KeyedRandom,
    flag: str | None = None,
) -> DataFrame:
    """Cast a column to string and replace a fraction of its values with invalid tokens."""
    draw_name = f"{column} {list(tokens)}"
    string_df = rows.withColumn(column, col(column).cast("string"))
    token = draws.one_of(f"{draw_name} value", tokens)
    return _inject_fault(string_df, column, draws.chance(draw_name, rate), token, flag)


def inject_time_formats(
    rows: DataFrame,
    column: str,
    shares: Mapping[str, float],
    draws: KeyedRandom,
    flag: str | None = None,
) -> DataFrame:
    """Format timestamps using each format for its share of rows and canonical for the rest."""
    time_format = draws.weighted(f"{column} layout", shares, rest="canonical")
    timestamp = col(column)
    cases = [
        (time_format == name, format_timestamp(timestamp, name)) for name in shares
    ]
    flagged_df = rows.withColumn(flag, time_format) if flag else rows
    return flagged_df.withColumn(column, classify(cases, format_timestamp(timestamp)))


def inject_id_reuse(
    rows: DataFrame,
    column: str,
    rate: float,
    pool: Column,
    draws: KeyedRandom,
    flag: str | None = None,
) -> DataFrame:
    """Assign a fraction of rows an ID from the ``pool`` array, unless the pool is empty."""
    ids = col("_pool")
    should_inject = draws.chance(f"{column} reuse", rate) & (size(ids) > 0)
    reused_id = draws.one_of(f"{column} reused value", ids)
    return _inject_fault(
        rows.withColumn("_pool", pool), column, should_inject, reused_id, flag
    ).drop("_pool")


def _inject_fault(
    rows: DataFrame, column: str, should_inject: Column, value: Column, flag: str | None
) -> DataFrame:
    updates = {column: when(should_inject, value).otherwise(col(column))}
    return rows.withColumns(updates | ({flag: should_inject} if flag else {}))
