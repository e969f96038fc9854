"""Value counts, modes and top-k queries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    posexplode,
    sort_array,
    struct,
)

from roadlake.operators.columns import all_columns, value_or_null, stack


def group_mode(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the most frequent non-null value per group, choosing the smallest on ties.

    Unlike Spark's ``mode``, this never holds all distinct values of a group in one task.
    """
    counts_df = df.dropna(subset=column).groupBy(*keys, column).count()
    most_frequent = F.min(struct((-col("count")).alias("rarity"), column))
    return counts_df.groupBy(*keys).agg(most_frequent[column].alias(column))


def column_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Return the most frequent non-null value of each string column, or None if it has none."""
    if not columns:
        return {}
    stacked_df = stack(df, {name: col(name) for name in columns})
    modes = dict(group_mode(stacked_df, ["column_name"], "value").collect())
    return {name: modes.get(name) for name in columns}


def count_values(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct ``value`` with its ``row_count``, grouping missing values as null."""
    value = value_or_null(df, column).alias("value")
    return df.groupBy(value).agg(count("*").alias("row_count"))


def top_values(df: DataFrame, column: str, k: int = 10) -> DataFrame:
    """Return the k most frequent values, breaking ties by ascending value with nulls last."""
    value = col("value")
    return top_k_rows(
        count_values(df, column), [-col("row_count"), value.isNull(), value], k
    )


def extreme_values(
    df: DataFrame, column: str, k: int = 5, highest: bool = False
) -> DataFrame:
    """Return the k lowest or highest distinct values with their counts. Nulls always sort last."""
    value = col("value")
    sort_keys = [value.isNotNull() if highest else value.isNull(), value]
    return top_k_rows(count_values(df, column), sort_keys, k, descending=highest)


def tail_values(df: DataFrame, column: str, k: int = 5) -> DataFrame:
    """Return the last k rows of the frequency table, sorted by ascending value with nulls last."""
    sort_keys = [col("value").isNull(), col("value")]
    tail_df = top_k_rows(count_values(df, column), sort_keys, k, descending=True)
    return top_k_rows(tail_df.drop("position"), sort_keys, k)


def top_k_rows(
    df: DataFrame, sort_keys: Sequence[Column], k: int, descending: bool = False
) -> DataFrame:
    """Return the first k rows by ``sort_keys`` with a 1-based ``position``, without a full sort."""
    top_df = df.orderBy(*sort_keys, ascending=not descending).limit(k)
    entry = struct(
        struct(*sort_keys).alias("key"), struct(*all_columns(df)).alias("row")
    )
    ranking_df = top_df.agg(
        sort_array(collect_list(entry), asc=not descending).alias("entries")
    )
    return ranking_df.select(posexplode("entries")).select(
        (col("pos") + 1).alias("position"), "col.row.*"
    )
