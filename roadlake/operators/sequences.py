"""Operators on ordered data: running maxima, running totals and sessionization."""

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lag, when

from roadlake.functions.numbers import null_as_zero
from roadlake.functions.times import seconds_between
from roadlake.operators.columns import all_columns
from roadlake.session import get_shuffle_partitions

_SAMPLES_PER_RANGE = 100


def add_preceding_max(df: DataFrame, order: str, value: str, name: str) -> DataFrame:
    """Add the maximum ``value`` over all preceding rows by ``order``; null for the first row.

    An unpartitioned window would sort the whole table in one task. Instead, each range of
    ``order`` is scanned independently, and only one summary row per range is carried forward.
    """
    bucketed_df = _assign_ranges(df, order)
    range_max_df = bucketed_df.groupBy("_range").agg(F.max(value).alias("_peak"))
    prefix_max_df = range_max_df.select(
        "_range",
        F.max("_peak").over(_preceding_rows_window([], "_range")).alias("_carried"),
    )
    local_max = F.max(value).over(_preceding_rows_window(["_range"], order))
    # Safe to broadcast: the range count depends on the shuffle partitions, not the data size.
    return bucketed_df.join(broadcast(prefix_max_df), "_range").select(
        *all_columns(df), greatest("_carried", local_max).alias(name)
    )


def add_running_totals(
    df: DataFrame, keys: Sequence[str], order: str, amount_cols: Sequence[str]
) -> DataFrame:
    """Add a running sum, ``<amount>_so_far``, and a group total, ``<amount>_total``, per amount.

    Sums are computed per group by ``order``, range by range as in ``add_preceding_max``. Rows
    that tie on ``order`` share the same running sum. Keys must not be null.
    """
    bucketed_df = _assign_ranges(df, order)
    range_keys = ["_range", *keys]
    range_sums_df = bucketed_df.groupBy(*range_keys).agg(
        *(F.sum(name).alias(name) for name in amount_cols)
    )
    preceding_window = _preceding_rows_window(keys, "_range")
    group_window = Window.partitionBy(*keys)
    prefix_sums_df = range_sums_df.select(
        *range_keys,
        *(
            null_as_zero(F.sum(name).over(preceding_window)).alias(f"_carried_{name}")
            for name in amount_cols
        ),
        *(
            F.sum(name).over(group_window).alias(f"{name}_total")
            for name in amount_cols
        ),
    )
    running_window = Window.partitionBy(*range_keys).orderBy(order)
    # Without the hint, Spark may underestimate a highly compressed input and broadcast it instead.
    return bucketed_df.join(prefix_sums_df.hint("shuffle_hash"), range_keys).select(
        *all_columns(df),
        *(
            (col(f"_carried_{name}") + F.sum(name).over(running_window)).alias(
                f"{name}_so_far"
            )
            for name in amount_cols
        ),
        *(f"{name}_total" for name in amount_cols),
    )


def sessionize(
    periods_df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap_seconds: int,
) -> DataFrame:
    """Add the session start as ``run_start``, splitting on gaps over ``max_gap_seconds``.

    Each group is sorted in one task, so pass data aggregated by calendar period, such as hours.
    The rows per group are then bounded by the time span rather than the number of readings.
    """
    window = Window.partitionBy(*keys).orderBy(start_col)
    gap = seconds_between(lag(end_col).over(window), col(start_col))
    session_start = when(gap.isNull() | (gap > max_gap_seconds), col(start_col))
    return periods_df.withColumn("run_start", session_start).withColumn(
        "run_start", F.max("run_start").over(window)
    )


def compute_range_boundaries(df: DataFrame, order: str, num_ranges: int) -> list[float]:
    """Return ascending boundaries that split a numeric column into ranges of similar row count.

    Like Spark's range partitioning, this uses a sample. The boundaries only affect load balancing.
    """
    if num_ranges < 2:
        return []
    fraction = min(1.0, _SAMPLES_PER_RANGE * num_ranges / max(df.count(), 1))
    sample_df = df.select(order).sample(fraction, seed=0)
    return sample_df.approxQuantile(
        order, [i / num_ranges for i in range(1, num_ranges)], 0.05 / num_ranges
    )


def _preceding_rows_window(keys: Sequence[str], order: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _assign_ranges(df: DataFrame, order: str) -> DataFrame:
    """Bucket a numeric column into ``_range`` IDs, with a few ranges per shuffle partition."""
    boundaries = compute_range_boundaries(
        df, order, 4 * get_shuffle_partitions(df.sparkSession)
    )
    splits = [float("-inf"), *sorted(set(boundaries) or {0.0}), float("inf")]
    return Bucketizer(splits=splits, inputCol=order, outputCol="_range").transform(df)
