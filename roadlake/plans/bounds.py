"""Clipping bounds derived from the data by sigma clipping."""

import math
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, get, lit

from roadlake.feeds import Feed
from roadlake.functions.numbers import finite
from roadlake.operators.columns import numeric_value, stack
from roadlake.registry import job
from roadlake.sources.inputs import union_feed_reports, create_small_df
from roadlake.sources.scratch import materialize

# Sums of squares lose precision when centred this many standard deviations from the mean.
_MAX_CENTRE_OFFSET = 1000

# Prevents rounding error from discarding a value that lies exactly on a bound.
_TOLERANCE_FACTOR = 1 + 1e-9

_EMPTY_STATS = Row(kept=0, least=None, greatest=None)


@dataclass
class _BoundsSearchState:
    """Sigma clipping state for one column.

    The retained values always form an interval, so no rows need to be rewritten.
    """

    name: str
    low: float | None = -math.inf
    high: float | None = math.inf
    centre: float = 0.0
    unit: float = 1.0
    rounds: int = 0
    kept: int = 0
    total: int = 0
    done: bool = False

    def advance(self, stats: Row, deviations: float, max_rounds: int) -> None:
        """Update the state from the retained values' moments, then narrow the interval or stop."""
        self.low, self.high, self.kept = stats.least, stats.greatest, stats.kept
        self.total = max(self.total, stats.kept)
        if self.low == self.high or self.rounds == max_rounds:
            self.done = True
            return
        if not 0 < stats.mean_square < math.inf:
            # The squares overflowed or underflowed, so rescale and recompute the moments.
            self.centre, self.unit = 0.0, max(abs(self.low), abs(self.high))
            return
        variance = stats.mean_square - stats.mean * stats.mean
        self.centre += stats.mean * self.unit
        if variance * _MAX_CENTRE_OFFSET**2 < stats.mean_square:
            return
        half_width = deviations * math.sqrt(variance) * self.unit * _TOLERANCE_FACTOR
        self.done = (
            self.centre - half_width <= self.low
            and self.high <= self.centre + half_width
        )
        if not self.done:
            self.low = max(self.low, self.centre - half_width)
            self.high = min(self.high, self.centre + half_width)
            self.rounds += 1


def sigma_clip(
    raw: DataFrame, feed: Feed, deviations: float = 4.0, max_rounds: int = 20
) -> DataFrame:
    """Iteratively discard each measure's outliers and return the resulting bounds and counts.

    The table is read once. Each iteration scans its value counts once, covering all measures.
    """
    finite_values = {
        name: finite(numeric_value(raw, name)) for name in feed.measure_names
    }
    counts_df = materialize(
        stack(raw, finite_values).dropna().groupBy("column_name", "value").count()
    )

    states = [_BoundsSearchState(name) for name in feed.measure_names]
    while pending := [state for state in states if not state.done]:
        moments = {
            row.column_name: row
            for row in _compute_moments(counts_df, pending).collect()
        }
        for state in pending:
            state.advance(moments.get(state.name, _EMPTY_STATS), deviations, max_rounds)

    return create_small_df(
        raw.sparkSession,
        [(s.name, s.rounds, s.kept, s.total - s.kept, s.low, s.high) for s in states],
        "column_name string, rounds int, kept_count bigint, discarded_count bigint, "
        "lower_bound double, upper_bound double",
    )


@job
def propose_clip_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose clipping bounds for every raw measure using iterative sigma clipping."""
    return union_feed_reports(spark, data_dir, sigma_clip)


def _compute_moments(
    counts_df: DataFrame, states: list[_BoundsSearchState]
) -> DataFrame:
    """Compute the count, range and first two moments about the centre for each interval."""
    map_entries = [
        (lit(s.name), lit([s.low, s.high, s.centre, s.unit])) for s in states
    ]
    low, high, centre, scale = (get("state", index) for index in range(4))
    value, count = col("value"), col("count")
    offset = (value - centre) / scale
    return (
        counts_df.withColumn(
            "state", create_map(*chain(*map_entries))[col("column_name")]
        )
        .filter(value.between(low, high))
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("kept"),
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
            (F.sum(count * offset) / F.sum(count)).alias("mean"),
            (F.sum(count * offset * offset) / F.sum(count)).alias("mean_square"),
        )
    )
