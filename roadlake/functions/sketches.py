"""Mergeable, fixed-size sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate, hll_union_agg

# HyperLogLog with 2^14 registers: at most 16 KiB and a standard error of 0.8%, so a 5% error is
# six standard deviations. Small sets are stored as lists and counted almost exactly.
_REGISTER_BITS = 14


def distinct_sketch(values: Column | str) -> Column:
    """Aggregate values into a HyperLogLog sketch."""
    return hll_sketch_agg(values, _REGISTER_BITS)


def estimate_distinct_count(sketches: Column | str) -> Column:
    """Merge HyperLogLog sketches and estimate the distinct count of their union."""
    return hll_sketch_estimate(hll_union_agg(sketches))
