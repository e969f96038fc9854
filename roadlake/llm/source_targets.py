"""Target word counts per source for a data mix, in plain Spark SQL.

There can be as many sources as web hosts, so even per-source aggregates are never sorted in a
single task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    get,
    greatest,
    least,
    lit,
    nanvl,
    spark_partition_id,
    try_divide,
    when,
)

from roadlake.functions.numbers import null_as_zero
from roadlake.llm.staging import stage_to_disk


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, by code point, nulls last."""
    sources = docs.select("source").distinct()
    ranked = _add_prefix_sums(sources, asc_nulls_last("source"), {"rank": lit(1)})
    weight = get(lit(list(map(float, cycle))), (col("rank") % len(cycle)).cast("int"))
    return ranked.select("source", weight.alias("weight"))


def compute_source_targets(
    sources: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    """Add a ``target`` column computed from each source's ``source_size`` and ``weight``.

    ``budget`` times the total size is allocated in proportion to weight. Each target is capped at
    ``max_repeats`` times the source's size, and the excess is redistributed until no source exceeds
    its cap. Sources with a null or non-positive weight get a target of zero.

    Capping any set of sources gives a lower bound on the allocation per unit of weight, and the
    correct set is a prefix when sorted by cap / weight. The maximum over prefixes is thus exact.
    """
    weight = greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
    cap = when(weight > 0, col("source_size") * max_repeats).otherwise(0)
    total_size, total_weight = sources.agg(
        null_as_zero(F.sum("source_size")), null_as_zero(F.sum(weight))
    ).first()
    prefix_sums = _add_prefix_sums(
        sources.filter(weight > 0), cap / weight, {"caps": cap, "spent": weight}
    )
    candidate_rate = try_divide(
        budget * total_size - col("caps"), total_weight - col("spent")
    )
    words_per_weight = prefix_sums.agg(null_as_zero(F.max(candidate_rate))).first()[0]
    return sources.withColumn("target", least(weight * words_per_weight, cap))


def _add_prefix_sums(
    df: DataFrame, order: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Add an exclusive prefix sum of each value, using one offset row per range partition."""
    partitioned = stage_to_disk(
        df.repartitionByRange(order).withColumn("range", spark_partition_id())
    )
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    totals = partitioned.groupBy("range").agg(
        *(F.sum(v).alias(name) for name, v in values.items())
    )
    offsets = totals.select(
        "range",
        *(F.sum(name).over(preceding.orderBy("range")).alias(name) for name in values)
    )
    range_window = preceding.partitionBy("range").orderBy(order)
    # Safe to broadcast: there is at most one range per shuffle partition.
    return partitioned.join(broadcast(offsets), "range").withColumns(
        {
            name: null_as_zero(col(name)) + null_as_zero(F.sum(v).over(range_window))
            for name, v in values.items()
        }
    )
