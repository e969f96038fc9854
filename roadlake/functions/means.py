"""Two-phase means, so readings can be pre-aggregated before a join or sort."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, least, try_divide


def sum_and_count(measure: str) -> list[Column]:
    """Return partial aggregates for ``pooled_mean``, as doubles so weighting cannot overflow."""
    return [
        F.sum(measure).cast("double").alias(f"{measure}_sum"),
        count(measure).cast("double").alias(f"{measure}_count"),
    ]


def pooled_mean(
    measure: str, weight: Column | int = 1, over: WindowSpec | None = None
) -> Column:
    """Compute the mean from partial sums and counts, each weighted by ``weight``.

    Aggregates over the group, or the window ``over`` if given. Returns null if there are no values.
    """
    totals = [F.sum(col(f"{measure}_{suffix}") * weight) for suffix in ("sum", "count")]
    return try_divide(
        *(total if over is None else total.over(over) for total in totals)
    )


def clamped_mean(measure: str) -> Column:
    """Compute the mean clamped to ``[min, max]``, so constant input has no floating-point drift."""
    return least(greatest(avg(measure), F.min(measure)), F.max(measure))
