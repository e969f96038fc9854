"""Column expression helpers shared by the operators written in pure Spark SQL."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if nested lambdas reuse it."""
    return transform(array(value), body)[0]


def running_sums(numbers: Column) -> Column:
    """Compute the prefix sums of an array, doubling the offset on each pass (Hillis-Steele)."""
    passes = sequence(lit(0), ceil(log2(size(numbers) + 1)).cast("int"))

    def scan_step(acc: Column, pass_index: Column) -> Column:
        offset = F.pow(lit(2), pass_index).cast("int")
        return transform(acc, lambda x, i: x + coalesce(get(acc, i - offset), lit(0)))

    return aggregate(passes, numbers, scan_step)
