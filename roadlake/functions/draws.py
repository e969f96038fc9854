"""Deterministic random sampling.

``rand(seed)`` depends on partitioning, so a task retry or a larger cluster can change its
output. These values are derived by hashing a row key, so they are independent of partitioning.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    floor,
    get,
    lit,
    rint,
    shiftrightunsigned,
    size,
    transform,
    xxhash64,
)

from roadlake.functions.labels import classify

_DOUBLE_BITS = 53


@dataclass(frozen=True)
class KeyedRandom:
    """Deterministic random value generator for rows identified by the ``key`` column.

    Each method takes a ``name`` that salts the hash. Different names or seeds give independent
    samples.
    """

    seed: int = 0
    key: str = "row_seq"

    def uniform(self, name: str) -> Column:
        """Sample a double uniformly from ``[0, 1)``."""
        key_hash = xxhash64(xxhash64(lit(f"{self.seed}:{name}")), col(self.key))
        return shiftrightunsigned(key_hash, 64 - _DOUBLE_BITS) / float(2**_DOUBLE_BITS)

    def chance(self, name: str, rate: float) -> Column:
        """Return true with probability ``rate``."""
        if not 0 <= rate <= 1:
            raise ValueError(f"rate must lie between 0 and 1, not {rate}")
        return self.uniform(name) < rate

    def decimal(self, name: str, low: float, high: float) -> Column:
        """Sample uniformly from ``[low, high]``, rounded to two decimal places."""
        return rint((low + self.uniform(name) * (high - low)) * 100) / 100

    def integer(self, name: str, low: int, high: int | Column) -> Column:
        """Sample an integer uniformly from ``[low, high]``."""
        return low + floor(self.uniform(name) * (high - low + 1))

    def one_of(self, name: str, values: Sequence[Any] | Column) -> Column:
        """Sample an element uniformly from a list or array column; null if it is empty."""
        choices = values if isinstance(values, Column) else lit(list(values))
        return get(choices, self.integer(name, 0, size(choices) - 1).cast("int"))

    def weighted(
        self, name: str, probabilities: Mapping[Any, float], rest: Any = None
    ) -> Column:
        """Sample a key of ``probabilities``, falling back to ``rest`` or else the last key."""
        thresholds = list(zip(accumulate(probabilities.values()), probabilities))
        fallback = list(probabilities)[-1] if rest is None else rest

        def select_value(sample: Column) -> Column:
            return classify(
                [(sample < upper, value) for upper, value in thresholds], fallback
            )

        # Bind the sample to a lambda argument so it is evaluated once, not in every branch.
        return transform(array(self.uniform(name)), select_value)[0]

    def poisson(self, name: str, mean: float, most: int | None = None) -> Column:
        """Sample a Poisson-distributed count, capped at ``most`` if given."""
        probabilities = poisson_probabilities(mean, most)
        return self.weighted(name, probabilities, rest=len(probabilities)).cast("long")


def poisson_probabilities(mean: float, most: int | None = None) -> dict[int, float]:
    """Return the Poisson PMF for counts below ``most``, omitting a tail too small to sample."""
    pmf, prob = {}, math.exp(-mean)
    while len(pmf) != most and (len(pmf) < 2 * mean or prob > 2 ** -(_DOUBLE_BITS + 1)):
        pmf[len(pmf)] = prob
        prob *= mean / len(pmf)
    return pmf
