"""Feature engineering helpers shared by several models."""

from pyspark.sql import Column
from pyspark.sql.functions import ceil, day, sqrt, when

from roadlake.functions.labels import classify
from roadlake.rules import Measure

_TEST_DAYS_OF_MONTH = [5, 10, 15, 20, 25, 30]


def role(label: Column, timestamp: Column) -> Column:
    """Assign a split: ``fill`` if unlabelled, ``test`` every fifth day of the month, or ``train``.

    Whole days are held out because adjacent readings are so similar that they would leak into the
    test set.
    """
    return classify(
        [(label.isNull(), "fill"), (day(timestamp).isin(_TEST_DAYS_OF_MONTH), "test")],
        "train",
    )


def band(value: Column, measure: Measure, num_bins: int) -> Column:
    """Return the bin index, from 0 to ``num_bins``, of a value within a measure's bounds.

    Bin 0 contains only the lower bound. Bins are narrower at the low end, where small changes in
    rainfall or visibility matter most.
    """
    normalized = (value - measure.low) / (measure.high - measure.low)
    return ceil(sqrt(normalized) * num_bins).cast("int")


def indicator(condition: Column) -> Column:
    """Return 1.0 where the condition is true, otherwise 0.0."""
    return when(condition, 1.0).otherwise(0.0)
