"""Type inference for string columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import bool_and

from roadlake.functions.labels import classify
from roadlake.functions.numbers import is_integer, is_number
from roadlake.functions.times import TIMESTAMP_FORMATS, parse_timestamp


def infer_type(value: Column, layouts: Sequence[str] = TIMESTAMP_FORMATS) -> Column:
    """Return the first matching type among ``integer``, ``decimal``, ``timestamp`` and ``text``."""
    type_rules = [
        (is_integer(value), "integer"),
        (is_number(value), "decimal"),
        (parse_timestamp(value, layouts).isNotNull(), "timestamp"),
        (value.isNotNull(), "text"),
    ]
    return classify(type_rules)


def common_type(type_name: Column) -> Column:
    """Aggregate inferred types into the narrowest type compatible with all of them."""
    type_rules = [
        (bool_and(type_name == "integer"), "integer"),
        (bool_and(type_name.isin("integer", "decimal")), "decimal"),
        (bool_and(type_name == "timestamp"), "timestamp"),
    ]
    return classify(type_rules, "text")
