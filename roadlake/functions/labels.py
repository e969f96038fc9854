"""Expressions for deriving and cleaning categorical labels."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from roadlake.functions.numbers import nan_as_null

UNKNOWN = "Unknown"


def classify(rules: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN from ``(condition, value)`` rules. A null condition counts as false."""
    first_rule, *remaining_rules = rules
    case_expr = when(*first_rule)
    for condition, value in remaining_rules:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def replace_invalid_label(
    label: Column, allowed: Sequence[str] | None, replacement: Any
) -> Column:
    """Replace nulls and values not in ``allowed``. If ``allowed`` is None, replace only nulls."""
    is_valid = label.isNotNull() if allowed is None else label.isin(list(allowed))
    return when(is_valid, label).otherwise(replacement)


def replace_values(label: Column, replacements: Mapping[str, str]) -> Column:
    """Map exact matches through ``replacements``, leaving other values unchanged."""
    rules = [(label == old, new) for old, new in replacements.items()]
    return classify(rules, label) if rules else label


def null_as_unknown(label: Column | str) -> Column:
    """Replace a null label with ``Unknown``."""
    return coalesce(label, lit(UNKNOWN))


def congestion_level(vehicle_count: Column, speed: Column) -> Column:
    """Classify congestion as Low, Medium or High. A missing measure meets no threshold."""
    speed = nan_as_null(speed)
    # Thresholds in vehicles per reading and km/h.
    is_free_flow = (vehicle_count < 1000) & (speed > 60)
    is_congested = (vehicle_count > 4500) | (speed < 15)
    return classify([(is_free_flow, "Low"), (is_congested, "High")], "Medium")
