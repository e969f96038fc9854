"""Rule-based column standardization and imputation for any table. No rows are dropped."""

import math
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from roadlake.functions.labels import replace_invalid_label, replace_values
from roadlake.functions.numbers import clip
from roadlake.functions.text import empty_as_null, respell
from roadlake.operators.columns import numeric_value, stack
from roadlake.operators.frequencies import column_modes
from roadlake.operators.joins import lookup_join
from roadlake.operators.quantiles import column_medians, exact_quantiles
from roadlake.rules import Label, Measure, Rule
from roadlake.session import run_concurrently

FillValues = Mapping[str, Any]


def repair_columns(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Standardize columns and impute missing values from each column's statistics."""
    standardized_df = standardize(df, rules)
    return fill(standardized_df, rules, compute_fill_values(standardized_df, rules))


def standardize(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Parse measures as clipped doubles and normalize labels. Missing values become null."""
    # Use two projections so each value is parsed once, however often the second references it.
    parsed_df = df.withColumns({rule.name: _parse_column(df, rule) for rule in rules})
    return parsed_df.withColumns({rule.name: _apply_value_rule(rule) for rule in rules})


def compute_fill_values(df: DataFrame, rules: Sequence[Rule]) -> dict[str, Any]:
    """Compute the median (measures) or mode (labels) of standardized columns with no default."""
    medians, modes = run_concurrently(
        df.sparkSession,
        lambda: column_medians(df, _columns_without_default(df, rules, Measure)),
        lambda: column_modes(df, _columns_without_default(df, rules, Label)),
    )
    for rule in rules:
        if medians.get(rule.name) is not None and rule.whole:
            medians[rule.name] = math.modf(medians[rule.name])[1]
    return medians | modes


def fill(df: DataFrame, rules: Sequence[Rule], fill_values: FillValues) -> DataFrame:
    """Impute standardized columns using the given value or expression for each."""
    return df.withColumns(
        {r.name: filled(r, fill_values) for r in rules if r.name in df.columns}
    )


def filled(rule: Rule, fill_values: FillValues) -> Column:
    """Return a standardized column after imputation. Nulls remain if it has no fill or default."""
    replacement = fill_values.get(rule.name, rule.default)
    if isinstance(rule, Label):
        return replace_invalid_label(col(rule.name), rule.allowed, replacement)
    imputed = coalesce(rule.name, lit(replacement))
    return imputed.try_cast("long") if rule.whole else imputed


def impute_by_group(
    df: DataFrame, rules: Sequence[Rule], keys: Sequence[str]
) -> DataFrame:
    """Impute standardized measures with per-group medians and labels with global modes."""
    measures = _columns_without_default(df, rules, Measure)
    stacked_df = stack(
        df, {name: col(name) for name in measures}, keep=df.drop(*measures).columns
    )
    medians_df = exact_quantiles(
        stacked_df, [*keys, "column_name"], "value", {"median": 0.5}
    )
    pivoted_df = medians_df.groupBy(*keys).pivot("column_name", measures).max("median")
    joined_df = lookup_join(
        df, pivoted_df.select(*keys, struct(*measures).alias("_medians")), keys
    )
    medians = {name: col("_medians")[name] for name in measures}
    modes = column_modes(df, _columns_without_default(df, rules, Label))
    return fill(joined_df, rules, medians | modes).drop("_medians")


def _parse_column(df: DataFrame, rule: Rule) -> Column:
    if isinstance(rule, Measure):
        return numeric_value(df, rule.name)
    text = col(rule.name)
    return when(text != "", respell(text, rule.allowed or ()) if rule.respell else text)


def _apply_value_rule(rule: Rule) -> Column:
    value = col(rule.name)
    if isinstance(rule, Measure):
        return clip(value, rule.low, rule.high)
    value = replace_values(value, rule.synonyms or {})
    if rule.missing_as is None:
        return empty_as_null(value)
    return coalesce(value, lit(rule.missing_as))


def _columns_without_default(
    df: DataFrame, rules: Sequence[Rule], rule_type: type[Rule]
) -> list[str]:
    matching_rules = (
        rule
        for rule in rules
        if isinstance(rule, rule_type) and rule.name in df.columns
    )
    return [rule.name for rule in matching_rules if rule.default is None]
