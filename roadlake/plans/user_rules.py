"""Cleaning and validation driven by a user-defined table of column rules.

Rules are keyed by ``<feed>.<column>``. A measure rule sets ``min_value``, ``max_value`` and
``fill_number``; a label rule sets ``allowed_labels`` and ``fill_label``. All are optional.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count_if, lit, struct

from roadlake.feeds import WEATHER, Feed
from roadlake.functions.labels import classify
from roadlake.operators.cleaning import clean
from roadlake.operators.columns import (
    missing_as_null,
    numeric_value,
    value_or_null,
    stack,
)
from roadlake.registry import job
from roadlake.rules import Label, Measure
from roadlake.sources.inputs import union_feed_reports, read_feed, read_input

VERDICTS = ("missing", "invalid", "below", "above", "passed")


def read_rules(rules_df: DataFrame, feed: Feed) -> tuple[list[Measure], list[Label]]:
    """Build a rule for each measure and label of a feed.

    Columns without a row in the rule table get no constraints or default value.
    """
    rule_keys = [
        f"{feed.name}.{name}" for name in [*feed.measure_names, *feed.label_names]
    ]
    rows = (
        missing_as_null(rules_df).filter(col("rule_column").isin(rule_keys)).collect()
    )
    rules_by_column = {
        row.rule_column.removeprefix(f"{feed.name}."): row.asDict() for row in rows
    }

    def build_measure_rule(name: str) -> Measure:
        rule = rules_by_column.get(name, {})
        low = rule.get("min_value")
        high = rule.get("max_value")
        return Measure(name, low, high, default=rule.get("fill_number"))

    def build_label_rule(name: str) -> Label:
        rule = rules_by_column.get(name, {})
        raw_allowed = rule.get("allowed_labels")
        allowed = (
            None
            if raw_allowed is None
            else tuple(value for value in raw_allowed if value is not None)
        )
        return Label(name, allowed, respell=True, default=rule.get("fill_label"))

    return list(map(build_measure_rule, feed.measure_names)), list(
        map(build_label_rule, feed.label_names)
    )


def apply_user_rules(feed: Feed, rules_df: DataFrame) -> Feed:
    """Return the feed with its column rules overridden by the user's; row filters are unchanged."""
    measures, labels = read_rules(rules_df, feed)
    labels_to_clean = tuple(label for label in labels if label.name != "city")
    return replace(
        feed, measures=tuple(measures), labels=labels_to_clean, recompute_season=False
    )


@job
def clean_weather_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip, impute and normalize weather data using the rule table instead of built-in rules."""
    feed = apply_user_rules(WEATHER, read_input(spark, data_dir, "column_rules"))
    columns = ["row_seq", *feed.measure_names, *(label.name for label in feed.labels)]
    return clean(read_feed(spark, data_dir, feed), feed, columns)


def count_verdicts(raw_df: DataFrame, feed: Feed, rules_df: DataFrame) -> DataFrame:
    """Count raw values by validation result for every measure and label in a single scan."""
    measures, labels = read_rules(rules_df, feed)
    classified_df = raw_df.select(
        *(_classify_measure(raw_df, rule).alias(rule.name) for rule in measures),
        *(_classify_label(raw_df, rule).alias(rule.name) for rule in labels),
    )

    def build_counts_struct(name: str) -> Column:
        counts = (count_if(col(name) == v).alias(f"{v}_count") for v in VERDICTS)
        return struct(*counts).alias(name)

    counts_df = classified_df.agg(*map(build_counts_struct, classified_df.columns))
    unpivoted_df = stack(counts_df, {name: col(name) for name in counts_df.columns})
    return unpivoted_df.select("column_name", "value.*")


@job
def validate_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values that pass or violate each rule in the rule table, before cleaning."""
    rules_df = read_input(spark, data_dir, "column_rules")
    counts_df = union_feed_reports(
        spark, data_dir, lambda raw_df, feed: count_verdicts(raw_df, feed, rules_df)
    )
    keyed_counts_df = counts_df.withColumn(
        "rule_column", concat_ws(".", "feed", "column_name")
    )
    return rules_df.join(keyed_counts_df, "rule_column", "left").select(
        "rule_column",
        col("feed").isNotNull().alias("known"),
        *(f"{verdict}_count" for verdict in VERDICTS),
    )


def _classify_measure(raw_df: DataFrame, rule: Measure) -> Column:
    value = numeric_value(raw_df, rule.name)
    failure_cases = [
        (value_or_null(raw_df, rule.name).isNull(), "missing"),
        (value.isNull(), "invalid"),
        (value < lit(rule.low), "below"),
        (value > lit(rule.high), "above"),
    ]
    return classify(failure_cases, "passed")


def _classify_label(raw_df: DataFrame, rule: Label) -> Column:
    failure_cases = [(value_or_null(raw_df, rule.name).isNull(), "missing")]
    if rule.allowed is not None:
        failure_cases.append((~col(rule.name).isin(list(rule.allowed)), "invalid"))
    return classify(failure_cases, "passed")
