"""Individual cleaning steps, exposed as standalone jobs."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from roadlake.feeds import TRAFFIC, WEATHER, Feed
from roadlake.functions import times
from roadlake.functions.labels import replace_values
from roadlake.functions.numbers import null_as_zero
from roadlake.functions.text import respell
from roadlake.operators import dedup
from roadlake.operators.columns import ensure_columns
from roadlake.operators.repair import repair_columns
from roadlake.registry import job
from roadlake.sources.inputs import union_feed_reports, read_feed, read_input

Synonyms = Mapping[str, Mapping[str, str]]

# Per-column mapping from synonyms used by upstream sources to canonical labels.
SYNONYMS: Synonyms = {
    "area": {"Cam Den": "Camden"},
    "congestion_level": {"Severe": "High"},
    "road_condition": {"Icy": "Snowy", "Wet, Gritted": "Wet"},
    "season": {"Fall": "Autumn"},
    "weather_condition": {"Drizzle": "Rain", "Other": "Clear", "Nan": "Clear"},
    "city": {"Londön": "London"},
}
_LABEL_COLUMNS = (
    "area",
    "congestion_level",
    "road_condition",
    "season",
    "weather_condition",
    "city",
)


@job
def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw weather, keeping each reading's first occurrence unmodified."""
    raw = read_feed(spark, data_dir, WEATHER)
    return dedup.dedup_keep_first(raw, "row_seq", ignore=[WEATHER.id_column])


@job
def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw traffic timestamps and derive their canonical string, hour, day and season."""
    timestamp = col("reading_time")
    return (
        read_feed(spark, data_dir, TRAFFIC)
        .withColumn("reading_time", times.parse_timestamp(col("date_time")))
        .select(
            "row_seq",
            timestamp,
            times.format_timestamp(timestamp).alias("canonical_text"),
            times.time_bucket(timestamp, "hour").alias("hour_start"),
            times.time_bucket(timestamp, "day").alias("day_start"),
            times.season(timestamp).alias("season"),
        )
    )


@job
def clean_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast, clip and impute the legacy export's string measures without dropping any rows."""
    legacy = ensure_columns(
        read_input(spark, data_dir, "legacy_weather"), WEATHER.schema
    )
    return repair_columns(
        legacy.select("row_seq", *WEATHER.measure_names), WEATHER.measures
    )


@job
def repair_to_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all raw traffic labels and replace those still invalid with the column's mode.

    Unlike the silver table, this normalizes a congestion level such as `` high`` to ``High``
    instead of treating it as invalid.
    """
    rules = [replace(label, respell=True, missing_as=None) for label in TRAFFIC.labels]
    labels = read_feed(spark, data_dir, TRAFFIC).select(
        "row_seq", *(rule.name for rule in rules)
    )
    return repair_columns(labels, rules)


@job
def apply_label_synonyms(
    spark: SparkSession, data_dir: str, synonyms: Synonyms = SYNONYMS
) -> DataFrame:
    """Map user-defined synonyms to canonical labels in both feeds so cleaning preserves them.

    A label is replaced if its trimmed, title-cased value exactly matches a synonym for its
    column. Replacements are not chained, and all other labels keep their raw values.
    """

    def replace_labels(raw: DataFrame, feed: Feed) -> DataFrame:
        mappings = {
            name: synonyms[name] for name in feed.label_names if synonyms.get(name)
        }
        normalized_df = raw.withColumns(
            {f"{name}_spelt": respell(col(name)) for name in mappings}
        )
        label_exprs, replaced_count = {}, lit(0)
        for name, replacements in mappings.items():
            normalized_label = col(f"{name}_spelt")
            is_synonym = normalized_label.isin(*replacements)
            replaced = when(is_synonym, replace_values(normalized_label, replacements))
            label_exprs[name] = replaced.otherwise(col(name))
            replaced_count += null_as_zero(is_synonym.cast("int"))
        columns = ["row_seq", *feed.label_names, replaced_count.alias("replaced_count")]
        return normalized_df.withColumns(label_exprs).select(*columns)

    combined_df = union_feed_reports(spark, data_dir, replace_labels)
    return combined_df.select("feed", "row_seq", *_LABEL_COLUMNS, "replaced_count")
