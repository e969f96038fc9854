"""Propagate late-arriving traffic corrections through the bronze and silver layers."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    shiftright,
    struct,
    when,
)

from roadlake.feeds import TRAFFIC
from roadlake.functions.labels import classify
from roadlake.functions.times import time_bucket
from roadlake.operators.cleaning import reading_time, survivors
from roadlake.operators.columns import all_columns, union_all
from roadlake.operators.joins import Lookup
from roadlake.operators.repair import FillValues, compute_fill_values, filled
from roadlake.registry import job
from roadlake.session import run_concurrently
from roadlake.sources.correctable import CorrectableTable, get_latest_corrections
from roadlake.sources.inputs import read_input, read_typed_feed
from roadlake.sources.scratch import materialize, output_root, short_lived, store

# Each block of a row's versions spans at most 2**_BLOCK_BITS correction IDs.
_BLOCK_BITS = 16


class TrafficRevision:
    """Corrections to raw traffic and the calendar hours they affect.

    Duplicates share a timestamp, so the set of rows that pass cleaning can change only in hours
    that a corrected row moves into or out of. Only those hours need to be cleaned again.
    """

    def __init__(self, raw_df: DataFrame, corrections_df: DataFrame) -> None:
        self._raw = raw_df
        self._named = Lookup(
            get_latest_corrections(corrections_df), ["row_seq"], sparse=True
        )
        self._new_rows = self._named.rows.filter(~col("withdrawn")).select(
            *TRAFFIC.schema.names
        )
        old_rows_df = self._named.join_to(
            raw_df.select("row_seq", "date_time"), "left_semi"
        )
        period = time_bucket(reading_time(TRAFFIC), "hour").alias("period")
        periods_df = (
            union_all([old_rows_df, self._new_rows]).select(period).distinct().dropna()
        )
        self._periods = Lookup(periods_df, ["period"])

    def touched(self, readings_df: DataFrame) -> DataFrame:
        """Return the clean readings in the affected hours."""
        return self._by_period(readings_df, col("date_time"), "left_semi")

    def untouched(self, readings_df: DataFrame) -> DataFrame:
        """Return the clean readings outside the affected hours."""
        return self._by_period(readings_df, col("date_time"), "left_anti")

    def corrected(self) -> DataFrame:
        """Return the raw rows in the affected hours with the corrections applied."""
        affected_df = self._by_period(self._raw, reading_time(TRAFFIC), "left_semi")
        return union_all(
            [self._named.join_to(affected_df, "left_anti"), self._new_rows]
        )

    def _by_period(self, df: DataFrame, timestamp: Column, how: str) -> DataFrame:
        with_period_df = df.withColumn("period", time_bucket(timestamp, "hour"))
        return self._periods.join_to(with_period_df, how).drop("period")


def get_traffic_table(spark: SparkSession, root: str) -> CorrectableTable:
    """Return the bronze traffic table that corrections are merged into."""
    return CorrectableTable(spark, f"{root}/bronze/corrected_traffic", TRAFFIC.schema)


def read_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corrections to raw traffic."""
    return read_input(spark, data_dir, "traffic_corrections")


@job
def apply_traffic_corrections(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load raw traffic, merge in corrections as upserts and deletes, and return the table."""
    table = get_traffic_table(spark, output_root(spark, root))
    table.load(read_typed_feed(spark, data_dir, TRAFFIC))
    table.apply(read_corrections(spark, data_dir))
    return table.read()


@job
def silver_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the clean traffic rows that corrections add, remove or change, directly or indirectly.

    Rows in unaffected hours change only if a median or mode used for imputation changes, which is
    detected by applying both the old and new fill values. Only rows in affected hours are joined.
    """
    raw_df = read_typed_feed(spark, data_dir, TRAFFIC)

    def clean_affected_hours() -> tuple[TrafficRevision, DataFrame]:
        revision = TrafficRevision(raw_df, read_corrections(spark, data_dir))
        return revision, survivors(revision.corrected(), TRAFFIC)

    original_df, (revision, new_df) = run_concurrently(
        spark, lambda: survivors(raw_df, TRAFFIC), clean_affected_hours
    )
    old_df = revision.touched(original_df)
    unaffected_df = revision.untouched(original_df)
    old_fills, new_fills = run_concurrently(
        spark,
        lambda: compute_fill_values(original_df, TRAFFIC.rules),
        lambda: compute_fill_values(union_all([unaffected_df, new_df]), TRAFFIC.rules),
    )

    def build_imputed_struct(fills: FillValues) -> Column:
        imputed = {rule.name: filled(rule, fills) for rule in TRAFFIC.rules}
        return struct(*(imputed.get(c, col(c)).alias(c) for c in TRAFFIC.sent_columns))

    before = build_imputed_struct(old_fills).alias("was")
    after = build_imputed_struct(new_fills).alias("now")
    versions_df = old_df.select("row_seq", before).join(
        new_df.select("row_seq", after), "row_seq", "full"
    )
    if changed_rules := [
        rule for rule in TRAFFIC.rules if old_fills[rule.name] != new_fills[rule.name]
    ]:
        equality_checks = [
            filled(rule, old_fills).eqNullSafe(filled(rule, new_fills))
            for rule in changed_rules
        ]
        reimputed_df = unaffected_df.filter(~reduce(and_, equality_checks))
        versions_df = union_all(
            [versions_df, reimputed_df.select("row_seq", before, after)]
        )
    return _describe_changes(versions_df)


def build_version_history(raw_df: DataFrame, corrections_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of every row, with validity ranges given as correction IDs.

    Only corrected rows are sorted. To avoid skew, their versions are partitioned into blocks of
    adjacent IDs. Each block needs only three summary values from the others, so no single task
    holds the full history of a heavily corrected row.
    """
    corrected_keys = Lookup(
        corrections_df.select("row_seq").distinct(), ["row_seq"], sparse=True
    )
    block = shiftright("correction_id", _BLOCK_BITS)
    versions_df = union_all(
        [corrections_df.distinct(), corrected_keys.join_to(raw_df, "left_semi")]
    )
    versions_df = materialize(
        versions_df.withColumn("block", coalesce(block, lit(-(2**63))))
    )

    across_blocks = Window.partitionBy("row_seq").orderBy("block")
    block_stats_df = versions_df.groupBy("row_seq", "block").agg(
        count("*").alias("versions"),
        F.min("correction_id").alias("first_id"),
        max_by("withdrawn", "correction_id").alias("ends_withdrawn"),
    )
    block_context_df = block_stats_df.select(
        "row_seq",
        "block",
        (F.sum("versions").over(across_blocks) - col("versions")).alias(
            "versions_before"
        ),
        lead("first_id").over(across_blocks).alias("id_after"),
        lag("ends_withdrawn").over(across_blocks).alias("withdrawn_before"),
    )

    within_block = Window.partitionBy("row_seq", "block").orderBy("correction_id")
    version = col("versions_before") + row_number().over(within_block)
    was_absent = (version == 1) | coalesce(
        lag("withdrawn").over(within_block), "withdrawn_before"
    )
    change_kind_cases = [
        (col("correction_id").isNull(), "original"),
        (col("withdrawn"), "withdrawn"),
        (was_absent, "added"),
    ]
    corrected_df = versions_df.join(block_context_df, ["row_seq", "block"]).select(
        "row_seq",
        version.alias("version"),
        col("correction_id").alias("valid_from"),
        coalesce(lead("correction_id").over(within_block), "id_after").alias(
            "valid_to"
        ),
        classify(change_kind_cases, "replaced").alias("change_kind"),
        *all_columns(raw_df.drop("row_seq")),
    )
    initial_version = {"version": lit(1).cast("long"), "change_kind": lit("original")}
    return union_all(
        [
            corrected_df,
            corrected_keys.join_to(raw_df, "left_anti").withColumns(initial_version),
        ]
    )


def get_snapshot_as_of(history_df: DataFrame, correction_id: int) -> DataFrame:
    """Return a snapshot of ``build_version_history`` output as of ``correction_id``, inclusive."""
    has_started = coalesce(col("valid_from") <= correction_id, lit(True))
    has_ended = coalesce(col("valid_to") <= correction_id, lit(False))
    active_df = history_df.filter(
        has_started & ~has_ended & (col("change_kind") != "withdrawn")
    )
    return active_df.drop("version", "valid_from", "valid_to", "change_kind")


@job
def traffic_version_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write every version of every traffic reading to support queries as of any correction."""
    raw_df = read_typed_feed(spark, data_dir, TRAFFIC)
    corrections_df = read_corrections(spark, data_dir)
    null_if_withdrawn = {
        name: when(~col("withdrawn"), col(name)) for name in TRAFFIC.sent_columns
    }
    with short_lived():
        history_df = build_version_history(
            raw_df, corrections_df.withColumns(null_if_withdrawn)
        )
        return store(history_df, f"{output_root(spark, root)}/bronze/traffic_history")


def _describe_changes(versions_df: DataFrame) -> DataFrame:
    before, after = col("was"), col("now")
    change_kind = classify(
        [(before.isNull(), "added"), (after.isNull(), "removed")], "changed"
    )
    changed_columns = [
        when(~before[c].eqNullSafe(after[c]), c) for c in sorted(TRAFFIC.sent_columns)
    ]
    return versions_df.filter(~before.eqNullSafe(after)).select(
        "row_seq",
        change_kind.alias("change_kind"),
        when(change_kind == "changed", concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
    )
