"""A merge-on-read raw table that accepts out-of-order and duplicate corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import BooleanType, StructType

from roadlake.operators.columns import union_all
from roadlake.operators.joins import Lookup
from roadlake.schemas import LONG, build_schema
from roadlake.sources.batch_log import BatchLog
from roadlake.sources.scratch import materialize, short_lived


def get_latest_corrections(corrections_df: DataFrame) -> DataFrame:
    """Return the correction with the highest ``correction_id`` for each ``row_seq``."""
    latest = max_by(struct(*corrections_df.drop("row_seq").columns), "correction_id")
    return (
        corrections_df.groupBy("row_seq")
        .agg(latest.alias("latest"))
        .select("row_seq", "latest.*")
    )


def build_correction_schema(schema: StructType) -> StructType:
    """Extend a table schema with the ``correction_id`` and ``withdrawn`` columns."""
    return build_schema(schema, correction_id=LONG, withdrawn=BooleanType())


class CorrectableTable:
    """A table keyed by ``row_seq`` whose corrections are appended to a log and merged on read.

    Compaction applies them permanently. Each corrected row keeps its ``correction_id`` and
    withdrawn rows remain as tombstones, so a late-arriving older correction has no effect.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self._columns = schema.names
        self._log = BatchLog(spark, path, build_correction_schema(schema))

    def load(self, df: DataFrame) -> None:
        """Overwrite the table with uncorrected rows."""
        metadata_cols = {"correction_id": lit(None).cast(LONG), "withdrawn": lit(False)}
        self._log.replace(df.withColumns(metadata_cols))

    def is_loaded(self) -> bool:
        """Return whether a load has completed."""
        return self._log.is_merged()

    def apply(self, corrections_df: DataFrame) -> None:
        """Upsert corrections: full rows with a ``correction_id`` and a ``withdrawn`` flag."""
        self._log.append(get_latest_corrections(corrections_df))

    def compact(self) -> None:
        """Merge all corrections into the stored rows so that reads no longer need to."""
        with short_lived():
            self._log.compact(self._newest_versions())

    def read(self) -> DataFrame:
        """Return the latest version of each row, excluding withdrawn rows."""
        return self._newest_versions().filter(~col("withdrawn")).select(*self._columns)

    def _newest_versions(self) -> DataFrame:
        """Return each row's latest version, shuffling only rows that may have a correction."""
        base_df, appended_df = self._log.read_apart()
        if not appended_df.inputFiles():
            return base_df
        corrected_keys = Lookup(
            appended_df.select("row_seq").distinct(), ["row_seq"], sparse=True
        )
        prior_corrections_df = corrected_keys.join_to(
            base_df.filter(col("correction_id").isNotNull()), "left_semi"
        )
        latest_df = materialize(
            get_latest_corrections(union_all([appended_df, prior_corrections_df]))
        )
        return union_all([corrected_keys.join_to(base_df, "left_anti"), latest_df])
