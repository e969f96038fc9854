"""Partitioned Parquet tables that support partition-level overwrites and upserts."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from roadlake.operators.joins import Lookup
from roadlake.session import get_shuffle_partitions
from roadlake.sources.folders import Folder, WorkFolder, remove_if_ours


def get_partition_values(rows: DataFrame, partition_col: str) -> list[str]:
    """Return the distinct values of a partition column, formatted as in directory names."""
    values_df = (
        rows.select(partition_col).distinct().select(col(partition_col).cast("string"))
    )
    return sorted(value for (value,) in values_df.collect())


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table partitioned by ``partition``, a non-null date or integer column.

    Spark overwrites partitions by deleting and renaming directories, so a crash in between would
    lose rows that can no longer be rebuilt from the input. Each update is therefore staged in full
    under ``_pending``, and the next update recovers any interrupted one. Assumes a single writer.

    Set ``small_partitions`` when partitions are inherently small, such as one day of a report.
    Otherwise, large partitions are split across tasks.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition: str
    small_partitions: bool = False

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the whole table."""
        self._write(rows, "static")

    def replace(self, touched: DataFrame, rows: DataFrame) -> None:
        """Overwrite the partitions in ``touched`` with ``rows``, truncating any that get no rows."""
        self._finish_pending()
        self._rewrite(self._partitions_of(touched), rows)

    def update(
        self, touched: DataFrame, update_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions in ``touched`` by applying ``update_fn`` to their existing rows.

        Other partitions are not listed, read or written.
        """
        self._finish_pending()
        partitions = self._partitions_of(touched)
        table_dir = Folder(self.spark, self.path)
        paths = [f"{self.path}/{name}" for name in partitions if table_dir.holds(name)]
        existing_df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
        self._rewrite(partitions, update_fn(existing_df.select(*self.schema.names)))

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``rows`` on ``keys``. A key must always map to the same partition."""
        incoming = Lookup(rows, keys)
        self.update(
            incoming.rows,
            lambda df: incoming.join_to(df, "left_anti").unionByName(incoming.rows),
        )

    def _rewrite(self, partitions: list[str], rows: DataFrame) -> None:
        if not partitions:
            return
        staging_dir = WorkFolder(self.spark, f"{self.path}/_pending", "update")
        rows.select(*self.schema.names).write.parquet(f"{staging_dir.path}/rows")
        staging_dir.write_note("partitions.json", json.dumps(partitions))
        staging_dir.write_note("state", "ready")
        self._publish(staging_dir)
        staging_dir.remove()

    def _finish_pending(self) -> None:
        staging_root = Folder(self.spark, f"{self.path}/_pending")
        staging_root.create()
        for staging_dir in staging_root.subfolders():
            if staging_dir.holds("state") and staging_dir.read_note("state") == "ready":
                self._publish(staging_dir)
            remove_if_ours(staging_dir)

    def _publish(self, staging_dir: Folder) -> None:
        staged_df = self.spark.read.schema(self.schema).parquet(
            f"{staging_dir.path}/rows"
        )
        self._write(staged_df, "dynamic")
        target_partitions = json.loads(staging_dir.read_note("partitions.json"))
        empty_df = staged_df.drop(self.partition).limit(0)
        empty_partitions = set(target_partitions) - set(self._partitions_of(staged_df))
        for partition_name in filter(
            Folder(self.spark, self.path).holds, empty_partitions
        ):
            empty_df.write.mode("overwrite").parquet(f"{self.path}/{partition_name}")
        staging_dir.write_note("state", "done")

    def _write(self, rows: DataFrame, overwrite_mode: str) -> None:
        rows = rows.select(*self.schema.names)
        if self.small_partitions:
            rows = rows.repartition(get_shuffle_partitions(self.spark), self.partition)
        else:
            rows = rows.hint("rebalance", self.partition)
        writer = rows.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy(self.partition).parquet(self.path)

    def _partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the partition directory names (``column=value``) for ``rows``."""
        return [
            f"{self.partition}={value}"
            for value in get_partition_values(rows, self.partition)
        ]
