"""Log-structured Parquet tables with one directory per batch and periodic compaction."""

from collections.abc import Collection
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from roadlake.operators.columns import row_hash
from roadlake.sources.folders import Folder, WorkFolder, remove_if_ours, stored_bytes
from roadlake.sources.scratch import materialize

_BATCH, _MERGED = "batch", "merged"
_COMMIT_MARKER = "_complete"
_MERGED_FILE_BYTES = 32 * 2**20


class _Segment(NamedTuple):
    """A directory holding a single batch or a merged snapshot of all data up to that batch.

    Segments sort from oldest to newest, and a merged segment supersedes all earlier ones.
    """

    batch_id: int
    generation: int
    kind: str
    path: str


@dataclass(frozen=True)
class BatchLog:
    """A table whose appends scale with batch size: existing files are never read or rewritten.

    A segment becomes visible once its commit marker is written. A merged segment then atomically
    supersedes the segments it covers, so an interrupted write never loses or duplicates rows.
    Assumes a single writer at a time.

    If ``partition`` names a non-null date or integer column, reads can prune on its values.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition: str | None = None

    def append(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append a batch and return its rows. Idempotent per ``batch_id`` (default: next ID)."""
        last_batch_id = self._last_batch_id()
        if batch_id is not None and batch_id <= last_batch_id:
            # A streaming query commits its state only after the whole batch has been computed.
            return materialize(rows.select(*self.schema.names))
        return self._read(
            [
                self._write(
                    rows, _BATCH, last_batch_id + 1 if batch_id is None else batch_id
                )
            ]
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        generation = (
            max((segment.generation for segment in self._live_parts()), default=0) + 1
        )
        merged_segment = self._write(rows, _MERGED, self._last_batch_id(), generation)
        for folder in Folder(self.spark, self.path).subfolders():
            if not merged_segment.path.endswith(folder.name):
                remove_if_ours(folder)

    def compact(self, retained_df: DataFrame | None = None) -> None:
        """Compact all batches without a shuffle, choosing the file count from the table size.

        Rows are unchanged unless ``retained_df`` is given, in which case only its rows are kept.
        """
        current_df = self.read()
        num_files = stored_bytes(current_df) // _MERGED_FILE_BYTES + 1
        self.replace(
            (current_df if retained_df is None else retained_df).coalesce(num_files)
        )

    def is_merged(self) -> bool:
        """Return whether ``replace`` has ever committed a merged segment."""
        return any(segment.kind == _MERGED for segment in self._live_parts())

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or list and read only the files of the given partitions."""
        return self._read(self._live_parts(), partitions)

    def read_apart(self) -> tuple[DataFrame, DataFrame]:
        """Return the merged rows and the rows appended since as separate DataFrames."""
        segments = self._live_parts()
        merged, appended = (
            [s for s in segments if s.kind == kind] for kind in (_MERGED, _BATCH)
        )
        return self._read(merged), self._read(appended)

    def _write(
        self, rows: DataFrame, kind: str, batch_id: int, generation: int = 0
    ) -> _Segment:
        folder = WorkFolder(self.spark, self.path, f"{kind}_{batch_id}_{generation}")
        rows = rows.select(*self.schema.names)
        if self.partition:
            # Partition by a copy so that the column stays in the data files and multiple
            # segments can be read as one table.
            rows = _repartition_for_write(
                rows.withColumn("in", col(self.partition)), "in"
            )
            writer = rows.write.partitionBy("in")
        else:
            writer = rows.write
        try:
            writer.mode("append").parquet(folder.path)
        except Exception:
            folder.remove()
            raise
        folder.write_note(_COMMIT_MARKER)
        return _Segment(batch_id, generation, kind, folder.path)

    def _read(
        self, segments: list[_Segment], partitions: Collection[str] | None = None
    ) -> DataFrame:
        paths = [segment.path for segment in segments]
        if partitions is not None:
            partition_dirs = [f"in={v}" for v in partitions]
            folders = [Folder(self.spark, p) for p in paths]
            paths = [
                f"{f.path}/{name}"
                for f in folders
                for name in partition_dirs
                if f.holds(name)
            ]
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _live_parts(self) -> list[_Segment]:
        """Return the latest merged segment, if any, and the batch segments after it."""
        live_segments = []
        for segment in sorted(self._complete_parts()):
            live_segments = (
                [segment] if segment.kind == _MERGED else [*live_segments, segment]
            )
        return live_segments

    def _complete_parts(self) -> list[_Segment]:
        segments = []
        for folder in Folder(self.spark, self.path).subfolders():
            if folder.holds(_COMMIT_MARKER):
                kind, batch_id, generation = folder.name.rpartition("-")[0].split("_")
                segments.append(
                    _Segment(int(batch_id), int(generation), kind, folder.path)
                )
        return segments

    def _last_batch_id(self) -> int:
        return max((segment.batch_id for segment in self._complete_parts()), default=-1)


def _repartition_for_write(rows: DataFrame, partition_col: str) -> DataFrame:
    """Cluster each partition's rows into as few tasks as its size allows, to avoid small files."""
    if rows.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
        return rows.hint("rebalance", partition_col)
    # Spark ignores the rebalance hint when AQE is off, as in stateful streaming micro-batches.
    return rows.repartitionByRange(partition_col, row_hash(rows))
