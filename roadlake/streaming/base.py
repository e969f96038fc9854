"""Base class for streaming jobs: checkpointing, state store configuration and compaction."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadlake.sources.scratch import short_lived

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job, identified by ``name``, that keeps its tables and checkpoint under ``root``.

    When restarted with the same root, the job resumes from its checkpoint. Spark may then replay
    the last micro-batch, so ``store`` must be idempotent. No job sets a watermark, because
    readings can arrive weeks late and must not be dropped.
    """

    state_outgrows_memory = False

    def __init__(self, spark: SparkSession, root: str, name: str) -> None:
        self.spark = spark
        self.root = root
        self.name = name

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Return the streaming DataFrame of new and updated rows."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of changes to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output from storage."""

    def compact(self) -> None:
        """Compact the per-batch directories without changing any rows. Stop the stream first.

        This is a no-op for jobs that update their tables in place.
        """

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``.

        Without an interval, the query processes all available data and then stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.changes(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self._store_batch)
            .option("checkpointLocation", f"{self.root}/checkpoints/{self.name}")
            .trigger(**trigger)
        )
        with (
            _use_rocksdb_state_store(self.spark)
            if self.state_outgrows_memory
            else nullcontext()
        ):
            return writer.start()

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with short_lived():
            self.store(batch_df, batch_id)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this block, unless already configured."""
    unset_keys = [
        key for key in _ROCKSDB_STATE_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_STATE_CONFIG[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
