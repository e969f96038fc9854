"""Backfill a streaming job by replaying historical data through it before it goes live."""

import json

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from roadlake.operators.sequences import compute_range_boundaries
from roadlake.sources.folders import Folder
from roadlake.streaming.base import StreamJob


def replay(
    job: StreamJob,
    *tables: DataFrame,
    order: str = "row_seq",
    deliveries: int = 2,
    compact_every: int | None = None,
) -> DataFrame:
    """Replay tables through a streaming job in batches and return the job's result.

    Each table is split into ``deliveries`` batches by consecutive ranges of ``order``. The job
    stops after each batch and resumes from its checkpoint for the next. An interrupted replay
    can be rerun on the same tables; no batch is delivered twice. If ``compact_every`` is set,
    the job's tables are compacted after every ``compact_every`` batches.
    """
    sources = [
        ReplaySource(
            table, f"{job.root}/inbox/{job.name}/{table_index}", order, deliveries
        )
        for table_index, table in enumerate(tables)
    ]
    for batch_index in range(deliveries):
        for source in sources:
            source.deliver(batch_index)
        job.start(*(source.stream() for source in sources)).awaitTermination()
        if compact_every and (batch_index + 1) % compact_every == 0:
            job.compact()
    return job.result()


class ReplaySource:
    """A file stream source that serves a table's rows, unchanged, in batches of similar size."""

    def __init__(
        self, table: DataFrame, path: str, order: str, deliveries: int
    ) -> None:
        self._table = table
        self._folder = Folder(table.sparkSession, path)
        metadata = {"rows": table.count(), "order": order, "deliveries": deliveries}
        if not self._folder.holds("_plan.json"):
            boundaries = compute_range_boundaries(table, order, deliveries)
            self._folder.write_note(
                "_plan.json", json.dumps({"shape": metadata, "cuts": boundaries})
            )
        plan = json.loads(self._folder.read_note("_plan.json"))
        if plan["shape"] != metadata:
            raise ValueError(
                f"{path} holds a replay of {plan['shape']}, not of {metadata}"
            )
        self._delivery = sum(
            ((col(order) > boundary).cast("int") for boundary in plan["cuts"]), lit(0)
        )

    def deliver(self, batch_index: int) -> None:
        """Write one batch to the source directory, skipping it if it is already committed."""
        if not self._folder.holds(f"delivery-{batch_index}/_SUCCESS"):
            batch_df = self._table.filter(self._delivery == batch_index)
            batch_df.write.mode("overwrite").parquet(
                f"{self._folder.path}/delivery-{batch_index}"
            )

    def stream(self) -> DataFrame:
        """Read the delivered batches as a streaming DataFrame with the table's schema."""
        reader = self._table.sparkSession.readStream.schema(self._table.schema)
        return reader.parquet(f"{self._folder.path}/delivery-*")
