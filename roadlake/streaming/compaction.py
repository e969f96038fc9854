"""Compaction of the many small per-batch directories written by long-running streams."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from roadlake.feeds import TRAFFIC
from roadlake.operators.columns import union_all
from roadlake.plans.corrections import read_corrections
from roadlake.registry import job
from roadlake.session import run_concurrently
from roadlake.sources.inputs import read_typed_feed
from roadlake.sources.scratch import output_root
from roadlake.streaming.bronze import TrafficCorrections
from roadlake.streaming.replay import replay
from roadlake.streaming.silver import DistinctReadings


@job
def compact_stream_tables(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Backfill the deduplicated and corrected traffic tables, compacting both periodically.

    Each stream processes four micro-batches and is stopped for compaction after every two.
    """
    root = output_root(spark, root)
    traffic_df = read_typed_feed(spark, data_dir, TRAFFIC)
    dedup_job = DistinctReadings(spark, root, TRAFFIC)
    corrections_job = TrafficCorrections(spark, root)
    if not corrections_job.table.is_loaded():
        corrections_job.table.load(traffic_df)

    backfill = partial(replay, deliveries=4, compact_every=2)
    result_dfs = run_concurrently(
        spark,
        lambda: backfill(dedup_job, traffic_df),
        lambda: backfill(
            corrections_job, read_corrections(spark, data_dir), order="correction_id"
        ),
    )
    return union_all(
        df.select(lit(name).alias("table_name"), "*")
        for name, df in zip(("deduplicated", "corrected"), result_dfs, strict=True)
    )
