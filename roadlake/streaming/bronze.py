"""Streaming ingestion of uploads and corrections into bronze. Both may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadlake.feeds import TRAFFIC, WEATHER, Feed
from roadlake.operators.joins import lookup_join
from roadlake.plans.corrections import read_corrections, get_traffic_table
from roadlake.registry import job
from roadlake.schemas import LONG, TEXT, TIME, build_schema
from roadlake.sources.batch_log import BatchLog
from roadlake.sources.inputs import read_input, read_typed_feed
from roadlake.sources.scratch import output_root, short_lived
from roadlake.sources.uploads import get_latest_upload_ids, read_columns
from roadlake.streaming.base import StreamJob
from roadlake.streaming.replay import replay


class UploadedLines(StreamJob):
    """Maintains the parsed lines of the latest version of each file uploaded for a feed.

    Writes are append-only: each micro-batch appends its lines to one log and its upload metadata
    to another. Readers use the metadata to find the latest upload per file name, and compaction
    drops the lines of superseded uploads.
    """

    def __init__(self, spark: SparkSession, root: str, feed: Feed) -> None:
        super().__init__(spark, root, f"{feed.name}_uploads")
        metadata_schema = build_schema(
            upload_id=LONG, feed=TEXT, file_name=TEXT, uploaded_at=TIME
        )
        lines_schema = build_schema(
            upload_id=LONG, line_no=LONG, **dict.fromkeys(feed.sent_columns, TEXT)
        )
        self._feed = feed
        self._seen = BatchLog(
            spark, f"{root}/bronze/{feed.name}_uploads", metadata_schema
        )
        self._lines = BatchLog(spark, f"{root}/bronze/{feed.name}_lines", lines_schema)

    def changes(self, uploads_df: DataFrame) -> DataFrame:
        return uploads_df.filter(col("feed") == self._feed.name)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._seen.append(batch_df, batch_id)
        self._lines.append(read_columns(batch_df, self._feed.sent_columns), batch_id)

    def result(self) -> DataFrame:
        metadata_df = self._seen.read()
        superseded_df = metadata_df.select("upload_id").join(
            get_latest_upload_ids(metadata_df), "upload_id", "left_anti"
        )
        return lookup_join(
            self._lines.read(), superseded_df, ["upload_id"], "left_anti"
        )

    @short_lived()
    def compact(self) -> None:
        self._lines.compact(self.result())
        self._seen.compact()


class TrafficCorrections(StreamJob):
    """Merges corrections into the bronze traffic table, which must already be loaded."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, "traffic_corrections")
        self.table = get_traffic_table(spark, root)

    def changes(self, corrections_df: DataFrame) -> DataFrame:
        return corrections_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.apply(batch_df)

    def result(self) -> DataFrame:
        return self.table.read()

    def compact(self) -> None:
        self.table.compact()


@job
def stream_weather_uploads(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream weather CSV uploads into bronze, keeping only the latest version of each file."""
    stream_job = UploadedLines(spark, output_root(spark, root), WEATHER)
    return replay(
        stream_job, read_input(spark, data_dir, "csv_uploads"), order="upload_id"
    )


@job
def stream_apply_corrections(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load raw traffic into bronze if not already loaded, then stream corrections into it."""
    stream_job = TrafficCorrections(spark, output_root(spark, root))
    if not stream_job.table.is_loaded():
        stream_job.table.load(read_typed_feed(spark, data_dir, TRAFFIC))
    return replay(stream_job, read_corrections(spark, data_dir), order="correction_id")
