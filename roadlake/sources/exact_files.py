"""Byte-exact file reads and writes on the executors.

Spark's built-in writers append a separator to every record and its readers skip empty files, so
this module uses Arrow file systems instead, which support local paths, HDFS, S3 and GCS.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from roadlake.sources.folders import Folder


def write_files(files_df: DataFrame, directory: str, index_path: str) -> None:
    """Write each row's ``content`` to its ``stored_name``, and the other columns to an index.

    Each file is written to a temporary path and renamed once complete, so retried or failed tasks
    are safe.
    """
    uri = _to_arrow_uri(files_df, directory)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = FileSystem.from_uri(uri)
        for batch in batches:
            for name, content in zip(
                batch["stored_name"].to_pylist(), batch["content"]
            ):
                parent_dir = posixpath.dirname(f"{base_path}/{name}")
                temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
                file_system.create_dir(parent_dir)
                with file_system.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(content.as_buffer())
                file_system.move(temp_path, f"{base_path}/{name}")
            yield batch.drop_columns("content")

    index_df = files_df.mapInArrow(write_batches, files_df.drop("content").schema)
    index_df.write.mode("overwrite").parquet(index_path)


def read_files(index_df: DataFrame, directory: str) -> DataFrame:
    """Add a ``content`` column with the bytes of the file named by each row's ``stored_name``."""
    uri = _to_arrow_uri(index_df, directory)

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = FileSystem.from_uri(uri)
        for batch in batches:
            for row_index, name in enumerate(batch["stored_name"].to_pylist()):
                with file_system.open_input_stream(
                    f"{base_path}/{name}", compression=None
                ) as stream:
                    content = pa.array([stream.readall()], pa.binary())
                yield batch.slice(row_index, 1).append_column("content", content)

    return index_df.mapInArrow(
        read_batches, index_df.withColumn("content", lit(None).cast("binary")).schema
    )


def _to_arrow_uri(df: DataFrame, directory: str) -> str:
    return re.sub(r"^s3a:", "s3:", Folder(df.sparkSession, directory).uri)
