"""Test that task retries, such as after executor loss, do not change results."""

import pytest
from pyspark import TaskContext
from roadlake.sources import inputs
from roadlake.sources.exact_files import read_files, write_files


def fail_first_task_attempt(df):
    """Pass rows through unchanged, failing each task's first attempt after it emits its rows."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of a task")

    return df.mapInArrow(fail_once, df.schema)


def test_task_retry_leaves_no_duplicate_or_partial_files(spark, tmp_path):
    rows = [(f"{n}.csv", b"x" * n) for n in range(5)]
    files_df = inputs.create_small_df(
        spark, rows, "stored_name string, content binary"
    ).coalesce(1)
    output_dir = tmp_path / "files"
    index_path = str(tmp_path / "index")
    write_files(fail_first_task_attempt(files_df), str(output_dir), index_path)
    assert (
        sorted(read_files(spark.read.parquet(index_path), str(output_dir)).collect())
        == rows
    )
    assert sorted(path.name for path in output_dir.glob("*.csv")) == [
        name for name, _ in rows
    ]
