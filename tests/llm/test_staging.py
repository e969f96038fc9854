from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import raise_error

from roadlake.llm.staging import stage_to_disk, run_staged_steps, staged_meanwhile
from roadlake.session import run_concurrently


def test_concurrent_staging_restores_session_config_after_failure(spark):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session.conf.set(config_key, "100m")
    valid_df = session.range(9)
    failing_df = session.range(1).select(raise_error("made up").cast("int"))
    with pytest.raises(Exception, match="made up"):
        run_concurrently(
            session,
            lambda: stage_to_disk(valid_df),
            lambda: stage_to_disk(failing_df),
            lambda: stage_to_disk(valid_df),
        )
    assert session.conf.get(config_key) == "100m"


def test_staged_files_are_deleted_on_context_exit(spark):
    with staged_meanwhile(spark.range(3, numPartitions=1)) as staged_df:
        (uri,) = staged_df.inputFiles()
        assert staged_df.count() == 3
    assert not Path(urlparse(uri).path).exists()


def test_staged_steps_delete_obsolete_intermediate_results(spark):
    files, existing_file_counts = [], []

    def double_ids(df):
        existing_file_counts.append(
            sum(Path(urlparse(uri).path).exists() for uri in files)
        )
        doubled_df = stage_to_disk(df.selectExpr("2 * id AS id"))
        files.extend(df.inputFiles() + doubled_df.inputFiles())
        return doubled_df

    input_df = stage_to_disk(spark.range(3, numPartitions=1))
    assert run_staged_steps(input_df, [double_ids] * 3).collect() == [(0,), (8,), (16,)]
    assert existing_file_counts == [0, 1, 1]
    assert [
        uri for uri in files if Path(urlparse(uri).path).exists()
    ] == input_df.inputFiles()
