"""Test that batch log tables append without rewriting existing files and compact safely."""

from datetime import datetime
from pathlib import Path

import pytest

from roadlake import TRAFFIC, WEATHER
from roadlake.plans.corrections import get_traffic_table
from roadlake.schemas import LONG, build_schema
from roadlake.sources.batch_log import BatchLog
from roadlake.streaming.bronze import UploadedLines
from tests.support import SCHEMAS, create_df, make_traffic_row


def get_data_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def read_numbers(log):
    return sorted(number for (number,) in log.read().collect())


def raise_os_error(*_):
    raise OSError("made-up outage")


@pytest.fixture
def log(spark, tmp_path):
    return BatchLog(spark, str(tmp_path / "log"), build_schema(id=LONG))


def test_compaction_leaves_one_directory_and_appends_are_idempotent(spark, log):
    log.compact()
    assert read_numbers(log) == []
    for batch_id in (0, 1, 1, 2):
        log.append(spark.range(batch_id * 10, batch_id * 10 + 10), batch_id)
    log.compact()
    assert log.append(spark.range(20, 30), 2).count() == 10
    assert read_numbers(log) == list(range(30))
    assert (
        len(get_data_file_mtimes(log.path)) == len(list(Path(log.path).iterdir())) == 1
    )


def test_orphaned_batch_is_ignored_and_logged_but_not_deleted(spark, log, caplog):
    orphan_dir = Path(log.path) / "batch_0_0-abc"
    spark.range(3).write.parquet(str(orphan_dir))
    log.compact()
    assert (
        read_numbers(log) == []
        and orphan_dir.exists()
        and orphan_dir.name in caplog.text
    )


def test_corrections_are_append_only_and_survive_compaction(spark, tmp_path):
    def apply_correction(row_seq, correction_id, **values):
        row = make_traffic_row(
            row_seq, correction_id=correction_id, **{"withdrawn": False} | values
        )
        table.apply(create_df(spark, [row], SCHEMAS["traffic_corrections"]))

    table = get_traffic_table(spark, str(tmp_path))
    table.load(
        create_df(spark, [make_traffic_row(n) for n in (1, 2, 3)], TRAFFIC.schema)
    )
    initial_mtimes = get_data_file_mtimes(tmp_path)
    apply_correction(1, 10, area="newer")
    apply_correction(2, 11, withdrawn=True)
    assert initial_mtimes.items() < get_data_file_mtimes(tmp_path).items()

    table.compact()
    apply_correction(1, 5, area="older")
    apply_correction(2, 6, area="older")
    assert sorted(table.read().select("row_seq", "area").collect()) == [
        (1, "newer"),
        (3, "Camden"),
    ]


def test_uploads_are_append_only_and_compaction_drops_superseded_lines(spark, tmp_path):
    job = UploadedLines(spark, str(tmp_path), WEATHER)
    mtimes = {}
    for batch_id, file_name in enumerate("aba"):
        metadata = {
            "feed": "weather",
            "file_name": file_name,
            "uploaded_at": datetime(2024, 1, 1),
        }
        upload = metadata | {"upload_id": batch_id, "csv_text": "city\nLondon"}
        job.store(create_df(spark, [upload], SCHEMAS["csv_uploads"]), batch_id)
        assert mtimes.items() < (mtimes := get_data_file_mtimes(tmp_path)).items()

    rows_before_compaction = sorted(job.result().collect())
    job.compact()
    assert [row.upload_id for row in rows_before_compaction] == [1, 2]
    assert sorted(job.result().collect()) == rows_before_compaction
    (compacted_file,) = get_data_file_mtimes(tmp_path / "bronze" / "weather_lines")
    assert spark.read.parquet(str(compacted_file)).count() == 2


def test_partitioned_append_writes_few_files_without_aqe(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    log = BatchLog(session, str(tmp_path), build_schema(id=LONG, part=LONG), "part")
    df = session.range(400, numPartitions=8).selectExpr("id", "id % 10 AS part")
    assert sorted(log.append(df).collect()) == df.collect()
    assert len(get_data_file_mtimes(tmp_path)) < 10 + 4


def test_compaction_does_not_shuffle(spark, log, tmp_path, monkeypatch, capsys):
    log.append(spark.range(5))
    table = get_traffic_table(spark, str(tmp_path))
    table.load(
        create_df(spark, [make_traffic_row(n) for n in (1, 2, 3)], TRAFFIC.schema)
    )
    withdrawal = make_traffic_row(2, correction_id=1, withdrawn=True)
    table.apply(create_df(spark, [withdrawal], SCHEMAS["traffic_corrections"]))

    monkeypatch.setattr(BatchLog, "replace", lambda _, df: df.explain())
    for target in (log, table):
        target.compact()
        plan = capsys.readouterr().out
        assert "FileScan" in plan and " Exchange " not in plan
