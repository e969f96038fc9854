import hashlib
import random
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from roadlake import Lake
from roadlake.plans import uploads
from roadlake.plans.corrections_sql import CORRECTED_TRAFFIC
from roadlake.schemas import DOUBLE, LONG, TEXT, TIME, build_schema
from roadlake.sources.inputs import create_small_df
from roadlake.sources.partitioned import PartitionedTable
from tests.support import (
    write_tables,
)

NOTES_SCHEMA = build_schema(key=LONG, note=TEXT, part=LONG)


def notes(spark, *rows):
    return create_small_df(spark, rows, NOTES_SCHEMA.toDDL())


def make_failing_df(spark):
    return spark.range(1).select(
        raise_error("made-up failure").cast("long").alias("row_seq")
    )


def list_data_files(directory):
    return {path.name for path in Path(directory).glob("*.parquet")}


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_special_table_names_round_trip_without_path_traversal(
    spark, tmp_path, file_format
):
    lake = Lake(spark, str(tmp_path), file_format)
    table_names = ["..", "_mine", "a/b: *", "a%2Fb"]
    lake.write_all("gold", {name: notes(spark, (1, name, 1)) for name in table_names})
    reader = Lake(spark, str(tmp_path))
    assert reader.tables("gold") == sorted(table_names)
    assert [
        reader.read("gold", name).first().note for name in table_names
    ] == table_names
    assert [path.name for path in tmp_path.iterdir()] == ["gold"]


def test_replace_overwrites_only_specified_partitions(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "t"), NOTES_SCHEMA, "part")
    table.overwrite(notes(spark, (1, "old", 1), (2, "old", 2), (3, "old", 3)))
    original_files = list_data_files(tmp_path / "t" / "part=1")
    table.replace(
        spark.range(2, 5).toDF("part"), notes(spark, (2, "new", 2), (4, "new", 4))
    )
    assert sorted(table.read().collect()) == [
        (1, "old", 1),
        (2, "new", 2),
        (4, "new", 4),
    ]
    assert list_data_files(tmp_path / "t" / "part=1") == original_files


def test_upsert_recovers_from_failure_after_partition_truncation(
    spark, tmp_path, monkeypatch
):
    table = PartitionedTable(spark, str(tmp_path / "t"), NOTES_SCHEMA, "part")
    table.overwrite(notes(spark, (1, "old", 1), (2, "old", 1)))

    def truncate_partition_then_fail(*_):
        notes(spark).drop("part").write.mode("overwrite").parquet(
            f"{table.path}/part=1"
        )
        raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(PartitionedTable, "_write", truncate_partition_then_fail)
        table.upsert(notes(spark, (2, "new", 1)), ["key"])
    table.upsert(notes(spark, (2, "newer", 1)), ["key"])
    table.upsert(notes(spark, (3, "added", 2)), ["key"])
    assert sorted(table.read().collect()) == [
        (1, "old", 1),
        (2, "newer", 1),
        (3, "added", 2),
    ]
    assert list((tmp_path / "t" / "_pending").iterdir()) == []


def test_later_upload_overwrites_landed_file_with_same_name(spark, tmp_path):
    def make_upload_row(upload_id, csv_text):
        metadata = {
            "feed": "weather",
            "file_name": "../a.csv",
            "uploaded_at": datetime(2024, 1, 1),
        }
        return metadata | {"upload_id": upload_id, "csv_text": csv_text}

    lake_root = tmp_path / "lake one"
    csv_text = "\ufeffa,b\r\n1,é"
    upload_rows = [make_upload_row(1, "broken"), make_upload_row(2, csv_text)]
    for upload_count in (1, 2):
        data_dir = write_tables(
            tmp_path / f"in{upload_count}", csv_uploads=upload_rows[:upload_count]
        )
        (landed_row,) = uploads.land_csv_text(spark, data_dir, str(lake_root)).collect()
    file_contents = [
        path.read_bytes() for path in (lake_root / "bronze" / "uploads").glob("*/*")
    ]
    assert file_contents == [csv_text.encode()]
    assert (landed_row.upload_id, landed_row.digest) == (
        2,
        hashlib.sha256(file_contents[0]).hexdigest(),
    )


def test_malformed_lines_are_quarantined_with_line_numbers(spark, tmp_path):
    # Lines 3 and 5 of this synthetic file are malformed.
    metadata = {
        "feed": "traffic",
        "file_name": "a.csv",
        "uploaded_at": datetime(2024, 1, 1),
    }
    upload_row = metadata | {
        "upload_id": 1,
        "csv_text": 'a,b\n1,2\n"open,2\n\n1,2,3\na,b\n',
    }
    uploads.validate_uploads(
        spark, write_tables(tmp_path, csv_uploads=[upload_row]), str(tmp_path)
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine" / "upload_lines"))
    assert sorted(quarantined_df.collect()) == [(1, 3, '"open,2'), (1, 5, "1,2,3")]
