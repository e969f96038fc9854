from pathlib import Path

import pytest

from roadlake import WEATHER
from roadlake.cli import main
from roadlake.plans.silver import clean_weather
from roadlake.registry import get_all_jobs
from roadlake.sources.inputs import read_feed, read_typed_feed


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == get_all_jobs().keys()


def test_readme_documents_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in get_all_jobs() if f"| `{name}` |" not in readme] == []


def test_generated_feeds_can_be_queried(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "result")
    main(["generate", data_dir, "--rows", "500"])
    sql = "SELECT city, count(*) AS readings FROM {weather} GROUP BY city"
    main(["run", "export_query", data_dir, "--sql", sql, "--output", output_dir])
    ((city, reading_count),) = spark.read.parquet(output_dir).collect()
    assert city == "London" and 450 < reading_count < 500


def test_csv_files_are_imported_by_column_name(spark, tmp_path):
    (tmp_path / "old.csv").write_bytes(
        b'city,weather_id,humidity\r\n"Lon\ndon",7.0,wet\r\n'
    )
    main(
        ["import", "weather", str(tmp_path / "old.csv"), str(tmp_path), "--multi-line"]
    )
    raw_df = read_feed(spark, str(tmp_path), WEATHER)
    assert raw_df.columns == WEATHER.schema.names
    assert raw_df.select("weather_id", "humidity", "city").collect() == [
        ("7.0", "wet", "Lon\ndon")
    ]
    typed_df = read_typed_feed(spark, str(tmp_path), WEATHER)
    assert typed_df.schema == WEATHER.schema
    assert typed_df.select("weather_id", "humidity").collect() == [(7, None)]
