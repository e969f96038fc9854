"""Test that streaming results are independent of batch boundaries, arrival order and restarts."""

import math

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import xxhash64

from roadlake import TRAFFIC, WEATHER
from roadlake.plans.combined_sql import COMBINED_ANALYSIS
from roadlake.plans.corrections_sql import CORRECTED_TRAFFIC
from roadlake.sources.inputs import read_feed, read_input
from roadlake.streaming import results_sql
from roadlake.streaming.bronze import TrafficCorrections, UploadedLines
from roadlake.streaming.gold import CombinedAnalysis
from roadlake.streaming.monitors import (
    HourlyTraffic,
    LatestAreaState,
    SlowdownIncidents,
)
from roadlake.streaming.replay import ReplaySource, replay
from roadlake.streaming.silver import DistinctReadings
from tests.support import assert_matches_sql, create_df, make_traffic_row


def replay_with_failure(job, df, order_col):
    """Fail once after the second micro-batch is written, then restart so Spark reprocesses it."""
    original_store = job.store

    def store_then_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        if batch_id == 1:
            job.store = original_store
            raise OSError("made-up crash")

    job.store = store_then_fail
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        replay(job, df, order=order_col, deliveries=3)
    return replay(job, df, order=order_col, deliveries=3)


def add_random_order(df, key_col):
    return df.withColumn("turn", xxhash64(key_col))


def test_deduplication_appends_first_occurrences_exactly_once(
    spark, awkward_dir, tmp_path
):
    traffic_df = read_feed(spark, awkward_dir, TRAFFIC)
    job = DistinctReadings(spark, str(tmp_path), TRAFFIC)
    result_df = replay_with_failure(job, traffic_df, "row_seq")
    assert_matches_sql(result_df, results_sql.DISTINCT_TRAFFIC, awkward_dir)
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_deduplication_preserves_negative_zero_in_first_occurrence(spark, tmp_path):
    rows = [
        make_traffic_row(1, avg_speed_kmh=-0.0),
        make_traffic_row(2, avg_speed_kmh=0.0),
    ]
    job = DistinctReadings(spark, str(tmp_path), TRAFFIC)
    (deduplicated_row,) = replay(
        job, create_df(spark, rows, TRAFFIC.schema), deliveries=1
    ).collect()
    assert math.copysign(1, deduplicated_row.avg_speed_kmh) == -1


def test_replay_source_rejects_existing_replay_when_input_grows(spark, tmp_path):
    ReplaySource(spark.range(10), str(tmp_path), "id", deliveries=2)
    with pytest.raises(ValueError, match="holds a replay"):
        ReplaySource(spark.range(11), str(tmp_path), "id", deliveries=2)


@pytest.mark.parametrize(
    ("monitor", "sql"),
    [
        (HourlyTraffic, results_sql.HOURLY_TRAFFIC),
        (LatestAreaState, results_sql.LATEST_AREA_STATE),
        (SlowdownIncidents, results_sql.SLOWDOWN_INCIDENTS),
    ],
    ids=["hourly", "latest", "slowdowns"],
)
def test_monitors_handle_out_of_order_rows(spark, awkward_dir, tmp_path, monitor, sql):
    traffic_df = add_random_order(read_feed(spark, awkward_dir, TRAFFIC), "row_seq")
    result_df = replay_with_failure(monitor(spark, str(tmp_path)), traffic_df, "turn")
    assert_matches_sql(result_df, sql, awkward_dir)


def test_superseded_upload_lines_are_dropped_regardless_of_arrival_order(
    spark, awkward_dir, tmp_path
):
    uploads_df = add_random_order(
        read_input(spark, awkward_dir, "csv_uploads"), "upload_id"
    )
    result_df = replay_with_failure(
        UploadedLines(spark, str(tmp_path), WEATHER), uploads_df, "turn"
    )
    assert_matches_sql(result_df, results_sql.UPLOADED_WEATHER_LINES, awkward_dir)


def test_older_corrections_do_not_overwrite_newer_ones(spark, awkward_dir, tmp_path):
    job = TrafficCorrections(spark, str(tmp_path))
    job.table.load(read_feed(spark, awkward_dir, TRAFFIC))
    corrections_df = add_random_order(
        read_input(spark, awkward_dir, "traffic_corrections"), "correction_id"
    )
    result_df = replay_with_failure(job, corrections_df, "turn")
    assert_matches_sql(result_df, CORRECTED_TRAFFIC, awkward_dir)


def test_micro_batch_recomputes_report_from_affected_days_only(spark, tmp_path):
    rows = [
        make_traffic_row(day, date_time=f"2024-01-0{day} 08:00:00") for day in (1, 2)
    ]
    traffic_source = ReplaySource(
        create_df(spark, rows, TRAFFIC.schema), str(tmp_path / "t"), "row_seq", 2
    )
    weather_source = ReplaySource(
        create_df(spark, [], WEATHER.schema), str(tmp_path / "w"), "row_seq", 1
    )
    job = CombinedAnalysis(spark, str(tmp_path), {}, {})
    for batch_index in range(2):
        traffic_source.deliver(batch_index)
        job.start(traffic_source.stream(), weather_source.stream()).awaitTermination()
        silver_files = list((tmp_path / "silver").rglob("*.parquet"))
        assert len(silver_files) == job.result().count() == batch_index + 1
        # Corrupt the earlier day's file so the next micro-batch fails if it rereads it.
        silver_files[0].write_text("corrupted")
