"""Boundary condition tests for the jobs, with hand-calculated expected results."""

import math
from datetime import datetime

import pytest
from pyspark.sql.functions import col, expr, format_string, lit

from roadlake import WEATHER
from roadlake.functions.draws import poisson_probabilities
from roadlake.models.correlations import (
    weather_traffic_correlations,
    weather_traffic_factors,
)
from roadlake.plans.corrections import get_snapshot_as_of, traffic_version_history
from roadlake.plans.steps import apply_label_synonyms
from roadlake.plans.traffic import congestion_episodes
from roadlake.plans.weather import resample_weather_hourly
from roadlake.streaming.monitors import stream_slowdown_incidents
from tests.support import make_traffic_row, make_weather_row, write_tables


def at(hour, minute=0, second=0):
    return f"2024-01-15 {hour:02}:{minute:02}:{second:02}"


def test_interpolates_six_hour_gap_but_not_seven_hour_gap(spark, tmp_path):
    temperatures = {0: 10.0, 7: 17.0, 15: 30.0}
    weather = [
        make_weather_row(h, date_time=at(h), temperature_c=t)
        for h, t in temperatures.items()
    ]
    hourly_rows = resample_weather_hourly(
        spark, write_tables(tmp_path, raw_weather=weather)
    ).collect()
    actual = {
        row.hour_start.hour: (row.readings, row.temperature_c) for row in hourly_rows
    }
    interpolated = {hour: (0, pytest.approx(10 + hour)) for hour in range(1, 7)}
    assert actual == {0: (1, 10), 7: (1, 17), 15: (1, 30)} | interpolated


def test_gap_of_exactly_thirty_minutes_does_not_end_slowdown(spark, tmp_path):
    speeds = {
        at(8): 14.9,
        at(9, 0, 1): 0.0,
        at(8, 30): 5.0,
        at(8, 45): 15.0,
        at(8, 46): -1.0,
    }
    traffic = [
        make_traffic_row(n, date_time=time, avg_speed_kmh=speeds[time])
        for n, time in enumerate(speeds)
    ]
    incidents_df = stream_slowdown_incidents(
        spark, write_tables(tmp_path, raw_traffic=traffic)
    )
    assert sorted(
        incidents_df.select("last_time", "readings", "min_speed").collect()
    ) == [
        (datetime(2024, 1, 15, 8, 30), 2, 5.0),
        (datetime(2024, 1, 15, 9, 0, 1), 1, 0.0),
    ]


def test_hour_with_exactly_half_high_readings_ends_congestion_episode(spark, tmp_path):
    levels = [
        (6, "High"),
        (7, "High"),
        (7, "High"),
        (7, "Low"),
        (8, "High"),
        (8, "Low"),
    ]
    traffic = [
        make_traffic_row(n, date_time=at(hour, n), congestion_level=level)
        for n, (hour, level) in enumerate([*levels, (9, "High")])
    ]
    episodes = congestion_episodes(
        spark, write_tables(tmp_path, raw_traffic=traffic)
    ).collect()
    actual = sorted(
        (row.first_hour.hour, row.hour_count, row.readings) for row in episodes
    )
    assert actual == [(6, 2, 4), (9, 1, 1)]


def test_synonyms_match_whole_labels_per_column_without_chaining(spark, tmp_path):
    traffic = [
        make_traffic_row(
            1, area=" cam DEN\t", road_condition="wet, gritted", city="LONDÖN"
        ),
        make_traffic_row(
            2, area="Cam Den Lock", congestion_level="", road_condition=None, city="Icy"
        ),
    ]
    weather = [
        make_weather_row(1, season="fall", weather_condition=" rain", city="Londön")
    ]
    data_dir = write_tables(tmp_path, raw_traffic=traffic, raw_weather=weather)
    assert sorted(apply_label_synonyms(spark, data_dir).collect()) == [
        ("traffic", 1, "Camden", "Low", "Wet", None, None, "London", 3),
        ("traffic", 2, "Cam Den Lock", "", None, None, None, "Icy", 0),
        ("weather", 1, None, None, None, "Autumn", " rain", "Londön", 1),
    ]
    chained_df = apply_label_synonyms(
        spark, data_dir, {"season": {"Fall": "Autumn", "Autumn": "X"}}
    )
    assert chained_df.filter("replaced_count > 0").select("season").collect() == [
        ("Autumn",)
    ]


def test_versions_are_consecutive_with_sparse_correction_ids(spark, tmp_path):
    changes = [
        (1, 5, False),
        (1, 5, False),
        (1, 10**6, True),
        (1, 10**9, False),
        (2, 7, True),
    ]
    corrections = [
        make_traffic_row(
            row_seq,
            correction_id=correction_id,
            withdrawn=withdrawn,
            area=str(correction_id),
        )
        for row_seq, correction_id, withdrawn in changes
    ]
    traffic = [make_traffic_row(1), make_traffic_row(3)]
    data_dir = write_tables(
        tmp_path, raw_traffic=traffic, traffic_corrections=corrections
    )
    history_df = traffic_version_history(spark, data_dir)
    assert sorted((*row[:5], row.area) for row in history_df.collect()) == [
        (1, 1, None, 5, "original", "Camden"),
        (1, 2, 5, 10**6, "replaced", "5"),
        (1, 3, 10**6, 10**9, "withdrawn", None),
        (1, 4, 10**9, None, "added", "1000000000"),
        (2, 1, 7, None, "withdrawn", None),
        (3, 1, None, None, "original", "Camden"),
    ]
    areas = [
        sorted(row.area for row in get_snapshot_as_of(history_df, n).collect())
        for n in (4, 5, 10**6)
    ]
    assert areas == [["Camden", "Camden"], ["5", "Camden"], ["Camden"]]


def write_pressure_tables(spark, output_dir, num_rows, pressure_fn):
    """Write seven hours of data with varying non-pressure measures and weather rows skewed to the first hour."""
    traffic = [
        make_traffic_row(
            h, date_time=at(h), vehicle_count=h, avg_speed_kmh=9.0 + h, accident_count=h
        )
        for h in range(7)
    ]
    data_dir = write_tables(output_dir, raw_traffic=traffic)
    hour = expr("if(id < 7, id, 0)")
    columns = {name: lit(value) for name, value in make_weather_row(0).items()}
    columns |= dict.fromkeys(WEATHER.measure_names, 20 + hour) | {
        "row_seq": col("id"),
        "date_time": format_string("2024-01-15 %02d:00:00", hour),
        "visibility_m": 100 + hour,
        "rain_mm": col("id") / num_rows,
        "air_pressure_hpa": pressure_fn(hour),
    }
    weather_df = spark.range(num_rows).withColumns(columns).drop("id")
    weather_df.write.mode("overwrite").parquet(f"{data_dir}/raw_weather.parquet")
    return data_dir


def get_pressure_correlations(spark, data_dir):
    rows = weather_traffic_correlations(spark, data_dir).collect()
    return [
        row.correlation for row in rows if row.weather_measure == "air_pressure_hpa"
    ]


def test_constant_measure_has_null_correlation_on_large_input(spark, tmp_path):
    data_dir = write_pressure_tables(spark, tmp_path, 2_000_000, lambda _: lit(1013.37))
    assert get_pressure_correlations(spark, data_dir) == [None] * 3
    assert weather_traffic_factors(spark, data_dir).isEmpty()


def test_measure_with_tiny_variance_still_correlates(spark, tmp_path):
    data_dir = write_pressure_tables(
        spark, tmp_path, 2000, lambda hour: 1013.37 + hour * 2**-36
    )
    assert get_pressure_correlations(spark, data_dir) == pytest.approx([1] * 3)


def test_uncapped_poisson_tail_is_truncated_below_double_precision():
    num_terms = len(poisson_probabilities(2))
    tail_probability = math.fsum(
        math.exp(-2) * 2**k / math.factorial(k) for k in range(num_terms, 99)
    )
    assert num_terms > 15 and tail_probability < 2**-53
    assert len(poisson_probabilities(1, most=10)) == 10
