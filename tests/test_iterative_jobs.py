"""Test iterative jobs against single-machine reference implementations."""

import statistics

import numpy as np
import pytest

from roadlake import WEATHER
from roadlake.models.regimes import weather_regimes
from roadlake.plans.bounds import propose_clip_bounds
from roadlake.plans.identity import linked_reading_groups
from roadlake.plans.silver_sql import CLEAN_WEATHER
from tests.support import (
    assert_same_rows,
    get_finite_values,
    run_sql,
    make_weather_row,
    write_tables,
)


@pytest.fixture(scope="module")
def extreme_dir(tmp_path_factory):
    """Write measures that overflow when squared, lose variance to rounding, or never converge."""
    weather_rows = [
        make_weather_row(
            n,
            temperature_c=[1.7e308, -1e200, 900.0][n] if n < 3 else n % 7,
            air_pressure_hpa=1e12 + (50 if n == 0 else n % 3),
            rain_mm=10.0**n if n < 30 else 0.0,
            wind_speed_kmh=1e-200 * (1000 if n == 0 else n % 5),
        )
        for n in range(200)
    ]
    return write_tables(tmp_path_factory.mktemp("extreme"), raw_weather=weather_rows)


def reference_sigma_clip(values):
    retained, iterations = values, 0
    while retained and iterations < 20:
        mean, stddev = statistics.mean(retained), statistics.pstdev(retained)
        inliers = [value for value in retained if abs(value - mean) <= 4 * stddev]
        if inliers == retained:
            break
        retained, iterations = inliers, iterations + 1
    bounds = min(retained, default=None), max(retained, default=None)
    return iterations, len(retained), len(values) - len(retained), *bounds


@pytest.mark.parametrize("tables", ["awkward_dir", "extreme_dir"])
def test_clip_bounds_match_reference_sigma_clip(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    actual = {
        row[:2]: row[2:] for row in propose_clip_bounds(spark, data_dir).collect()
    }
    assert actual == {
        key: reference_sigma_clip(values)
        for key, values in get_finite_values(data_dir).items()
    }


def test_clip_bounds_retain_value_at_exactly_four_sigma(spark, tmp_path):
    boundary_values = {
        "temperature_c": 0.3,
        "humidity": 7,
        "rain_mm": 9.1,
        "wind_speed_kmh": 77.7,
    }
    rows = [
        make_weather_row(0, **boundary_values),
        *(make_weather_row(n) for n in range(1, 17)),
    ]
    bounds_df = propose_clip_bounds(spark, write_tables(tmp_path, raw_weather=rows))
    assert {row.discarded_count for row in bounds_df.collect()} == {0}


def test_weather_regimes_match_reference_kmeans(spark, awkward_dir):
    weather_pdf = run_sql(CLEAN_WEATHER, awkward_dir).to_pandas()
    values = weather_pdf[WEATHER.measure_names].to_numpy()
    labels = weather_pdf.weather_condition.to_numpy()
    points = (values - values.mean(axis=0)) / values.std(axis=0)
    regime_names, assignments, centroids = np.unique(labels), labels, {}
    for _ in range(10):
        centroids |= {
            name: points[assignments == name].mean(axis=0) for name in set(assignments)
        }
        distances = [
            np.linalg.norm(points - centroids[name], axis=1) for name in regime_names
        ]
        assignments = regime_names[np.argmin(distances, axis=0)]
    expected = [
        (
            name,
            int(mask.sum()),
            int((labels[mask] == name).sum()),
            *values[mask].mean(axis=0).tolist(),
        )
        for name in regime_names
        for mask in [assignments == name]
    ]
    assert_same_rows(weather_regimes(spark, awkward_dir).collect(), expected)


def test_weather_regimes_include_empty_clusters(spark, tmp_path):
    rows = [
        make_weather_row(1, humidity=None),
        make_weather_row(2, humidity=None, weather_condition="Fog"),
    ]
    assert sorted(
        weather_regimes(spark, write_tables(tmp_path, raw_weather=rows)).collect()
    ) == [
        ("Fog", 2, 1, 10.0, None, 1.0, 10.0, 4000.0, 1010.0),
        ("Rain", 0, 0, *[None] * 6),
    ]
