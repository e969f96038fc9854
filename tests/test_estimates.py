"""Test that approximate aggregations stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from roadlake.plans import estimates
from roadlake.plans.combined_sql import COMBINED_ANALYSIS
from roadlake.plans.estimates_sql import DISTINCT_IDS_BY_PERIOD
from tests.support import (
    assert_same_rows,
    get_finite_values,
    collect_dicts,
    run_sql,
    make_traffic_row,
    make_weather_row,
    write_tables,
)


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a few hours of data with cardinality high enough that the sketches are no longer exact."""
    times = [f"2024-01-1{day} 0{hour}:00:00" for day in (5, 6) for hour in (7, 8, 9)]
    traffic = [
        make_traffic_row(
            n,
            traffic_id=n // 2,
            date_time=times[n % 6],
            vehicle_count=n * 7919 % 60_013,
        )
        for n in range(60_000)
    ]
    weather = [make_weather_row(n, date_time=time) for n, time in enumerate(times[1:])]
    output_dir = tmp_path_factory.mktemp("crowded")
    return write_tables(output_dir, raw_traffic=traffic, raw_weather=weather)


@pytest.fixture(params=["awkward_dir", "crowded_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_estimates(df, sql, data_dir, key_columns, approx_columns):
    def index_by_key(rows):
        return {tuple(row[key] for key in key_columns): row for row in rows}

    actual = index_by_key(collect_dicts(df))
    expected = index_by_key(run_sql(sql, data_dir).to_pylist())
    assert actual.keys() == expected.keys()
    for key in expected:
        for column in approx_columns:
            estimate = actual[key].pop(column)
            exact = expected[key].pop(column)
            assert abs(estimate - exact) <= max(2, 0.05 * exact) and (
                estimate == 0
            ) == (exact == 0)
    assert_same_rows(actual.values(), expected.values())


def test_approx_distinct_ids_within_error_bound(spark, data_dir):
    result_df = estimates.approx_distinct_ids(spark, data_dir)
    assert_estimates(
        result_df,
        DISTINCT_IDS_BY_PERIOD,
        data_dir,
        ["area", "period"],
        ["distinct_ids"],
    )


def test_approx_quantiles_within_rank_error_bound(spark, data_dir):
    quantiles_df = estimates.approx_measure_quantiles(spark, data_dir)
    values_by_column = get_finite_values(data_dir)
    assert quantiles_df.count() == 50
    for row in quantiles_df.collect():
        values = values_by_column[row.feed, row.column_name]
        quantile = row.rank_percent / 100
        assert row.value_count == len(values)
        assert row.estimate in (values or [None])
        assert bisect_left(values, row.estimate) <= (quantile + 0.001) * len(values) + 1
        assert (
            bisect_right(values, row.estimate) >= (quantile - 0.001) * len(values) - 1
        )
