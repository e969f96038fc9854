import math
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from roadlake.functions.labels import (
    congestion_level,
    replace_invalid_label,
    replace_values,
)
from roadlake.functions.numbers import (
    clip,
    finite,
    round_measure,
    to_integer,
    to_number,
)
from roadlake.functions.text import respell, strip, title_case
from roadlake.functions.times import (
    format_timestamp,
    parse_timestamp,
    season,
    time_bucket,
)
from roadlake.sources.inputs import create_small_df

# This wall-clock time does not exist in the session's time zone.
DST_GAP_TIME = datetime(2024, 3, 31, 1, 30, 59)


@pytest.fixture
def check(spark):
    def assert_column_results(column_fn, data_type, cases):
        df = create_small_df(spark, [(value,) for value in cases], f"x {data_type}")
        results = [result for (result,) in df.select(column_fn(col("x"))).collect()]
        assert dict(zip(cases, results)) == cases

    return assert_column_results


def test_strip_removes_leading_and_trailing_whitespace(check):
    cases = {
        "\u00a0\t a b\r\n\u3000": "a b",
        "  ": "",
        "\u200bx": "\u200bx",
        None: None,
    }
    check(strip, "string", cases)


def test_title_case_matches_python_title(check):
    texts = [
        "oxmere-on-SEA",
        "st orrin's gate",
        "éscombe  fields",
        "zone 4b",
        "a\nb",
        " x ",
        "",
    ]
    check(title_case, "string", {text: text.title() for text in texts})


@pytest.mark.parametrize("common", [(), ("Rain", "fog")])
def test_respell_gives_same_result_with_and_without_fast_path(check, common):
    cases = {
        "Rain": "Rain",
        "fog": "Fog",
        " RAIN\t": "Rain",
        "Rain\n": "Rain",
        None: None,
    }
    check(lambda text: respell(text, common), "string", cases)


def test_to_number_parses_only_plain_numeric_strings(check):
    valid = {"+7": 7, "12.": 12, ".5": 0.5, "3e2": 300, "\u00a0-1.5E-1\t": -0.15}
    invalid = [
        "nan",
        "inf",
        "Infinity",
        "12d",
        "7f",
        "1,200",
        "0x10",
        "٣",
        ".",
        "e5",
        "1e",
        "",
        None,
    ]
    check(to_number, "string", valid | dict.fromkeys(invalid) | {"1e999": math.inf})


def test_to_integer_preserves_precision(check):
    cases = {
        "1152921504616863661.0": 1152921504616863661,
        "1.152921504616863661e18": 1152921504616863661,
        "-9223372036854775808.9": -(2**63),
        "9223372036854775808": None,
        "0.99999999999999999999999": 0,
        "0000000000000000000000012": 12,
        " +7 ": 7,
        "-12.7": -12,
        "-.5": 0,
        "0.05e2": 5,
        "3e2": 300,
        "0e999": 0,
        "1e-99999999999": 0,
        "1e99999999999": None,
        "12d": None,
        "": None,
        None: None,
    }
    check(to_integer, "string", cases)


def test_clip_applies_bounds_and_preserves_null(check):
    cases = {None: None, -math.inf: 3, 3.0: 3, 50.5: 50.5, math.inf: 120}
    check(lambda number: clip(number, 3, 120), "double", cases)
    check(lambda number: clip(number, None, 120), "double", {-5.0: -5, 121.0: 120})


def test_finite_replaces_nan_and_infinity_with_null(check):
    check(finite, "double", {math.nan: None, -math.inf: None, 1e308: 1e308})


def test_round_measure_rounds_half_away_from_zero(check):
    cases = {
        1.005: 1.01,
        -2.675: -2.68,
        0.124999999999999: 0.13,
        0.124999: 0.12,
        None: None,
    }
    check(round_measure, "double", cases)


def test_parse_timestamp_is_strict(check):
    valid = {
        "2024-03-31 01:30:59": DST_GAP_TIME,
        "05/03/2024 10:11": datetime(2024, 3, 5, 10, 11),
        "2024-02-29T23:59": datetime(2024, 2, 29, 23, 59),
        "0001-01-01T00:00:01": datetime(1, 1, 1, 0, 0, 1),
    }
    invalid = [
        "2023-02-29 10:00:00",
        "0000-01-01 00:00:00",
        "2024-03-05 10:11:60",
        "2024-03-05T24:00",
        "2024-03-05 10:11",
        "2024-03-05 10:11:12.5",
        "2024-03-05 10:11:12\n",
        "03/13/2024 10:11",
        "２０２４-03-05T10:11",
        "2024-03-05",
    ]
    check(parse_timestamp, "string", valid | dict.fromkeys(invalid))
    check(
        lambda text: parse_timestamp(text, ["canonical"]),
        "string",
        {"05/03/2024 10:11": None},
    )


@pytest.mark.parametrize(
    ("layout", "text"),
    [
        ("canonical", "2024-03-31 01:30:59"),
        ("day_first", "31/03/2024 01:30"),
        ("iso_minutes", "2024-03-31T01:30"),
        ("iso_seconds", "2024-03-31T01:30:59"),
    ],
)
def test_format_timestamp_truncates_instead_of_rounding(check, layout, text):
    cases = {DST_GAP_TIME.replace(microsecond=999_999): text, None: None}
    check(lambda timestamp: format_timestamp(timestamp, layout), "timestamp_ntz", cases)


@pytest.mark.parametrize(
    ("unit", "start"), [("hour", (3, 31, 1)), ("day", (3, 31)), ("month", (3, 1))]
)
def test_time_bucket_ignores_daylight_saving(check, unit, start):
    cases = {DST_GAP_TIME: datetime(2024, *start)}
    check(lambda timestamp: time_bucket(timestamp, unit), "timestamp_ntz", cases)


def test_season_is_derived_from_month(check):
    seasons = "Winter Winter Spring Spring Spring Summer Summer Summer Autumn Autumn Autumn Winter"
    cases = {
        datetime(2024, month, 1): name
        for month, name in enumerate(seasons.split(), start=1)
    }
    cases |= {datetime(2024, 2, 29, 23, 59, 59): "Winter", None: None}
    check(season, "timestamp_ntz", cases)


def test_congestion_thresholds_are_strict_and_ignore_missing_values(check):
    speed_cases = {
        60.0: "Medium",
        math.inf: "Low",
        14.9: "High",
        math.nan: "Medium",
        None: "Medium",
    }
    check(lambda speed: congestion_level(lit(999), speed), "double", speed_cases)
    volume_cases = {
        999: "Low",
        1000: "Medium",
        4500: "Medium",
        4501: "High",
        None: "Medium",
    }
    check(
        lambda vehicle_count: congestion_level(vehicle_count, lit(61.0)),
        "bigint",
        volume_cases,
    )


def test_label_replacement_uses_exact_matching(check):
    cases = {"Dry": "Dry", "dry": "Wet", None: "Wet"}
    check(lambda label: replace_invalid_label(label, ["Dry"], "Wet"), "string", cases)
    cases = {"Mist": "Fog", "Misty": "Misty", None: None}
    check(lambda label: replace_values(label, {"Mist": "Fog"}), "string", cases)
