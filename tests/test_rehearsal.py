"""Test that synthetic feeds and injected faults have the specified rates and are deterministic."""

import math

import pytest
from pyspark.sql.functions import desc, lit

from roadlake import TRAFFIC, WEATHER
from roadlake.functions.draws import KeyedRandom
from roadlake.operators import faults
from roadlake.plans import rehearsal
from roadlake.plans.sql_parts import TIME_FORMATS
from roadlake.sources.inputs import read_feed
from roadlake.sources.synthetic import (
    AREA_WEIGHTS,
    VISIBILITY_WORDS,
    generate_traffic,
)
from tests.support import (
    assert_same_rows,
    collect_dicts,
    make_weather_row,
    write_tables,
)


def assert_rate(outcomes, probability):
    outcomes = list(outcomes)
    expected = len(outcomes) * probability
    assert abs(sum(outcomes) - expected) <= 5 * math.sqrt(expected) + 2


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def beside_input(request, spark):
    """Return a function that runs a job and pairs each output row with its raw input row."""
    data_dir = request.getfixturevalue(request.param)

    def run_and_pair_rows(job, feed):
        raw_by_seq = {
            row["row_seq"]: row
            for row in collect_dicts(read_feed(spark, data_dir, feed))
        }
        pairs = [
            (row, raw_by_seq.pop(row["row_seq"]))
            for row in collect_dicts(job(spark, data_dir))
        ]
        assert not raw_by_seq
        return pairs

    return run_and_pair_rows


def test_inject_nulls(beside_input):
    pairs = beside_input(rehearsal.inject_nulls, TRAFFIC)
    assert_rate((new["hit"] for new, _ in pairs), 0.02)
    assert_rate((new["hit"] for new, _ in pairs if new["area"] == "Camden"), 0.02)
    for new, old in pairs:
        assert new["vehicle_count"] == (None if new["hit"] else old["vehicle_count"])


def test_inject_outliers(beside_input):
    pairs = beside_input(rehearsal.inject_outliers, WEATHER)
    assert_rate((new["humidity_hit"] for new, _ in pairs), 0.005)
    assert_rate((new["wind_hit"] for new, _ in pairs), 0.002)
    for new, old in pairs:
        wind_speed = new["wind_speed_kmh"]
        assert new["humidity"] in (
            (-10, 150) if new["humidity_hit"] else (old["humidity"],)
        )
        if new["wind_hit"]:
            assert 200 <= wind_speed <= 250 and wind_speed == round(wind_speed, 2)
        else:
            assert repr(wind_speed) == repr(old["wind_speed_kmh"])


def test_inject_tokens(beside_input):
    pairs = beside_input(rehearsal.inject_tokens, TRAFFIC)
    for token in VISIBILITY_WORDS:
        assert_rate((new["visibility_text"] == token for new, _ in pairs), 0.0025)
    for new, old in pairs:
        original_text = (
            None if old["visibility_m"] is None else str(old["visibility_m"])
        )
        assert new["visibility_text"] in (
            VISIBILITY_WORDS if new["hit"] else [original_text]
        )


def test_inject_time_formats(beside_input):
    pairs = beside_input(rehearsal.inject_time_formats, WEATHER)
    for format_name, rate in {
        "iso_minutes": 0.10,
        "day_first": 0.09,
        "canonical": 0.81,
    }.items():
        assert_rate(
            (new["layout"] == format_name for new, _ in pairs if new["reading_time"]),
            rate,
        )
    for new, old in pairs:
        if timestamp := new["reading_time"]:
            pattern = TIME_FORMATS[new["layout"]].replace("%Y", f"{timestamp.year:04}")
            assert new["date_time"] == timestamp.strftime(pattern)
        else:
            assert (new["layout"], new["date_time"]) == ("none", old["date_time"])


def test_inject_id_reuse(beside_input):
    pairs = beside_input(rehearsal.inject_id_reuse, WEATHER)
    id_pool = sorted({old["weather_id"] for _, old in pairs} - {None, -1})[:1000]
    assert_rate((new["hit"] for new, _ in pairs), 0.1)
    assert_rate(
        (
            new["weather_id"] < id_pool[len(id_pool) // 2]
            for new, _ in pairs
            if new["hit"]
        ),
        0.5,
    )
    for new, old in pairs:
        assert new["weather_id"] in (id_pool if new["hit"] else [old["weather_id"]])


def test_inject_id_reuse_is_noop_without_valid_ids(spark, tmp_path):
    rows = [make_weather_row(n, weather_id=[None, -1][n % 2]) for n in range(200)]
    result_df = rehearsal.inject_id_reuse(
        spark, write_tables(tmp_path, raw_weather=rows)
    )
    assert [row.hit for row in result_df.collect()] == [False] * 200


def test_keyed_random_depends_on_seed_not_partitioning(spark):
    def get_injected_ids(df, seed):
        injected_df = faults.inject_nulls(
            df, "x", 0.5, KeyedRandom(seed, key="id"), flag="hit"
        )
        return {row.id for row in injected_df.where("hit").collect()}

    df = spark.range(4000).withColumn("x", lit(1))
    baseline_ids = get_injected_ids(df, 1)
    assert baseline_ids == get_injected_ids(
        df.repartition(7).sortWithinPartitions(desc("id")), 1
    )
    common_ids = baseline_ids & get_injected_ids(df, 2)
    assert_rate((n in common_ids for n in range(4000)), 0.25)


def test_synthetic_traffic_has_expected_distributions(spark):
    pdf = generate_traffic(spark, 20_000, seed=5).toArrow().to_pandas()
    vehicle_count = pdf.vehicle_count
    speed = pdf.avg_speed_kmh
    for area, weight in AREA_WEIGHTS.items():
        assert_rate(pdf.area == area, weight * 0.98)
    assert_rate(speed < 0, 0.005)
    assert speed[vehicle_count > 3000].max() <= 30
    assert set(pdf.congestion_level[vehicle_count > 4500].dropna()) == {"High"}
    is_high_risk = (vehicle_count > 4000) | (speed < 10)
    assert_rate(pdf.accident_count[is_high_risk].dropna() == 0, math.exp(-2))
    assert_rate(pdf.accident_count[~is_high_risk].dropna() == 0, math.exp(-1))


@pytest.mark.parametrize(
    ("job", "feed"),
    [(rehearsal.synth_traffic, TRAFFIC), (rehearsal.synth_weather, WEATHER)],
)
def test_synthetic_feeds_are_deterministic_and_match_raw_schema_and_count(
    spark, awkward_dir, job, feed
):
    raw_df = read_feed(spark, awkward_dir, feed)
    synthetic_df = job(spark, awkward_dir)
    assert (synthetic_df.dtypes, synthetic_df.count()) == (
        raw_df.dtypes,
        raw_df.count(),
    )
    assert_same_rows(
        collect_dicts(synthetic_df), collect_dicts(job(spark, awkward_dir))
    )
