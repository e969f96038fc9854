"""Evaluate models on held-out days or against NumPy reference fits."""

import random
from datetime import datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from roadlake.feeds import CONGESTION_LEVELS, WEATHER_CONDITIONS
from roadlake.models.correlations import weather_traffic_factors
from roadlake.models.forecast import forecast_hourly_volume
from roadlake.models.labels import predict_congestion_level, predict_weather_condition
from roadlake.models.plausibility import implausible_reading_scores
from roadlake.models.regressions import accident_rate_model, predict_speed
from roadlake.plans.enrichment import TRAFFIC_FLOW_MEASURES, HOURLY_MEASURES
from roadlake.plans.enrichment_sql import TRAFFIC_WITH_HOURLY_WEATHER
from roadlake.plans.silver_sql import CLEAN_TRAFFIC
from tests.support import assert_same_rows, run_sql, make_traffic_row, write_tables


def to_pandas_df(df):
    return df.toArrow().to_pandas()


@pytest.mark.parametrize(
    ("job", "gain"),
    [(predict_congestion_level, 0.12), (predict_weather_condition, 0.15)],
)
def test_classifiers_beat_majority_class_baseline(spark, sample_dir, job, gain):
    pdf = to_pandas_df(job(spark, sample_dir))
    test_pdf = pdf[pdf.role == "test"]
    majority_label = pdf.label[pdf.role == "train"].mode()[0]
    assert (test_pdf.predicted == test_pdf.label).mean() >= (
        test_pdf.label == majority_label
    ).mean() + gain


def test_speed_model_beats_median_baseline(spark, sample_dir):
    pdf = to_pandas_df(predict_speed(spark, sample_dir))
    test_pdf = pdf[pdf.role == "test"]
    median = pdf.label[pdf.role == "train"].median()
    assert (test_pdf.predicted - test_pdf.label).abs().mean() <= 0.6 * (
        test_pdf.label - median
    ).abs().mean()


def test_every_edge_case_row_gets_valid_prediction(spark, awkward_dir):
    congestion_pdf = to_pandas_df(predict_congestion_level(spark, awkward_dir))
    assert len(congestion_pdf) == len(run_sql(CLEAN_TRAFFIC, awkward_dir))
    assert congestion_pdf.predicted.isin(CONGESTION_LEVELS).all()
    assert (congestion_pdf.label.isna() == (congestion_pdf.role == "fill")).all()
    conditions_pdf = to_pandas_df(predict_weather_condition(spark, awkward_dir))
    assert conditions_pdf.predicted.isin(WEATHER_CONDITIONS).all()
    assert (
        to_pandas_df(predict_speed(spark, awkward_dir)).predicted.between(3, 120).all()
    )


@pytest.mark.parametrize(
    ("job", "learnt", "fallback"),
    [(predict_congestion_level, "Low", "Medium"), (predict_speed, 50.0, None)],
)
def test_held_out_days_do_not_leak_into_training(
    spark, tmp_path, job, learnt, fallback
):
    congested_values = {
        "date_time": "2024-01-20 08:00:00",
        "congestion_level": "High",
        "avg_speed_kmh": 5.0,
    }
    held_out_rows = [
        make_traffic_row(n, vehicle_count=n, **congested_values) for n in range(1, 9)
    ]
    train_row = make_traffic_row(0, date_time="2024-01-21 08:00:00")
    for rows, expected in ([train_row, *held_out_rows], learnt), (
        held_out_rows,
        fallback,
    ):
        result_df = job(
            spark, write_tables(tmp_path / str(len(rows)), raw_traffic=rows)
        )
        assert_same_rows(
            result_df.select("predicted").collect(), [(expected,)] * len(rows)
        )


def test_accident_model_matches_maximum_likelihood_fit(spark, awkward_dir):
    sql = f"""
        SELECT r.accident_count, 1 AS intercept, t.vehicle_count / 1000 AS vehicles,
            t.avg_speed_kmh / 10 AS speed, t.road_condition = 'Wet' AS wet,
            t.road_condition = 'Snowy' AS snowy, t.road_condition = 'Damaged' AS damaged
        FROM ({CLEAN_TRAFFIC}) t JOIN raw_traffic r USING (row_seq)
        WHERE r.accident_count BETWEEN 0 AND 20
    """
    features_pdf = run_sql(sql, awkward_dir).to_pandas().astype(float)
    y = features_pdf.pop("accident_count").to_numpy()
    x = features_pdf.to_numpy()
    coefficients = np.zeros(6)
    for _ in range(30):
        rates = np.exp(x @ coefficients)
        coefficients += np.linalg.solve(x.T @ (x * rates[:, None]), x.T @ (y - rates))
    fitted_pdf = (
        to_pandas_df(accident_rate_model(spark, awkward_dir))
        .set_index("term")
        .loc[features_pdf.columns]
    )
    np.testing.assert_allclose(fitted_pdf.rate_ratio, np.exp(coefficients), rtol=1e-8)
    assert set(fitted_pdf.readings) == {len(x)}


@pytest.mark.parametrize("accidents", [0, 1])
def test_accident_model_handles_rank_deficient_data(spark, tmp_path, accidents):
    data_dir = write_tables(
        tmp_path, raw_traffic=[make_traffic_row(1, accident_count=accidents)]
    )
    assert [row.readings for row in accident_rate_model(spark, data_dir).collect()] == [
        1
    ] * 6


def test_factors_match_leading_eigenvectors(spark, awkward_dir, hollow_dir):
    measures = [*TRAFFIC_FLOW_MEASURES, *HOURLY_MEASURES]
    measures_pdf = (
        run_sql(TRAFFIC_WITH_HOURLY_WEATHER, awkward_dir).to_pandas()[measures].dropna()
    )
    _, eigenvalues, eigenvectors = np.linalg.svd(measures_pdf.corr())
    expected = [
        (
            factor + 1,
            measure,
            float(loading * np.sign(max(eigenvector, key=abs))),
            eigenvalue / 9,
        )
        for factor, (eigenvector, eigenvalue) in enumerate(
            zip(eigenvectors[:3], eigenvalues.tolist())
        )
        for measure, loading in zip(measures, eigenvector)
    ]
    assert_same_rows(weather_traffic_factors(spark, awkward_dir).collect(), expected)
    assert weather_traffic_factors(spark, hollow_dir).isEmpty()


def test_forecast_beats_area_mean_baseline(spark, sample_dir):
    pdf = to_pandas_df(forecast_hourly_volume(spark, sample_dir))
    traffic_pdf = run_sql(CLEAN_TRAFFIC, sample_dir).to_pandas()
    area_means = (
        traffic_pdf[traffic_pdf.date_time < pdf.hour_start.min()]
        .groupby("area")
        .vehicle_count.mean()
    )
    forecast_error = pdf.forecast - pdf.actual
    baseline_error = pdf.area.map(area_means) - pdf.actual
    assert forecast_error.abs().mean() <= 0.75 * baseline_error.abs().mean()


def test_forecast_covers_every_hour_without_lookahead(spark, tmp_path):
    traffic_rows = [
        make_traffic_row(1, date_time="2024-03-20 23:59:59", vehicle_count=700),
        make_traffic_row(2, date_time="2024-03-21 00:00:00", vehicle_count=5),
        make_traffic_row(3, date_time="2024-04-03 09:00:00", area="Chelsea"),
    ]
    result_df = forecast_hourly_volume(
        spark, write_tables(tmp_path, raw_traffic=traffic_rows)
    )
    expected = [
        (
            "Camden",
            datetime(2024, 3, 21) + timedelta(hours=hour),
            None if hour else 5.0,
            700.0,
        )
        for hour in range(336)
    ]
    assert_same_rows(result_df.collect(), expected)


def test_injected_anomalies_are_flagged(spark, sample_dir, tmp_path):
    # Give a few heavy-traffic readings a speed that is within bounds but implausible for the volume.
    tables = {
        name: pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        for name in ("raw_traffic", "raw_weather")
    }
    dry_road_rows = [
        row for row in tables["raw_traffic"] if row["road_condition"] == "Dry"
    ]
    high_volume_rows = [
        row for row in dry_road_rows if 3000 < (row["vehicle_count"] or 0) < 4500
    ]
    anomalous_rows = random.Random(4).sample(high_volume_rows, 12)
    for i, row in enumerate(anomalous_rows):
        row["avg_speed_kmh"] = 75.0 + 4 * i

    scores_pdf = to_pandas_df(
        implausible_reading_scores(spark, write_tables(tmp_path, **tables))
    )
    is_injected = scores_pdf.row_seq.isin([row["row_seq"] for row in anomalous_rows])
    assert scores_pdf.implausible[is_injected].mean() >= 0.8
    assert scores_pdf.main_reason[is_injected].mode()[0] == "speed_for_volume"
    assert scores_pdf.implausible[~is_injected].mean() < 0.03
    assert scores_pdf.score[is_injected].median() > scores_pdf.score[
        ~is_injected
    ].quantile(0.9)


def test_every_edge_case_row_gets_anomaly_score(spark, awkward_dir):
    scores_pdf = to_pandas_df(implausible_reading_scores(spark, awkward_dir))
    assert sorted(scores_pdf.row_seq) == sorted(
        run_sql(CLEAN_TRAFFIC, awkward_dir)[0].to_pylist()
    )
    assert scores_pdf.score.between(0, 100).all()
