"""Tests for model accuracy on held-out data, model invariants and data leakage."""

import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import expr

from hailmark.definitions import load_sql_definition
from hailmark.models import queries
from hailmark.models.eta import train_eta_model, train_promise_model
from hailmark.models.forecast import forecast_demand
from hailmark.models.latent_demand import estimate_requests
from hailmark.operators import fixed_effects
from hailmark.sources.tables import read_trips
from hailmark.trips import filter_valid_waits
from hailmark.waits.comparison import compute_adjusted_waits
from hailmark.waits.monthly import build_training_rows
from hailmark.waits.queries import adjusted_company_wait
from tests.support import (
    create_decoded_trips_df,
    reference_decoded_trips,
    collect_sorted_rows,
    run_sql,
    make_trip,
    write_tables,
)

VALID_WAIT_SECONDS_FILTER = "wait_sec BETWEEN 0 AND 3600"
VALID_WAIT_MINUTES_FILTER = "trip_wait_min BETWEEN 0 AND 60"


def test_eta_model_outperforms_training_mean(spark, sample_dir):
    train_rows = reference_decoded_trips(
        sample_dir, f"{VALID_WAIT_MINUTES_FILTER} AND trip_date < '2023-06-01'"
    )
    train_mean = np.mean([row.trip_wait_min for row in train_rows])
    scored_pdf = queries.eta_model(spark, sample_dir).toPandas()

    def sum_squared_errors(prediction):
        return ((scored_pdf.actual_wait_min - prediction) ** 2 * scored_pdf.trips).sum()

    assert sum_squared_errors(
        scored_pdf.predicted_wait_min
    ) <= 0.85 * sum_squared_errors(train_mean)


def test_eta_upper_bound_has_90_percent_coverage_and_outperforms_constant_baseline(
    spark, sample_dir
):
    train_rows = reference_decoded_trips(
        sample_dir, f"{VALID_WAIT_SECONDS_FILTER} AND day(trip_date) <= 24"
    )
    baseline_p90 = np.percentile([row.wait_sec for row in train_rows], 90)
    scored_pdf = queries.eta_upper_bound_model(spark, sample_dir).toPandas()

    def pinball_loss(prediction):
        residuals = scored_pdf.wait_sec - prediction
        return np.maximum(0.9 * residuals, -0.1 * residuals).sum()

    assert len(scored_pdf) == len(
        reference_decoded_trips(
            sample_dir, f"{VALID_WAIT_SECONDS_FILTER} AND day(trip_date) > 24"
        )
    )
    assert scored_pdf.p90_sec.between(0, 3600).all()
    assert 0.86 <= (scored_pdf.wait_sec <= scored_pdf.p90_sec).mean() <= 0.94
    assert pinball_loss(scored_pdf.p90_sec) < pinball_loss(baseline_p90)


@pytest.mark.parametrize("waits", [[], [0], [0, 0], [120], [3600, 3600]])
def test_models_handle_empty_and_tiny_training_sets(spark, waits):
    train_df = create_decoded_trips_df(spark, [make_trip(wait=wait) for wait in waits])
    test_df = create_decoded_trips_df(
        spark, [make_trip("2031-01-01", hvfhs_license_num=None, pulocationid=None)]
    )
    eta = (
        train_eta_model(build_training_rows(train_df))
        .transform(test_df)
        .first()
        .predicted_wait_min
    )
    upper_bound_model = train_promise_model(filter_valid_waits(train_df))
    upper_bound = upper_bound_model.transform(test_df).first().promise_sec
    if waits:
        assert eta == pytest.approx(waits[0] / 60, abs=0.01)
        assert upper_bound == pytest.approx(waits[0], rel=0.002, abs=0.01)
        assert eta <= 60 and upper_bound <= 3600
    else:
        assert eta is None and upper_bound is None


def test_eta_model_fits_separate_factors_for_edge_case_zone_ids(spark):
    wait_by_zone = {0: 1, 5: 2, 1023: 6, 1024: 8, -7: 10, 2**32 + 5: 12, None: 14}
    train_trips = [
        make_trip(wait=60 * wait, pulocationid=zone)
        for zone, wait in wait_by_zone.items()
    ] * 200
    model = train_eta_model(
        build_training_rows(create_decoded_trips_df(spark, train_trips))
    )
    wait_by_zone |= dict.fromkeys(
        [-1, 3, 2000, 2**32], np.mean(list(wait_by_zone.values()))
    )
    predictions_df = model.transform(
        create_decoded_trips_df(
            spark, [make_trip(pulocationid=zone) for zone in wait_by_zone]
        )
    )
    assert dict(
        predictions_df.select("pu_id", model.output).collect()
    ) == pytest.approx(wait_by_zone, abs=0.05)


def test_models_fit_high_cardinality_skewed_zones(spark):
    trips_df = spark.range(400_000).selectExpr(
        "'Uber' AS company",
        "if(id < 120000, id % 3000, 3000) AS pu_id",
        "if(id < 120000, id div 3000, 0) AS do_id",
        "DATE'2023-05-01' AS trip_date",
        "TIMESTAMP_NTZ'2023-05-01' AS request_ts",
        "double(2 + pu_id % 19) AS wait_min",
        "bigint(60 * wait_min) AS wait_sec",
    )
    predictions_df = train_promise_model(trips_df).transform(
        train_eta_model(trips_df).transform(trips_df)
    )
    error_exprs = (
        "max(abs(predicted_wait_min - wait_min))",
        "max(abs(promise_sec - wait_sec)) / 60",
    )
    assert max(predictions_df.selectExpr(*error_exprs).first()) < 0.3


def test_future_eta_favors_recent_months_and_ignores_outlier_timestamps(spark):
    days = [date(2022, 1, 1) + timedelta(offset) for offset in range(181)]
    train_trips = [
        make_trip(str(day), 120 if day.month < 5 else 600) for day in days
    ] * 40
    train_df = build_training_rows(
        create_decoded_trips_df(spark, [*train_trips, make_trip("2090-01-01", 0)])
    )
    test_df = create_decoded_trips_df(
        spark, [make_trip("2022-02-01"), make_trip("2022-07-01")]
    )
    past, future = (
        train_eta_model(train_df).transform(test_df).orderBy("trip_date").collect()
    )
    assert past.predicted_wait_min == pytest.approx(2, abs=0.1)
    # On a log scale, half of the increase over the 4.7-minute mean is treated as seasonal,
    # and half of the remainder carries forward.
    assert future.predicted_wait_min == pytest.approx(4.7 * (10 / 4.7) ** 0.25, abs=0.3)


def test_scorecard_compares_model_to_mean_baseline_on_held_out_trips(spark, tmp_path):
    train_trips = [make_trip("2023-05-01", wait=240)] * 3
    test_trips = [make_trip("2023-06-01", wait) for wait in (60, 480, None, -600, 9000)]
    test_trips.append(
        make_trip("2023-07-01", 120, hvfhs_license_num=None, pulocationid=None)
    )
    scorecard_df = queries.eta_model_scorecard(
        spark, write_tables(tmp_path, trips=train_trips + test_trips)
    )
    assert collect_sorted_rows(scorecard_df) == [
        pytest.approx((None, "202307", 1, 2, 2, 2, 0), abs=1e-3),
        pytest.approx(("Uber", "202306", 2, -0.5, 12.5**0.5, 12.5**0.5, 0), abs=1e-3),
    ]


def test_trained_model_outperforms_baseline(spark, sample_dir):
    scorecard_pdf = queries.eta_model_scorecard(spark, sample_dir).toPandas()
    squared_errors = (
        (scorecard_pdf[["rmse_min", "baseline_rmse_min"]] ** 2)
        .mul(scorecard_pdf.trips, axis=0)
        .sum()
    )
    assert squared_errors.rmse_min < squared_errors.baseline_rmse_min
    assert list(scorecard_pdf.skill_pct > 0) == list(
        scorecard_pdf.rmse_min < scorecard_pdf.baseline_rmse_min
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample_dir):
    forecast_pdf = queries.zone_demand_forecast(spark, sample_dir).toPandas()
    squared_errors = (
        forecast_pdf[["forecast_trips", "naive_trips"]].sub(
            forecast_pdf.actual_trips, axis=0
        )
        ** 2
    )
    assert squared_errors.forecast_trips.sum() < 0.7 * squared_errors.naive_trips.sum()


def test_forecast_learns_weekly_seasonality_without_fitting_spikes_or_future_data(
    spark,
):
    start_date = date(2023, 8, 1)
    days = [start_date - timedelta(offset) for offset in range(1, 141)]
    regular_trips = [
        make_trip(str(day), pulocationid=zone) for day in days for zone in (1, 1, 2, 2)
    ]
    regular_trips += [
        make_trip(str(day), pulocationid=2) for day in days if day.weekday() == 5
    ] * 10
    spike_trips = [make_trip("2023-07-26")] * 300
    future_trips = [make_trip("2023-08-02")] * 500

    def run_forecast(trips):
        rows = forecast_demand(
            create_decoded_trips_df(spark, trips), start_date, weeks=1
        ).collect()
        return {
            (row.pu_id, row.trip_date.weekday()): row.forecast_trips for row in rows
        }

    baseline = run_forecast(regular_trips)
    assert baseline == pytest.approx(
        {key: 12 if key == (2, 5) else 2 for key in baseline}, rel=0.3
    )
    assert run_forecast(regular_trips + future_trips) == pytest.approx(baseline)
    assert run_forecast(regular_trips + spike_trips)[1, 2] < 5


@pytest.mark.parametrize("max_levels", [0, fixed_effects.MAX_LEVELS])
def test_adjusted_wait_is_null_for_company_with_no_competitor_overlap(
    spark, monkeypatch, max_levels
):
    monkeypatch.setattr(fixed_effects, "MAX_LEVELS", max_levels)
    trip_specs = [
        ("HV0003", 1, 100),
        ("HV0003", 1, 100),
        ("HV0005", 1, 150),
        ("HV0005", 2, 550),
    ]
    trip_specs += [("HV0002", 2, 560), ("HV0004", 3, 900)]
    trips = [
        make_trip(wait=sec, hvfhs_license_num=code, pulocationid=zone)
        for code, zone, sec in trip_specs
    ]
    adjusted_df = compute_adjusted_waits(create_decoded_trips_df(spark, trips)).select(
        "company", "adjusted_wait_sec"
    )
    expected = {"Juno": 360, "Lyft": 350, "Uber": 300, "Via": None}
    assert dict(adjusted_df.collect()) == pytest.approx(expected)


def test_adjusted_waits_handle_thousands_of_months_from_outlier_timestamps(spark):
    trips = [
        make_trip(
            f"{year}-01-01",
            wait=year % 500 + extra_wait,
            hvfhs_license_num=code,
            pulocationid=zone,
        )
        for year in range(1000, 4000)
        for code, zone, extra_wait in (
            ("HV0003", 1, 0),
            ("HV0003", 2, 200),
            ("HV0005", 2, 240),
        )
    ]
    adjusted_df = compute_adjusted_waits(create_decoded_trips_df(spark, trips)).select(
        "company", "adjusted_wait_sec"
    )
    assert dict(adjusted_df.collect()) == pytest.approx({"Uber": 349.5, "Lyft": 389.5})


def test_demand_estimate_recovers_requests_cancelled_after_long_waits(spark):
    rng, trips = random.Random(6), []
    for zone, max_wait in ((1, 180), (2, 3000)):
        for _ in range(5000):
            wait = rng.randrange(max_wait)
            if rng.random() < 0.5 ** (max(wait - 180, 0) / 1200):
                trips.append(
                    make_trip(wait=rng.choice([wait, wait, None]), pulocationid=zone)
                )
    trips.append(make_trip(wait=None, pulocationid=3))
    estimates_df = estimate_requests(
        create_decoded_trips_df(spark, trips), grace_min=3, half_life_min=20
    )
    short_wait_zone, long_wait_zone, null_wait_zone = estimates_df.orderBy(
        "pu_id"
    ).collect()
    assert (
        short_wait_zone.est_requests,
        short_wait_zone.lost_pct,
        null_wait_zone.est_requests,
    ) == (5000, 0, 1)
    assert long_wait_zone.trips < 3000
    assert long_wait_zone.est_requests == pytest.approx(5000, rel=0.04)


def test_estimated_cancellations_approximate_held_out_cancellation_logs(
    spark, sample_dir
):
    sql = f"""
        SELECT pu_id, sum(rider_cancelled + driver_cancelled)::BIGINT
        FROM ({load_sql_definition("request_completion")}) WHERE pu_id IS NOT NULL GROUP BY pu_id
    """
    logged_cancellations = dict(collect_sorted_rows(run_sql(sql, sample_dir)))
    by_zone = (
        queries.true_demand_estimate(spark, sample_dir).toPandas().groupby("pu_id")
    )
    estimated = by_zone.est_cancelled.sum()
    trip_counts = by_zone.trips.sum()
    actual = np.array([logged_cancellations[zone] for zone in trip_counts.index])
    assert estimated.sum() == pytest.approx(actual.sum(), rel=0.15)
    assert (
        abs(estimated - actual).sum()
        < abs(trip_counts * actual.sum() / trip_counts.sum() - actual).sum()
    )


def test_demand_estimate_imputes_outages_but_not_gaps_in_sparse_or_bursty_demand(spark):
    days = [date(2022, 1, 1) + timedelta(offset) for offset in range(90)]
    dates_by_zone = {
        1: days * 50,
        2: [day for day in days if day.month != 2] * 3,
        3: days[::20],
        4: days[::20] + [days[40]] * 400,
        5: days[::6] * 25,
        6: [days[3], days[80]] * 25,
    }
    trips = [
        make_trip(str(day), pulocationid=zone)
        for zone in dates_by_zone
        for day in dates_by_zone[zone]
    ]
    (outage,) = (
        estimate_requests(create_decoded_trips_df(spark, trips))
        .where("lost_pct > 0")
        .collect()
    )
    assert outage[:5] == (2, "202202", 0, 0, 28)
    assert (
        outage.est_requests == outage.est_unmatched == pytest.approx(28 * 3, rel=0.25)
    )


@pytest.mark.parametrize("held_out", ["202205", "202308"], ids=["midway", "the last"])
def test_demand_estimate_recovers_held_out_zone_month(spark, sample_dir, held_out):
    trips_df = read_trips(spark, sample_dir)
    rows = reference_decoded_trips(sample_dir, f"year_month = '{held_out}'")
    ((zone, actual_count),) = Counter(row.pu_id for row in rows).most_common(1)
    is_held_out = expr(f"pu_id <=> {zone} AND year_month <=> '{held_out}'")
    (estimate,) = (
        estimate_requests(trips_df.where(~is_held_out)).where(is_held_out).collect()
    )
    assert estimate.est_unmatched == pytest.approx(actual_count, rel=0.3)
