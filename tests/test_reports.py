"""Test that reports detect patterns in synthetic trip data without false positives."""

from datetime import date, datetime, timedelta

import pytest

from hailmark.market.levers import compare_competitor_fares, estimate_share_response
from hailmark.models.monitoring import compute_monthly_drift
from hailmark.models.outages import detect_outages
from hailmark.waits.monthly import build_training_rows
from hailmark.zones.crowds import detect_demand_bursts
from tests.support import create_decoded_trips_df, collect_sorted_rows, make_trip

UBER = {"hvfhs_license_num": "HV0003"}
LYFT = {"hvfhs_license_num": "HV0005"}


@pytest.mark.parametrize("year", [1969, 2022])
def test_demand_burst_spans_year_boundary_and_ends_at_low_demand_slot(spark, year):
    timestamps = [
        f"{year}-12-31 23:59:59.9",
        f"{year + 1}-01-01 00:00",
        f"{year + 1}-01-01 00:20",
    ]
    trips = [make_trip(timestamp, wait=900) for timestamp in timestamps] * 6
    trips += [make_trip(f"{year}-12-01", wait=100)] * 4 + [
        make_trip(timestamps[0], pulocationid=None)
    ] * 9
    bursts_df = detect_demand_bursts(create_decoded_trips_df(spark, trips)).drop(
        "pu_id", "usual_trips"
    )
    assert collect_sorted_rows(bursts_df) == [
        (datetime(year, 12, 31, 23, 50), 20, 12, 900, 100),
        (datetime(year + 1, 1, 1, 0, 20), 10, 6, 900, None),
    ]


def test_fare_index_controls_for_route_mix(spark):
    rides = [
        (UBER, 2, 9.0),
        *[(UBER, 3, 90.0)] * 5,
        *[(LYFT, 2, 10.0)] * 5,
        (LYFT, 3, 100.0),
    ]
    rides += [(UBER, 4, 500.0), (UBER, 2, float("nan")), (LYFT, 2, -10.0)]
    trips = [
        make_trip(dolocationid=zone, base_passenger_fare=fare, **company)
        for company, zone, fare in rides
    ]
    lyft, uber = (
        compare_competitor_fares(create_decoded_trips_df(spark, trips))
        .orderBy("company")
        .collect()
    )
    assert uber.avg_fare > lyft.avg_fare
    assert (uber.compared_trips, uber.fare_index) == (6, pytest.approx(90))


def test_share_response_controls_for_zone_fixed_effects(spark):
    trips = []
    for zone, base_wait, base_share in ((1, 120, 40), (2, 900, 80)):
        for month, delay_minutes in enumerate([0, 2, 1, 5], 1):
            day = f"2022-{month:02d}-01"
            share = base_share - 3 * delay_minutes
            trips += [
                make_trip(
                    day, base_wait + 60 * delay_minutes, pulocationid=zone, **UBER
                )
            ] * share
            trips += [make_trip(day, 300, pulocationid=zone, **LYFT)] * (100 - share)
    assert collect_sorted_rows(
        estimate_share_response(create_decoded_trips_df(spark, trips))
    ) == [pytest.approx((company, 6, -1, -3)) for company in ("Lyft", "Uber")]


def test_drift_flags_only_changed_column_between_consecutive_months(spark):
    zones_by_day = {
        "2022-01-01": [1, 1, 2, 2],
        "2022-02-01": [1, 2, 2, None],
        "2022-04-01": [9],
    }
    trips = [
        make_trip(day, pulocationid=zone)
        for day in zones_by_day
        for zone in zones_by_day[day]
    ] * 100
    drift_df = compute_monthly_drift(
        build_training_rows(create_decoded_trips_df(spark, trips))
    )
    (drift_row,) = drift_df.filter("shift_pct > 0").collect()
    assert drift_row[:4] == ("202202", "pu_id", 400, 25)
    assert drift_row.noise_pct < 5 and drift_row.new_value_pct == 25


def test_outage_detection_reports_date_range_and_ignores_low_volume_zones(spark):
    days = [date(2022, 1, 1) + timedelta(offset) for offset in range(90)]
    days_by_zone = {
        1: days * 50,
        2: [day for day in days if day.month != 2] * 3,
        3: days[::20],
    }
    trips = [
        make_trip(str(day), pulocationid=zone)
        for zone in days_by_zone
        for day in days_by_zone[zone]
    ]
    trips += [
        make_trip(day, pulocationid=4) for day in ("0001-01-01", "9999-12-31", None)
    ]
    (outage,) = detect_outages(create_decoded_trips_df(spark, trips)).collect()
    assert outage[:4] == (2, date(2022, 2, 1), date(2022, 2, 28), 28)
    assert outage.expected_trips == pytest.approx(28 * 3, rel=0.1)
    assert not outage.ongoing


def test_ongoing_outage_extends_to_last_delivered_day_even_with_short_history(spark):
    days = [date(2022, 1, 1) + timedelta(offset) for offset in range(90)]
    days_by_zone = {1: days * 50, 2: days[:59] * 3, 3: days[:10] * 20}
    trips = [
        make_trip(str(day), pulocationid=zone)
        for zone in days_by_zone
        for day in days_by_zone[zone]
    ]
    trips.append(
        make_trip("2031-05-05", pulocationid=2, file_name="rides_2022-02.parquet")
    )
    assert collect_sorted_rows(
        detect_outages(create_decoded_trips_df(spark, trips)).drop("expected_trips")
    ) == [
        (2, date(2022, 3, 1), date(2022, 3, 31), 31, True),
        (3, date(2022, 1, 11), date(2022, 3, 31), 80, True),
    ]


def test_month_with_invalid_timestamps_reports_wait_time_drift(spark):
    waits_by_day = {"2022-01-01": [120] * 4, "2022-02-01": [120, -600, -9000, 90_000]}
    trips = [make_trip(day, wait) for day in waits_by_day for wait in waits_by_day[day]]
    drift_df = compute_monthly_drift(
        build_training_rows(create_decoded_trips_df(spark, trips))
    ).filter("shift_pct > 0")
    assert collect_sorted_rows(drift_df.drop("noise_pct")) == [
        ("202202", "wait_min", 4, 75, 75)
    ]
