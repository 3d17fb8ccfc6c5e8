"""Test reports on small inputs against hand-calculated results, independent of their SQL definitions.

All tasks, keys and requests are synthetic test data.
"""

from datetime import date, datetime, timedelta

import pytest
from hailmark.queries import get_all_queries
from tests.support import collect_sorted_rows, make_trip, write_tables

NOON = datetime(2022, 3, 5, 12)


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query_name, **tables):
        return collect_sorted_rows(
            get_all_queries()[query_name](spark, write_tables(tmp_path, **tables))
        )

    return run_query


def test_store_footprint_separates_current_and_superseded_bytes(answer):
    versions = [
        ("source/2022/a", 0, 10),
        *[("source/2022/a", 1, 7)] * 2,
        ("source/2022/b", 0, 100),
    ]
    versions += [
        ("source/2022/", 0, 0),
        ("output/analyze/2022/x", 0, None),
        ("notes", 0, 3),
    ]
    lake_objects = [
        {
            "object_key": key,
            "last_modified": NOON + timedelta(day_offset),
            "size_bytes": size,
        }
        for key, day_offset, size in versions
    ]
    assert answer("store_footprint", lake_objects=lake_objects) == [
        (None, None, 1, 1, 3, 0),
        ("output/analyze/", 2022, 1, 1, 0, 0),
        ("source/", 2022, 2, 3, 107, 10),
    ]


def test_late_arrivals_accumulate_across_year_boundary(answer):
    file_names = ["rides_2021-12.parquet"] * 7 + ["rides_2022-01.parquet"] * 2
    file_names += ["rides_2022-03.parquet", "no month"]
    trips = [make_trip("2021-12-09", file_name=name) for name in file_names]
    assert answer("late_arrivals", trips=trips) == [
        ("202112", 0, 7, 70),
        ("202112", 1, 2, 90),
        ("202112", 3, 1, 100),
    ]


def test_missing_company_months_counts_only_delivered_months(answer):
    active_months = {
        "HV0003": [1, 2, 4, 5],
        "HV0005": [1, 1, 5],
        "HV0002": [1, 2, 2, 2],
        "HV0004": [5],
    }
    trips = [
        make_trip(f"2022-0{n}-01", hvfhs_license_num=code)
        for code in active_months
        for n in active_months[code]
    ]
    assert answer("missing_company_months", trips=trips) == [
        ("Juno", "202204", "202205", 2, "stopped", 3, None),
        ("Lyft", "202202", "202204", 2, "gap", 2, 1),
    ]


def test_wait_by_ride_option_compares_requests_with_and_without_option(answer):
    trips = [
        make_trip(wait=100),
        make_trip(wait=200, wav_request_flag="y", wav_match_flag="Y"),
    ]
    trips += [
        make_trip(wait=wait, wav_request_flag="Y", wav_match_flag=match_flag)
        for wait, match_flag in ((400, "Y"), (600, "N"), (None, None), (None, " "))
    ]
    expected = ("Uber", "202203", "wheelchair", 4, 1, 25, 500, 350)
    assert answer("wait_by_ride_option", trips=trips) == [expected]


def test_edition_changes_compares_consecutive_file_versions(answer):
    def make_file_version(delivered_at, *waits):
        return [make_trip(wait=wait, delivered_at=delivered_at) for wait in waits]

    next_day = NOON + timedelta(1)
    updates = make_file_version(NOON, 1, 2, 30, 4) + make_file_version(
        next_day, 30, 4, 4
    )
    assert answer(
        "edition_changes",
        trips=make_file_version(None, 1, 1, 2, 3),
        trip_updates=updates,
    ) == [
        ("rides_2022-03.parquet", NOON, 4, 2, 2, 2),
        ("rides_2022-03.parquet", next_day, 3, 2, 1, 2),
    ]


def lost(request_id, outcome, wait=60, **overrides):
    request = make_trip(wait=wait, request_id=request_id, outcome=outcome, **overrides)
    return request | {"ended_datetime": request["on_scene_datetime"]}


def test_request_completion_deduplicates_only_identical_unserved_requests(answer):
    unserved = [
        *[lost(1, "no_driver")] * 2,
        lost(1, "rider_cancelled", matched_datetime=NOON),
    ]
    unserved += [lost(2, "NO_DRIVER"), lost(3, None, pulocationid=None)]
    assert answer(
        "request_completion", trips=[make_trip()] * 2, unserved_requests=unserved
    ) == [
        ("Uber", "202203", None, 1, 0, 0, 0, 0, 0, 1, 0),
        ("Uber", "202203", 1, 5, 3, 2, 1, 0, 1, 1, 40),
    ]


def test_rider_patience_treats_served_requests_as_right_censored(answer):
    trips = [
        make_trip(wait=60),
        make_trip(wait=-5),
        make_trip(wait=None, pickup_datetime=NOON),
    ]
    unserved = [lost(1, "rider_cancelled"), lost(2, "no_driver", 30)]
    unserved.append(lost(3, "rider_cancelled", 9000))
    assert answer("rider_patience", trips=trips, unserved_requests=unserved) == [
        ("Uber", 60, 4, 1, 0.75),
        ("Uber", 9000, 1, 1, 0),
    ]
