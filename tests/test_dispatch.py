"""Tests for flow ranks, travel times and the rebalancing plan against brute-force results."""

import re
import statistics
from collections import defaultdict
from datetime import datetime
from itertools import product

import pytest

from hailmark.dispatch.fleet import build_rebalancing_plan
from hailmark.dispatch.queries import (
    fleet_rebalancing_plan,
    zone_flow_rank,
    zone_travel_times,
)
from tests.support import (
    create_decoded_trips_df,
    reference_decoded_trips,
    collect_sorted_rows,
    make_trip,
)


def median_ride_times_by_route(data_dir, condition="true"):
    times_by_route = defaultdict(list)
    valid_leg_filter = "pu_id <> do_id AND trip_time BETWEEN 1 AND 86400"
    for row in reference_decoded_trips(data_dir, f"{valid_leg_filter} AND {condition}"):
        times_by_route[row.pu_id, row.do_id].append(row.trip_time)
    return {
        route: statistics.median_low(times) for route, times in times_by_route.items()
    }


def make_trips_at(timestamp, *routes, **overrides):
    times = dict.fromkeys(
        ("pickup_datetime", "dropoff_datetime"), datetime.fromisoformat(timestamp)
    )
    return [
        make_trip(pulocationid=src, dolocationid=dst, **times, **overrides)
        for src, dst in routes
    ]


def test_rebalancing_skips_nearest_move_to_minimize_total_time(spark):
    trips = make_trips_at("2022-03-05 09:00", (3, 1), (4, 2))
    travel_times = {(1, 3): 100, (1, 4): 200, (2, 3): 200, (2, 4): 900}
    trips += [
        make_trip(pulocationid=src, dolocationid=dst, trip_time=sec)
        for (src, dst), sec in travel_times.items()
    ]
    plan_df = build_rebalancing_plan(create_decoded_trips_df(spark, trips))
    assert collect_sorted_rows(plan_df) == [
        (6, 9, 1, 4, 1, 200, 1, 1.0),
        (6, 9, 2, 3, 1, 200, 1, 1.0),
    ]


@pytest.mark.parametrize("wrong_clocks", [[], ["2009-03-02 09:00", "2035-03-03 09:00"]])
def test_rebalancing_separates_weekdays_and_ignores_outlier_timestamps(
    spark, wrong_clocks
):
    trips = make_trips_at("2022-03-05 09:00", *[(2, 1)] * 3, trip_time=100)
    for monday in ("2022-03-07 09:00", "2022-03-07 09:59", "2022-03-14 09:30"):
        trips += make_trips_at(monday, (1, 2), trip_time=200)
    for timestamp in wrong_clocks:
        trips += make_trips_at(timestamp, *[(1, 2)] * 5, trip_time=900)
    plan_df = build_rebalancing_plan(create_decoded_trips_df(spark, trips))
    assert collect_sorted_rows(plan_df) == [
        (1, 9, 2, 1, 3, 100, 2, 1.5),
        (6, 9, 1, 2, 3, 200, 1, 3.0),
    ]
