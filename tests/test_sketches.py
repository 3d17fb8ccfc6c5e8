"""Test that sketch-based estimates stay within their documented error bounds."""

import math

import pytest
from pyspark.sql.functions import col, expr, lit

from hailmark.waits.profiles import approx_zone_percentiles
from hailmark.waits.queries import approx_wait_percentiles
from hailmark.zones.queries import approx_distinct_routes
from hailmark.zones.routes import estimate_distinct_routes, route_summaries


def get_rollup_periods(row):
    return row.year_month, row.year_month[:4], "all"


def assert_within_two_percent_of_rank(row, sorted_waits):
    assert row.timed_trips == len(sorted_waits)
    assert row.p50_sec <= row.p90_sec <= row.p99_sec
    for quantile, estimate in (
        (0.5, row.p50_sec),
        (0.9, row.p90_sec),
        (0.99, row.p99_sec),
    ):
        min_rank = max(math.floor((quantile - 0.02) * len(sorted_waits)), 1)
        max_rank = min(
            math.ceil((quantile + 0.02) * len(sorted_waits)), len(sorted_waits)
        )
        assert sorted_waits[min_rank - 1] <= estimate <= sorted_waits[max_rank - 1]


def test_large_zone_percentiles_stay_accurate_when_merged_across_partitions(spark):
    request_ts = expr("TIMESTAMP_NTZ'2022-03-01 00:00:00'")
    trips_df = spark.range(0, 500_000, numPartitions=40).select(
        lit(1).alias("pu_id"),
        lit("202203").alias("year_month"),
        request_ts.alias("request_ts"),
        (request_ts + col("id").cast("interval second")).alias("on_scene_ts"),
    )
    for row in approx_zone_percentiles(trips_df).collect():
        assert_within_two_percent_of_rank(row, range(500_000))


def test_distinct_route_estimate_deduplicates_across_months(spark):
    trips_df = spark.range(600_000).selectExpr(
        "'Via' AS company",
        "DATE'2022-03-01' AS trip_date",
        "string(202201 + id div 100000) AS year_month",
        "id % 400 AS pu_id",
        "id div 400 % 500 AS do_id",
    )
    estimates = dict(
        estimate_distinct_routes(route_summaries(trips_df))
        .select("period", "routes")
        .collect()
    )
    assert estimates["202203"] == pytest.approx(100_000, rel=0.05)
    assert estimates["all"] == pytest.approx(200_000, rel=0.05)
