"""Tests for physical plan regressions that would otherwise go unnoticed on small inputs."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, spark_partition_id

from hailmark.operators.running import running_totals
from hailmark.queries import get_all_queries
from hailmark.sources.base_table import partition_by_month, to_base_rows
from hailmark.sources.tables import read_table, read_trips
from hailmark.waits.monthly import build_training_rows
from tests.support import get_physical_plan, work_done

QUERIES = get_all_queries()

REPORT_AREAS = (
    "ingestion",
    "quality",
    "waits",
    "market",
    "zones",
    "demand",
    "dispatch",
    "models",
)
REPORTS = [
    name for name in QUERIES if QUERIES[name].__module__.split(".")[1] in REPORT_AREAS
]


def find_parquet_scans(plan):
    return re.findall(
        r"^\(\d+\) Scan parquet.*?^ReadSchema: .*?$", plan, re.MULTILINE | re.DOTALL
    )


def find_shuffle_inputs(plan):
    return re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]$", plan, re.MULTILINE
    )


def get_scanned_columns(scan):
    return set(re.findall(r"(\w+):", scan.rpartition("ReadSchema: ")[2]))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("avg_wait_exact", "hvfhs_license_num request_datetime on_scene_datetime"),
        ("share_change_attribution", "hvfhs_license_num request_datetime pulocationid"),
        ("top_risers", "request_datetime pulocationid"),
        ("weekly_dropoff_popularity", "dropoff_datetime dolocationid"),
        (
            "zone_flow_balance",
            "pickup_datetime dropoff_datetime pulocationid dolocationid",
        ),
    ],
)
def test_report_uses_single_scan_with_column_pruning(spark, sample_dir, name, columns):
    (scan,) = find_parquet_scans(get_physical_plan(QUERIES[name](spark, sample_dir)))
    assert get_scanned_columns(scan) == set(columns.split())


@pytest.mark.parametrize(
    ("name", "table", "passes"),
    [
        ("wait_by_zone_load", "trips", 2),
        ("peak_waiting_requests", "trips", 2),
        ("land_by_year", "trips", 2),
    ],
)
def test_query_limits_table_scans_across_all_jobs(
    spark, sample_dir, name, table, passes
):
    with work_done(spark) as metrics:
        QUERIES[name](spark, sample_dir).write.format("noop").mode("overwrite").save()
    assert (
        0.9
        < metrics.rows_read / read_table(spark, sample_dir, table).count()
        < passes + 0.2
    )


def test_per_trip_outputs_require_no_shuffle(spark, sample_dir):
    trips_df = read_trips(spark, sample_dir)
    assert not find_shuffle_inputs(
        get_physical_plan(partition_by_month(to_base_rows(trips_df)))
    )
    assert not find_shuffle_inputs(get_physical_plan(build_training_rows(trips_df)))


def test_duplicate_audit_does_not_shuffle_full_trip_rows(spark, sample_dir):
    shuffle_inputs = find_shuffle_inputs(
        get_physical_plan(QUERIES["repeated_trips_audit"](spark, sample_dir))
    )
    assert shuffle_inputs and not any(
        "trip_miles" in columns for columns in shuffle_inputs
    )


def test_running_totals_spread_hot_key_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    events_df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, -1, id % 200) AS key", "id AS at"
    )
    totals_df = running_totals(
        events_df.withColumn("n", lit(1)), ["key"], "at", {"n": F.sum}
    )
    partition_stats_df = totals_df.groupBy(spark_partition_id()).agg(
        count_if(col("key") == -1), F.max("n")
    )
    hot_key_counts = [row[1] for row in partition_stats_df.collect()]
    assert sum(hot_key_counts) == 100_000 and max(hot_key_counts) < 30_000
