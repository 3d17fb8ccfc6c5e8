"""Tests for file redelivery and compaction on stored tables."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col
from hailmark.plans import compaction
from hailmark.plans.compaction import RowCountError, compact, compact_base
from hailmark.plans.redelivery import apply_deliveries, plan_redelivery
from hailmark.sources.base_table import to_base_rows, base_table
from hailmark.sources.filesystem import Folder
from hailmark.sources.schemas import SchemaError
from hailmark.zones.popularity import zone_ranking
from tests.support import (
    get_data_file_mtimes,
    create_decoded_trips_df,
    collect_sorted_rows,
    stopped_at,
    make_trip,
)

MARCH_FILE_NAME = "rides_2022-03.parquet"
OTHER_MONTH_TRIPS = [
    make_trip(f"2022-{month}-01", pulocationid=zone)
    for month in ("01", "02", "04", "05")
    for zone in (1, 2, 2)
]
ORIGINAL_MARCH_TRIPS = [
    make_trip(day, file_name=MARCH_FILE_NAME)
    for day in ("2022-03-01", "2012-03-01", None)
]


def edition(delivery_day, zones):
    delivered_at = datetime(2023, 1, delivery_day)
    return [
        make_trip("2022-03-02", pulocationid=zone, delivered_at=delivered_at)
        for zone in zones
    ]


OLDER = edition(1, [3])
NEWER = edition(2, [1, 1, 2])


@pytest.fixture
def fragmented(spark, tmp_path):
    table = base_table(spark, str(tmp_path / "base"))
    table.append(
        to_base_rows(
            create_decoded_trips_df(
                spark, [make_trip("2022-01-01"), *[make_trip("2022-02-01")] * 3100]
            )
        )
    )
    for part in range(3):
        small_batch = [
            make_trip(day, file_name=f"part {part}") for day in ("2022-03-01", None)
        ]
        table.append(to_base_rows(create_decoded_trips_df(spark, small_batch)))
    return table


def test_compaction_merges_small_files_splits_large_files_and_skips_others(fragmented):
    rows_before = collect_sorted_rows(fragmented.read())
    january_mtimes = get_data_file_mtimes(f"{fragmented.root}/year_month=202201")
    null_month, january, february, march = collect_sorted_rows(
        compact_base(fragmented, max_rows_per_file=1000)
    )
    assert null_month[1:] == march[1:] == (3, 3, 3, 1, 3)
    assert january == ("202201", 1, 1, 1, 1, 1)
    assert february[:5] == ("202202", 3100, 1, 1, 4) and february[5] <= 1000
    assert collect_sorted_rows(fragmented.read()) == rows_before
    assert (
        get_data_file_mtimes(f"{fragmented.root}/year_month=202201") == january_mtimes
    )
    compacted_mtimes = get_data_file_mtimes(fragmented.root)
    compact(fragmented, max_rows_per_file=1000)
    assert get_data_file_mtimes(fragmented.root) == compacted_mtimes


def test_compaction_of_uneven_files_respects_file_count_and_row_limits(spark, tmp_path):
    table = base_table(spark, str(tmp_path))
    for row_count in (1, 1, 101, 1, 102, 1, 1, 2):
        table.append(
            to_base_rows(create_decoded_trips_df(spark, [make_trip()] * row_count))
        )
    (month_stats,) = compact_base(table, max_rows_per_file=100).collect()
    assert (month_stats.trips, month_stats.files_before) == (210, 8)
    assert month_stats.files_after <= 5 and month_stats.largest_file_rows <= 100


def test_compaction_leaves_files_unchanged_on_row_count_mismatch(
    fragmented, monkeypatch
):
    mtimes_before = get_data_file_mtimes(fragmented.root)
    monkeypatch.setattr(
        compaction,
        "spread_groups",
        lambda df, *_: df.filter(col("file_name") != "part 1"),
    )
    with pytest.raises(RowCountError):
        compact(fragmented)
    assert get_data_file_mtimes(fragmented.root) == mtimes_before


def test_compaction_leaves_files_unchanged_on_schema_mismatch(spark, tmp_path):
    mismatched_df = spark.range(4, numPartitions=4).selectExpr(
        "id AS PULocationID", "202203 AS year_month"
    )
    mismatched_df.write.partitionBy("year_month").parquet(f"{tmp_path}/other")
    mtimes_before = get_data_file_mtimes(tmp_path)
    with pytest.raises(SchemaError, match="lacks company"):
        compact(base_table(spark, f"{tmp_path}/other"))
    assert get_data_file_mtimes(tmp_path) == mtimes_before


def test_compaction_interrupted_between_renames_loses_no_rows(fragmented):
    rows_before = collect_sorted_rows(fragmented.read())
    with stopped_at(Folder, "move", 3):
        compact(fragmented)
    compact(fragmented)
    assert collect_sorted_rows(fragmented.read()) == rows_before
