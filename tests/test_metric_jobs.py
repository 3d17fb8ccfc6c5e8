"""Tests for the output files of preprocessing, the four metric jobs and the yearly runs."""

from pathlib import Path

import pytest
from hailmark.sources.base_table import (
    base_table,
    read_month_range,
    write_by_year_and_month,
)
from hailmark.sources.lake import Lake
from tests.support import (
    create_decoded_trips_df,
    create_raw_trips_df,
    collect_sorted_rows,
    make_trip,
)

TRIPS = [
    make_trip("2019-12-31 23:59", wait=29, pulocationid=1),
    make_trip("2019-12-01", wait=30, pulocationid=1),
    make_trip("2019-12-02", wait=None, pulocationid=2, hvfhs_license_num="HV0005"),
    make_trip("2020-01-01", wait=-30, pulocationid=2, hvfhs_license_num="HV9999"),
    make_trip("2020-01-02", wait=None, pulocationid=2),
    make_trip("2020-01-03", wait=None, pulocationid=1),
    make_trip("2020-01-04", wait=None, pulocationid=None),
    make_trip(None, file_name="rides_2020-01.parquet"),
]


def read_csv_files(directory):
    return [
        file.read_text().splitlines() for file in sorted(Path(directory).glob("*.csv"))
    ]


def count_rows_by_month(spark, root):
    return collect_sorted_rows(
        base_table(spark, str(root)).read().groupBy("year_month").count()
    )


def test_read_month_range_prunes_partitions_outside_range(spark, tmp_path):
    write_by_year_and_month(
        create_decoded_trips_df(spark, [*TRIPS, make_trip("2020-02-01")]), str(tmp_path)
    )
    (february_file,) = (tmp_path / "year=2020" / "year_month=202002").glob("*.parquet")
    february_file.write_text(
        "Made up for the test: this would fail any reader that opened it."
    )
    assert read_month_range(spark, str(tmp_path), "201911", "202001").count() == 7


@pytest.fixture
def lake(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    lake.store.land(create_raw_trips_df(spark, TRIPS))
    return lake
