"""Tests that counting duplicate trips keeps per-task input bounded as the table grows."""

import pytest

from hailmark.quality import repeats
from hailmark.sources.tables import read_with_schema
from tests.support import collect_sorted_rows, make_trip, work_done, write_parquet_file

PARTS, ROWS_PER_PART = 40, 100


@pytest.mark.parametrize(
    ("different", "counts"),
    [
        (4000, (4000, 4000, 0, 0)),
        (500, (4000, 500, 3000, 500)),
        (1, (4000, 1, 3998, 1)),
    ],
)
def test_count_duplicates_bounds_shuffle_records_per_task(
    spark, tmp_path, monkeypatch, different, counts
):
    for part in range(PARTS):
        row_ids = range(part * ROWS_PER_PART, (part + 1) * ROWS_PER_PART)
        rows = [
            make_trip(trip_time=n % different, file_name=f"{part % 2}.parquet")
            for n in row_ids
        ]
        write_parquet_file(tmp_path / f"{part}.parquet", "trips", rows)
    monkeypatch.setattr(repeats, "ROWS_PER_TASK", ROWS_PER_PART)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    with work_done(spark) as metrics:
        actual = collect_sorted_rows(
            repeats.count_duplicates(read_with_schema(session, "trips", str(tmp_path)))
        )
    assert actual == [("Uber", "202203", *counts)]
    shuffle_records_read = [
        task["Shuffle Read Metrics"]["Total Records Read"] for task in metrics.tasks
    ]
    assert max(shuffle_records_read) <= 5 * ROWS_PER_PART
