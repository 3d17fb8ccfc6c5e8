"""Test that partitioned writes do not buffer trips in memory, even in externally created sessions."""

import pytest

from hailmark.plans import queries
from hailmark.session import OPEN_FILES_PER_TASK, files_kept_open
from hailmark.sources.tables import read_table
from tests.support import collect_sorted_rows, make_trip, work_done, write_tables

MAX_WRITERS_CONFIG_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def plain(spark):
    """Return a SparkSession without the library's default configuration."""
    session = spark.newSession()
    assert session.conf.get(MAX_WRITERS_CONFIG_KEY, None) is None
    return session


def make_monthly_trips(num_months):
    """Build one trip per monthly file for `num_months` months, starting in December 2021."""
    return [
        make_trip(f"{2021 + n // 12}-{n % 12 + 1:02d}-05")
        for n in range(11, 11 + num_months)
    ]


def measure_peak_copy_memory(metrics):
    """Return the peak on-heap execution (sort/aggregation) memory of any task that both read and wrote records."""
    return max(
        task["Peak On Heap Execution Memory"]
        for task in metrics.tasks
        if task["Input Metrics"]["Records Read"]
        and task["Output Metrics"]["Records Written"]
    )


def test_writer_limit_stays_raised_until_last_overlapping_write_ends(plain):
    first_context = files_kept_open(plain)
    second_context = files_kept_open(plain)
    first_context.__enter__()
    with pytest.raises(OSError), second_context:
        first_context.__exit__(None, None, None)
        assert plain.conf.get(MAX_WRITERS_CONFIG_KEY) == str(OPEN_FILES_PER_TASK)
        raise OSError
    assert plain.conf.get(MAX_WRITERS_CONFIG_KEY) == "16"


def test_explicit_writer_limit_is_preserved(plain):
    plain.conf.set(MAX_WRITERS_CONFIG_KEY, "4")
    with files_kept_open(plain):
        assert plain.conf.get(MAX_WRITERS_CONFIG_KEY) == "4"
    assert plain.conf.get(MAX_WRITERS_CONFIG_KEY) == "4"


@pytest.mark.parametrize("session", ["plain", "spark"])
def test_single_task_writes_interleaved_monthly_partitions_without_sorting(
    request, session, tmp_path
):
    session = request.getfixturevalue(session)
    data_dir = write_tables(tmp_path, trips=make_monthly_trips(25) * 2)
    with work_done(session) as metrics:
        summary_df = queries.land_by_year(session, data_dir)
    assert collect_sorted_rows(summary_df) == [
        (2021, 1, 2),
        (2022, 12, 24),
        (2023, 12, 24),
    ]
    assert measure_peak_copy_memory(metrics) == 0


def test_write_succeeds_when_file_count_exceeds_writer_limit(plain, tmp_path):
    num_files = OPEN_FILES_PER_TASK + 3
    summary_df = queries.land_by_year(
        plain, write_tables(tmp_path, trips=make_monthly_trips(num_files) * 2)
    )
    assert collect_sorted_rows(summary_df.groupBy().sum("files", "trips")) == [
        (num_files, 2 * num_files)
    ]
