"""Tests for partitioned tables, the source store and the ingest log, including interrupted writes."""

from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, dayofyear

from hailmark.runtime import create_local_df, run_concurrently
from hailmark.sources.filesystem import Folder
from hailmark.sources.ingest_log import IngestLog
from hailmark.sources.partitioned import PartitionedTable
from hailmark.sources.schemas import BIGINT, DATASET_LOG_SCHEMA, STRING, schema_of
from hailmark.sources.source_store import SourceStore
from hailmark.sources.staging import UnfinishedChangeError
from hailmark.sources.tables import read_table
from tests.support import (
    get_data_file_mtimes,
    create_raw_trips_df,
    collect_sorted_rows,
    stopped_at,
    make_trip,
    write_parquet_file,
)

SCHEMA = schema_of(n=BIGINT, year_month=STRING)
ROWS_BEFORE = [(1, "098706"), (2, "202202"), (3, "202203"), (4, None)]
ROWS_AFTER = [(1, "098706"), (20, "202202"), (40, None)]


def create_df(spark, rows):
    return create_local_df(
        spark, (dict(zip(SCHEMA.names, row)) for row in rows), SCHEMA
    )


@pytest.fixture
def table(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "table"), SCHEMA)
    table.overwrite(create_df(spark, ROWS_BEFORE))
    return table


def multiply_and_drop_march(table):
    table.recover()
    if not table.has_applied("once"):
        updated_df = table.read({"202202", None}).withColumn("n", col("n") * 10)
        table.replace({"202202", "202203", None}, updated_df, change_id="once")


def test_replace_does_not_rewrite_other_partitions(table):
    original_mtimes = get_data_file_mtimes(f"{table.root}/year_month=098706")
    multiply_and_drop_march(table)
    assert collect_sorted_rows(table.read()) == ROWS_AFTER
    assert get_data_file_mtimes(f"{table.root}/year_month=098706") == original_mtimes
    assert "year_month=202203" not in Folder(table.spark, table.root).children()


@pytest.mark.parametrize("rename", range(1, 8))
def test_replace_interrupted_before_any_rename_recovers_without_loss_or_duplicates(
    table, rename
):
    with stopped_at(Folder, "move", rename):
        multiply_and_drop_march(table)
    if rename == 1:
        assert collect_sorted_rows(table.read()) == ROWS_BEFORE
    else:
        with pytest.raises(UnfinishedChangeError):
            table.read()
    multiply_and_drop_march(table)
    assert collect_sorted_rows(table.read()) == ROWS_AFTER


def test_replace_rejects_rows_outside_target_partitions(spark, table):
    with pytest.raises(ValueError, match="202203"):
        table.replace({"202202"}, create_df(spark, [(9, "202203")]))
    assert collect_sorted_rows(table.read()) == ROWS_BEFORE


def test_append_with_change_id_is_idempotent(spark, table):
    new_rows = [(5, "202202"), (6, "202204")]
    with stopped_at(Folder, "move", 3):
        table.append(create_df(spark, new_rows), "batch-0")
    for _ in range(2):
        table.append(create_df(spark, new_rows), "batch-0")
    assert collect_sorted_rows(table.read()) == ROWS_BEFORE + new_rows


def test_reading_missing_table_raises_unless_missing_ok(spark, tmp_path):
    missing_table = PartitionedTable(spark, str(tmp_path / "absent"), SCHEMA)
    assert missing_table.read(missing_ok=True).isEmpty()
    for partitions in (None, {"202202"}):
        with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
            missing_table.read(partitions)


def test_landing_a_file_again_replaces_only_that_file(spark, tmp_path):
    store = SourceStore(spark, str(tmp_path))
    store.land(
        create_raw_trips_df(
            spark,
            [make_trip("2022-01-01"), make_trip("2022-02-01"), make_trip("2022-02-02")],
        )
    )
    january_mtimes = get_data_file_mtimes(tmp_path / "2022" / "rides_2022-01.parquet")
    store.land(create_raw_trips_df(spark, [make_trip("2022-02-03")]))
    assert collect_sorted_rows(store.read().select(dayofyear("request_datetime"))) == [
        (1,),
        (34,),
    ]
    assert (
        january_mtimes
        and get_data_file_mtimes(tmp_path / "2022" / "rides_2022-01.parquet")
        == january_mtimes
    )


def test_source_store_reads_and_replaces_externally_written_file(spark, tmp_path):
    store = SourceStore(spark, str(tmp_path))
    file_name = "rides_2022-03.parquet"
    write_parquet_file(
        tmp_path / "2022" / file_name, "trips", [make_trip(file_name=None)] * 2
    )
    assert (
        collect_sorted_rows(store.read().select("year", "file_name"))
        == [(2022, file_name)] * 2
    )
    store.land(create_raw_trips_df(spark, [make_trip()]))
    assert collect_sorted_rows(store.read().select("year", "file_name")) == [
        (2022, file_name)
    ]


def test_log_append_uses_one_timestamp_per_batch_and_preserves_existing_files(
    spark, tmp_path
):
    log = IngestLog(spark, str(tmp_path / "log"))
    old_timestamp = datetime(2020, 1, 1)
    assert log.read().isEmpty()
    log.append(
        create_local_df(
            spark, [{"message": "old", "logged_at": old_timestamp}], DATASET_LOG_SCHEMA
        )
    )
    original_mtimes = get_data_file_mtimes(log.root)
    batch_df = (
        create_local_df(spark, [{"message": "new"}] * 9, DATASET_LOG_SCHEMA)
        .drop("logged_at")
        .repartition(3)
    )
    with stopped_at(Folder, "move"):
        log.append(batch_df, "reports-1")
    assert log.read().count() == 1
    log.append(batch_df, "reports-1")
    entry_counts = collect_sorted_rows(
        log.read().groupBy("message", "logged_at").count()
    )
    assert [(message, count) for message, _, count in entry_counts] == [
        ("new", 9),
        ("old", 1),
    ]
    assert (
        entry_counts[0][1] > entry_counts[1][1] == old_timestamp
        and entry_counts[0][1].microsecond == 0
    )
    assert original_mtimes.items() <= get_data_file_mtimes(log.root).items()


def test_concurrent_log_appends_are_applied_exactly_once(spark, tmp_path):
    log = IngestLog(spark, str(tmp_path / "log"))
    entry_df = create_local_df(spark, [{"message": "text"}], DATASET_LOG_SCHEMA)
    append_actions = [
        partial(log.append, entry_df, f"loader {n}/2024-01-01T06:00") for n in range(8)
    ]
    for _ in range(2):
        run_concurrently(spark, append_actions, at_once=8)
    assert log.read().count() == 8
