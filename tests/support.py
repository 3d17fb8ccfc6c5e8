"""Test helpers for building small tables and comparing results."""

import io
import json
import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from tempfile import TemporaryDirectory
from types import SimpleNamespace
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from hailmark.definitions import load_sql_definition
from hailmark.runtime import create_local_df
from hailmark.sources.schemas import SCHEMA_BY_TABLE, TRIP_UPDATES_SCHEMA, TRIPS_SCHEMA
from hailmark.sources.tables import table_path
from hailmark.trips import decode_trips


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stopped_at(owner: object, function: str, call: int = 1) -> Iterator[None]:
    """Inject a crash just before call number `call` to `owner.function`; the block must raise."""
    original = getattr(owner, function)
    call_counter = count(1)

    def crash_or_delegate(*args, **kwargs):
        if next(call_counter) == call:
            raise SimulatedCrash("stopped by the test")
        return original(*args, **kwargs)

    with patch.object(owner, function, crash_or_delegate):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped by the test"
        ):
            yield


@contextmanager
def work_done(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Yield metrics (`jobs`, `rows_read`, `tasks`), populated from the Spark event log on exit."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm
    metrics = SimpleNamespace()
    log_conf = context.getConf().set("spark.eventLog.compress", "false")
    log_conf.set("spark.eventLog.rolling.enabled", "false")
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            log_conf,
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            yield metrics
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        events = [
            json.loads(line)
            for line in Path(log_dir, "events").read_bytes().splitlines()
        ]
    tasks = [event["Task Metrics"] for event in events if "Task Metrics" in event]
    metrics.jobs = sum(event["Event"] == "SparkListenerJobStart" for event in events)
    metrics.rows_read = sum(task["Input Metrics"]["Records Read"] for task in tasks)
    metrics.tasks = tasks


def make_trip(
    requested: str | None = "2022-03-05 10:00", wait: float | None = 120, **columns
) -> dict:
    """Build a raw trip from a request time and a wait in seconds, with that month's file name."""
    requested_at = requested and datetime.fromisoformat(requested)
    on_scene_at = (
        requested_at + timedelta(seconds=wait)
        if requested_at and wait is not None
        else None
    )
    return {
        "hvfhs_license_num": "HV0003",
        "request_datetime": requested_at,
        "on_scene_datetime": on_scene_at,
        "pulocationid": 1,
        "dolocationid": 2,
        "file_name": f"rides_{(requested or '2022-03')[:7]}.parquet",
        **columns,
    }


def create_raw_trips_df(spark: SparkSession, trips: Sequence[Mapping]) -> DataFrame:
    """Create a DataFrame of raw trips."""
    return create_local_df(spark, trips, TRIPS_SCHEMA)


def create_decoded_trips_df(spark: SparkSession, trips: Sequence[Mapping]) -> DataFrame:
    """Create a DataFrame of decoded trips from raw trips, with or without `delivered_at`."""
    return decode_trips(create_local_df(spark, trips, TRIP_UPDATES_SCHEMA))


def write_parquet_file(path: Path, table_name: str, rows: Sequence[Mapping]) -> str:
    """Write rows to a single Parquet file using the schema of the named input table."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMA_BY_TABLE[table_name])),
        path,
    )
    return str(path)


def write_tables(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write every input table to `data_dir`; omitted tables are written empty."""
    for name in SCHEMA_BY_TABLE:
        write_parquet_file(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def get_data_file_mtimes(root: str | Path) -> dict[str, int]:
    """Return the modification time of each non-hidden file under `root`, by relative path."""
    files = {
        file.relative_to(root): file for file in Path(root).rglob("*") if file.is_file()
    }
    return {
        str(relative_path): file.stat().st_mtime_ns
        for relative_path, file in files.items()
        if not any(part.startswith(("_", ".")) for part in relative_path.parts)
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by `explain`."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB over the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMA_BY_TABLE:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return pa.table(connection.sql(sql))


def reference_decoded_trips(data_dir: str, condition: str) -> list[SimpleNamespace]:
    """Return trips matching a SQL condition, decoded by DuckDB rather than the code under test."""
    sql = f"SELECT * FROM ({load_sql_definition('decoded_trips')}) WHERE {condition}"
    return [SimpleNamespace(**row) for row in run_sql(sql, data_dir).to_pylist()]


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and float columns as the last sort keys."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in fields]
    table = table.sort_by(sort_keys, null_placement="at_start")
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floats are compared with a tolerance to allow for differences in summation order.
    """
    actual, expected = (
        r.toArrow() if isinstance(r, DataFrame) else r for r in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
