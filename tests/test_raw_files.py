"""Tests for reading raw files with schema drift."""

from datetime import UTC, datetime
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hailmark.sources import footers, raw_files
from hailmark.sources.raw_files import read_raw_trips
from hailmark.sources.schemas import TRIPS_SCHEMA, SchemaError
from tests.support import collect_sorted_rows, work_done

NOON = datetime(2022, 3, 5, 12)


def write(path, drop=(), **overrides):
    default_columns = {
        "hvfhs_license_num": ["HV0003"],
        "request_datetime": [NOON],
        "on_scene_datetime": [NOON],
        "pulocationid": [1],
        "dolocationid": [2],
    }
    selected_columns = {
        name: values for name, values in default_columns.items() if name not in drop
    }
    pq.write_table(
        pa.table(dict(reversed((selected_columns | overrides).items()))), path
    )


@pytest.fixture(params=[256, 1], ids=["few files", "many files"], autouse=True)
def footers_per_task(request, monkeypatch):
    monkeypatch.setattr(footers, "FOOTERS_PER_TASK", request.param)


@pytest.mark.parametrize("mind_case", ["false", "true"])
def test_schema_variants_are_normalized_to_declared_schema(
    spark, settings, tmp_path, mind_case
):
    settings({"spark.sql.caseSensitive": mind_case})
    narrow_columns = {
        "pulocationid": pa.array([7], pa.int32()),
        "tips": pa.array([1.5], pa.float32()),
    }
    write(tmp_path / "a.parquet", drop=["on_scene_datetime"], **narrow_columns)
    write(
        tmp_path / "b.parquet",
        drop=["pulocationid"],
        PULocationID=[2**40],
        airport_fee=[2.5],
    )
    write(
        tmp_path / "c d+%20.parquet",
        hvfhs_license_num=pa.array(["HV0005"]).dictionary_encode(),
        on_scene_datetime=pa.array([NOON], pa.timestamp("ms")),
        tips=pa.array([3], pa.int16()),
    )
    trips_df = read_raw_trips(spark, str(tmp_path))
    assert trips_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in TRIPS_SCHEMA
    ]
    assert collect_sorted_rows(
        trips_df.select("file_name", "pulocationid", "on_scene_datetime", "tips")
    ) == [
        ("a.parquet", 7, None, 1.5),
        ("b.parquet", 2**40, NOON, None),
        ("c d+%20.parquet", 1, NOON, 3.0),
    ]
    all_columns_df = read_raw_trips(spark, str(tmp_path), keep_others=True)
    assert collect_sorted_rows(all_columns_df.select("airport_fee")) == [
        (None,),
        (None,),
        (2.5,),
    ]


@pytest.mark.parametrize(
    ("fault", "complaint"),
    [
        ({"drop": ["dolocationid"]}, "required column dolocationid is missing"),
        ({"pulocationid": ["1"]}, "column pulocationid is string, expected bigint"),
        ({"pulocationid": [1.0]}, "column pulocationid is double, expected bigint"),
        ({"PULocationID": [1]}, "column pulocationid occurs in 2 spellings"),
        (
            {"request_datetime": [NOON.replace(tzinfo=UTC)]},
            "column request_datetime is timestamp",
        ),
    ],
)
def test_schema_error_reports_invalid_file_and_column(
    spark, tmp_path, fault, complaint
):
    write(tmp_path / "a.parquet")
    write(tmp_path / "bad.parquet", **fault)
    write(tmp_path / "c.parquet")
    with pytest.raises(SchemaError, match=f"bad.parquet: {complaint}"):
        read_raw_trips(spark, str(tmp_path))


def test_type_mismatch_in_unused_column_is_ignored(spark, tmp_path):
    write(tmp_path / "a.parquet", tips=["none"])
    assert (
        read_raw_trips(spark, str(tmp_path), columns=raw_files.REQUIRED_COLUMNS).count()
        == 1
    )


def test_undeclared_column_with_type_drift_uses_widest_type(spark, tmp_path):
    fees = {"a": pa.nulls(1), "b": pa.array([2.5]), "c": pa.array([3], pa.int32())}
    for name, fee in fees.items():
        write(tmp_path / f"{name}.parquet", airport_fee=fee, tolls=pa.nulls(1))
    trips_df = read_raw_trips(spark, str(tmp_path), keep_others=True)
    assert collect_sorted_rows(trips_df.select("airport_fee", "tolls")) == [
        (None, None),
        (2.5, None),
        (3, None),
    ]
    write(tmp_path / "d.parquet", airport_fee=["none"])
    with pytest.raises(SchemaError, match="d.parquet: column airport_fee is string"):
        read_raw_trips(spark, str(tmp_path), keep_others=True)


@pytest.mark.parametrize(
    ("name", "stand_in"),
    [("_ARROW_SCHEMES", {}), ("FileSystem", Mock(**{"from_uri.side_effect": OSError}))],
    ids=["unknown store", "no client"],
)
def test_validation_runs_no_spark_jobs_when_arrow_cannot_open_filesystem(
    spark, tmp_path, monkeypatch, name, stand_in
):
    monkeypatch.setattr(footers, name, stand_in)
    write(tmp_path / "a.parquet")
    write(tmp_path / "bad.parquet", drop=["dolocationid"])
    with work_done(spark) as metrics:
        with pytest.raises(
            SchemaError, match="bad.parquet: required column dolocationid"
        ):
            read_raw_trips(spark, str(tmp_path))
    assert metrics.jobs == 0
    (tmp_path / "note.parquet").write_text("Made up for the test: no Parquet.")
    with pytest.raises(SchemaError, match="note.parquet: not a Parquet file"):
        read_raw_trips(spark, str(tmp_path))
