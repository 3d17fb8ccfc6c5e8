"""Tests for the ingestion cursor and for resuming interrupted ingestion runs."""

from dataclasses import replace
from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameReader
from hailmark.ingestion.listing import reconcile_source_files
from hailmark.runtime import create_local_df
from hailmark.sources.database import read_records
from hailmark.sources.schemas import (
    DATASET_LOG_SCHEMA,
    DATASET_META_SCHEMA,
    SchemaError,
)
from hailmark.streaming.base import append_to_base
from tests.support import collect_sorted_rows

MONTHS = ["2021-11", "2021-12", "2022-01", "2022-02", "2022-03", "2021-11"]
SIZES = {"2021-11": 1, "2021-12": 2, "2022-02": 4, "2022-03": 5}


@pytest.fixture
def catalog(spark):
    links = (f"https://files.example.org/rides_{month}.parquet" for month in MONTHS)
    rows = (
        {"id": dataset_id, "dataset_link": link}
        for dataset_id, link in enumerate(links, 1)
    )
    return create_local_df(spark, rows, DATASET_META_SCHEMA)


def create_catalog_df(spark, links):
    rows = (
        {"id": dataset_id, "dataset_link": link}
        for dataset_id, link in enumerate(links, 1)
    )
    return create_local_df(spark, rows, DATASET_META_SCHEMA)


def test_jdbc_columns_are_mapped_by_position_and_cast_to_schema(spark):
    noon = "2022-03-05 12:00:00"
    rows = [
        (dataset_id, "loader", "run", "task", noon, "text", noon)
        for dataset_id in ("7", "NA")
    ]
    with patch.object(
        DataFrameReader, "jdbc", return_value=spark.createDataFrame(rows)
    ):
        log_df = read_records(spark, "dataset_log", "jdbc:made-up")
        with pytest.raises(SchemaError, match="dataset_link"):
            read_records(spark, "dataset_meta", "jdbc:made-up")
    assert log_df.schema == DATASET_LOG_SCHEMA
    logged_at = datetime.fromisoformat(noon)
    assert collect_sorted_rows(log_df.select("dataset_id", "logged_at")) == [
        (None, logged_at),
        (7, logged_at),
    ]
