"""Demand report queries that read their input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hailmark.demand import requests
from hailmark.sources.tables import read_table, read_trips


def _read_trips_and_unserved(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    unserved = read_table(spark, data_dir, "unserved_requests")
    return read_trips(spark, data_dir), requests.decode_unserved_requests(unserved)


def request_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request completion rates and outcome counts per company, zone and month."""
    return requests.compute_completion_rates(*_read_trips_and_unserved(spark, data_dir))


def rider_patience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long each company's riders wait before they cancel."""
    return requests.estimate_wait_survival(*_read_trips_and_unserved(spark, data_dir))
