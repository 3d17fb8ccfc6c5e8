"""Ingestion report queries that read their input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hailmark.ingestion import listing
from hailmark.sources.tables import read_table, read_tables


def latest_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest source year in the object store and its input and output paths."""
    return listing.get_latest_year_paths(read_table(spark, data_dir, "lake_objects"))


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source files, flagging those that are missing, empty, unlogged or uncatalogued."""
    tables = read_tables(spark, data_dir, "dataset_meta", "dataset_log", "lake_objects")
    return listing.reconcile_source_files(*tables)


def stale_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which years have outputs older than their source files and need a backfill."""
    return listing.check_year_freshness(read_table(spark, data_dir, "lake_objects"))


def store_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the storage used by current and superseded object versions per area and year."""
    return listing.compute_storage_usage(read_table(spark, data_dir, "lake_objects"))
