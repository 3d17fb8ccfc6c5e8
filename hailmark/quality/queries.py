"""Data quality reports over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hailmark.quality import audits, repeats, validation
from hailmark.runtime import new_workspace_path
from hailmark.sources.tables import read_table, read_trips


def company_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each licence code with its company and the first and last month it appears in."""
    return audits.summarize_licenses(read_trips(spark, data_dir))


def source_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count misfiled rows and missing values in each delivered file."""
    return audits.profile_files(read_trips(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each month's completeness after its own file and after each later file."""
    return audits.completeness_by_delay(read_trips(spark, data_dir))


def missing_company_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the delivered months in which a company is missing, and whether it reappears."""
    return audits.find_company_gaps(read_trips(spark, data_dir))


def month_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips after filtering to the months found in file names."""
    return validation.count_trips_in_file_months(read_trips(spark, data_dir))


def repeated_trips_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate trips per company and month."""
    return repeats.count_duplicates(read_table(spark, data_dir, "trips"))


def edition_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows kept, added and dropped by each redelivered file version."""
    updates = read_table(spark, data_dir, "trip_updates")
    return repeats.diff_file_versions(read_table(spark, data_dir, "trips"), updates)


def quarantine_bad_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split trips into accepted and quarantine tables, and count them by verdict."""
    workspace = new_workspace_path(spark, "validation")
    paths = f"{workspace}/accepted", f"{workspace}/quarantine"
    zones = read_table(spark, data_dir, "zones")
    validation.quarantine(read_table(spark, data_dir, "trips"), zones, *paths)
    return validation.count_verdicts(spark, *paths)
