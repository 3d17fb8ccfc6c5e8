"""Data lake reports built from an object store listing with one row per object version."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    isnull,
    lit,
    max_by,
    regexp_extract,
    sort_array,
    when,
    zeroifnull,
)

from hailmark.functions.file_names import SOURCE_PREFIX
from hailmark.ingestion.catalog import completed_ids, with_routing
from hailmark.sources.lake import BASE_PREFIX, METRICS_PREFIX
from hailmark.sources.metric_files import ALL_METRICS
from hailmark.trips import filter_not_null


def _extract_year_folder(prefix: str) -> Column:
    """Parse the year from the key's folder directly under `prefix`, or null if there is none."""
    key = col("object_key")
    digits = regexp_extract(key, rf"\A{prefix}([0-9]{{1,9}})/", 1)
    return when(key.startswith(prefix), digits.try_cast("int"))


def _aggregate_object_versions(listing: DataFrame) -> DataFrame:
    """Return each key's `versions` count, latest `size_bytes` and `total_bytes` across versions.

    Rows with the same key and timestamp are deduplicated into one version with the largest size.
    """
    return (
        listing.groupBy("object_key", "last_modified")
        .agg(F.max("size_bytes").alias("size"))
        .groupBy("object_key")
        .agg(
            count("*").alias("versions"),
            max_by("size", "last_modified").alias("size_bytes"),
            F.sum("size").alias("total_bytes"),
        )
    )


def get_latest_year_paths(listing: DataFrame) -> DataFrame:
    """Return one row with the latest source year and its input and output paths (null if none)."""
    source_objects = listing.filter(col("object_key").startswith(SOURCE_PREFIX))
    prefixes = {
        "source_path": SOURCE_PREFIX,
        "preprocess_path": BASE_PREFIX,
        "analyze_path": METRICS_PREFIX,
    }
    year = col("latest_year").cast("string")
    return source_objects.select(
        F.max(_extract_year_folder(SOURCE_PREFIX)).alias("latest_year")
    ).withColumns(
        {name: concat(lit(prefix), year, lit("/")) for name, prefix in prefixes.items()}
    )


def reconcile_source_files(
    catalog: DataFrame, log: DataFrame, listing: DataFrame
) -> DataFrame:
    """Return the reconciliation status of every source file in the catalog or the object store.

    The first matching status applies: 'stray' (not in the catalog), 'lost' (logged as loaded but
    missing), 'pending', 'unlogged' (present but never logged), 'empty' or 'ok'.
    """
    completed = completed_ids(log).withColumn("logged", lit(True))
    expected = (
        with_routing(filter_not_null(catalog, "dataset_link"))
        .join(completed, "id", "left")
        .groupBy(col("target_key").alias("object_key"))
        .agg(F.max("id").alias("dataset_id"), (count("logged") > 0).alias("logged"))
    )
    key = col("object_key")
    stored = _aggregate_object_versions(listing.filter(key.startswith(SOURCE_PREFIX)))
    status = (
        when(isnull("dataset_id"), "stray")
        .when(isnull("versions") & col("logged"), "lost")
        .when(isnull("versions"), "pending")
        .when(~col("logged"), "unlogged")
        .when(col("size_bytes") > 0, "ok")
        .otherwise("empty")
    )
    is_folder_marker = isnull("dataset_id") & key.endswith("/")
    files = expected.join(stored, "object_key", "full").filter(~is_folder_marker)
    return files.select(
        "object_key",
        "dataset_id",
        zeroifnull("versions").alias("versions"),
        "size_bytes",
        status.alias("status"),
    )


def check_year_freshness(listing: DataFrame) -> DataFrame:
    """Return the last write time of each stage and a freshness status for each source year.

    The daily run only analyses the latest year. If December data lands together with January's, or
    an older file is corrected, that year stays 'stale' until it is backfilled. The four metric jobs
    fail independently, so `analyzed_at` is the oldest of their last write times. A year without the
    base table or any one of the four outputs is 'missing'. All other years are 'current'.
    """
    key = col("object_key")

    def max_last_modified(condition: Column) -> Column:
        return F.max(when(condition, col("last_modified")))

    metric_folder = regexp_extract(key, rf"\A{METRICS_PREFIX}[0-9]+/([^/]*)/", 1)
    metric_timestamps = array(
        [max_last_modified(metric_folder == metric.folder) for metric in ALL_METRICS]
    )
    stage_timestamps = {
        "landed_at": max_last_modified(key.startswith(SOURCE_PREFIX)),
        "preprocessed_at": max_last_modified(key.startswith(BASE_PREFIX)),
        # Nulls sort first, so this is null if any metric output is missing.
        "analyzed_at": sort_array(metric_timestamps)[0],
    }
    year = coalesce(
        *map(_extract_year_folder, (SOURCE_PREFIX, BASE_PREFIX, METRICS_PREFIX))
    )
    timestamps_by_year = (
        listing.filter(~key.endswith("/"))
        .groupBy(year.alias("year"))
        .agg(*(timestamp.alias(name) for name, timestamp in stage_timestamps.items()))
    )
    landed_at, preprocessed_at, analyzed_at = map(col, stage_timestamps)
    status = (
        when(preprocessed_at.isNull() | analyzed_at.isNull(), "missing")
        .when((landed_at > preprocessed_at) | (preprocessed_at > analyzed_at), "stale")
        .otherwise("current")
    )
    return filter_not_null(timestamps_by_year, "year", "landed_at").withColumn(
        "status", status
    )


def compute_storage_usage(listing: DataFrame) -> DataFrame:
    """Return object and version counts and current and superseded bytes per lake area and year.

    Every daily run overwrites a year's outputs, so a versioned store accumulates unused noncurrent
    versions. Keys outside the year folders are grouped under a null area and year.
    """
    year_by_area = {
        area: _extract_year_folder(area)
        for area in (SOURCE_PREFIX, BASE_PREFIX, METRICS_PREFIX)
    }
    object_area = coalesce(
        *(when(year.isNotNull(), area) for area, year in year_by_area.items())
    )
    current_bytes, total_bytes = (
        zeroifnull(F.sum(name)) for name in ("size_bytes", "total_bytes")
    )
    return (
        _aggregate_object_versions(listing.filter(~col("object_key").endswith("/")))
        .groupBy(
            object_area.alias("area"), coalesce(*year_by_area.values()).alias("year")
        )
        .agg(
            count("*").alias("objects"),
            F.sum("versions").alias("versions"),
            current_bytes.alias("current_bytes"),
            (total_bytes - current_bytes).alias("superseded_bytes"),
        )
    )
