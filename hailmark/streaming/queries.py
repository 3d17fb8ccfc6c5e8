"""Entry points for running the streaming jobs on the tables in a data directory.

Each job writes to a new workspace in the shared directory and returns its output table once all
available files have been processed.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from hailmark.runtime import new_workspace_path
from hailmark.sources.base_table import base_table
from hailmark.sources.metric_tables import company_metrics_table, zone_ranking_table
from hailmark.sources.schemas import DATASET_LOG_SCHEMA
from hailmark.sources.tables import resolve_table_path, read_table, read_trips
from hailmark.streaming import base, metrics, quotes, status
from hailmark.streaming.files import stream_files, stream_trips
from hailmark.trips import count_with_on_scene, requested_before


def _new_stream_paths(spark: SparkSession) -> tuple[str, str]:
    workspace = new_workspace_path(spark, "stream")
    return f"{workspace}/table", f"{workspace}/checkpoint"


def _read_trip_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_trips(spark, resolve_table_path(spark, data_dir, "trips"))


def stream_preprocess_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the base table from a stream of trip files."""
    root, checkpoint = _new_stream_paths(spark)
    table = base_table(spark, root)
    base.append_to_base(_read_trip_stream(spark, data_dir), table, checkpoint)
    return table.read(missing_ok=True).drop("delivered_at")


def stream_company_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update monthly market share and mean wait per company from a stream of trip files."""
    root, checkpoint = _new_stream_paths(spark)
    table = company_metrics_table(spark, root)
    metrics.keep_company_metrics(_read_trip_stream(spark, data_dir), table, checkpoint)
    return table.read(missing_ok=True)


def stream_popular_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the monthly zone ranking from a stream of trip files."""
    root, checkpoint = _new_stream_paths(spark)
    table = zone_ranking_table(spark, root)
    metrics.keep_zone_ranking(_read_trip_stream(spark, data_dir), table, checkpoint)
    return table.read(missing_ok=True).drop("prev_trips", "prev_share_pct", "prev_rank")


def stream_hourly_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update hourly request counts and wait times per zone from a stream of trip files."""
    root, checkpoint = _new_stream_paths(spark)
    table = metrics.hourly_demand_table(spark, root)
    metrics.keep_hourly_demand(_read_trip_stream(spark, data_dir), table, checkpoint)
    return table.read(missing_ok=True).drop("wait_sum_sec", "year_month")


def stream_ingest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each dataset's loading status from the ingest log stream."""
    root, checkpoint = _new_stream_paths(spark)
    table = status.loading_status_table(spark, root)
    log = stream_files(
        spark, resolve_table_path(spark, data_dir, "dataset_log"), DATASET_LOG_SCHEMA
    )
    status.upsert_loading_status(
        log, read_table(spark, data_dir, "dataset_meta"), table, checkpoint
    )
    return table.read(missing_ok=True).drop("id_block")


def stream_eta_quotes(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 6, 1)
) -> DataFrame:
    """Quote an ETA for each streamed request on or after `cutoff`, based on trips before it."""
    output_path, checkpoint = _new_stream_paths(spark)
    means_path = new_workspace_path(spark, "mean-waits")
    is_before_cutoff = requested_before(cutoff)
    quotes.store_mean_waits(
        read_trips(spark, data_dir).filter(is_before_cutoff), means_path
    )
    requests = _read_trip_stream(spark, data_dir).filter(~is_before_cutoff)
    quotes.quote_requests(requests, means_path, output_path, checkpoint)
    return quotes.read_quotes(spark, output_path)
