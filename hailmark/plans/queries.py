"""End-to-end batch jobs over the tables in a data directory.

Each job writes to a new workspace in the shared directory and returns the output it reads back.
The data directory is never modified.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, lit

from hailmark.functions.calendar import month_number
from hailmark.functions.columns import null_safe_isin
from hailmark.operators.periods import with_offset_values
from hailmark.plans import history, redelivery, verification
from hailmark.runtime import new_workspace_path
from hailmark.sources.base_table import (
    LINEAGE_COLUMNS,
    base_table,
    read_month_range,
    write_by_year_and_month,
)
from hailmark.sources.lake import Lake
from hailmark.sources.metric_tables import (
    ZONE_RANKING_SCHEMA,
    company_metrics_table,
    zone_ranking_table,
)
from hailmark.sources.tables import (
    resolve_table_path,
    read_deliveries,
    read_table,
    read_tables,
    read_trips,
)
from hailmark.trips import count_trips, count_with_on_scene
from hailmark.zones.popularity import zone_counts, zone_ranking


def _build_lake_with_all_files(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake(spark, new_workspace_path(spark, "lake"))
    lake.store.land(read_table(spark, data_dir, "trips"))
    return lake


def _build_lake_with_log(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake(spark, new_workspace_path(spark, "lake"))
    lake.log.append(read_table(spark, data_dir, "dataset_log"))
    return lake


def read_base_month_range(
    spark: SparkSession, data_dir: str, first: str = "202211", last: str = "202302"
) -> DataFrame:
    """Write the base table by year and month, and return daily counts for a range of months."""
    root = new_workspace_path(spark, "base")
    write_by_year_and_month(read_trips(spark, data_dir), root)
    return (
        read_month_range(spark, root, first, last)
        .groupBy("trip_date", "year_month")
        .agg(
            count("*").alias("trips"),
            count("on_scene_ts").alias("with_on_scene"),
            count_distinct("pu_id").alias("pu_zones"),
        )
    )


def land_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all trip files in the source store, and count files and trips per year."""
    landed_trips = _build_lake_with_all_files(spark, data_dir).store.read()
    return (
        count_trips(landed_trips, "year", "file_name")
        .groupBy("year")
        .agg(count("*").alias("files"), F.sum("trips").alias("trips"))
    )


def refresh_popular_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the zone ranking, and refresh the months affected by redelivered files."""
    trips = read_trips(spark, data_dir)
    ranking = zone_ranking_table(spark, new_workspace_path(spark, "zone-ranking"))
    ranking.overwrite(zone_ranking(trips))
    plan = redelivery.plan_redelivery(trips, read_deliveries(spark, data_dir))
    months = redelivery.refresh_ranking(ranking, plan.months, zone_counts(plan.trips))
    is_refreshed = coalesce(null_safe_isin("year_month", months), lit(False)).alias(
        "refreshed"
    )
    return ranking.read().select(
        "year_month", "pu_id", "trips", "rank", "prev_rank", "rank_var", is_refreshed
    )
