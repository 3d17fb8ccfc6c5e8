"""Incremental updates to the metric tables from a stream of decoded trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide

from hailmark.functions.calendar import at_hour, hour_of, year_month_of
from hailmark.functions.waits import wait_seconds
from hailmark.market.share import company_totals
from hailmark.operators.keyed import upsert
from hailmark.operators.ranking import with_share
from hailmark.plans.publish import ETA_ROWS_PER_FILE
from hailmark.plans.redelivery import refresh_ranking
from hailmark.runtime import truncate_lineage, collect_distinct_values
from hailmark.sources.metric_files import ETA_ROWS
from hailmark.sources.partitioned import PartitionedTable
from hailmark.sources.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, schema_of
from hailmark.streaming.files import foreach_update_batch, foreach_append_batch
from hailmark.trips import filter_not_null
from hailmark.waits.monthly import build_training_rows
from hailmark.zones.popularity import zone_counts

HOURLY_DEMAND_SCHEMA = schema_of(
    pu_id=BIGINT,
    hour_start=TIMESTAMP,
    trips=BIGINT,
    timed_trips=BIGINT,
    avg_wait_sec=DOUBLE,
    max_wait_sec=BIGINT,
    wait_sum_sec=BIGINT,
    year_month=STRING,
)


def keep_company_metrics(
    trips: DataFrame, history: PartitionedTable, checkpoint: str
) -> None:
    """Update market share and mean wait for the months affected by each micro-batch.

    The streaming state holds one row per company and month.
    """

    def upsert_batch(updates: DataFrame) -> None:
        history.recover()
        months = collect_distinct_values(updates, "year_month")
        totals = upsert(
            history.read(months, missing_ok=True), updates, ["company", "year_month"]
        )
        history.replace(months, with_share(totals, "year_month"))

    foreach_update_batch(company_totals(trips), checkpoint, upsert_batch)


def keep_zone_ranking(
    trips: DataFrame, ranking: PartitionedTable, checkpoint: str
) -> None:
    """Recompute the ranking for each month affected by a micro-batch, and for the following month.

    The streaming state holds one row per zone and month.
    """

    def upsert_batch(updates: DataFrame) -> None:
        ranking.recover()
        months = collect_distinct_values(updates, "year_month")
        counts = upsert(
            ranking.read(months, missing_ok=True), updates, ["year_month", "pu_id"]
        )
        refresh_ranking(ranking, months, counts)

    foreach_update_batch(zone_counts(trips), checkpoint, upsert_batch)


def append_eta_rows(
    trips: DataFrame,
    output_path: str,
    checkpoint: str,
    rows_per_file: int = ETA_ROWS_PER_FILE,
) -> None:
    """Append each streamed trip's wait time to the CSV export without rewriting existing files.

    Avoids Spark's file sink, whose metadata log would hide batch-exported files from readers.
    """

    def append_batch(batch: DataFrame, change_id: str) -> None:
        ETA_ROWS.append(batch, output_path, change_id, rows_per_file)

    foreach_append_batch(build_training_rows(trips), checkpoint, append_batch)


def hourly_demand_table(spark: SparkSession, root: str) -> PartitionedTable:
    """Return the table of request counts and wait times per zone and hour, stored at `root`."""
    return PartitionedTable(spark, root, HOURLY_DEMAND_SCHEMA)


def keep_hourly_demand(
    trips: DataFrame, demand: PartitionedTable, checkpoint: str
) -> None:
    """Merge each micro-batch exactly once into the stored totals per zone and hour.

    Late data can update any hour, so streaming state would grow without bound. The totals are
    stored in the table instead, and each batch reads only the month partitions it affects.
    """

    def merge_batch(batch: DataFrame, change_id: str) -> None:
        if demand.has_applied(change_id):
            return
        batch_totals = truncate_lineage(_aggregate_by_hour(batch))
        months = collect_distinct_values(batch_totals, "year_month")
        stored = demand.read(months, missing_ok=True).select(batch_totals.columns)
        demand.replace(
            months,
            _merge_hourly_totals(stored.union(batch_totals)),
            change_id=change_id,
        )

    # Spark computes every column passed to foreachBatch, so prune unused columns beforehand.
    requests = filter_not_null(trips, "request_ts", "pu_id").select(
        "pu_id",
        "trip_date",
        hour_of("request_ts").alias("hour"),
        wait_seconds().alias("wait_sec"),
    )
    foreach_append_batch(requests, checkpoint, merge_batch)


def _aggregate_by_hour(requests: DataFrame) -> DataFrame:
    return (
        requests.groupBy("pu_id", "trip_date", "hour")
        .agg(
            at_hour("trip_date", "hour").alias("hour_start"),
            year_month_of("trip_date").alias("year_month"),
            count("*").alias("trips"),
            count("wait_sec").alias("timed_trips"),
            F.sum("wait_sec").alias("wait_sum_sec"),
            F.max("wait_sec").alias("max_wait_sec"),
        )
        .drop("trip_date", "hour")
    )


def _merge_hourly_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("year_month", "pu_id", "hour_start").agg(
        *(F.sum(name).alias(name) for name in ("trips", "timed_trips", "wait_sum_sec")),
        try_divide(F.sum("wait_sum_sec"), F.sum("timed_trips")).alias("avg_wait_sec"),
        F.max("max_wait_sec").alias("max_wait_sec"),
    )
