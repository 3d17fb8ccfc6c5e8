"""Route metrics, where a route is an ordered pair of pick-up and drop-off zones.

Route cardinality is quadratic in the zone count, so no step puts all routes in one window.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from hailmark.functions.calendar import enclosing_periods, month_number
from hailmark.functions.numbers import percent
from hailmark.operators.periods import with_rank_change
from hailmark.operators.ranking import with_distributed_rank
from hailmark.sources.partitioned import PartitionedTable
from hailmark.sources.schemas import BIGINT, STRING, schema_of
from hailmark.trips import count_trips, filter_not_null

# 2^15 HyperLogLog registers: a standard error of 0.6 % in 32 kB.
SKETCH_BITS = 15

_SUMMARY_SCHEMA = schema_of(
    company=STRING, year_month=STRING, trips=BIGINT, sketch=BinaryType()
)


def route_ranking(trips: DataFrame) -> DataFrame:
    """Return each route's monthly trip share and rank, compared with the previous month."""
    valid_trips = filter_not_null(trips, "trip_date", "pu_id", "do_id")
    counts = filter_not_null(
        count_trips(valid_trips, "year_month", "pu_id", "do_id"), "year_month"
    )
    ranked = with_distributed_rank(counts, "year_month").select(
        *counts.columns, percent("trips", "period_total").alias("share_pct"), "rank"
    )
    rank_changes = with_rank_change(ranked, ["pu_id", "do_id"], month_number())
    return rank_changes.select(*ranked.columns, "prev_trips", "prev_rank", "rank_var")


def find_frequent_routes(trips: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return routes that account for at least 1 / `one_in` of a non-null company's trips.

    Partial aggregation before the shuffle makes exact route counts as cheap as a
    frequent-items sketch, so `est_trips` is exact.
    """
    counts = count_trips(
        filter_not_null(trips, "company", "pu_id", "do_id"), "company", "pu_id", "do_id"
    )
    totals = counts.groupBy("company").agg(F.sum("trips").alias("company_trips"))
    # Safe to broadcast: at most one row per company in the licence table.
    return (
        counts.join(broadcast(totals), "company")
        .filter(col("trips") * one_in >= col("company_trips"))
        .withColumnRenamed("trips", "est_trips")
    )


def route_summary_table(spark: SparkSession, root: str) -> PartitionedTable:
    """Return the partitioned table at `root` that stores `route_summaries` output."""
    return PartitionedTable(spark, root, _SUMMARY_SCHEMA)


def route_summaries(trips: DataFrame) -> DataFrame:
    """Return the trip count and a mergeable HyperLogLog route sketch per company and month."""
    sketch = hll_sketch_agg(xxhash64("pu_id", "do_id"), SKETCH_BITS)
    return (
        filter_not_null(trips, "trip_date", "pu_id", "do_id")
        .groupBy("company", "year_month")
        .agg(count("*").alias("trips"), sketch.alias("sketch"))
    )


def estimate_distinct_routes(summaries: DataFrame) -> DataFrame:
    """Estimate distinct routes per company for each month, each year and all time."""
    return (
        summaries.withColumn("period", explode(enclosing_periods()))
        .groupBy("company", "period")
        .agg(
            F.sum("trips").alias("trips"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("routes"),
        )
    )
