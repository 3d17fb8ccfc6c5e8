"""Demand burst detection: many requests from one zone within minutes, e.g. after a concert."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dayofmonth,
    floor,
    last_day,
    min_by,
    trunc,
    try_divide,
    when,
)

from hailmark.functions.calendar import SECONDS_PER_DAY, at_second, clock_seconds
from hailmark.functions.waits import wait_seconds
from hailmark.operators.periods import with_streak_id
from hailmark.trips import filter_not_null

SLOT_SEC = 600


def detect_demand_bursts(
    trips: DataFrame, factor: int = 20, min_trips: int = 5
) -> DataFrame:
    """Find runs of consecutive ten-minute burst slots per zone, with the mean wait of each run.

    A burst slot has at least `min_trips` requests and more than `factor` times the zone's average
    per slot that month. `usual_wait_sec` is the zone's mean wait outside bursts in the month the
    run began. Both windows operate on slots rather than trips, so the date range bounds their size.
    """
    zone_month_window = Window.partitionBy("pu_id", "month")
    slots_in_month = dayofmonth(last_day("month")) * (SECONDS_PER_DAY // SLOT_SEC)
    is_burst = (col("trips") >= min_trips) & (
        col("trips") > factor * col("usual_trips")
    )
    baseline_wait_sum, baseline_wait_count = (
        F.sum(when(~is_burst, col(name))).over(zone_month_window)
        for name in ("wait_sum", "waits")
    )
    burst_slots = (
        _aggregate_by_slot(trips)
        .withColumn(
            "usual_trips", F.sum("trips").over(zone_month_window) / slots_in_month
        )
        .withColumn(
            "usual_wait_sec", try_divide(baseline_wait_sum, baseline_wait_count)
        )
        .filter(is_burst)
    )
    return (
        with_streak_id(burst_slots, ["pu_id"], col("slot"))
        .groupBy("pu_id", "streak")
        .agg(
            at_second(F.min("slot") * SLOT_SEC).alias("started_at"),
            (count("*") * (SLOT_SEC // 60)).alias("minutes"),
            F.sum("trips").alias("trips"),
            F.sum("usual_trips").alias("usual_trips"),
            try_divide(F.sum("wait_sum"), F.sum("waits")).alias("avg_wait_sec"),
            min_by("usual_wait_sec", "slot").alias("usual_wait_sec"),
        )
        .drop("streak")
    )


def _aggregate_by_slot(trips: DataFrame) -> DataFrame:
    slot = floor(clock_seconds("request_ts") / SLOT_SEC).alias("slot")
    return (
        filter_not_null(trips, "request_ts", "pu_id")
        .groupBy("pu_id", trunc("trip_date", "month").alias("month"), slot)
        .agg(
            count("*").alias("trips"),
            count("on_scene_ts").alias("waits"),
            F.sum(wait_seconds()).alias("wait_sum"),
        )
    )
