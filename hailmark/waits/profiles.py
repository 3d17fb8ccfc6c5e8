"""Wait time distributions by duration, hour of week and zone."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    zeroifnull,
)

from hailmark.functions.calendar import (
    DAYS_PER_WEEK,
    HOURS_PER_DAY,
    enclosing_periods,
    hour_of,
    weekday,
)
from hailmark.functions.numbers import percent, integer_divide
from hailmark.functions.waits import wait_seconds, round_to_minutes
from hailmark.operators.histograms import cumulative_histogram
from hailmark.operators.periods import fill_missing_slots
from hailmark.trips import filter_not_null, timed_trips

# A KLL sketch of this size has a rank error under 0.4% at 99% confidence and uses about 20 kB.
SKETCH_SIZE = 800


def minute_histogram(trips: DataFrame) -> DataFrame:
    """Count each company's trips by wait time in whole minutes, with cumulative percentages."""
    rounded_waits = timed_trips(trips).withColumn(
        "wait_min", round_to_minutes("wait_sec")
    )
    return cumulative_histogram(rounded_waits, ["company"], "wait_min").select(
        "company",
        "wait_min",
        col("frequency").alias("trips"),
        percent("at_or_below", "total").alias("cumulative_pct"),
    )


def weekly_profile(trips: DataFrame) -> DataFrame:
    """Compute request count and mean wait per non-null company for all 168 hours of the week."""
    hour_of_week = (weekday("trip_date") - 1) * HOURS_PER_DAY + hour_of("request_ts")
    hourly_stats = (
        filter_not_null(trips, "company", "request_ts")
        .groupBy("company", hour_of_week.alias("slot"))
        .agg(
            count("*").alias("trips"),
            count("on_scene_ts").alias("timed_trips"),
            avg(wait_seconds()).alias("avg_wait_sec"),
        )
    )
    return fill_missing_slots(
        hourly_stats, ["company"], "slot", DAYS_PER_WEEK * HOURS_PER_DAY
    ).select(
        "company",
        (integer_divide("slot", HOURS_PER_DAY) + 1).cast("int").alias("weekday"),
        (col("slot") % HOURS_PER_DAY).alias("hour"),
        zeroifnull("trips").alias("trips"),
        zeroifnull("timed_trips").alias("timed_trips"),
        "avg_wait_sec",
    )


def approx_zone_percentiles(trips: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 wait times per zone for each month, each year and all time.

    KLL sketches are built once per zone and month, then merged for the yearly and 'all' rollups.
    """
    monthly_sketches = (
        filter_not_null(timed_trips(trips), "pu_id")
        .groupBy("pu_id", "year_month")
        .agg(kll_sketch_agg_bigint("wait_sec", SKETCH_SIZE).alias("sketch"))
    )
    merged_sketches = (
        monthly_sketches.withColumn("period", explode(enclosing_periods()))
        .groupBy("pu_id", "period")
        .agg(kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))
    )
    percentile_cols = (
        kll_sketch_get_quantile_bigint("sketch", lit(pct / 100)).alias(f"p{pct}_sec")
        for pct in (50, 90, 99)
    )
    timed_count = kll_sketch_get_n_bigint("sketch").alias("timed_trips")
    return merged_sketches.select("pu_id", "period", timed_count, *percentile_cols)
