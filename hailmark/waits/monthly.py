"""Wait time metrics per company and month, and the underlying per-trip rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, stddev_samp

from hailmark.functions.numbers import percent
from hailmark.functions.waits import published_mean_wait, wait_seconds, round_to_minutes
from hailmark.operators.histograms import exact_percentiles
from hailmark.trips import filter_not_null, timed_trips


def average_wait(trips: DataFrame) -> DataFrame:
    """Compute the published mean wait in whole minutes per company and month with timed trips."""
    by_month = timed_trips(trips).groupBy("company", "year_month")
    return by_month.agg(published_mean_wait().alias("wait_min"))


def build_training_rows(trips: DataFrame) -> DataFrame:
    """Return one row per timed trip with the ETA model features and the wait in whole minutes."""
    wait_min = round_to_minutes("wait_sec").cast("double").alias("wait_min")
    return timed_trips(trips).select("company", "trip_date", "pu_id", "do_id", wait_min)


def wait_mean_and_stddev(trips: DataFrame) -> DataFrame:
    """Compute the unrounded mean and sample standard deviation of wait times, in seconds."""
    return (
        timed_trips(trips)
        .groupBy("company", "year_month")
        .agg(
            count("*").alias("timed_trips"),
            avg("wait_sec").alias("avg_wait_sec"),
            stddev_samp("wait_sec").alias("stddev_wait_sec"),
        )
    )


def monthly_percentiles(trips: DataFrame) -> DataFrame:
    """Compute the exact p50, p90, p99 and maximum wait times, in seconds."""
    percentiles = {"p50_sec": 50, "p90_sec": 90, "p99_sec": 99, "max_sec": 100}
    return exact_percentiles(
        timed_trips(trips), ["company", "year_month"], "wait_sec", percentiles
    ).withColumnRenamed("total", "timed_trips")


def service_levels(
    trips: DataFrame, thresholds_min: tuple[int, ...] = (5, 10)
) -> DataFrame:
    """Count timed trips and compute the percentage of them within each wait time threshold."""
    wait = col("wait_sec")
    timed_count = count("wait_sec")
    within_threshold_pcts = (
        percent(count_if(wait <= minutes * 60), timed_count).alias(
            f"within_{minutes}_pct"
        )
        for minutes in thresholds_min
    )
    return (
        filter_not_null(trips, "request_ts")
        .withColumn("wait_sec", wait_seconds())
        .groupBy("company", "year_month")
        .agg(
            count("*").alias("trips"),
            timed_count.alias("timed_trips"),
            count_if(wait < 0).alias("early_trips"),
            *within_threshold_pcts,
        )
    )
