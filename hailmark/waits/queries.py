"""Entry points for running the wait time reports on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hailmark.sources.tables import read_trips
from hailmark.waits import comparison, congestion, monthly, options, profiles


def wait_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's wait time distribution in whole minutes."""
    return profiles.minute_histogram(read_trips(spark, data_dir))


def avg_wait_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wait time mean and standard deviation in seconds, without the published rounding."""
    return monthly.wait_mean_and_stddev(read_trips(spark, data_dir))


def wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact wait time percentiles per company and month."""
    return monthly.monthly_percentiles(read_trips(spark, data_dir))


def approx_wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate wait time percentiles per zone by month, by year and for all time."""
    return profiles.approx_zone_percentiles(read_trips(spark, data_dir))


def wait_service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of arrivals within five and ten minutes per company and month."""
    return monthly.service_levels(read_trips(spark, data_dir))


def wait_by_hour_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's demand and mean wait for all 168 hours of the week."""
    return profiles.weekly_profile(read_trips(spark, data_dir))


def wait_by_ride_option(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match rates and extra wait times for shared and wheelchair-accessible requests."""
    return options.summarize_ride_options(read_trips(spark, data_dir))


def wait_gap_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each company's mean wait with that of its competitors per zone and month."""
    return comparison.compare_competitor_waits(read_trips(spark, data_dir))


def adjusted_company_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's mean wait, controlling for zone, hour and month."""
    return comparison.compute_adjusted_waits(read_trips(spark, data_dir))


def wait_share_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between monthly mean wait and market share per company."""
    return comparison.correlate_wait_with_share(read_trips(spark, data_dir))


def wait_revenue_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between daily mean wait and fare revenue per company."""
    return comparison.correlate_wait_with_revenue(read_trips(spark, data_dir))


def wait_by_zone_load(
    spark: SparkSession, data_dir: str, lookback_min: int = 15
) -> DataFrame:
    """Return mean waits by the zone's request count in the preceding `lookback_min` minutes."""
    return congestion.waits_by_load(read_trips(spark, data_dir), lookback_min)


def peak_waiting_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrently waiting riders per zone and month."""
    return congestion.peak_waiting(read_trips(spark, data_dir))
