"""Zone and route reports computed from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hailmark.runtime import new_workspace_path
from hailmark.sources.tables import read_table, read_trips
from hailmark.zones import crowds, growth, popularity, risers, routes


def _compute_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return popularity.zone_ranking(read_trips(spark, data_dir))


def top_locations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each month's top `k` pick-up zones and their lead margins."""
    return popularity.top_zones(_compute_ranking(spark, data_dir), k)


def top_risers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the `k` zones with the largest rank gains in each month."""
    return risers.top_rank_gains(_compute_ranking(spark, data_dir), k)


def significant_risers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rank gains above twice the mean absolute rank change in their rank band."""
    return risers.find_significant_rank_gains(_compute_ranking(spark, data_dir))


def riser_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many months each zone stayed above its previous rank after a gain."""
    return risers.measure_rank_retention(_compute_ranking(spark, data_dir))


def top_rank_streaks(
    spark: SparkSession, data_dir: str, worst_rank: int = 10
) -> DataFrame:
    """Return streaks of consecutive months in which a zone ranked `worst_rank` or better."""
    return risers.find_top_rank_streaks(_compute_ranking(spark, data_dir), worst_rank)


def zone_growth_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company, hour and destination driving each zone's monthly growth."""
    return growth.find_growth_drivers(read_trips(spark, data_dir))


def demand_surges(
    spark: SparkSession, data_dir: str, baseline_days: int = 28, factor: int = 3
) -> DataFrame:
    """Return the days on which a zone's share of requests far exceeds its recent baseline."""
    return growth.detect_surges(read_trips(spark, data_dir), baseline_days, factor)


def crowd_bursts(
    spark: SparkSession, data_dir: str, factor: int = 20, min_trips: int = 5
) -> DataFrame:
    """Return short bursts of pick-up demand per zone and the increase in wait time."""
    return crowds.detect_demand_bursts(read_trips(spark, data_dir), factor, min_trips)


def weekly_dropoff_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly ranking of drop-off zones."""
    return popularity.weekly_destinations(read_trips(spark, data_dir))


def borough_zone_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly pick-ups by borough and zone name, suitable for a treemap."""
    zones = read_table(spark, data_dir, "zones")
    return popularity.borough_shares(read_trips(spark, data_dir), zones)


def popular_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly ranking of routes."""
    return routes.route_ranking(read_trips(spark, data_dir))


def approx_heavy_routes(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Return each company's frequent routes over the full trip history."""
    return routes.find_frequent_routes(read_trips(spark, data_dir), one_in)


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly route sketches and use them to estimate distinct routes per company."""
    summary_table = routes.route_summary_table(
        spark, new_workspace_path(spark, "route-summaries")
    )
    summary_table.overwrite(routes.route_summaries(read_trips(spark, data_dir)))
    return routes.estimate_distinct_routes(summary_table.read())
