"""Market report queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hailmark.market import competition, levers
from hailmark.sources.tables import read_trips


def zone_company_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return market share and leader changes for each pickup zone."""
    return competition.find_zone_leaders(read_trips(spark, data_dir))


def share_change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute share changes to demand shifts between zones or gains and losses within zones."""
    return competition.attribute_share_change(read_trips(spark, data_dir))


def target_zones(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` zones by competitor trip count for each company and month."""
    return competition.find_target_zones(read_trips(spark, data_dir), k)


def fare_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each company's monthly fares with competitor fares on the same routes."""
    return levers.compare_competitor_fares(read_trips(spark, data_dir))


def share_response_to_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how each company's zone share changes with its wait time relative to competitors."""
    return levers.estimate_share_response(read_trips(spark, data_dir))
