"""Dispatch report queries that read their input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hailmark.dispatch import fleet, flows
from hailmark.sources.tables import read_trips


def zone_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net vehicle inflow per zone and hour of the day."""
    return flows.compute_flow_balance(read_trips(spark, data_dir))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's PageRank in the monthly trip graph."""
    return flows.compute_flow_rank(read_trips(spark, data_dir))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest driving time between zones from observed trips."""
    return flows.compute_travel_times(read_trips(spark, data_dir))


def dispatch_allocation(
    spark: SparkSession, data_dir: str, vehicles: int = 1000
) -> DataFrame:
    """Allocate a fleet across zones for each hour of the week."""
    return fleet.allocate_fleet(read_trips(spark, data_dir), vehicles)


def fleet_rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan hourly moves of empty cars from surplus to shortage zones, minimizing driving time."""
    return fleet.build_rebalancing_plan(read_trips(spark, data_dir))
