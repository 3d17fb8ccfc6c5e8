"""Clustering of zones by hourly demand profile."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    collect_list,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_element_at,
    zeroifnull,
)

from hailmark.functions.calendar import HOURS_PER_DAY, hour_of
from hailmark.operators.kmeans import weighted_kmeans
from hailmark.runtime import truncate_lineage
from hailmark.trips import count_trips, filter_not_null


def build_demand_profiles(trips: DataFrame) -> DataFrame:
    """Return each zone's `trips`, earliest `peak_hour` and `profile` of 24 hourly trip shares."""
    request_hour = hour_of("request_ts").alias("hour")
    hourly_counts = count_trips(
        filter_not_null(trips, "request_ts", "pu_id"), "pu_id", request_hour
    )
    zones = hourly_counts.groupBy("pu_id").agg(
        F.sum("trips").alias("trips"),
        map_from_entries(collect_list(struct("hour", "trips"))).alias("by_hour"),
    )
    profile = transform(
        sequence(lit(0), lit(HOURS_PER_DAY - 1)),
        lambda hour: zeroifnull(try_element_at("by_hour", hour)) / col("trips"),
    )
    peak_hour = (array_position("profile", array_max("profile")) - 1).cast("int")
    return zones.withColumn("profile", profile).select(
        "pu_id", "trips", peak_hour.alias("peak_hour"), "profile"
    )


def cluster_zones(trips: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each zone's `cluster` and centroid `distance` from trip-weighted k-means on the profiles."""
    profiles = truncate_lineage(build_demand_profiles(trips))
    return weighted_kmeans(profiles, "pu_id", "profile", "trips", num_clusters).drop(
        "profile"
    )
