"""Vehicle flows between zones, derived from passenger trips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit

from hailmark.functions.calendar import HOURS_PER_DAY, hour_of
from hailmark.functions.columns import named_struct
from hailmark.operators.histograms import exact_percentiles
from hailmark.operators.pagerank import pagerank
from hailmark.operators.periods import fill_missing_slots
from hailmark.operators.shortest_paths import shortest_paths
from hailmark.runtime import materialize
from hailmark.trips import count_trips, filter_not_null

MAX_RIDE_SEC = 86_400


def compute_flow_balance(trips: DataFrame) -> DataFrame:
    """Compute each zone's pickups, drop-offs and net inflow for all 24 hours of the day."""
    trip_events = array(
        named_struct(zone_id="pu_id", hour=hour_of("pickup_ts"), arrives=lit(False)),
        named_struct(zone_id="do_id", hour=hour_of("dropoff_ts"), arrives=lit(True)),
    )
    is_dropoff = col("arrives")
    hourly_counts = (
        filter_not_null(trips.select(inline(trip_events)), "zone_id", "hour")
        .groupBy("zone_id", "hour")
        .agg(
            count_if(~is_dropoff).alias("pickups"),
            count_if(is_dropoff).alias("dropoffs"),
        )
    )
    cumulative_window = Window.partitionBy("zone_id").orderBy("hour")
    return (
        fill_missing_slots(hourly_counts, ["zone_id"], "hour", HOURS_PER_DAY)
        .fillna(0, ["pickups", "dropoffs"])
        .withColumn("net_inflow", col("dropoffs") - col("pickups"))
        .withColumn("running_net", F.sum("net_inflow").over(cumulative_window))
    )


def compute_flow_rank(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute monthly PageRank: the long-run probability that a car taking trips is in each zone."""
    valid_trips = filter_not_null(trips, "trip_date", "pu_id", "do_id")
    edges = count_trips(valid_trips, "year_month", "pu_id", "do_id").withColumnsRenamed(
        {"pu_id": "source", "do_id": "target", "trips": "weight"}
    )
    return pagerank(edges, "year_month", damping=damping).withColumnsRenamed(
        {"node": "zone_id", "out_weight": "out_trips", "in_weight": "in_trips"}
    )


def compute_travel_times(trips: DataFrame) -> DataFrame:
    """Compute shortest paths between all connected zones, weighting edges by median trip time.

    Multi-hop paths also cover zone pairs with no direct trips.
    """
    valid_trips = trips.filter(
        (col("pu_id") != col("do_id")) & col("trip_time").between(1, MAX_RIDE_SEC)
    ).select(col("pu_id").alias("source"), col("do_id").alias("target"), "trip_time")
    edge_keys = ["source", "target"]
    edges = materialize(
        exact_percentiles(valid_trips, edge_keys, "trip_time", {"cost": 50}).drop(
            "total"
        )
    )
    direct_times = edges.withColumnRenamed("cost", "direct_sec")
    return (
        shortest_paths(edges)
        .join(direct_times, edge_keys, "left")
        .withColumnsRenamed(
            {"source": "from_id", "target": "to_id", "cost": "best_sec", "hops": "legs"}
        )
    )
