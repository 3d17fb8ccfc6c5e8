"""Fleet allocation and rebalancing plans."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    broadcast,
    col,
    expr,
    greatest,
    inline,
    lit,
    trunc,
)

from hailmark.dispatch.flows import compute_travel_times
from hailmark.functions.calendar import (
    HOURS_PER_DAY,
    date_of,
    hour_of,
    weekday,
    year_month_of,
)
from hailmark.functions.columns import named_struct
from hailmark.operators.apportion import apportion
from hailmark.operators.transport import solve_min_cost_transport
from hailmark.quality.validation import get_delivered_months
from hailmark.runtime import materialize
from hailmark.trips import count_trips, filter_not_null


def allocate_fleet(trips: DataFrame, vehicles: int = 1000) -> DataFrame:
    """Allocate `vehicles` to zones for each hour of the week, in proportion to past demand."""
    demand = count_trips(
        filter_not_null(trips, "request_ts", "pu_id"),
        weekday("trip_date").alias("weekday"),
        hour_of("request_ts").alias("hour"),
        "pu_id",
    )
    return apportion(
        demand, ["weekday", "hour"], "pu_id", "trips", vehicles, "vehicles"
    )


def compute_rebalancing_moves(balance: DataFrame, travel_times: DataFrame) -> DataFrame:
    """Compute the empty `cars` to move between zones, with `drive_sec`, per `weekday` and `hour`.

    Takes each zone's `net_inflow` per time slot and the output of `compute_travel_times`. No zone
    sends more than its surplus or receives more than its shortage. Within those constraints, the plan
    maximizes the number of cars moved over known routes, then minimizes total driving time.
    """
    slot = col("weekday") * HOURS_PER_DAY + col("hour")
    net_inflow = col("net_inflow")
    balance = materialize(balance.select("zone_id", slot.alias("slot"), net_inflow))
    surplus_zones = balance.filter(net_inflow > 0)
    shortage_zones = balance.filter(net_inflow < 0)
    supply = surplus_zones.selectExpr(
        "slot", "zone_id AS source", "net_inflow AS supply"
    )
    demand = shortage_zones.selectExpr(
        "slot", "zone_id AS target", "-net_inflow AS demand"
    )
    routes = travel_times.selectExpr(
        "from_id AS source", "to_id AS target", "best_sec AS cost"
    )
    edges = routes.join(supply, "source").join(demand, ["slot", "target"])
    return solve_min_cost_transport(edges, "slot").select(
        (col("slot") / HOURS_PER_DAY).cast("int").alias("weekday"),
        (col("slot") % HOURS_PER_DAY).alias("hour"),
        col("source").alias("from_id"),
        col("target").alias("to_id"),
        col("units").alias("cars"),
        col("cost").alias("drive_sec"),
    )


def build_rebalancing_plan(trips: DataFrame) -> DataFrame:
    """Build rebalancing moves for each hour of the week, with the daily average as `cars_per_day`.

    `cars` is the total over `days`, the number of dates on that weekday with any pickup. Only
    delivered months are included, so trips with out-of-range timestamps do not affect the plan.
    """
    flows = _aggregate_monthly_flows(trips)
    delivered_months = get_delivered_months(flows)
    valid_flows = flows.join(delivered_months, "year_month", "left_semi")
    balance = valid_flows.groupBy("zone_id", "weekday", "hour").agg(
        F.sum("net").alias("net_inflow")
    )
    day_counts = (
        valid_flows.groupBy("weekday", "year_month")
        .agg(bit_count(bit_or("pickup_days")).alias("days"))
        .groupBy("weekday")
        .agg(greatest(F.sum("days"), lit(1)).alias("days"))
    )
    undelivered_months = broadcast(
        flows.select("year_month").subtract(delivered_months)
    )
    with_pickup_month = trips.withColumn(
        "year_month", year_month_of(date_of("pickup_ts"))
    )
    moves = compute_rebalancing_moves(
        balance,
        compute_travel_times(
            with_pickup_month.join(undelivered_months, "year_month", "anti")
        ),
    )
    return moves.join(broadcast(day_counts), "weekday").selectExpr(
        "*", "cars / days AS cars_per_day"
    )


def _aggregate_monthly_flows(trips: DataFrame) -> DataFrame:
    """Aggregate net inflow and a pickup-day bitmask per file, month, zone and hour of the week."""
    trip_events = array(
        named_struct(zone_id="pu_id", at="pickup_ts", net=lit(-1)),
        named_struct(zone_id="do_id", at="dropoff_ts", net=lit(1)),
    )
    day = col("day")
    time_columns = {
        "month": trunc(day, "month"),
        "weekday": weekday(day),
        "hour": hour_of("at"),
    }
    day_bit = expr("if(net < 0, shiftleft(1L, day(day)), 0L)")
    return materialize(
        filter_not_null(trips.select("file_name", inline(trip_events)), "zone_id", "at")
        .withColumn("day", date_of("at"))
        .withColumns(time_columns)
        .groupBy("file_name", "zone_id", *time_columns)
        .agg(F.sum("net").alias("net"), bit_or(day_bit).alias("pickup_days"))
        .withColumn("year_month", year_month_of("month"))
    )
