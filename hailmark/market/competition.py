"""Market share gains and losses by company and pickup zone."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    try_divide,
    when,
)

from hailmark.functions.calendar import following_month, month_number
from hailmark.functions.columns import named_struct
from hailmark.functions.companies import COMPANIES
from hailmark.functions.numbers import percent
from hailmark.operators.periods import compare_with_previous_period, with_offset_values
from hailmark.operators.ranking import top_k
from hailmark.trips import count_trips, filter_not_null


def _count_zone_trips(trips: DataFrame) -> DataFrame:
    return count_trips(
        filter_not_null(trips, "trip_date", "pu_id"), "year_month", "pu_id", "company"
    )


def find_zone_leaders(trips: DataFrame) -> DataFrame:
    """Return each non-null company's share per zone and month, flagging leaders and new leaders."""
    zone_window = Window.partitionBy("pu_id", "year_month")
    rank_key = when(
        isnotnull("company"), named_struct(fewer=-col("trips"), name="company")
    )
    # Repartition by zone so the within-month and cross-month windows share one shuffle.
    shares = (
        _count_zone_trips(trips)
        .repartition("pu_id")
        .withColumn("share_pct", percent("trips", F.sum("trips").over(zone_window)))
        .withColumn("leader", F.min(rank_key).over(zone_window)["name"])
    )
    with_prev_leader = with_offset_values(
        shares, ["pu_id"], month_number(), -1, {"prev_leader": "leader"}
    )
    is_leader = col("company") == col("leader")
    leader_changed = coalesce(col("prev_leader") != col("leader"), lit(False))
    return (
        filter_not_null(with_prev_leader, "company")
        .withColumns({"is_leader": is_leader, "took_lead": is_leader & leader_changed})
        .drop("leader", "prev_leader")
    )


def attribute_share_change(trips: DataFrame) -> DataFrame:
    """Decompose each company's month-over-month share change into mix and competitive effects.

    `expected_share_pct` is the share the company would have had by keeping last month's share of
    every zone; zones with no trips last month use its overall market share. The change from the
    previous to the expected share is demand shifting between zones (mix effect), and the change
    from the expected to the actual share is riders won or lost (competitive effect). `worst_pu_id`
    is the zone where the company lost the most trips.
    """
    zone_window = Window.partitionBy("year_month", "pu_id")
    month_window = Window.partitionBy("year_month")
    curr, prev = col("now"), col("before")
    zone_counts = compare_with_previous_period(
        _count_zone_trips(trips), ["pu_id", "company"], "year_month", following_month()
    ).withColumns(
        {
            "zone_now": F.sum(curr).over(zone_window),
            "zone_before": F.sum(prev).over(zone_window),
        }
    )
    company_totals = zone_counts.groupBy("year_month", "company").agg(
        F.sum(curr).alias("now"),
        F.sum(prev).alias("before"),
        F.sum(try_divide(prev, "zone_before") * col("zone_now")).alias(
            "in_known_zones"
        ),
        F.sum(when(col("zone_before") == 0, curr).otherwise(0)).alias("in_new_zones"),
        F.min(when(curr < prev, named_struct(change=curr - prev, pu_id="pu_id"))).alias(
            "worst"
        ),
    )
    market_trips = F.sum(curr).over(month_window)
    prev_market_trips = F.sum(prev).over(month_window)
    new_zone_expected = try_divide(prev, prev_market_trips) * F.sum(
        "in_new_zones"
    ).over(month_window)
    attributed = company_totals.select(
        "company",
        "year_month",
        percent(prev, prev_market_trips).alias("prev_share_pct"),
        percent(curr, market_trips).alias("share_pct"),
        percent(col("in_known_zones") + new_zone_expected, market_trips).alias(
            "expected_share_pct"
        ),
        col("worst.pu_id").alias("worst_pu_id"),
        (-col("worst.change")).alias("worst_loss"),
    )
    return filter_not_null(attributed, "company", "share_pct").filter(
        col("prev_share_pct") > 0
    )


def find_target_zones(trips: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` zones by competitor trip count for each company active in a month."""
    zone_counts = (
        filter_not_null(trips, "company", "trip_date", "pu_id")
        .groupBy("year_month", "pu_id")
        .agg(
            count("*").alias("zone_trips"),
            *(count_if(col("company") == name).alias(name) for name in COMPANIES),
        )
    )
    is_active = F.sum("own_trips").over(Window.partitionBy("company", "year_month")) > 0
    candidates = (
        zone_counts.unpivot(
            ["year_month", "pu_id", "zone_trips"], COMPANIES, "company", "own_trips"
        )
        .withColumns(
            {"rival_trips": col("zone_trips") - col("own_trips"), "active": is_active}
        )
        .filter(col("active") & (col("rival_trips") > 0))
    )
    top_zones = top_k(
        candidates, ["company", "year_month"], [desc("rival_trips"), "pu_id"], k
    )
    return top_zones.select(
        "company", "year_month", "pos", "pu_id", "rival_trips", "own_trips"
    )
