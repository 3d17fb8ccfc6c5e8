"""Zone rankings by trip count."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lead, unix_date

from hailmark.functions.calendar import DAYS_PER_WEEK, date_of, month_number, week_start
from hailmark.functions.numbers import percent
from hailmark.operators.periods import with_rank_change
from hailmark.operators.ranking import top_k, with_rank, with_share
from hailmark.trips import count_trips, filter_not_null


def zone_counts(trips: DataFrame) -> DataFrame:
    """Count trips per month and pickup zone, including null keys. Supports streaming input."""
    return count_trips(trips, "year_month", "pu_id")


def rank_zones(counts: DataFrame) -> DataFrame:
    """Build the published ranking from `zone_counts`: share, rank and month-over-month change."""
    ranked = with_rank(with_share(counts, "year_month"), "year_month")
    return with_rank_change(ranked, ["pu_id"], month_number())


def zone_ranking(trips: DataFrame) -> DataFrame:
    """Build the published ranking from trips. Unknown zones are ranked as a single null zone."""
    return rank_zones(zone_counts(trips))


def top_zones(ranking: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` zones per month, each with its trip count margin over the next zone."""
    sort_cols = [desc("trips"), "pu_id"]
    next_zone_trips = lead("trips").over(
        Window.partitionBy("year_month").orderBy(*sort_cols)
    )
    zones = filter_not_null(ranking, "year_month", "pu_id")
    zones_with_margin = zones.withColumn("lead_trips", col("trips") - next_zone_trips)
    return top_k(zones_with_margin, ["year_month"], sort_cols, k).select(
        "year_month", "pos", "pu_id", "trips", "rank", "share_pct", "lead_trips"
    )


def weekly_destinations(trips: DataFrame) -> DataFrame:
    """Compute drop-off zone share, rank and week-over-week change. Weeks start on Monday."""
    week = week_start(date_of("dropoff_ts")).alias("week_start")
    counts = count_trips(filter_not_null(trips, "dropoff_ts", "do_id"), week, "do_id")
    ranked = with_rank(with_share(counts, "week_start"), "week_start")
    rank_changes = with_rank_change(
        ranked, ["do_id"], unix_date("week_start"), DAYS_PER_WEEK
    )
    return rank_changes.select(*ranked.columns, "share_var_pp", "rank_var")


def borough_shares(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each zone's share of its borough's trips and each borough's share of monthly trips.

    Zones without a known borough are grouped under a null borough so that no trips are dropped.
    """
    zone_lookup = zones.select(col("locationid").alias("pu_id"), "borough", "zone_name")
    enriched = zone_counts(filter_not_null(trips, "trip_date")).join(
        zone_lookup, "pu_id", "left"
    )
    month_trips = F.sum("trips").over(Window.partitionBy("year_month"))
    borough_trips = F.sum("trips").over(Window.partitionBy("year_month", "borough"))
    return enriched.withColumn("month_trips", month_trips).select(
        "year_month",
        "pu_id",
        "borough",
        "zone_name",
        "trips",
        borough_trips.alias("borough_trips"),
        percent("trips", borough_trips).alias("zone_share_pct"),
        percent(borough_trips, "month_trips").alias("borough_share_pct"),
    )
