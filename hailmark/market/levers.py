"""Market share factors that a company controls: fares and wait times."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when

from hailmark.functions.calendar import month_number
from hailmark.functions.numbers import finite_or_null, mean_of_others, percent
from hailmark.functions.waits import wait_seconds
from hailmark.operators.correlation import compute_corr_and_slope
from hailmark.operators.periods import with_offset_values
from hailmark.trips import MAX_VALID_WAIT_SEC, filter_not_null


def compare_competitor_fares(trips: DataFrame) -> DataFrame:
    """Compare each company's monthly mean fare with competitor fares on the same routes.

    An unadjusted mean would only reflect differences in trip length. Trips are included if the fare
    is positive and another non-null company served the route that month. An index of 100 means
    equal fares.
    """
    route_window = Window.partitionBy("year_month", "pu_id", "do_id")
    route_fares = (
        filter_not_null(trips, "company", "request_ts", "pu_id", "do_id")
        .filter(finite_or_null("base_passenger_fare") > 0)
        .groupBy("year_month", "pu_id", "do_id", "company")
        .agg(count("*").alias("trips"), F.sum("base_passenger_fare").alias("fares"))
        .withColumn(
            "rival_fares", col("trips") * mean_of_others("fares", "trips", route_window)
        )
    )
    trip_count, own_fares, competitor_fares = map(
        F.sum, ("trips", "fares", "rival_fares")
    )
    return (
        filter_not_null(route_fares, "rival_fares")
        .groupBy("company", "year_month")
        .agg(
            trip_count.alias("compared_trips"),
            (own_fares / trip_count).alias("avg_fare"),
            (competitor_fares / trip_count).alias("rival_avg_fare"),
            percent(own_fares, competitor_fares).alias("fare_index"),
        )
    )


def estimate_share_response(trips: DataFrame) -> DataFrame:
    """Estimate how each company's zone share changes with its wait time relative to competitors.

    Each zone and month contributes one pair of month-over-month differences, which removes effects
    that are constant for a zone or common to a month. A negative `share_pp_per_min` means share
    falls as wait times rise; it does not establish causation. Invalid wait times are excluded.
    """
    zone_window = Window.partitionBy("pu_id", "year_month")
    wait = col("wait_sec")
    valid_wait = when(wait.between(0, MAX_VALID_WAIT_SEC), wait)
    wait_gap = try_divide("wait_sum", "waits") - mean_of_others(
        "wait_sum", "waits", zone_window
    )
    # Repartition by zone so the within-month and cross-month windows share one shuffle.
    monthly_stats = (
        filter_not_null(trips, "company", "request_ts", "pu_id")
        .withColumn("wait_sec", wait_seconds())
        .groupBy("pu_id", "year_month", "company")
        .agg(
            count("*").alias("trips"),
            count(valid_wait).alias("waits"),
            F.sum(valid_wait).alias("wait_sum"),
        )
        .repartition("pu_id")
        .withColumns(
            {
                "gap": wait_gap / 60,
                "share": percent("trips", F.sum("trips").over(zone_window)),
            }
        )
    )
    lag_cols = {"prev_gap": "gap", "prev_share": "share"}
    changes = with_offset_values(
        monthly_stats, ["pu_id", "company"], month_number(), -1, lag_cols
    ).selectExpr("company", "gap - prev_gap AS slower", "share - prev_share AS gained")
    regression = compute_corr_and_slope(
        filter_not_null(changes, "slower"), ["company"], "slower", "gained"
    )
    return regression.withColumnsRenamed(
        {"pairs": "zone_months", "slope": "share_pp_per_min"}
    )
