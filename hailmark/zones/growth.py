"""Daily demand surges and month-over-month growth drivers per zone."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    get,
    isnotnull,
    lit,
    posexplode,
    trunc,
    unix_date,
    when,
    zeroifnull,
)

from hailmark.functions.calendar import hour_of, year_month_of
from hailmark.functions.columns import named_struct
from hailmark.functions.companies import company_name, company_number
from hailmark.functions.numbers import exact_product, percent
from hailmark.operators.periods import compare_with_previous_period, rolling_daily_sum
from hailmark.trips import count_trips, filter_not_null


def find_growth_drivers(trips: DataFrame) -> DataFrame:
    """Find the company, hour and destination that gained most for each zone and month with growth.

    Each trip is counted once per dimension, so keys stay numeric until the top values are selected.
    """
    dimensions = {
        "company": company_number(),
        "hour": hour_of("request_ts"),
        "destination": col("do_id"),
    }
    facet_values = posexplode(array(*dimensions.values())).alias("facet", "value")
    exploded = (
        filter_not_null(trips, "request_ts", "pu_id")
        .withColumn("month", trunc("trip_date", "month"))
        .select("month", "pu_id", facet_values)
    )
    keys = ["pu_id", "facet", "value"]
    counts = count_trips(exploded, "month", *keys)
    gain = col("now") - col("before")
    candidate = when(
        (gain > 0) & isnotnull("value"), named_struct(loss=-gain, value="value")
    )
    growth_drivers = (
        compare_with_previous_period(counts, keys, "month", add_months("month", 1))
        .groupBy("month", "pu_id", "facet")
        .agg(
            get(lit(list(dimensions)), "facet").alias("dimension"),
            F.min(candidate).alias("best"),
            F.sum(gain).alias("zone_gain"),
            F.sum("before").alias("zone_before"),
        )
        .filter((col("zone_before") > 0) & (col("zone_gain") > 0) & isnotnull("best"))
    )
    top_value = col("best.value")
    label = when(col("dimension") == "company", company_name(top_value))
    return growth_drivers.select(
        year_month_of("month").alias("year_month"),
        "pu_id",
        "dimension",
        label.otherwise(top_value.cast("string")).alias("top_value"),
        (-col("best.loss")).alias("gain"),
        "zone_gain",
    )


def detect_surges(
    trips: DataFrame, baseline_days: int = 28, factor: int = 3, min_trips: int = 5
) -> DataFrame:
    """Find days when a zone's share of requests exceeds `factor` times its trailing baseline.

    Compares shares rather than counts so that a citywide increase is not flagged as a surge.
    """
    zone_daily = count_trips(
        filter_not_null(trips, "trip_date", "pu_id"), "pu_id", "trip_date"
    )
    city_daily = zone_daily.groupBy("trip_date").agg(F.sum("trips").alias("city_trips"))
    city_rolling = rolling_daily_sum(
        city_daily, [], "trip_date", baseline_days + 1, "city_trips"
    )
    zone_window = Window.partitionBy("pu_id").orderBy(unix_date("trip_date"))
    zone_baseline = zeroifnull(
        F.sum("trips").over(zone_window.rangeBetween(-baseline_days, -1))
    )
    candidates = (
        zone_daily.withColumn("zone_before", zone_baseline)
        .filter(col("trips") >= min_trips)
        .join(city_rolling, "trip_date")
        .withColumn("city_before", col("trailing") - col("city_trips"))
    )
    threshold = exact_product(col("zone_before") * factor, "city_trips")
    return candidates.filter(exact_product("trips", "city_before") > threshold).select(
        "pu_id",
        "trip_date",
        "trips",
        percent("trips", "city_trips").alias("share_pct"),
        percent("zone_before", "city_before").alias("baseline_share_pct"),
    )
