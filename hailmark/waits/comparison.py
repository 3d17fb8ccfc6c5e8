"""Like-for-like company wait time comparisons, and correlations with market share and revenue."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, dense_rank

from hailmark.functions.calendar import hour_of, month_number
from hailmark.functions.companies import company_name, company_number
from hailmark.functions.numbers import finite_or_null, mean_of_others
from hailmark.functions.waits import wait_seconds
from hailmark.market.share import company_metrics
from hailmark.operators.correlation import compute_corr_and_slope
from hailmark.operators.fixed_effects import fit_fixed_effects
from hailmark.runtime import truncate_lineage, create_local_df
from hailmark.sources.schemas import BIGINT, DOUBLE, STRING, schema_of
from hailmark.trips import filter_not_null, filter_valid_waits, timed_trips

_ADJUSTED_SCHEMA = schema_of(
    company=STRING, timed_trips=BIGINT, avg_wait_sec=DOUBLE, adjusted_wait_sec=DOUBLE
)


def compare_competitor_waits(trips: DataFrame) -> DataFrame:
    """Compare each company's mean wait per zone and month with its competitors' pooled mean."""
    totals = (
        filter_not_null(timed_trips(trips), "company", "pu_id")
        .groupBy("year_month", "pu_id", "company")
        .agg(count("*").alias("timed_trips"), F.sum("wait_sec").alias("wait_sum"))
        .withColumn("avg_wait_sec", col("wait_sum") / col("timed_trips"))
    )
    zone_month_window = Window.partitionBy("year_month", "pu_id")
    return totals.withColumns(
        {
            "rival_trips": F.sum("timed_trips").over(zone_month_window)
            - col("timed_trips"),
            "rival_avg_wait_sec": mean_of_others(
                "wait_sum", "timed_trips", zone_month_window
            ),
            "speed_rank": dense_rank().over(zone_month_window.orderBy("avg_wait_sec")),
        }
    ).drop("wait_sum")


def compute_adjusted_waits(trips: DataFrame) -> DataFrame:
    """Estimate each company's mean wait under the largest company's zone, hour and month mix.

    An unadjusted mean penalizes a company that serves outlying zones at night. A least-squares fit
    with company, zone, hour and month fixed effects controls for this. The adjusted wait is null
    when the company effect is not identifiable, e.g. if it has no competitor in any of its zones.
    """
    group_totals = truncate_lineage(
        filter_not_null(filter_valid_waits(trips), "company", "pu_id")
        .groupBy("company", "pu_id", hour_of("request_ts").alias("hour"), "year_month")
        .agg(count("*").alias("rows"), F.sum("wait_sec").alias("outcome_sum"))
        .withColumns({"company": company_number(), "year_month": month_number()})
    )
    company_stats = (
        group_totals.groupBy(col("company").alias("number"))
        .agg(
            F.sum("rows").alias("timed_trips"),
            (F.sum("outcome_sum") / F.sum("rows")).alias("avg_wait_sec"),
        )
        .withColumn("company", company_name("number"))
        .collect()
    )
    adjusted_rows = []
    if company_stats:
        model = fit_fixed_effects(
            group_totals, "company", controls=["pu_id", "hour", "year_month"]
        )
        baseline = min(company_stats, key=lambda row: (-row.timed_trips, row.company))
        for row in company_stats:
            effect_diff = model.difference("company", row.number, baseline.number)
            adjusted_wait = (
                None if effect_diff is None else baseline.avg_wait_sec + effect_diff
            )
            adjusted_rows.append({**row.asDict(), "adjusted_wait_sec": adjusted_wait})
    return create_local_df(trips.sparkSession, adjusted_rows, _ADJUSTED_SCHEMA)


def correlate_wait_with_share(trips: DataFrame) -> DataFrame:
    """Compute the correlation between published monthly wait and market share per company."""
    monthly = filter_not_null(
        company_metrics(filter_not_null(trips, "request_ts")), "company", "wait_min"
    )
    corr_df = compute_corr_and_slope(monthly, ["company"], "wait_min", "share_pct")
    return corr_df.select("company", col("pairs").alias("months"), "corr")


def correlate_wait_with_revenue(trips: DataFrame) -> DataFrame:
    """Compute the correlation and slope of daily fare revenue against mean wait per company."""
    daily = (
        filter_not_null(trips, "company", "request_ts")
        .groupBy("company", "trip_date")
        .agg(
            avg(wait_seconds()).alias("wait"),
            F.sum(finite_or_null("base_passenger_fare")).alias("revenue"),
        )
    )
    corr_df = compute_corr_and_slope(
        filter_not_null(daily, "wait", "revenue"), ["company"], "wait", "revenue"
    )
    return corr_df.withColumnsRenamed(
        {"pairs": "days", "slope": "revenue_per_wait_sec"}
    )
