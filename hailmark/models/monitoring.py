"""Baseline comparison and drift metrics for deciding when to serve or retrain an ETA model."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count,
    get,
    greatest,
    least,
    lit,
    pi,
    posexplode,
    sqrt,
    trunc,
    try_divide,
    when,
)

from hailmark.functions.calendar import year_month_of
from hailmark.functions.companies import company_number
from hailmark.models.baseline import with_eta_estimate
from hailmark.models.eta import (
    MAX_PLAUSIBLE_WAIT_MIN,
    WaitModel,
    filter_valid_training_rows,
)
from hailmark.operators.periods import compare_with_previous_period
from hailmark.trips import count_trips


def compare_with_baseline(
    model: WaitModel, means: DataFrame, holdout: DataFrame
) -> DataFrame:
    """Compare the errors of the model and the stored baseline `means` per company and `holdout` month.

    A positive `bias_min` means the model overestimates waits. `skill_pct` is the percentage
    reduction in mean squared error relative to the baseline; it is negative if the baseline is better.
    """
    scored = model.transform(
        with_eta_estimate(filter_valid_training_rows(holdout), means)
    ).selectExpr(
        "company",
        "trip_date",
        "predicted_wait_min - wait_min AS error",
        "eta_sec / 60 - wait_min AS baseline_error",
    )
    mse, baseline_mse = (avg(F.pow(name, 2)) for name in ("error", "baseline_error"))
    return scored.groupBy(
        "company", year_month_of("trip_date").alias("year_month")
    ).agg(
        count("*").alias("trips"),
        avg("error").alias("bias_min"),
        sqrt(mse).alias("rmse_min"),
        sqrt(baseline_mse).alias("baseline_rmse_min"),
        ((1 - try_divide(mse, baseline_mse)) * 100).alias("skill_pct"),
    )


def compute_monthly_drift(training_rows: DataFrame) -> DataFrame:
    """Compute month-over-month distribution drift for each column of the exported wait rows.

    `shift_pct` is the total variation distance: the percentage of rows that would have to change
    for the distributions to match. `noise_pct` approximates the shift from sampling noise alone at
    these sample sizes. `new_value_pct` is the percentage of rows with a value absent the month before.
    Negative waits share one bucket, and waits over an hour share another.
    """
    clipped_wait = least(greatest("wait_min", lit(-1)), lit(MAX_PLAUSIBLE_WAIT_MIN + 1))
    features = {
        "company": company_number(),
        "pu_id": col("pu_id"),
        "do_id": col("do_id"),
        "wait_min": clipped_wait.cast("long"),
    }
    unpivoted = training_rows.select(
        trunc("trip_date", "month").alias("month"),
        posexplode(array(*features.values())).alias("feature", "value"),
    )
    counts = count_trips(unpivoted, "month", "feature", "value")
    window = Window.partitionBy("month", "feature")
    current, previous = col("now"), col("before")
    compared = (
        compare_with_previous_period(
            counts, ["feature", "value"], "month", add_months("month", 1)
        )
        .withColumns(
            {
                "rows": F.sum(current).over(window),
                "prev_rows": F.sum(previous).over(window),
            }
        )
        .filter((col("rows") > 0) & (col("prev_rows") > 0))
    )
    share_diff = F.abs(current / col("rows") - previous / col("prev_rows"))
    drift = compared.groupBy("month", "feature").agg(
        F.sum(current).alias("trips"),
        (F.sum(share_diff) / 2 * 100).alias("shift_pct"),
        (F.sum(_expected_sampling_noise()) / 2 * 100).alias("noise_pct"),
        (F.sum(when(previous == 0, current).otherwise(0)) / F.sum(current) * 100).alias(
            "new_value_pct"
        ),
    )
    labels = {
        "month": year_month_of("month"),
        "feature": get(lit(list(features)), "feature"),
    }
    return drift.withColumns(labels).withColumnRenamed("month", "year_month")


def _expected_sampling_noise() -> Column:
    """Return the expected absolute difference of two sample proportions (normal approximation)."""
    rows = col("rows")
    prev_rows = col("prev_rows")
    pooled_share = (col("now") + col("before")) / (rows + prev_rows)
    return sqrt(
        2 / pi() * pooled_share * (1 - pooled_share) * (1 / rows + 1 / prev_rows)
    )
