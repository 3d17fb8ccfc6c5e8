"""Request completion rates and survival analysis of rider wait times.

Trips have no id, so every trip row counts as a completed request, including duplicates. Unserved
requests are occasionally logged more than once, so they are deduplicated on all columns.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, product, zeroifnull

from hailmark.functions.numbers import percent
from hailmark.functions.waits import wait_seconds
from hailmark.operators.running import running_totals
from hailmark.runtime import materialize
from hailmark.trips import count_trips, decode_trips

RIDER_CANCELLED = "rider_cancelled"
KNOWN_OUTCOMES = (RIDER_CANCELLED, "driver_cancelled", "no_driver")


def decode_unserved_requests(unserved: DataFrame) -> DataFrame:
    """Deduplicate `unserved_requests` and decode the rows the same way as trips."""
    return decode_trips(unserved.distinct())


def compute_completion_rates(trips: DataFrame, unserved: DataFrame) -> DataFrame:
    """Count requests, driver matches and outcomes per company, month and zone.

    A low `completion_pct` means trip counts understate demand. Null keys form their own groups.
    """
    keys = ["company", "year_month", "pu_id"]
    outcome = col("outcome")
    outcome_conditions = {name: outcome == name for name in KNOWN_OUTCOMES}
    outcome_conditions["other_lost"] = outcome.isNull() | ~outcome.isin(*KNOWN_OUTCOMES)
    unserved_counts = unserved.groupBy(keys).agg(
        count("*").alias("requests"),
        count("matched_datetime").alias("matched"),
        *(
            count_if(condition).alias(name)
            for name, condition in outcome_conditions.items()
        ),
    )
    served_counts = count_trips(trips, *keys).selectExpr(
        "*", "trips AS requests", "trips AS matched"
    )
    count_columns = ("requests", "matched", "trips", *outcome_conditions)
    return (
        served_counts.unionByName(unserved_counts, allowMissingColumns=True)
        .groupBy(keys)
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in count_columns))
        .withColumn("completion_pct", percent("trips", "requests"))
    )


def estimate_wait_survival(trips: DataFrame, unserved: DataFrame) -> DataFrame:
    """Estimate the share of riders willing to wait beyond each rider cancellation time, per company.

    Uses the Kaplan-Meier estimator. Waits that ended for another reason, such as the car arriving or
    the driver cancelling, are right-censored: the rider only counts as `at_risk` until then. Waits
    are pre-aggregated by second, so no window runs over individual requests.
    """
    served = trips.withColumn("ended_datetime", coalesce("on_scene_ts", "pickup_ts"))
    wait = wait_seconds("request_ts", "ended_datetime")
    rider_cancelled = col("outcome") == RIDER_CANCELLED
    histogram = materialize(
        served.unionByName(unserved, allowMissingColumns=True)
        .filter(wait >= 0)
        .groupBy("company", wait.alias("wait_sec"))
        .agg(count("*").alias("at_risk"), count_if(rider_cancelled).alias("gave_up"))
    )
    # Bad timestamps make wait cardinality unbounded, so avoid sorting a company's waits in one task.
    longest_first = histogram.withColumn("place", -col("wait_sec"))
    at_risk_counts = running_totals(
        longest_first, ["company"], "place", {"at_risk": F.sum}
    )
    survival_factor = 1 - col("gave_up") / col("at_risk")
    steps = (
        at_risk_counts.filter(col("gave_up") > 0)
        .drop("place")
        .withColumn("still_willing", survival_factor)
    )
    return running_totals(
        materialize(steps), ["company"], "wait_sec", {"still_willing": product}
    )
