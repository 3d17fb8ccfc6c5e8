"""Baseline ETA estimate: the mean historical wait at the most specific grouping level available."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    sqrt,
    when,
)

from hailmark.functions.columns import named_struct
from hailmark.operators.lookup import look_up
from hailmark.runtime import materialize
from hailmark.sources.schemas import BIGINT, DOUBLE, STRING, schema_of
from hailmark.trips import filter_not_null, filter_valid_waits

# Join keys for each basis (grouping level), from the most specific to the global fallback.
BASES = {"zone": ("company", "pu_id"), "company": ("company",), "all": ()}

MEANS_SCHEMA = schema_of(basis=STRING, company=STRING, pu_id=BIGINT, eta_sec=DOUBLE)

_GROUP_KEYS = ("basis", "company", "pu_id")


def _group_key_for(basis: str) -> Column:
    """Return a trip's grouping key struct for `basis`, with unused keys set to null."""
    keys = {key: when(lit(key in BASES[basis]), col(key)) for key in BASES["zone"]}
    return named_struct(basis=lit(basis), **keys)


def _aggregate_waits(trips: DataFrame, *extra_keys: str) -> DataFrame:
    """Count and sum the valid waits for every basis."""
    grouping_sets = array(*map(_group_key_for, BASES))
    return (
        filter_valid_waits(trips)
        .groupBy("company", "pu_id", *extra_keys)
        .agg(count("*").alias("waits"), F.sum("wait_sec").alias("wait_sum"))
        .select(inline(grouping_sets), *extra_keys, "waits", "wait_sum")
        .groupBy(*_GROUP_KEYS, *extra_keys)
        .agg(F.sum("waits").alias("waits"), F.sum("wait_sum").alias("wait_sum"))
    )


def mean_waits(trips: DataFrame) -> DataFrame:
    """Return the mean valid wait as `eta_sec` per company and zone, per company, and overall."""
    mean_wait = (col("wait_sum") / col("waits")).alias("eta_sec")
    return _aggregate_waits(trips).select(*_GROUP_KEYS, mean_wait)


def with_eta_estimate(
    requests: DataFrame, means: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Add `eta_sec` and `basis`, using the most specific basis that has a mean.

    Null join keys never match. `means` is read several times, so pass a materialized DataFrame.
    """
    joined = requests
    for basis, keys in BASES.items():
        join_keys = [*keys, *extra_keys]
        mean_col = f"{basis}_mean"
        lookup = means.filter(col("basis") == basis).select(
            *join_keys, col("eta_sec").alias(mean_col)
        )
        joined = (
            look_up(joined, lookup, join_keys)
            if join_keys
            else joined.withColumn(mean_col, lookup.scalar())
        )
    candidates = (
        when(
            isnotnull(f"{basis}_mean"),
            named_struct(eta_sec=f"{basis}_mean", basis=lit(basis)),
        )
        for basis in BASES
    )
    return joined.withColumn("offer", coalesce(*candidates)).select(
        *requests.columns, "offer.*"
    )


def backtest(trips: DataFrame) -> DataFrame:
    """Compute baseline errors per company and month, predicting each month from earlier months only.

    Running totals give every month's means in one pass over the trips, and a second pass
    scores them.
    """
    prior_months = (
        Window.partitionBy(*_GROUP_KEYS)
        .orderBy("year_month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    mean_wait = (
        F.sum("wait_sum").over(prior_months) / F.sum("waits").over(prior_months)
    ).alias("eta_sec")
    means = materialize(
        _aggregate_waits(trips, "year_month").select(
            *_GROUP_KEYS, "year_month", mean_wait
        )
    )
    waits = filter_valid_waits(trips).select(
        "company", "pu_id", "year_month", "wait_sec"
    )
    error = col("wait_sec") - col("eta_sec")
    return (
        filter_not_null(with_eta_estimate(waits, means, ["year_month"]), "eta_sec")
        .groupBy("company", "year_month")
        .agg(
            count("*").alias("scored_trips"),
            count_if(col("basis") != "zone").alias("fallback_trips"),
            avg(F.abs(error)).alias("mae_sec"),
            sqrt(avg(error * error)).alias("rmse_sec"),
        )
    )
