"""Queries that train and apply the models on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, dayofmonth

from hailmark.models import (
    baseline,
    clusters,
    eta,
    forecast,
    latent_demand,
    monitoring,
    outages,
)
from hailmark.runtime import materialize, new_workspace_path
from hailmark.sources.tables import read_trips
from hailmark.trips import filter_valid_waits, requested_before
from hailmark.waits.monthly import build_training_rows


def eta_baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly errors of the baseline ETA estimate, the benchmark for trained models."""
    return baseline.backtest(read_trips(spark, data_dir))


def eta_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 6, 1)
) -> DataFrame:
    """Train, save and reload an ETA model, then score trips requested on or after `cutoff`."""
    trips = read_trips(spark, data_dir)
    is_training = requested_before(cutoff)
    path = new_workspace_path(spark, "eta-model")
    eta.train_eta_model(build_training_rows(trips.filter(is_training))).save(
        spark, path
    )
    model = eta.WaitModel.load(spark, path)
    return eta.score_eta_model(model, build_training_rows(trips.filter(~is_training)))


def eta_model_scorecard(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 6, 1)
) -> DataFrame:
    """Compare the trained ETA model with the baseline for each company and holdout month."""
    trips = read_trips(spark, data_dir)
    is_training = requested_before(cutoff)
    model = eta.train_eta_model(build_training_rows(trips.filter(is_training)))
    means = materialize(baseline.mean_waits(trips.filter(is_training)))
    return monitoring.compare_with_baseline(
        model, means, build_training_rows(trips.filter(~is_training))
    )


def eta_training_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month distribution drift for each column of the exported wait rows."""
    return monitoring.compute_monthly_drift(
        build_training_rows(read_trips(spark, data_dir))
    )


def eta_upper_bound_model(
    spark: SparkSession, data_dir: str, last_training_day: int = 24
) -> DataFrame:
    """Train a 90th-percentile wait model and apply it to the held-out last days of each month."""
    waits = filter_valid_waits(read_trips(spark, data_dir))
    is_training = dayofmonth("trip_date") <= last_training_day
    model = eta.train_promise_model(waits.filter(is_training), coverage_pct=90)
    return model.transform(waits.filter(~is_training)).select(
        "company",
        "request_ts",
        "pu_id",
        "wait_sec",
        col("promise_sec").alias("p90_sec"),
    )


def zone_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2023, 8, 1),
    weeks: int = 4,
) -> DataFrame:
    """Forecast each zone's daily requests, with actuals and a naive forecast for comparison."""
    return forecast.forecast_demand(read_trips(spark, data_dir), first_day, weeks)


def zone_demand_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Cluster zones by hourly demand profile."""
    return clusters.cluster_zones(read_trips(spark, data_dir), k)


def zone_outages(
    spark: SparkSession, data_dir: str, significance: float = outages.SIGNIFICANCE
) -> DataFrame:
    """Detect statistically significant runs of zero-trip days in each zone."""
    return outages.detect_outages(read_trips(spark, data_dir), significance)


def true_demand_estimate(
    spark: SparkSession,
    data_dir: str,
    grace_min: float = latent_demand.GRACE_MIN,
    half_life_min: float = latent_demand.HALF_LIFE_MIN,
) -> DataFrame:
    """Estimate monthly requests per zone, including cancelled and unmatched requests."""
    return latent_demand.estimate_requests(
        read_trips(spark, data_dir), grace_min, half_life_min
    )
