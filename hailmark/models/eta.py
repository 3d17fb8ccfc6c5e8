"""Trained ETA models for the expected wait and for an upper bound that covers most pickups.

Both models are multiplicative, because company and zone effects scale the wait rather than add a
fixed number of minutes. Waits also drift over time, so each month in the training data gets its
own factors. For unseen months, the models apply half of the company's seasonal and recent
deviations from its long-run level.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    lit,
    log1p,
    month,
    percentile,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from hailmark.functions.calendar import date_of, hour_of, month_number_of
from hailmark.functions.companies import company_number
from hailmark.models.factors import (
    FACTORS_SCHEMA,
    Term,
    refit_term,
    with_factor_product,
)
from hailmark.operators.lookup import look_up
from hailmark.runtime import materialize, run_concurrently
from hailmark.sources.filesystem import Folder
from hailmark.trips import MAX_VALID_WAIT_SEC, count_trips

MAX_PLAUSIBLE_WAIT_MIN = MAX_VALID_WAIT_SEC // 60

# The terms are nearly independent of each other, so further passes change little.
NUM_SWEEPS = 2

# Half-life of the exponential decay weights used to fit a company's recent level.
HALF_LIFE_MONTHS = 0.5

_COMPANY = Term("company", ("company_no",), prior_rows=1)
_PICKUP = Term("pickup", ("pu_id",), prior_rows=0.5)
_DROPOFF = Term("dropoff", ("do_id",), prior_rows=2000)
_WEEKDAY = Term("weekday", ("weekday",), prior_rows=100)
_HOUR = Term("hour", ("hour",), prior_rows=20)
_COMPANY_ZONE = Term("company_in_zone", ("company_no", "pu_id"), prior_rows=300)
_COMPANY_MONTH = Term("company_in_month", ("company_no", "month_no"), prior_rows=20)
_SEASON = Term("season", ("company_no", "month_of_year"), prior_rows=100, lasting=0.5)
_RECENT_LEVEL = Term("recent_level", ("company_no",), prior_rows=50, lasting=0.5)

# The safety margin is bucketed on a log scale to limit the distinct values `percentile` must count.
_MARGIN_STEPS = 2000

_METADATA_FILE = "model.json"


@dataclass(frozen=True)
class WaitModel:
    """Model that predicts the `output` column as `scale` times a row's factors, capped at `ceiling`.

    A model trained on empty input has no scale and predicts null.
    """

    output: str
    ceiling: float
    scale: float | None
    factors: Mapping[Term, DataFrame]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the prediction column to `df`."""
        scored = with_factor_product(
            df.withColumns(_derive_features(df)), self.factors, look_up
        )
        prediction = lit(self.scale).cast("double") * col("product")
        capped = when(prediction > self.ceiling, self.ceiling).otherwise(prediction)
        return scored.select(*df.columns, capped.alias(self.output))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one Parquet table per term to a new folder, then the metadata file that lists them."""
        folder = Folder(spark, path)
        if folder.exists(_METADATA_FILE):
            raise FileExistsError(f"{path} holds a model already")
        tables = {f"{path}/{term.name}": table for term, table in self.factors.items()}
        run_concurrently(
            spark,
            [partial(table.write.parquet, dest) for dest, table in tables.items()],
        )
        terms = [astuple(term) for term in self.factors]
        metadata = {"output": self.output, "ceiling": self.ceiling, "scale": self.scale}
        folder.write_text(_METADATA_FILE, json.dumps(metadata | {"terms": terms}))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "WaitModel":
        """Load a model written by `save`."""
        metadata = json.loads(Folder(spark, path).read_text(_METADATA_FILE))
        terms = [
            Term(name, tuple(columns), *rest)
            for name, columns, *rest in metadata.pop("terms")
        ]
        read_factors = spark.read.schema(FACTORS_SCHEMA).parquet
        return cls(
            **metadata,
            factors={term: read_factors(f"{path}/{term.name}") for term in terms},
        )


def filter_valid_training_rows(training_rows: DataFrame) -> DataFrame:
    """Keep the exported rows whose wait is in the valid range for training and scoring."""
    return training_rows.filter(col("wait_min").between(0, MAX_PLAUSIBLE_WAIT_MIN))


def train_eta_model(training_rows: DataFrame) -> WaitModel:
    """Train a model on exported wait rows that outputs `predicted_wait_min`."""
    fitted = _fit_mean_wait(
        filter_valid_training_rows(training_rows), [_DROPOFF, _WEEKDAY], "wait_min"
    )
    return WaitModel("predicted_wait_min", MAX_PLAUSIBLE_WAIT_MIN, *fitted)


def score_eta_model(model: WaitModel, training_rows: DataFrame) -> DataFrame:
    """Return the trip count, mean actual wait and predicted wait for each feature combination."""
    actuals = (
        filter_valid_training_rows(training_rows)
        .groupBy("company", "trip_date", "pu_id", "do_id")
        .agg(count("*").alias("trips"), avg("wait_min").alias("actual_wait_min"))
    )
    return model.transform(actuals)


def train_promise_model(waits: DataFrame, coverage_pct: int = 90) -> WaitModel:
    """Train a model for `promise_sec`, an upper bound on the wait for `coverage_pct` percent of pickups.

    `waits` must contain only trips with valid waits. The bound is the expected wait times a safety
    margin, calibrated to reach that coverage on the training trips.
    """
    fitted = _fit_mean_wait(waits, [_HOUR], "wait_sec")
    model = WaitModel("promise_sec", MAX_VALID_WAIT_SEC, *fitted)
    if not model.scale:
        return model
    ratio_bucket = ceil(log1p(try_divide("wait_sec", "promise_sec")) * _MARGIN_STEPS)
    histogram = count_trips(model.transform(waits), ratio_bucket.alias("steps"))
    steps = histogram.agg(
        percentile("steps", coverage_pct / 100, col("trips"))
    ).first()[0]
    return replace(model, scale=model.scale * math.expm1(steps / _MARGIN_STEPS))


def _derive_features(df: DataFrame) -> dict[str, Column]:
    """Return the feature columns derived from the company and the request timestamp or date."""
    has_timestamp = "request_ts" in df.columns
    request_date = date_of("request_ts") if has_timestamp else col("trip_date")
    return {
        "company_no": company_number(),
        "month_no": month_number_of(request_date),
        "month_of_year": month(request_date),
        "weekday": weekday(request_date),
        "hour": hour_of("request_ts") if has_timestamp else lit(None).cast("int"),
    }


def _fit_mean_wait(
    df: DataFrame, extra_terms: Sequence[Term], wait_col: str
) -> tuple[float | None, dict[Term, DataFrame]]:
    """Return the mean of `wait_col` (None for empty input) and a fitted factor table for each term.

    Trips with identical features are pre-aggregated into one cell. This gives the same fit, and
    the cost of each pass depends on the number of cells rather than the number of trips.
    """
    main_terms = (_COMPANY, _PICKUP, *extra_terms)
    terms = (*main_terms * NUM_SWEEPS, _COMPANY_ZONE, _SEASON)
    feature_cols = sorted(
        {name for term in (*terms, _COMPANY_MONTH) for name in term.columns}
    )
    grouped = df.withColumns(_derive_features(df)).groupBy(feature_cols)
    cells = materialize(
        grouped.agg(count("*").alias("rows"), F.sum(wait_col).alias("total"))
    )
    # Use a high percentile because a single bad timestamp could skew the maximum.
    latest_month = percentile("month_no", 0.99, col("rows"))
    mean, latest_month = cells.agg(F.sum("total") / F.sum("rows"), latest_month).first()
    if mean is None:
        return None, {}

    factors = {}
    for term in terms:
        factors = refit_term(cells, mean, factors, term)
    weight = F.pow(
        lit(0.5), zeroifnull(F.abs(col("month_no") - latest_month)) / HALF_LIFE_MONTHS
    )
    weighted = cells.withColumns(
        {name: col(name) * weight for name in ("rows", "total")}
    )
    return mean, refit_term(
        cells, mean, refit_term(weighted, mean, factors, _RECENT_LEVEL), _COMPANY_MONTH
    )
