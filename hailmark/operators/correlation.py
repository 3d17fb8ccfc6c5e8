"""Correlation and slope that return null when undefined, rather than an error or numerical noise."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    covar_pop,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

# Approximate relative error from summing the same doubles in a different order.
_RELATIVE_TOLERANCE = 1e-13


def _is_non_constant(col_name: str) -> Column:
    return (
        F.max(col_name) - F.min(col_name) > F.max(F.abs(col_name)) * _RELATIVE_TOLERANCE
    )


def compute_corr_and_slope(
    df: DataFrame, keys: Sequence[str], x: str, y: str
) -> DataFrame:
    """Return the number of `pairs`, Pearson's `corr` and the least-squares `slope` of y on x per key.

    Neither column may contain nulls. Both statistics are null if either column is constant.
    """
    is_defined = _is_non_constant(x) & _is_non_constant(y)
    covariance = when(is_defined, covar_pop(x, y))
    return df.groupBy(*keys).agg(
        count("*").alias("pairs"),
        try_divide(covariance, stddev_pop(x) * stddev_pop(y)).alias("corr"),
        try_divide(covariance, var_pop(x)).alias("slope"),
    )
