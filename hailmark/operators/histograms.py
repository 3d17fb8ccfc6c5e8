"""Exact distributions and percentiles of integers, computed from histograms.

Spark's exact `percentile` collects a group's values in one task. A histogram is partially
aggregated before the shuffle and has one row per distinct value, regardless of group size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when


def cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return `frequency`, cumulative count `at_or_below` and key `total` per key and value."""
    window = Window.partitionBy(*keys)
    return (
        df.groupBy(*keys, value_col)
        .agg(count("*").alias("frequency"))
        .withColumns(
            {
                "at_or_below": F.sum("frequency").over(window.orderBy(value_col)),
                "total": F.sum("frequency").over(window),
            }
        )
    )


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return the `total` row count and named percentiles of the non-null `value_col` per key.

    A percentile is the smallest value with at least that percentage of the rows at or below it.
    """
    percentile_exprs = (
        F.min(
            when(col("at_or_below") * 100 >= col("total") * pct, col(value_col))
        ).alias(name)
        for name, pct in percentiles.items()
    )
    histogram = cumulative_histogram(df, keys, value_col)
    return histogram.groupBy(*keys).agg(
        F.max("total").alias("total"), *percentile_exprs
    )
