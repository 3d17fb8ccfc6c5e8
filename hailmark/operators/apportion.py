"""Proportional allocation of integer units using the largest remainder method."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from hailmark.functions.numbers import integer_divide


def apportion(
    df: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    weight_col: str,
    units: int,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, a weighted allocation that sums to exactly `units` in every group.

    Each row gets the integer part of its quota. Leftover units go to the largest remainders, with
    ties broken by lowest `id_col`. Weights must be positive integers, and all arithmetic is exact.
    """
    group_window = Window.partitionBy(*group_cols)
    scaled = col(weight_col) * units
    total = F.sum(weight_col).over(group_window)
    quotas = df.withColumns(
        {output_col: integer_divide(scaled, total), "remainder": scaled % total}
    )
    leftover = units - F.sum(output_col).over(group_window)
    rank = row_number().over(group_window.orderBy(desc("remainder"), id_col))
    return quotas.withColumn(
        output_col, col(output_col) + (rank <= leftover).cast("long")
    ).drop("remainder")
