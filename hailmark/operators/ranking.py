"""Share, rank and top-k within a period. Inputs are aggregated counts, not individual trips."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc

from hailmark.functions.columns import ColumnOrName
from hailmark.functions.numbers import published_percent


def with_share(
    counts: DataFrame, period_col: str, value_col: str = "trips"
) -> DataFrame:
    """Add `share_pct`, the row's percentage of its period total in the published format."""
    total = F.sum(value_col).over(Window.partitionBy(period_col))
    return counts.withColumn("share_pct", published_percent(value_col, total))


def with_rank(
    counts: DataFrame, period_col: str, value_col: str = "trips"
) -> DataFrame:
    """Add a dense `rank` within each period, starting at 1 for the largest value."""
    return counts.withColumn(
        "rank",
        dense_rank().over(Window.partitionBy(period_col).orderBy(desc(value_col))),
    )


def with_distributed_rank(
    counts: DataFrame, period_col: str, value_col: str = "trips"
) -> DataFrame:
    """Add `rank` and `period_total` for periods with too many rows for one task.

    `period_col` must be non-null. Only distinct counts are ranked, and counts that sum to N have
    fewer than sqrt(2 N) distinct values.
    """
    subtotals = counts.groupBy(period_col, value_col).agg(
        F.sum(value_col).alias("subtotal")
    )
    ranked = with_rank(subtotals, period_col, value_col).select(
        period_col,
        value_col,
        "rank",
        F.sum("subtotal").over(Window.partitionBy(period_col)).alias("period_total"),
    )
    return counts.join(ranked, [period_col, value_col])


def top_k(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first `k` rows per group with a 1-based `pos`. `order_by` must break all ties."""
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return df.withColumn("pos", row_number).filter(col("pos") <= k)
