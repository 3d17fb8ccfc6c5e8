"""Multiplicative models: a global mean times one factor for each categorical term.

The factors are fitted one term at a time, each as the ratio of the observed total to what the other
terms predict (iterative proportional fitting, which converges to a Poisson regression). Every step
is a join and a grouped sum, and the factors stay in DataFrames, so high-cardinality terms scale.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, try_divide

from hailmark.runtime import materialize

FACTORS_SCHEMA = "level array<bigint>, factor double"


@dataclass(frozen=True)
class Term:
    """A categorical term with one level per combination of integer column values, including nulls.

    Each factor is shrunk toward 1 using `prior_rows` as a pseudo-count. `lasting` is a damping
    exponent for transient effects: the fraction of the log factor that is retained.
    """

    name: str
    columns: Sequence[str]
    prior_rows: float
    lasting: float = 1.0

    @property
    def level(self) -> Column:
        """The row's level as a null-safe join key (nulls inside arrays compare equal)."""
        return array(*self.columns).cast("array<bigint>").alias("level")


def with_factor_product(
    df: DataFrame, factors: Mapping[Term, DataFrame], join_fn: Callable | None = None
) -> DataFrame:
    """Add the `product` of each row's factors, using a factor of 1 for unseen levels."""
    df, join_fn = df.withColumn("product", lit(1.0)), join_fn or type(df).join
    for term, table in factors.items():
        df = join_fn(df.withColumn("level", term.level), table, ["level"], "left")
        product = col("product") * coalesce("factor", lit(1.0))
        df = df.withColumn("product", product).drop("level", "factor")
    return df


def refit_term(
    cells: DataFrame, mean: float, factors: Mapping[Term, DataFrame], term: Term
) -> dict[Term, DataFrame]:
    """Return `factors` with `term` refitted to `cells`, which must have `rows` and `total` columns."""
    others = {other: table for other, table in factors.items() if other != term}
    row_count = F.sum("rows")
    expected = F.sum(col("rows") * col("product")) * mean
    ratio = coalesce(try_divide(F.sum("total"), expected), lit(1.0))
    smoothed_ratio = (row_count * ratio + term.prior_rows) / (
        row_count + term.prior_rows
    )
    factor = (smoothed_ratio**term.lasting).alias("factor")
    return others | {
        term: materialize(
            with_factor_product(cells, others).groupBy(term.level).agg(factor)
        )
    }
