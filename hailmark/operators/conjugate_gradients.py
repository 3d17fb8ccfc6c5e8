"""Distributed conjugate gradient solver for large normal equations (Hestenes and Stiefel, 1952)."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from hailmark.operators.lookup import look_up
from hailmark.runtime import materialize

MAX_ITERATIONS = 10_000

# A system has converged once its residual norm falls to this fraction of its initial value.
_TOLERANCE = 1e-10


def solve_normal_equations(
    matrix: DataFrame, rhs: DataFrame, num_systems: int
) -> DataFrame:
    """Solve `num_systems` systems at once, adding `solution` and `residual` columns to `rhs`.

    `matrix` holds its nonzero entries as (`row`, `column`, `value`) and may be singular.
    `rhs` has a `right_side` array for each `row`, with one element per system.
    """

    def build_array(element_fn: Callable[[int], Column]) -> Column:
        return array(*map(element_fn, range(num_systems)))

    def dot(vectors: DataFrame, left: str, right: str) -> np.ndarray:
        sums = build_array(lambda i: F.sum(col(left)[i] * col(right)[i]))
        return np.array(vectors.agg(sums).first()[0])

    def add_scaled(base_col: str, scales: np.ndarray, direction_col: str) -> Column:
        return build_array(
            lambda i: col(base_col)[i] + float(scales[i]) * col(direction_col)[i]
        )

    matrix = materialize(matrix)
    diagonal = matrix.filter(col("row") == col("column")).selectExpr(
        "row", "value AS diagonal"
    )
    preconditioned = build_array(lambda i: col("residual")[i] / col("diagonal"))
    product = build_array(lambda i: F.sum(col("value") * col("direction")[i])).alias(
        "product"
    )
    state = materialize(
        rhs.join(diagonal, "row")
        .withColumns(
            {"solution": build_array(lambda _: lit(0.0)), "residual": col("right_side")}
        )
        .withColumns({"scaled": preconditioned, "direction": preconditioned})
    )
    initial_error = error = dot(state, "residual", "scaled")
    for _ in range(MAX_ITERATIONS):
        is_unconverged = error > _TOLERANCE**2 * initial_error
        if not is_unconverged.any():
            return state.select("row", "right_side", "solution", "residual")
        terms = look_up(
            matrix, state.selectExpr("row AS column", "direction"), ["column"]
        )
        state = materialize(state.join(terms.groupBy("row").agg(product), "row"))
        alpha = _masked_divide(
            error, dot(state, "direction", "product"), is_unconverged
        )
        state = (
            state.withColumn("solution", add_scaled("solution", alpha, "direction"))
            .withColumn("residual", add_scaled("residual", -alpha, "product"))
            .withColumn("scaled", preconditioned)
        )
        prev_error = error
        error = dot(state, "residual", "scaled")
        beta = _masked_divide(error, prev_error, is_unconverged)
        state = state.withColumn(
            "direction", add_scaled("scaled", beta, "direction")
        ).drop("product")
    raise RuntimeError(
        f"the equations were not solved within {MAX_ITERATIONS} iterations"
    )


def _masked_divide(
    numerator: np.ndarray, denominator: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Divide where `mask` is true and return zero elsewhere, so converged systems stay unchanged."""
    return np.divide(numerator, denominator, out=np.zeros_like(numerator), where=mask)
