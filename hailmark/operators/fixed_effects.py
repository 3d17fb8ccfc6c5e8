"""Exact least squares regression with multi-way fixed effects.

The highest-cardinality control is absorbed: tasks demean the data within each of its levels
(Frisch and Waugh, 1933) and Spark sums their normal equations. The remaining system has one unknown
per level of the other factors, regardless of row count. If that is still too large, Spark partials
out all controls iteratively, leaving only the levels of the factor of interest.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, when

from hailmark.functions.columns import named_struct
from hailmark.operators.conjugate_gradients import solve_normal_equations
from hailmark.runtime import collect_bounded, truncate_lineage

# Limit on the total levels of all non-absorbed factors, equivalent to a 32 MB matrix.
MAX_LEVELS = 2_000

_EIGENVALUE_TOLERANCE = 1e-12
_IDENTIFIABILITY_TOLERANCE = 1e-6

Level = tuple[str, int]


@dataclass(frozen=True)
class FixedEffects:
    """One least squares solution and the null space that spans all equivalent solutions."""

    index: dict[Level, int]
    effects: np.ndarray
    scale: np.ndarray
    free_directions: np.ndarray

    def difference(self, factor: str, level: int, baseline: int) -> float | None:
        """Return the effect of `level` minus that of `baseline`, or None if not identifiable."""
        contrast = np.zeros(len(self.index))
        contrast[self.index[factor, level]] += 1
        contrast[self.index[factor, baseline]] -= 1
        scaled = contrast * self.scale
        if np.linalg.norm(
            scaled @ self.free_directions
        ) > _IDENTIFIABILITY_TOLERANCE * np.linalg.norm(scaled):
            return None
        return float(contrast @ self.effects)


def fit_fixed_effects(
    cells: DataFrame, treatment: str, controls: Sequence[str]
) -> FixedEffects:
    """Fit an additive model with fixed effects for the `treatment` factor and each control.

    `cells` has one row per combination of their non-null integer levels, with the row count in
    `rows` and the total outcome in `outcome_sum`. It is read several times, so materialize it.
    """
    cell_levels = cells.unpivot("rows", [treatment, *controls], "factor", "level")
    level_counts = truncate_lineage(cell_levels.groupBy("factor", "level").sum("rows"))
    cardinalities = dict(level_counts.groupBy("factor").count().collect())
    absorbed = max(controls, key=cardinalities.get)
    factors = [treatment, *(control for control in controls if control != absorbed)]
    fits_on_driver = sum(cardinalities[factor] for factor in factors) <= MAX_LEVELS
    unknowns = level_counts.where(
        col("factor").isin(factors if fits_on_driver else [treatment])
    )
    levels = sorted(collect_bounded(unknowns, "factor levels"))
    index = {(factor, level): i for i, (factor, level, _) in enumerate(levels)}
    if fits_on_driver:
        equations = _build_normal_equations(cells, factors, absorbed, index)
    else:
        equations = _partial_out_controls(cells, controls, list(index))
    # Row counts per level range from a few to billions, so scale to improve conditioning.
    scale = 1 / np.sqrt([row_count for _, _, row_count in levels])
    eigvals, eigvecs = np.linalg.eigh(equations[:, :-1] * np.outer(scale, scale))
    is_nonzero = eigvals > _EIGENVALUE_TOLERANCE
    weights = (equations[:, -1] * scale) @ eigvecs[:, is_nonzero] / eigvals[is_nonzero]
    return FixedEffects(
        index, eigvecs[:, is_nonzero] @ weights * scale, scale, eigvecs[:, ~is_nonzero]
    )


def _build_normal_equations(
    cells: DataFrame, factors: Sequence[str], absorbed: str, index: dict[Level, int]
) -> np.ndarray:
    """Build the demeaned normal equations, with the right-hand side as the last column."""

    def compute_entries(group: pd.DataFrame) -> pd.DataFrame:
        global_indices = [
            [index[factor, level] for level in group[factor]] for factor in factors
        ]
        present, local_indices = np.unique(
            np.ravel(global_indices), return_inverse=True
        )
        local_indices = local_indices.reshape(len(factors), -1)
        counts = group["rows"].to_numpy(float)
        outcome = group["outcome_sum"].to_numpy(float)
        gram = np.zeros((len(present), len(present)))
        rhs = np.zeros(len(present))
        for row_indices in local_indices:
            np.add.at(rhs, row_indices, outcome - counts * outcome.sum() / counts.sum())
            for column_indices in local_indices:
                np.add.at(gram, (row_indices, column_indices), counts)
        demeaned = gram - np.outer(gram.diagonal(), gram.diagonal()) / counts.sum()
        return pd.DataFrame(
            {
                "row": np.repeat(present, len(present) + 1),
                "column": np.tile([*present, len(index)], len(present)),
                "value": np.column_stack([demeaned, rhs]).ravel(),
            }
        )

    summed = (
        cells.groupBy(absorbed)
        .applyInPandas(compute_entries, "row long, column long, value double")
        .groupBy("row", "column")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    equations = np.zeros((len(index), len(index) + 1))
    equations[summed["row"].to_numpy(), summed["column"].to_numpy()] = summed[
        "value"
    ].to_numpy()
    return equations


def _partial_out_controls(
    cells: DataFrame, controls: Sequence[str], levels: Sequence[Level]
) -> np.ndarray:
    """Build the augmented normal equations for `levels` with all controls partialled out."""
    indicators = [col(factor) == level for factor, level in levels]
    targets = [
        *(is_level.cast("long") * col("rows") for is_level in indicators),
        col("outcome_sum"),
    ]
    sums = array(*(F.sum(target.cast("double")) for target in targets))
    dummies = array(*(named_struct(factor=lit(name), level=name) for name in controls))
    exploded = cells.withColumn("row", explode(dummies))
    matrix = exploded.withColumn("column", explode(dummies)).groupBy("row", "column")
    fits = solve_normal_equations(
        matrix.agg(F.sum("rows").alias("value")),
        exploded.groupBy("row").agg(sums.alias("right_side")),
        len(targets),
    )
    rhs, solution, residual = map(col, ("right_side", "solution", "residual"))
    # The residual correction makes the iterative solver's remaining error second order.
    explained = (
        F.sum(rhs[row] * solution[column] + solution[row] * residual[column])
        for row in range(len(levels))
        for column in range(len(targets))
    )
    totals = (
        F.sum(when(is_level, target)) for is_level in indicators for target in targets
    )
    equations = np.subtract(cells.agg(*totals).first(), fits.agg(*explained).first())
    return equations.reshape(len(levels), len(targets))
