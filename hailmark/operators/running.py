"""Skew-tolerant running totals per key. One key, hour or timestamp may hold a third of the rows.

A window partitioned by key sorts all of a key's rows in one task. To avoid this, the timeline is
range-partitioned into slices with similar row counts. Each key and slice forms its own window
partition, offset by the total of the key's earlier slices. Rows with the same timestamp cannot be
split across slices, so matching events are pre-aggregated if a timestamp is hot or if most
timestamps repeat, as they do in large tables with one-second precision.

The events are read twice: once to sample the slice boundaries, and once for the shuffle.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    count_if,
    first,
    lit,
    rand,
    try_divide,
    try_subtract,
    when,
    xxhash64,
)

from hailmark.runtime import materialize

# Pre-aggregation adds a shuffle, which pays off if it reduces the row count by this factor.
MIN_PREAGGREGATION_RATIO = 4

# Use several slices per shuffle partition, as long as they don't get too small.
SLICES_PER_SHUFFLE_PARTITION = 4
MIN_SLICE_ROWS = 5_000
MAX_SLICES = 10_000

# Boundaries are estimated from a sample, as in Spark's range partitioning, but totals cover all
# events. At most four million values from the materialized sample are used, regardless of its size.
_SAMPLE_ONE_IN = 64
_SAMPLE_PER_SLICE = 400

Aggregates = Mapping[str, Callable[[str], Column]]


def compute_slice_boundaries(
    events: DataFrame, order_col: str, num_slices: int | None = None
) -> list[float]:
    """Return approximate quantiles of `order_col`, repeating values that span multiple slices.

    Slice sizes typically differ by 10% or less. Small tables need no boundaries.
    """
    return _profile_events(events, order_col, [order_col], num_slices)[0]


def running_totals(
    events: DataFrame,
    keys: Sequence[str],
    order_col: str,
    totals: Aggregates,
    *,
    measures: Aggregates | None = None,
    inclusive: bool = True,
    cuts: Sequence[float] | None = None,
) -> DataFrame:
    """Replace each column in `totals` with its running aggregate per key, ordered by `order_col`.

    `order_col` must be a non-null integer. Events at the current position count only if
    `inclusive`, and an aggregate over no events is null. Events that differ only in `totals` and
    `measures` may be merged into one row with their `measures` aggregated. All aggregates must be
    associative, like `sum` and `max`.

    The slice boundaries in `cuts` affect load balancing but never the result. They are constants,
    so slice assignment is stable across task retries.
    """
    aggregates = {**totals, **(measures or {})}
    duplication_ratio = 1.0
    if cuts is None:
        cuts, duplication_ratio = _profile_events(
            events, order_col, events.drop(*aggregates).columns
        )
    if duplication_ratio > MIN_PREAGGREGATION_RATIO or len(set(cuts)) < len(cuts):
        events = _preaggregate(events, aggregates)
    sliced = _with_slice(events, order_col, cuts).repartition(*keys, "slice")
    running_window = (
        Window.partitionBy(*keys, "slice")
        .orderBy(order_col)
        .rangeBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    )
    return (
        sliced.withColumn("is_opening", lit(False))
        .unionByName(
            _compute_slice_offsets(sliced, keys, order_col, totals).repartition(
                *keys, "slice"
            )
        )
        .withColumns(
            {name: agg_fn(name).over(running_window) for name, agg_fn in totals.items()}
        )
        .filter(~col("is_opening"))
        .select(events.columns)
    )


def _profile_events(
    events: DataFrame,
    order_col: str,
    group_cols: Sequence[str],
    num_slices: int | None = None,
) -> tuple[list[float], float]:
    """Estimate the slice boundaries and mean row count per `group_cols` group in one scan.

    Boundaries come from a random row sample. Group size comes from a hash sample of whole groups.
    """
    group_hash = when(
        xxhash64(*group_cols) % _SAMPLE_ONE_IN == 0, xxhash64(*group_cols)
    )
    is_sampled = rand(seed=1) * _SAMPLE_ONE_IN < 1
    flagged = events.select(
        order_col, group_hash.alias("kind"), is_sampled.alias("drawn")
    )
    sample = materialize(flagged.filter("drawn OR kind IS NOT NULL"))
    rows_per_group = try_divide(count("kind"), approx_count_distinct("kind"))
    sample_size, duplication_ratio = sample.agg(
        count_if("drawn"), coalesce(rows_per_group, lit(1.0))
    ).first()
    if num_slices is None:
        num_partitions = int(
            events.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        slices_by_size = sample_size * _SAMPLE_ONE_IN // MIN_SLICE_ROWS
        num_slices = min(
            num_partitions * SLICES_PER_SHUFFLE_PARTITION, slices_by_size, MAX_SLICES
        )
    if num_slices <= 1:
        return [], duplication_ratio
    target_size = num_slices * _SAMPLE_PER_SLICE
    subsample = sample.filter("drawn").sample(
        target_size / max(sample_size, target_size), seed=1
    )
    probabilities = [i / num_slices for i in range(1, num_slices + 1)]
    return (
        subsample.approxQuantile(order_col, probabilities, 0.05 / num_slices),
        duplication_ratio,
    )


def _with_slice(events: DataFrame, order_col: str, cuts: Sequence[float]) -> DataFrame:
    splits = [float("-inf"), *sorted(set(cuts) or [0.0]), float("inf")]
    sliced = Bucketizer(splits=splits, inputCol=order_col, outputCol="slice").transform(
        events
    )
    return sliced.withColumn("slice", col("slice").cast("int"))


def _preaggregate(events: DataFrame, aggregates: Aggregates) -> DataFrame:
    grouped = events.groupBy(*events.drop(*aggregates).columns)
    aggregated = grouped.agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregates.items())
    )
    return aggregated.select(events.columns)


def _compute_slice_offsets(
    sliced: DataFrame, keys: Sequence[str], order_col: str, totals: Aggregates
) -> DataFrame:
    """Return a leading row per key and slice holding the `totals` of the key's earlier slices."""
    prior_slices = (
        Window.partitionBy(*keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Keep all columns so Spark can reuse the shuffle exchange instead of rescanning the source.
    other_cols = sliced.drop(*keys, "slice", order_col, *totals).columns
    return (
        sliced.groupBy(*keys, "slice")
        .agg(
            try_subtract(F.min(order_col), lit(1)).alias(order_col),
            *(agg_fn(name).alias(name) for name, agg_fn in totals.items()),
            *(first(name).alias(name) for name in other_cols),
        )
        .withColumns(
            {name: agg_fn(name).over(prior_slices) for name, agg_fn in totals.items()}
        )
        .withColumn("is_opening", lit(True))
    )
