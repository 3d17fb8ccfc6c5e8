"""Period-over-period comparisons for time series with gaps.

`lag` would compare with the last period in which the key occurs. These operators use a period
number instead, so a key that was absent in the previous period has nothing to compare with.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    date_add,
    explode,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from hailmark.functions.columns import named_struct


def with_offset_values(
    df: DataFrame,
    keys: Sequence[str],
    period_number: Column,
    offset: int,
    columns: Mapping[str, str],
) -> DataFrame:
    """Add each key's values from exactly `offset` periods away.

    `columns` maps output names to source columns. A null key or period matches nothing. A range
    frame needs only one scan of `df`, whereas a self-join would compute it twice.
    """
    window = (
        Window.partitionBy(*keys).orderBy("period_number").rangeBetween(offset, offset)
    )
    keys_not_null = reduce(and_, map(isnotnull, [*keys, "period_number"]))
    values = {
        new: when(keys_not_null, F.max(old).over(window))
        for new, old in columns.items()
    }
    return (
        df.withColumn("period_number", period_number)
        .withColumns(values)
        .drop("period_number")
    )


def with_rank_change(
    ranking: DataFrame, keys: Sequence[str], period_number: Column, lag: int = 1
) -> DataFrame:
    """Compare `trips`, `share_pct` and `rank` with their values `lag` periods earlier.

    Adds the earlier values with a `prev_` prefix, and the changes `share_var_pp` and `rank_var`
    (positive when the rank improved).
    """
    previous = {f"prev_{name}": name for name in ("trips", "share_pct", "rank")}
    return with_offset_values(ranking, keys, period_number, -lag, previous).withColumns(
        {
            "share_var_pp": col("share_pct") - col("prev_share_pct"),
            "rank_var": col("prev_rank") - col("rank"),
        }
    )


def compare_with_previous_period(
    counts: DataFrame,
    keys: Sequence[str],
    period_col: str,
    next_period: Column,
    value_col: str = "trips",
) -> DataFrame:
    """Return the current (`now`) and previous (`before`) count per key and period, 0 if missing.

    Keys present only in the previous period also get a row. Each count is emitted for both its own
    period and `next_period`, so a single aggregation replaces a full outer self-join.
    """
    zero = lit(0).cast("long")
    contributions = array(
        named_struct(**{period_col: period_col}, now=value_col, before=zero),
        named_struct(**{period_col: next_period}, now=zero, before=value_col),
    )
    return (
        counts.select(*keys, inline(contributions))
        .groupBy(period_col, *keys)
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )


def with_streak_id(
    df: DataFrame, keys: Sequence[str], period_number: Column
) -> DataFrame:
    """Add a `streak` ID for each run of consecutive periods within a key (gaps and islands)."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(period_number))
    return df.withColumn("streak", period_number - row_number)


def rolling_daily_sum(
    counts: DataFrame,
    keys: Sequence[str],
    date_col: str,
    days: int,
    value_col: str = "trips",
) -> DataFrame:
    """Return the daily value and its `trailing` sum over the last `days` days per key and date.

    Each row is exploded to every date whose sum includes it, so no window partition holds the full
    history, even without keys. `value_col` is null on days that only have a trailing sum.
    """
    exploded = counts.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
    return exploded.groupBy(*keys, date_add(date_col, "age").alias(date_col)).agg(
        F.sum(when(col("age") == 0, col(value_col))).alias(value_col),
        F.sum(value_col).alias("trailing"),
    )


def fill_missing_slots(
    df: DataFrame, keys: Sequence[str], slot_col: str, num_slots: int
) -> DataFrame:
    """Return one row per key and slot from 0 to `num_slots - 1`, filling gaps with nulls.

    `df` must have at most one row per key and slot, which bounds the map built for each key.
    """
    value_cols = [name for name in df.columns if name not in (*keys, slot_col)]
    by_slot = map_from_entries(collect_list(struct(slot_col, struct(*value_cols))))
    return (
        df.groupBy(*keys)
        .agg(by_slot.alias("by_slot"))
        .withColumn(slot_col, explode(sequence(lit(0), lit(num_slots - 1))))
        .select(*keys, slot_col, try_element_at("by_slot", slot_col).alias("values"))
        .select(*keys, slot_col, "values.*")
    )
