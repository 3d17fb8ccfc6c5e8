"""Skew-tolerant joins to a usually small lookup table. One key may hold a third of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from hailmark.functions.columns import null_safe_isin
from hailmark.runtime import materialize

# Measured as JSON, an approximate upper bound on the size of Spark's internal rows.
MAX_BROADCAST_BYTES = 64 * 2**20

# A key is hot if it holds more than 1/N of the rows, so there are fewer than N hot keys.
HOT_KEY_ONE_IN = 10_000

# Predicate pushdown is not worthwhile for filters with more values than this.
MAX_PUSHED_VALUES = 1_000


def look_up(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to a lookup `table` with few rows per key (inner, left, semi or anti).

    The table is scanned first to estimate its size, so materialize it. A small table is broadcast
    to avoid shuffling `rows`. Otherwise both sides are shuffled and the hot keys are salted.
    """
    size_bytes = zeroifnull(F.sum(octet_length(to_json(struct("*")))))
    if table.agg(size_bytes).first()[0] <= MAX_BROADCAST_BYTES:
        joined = rows.join(broadcast(table), list(keys), how)
    else:
        joined = _salted_join(rows, table, keys, how)
    return joined.select(rows["*"], *joined.drop(*rows.columns).columns)


def prune_by_join_key(df: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """Pre-filter `df` for a join, keeping at least the rows whose `column` occurs in `table`.

    Unlike the join, the filter is pushed down to the scan, which skips files with no matches.
    """
    values = table.select(column).distinct().take(MAX_PUSHED_VALUES + 1)
    if len(values) > MAX_PUSHED_VALUES:
        return df
    return df.filter(null_safe_isin(column, [row[0] for row in values]))


def _salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_hash = xxhash64(*(col(key).cast(rows.schema[key].dataType) for key in keys))
    key_counts = rows.groupBy(key_hash.alias("key_hash")).count()
    salts_per_key = ceil(
        col("count") / key_counts.select(F.sum("count")).scalar() * HOT_KEY_ONE_IN
    )
    hot_keys = materialize(
        key_counts.select("key_hash", salts_per_key.alias("salts")).filter(
            col("salts") > 1
        )
    )
    left, right = (
        side.join(broadcast(hot_keys), key_hash == col("key_hash"), "left")
        for side in (rows, table)
    )
    num_salts = coalesce("salts", lit(1))
    # Salting by partition ID also spreads duplicate rows and is stable across task retries.
    salted = left.select(rows["*"], (spark_partition_id() % num_salts).alias("salt"))
    replicated = right.select(
        *table.columns, explode(sequence(lit(0), num_salts - 1)).alias("salt")
    )
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")
