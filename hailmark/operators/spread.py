"""Repartitioning in which each partition holds one group and a group can span many partitions."""

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, pmod

from hailmark.runtime import create_local_df
from hailmark.sources.schemas import INT, schema_of


def spread_groups(
    df: DataFrame, column: str, row_counts: Mapping, rows_per_task: float
) -> DataFrame:
    """Assign each value of `column` to dedicated partitions, one per about `rows_per_task` rows.

    `df` must be read directly from Parquet files. `row_counts` maps each value to its row count.
    """
    task_counts = [
        math.ceil(row_count / rows_per_task) for row_count in row_counts.values()
    ]
    assignments = create_local_df(
        df.sparkSession,
        (
            {"group": group, "tasks": count, "first_task": offset}
            for group, count, offset in zip(
                row_counts, task_counts, accumulate(task_counts, initial=0)
            )
        ),
        schema_of(group=df.schema[column].dataType, tasks=INT, first_task=INT),
    )
    # Hashing file name and row index also spreads duplicate rows and is stable across task retries.
    row_hash = F.hash("_metadata.file_name", "_metadata.row_index")
    return (
        df.withColumn("place", row_hash)
        .join(broadcast(assignments), col(column).eqNullSafe(col("group")))
        .repartitionById(
            max(sum(task_counts), 1), col("first_task") + pmod("place", "tasks")
        )
        .select(df.columns)
    )
