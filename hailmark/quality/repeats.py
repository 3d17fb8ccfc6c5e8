"""Duplicate trip detection.

Trips have no id, so two rows are duplicates if they match on all non-lineage columns. Rows are
shuffled as fingerprints of those columns. Duplicates are pre-aggregated to avoid skew, so a trip
repeated a billion times reaches the final aggregation as one row per task.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    least,
    lit,
    spark_partition_id,
)

from hailmark.functions.calendar import year_month_of
from hailmark.functions.columns import named_struct
from hailmark.operators.fingerprints import FINGERPRINT_COLUMNS, fingerprint
from hailmark.operators.lookup import look_up, prune_by_join_key
from hailmark.runtime import materialize
from hailmark.sources.base_table import LINEAGE_COLUMNS
from hailmark.trips import count_trips, decode_trips

# Nearly every trip is its own group, so a task's memory usage scales with its input row count.
ROWS_PER_TASK = 400_000


def _trip_fingerprint(raw: DataFrame) -> list[Column]:
    return fingerprint([name for name in raw.columns if name not in LINEAGE_COLUMNS])


def count_duplicates(raw: DataFrame) -> DataFrame:
    """Count distinct trips and duplicates within and across files, per company and month.

    Counts the input first, so each task aggregates about `ROWS_PER_TASK` rows at any scale.
    """
    parallelism = raw.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(raw.count() / ROWS_PER_TASK), parallelism)
    trips = decode_trips(raw.select("*", *_trip_fingerprint(raw)))
    trip_keys = ["company", "month_start", *FINGERPRINT_COLUMNS]
    # Salt with the input partition id to spread a heavily duplicated trip across tasks.
    salted = trips.withColumn("reader", spark_partition_id())
    salted = salted.repartition(num_partitions, *FINGERPRINT_COLUMNS, "reader")
    return (
        count_trips(salted, *trip_keys, "file_name", "reader")
        .repartition(num_partitions, *FINGERPRINT_COLUMNS)
        .groupBy(*trip_keys, "file_name")
        .agg(F.sum("trips").alias("trips"))
        .groupBy(*trip_keys)
        .agg(F.sum("trips").alias("rows"), count("*").alias("files"))
        .groupBy("company", year_month_of("month_start").alias("year_month"))
        .agg(
            F.sum("rows").alias("trips"),
            count("*").alias("distinct_trips"),
            F.sum(col("rows") - col("files")).alias("same_file_repeats"),
            F.sum(col("files") - 1).alias("cross_file_repeats"),
        )
    )


def diff_file_versions(raw: DataFrame, raw_updates: DataFrame) -> DataFrame:
    """Count the rows each file update kept, added and dropped relative to the previous version.

    A file's first update is compared with its rows in `raw`. A corrected row counts as one dropped
    and one added; a trip that appeared twice and now appears once is one kept and one dropped.
    """
    version_keys = list(LINEAGE_COLUMNS)
    prev_time = lag("delivered_at").over(
        Window.partitionBy("file_name").orderBy("delivered_at")
    )
    # A struct join key is null-safe, so a first version's null delivery time still matches.
    join_key = named_struct(name="file_name", at=prev_time)
    versions = materialize(
        raw_updates.select(version_keys).distinct().withColumn("follows", join_key)
    )
    delivered = (
        prune_by_join_key(raw, versions, "file_name")
        .unionByName(raw_updates, allowMissingColumns=True)
        .withColumn("follows", named_struct(name="file_name", at="delivered_at"))
    )
    superseded = look_up(delivered.drop(*version_keys), versions, ["follows"], "inner")
    keys = [*version_keys, *_trip_fingerprint(raw)]
    is_new = col("is_new")
    counts = (
        raw_updates.select(*keys, lit(True).alias("is_new"))
        .union(superseded.select(*keys, lit(False)))
        .groupBy(*version_keys, *FINGERPRINT_COLUMNS)
        .agg(count_if(is_new).alias("now"), count_if(~is_new).alias("before"))
    )
    unchanged_count = least("now", "before")
    return counts.groupBy(*version_keys).agg(
        F.sum("now").alias("trips"),
        F.sum(unchanged_count).alias("kept"),
        F.sum(col("now") - unchanged_count).alias("added"),
        F.sum(col("before") - unchanged_count).alias("dropped"),
    )
