"""Row-level validation rules for raw trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnull, lit, when
from pyspark.sql.types import StructField, StructType

from hailmark.functions.calendar import date_of, is_month_key, year_month_of
from hailmark.functions.companies import company_of
from hailmark.functions.file_names import file_month, is_well_formed
from hailmark.functions.waits import wait_seconds
from hailmark.operators.lookup import look_up
from hailmark.runtime import truncate_lineage, run_concurrently
from hailmark.sources.schemas import STRING, TRIPS_SCHEMA
from hailmark.trips import count_trips

ACCEPTED = "accepted"

_QUARANTINE_SCHEMA = StructType([*TRIPS_SCHEMA, StructField("verdict", STRING)])


def get_file_months(trips: DataFrame) -> DataFrame:
    """Return each distinct `year_month` in the file names (at most 120,000 calendar months)."""
    # Truncate the lineage, or Spark would push file name parsing down to every trip.
    file_names = truncate_lineage(trips.select("file_name").distinct())
    months = file_names.select(file_month().alias("year_month"))
    return months.filter(is_month_key("year_month")).distinct()


def filter_to_file_months(trips: DataFrame) -> DataFrame:
    """Filter decoded trips to the months found in any of their file names.

    Drops small spurious months caused by bad timestamps, but keeps rows delivered in a later file.
    """
    months = broadcast(get_file_months(trips))
    return trips.join(months, "year_month", "left_semi").select(trips.columns)


def get_delivered_months(counts: DataFrame) -> DataFrame:
    """Return each `year_month` the files cover, from stored counts per `file_name` and month.

    A file covers the month in its name, falling back to the months of its rows. Any other month
    comes from bad timestamps. The result has at most one row per month, so it is safe to broadcast.
    """
    covered_month = when(is_well_formed(), file_month()).otherwise(col("year_month"))
    return broadcast(counts.select(covered_month.alias("year_month")).distinct())


def count_trips_in_file_months(trips: DataFrame) -> DataFrame:
    """Count monthly trips after `filter_to_file_months`, in total and from other months' files."""
    counts = filter_to_file_months(
        truncate_lineage(count_trips(trips, "file_name", "year_month"))
    )
    misfiled_count = when(file_month() != col("year_month"), col("trips")).otherwise(0)
    return counts.groupBy("year_month").agg(
        F.sum("trips").alias("trips"), F.sum(misfiled_count).alias("from_other_files")
    )


def with_verdict(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Add a `verdict` column to raw trips: the first failed validation rule, or 'accepted'."""
    zone_ids = zones.select("locationid").distinct()
    joined = raw
    for zone_column in ("pulocationid", "dolocationid"):
        zone_lookup = zone_ids.toDF(zone_column).withColumn(
            f"{zone_column}_known", lit(True)
        )
        joined = look_up(joined, zone_lookup, [zone_column])
    verdict = (
        when(company_of("hvfhs_license_num").isNull(), "unknown_license")
        .when(isnull("request_datetime"), "no_request_time")
        .when(
            isnull("pulocationid_known") | isnull("dolocationid_known"), "unknown_zone"
        )
        .when(
            wait_seconds("request_datetime", "on_scene_datetime") < 0, "negative_wait"
        )
        .when(year_month_of(date_of("request_datetime")) != file_month(), "wrong_month")
        .otherwise(ACCEPTED)
    )
    return joined.withColumn("verdict", verdict).drop(
        "pulocationid_known", "dolocationid_known"
    )


def quarantine(
    raw: DataFrame, zones: DataFrame, accepted_path: str, rejected_path: str
) -> None:
    """Overwrite one table with valid trips, unchanged, and another with rejects and their verdicts.

    Valid trips are written without a shuffle. Only the few rejected trips are rebalanced, to avoid
    writing one small file per task.
    """
    validated = with_verdict(raw, zones)
    is_valid = col("verdict") == ACCEPTED
    accepted = validated.filter(is_valid).drop("verdict")
    rejected = validated.filter(~is_valid).hint("rebalance")
    run_concurrently(
        raw.sparkSession,
        [
            lambda: accepted.write.mode("overwrite").parquet(accepted_path),
            lambda: rejected.write.mode("overwrite").parquet(rejected_path),
        ],
    )


def count_verdicts(
    spark: SparkSession, accepted_path: str, rejected_path: str
) -> DataFrame:
    """Count trips per file and verdict in the two tables written by `quarantine`."""
    accepted = (
        spark.read.schema(TRIPS_SCHEMA)
        .parquet(accepted_path)
        .withColumn("verdict", lit(ACCEPTED))
    )
    rejected = spark.read.schema(_QUARANTINE_SCHEMA).parquet(rejected_path)
    return count_trips(accepted.unionByName(rejected), "file_name", "verdict")
