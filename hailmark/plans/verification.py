"""Reconcile the outputs of a lake against its landed trips.

Row counts catch problems that write timestamps cannot: a lost or duplicated part file, or an
analysis that ran while a file was still landing.
"""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from hailmark.functions.calendar import year_month_of
from hailmark.functions.waits import wait_seconds
from hailmark.operators.keyed import line_up
from hailmark.plans.yearly import read_base, read_landed, read_metric
from hailmark.runtime import collect_distinct_values
from hailmark.sources.filesystem import Folder
from hailmark.sources.lake import Lake
from hailmark.sources.metric_files import (
    ETA_ROWS,
    MARKET_SHARE,
    POPULAR_LOCATION,
    MetricFile,
)

_KEYS = ("source_year", "year_month")

# Maps each output count to the landed count that it must equal.
_RECONCILIATION_RULES = {
    "base_trips": "landed_trips",
    "share_trips": "landed_trips",
    "ranking_trips": "landed_trips",
    "eta_rows": "timed_trips",
}


class OutputMismatchError(RuntimeError):
    """Raised when the output counts for one or more years do not match the landed files."""


def reconcile_outputs(lake: Lake, years: list[int]) -> DataFrame:
    """Return landed and output trip counts per source year and month, with an `agree` flag.

    A missing output counts as zero trips. Mean waits are skipped as they have no count to compare.
    """

    def read_if_exists(metric: MetricFile) -> DataFrame:
        folders = {
            year: Folder(lake.spark, lake.metrics_folder(year)) for year in years
        }
        available_years = [
            year for year in years if folders[year].exists(metric.folder)
        ]
        return read_metric(lake, metric, available_years)

    base_years = [
        year for year in years if Folder(lake.spark, lake.base_folder(year)).exists()
    ]
    eta_rows = read_if_exists(ETA_ROWS).withColumn(
        "year_month", year_month_of("trip_date")
    )
    row_count = count("*")
    wait_count = count(wait_seconds()).alias("timed_trips")
    counts = [
        read_landed(lake, years)
        .groupBy(*_KEYS)
        .agg(row_count.alias("landed_trips"), wait_count),
        read_base(lake, base_years).groupBy(*_KEYS).agg(row_count.alias("base_trips")),
        read_if_exists(MARKET_SHARE)
        .groupBy(*_KEYS)
        .agg(F.sum("trips").alias("share_trips")),
        read_if_exists(POPULAR_LOCATION)
        .groupBy(*_KEYS)
        .agg(F.sum("trips").alias("ranking_trips")),
        eta_rows.groupBy(*_KEYS).agg(row_count.alias("eta_rows")),
    ]
    counts_match = reduce(
        and_,
        (
            col(actual) == col(expected)
            for actual, expected in _RECONCILIATION_RULES.items()
        ),
    )
    return line_up(counts, _KEYS).fillna(0).withColumn("agree", counts_match)


def verify_outputs(lake: Lake, years: list[int]) -> None:
    """Raise `OutputMismatchError` with the years to reprocess if any counts do not match."""
    mismatches = reconcile_outputs(lake, years).filter(~col("agree"))
    if mismatched_years := sorted(collect_distinct_values(mismatches, "source_year")):
        raise OutputMismatchError(
            f"the outputs of {mismatched_years} do not match the landed files"
        )
