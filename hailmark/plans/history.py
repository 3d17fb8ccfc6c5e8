"""Combine the outputs of all source years into a continuous history.

Each year is processed independently, so a month with late-arriving rows is split across two years'
outputs, and January has no previous month to compare with. Counts are additive, so both issues are
resolved from the published files without rereading the trip data.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailmark.operators.ranking import with_share
from hailmark.plans.yearly import read_metric
from hailmark.runtime import run_concurrently
from hailmark.sources.lake import Lake
from hailmark.sources.metric_files import MARKET_SHARE, POPULAR_LOCATION, MetricFile
from hailmark.zones.popularity import rank_zones


def combined_shares(lake: Lake) -> DataFrame:
    """Return the market share per company and month across all source years."""
    return with_share(
        _read_all_year_counts(lake, MARKET_SHARE, "company"), "year_month"
    )


def combined_ranking(lake: Lake) -> DataFrame:
    """Return the monthly zone ranking across all source years."""
    return rank_zones(_read_all_year_counts(lake, POPULAR_LOCATION, "pu_id"))


def publish_history(lake: Lake, output_dir: str) -> None:
    """Write the combined shares and ranking under `output_dir` in the yearly output format."""
    writes = [
        partial(MARKET_SHARE.write_sorted, combined_shares(lake), output_dir),
        partial(POPULAR_LOCATION.write_sorted, combined_ranking(lake), output_dir),
    ]
    run_concurrently(lake.spark, writes)


def _read_all_year_counts(lake: Lake, metric: MetricFile, key: str) -> DataFrame:
    yearly_metrics = read_metric(lake, metric, lake.store.years())
    return yearly_metrics.groupBy("year_month", key).agg(F.sum("trips").alias("trips"))
