"""Monthly metric tables, updated incrementally by batch and streaming jobs."""

from pyspark.sql import SparkSession

from hailmark.sources.partitioned import PartitionedTable
from hailmark.sources.schemas import BIGINT, DOUBLE, INT, STRING, schema_of

COMPANY_METRICS_SCHEMA = schema_of(
    company=STRING, year_month=STRING, trips=BIGINT, share_pct=DOUBLE, wait_min=DOUBLE
)

ZONE_RANKING_SCHEMA = schema_of(
    year_month=STRING,
    pu_id=BIGINT,
    trips=BIGINT,
    share_pct=DOUBLE,
    rank=INT,
    prev_trips=BIGINT,
    prev_share_pct=DOUBLE,
    prev_rank=INT,
    share_var_pp=DOUBLE,
    rank_var=INT,
)


def company_metrics_table(spark: SparkSession, root: str) -> PartitionedTable:
    """Return the table at `root` that stores `market.share.company_metrics` output."""
    return PartitionedTable(spark, root, COMPANY_METRICS_SCHEMA)


def zone_ranking_table(spark: SparkSession, root: str) -> PartitionedTable:
    """Return the table at `root` that stores `zones.popularity.zone_ranking` output."""
    return PartitionedTable(spark, root, ZONE_RANKING_SCHEMA)
