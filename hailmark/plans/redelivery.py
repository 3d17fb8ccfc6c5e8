"""Upsert corrected and new files into stored tables, rewriting only the affected months.

A file version is identified by `file_name` and `delivered_at`. The latest version of a file
replaces all of its earlier rows, across all month partitions.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, equal_null, isnotnull, lit

from hailmark.functions.calendar import wall_clock_literal
from hailmark.functions.columns import null_safe_isin
from hailmark.market.share import company_metrics
from hailmark.months import Month, shift_months
from hailmark.operators.keyed import line_up, with_change
from hailmark.operators.lookup import look_up, prune_by_join_key
from hailmark.runtime import truncate_lineage, collect_distinct_values, materialize
from hailmark.sources.base_table import partition_by_month, to_base_rows
from hailmark.sources.partitioned import PartitionedTable
from hailmark.zones.popularity import rank_zones, zone_counts


@dataclass(frozen=True)
class RedeliveryPlan:
    """The affected `months`, with their retained (`staying`) and new (`arriving`) base rows."""

    months: set[Month]
    staying: DataFrame
    arriving: DataFrame

    @property
    def trips(self) -> DataFrame:
        """All trips in the affected months after the merge."""
        return self.staying.unionByName(self.arriving)

    def merge_into(self, base: PartitionedTable, change_id: str | None = None) -> None:
        """Rewrite the affected months. Retained rows are partitioned, so they need no shuffle."""
        merged = self.staying.unionByName(partition_by_month(self.arriving))
        base.replace(self.months, merged, change_id=change_id, arranged=True)


def _file_version() -> Column:
    """Return a row's delivery time, treating null as the first version of its file."""
    return coalesce("delivered_at", wall_clock_literal(datetime.min))


def _find_affected_months(
    current: DataFrame, deliveries: DataFrame, in_parts: bool
) -> DataFrame:
    """Return each affected file and month, with its latest `edition` and a `replaces` flag."""
    keys = ["file_name", "year_month"]
    file_window = Window.partitionBy("file_name")
    incoming = materialize(
        deliveries.groupBy(*keys).agg(F.max(_file_version()).alias("offered"))
    )
    matching_rows = prune_by_join_key(current, incoming, "file_name")
    existing = matching_rows.groupBy(*keys).agg(F.max(_file_version()).alias("held"))
    is_continuation = lit(in_parts) & equal_null("edition", "newest_held")
    has_inserts = col("offered") == col("edition")
    has_deletes = col("replaces") & isnotnull("held")
    return materialize(
        line_up([incoming, existing], keys)
        .withColumn("edition", F.max("offered").over(file_window))
        .withColumn("newest_held", F.max("held").over(file_window))
        .filter(col("edition") >= coalesce("newest_held", "edition"))
        .withColumn("replaces", ~is_continuation)
        .filter(has_inserts | has_deletes)
        .select(*keys, "edition", "replaces")
    )


def plan_redelivery(
    current: DataFrame, deliveries: DataFrame, *, in_parts: bool = False
) -> RedeliveryPlan:
    """Plan the merge of `deliveries` into `current`; both are decoded trips or base rows.

    Versions older than the current one are ignored. Redelivering the current version replaces its
    rows, unless versions arrive `in_parts`, as in streaming, in which case the rows are appended.
    """
    current = to_base_rows(current)
    deliveries = to_base_rows(deliveries)
    affected = _find_affected_months(current, deliveries, in_parts)
    months = collect_distinct_values(affected, "year_month")
    existing = current.filter(null_safe_isin("year_month", months))
    retained = look_up(
        existing, affected.filter("replaces"), ["file_name"], "left_anti"
    )
    versioned = deliveries.withColumn("edition", _file_version())
    incoming = look_up(versioned, affected, ["file_name", "edition"], "left_semi")
    return RedeliveryPlan(months, retained, incoming.drop("edition"))


def upsert_history(history: PartitionedTable, plan: RedeliveryPlan) -> DataFrame:
    """Recompute the stored company metrics for the affected months.

    Returns every company and month present before or after, with current values and its `change`.
    """
    history.recover()
    before = truncate_lineage(history.read())
    history.replace(plan.months, company_metrics(plan.trips))
    return with_change(before, history.read(), ["company", "year_month"])


def refresh_ranking(
    ranking: PartitionedTable, months: set[Month], counts: DataFrame
) -> set[Month]:
    """Update the ranking with new `zone_counts` for `months`, and return all rewritten months.

    Each month is compared with the previous one, so the month after an affected month is rewritten
    too. Counts for adjacent months come from the stored ranking rather than from the trips.
    """
    ranking.recover()
    refreshed = months | shift_months(months, 1)
    adjacent = ranking.read(
        (refreshed | shift_months(months, -1)) - months, missing_ok=True
    )
    ranked = rank_zones(adjacent.select(counts.columns).union(counts))
    ranking.replace(refreshed, ranked.filter(null_safe_isin("year_month", refreshed)))
    return refreshed


def apply_deliveries(
    base: PartitionedTable,
    deliveries: DataFrame,
    history: PartitionedTable | None = None,
    ranking: PartitionedTable | None = None,
) -> set[Month]:
    """Merge complete file versions into the given tables, and return the affected months.

    The base table is updated last because it determines which months have rows to delete. This
    makes the job safe to rerun after a failure at any point.
    """
    base.recover()
    plan = plan_redelivery(base.read(), deliveries)
    if history:
        upsert_history(history, plan)
    if ranking:
        refresh_ranking(ranking, plan.months, zone_counts(plan.trips))
    plan.merge_into(base)
    return plan.months
