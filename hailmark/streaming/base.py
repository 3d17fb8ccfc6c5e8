"""Incrementally update the base table from a stream of decoded trips."""

from pyspark.sql import DataFrame

from hailmark.plans.redelivery import plan_redelivery
from hailmark.sources.base_table import partition_by_month, to_base_rows
from hailmark.sources.partitioned import PartitionedTable
from hailmark.streaming.files import foreach_append_batch


def append_to_base(trips: DataFrame, base: PartitionedTable, checkpoint: str) -> None:
    """Append every streamed trip exactly once.

    Spark's file sink gives the same guarantee, but it ties the table to the sink's metadata log,
    which would prevent later merges and compactions.
    """

    def append_batch(batch_df: DataFrame, change_id: str) -> None:
        base.append(partition_by_month(batch_df), change_id, arranged=True)

    foreach_append_batch(to_base_rows(trips), checkpoint, append_batch)


def apply_editions(
    deliveries: DataFrame, base: PartitionedTable, checkpoint: str
) -> None:
    """Replace each file's rows with its latest version, even if versions arrive out of order.

    A version may span micro-batches. Its parts are indistinguishable from a replayed batch, so
    the table itself tracks which batches have been applied.
    """

    def merge_batch(batch_df: DataFrame, change_id: str) -> None:
        if not base.has_applied(change_id):
            plan = plan_redelivery(base.read(missing_ok=True), batch_df, in_parts=True)
            plan.merge_into(base, change_id)

    foreach_append_batch(to_base_rows(deliveries), checkpoint, merge_batch)
