"""Incremental updates to each dataset's loading status from the ingest log stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count_if,
    element_at,
    isnotnull,
    lit,
    pmod,
    when,
)

from hailmark.functions.messages import FETCH_ENDED, FETCH_STARTED, UPLOAD_COMPLETED
from hailmark.functions.numbers import integer_divide
from hailmark.operators.keyed import upsert
from hailmark.runtime import collect_distinct_values
from hailmark.sources.partitioned import PartitionedTable
from hailmark.sources.schemas import BIGINT, STRING, TIMESTAMP, schema_of
from hailmark.streaming.files import foreach_update_batch

# In ascending priority. A dataset keeps the highest state seen, so arrival order does not matter.
STATE_BY_MESSAGE = {
    FETCH_STARTED: "running",
    FETCH_ENDED: "failed",
    UPLOAD_COMPLETED: "loaded",
}

# IDs loaded at about the same time share a partition, so each batch rewrites few partitions.
_IDS_PER_BLOCK = 10_000
_NUM_BLOCKS = 64

LOADING_STATUS_SCHEMA = schema_of(
    dataset_id=BIGINT,
    dataset_link=STRING,
    state=STRING,
    starts=BIGINT,
    first_loaded_at=TIMESTAMP,
    last_loaded_at=TIMESTAMP,
    id_block=BIGINT,
)


def loading_status_table(spark: SparkSession, root: str) -> PartitionedTable:
    """Return the dataset loading status table stored at `root`."""
    return PartitionedTable(spark, root, LOADING_STATUS_SCHEMA, "id_block")


def compute_loading_status(log: DataFrame) -> DataFrame:
    """Compute each dataset's state, start count and load times. Supports streaming input."""
    message = col("message")
    priority = array_position(lit(list(STATE_BY_MESSAGE)), message).cast("int")
    loaded_at = when(message == UPLOAD_COMPLETED, col("logged_at"))
    return (
        log.filter(isnotnull("dataset_id") & message.isin(*STATE_BY_MESSAGE))
        .groupBy("dataset_id")
        .agg(
            element_at(lit(list(STATE_BY_MESSAGE.values())), F.max(priority)).alias(
                "state"
            ),
            count_if(message == FETCH_STARTED).alias("starts"),
            F.min(loaded_at).alias("first_loaded_at"),
            F.max(loaded_at).alias("last_loaded_at"),
        )
    )


def upsert_loading_status(
    log: DataFrame, catalog: DataFrame, table: PartitionedTable, checkpoint: str
) -> None:
    """Upsert the status and catalog link of the datasets in each micro-batch of the log."""
    links = catalog.select(col("id").alias("dataset_id"), "dataset_link")

    def upsert_batch(updates: DataFrame) -> None:
        table.recover()
        blocks = collect_distinct_values(updates, "id_block")
        enriched = updates.join(links, "dataset_id", "left")
        table.replace(
            blocks,
            upsert(table.read(blocks, missing_ok=True), enriched, ["dataset_id"]),
        )

    block = pmod(integer_divide("dataset_id", _IDS_PER_BLOCK), lit(_NUM_BLOCKS))
    foreach_update_batch(
        compute_loading_status(log).withColumn("id_block", block),
        checkpoint,
        upsert_batch,
    )
