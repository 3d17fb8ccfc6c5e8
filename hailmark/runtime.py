"""Cluster-safe helpers for scratch space, checkpointing and bounded collects."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Limit on metadata that the driver collects to build paths, such as months and file names.
MAX_COLLECTED_ROWS = 1_000_000


class SizeLimitError(RuntimeError):
    """Raised when data that must fit in a single process exceeds its size limit."""


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session without that setting is given a temporary folder instead.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="hailmark-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_workspace_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/hailmark/{label}-{uuid.uuid4().hex}"


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Compute `rows` once into a reliable checkpoint, which survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a Parquet table in the shared directory and read it back.

    Unlike a checkpoint, it has accurate size statistics for Spark to decide whether to broadcast.
    """
    spark = rows.sparkSession
    path = new_workspace_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def collect_bounded(
    rows: DataFrame, label: str, limit: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect all of `rows`, or raise if there are more than `limit`. Never truncates."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise SizeLimitError(f"more than {limit:,} {label}")
    return collected


def collect_distinct_values(rows: DataFrame, column: str) -> set:
    """Collect the distinct values of a low-cardinality column, including None."""
    return {
        row[0]
        for row in collect_bounded(rows.select(column).distinct(), f"{column} values")
    }


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(null_columns).where(lit(False))


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, using Arrow to avoid Python worker tasks."""
    table = pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
    return (
        spark.createDataFrame(table, schema)
        if table.num_rows
        else create_empty_df(spark, schema)
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]], at_once: int = 4
) -> None:
    """Run independent Spark actions concurrently, raising the first error after all finish."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()
