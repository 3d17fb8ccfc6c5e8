"""Helpers for streaming Parquet files and running queries with the `availableNow` trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from hailmark.runtime import cached
from hailmark.sources.filesystem import Folder, escape_glob
from hailmark.sources.footers import ValidatedFileCache
from hailmark.sources.raw_files import METRIC_COLUMNS, normalize_columns, scan_raw_files
from hailmark.trips import decode_trips

# Aggregation state per month or dataset is only megabytes, regardless of input size. By default,
# Spark would keep one state store per shuffle partition and commit all of them on every batch.
STATE_PARTITIONS = 4

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files at or under `path` as a stream, using a cloned session.

    The clone inherits the configuration of `spark` and isolates the stream's configuration changes
    from other jobs.
    """
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    if Folder(spark, path).is_file():
        # The file stream source requires a directory or glob, so match a single file with a glob.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{escape_glob(name)}}}"
    # By default, Spark ignores files modified more than a week before the newest file.
    reader = session.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.schema(schema).parquet(path)


def stream_trips(
    spark: SparkSession,
    path: str,
    files_per_batch: int | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Read raw trip files as a stream of decoded trips, with every column the base table needs.

    Existing files are validated as in a batch job, so an invalid file raises `SchemaError`.
    If the stream's `checkpoint` is provided, a restart validates only new files.
    """
    file_cache = (
        ValidatedFileCache(spark, f"{checkpoint}/checked-files") if checkpoint else None
    )
    schema = scan_raw_files(
        spark, path, (*METRIC_COLUMNS, "delivered_at"), checked=file_cache
    ).schema
    return decode_trips(
        normalize_columns(stream_files(spark, path, schema, files_per_batch))
    )


def foreach_append_batch(
    stream: DataFrame, checkpoint: str, process_batch: Callable[[DataFrame, str], None]
) -> None:
    """Call `process_batch` with each micro-batch and an ID that is stable across replays."""

    def process_with_id(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch, f"{query_id}-{batch_id}")

    _await_termination(
        _start_query(stream.writeStream.foreachBatch(process_with_id), checkpoint)
    )


def foreach_update_batch(
    totals: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame], None],
    state_partitions: int = STATE_PARTITIONS,
) -> None:
    """Call `process_batch` with the rows of a streaming aggregate updated by each micro-batch.

    The rows hold cumulative totals since the stream started, so writing them is idempotent. Scan
    parallelism is unaffected: each task sends only its partial aggregates to the state store.
    """

    def process_cached(batch: DataFrame, _: int) -> None:
        with cached(batch) as updates:
            process_batch(updates)

    writer = totals.writeStream.outputMode("update").foreachBatch(process_cached)
    # A query copies the session configuration on start, so the original value can then be restored.
    conf = totals.sparkSession.conf
    original_partitions = conf.get(_SHUFFLE_PARTITIONS_KEY)
    conf.set(_SHUFFLE_PARTITIONS_KEY, state_partitions)
    try:
        query = _start_query(writer, checkpoint)
    finally:
        conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)
    _await_termination(query)


def _start_query(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    return (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _await_termination(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()
