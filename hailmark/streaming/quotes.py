"""ETA quotes for streamed ride requests."""

from pyspark.sql import DataFrame, SparkSession

from hailmark.models.baseline import MEANS_SCHEMA, mean_waits, with_eta_estimate
from hailmark.sources.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, schema_of
from hailmark.sources.staging import append_files_idempotently
from hailmark.streaming.files import foreach_append_batch

QUOTES_SCHEMA = schema_of(
    company=STRING,
    request_ts=TIMESTAMP,
    pu_id=BIGINT,
    do_id=BIGINT,
    eta_sec=DOUBLE,
    basis=STRING,
)


def store_mean_waits(history: DataFrame, path: str) -> None:
    """Write historical mean waits. Replays produce the same quotes while these are unchanged."""
    mean_waits(history).write.mode("overwrite").parquet(path)


def quote_requests(
    requests: DataFrame, means_path: str, output_path: str, checkpoint: str
) -> None:
    """Append exactly one quote per request to the table at `output_path`.

    The means are joined within each micro-batch, where skewed zone keys can be detected and salted.
    """

    def write_quotes(batch: DataFrame, change_id: str) -> None:
        means = batch.sparkSession.read.schema(MEANS_SCHEMA).parquet(means_path)
        writer = (
            with_eta_estimate(batch, means)
            .select(QUOTES_SCHEMA.names)
            .write.mode("overwrite")
        )
        append_files_idempotently(
            batch.sparkSession, output_path, change_id, writer.parquet
        )

    foreach_append_batch(
        requests.select("company", "request_ts", "pu_id", "do_id"),
        checkpoint,
        write_quotes,
    )


def read_quotes(spark: SparkSession, path: str) -> DataFrame:
    """Read all quotes written to `path`."""
    return spark.read.schema(QUOTES_SCHEMA).parquet(path)
