"""The ingest log, stored as append-only Parquet with one directory per append."""

import uuid
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, date_trunc

from hailmark.runtime import create_empty_df
from hailmark.sources.filesystem import Folder
from hailmark.sources.schemas import DATASET_LOG_SCHEMA, TIMESTAMP


@dataclass(frozen=True)
class IngestLog:
    """An append-only log that commits each append with a single rename.

    Concurrent appends are therefore safe, and a failed writer needs no recovery.
    """

    spark: SparkSession
    root: str

    def read(self) -> DataFrame:
        """Return a snapshot of the log that is unaffected by later appends."""
        if not Folder(self.spark, self.root).exists():
            return create_empty_df(self.spark, DATASET_LOG_SCHEMA)
        reader = self.spark.read.schema(DATASET_LOG_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self.root)

    def append(self, messages_df: DataFrame, append_id: str | None = None) -> None:
        """Append messages, setting `logged_at` to the insert time if the column is missing.

        Idempotent for a given `append_id`.
        """
        folder = Folder(self.spark, self.root)
        attempt_id = uuid.uuid4().hex
        staging = f"_changes/{attempt_id}"
        target = f"append-{quote(append_id or attempt_id, safe='')}"
        if folder.exists(target):
            return
        if "logged_at" not in messages_df.columns:
            now = date_trunc("second", current_timestamp()).cast(TIMESTAMP)
            messages_df = messages_df.withColumn("logged_at", now)
        messages_df.select(DATASET_LOG_SCHEMA.names).write.parquet(
            f"{self.root}/{staging}"
        )
        folder.move(staging, target)
