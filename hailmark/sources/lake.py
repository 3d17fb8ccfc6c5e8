"""Directory layout of the data lake."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, substr, substring_index, when

from hailmark.functions.file_names import SOURCE_PREFIX, target_key
from hailmark.sources.filesystem import Folder
from hailmark.sources.ingest_log import IngestLog
from hailmark.sources.schemas import TIMESTAMP
from hailmark.sources.source_store import SourceStore

BASE_PREFIX = "output/preprocess/"
METRICS_PREFIX = "output/analyze/"


@dataclass(frozen=True)
class Lake:
    """Landed files, the ingest log, and a base table and four metric outputs per source year."""

    spark: SparkSession
    root: str

    @property
    def store(self) -> SourceStore:
        """The landing zone for raw files."""
        return SourceStore(self.spark, f"{self.root}/{SOURCE_PREFIX.rstrip('/')}")

    @property
    def log(self) -> IngestLog:
        """The ingest log of landed files."""
        return IngestLog(self.spark, f"{self.root}/dataset_log")

    def listing(self) -> DataFrame:
        """List the `object_key`, `size_bytes` and `last_modified` of each non-empty file.

        The part files of a landed file are aggregated into one row under its target key, even if
        the storage path had to be escaped. Older object versions are not listed; they appear only
        in the object store's own inventory.
        """
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        path = substr(
            "path", lit(len(Folder(self.spark, self.root).uri().rstrip("/")) + 2)
        )
        landed_file = substring_index(path, "/", 3)
        key = when(path.startswith(SOURCE_PREFIX), landed_file).otherwise(path)
        objects_df = (
            reader.load(self.root)
            .groupBy(key.alias("object_key"))
            .agg(
                F.sum("length").alias("size_bytes"),
                F.max("modificationTime").cast(TIMESTAMP).alias("last_modified"),
            )
        )
        join_condition = substring_index("object_key", "/", -1) == col("stored_name")
        joined_df = objects_df.join(self.store.escaped_names(), join_condition, "left")
        resolved_key = coalesce(target_key(), "object_key")
        return joined_df.withColumn("object_key", resolved_key).select(
            objects_df.columns
        )

    def base_folder(self, year: int) -> str:
        """Return the base table path for a source year."""
        return f"{self.root}/{BASE_PREFIX}{year:04d}"

    def metrics_folder(self, year: int) -> str:
        """Return the metric output directory for a source year."""
        return f"{self.root}/{METRICS_PREFIX}{year:04d}"

    def backfill_folder(self, name: str) -> str:
        """Return the directory where the backfill `name` records its completed years."""
        return f"{self.root}/output/backfills/{name}"
