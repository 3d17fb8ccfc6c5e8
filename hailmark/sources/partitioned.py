"""A Hive-style partitioned Parquet table with partition-level updates."""

import logging
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hailmark.runtime import create_empty_df
from hailmark.session import files_kept_open
from hailmark.sources.filesystem import Folder
from hailmark.sources.footers import read_distinct_schemas
from hailmark.sources.schemas import SchemaError
from hailmark.sources.staging import (
    StagedChange,
    finish_pending_change,
    require_no_pending_change,
)

logger = logging.getLogger(__name__)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class PartitionedTable:
    """A table in the standard `partitionBy` layout, compatible with any Parquet reader.

    Writes first rebalance by the partition column, which splits skewed partitions across tasks
    and coalesces small ones. Pass `arranged=True` to keep the DataFrame's existing partitioning.
    """

    spark: SparkSession
    root: str
    schema: StructType
    partition_column: str = "year_month"

    def read(
        self, partitions: Collection | None = None, *, missing_ok: bool = False
    ) -> DataFrame:
        """Read all or selected partitions. With `missing_ok`, a missing table reads as empty."""
        if missing_ok and not Folder(self.spark, self.root).exists():
            return create_empty_df(self.spark, self.schema)
        return self.read_folders(
            None if partitions is None else map(self._folder_name, partitions)
        )

    def read_folders(self, names: Iterable[str] | None) -> DataFrame:
        """Read the named subdirectories without listing any others, or the whole table if None."""
        folder = Folder(self.spark, self.root)
        paths = [self.root]
        require_no_pending_change(folder)
        if names is not None and folder.exists():
            paths = [
                f"{self.root}/{name}" for name in sorted(names) if folder.exists(name)
            ]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        # `ignoreInvalidPartitionPaths` allows non-partition parent directories, e.g. one per year.
        reader = self.spark.read.options(
            basePath=self.root, ignoreInvalidPartitionPaths=True
        )
        return reader.schema(self.schema).parquet(*paths).select(self.schema.names)

    def is_written(self) -> bool:
        """Return whether the table root exists."""
        return Folder(self.spark, self.root).exists()

    def recover(self) -> None:
        """Complete an interrupted commit. Call this before a read-modify-write."""
        finish_pending_change(Folder(self.spark, self.root))

    def missing_columns(self) -> list[str]:
        """Return declared columns missing from one sampled data file, which would read as null."""
        file = Folder(self.spark, self.root).first_file()
        if file is None:
            return []
        (file_schema,) = read_distinct_schemas(self.spark, [file]).values()
        existing_columns = {
            name.lower() for name in (*file_schema.names, self.partition_column)
        }
        return [
            name for name in self.schema.names if name.lower() not in existing_columns
        ]

    def has_applied(self, change_id: str) -> bool:
        """Return whether `change_id` has been committed to the table."""
        return StagedChange(self.spark, self.root, change_id).is_published()

    def overwrite(self, df: DataFrame, *, arranged: bool = False) -> None:
        """Overwrite the whole table. `df` must not be derived from this table."""
        self.recover()
        self.write_to(self.root, df, arranged)

    def overwrite_partitions(
        self,
        df: DataFrame,
        *,
        arranged: bool = False,
        verify: Callable[[DataFrame, DataFrame], None] | None = None,
    ) -> None:
        """Overwrite only the partitions present in `df`.

        `verify` receives the staged rows and the rows they would replace, and may raise to abort.
        """
        if not self.is_written():
            self.overwrite(df, arranged=arranged)
            return
        change = StagedChange(self.spark, self.root)
        self.write_to(change.path, df, arranged)
        if verify:
            staged_df = self.spark.read.schema(self.schema).parquet(change.path)
            verify(staged_df, self.read_folders(change.staged()))
        change.publish({name: name for name in change.staged()})

    def write_to(
        self, path: str, df: DataFrame, arranged: bool, rows_per_file: int = 0
    ) -> None:
        """Overwrite `path` (the root or a staging directory) with `df` as partitioned Parquet."""
        df = df.select(self.schema.names)
        if not arranged:
            df = df.hint("rebalance", self.partition_column)
        # Force static overwrite so that a retry clears any files staged by a failed attempt.
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if rows_per_file:
            writer = writer.option("maxRecordsPerFile", rows_per_file)
        with files_kept_open(df.sparkSession):
            writer.partitionBy(self.partition_column).parquet(path)

    def append(
        self, df: DataFrame, change_id: str | None = None, *, arranged: bool = False
    ) -> None:
        """Append rows to the table. Idempotent for a given `change_id`."""
        change = self._begin_change(change_id)
        if change.is_published():
            return
        self.write_to(change.path, df, arranged)
        staged = set(change.staged())
        existing = set(Folder(self.spark, self.root).children())
        # New partitions hold most of a batch's files and need only one directory rename each.
        files = {
            f"{part}/{name}"
            for part in staged & existing
            for name in change.staged(part)
        }
        change.publish({path: path for path in sorted(files | (staged - existing))})
        logger.info("appended to %d partitions of %s", len(staged), self.root)

    def replace(
        self,
        partitions: Collection,
        df: DataFrame,
        *,
        change_id: str | None = None,
        arranged: bool = False,
        rows_per_file: int = 0,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Replace the contents of `partitions` with `df`, which may be derived from this table.

        Listed partitions that receive no rows are dropped; unlisted partitions are untouched.
        `verify` receives the staged rows and may raise to abort the change.
        """
        change = self._begin_change(change_id)
        self.write_to(change.path, df, arranged, rows_per_file)
        targets = {self._folder_name(partition) for partition in partitions}
        staged = set(change.staged())
        if staged - targets:
            raise ValueError(
                f"rows lie outside the replaced partitions: {staged - targets}"
            )
        if verify:
            verify(self.spark.read.schema(self.schema).parquet(change.path))
        change.publish(
            {name: name if name in staged else None for name in sorted(targets)}
        )
        logger.info("replaced %d partitions of %s", len(targets), self.root)

    def _begin_change(self, change_id: str | None) -> StagedChange:
        """Start a staged change. Raises on missing columns, which a rewrite would null-fill."""
        change = StagedChange(self.spark, self.root, change_id)
        if missing := self.missing_columns():
            raise SchemaError(
                f"{self.root} is some other table, it lacks {', '.join(missing)}"
            )
        return change

    def _folder_name(self, partition: str | int | None) -> str:
        return f"{self.partition_column}={_NULL_PARTITION if partition is None else partition}"
