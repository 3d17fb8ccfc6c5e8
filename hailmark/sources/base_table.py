"""The base table: decoded trips with only the columns the metrics need, partitioned by month."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id, when

from hailmark.functions.calendar import year_month_of
from hailmark.functions.file_names import file_month
from hailmark.months import month_range
from hailmark.sources.filesystem import Folder
from hailmark.sources.partitioned import PartitionedTable
from hailmark.sources.schemas import (
    BIGINT,
    DATE,
    STRING,
    TIMESTAMP,
    SchemaError,
    schema_of,
)
from hailmark.sources.staging import StagedChange, UnfinishedChangeError

BASE_SCHEMA = schema_of(
    company=STRING,
    trip_date=DATE,
    year_month=STRING,
    pu_id=BIGINT,
    do_id=BIGINT,
    request_ts=TIMESTAMP,
    on_scene_ts=TIMESTAMP,
    file_name=STRING,
    delivered_at=TIMESTAMP,
)

# A row's source file and version, used to find the rows that a corrected version replaces.
LINEAGE_COLUMNS = ("file_name", "delivered_at")

# Column name mapping for legacy base tables, which follow the naming of the raw files.
_LEGACY_NAMES = {
    "company": "Company",
    "trip_date": "Date",
    "pu_id": "PULocationID",
    "do_id": "DOLocationID",
    "request_ts": "request_datetime",
    "on_scene_ts": "on_scene_datetime",
}

# Maximum number of small files of misfiled rows that tasks write directly to a month partition.
MISFILED_FILES_PER_MONTH = 16

# Temporary partition for the remaining misfiled rows until they are compacted into their months.
_MISFILED_PARTITION = "strays"
_MISFILED_FOLDER = f"year_month={_MISFILED_PARTITION}"


class BaseTable(PartitionedTable):
    """A month-partitioned table that compacts the misfiled rows staged by `partition_by_month`."""

    def write_to(
        self, path: str, df: DataFrame, arranged: bool, rows_per_file: int = 0
    ) -> None:
        """Write `df`, then read back the staged misfiled rows and append them to their months."""
        super().write_to(path, df, arranged, rows_per_file)
        folder = Folder(self.spark, path)
        if folder.exists(_MISFILED_FOLDER):
            misfiled = self.spark.read.schema(self.schema).parquet(
                f"{path}/{_MISFILED_FOLDER}"
            )
            misfiled = misfiled.withColumn("year_month", year_month_of("trip_date"))
            misfiled.hint("rebalance", "year_month").write.parquet(
                path, "append", "year_month"
            )
            folder.move(_MISFILED_FOLDER, f"_changes/{_MISFILED_PARTITION}/old")

    def is_written(self) -> bool:
        """Return whether the initial write completed, including compaction of misfiled rows."""
        return super().is_written() and not Folder(self.spark, self.root).exists(
            _MISFILED_FOLDER
        )

    def read_folders(self, names: Iterable[str] | None) -> DataFrame:
        """Read the given partitions, or raise if misfiled rows have not been compacted yet."""
        if Folder(self.spark, self.root).exists(_MISFILED_FOLDER):
            raise UnfinishedChangeError(
                f"{self.root} is half written; run its job again"
            )
        return super().read_folders(names)


def base_table(spark: SparkSession, root: str) -> PartitionedTable:
    """Return the base table at `root`."""
    return BaseTable(spark, root, BASE_SCHEMA)


def read_base_trips(spark: SparkSession, root: str) -> DataFrame:
    """Read trips from a base table stored with either the current or the legacy column names.

    `root` may also be the parent directory of several yearly base tables. Raises `SchemaError` for
    any other table, which the declared schema would read as all nulls.
    """
    table = base_table(spark, root)
    missing = [name for name in table.missing_columns() if name not in LINEAGE_COLUMNS]
    if not missing:
        return table.read()
    types = {
        _LEGACY_NAMES.get(field.name, field.name): field.dataType
        for field in BASE_SCHEMA
    }
    legacy_table = PartitionedTable(spark, root, schema_of(**types))
    if set(legacy_table.missing_columns()) - set(LINEAGE_COLUMNS):
        raise SchemaError(f"{root} is no base table, it lacks {', '.join(missing)}")
    return legacy_table.read().toDF(*BASE_SCHEMA.names)


def to_base_rows(trips: DataFrame) -> DataFrame:
    """Project decoded trips to the base schema. `delivered_at` is null for first file versions."""
    if "delivered_at" not in trips.columns:
        trips = trips.withColumn("delivered_at", lit(None).cast(TIMESTAMP))
    return trips.select(BASE_SCHEMA.names)


def partition_by_month(df: DataFrame) -> DataFrame:
    """Assign base rows scanned from monthly files to output partitions, limiting small files.

    About 99% of rows belong to the month in their file name. They stay in the task that read them,
    which avoids a full shuffle and writes a large month with the same parallelism as its scan.
    Misfiled rows would add one small file per task and month, so all but the first few tasks route
    them to a temporary partition, which the table compacts after the write.
    """
    matches_file_month = col("year_month").eqNullSafe(file_month())
    is_direct_write = (
        spark_partition_id() < MISFILED_FILES_PER_MONTH
    ) | matches_file_month
    return df.withColumn(
        "year_month",
        when(is_direct_write, col("year_month")).otherwise(_MISFILED_PARTITION),
    )


def write_by_year_and_month(trips: DataFrame, root: str) -> None:
    """Write decoded trips to `year=.../year_month=...`, overwriting the affected months.

    All years share one root, so a single read can span them while each keeps its own directory.
    """
    change = StagedChange(trips.sparkSession, root)
    table = base_table(trips.sparkSession, root)
    table.write_to(change.path, partition_by_month(to_base_rows(trips)), arranged=True)
    months = {name: name.partition("=")[2] for name in change.staged()}
    years = {
        name: month[:4] if month.isdigit() else month for name, month in months.items()
    }
    change.publish({f"year={year}/{name}": name for name, year in years.items()})


def read_month_range(
    spark: SparkSession, root: str, first: str, last: str
) -> DataFrame:
    """Read only the month partitions `first` to `last` from a flat or year-nested base table."""
    partition_dirs = (
        f"{parent}year_month={month}"
        for month in month_range(first, last)
        for parent in ("", f"year={month[:-2]}/")
    )
    return base_table(spark, root).read_folders(partition_dirs)
