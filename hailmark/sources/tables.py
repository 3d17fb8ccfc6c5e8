"""Read input tables from a data directory, where each is a file or directory `NAME.parquet`.

A lake root also works as a data directory. Unless it contains tables with these names, `trips`
falls back to its landed files, `dataset_log` to its ingest log and `lake_objects` to its listing.
"""

from pyspark.sql import DataFrame, SparkSession

from hailmark.sources.filesystem import Folder
from hailmark.sources.lake import Lake
from hailmark.sources.schemas import SCHEMA_BY_TABLE
from hailmark.trips import decode_trips


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table `name` in a plain data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Resolve the location of the table `name`, for batch and streaming jobs that take a path."""
    lake = _find_fallback_lake(spark, data_dir, name)
    lake_paths = (
        {"trips": lake.store.root, "dataset_log": lake.log.root} if lake else {}
    )
    return lake_paths.get(name, table_path(data_dir, name))


def read_with_schema(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read the Parquet files at `path` with the declared schema of the table `name`."""
    return spark.read.schema(SCHEMA_BY_TABLE[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `name` from a data directory."""
    if lake := _find_fallback_lake(spark, data_dir, name):
        match name:
            case "trips":
                return lake.store.read_checked()
            case "dataset_log":
                return lake.log.read()
            case "lake_objects":
                return lake.listing()
    return read_with_schema(spark, name, table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and decode the `trips` table."""
    return decode_trips(read_table(spark, data_dir, "trips"))


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and decode the `trip_updates` table."""
    return decode_trips(read_table(spark, data_dir, "trip_updates"))


def _find_fallback_lake(spark: SparkSession, data_dir: str, name: str) -> Lake | None:
    """Return the lake at `data_dir` if it exists and there is no standalone table `name`."""
    if Folder(spark, table_path(data_dir, name)).exists():
        return None
    lake = Lake(spark, str(data_dir).rstrip("/"))
    return lake if Folder(spark, lake.store.root).exists() else None
