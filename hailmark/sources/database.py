"""Readers for the catalog and ingest log when a loader stores them in a relational database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from hailmark.sources.schemas import SCHEMA_BY_TABLE, SchemaError
from hailmark.sources.tables import read_with_schema

_JDBC_OPTIONS = {"preferTimestampNTZ": "true", "fetchsize": "10000"}


def read_records(spark: SparkSession, table_name: str, location: str) -> DataFrame:
    """Read a table over JDBC if `location` is a `jdbc:` URL, otherwise from Parquet."""
    if not location.startswith("jdbc:"):
        return read_with_schema(spark, table_name, location)
    df = spark.read.jdbc(location, table_name, properties=_JDBC_OPTIONS)
    return _cast_by_position(df, SCHEMA_BY_TABLE[table_name])


def _cast_by_position(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename and cast columns by position to match `schema`.

    Loaders insert values by position and as text, using 'NA' for an unknown id, which becomes null.
    """
    if len(df.columns) != len(schema):
        raise SchemaError(
            f"expected columns for {schema.names}, but found {df.columns}"
        )
    return df.toDF(*schema.names).select(
        [col(field.name).try_cast(field.dataType) for field in schema]
    )
