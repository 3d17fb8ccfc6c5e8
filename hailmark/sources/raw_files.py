"""Read raw trip files as one table with the declared schema, handling schema drift.

Given a schema, Spark matches columns regardless of case and order, widens numeric types and
ignores extra columns. However, it silently fills missing columns with nulls and may not hit a
type mismatch until hours into a job, so every file's footer is validated up front.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from hailmark.sources.footers import ValidatedFileCache, read_distinct_schemas
from hailmark.sources.schemas import (
    BIGINT,
    DOUBLE,
    STRING,
    TIMESTAMP,
    TRIP_UPDATES_SCHEMA,
    TRIPS_SCHEMA,
    SchemaError,
)

# Required for a valid trip. Other columns are optional and read as null when missing.
REQUIRED_COLUMNS = (
    "hvfhs_license_num",
    "request_datetime",
    "pulocationid",
    "dolocationid",
)

# The columns needed to build the base table and the metrics.
METRIC_COLUMNS = (*REQUIRED_COLUMNS, "on_scene_datetime")

_NARROW_INTEGERS = (pa.int8(), pa.int16(), pa.int32())

# The Arrow types that Spark can read losslessly as each declared type.
_COMPATIBLE_ARROW_TYPES = {
    STRING: (pa.string(), pa.large_string(), pa.string_view()),
    BIGINT: (pa.null(), *_NARROW_INTEGERS, pa.uint32(), pa.int64()),
    DOUBLE: (pa.null(), *_NARROW_INTEGERS, pa.float32(), pa.float64()),
    TIMESTAMP: (pa.timestamp("ms"), pa.timestamp("us")),
}

# The metadata column is percent-encoded; `url_decode` alone would turn a '+' into a space.
_SOURCE_FILE_NAME_SQL = """
    if(contains(_metadata.file_name, '%'),
       url_decode(replace(_metadata.file_name, '+', '%2B')),
       _metadata.file_name)
"""


def read_raw_trips(
    spark: SparkSession,
    path: str,
    *,
    columns: Collection[str] = tuple(TRIPS_SCHEMA.names),
    keep_others: bool = False,
) -> DataFrame:
    """Recursively read the Parquet files at `path` into one DataFrame of raw trips.

    Validates `columns` and `file_name`, and drops all other columns unless `keep_others` is set.
    Raises `SchemaError` with the offending file and column.
    """
    return normalize_columns(scan_raw_files(spark, path, columns, keep_others))


def scan_raw_files(
    spark: SparkSession,
    path: str,
    columns: Collection[str],
    keep_others: bool = False,
    checked: ValidatedFileCache | None = None,
) -> DataFrame:
    """Validate the files and return a scan whose schema can be reused for streaming reads.

    With a `checked` cache, validation opens only new files and one file per distinct schema.
    See also `normalize_columns`.
    """
    declared = [
        field for field in TRIP_UPDATES_SCHEMA if field.name in (*columns, "file_name")
    ]
    reader = spark.read.option("recursiveFileLookup", True)
    df = reader.schema(StructType(declared)).parquet(path)
    files = set(df.inputFiles()) - (checked.read() if checked else set())
    schemas = read_distinct_schemas(spark, files)
    fields = declared + (
        _infer_extra_fields(schemas.values(), df.columns) if keep_others else []
    )
    errors = [
        f"{file}: {error}"
        for file, schema in sorted(schemas.items())
        for error in _find_schema_errors(schema, fields)
    ]
    if errors:
        raise SchemaError("\n".join(errors))
    if checked:
        checked.add(files - schemas.keys())
    if spark.conf.get("spark.sql.caseSensitive").lower() == "true":
        fields += _find_case_variants(schemas.values(), fields)
    return df if fields == declared else reader.schema(StructType(fields)).parquet(path)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Coalesce case variants of each column and fill `file_name` in a batch or streaming scan."""
    case_variants = defaultdict(list)
    for name in df.columns:
        case_variants[name.lower()].append(name)
    trips_df = with_file_name(df)
    for name, *variants in case_variants.values():
        if variants:
            trips_df = trips_df.withColumn(name, coalesce(name, *variants)).drop(
                *variants
            )
    return trips_df


def with_file_name(df: DataFrame) -> DataFrame:
    """Fill null `file_name` values with the name of the source file."""
    return df.withColumn(
        "file_name", coalesce("file_name", expr(_SOURCE_FILE_NAME_SQL))
    )


def _find_schema_errors(
    schema: pa.Schema, declared: Sequence[StructField]
) -> Iterator[str]:
    for field in declared:
        types = _stored_types([schema], field.name)
        if len(types) > 1:
            yield f"column {field.name} occurs in {len(types)} spellings"
        elif types and not _is_compatible_type(types[0], field.dataType):
            yield f"column {field.name} is {types[0]}, expected {field.dataType.simpleString()}"
        elif not types and field.name in REQUIRED_COLUMNS:
            yield f"required column {field.name} is missing"


def _stored_types(schemas: Collection[pa.Schema], name: str) -> list[pa.DataType]:
    columns = (column for schema in schemas for column in schema)
    return [column.type for column in columns if column.name.lower() == name.lower()]


def _is_compatible_type(arrow_type: pa.DataType, spark_type: DataType) -> bool:
    if pa.types.is_dictionary(arrow_type):
        arrow_type = arrow_type.value_type
    if spark_type in _COMPATIBLE_ARROW_TYPES:
        return arrow_type in _COMPATIBLE_ARROW_TYPES[spark_type]
    return from_arrow_type(arrow_type, prefer_timestamp_ntz=True) == spark_type


def _infer_extra_fields(
    schemas: Collection[pa.Schema], declared: Collection[str]
) -> list[StructField]:
    """Infer the most widely compatible type for each undeclared column that is not null-typed."""
    extra_names = {
        column.name.lower(): column.name
        for schema in schemas
        for column in schema
        if column.name.lower() not in declared and not pa.types.is_null(column.type)
    }.values()
    return [
        StructField(name, _common_type(_stored_types(schemas, name)))
        for name in extra_names
    ]


def _find_case_variants(
    schemas: Collection[pa.Schema], fields: Sequence[StructField]
) -> list[StructField]:
    """Return case variants of `fields`, which a case-sensitive session must read separately."""
    names = sorted({name for schema in schemas for name in schema.names})
    return [
        StructField(name, field.dataType)
        for field in fields
        for name in names
        if name != field.name and name.lower() == field.name.lower()
    ]


def _common_type(types: Sequence[pa.DataType]) -> DataType:
    candidates = [from_arrow_type(t, prefer_timestamp_ntz=True) for t in types]
    return max(
        candidates, key=lambda dtype: sum(_is_compatible_type(t, dtype) for t in types)
    )
