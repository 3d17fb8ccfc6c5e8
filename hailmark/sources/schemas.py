"""Explicit schemas for the input tables, used instead of schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when a file or table cannot be read with its declared schema."""


def schema_of(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


TRIPS_SCHEMA = schema_of(
    hvfhs_license_num=STRING,
    dispatching_base_num=STRING,
    originating_base_num=STRING,
    request_datetime=TIMESTAMP,
    on_scene_datetime=TIMESTAMP,
    pickup_datetime=TIMESTAMP,
    dropoff_datetime=TIMESTAMP,
    pulocationid=BIGINT,
    dolocationid=BIGINT,
    trip_miles=DOUBLE,
    trip_time=BIGINT,
    base_passenger_fare=DOUBLE,
    tolls=DOUBLE,
    tips=DOUBLE,
    driver_pay=DOUBLE,
    shared_request_flag=STRING,
    shared_match_flag=STRING,
    access_a_ride_flag=STRING,
    wav_request_flag=STRING,
    wav_match_flag=STRING,
    file_name=STRING,
)

TRIP_UPDATES_SCHEMA = StructType(
    [*TRIPS_SCHEMA, StructField("delivered_at", TIMESTAMP)]
)

ZONES_SCHEMA = schema_of(locationid=BIGINT, borough=STRING, zone_name=STRING)

DATASET_META_SCHEMA = schema_of(id=BIGINT, dataset_link=STRING)

DATASET_LOG_SCHEMA = schema_of(
    dataset_id=BIGINT,
    dag=STRING,
    run_id=STRING,
    ti=STRING,
    logical_date=TIMESTAMP,
    message=STRING,
    logged_at=TIMESTAMP,
)

_CHUNK_SCHEMA = schema_of(
    chunk_no=INT, etag=STRING, started_at=TIMESTAMP, ended_at=TIMESTAMP
)

FETCH_REPORTS_SCHEMA = schema_of(
    url=STRING,
    dag=STRING,
    run_id=STRING,
    ti=STRING,
    logical_date=TIMESTAMP,
    http_ok=BOOLEAN,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    chunks=ArrayType(_CHUNK_SCHEMA),
)

LAKE_OBJECTS_SCHEMA = schema_of(
    object_key=STRING, size_bytes=BIGINT, last_modified=TIMESTAMP
)

UNSERVED_REQUESTS_SCHEMA = schema_of(
    request_id=BIGINT,
    hvfhs_license_num=STRING,
    request_datetime=TIMESTAMP,
    matched_datetime=TIMESTAMP,
    ended_datetime=TIMESTAMP,
    pulocationid=BIGINT,
    dolocationid=BIGINT,
    outcome=STRING,
)

SCHEMA_BY_TABLE = {
    "trips": TRIPS_SCHEMA,
    "trip_updates": TRIP_UPDATES_SCHEMA,
    "zones": ZONES_SCHEMA,
    "dataset_meta": DATASET_META_SCHEMA,
    "dataset_log": DATASET_LOG_SCHEMA,
    "fetch_reports": FETCH_REPORTS_SCHEMA,
    "lake_objects": LAKE_OBJECTS_SCHEMA,
    "unserved_requests": UNSERVED_REQUESTS_SCHEMA,
}
