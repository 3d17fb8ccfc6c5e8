"""Read the physical schemas of Parquet files from their footers.

Spark infers the schema of all files from a single footer. With `mergeSchema`, it neither reports
which file differs nor detects a column that is missing from only some files.
"""

import uuid
from collections.abc import Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from hailmark.runtime import collect_bounded, create_local_df
from hailmark.sources.filesystem import MAX_CONCURRENT_CALLS, Folder
from hailmark.sources.schemas import STRING, SchemaError, schema_of

# Footers read per task. Smaller inputs are read on the driver to avoid the overhead of a job.
FOOTERS_PER_TASK = 256

# Maps each supported Hadoop URI scheme to its Arrow equivalent.
_ARROW_SCHEMES = {"file": "file", "hdfs": "hdfs", "s3": "s3", "s3a": "s3", "gs": "gs"}

# A Parquet file ends with the footer, a 4-byte footer length, and these magic bytes.
_PARQUET_MAGIC = b"PAR1"


class ValidatedFileCache:
    """A persistent cache of files that passed schema validation, so later runs can skip them."""

    def __init__(self, spark: SparkSession, root: str):
        self._folder = Folder(spark, root)

    def read(self) -> set[str]:
        """Return the URIs of the validated files."""
        manifests = map(self._folder.read_text, self._folder.children())
        return {file for manifest in manifests for file in manifest.split("\n")[:-1]}

    def add(self, files: Collection[str]) -> None:
        """Mark files as validated. An interrupted write only causes some to be revalidated."""
        if files:
            self._folder.write_text(
                uuid.uuid4().hex, "".join(f"{file}\n" for file in files)
            )


def read_distinct_schemas(
    spark: SparkSession, files: Collection[str]
) -> dict[str, pa.Schema]:
    """Return the distinct schemas of `files`, each keyed by the first URI that has it.

    Runs at most one Spark job. Python workers cannot access storage that requires the Hadoop
    client, so in that case the driver reads the footers concurrently.
    """
    files = sorted(files, reverse=True)
    if files and not _arrow_can_open(files[0]):
        with ThreadPoolExecutor(MAX_CONCURRENT_CALLS) as pool:
            samples = dict(
                zip(pool.map(partial(_read_schema_with_hadoop, spark), files), files)
            ).items()
    elif len(files) <= FOOTERS_PER_TASK:
        samples = {_read_schema_with_arrow(file): file for file in files}.items()
    else:
        files_df = create_local_df(
            spark, ({"file": uri} for uri in files), schema_of(file=STRING)
        )
        schemas_df = files_df.repartition(
            len(files) // FOOTERS_PER_TASK + 1
        ).mapInArrow(_add_schemas, "file string, layout binary")
        samples = collect_bounded(
            schemas_df.groupBy("layout").agg(F.min("file")), "file layouts"
        )
    return {
        file: pa.ipc.read_schema(pa.py_buffer(schema_bytes))
        for schema_bytes, file in samples
    }


def _arrow_can_open(file: str) -> bool:
    """Return whether Arrow can open the file; it may lack Spark's client library or credentials."""
    if urlsplit(file).scheme not in _ARROW_SCHEMES:
        return False
    try:
        _read_schema_with_arrow(file)
    except OSError:
        return False
    return True


def _add_schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        schemas = [_read_schema_with_arrow(file) for file in batch["file"].to_pylist()]
        yield batch.append_column("layout", pa.array(schemas, pa.binary()))


def _read_schema_with_arrow(file: str) -> bytes:
    uri = urlsplit(file)
    fs, path = FileSystem.from_uri(
        uri._replace(scheme=_ARROW_SCHEMES[uri.scheme]).geturl()
    )
    with fs.open_input_file(path) as content:
        return _extract_schema(content, file)


def _read_schema_with_hadoop(spark: SparkSession, file: str) -> bytes:
    hadoop_file = Folder(spark, unquote(file))
    tail = hadoop_file.read_end("", 8)
    if tail[4:] == _PARQUET_MAGIC:
        tail = hadoop_file.read_end("", int.from_bytes(tail[:4], "little") + 8)
    return _extract_schema(pa.BufferReader(tail), file)


def _extract_schema(content: pa.NativeFile, file: str) -> bytes:
    try:
        schema = pq.read_schema(content)
    except pa.ArrowInvalid as error:
        raise SchemaError(f"{file}: not a Parquet file") from error
    return schema.remove_metadata().serialize().to_pybytes()
