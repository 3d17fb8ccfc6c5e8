"""The `warc` Python data source for reading and writing web archives. See `warc.py` for usage."""

import io
import operator
import os
import re
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from http.client import responses
from itertools import chain, pairwise
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hailmark.llm.warc_records import (
    BLANK_LINE,
    RecordStream,
    WarcError,
    format_headers,
    build_gzip_member,
    parse_http_response,
)

COLUMN_TYPES = {
    "file": "string",
    "offset": "long",
    "record_type": "string",
    "record_id": "string",
    "date": "string",
    "target_uri": "string",
    "payload_digest": "string",
    "refers_to": "string",
    "content_type": "string",
    "content_length": "long",
    "headers": "map<string, string>",
    "http_status": "int",
    "http_content_type": "string",
    "payload": "binary",
    "payload_encoding": "string",
}

# Maps header columns to their standard WARC field names.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}

PARTITION_BYTES = 128 * 2**20
FILE_BYTES = 128 * 2**20

_URI_PATTERN = re.compile(r"(\w+):(?=/)(//[^/]*)?(.*)", re.DOTALL)
_BLOCK_COLUMNS = ("http_status", "http_content_type", "payload", "payload_encoding")
_PUSHABLE_ATTRIBUTES = {
    (name,) for name in COLUMN_TYPES.keys() - {"headers", *_BLOCK_COLUMNS}
}
_BATCH_BYTES = 8 * 2**20
_BYTES_PER_ROW = 2**10
_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.StringContains: operator.contains,
    api.StringEndsWith: str.endswith,
    api.StringStartsWith: str.startswith,
}
_OTHER_FILTERS = (api.EqualNullSafe, api.In, api.IsNotNull, api.IsNull)


class WarcDataSource(api.DataSource):
    """Data source with one row per WARC record, for any filesystem that PyArrow supports.

    Read option: `partitionBytes`. Write options: `fileBytes` and `compressionLevel`. If the schema
    omits the HTTP and payload columns, only headers are read.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in COLUMN_TYPES.items()
        )

    def reader(self, schema: StructType) -> "WarcReader":
        partition_bytes = int(self.options.get("partitionBytes", PARTITION_BYTES))
        return WarcReader(self.options["path"], schema, partition_bytes)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("archives are only added to; use the mode 'append'")
        file_bytes = int(self.options.get("fileBytes", FILE_BYTES))
        return WarcWriter(
            self.options["path"],
            file_bytes,
            int(self.options.get("compressionLevel", 3)),
        )


@dataclass(frozen=True)
class FileRange:
    """A byte range of one archive. Reading starts at the first split point in the range."""

    path: str
    start: int
    stop: int

    @property
    def size(self) -> int:
        """The length of the range in bytes."""
        return self.stop - self.start


class WarcReader(api.DataSourceReader):
    """Filters records by header and reads content blocks only for matching records."""

    def __init__(self, path: str, schema: StructType, partition_bytes: int):
        self._path = _to_absolute_uri(path)
        self._schema = schema
        self._partition_bytes = partition_bytes
        self._filters: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> list[api.Filter]:
        """Push down filters on header columns and return the rest for Spark to evaluate."""
        self._filters = [condition for condition in filters if _is_pushable(condition)]
        return [condition for condition in filters if not _is_pushable(condition)]

    def partitions(self) -> list[api.InputPartition]:
        """Bin-pack files and splits of large files up to the partition size, largest first."""
        file_filters = [
            f for f in self._filters if _strip_negation(f).attribute == ("file",)
        ]
        splits = chain.from_iterable(map(self._ranges, _list_archives(self._path)))
        bins, remaining_bytes = [], 0
        for split in sorted(splits, key=lambda split: (-split.size, split.path)):
            if all(
                _evaluate_filter(condition, {"file": split.path})
                for condition in file_filters
            ):
                if split.size > remaining_bytes:
                    bins.append([])
                    remaining_bytes = self._partition_bytes
                bins[-1].append(split)
                remaining_bytes -= split.size
        return [api.InputPartition(bin_splits) for bin_splits in bins or [[]]]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        """Yield the partition's matching records in Arrow batches of bounded size."""
        schema = to_arrow_schema(self._schema)
        rows = []
        batch_bytes = 0
        for row in chain.from_iterable(map(self._records, partition.value)):
            rows.append(row)
            batch_bytes += _BYTES_PER_ROW + len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _ranges(self, file: fs.FileInfo) -> list[FileRange]:
        """Split a gzipped file into byte ranges.

        Uncompressed files are not splittable, because a record cannot be distinguished from a
        payload that looks like one.
        """
        num_splits = (
            max(round(file.size / self._partition_bytes), 1)
            if file.extension == "gz"
            else 1
        )
        boundaries = [file.size * n // num_splits for n in range(num_splits + 1)]
        return [
            FileRange(file.path, start, stop) for start, stop in pairwise(boundaries)
        ]

    def _records(self, split: FileRange) -> Iterator[dict]:
        filesystem, _ = _resolve_filesystem(self._path)
        with io.BufferedReader(filesystem.open_input_file(split.path), 2**16) as file:
            try:
                yield from self._wanted(RecordStream(file), split)
            except WarcError as error:
                raise WarcError(f"{split.path}: {error}") from error

    def _wanted(self, stream: RecordStream, split: FileRange) -> Iterator[dict]:
        needs_block = any(name in self._schema.names for name in _BLOCK_COLUMNS)
        path = split.path
        for offset, fields in stream.headers(split.start, split.stop):
            length = int(fields["content-length"])
            row = {
                column: fields.get(name.lower())
                for column, name in HEADER_FIELDS.items()
            }
            row |= {
                "file": path,
                "offset": offset,
                "content_length": length,
                "headers": fields,
            }
            matches_filters = all(
                _evaluate_filter(condition, row) for condition in self._filters
            )
            if not (matches_filters and needs_block):
                stream.skip_block(length)
            elif (row["content_type"] or "").lower().startswith("application/http"):
                row |= zip(
                    _BLOCK_COLUMNS, parse_http_response(stream.read_block(length))
                )
            else:
                row["payload"] = stream.read_block(length)
            if matches_filters:
                yield row


@dataclass
class WrittenFiles(api.WriterCommitMessage):
    """The files written by one task, hidden from readers until the job commits."""

    names: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Writes rows as `.warc.gz` files, one gzip member per record.

    Rows with an `http_status` get an HTTP header before the payload. Tasks write hidden staging
    files and only the committed attempt's files are renamed, so retries do not create duplicates.
    """

    def __init__(self, path: str, file_bytes: int, level: int):
        self._path = _to_absolute_uri(path)
        self._file_bytes = file_bytes
        self._level = level

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        """Write the task's rows, rolling over to a new file at the target file size."""
        filesystem, output_dir = _resolve_filesystem(self._path)
        filesystem.create_dir(output_dir)
        chunks = (
            batch[i : i + 256] for batch in iterator for i in range(0, len(batch), 256)
        )
        rows = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
        members = (
            build_gzip_member(_serialize_record(row), self._level) for row in rows
        )
        names = []
        for first_member in members:
            names.append(f"part-{uuid.uuid4().hex}.warc.gz")
            with filesystem.open_output_stream(
                f"{output_dir}/_{names[-1]}", None, 2**20
            ) as file:
                for member in chain([first_member], members):
                    file.write(member)
                    if file.tell() >= self._file_bytes:
                        break
        return WrittenFiles(names)

    def commit(self, messages: list[WrittenFiles]) -> None:
        """Rename the staging files to make them visible to readers."""
        filesystem, output_dir = _resolve_filesystem(self._path)
        filesystem.create_dir(output_dir)
        names = [name for message in messages for name in message.names]
        with ThreadPoolExecutor(32) as pool:
            list(
                pool.map(
                    lambda name: filesystem.move(
                        f"{output_dir}/_{name}", f"{output_dir}/{name}"
                    ),
                    names,
                )
            )


def _serialize_record(row: dict) -> bytes:
    block = row.get("payload") or b""
    if row.get("http_status") is not None:
        status_line = (
            f"HTTP/1.1 {row['http_status']} {responses.get(row['http_status'], '')}"
        )
        encoding = row.get("payload_encoding") or ""
        is_chunked = encoding.endswith("chunked")
        http_headers = {
            "Content-Type": row.get("http_content_type"),
            "Content-Encoding": encoding.removesuffix("chunked").rstrip(", ") or None,
            "Transfer-Encoding": "chunked" if is_chunked else None,
        }
        length_header = (
            {}
            if is_chunked or row.get("payload") is None
            else {"Content-Length": len(block)}
        )
        block = format_headers(status_line, http_headers | length_header) + block
    fields = {
        name: row[column] for column, name in HEADER_FIELDS.items() if column in row
    }
    fields["Content-Length"] = len(block)
    field_names = {name.lower() for name in fields}
    extra_fields = {
        name: value
        for name, value in row.get("headers") or []
        if name.lower() not in field_names
    }
    return format_headers("WARC/1.1", fields | extra_fields) + block + BLANK_LINE


def _to_absolute_uri(path: str) -> str:
    return path if _URI_PATTERN.match(path) else f"file:{os.path.abspath(path)}"


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow filesystem and path for a Hadoop-style (unescaped) URI."""
    scheme, host, path = _URI_PATTERN.match(uri).groups("//")
    return fs.FileSystem.from_uri(f"{scheme.replace('s3a', 's3')}:{host}{quote(path)}")


def _list_archives(path: str) -> list[fs.FileInfo]:
    """List the file at `path`, or all non-hidden, non-empty archives under it."""
    filesystem, root = _resolve_filesystem(path)
    if (root_info := filesystem.get_file_info(root)).is_file:
        return [root_info] if root_info.size else []
    return [
        file
        for file in filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        if file.size and ".warc" in file.base_name
        if not re.search("/[_.]", file.path.removeprefix(root.rstrip("/")))
    ]


def _strip_negation(condition: api.Filter) -> api.Filter:
    return (
        _strip_negation(condition.child)
        if isinstance(condition, api.Not)
        else condition
    )


def _is_pushable(condition: api.Filter) -> bool:
    inner = _strip_negation(condition)
    return (
        isinstance(inner, (*_COMPARISONS, *_OTHER_FILTERS))
        and inner.attribute in _PUSHABLE_ATTRIBUTES
    )


def _evaluate_filter(condition: api.Filter, row: dict) -> bool | None:
    """Evaluate a filter on a row using SQL three-valued logic, where None means unknown."""
    if isinstance(condition, api.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    match condition:
        case api.IsNull():
            return value is None
        case api.IsNotNull():
            return value is not None
        case api.EqualNullSafe():
            return value == condition.value
        case _ if value is None or condition.value is None:
            return None
        case api.In():
            return value in condition.value or (
                None if None in condition.value else False
            )
    return _COMPARISONS[type(condition)](value, condition.value)
