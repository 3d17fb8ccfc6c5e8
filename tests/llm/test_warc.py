"""Test WARC write/read round trips and the reader on hand-built archives."""

import base64
import gzip
import hashlib
import io
import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id
from pyspark.sql.types import StructType

from hailmark.llm.queries import archived_pages
from hailmark.llm.warc import build_page_records, read_pages, read_warc, write_warc
from hailmark.llm.warc_records import (
    MAX_INFLATED_BYTES,
    RecordStream,
    WarcError,
    build_gzip_member,
    parse_http_message,
)
from hailmark.llm.warc_source import WarcReader
from tests.llm.support import EDGE_CASE_TEXTS, to_multiset, generate_text, read_rows
from tests.support import get_physical_plan

PAGES_SCHEMA = "page_id long, url string, html string"


def make_warc_record(record_type, uri, block):
    uri_header = f"WARC-Target-URI:\r\n  {uri}\r\n" if uri else ""
    headers = f"WARC/1.0\r\nwarc-type: {record_type}\r\n{uri_header}Content-Length: {len(block)}\r\n\r\n"
    return headers.encode() + block + b"\r\n\r\n"


BLOCKS = [
    b"",
    random.Random(1).randbytes(300_000),
    make_warc_record("response", "http://inner", b"x"),
    b"\n",
]
RECORD_TYPES_AND_URIS = [
    ("warcinfo", None),
    ("resource", "http://a/1"),
    ("resource", "http://b/2"),
    ("x", "ftp:c"),
]
RECORDS = [
    make_warc_record(*type_and_uri, block)
    for type_and_uri, block in zip(RECORD_TYPES_AND_URIS, BLOCKS)
]
ARCHIVE_LAYOUTS = {
    "plain": b"".join(RECORDS),
    "one member": gzip.compress(b"".join(RECORDS)),
    "members": b"".join(map(gzip.compress, RECORDS)),
    "sized members": b"".join(build_gzip_member(content, 1) for content in RECORDS),
}


def test_archives_sample_pages_with_duplicates_as_revisits(spark, sample_dir, tmp_path):
    pages = [
        (row["page_id"], row["url"], row["html"])
        for row in read_rows(sample_dir, "pages")
    ]
    pages += [(-n, "http://copy.example", pages[n % 3][2]) for n in range(1, 400)]
    pages += [(1000 + n, html, html) for n, html in enumerate(EDGE_CASE_TEXTS)]
    spark.createDataFrame(pages, PAGES_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    first_id_by_payload, expected = {}, Counter()
    for page_id, _, html in sorted(pages):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_reference = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected[page_id, len(payload), digest, *type_and_reference] += 1
    assert to_multiset(archived_pages(spark, str(tmp_path)), "*") == expected


def test_edge_case_rows_round_trip_through_standard_gzip_files(spark, tmp_path):
    long_html = generate_text(1, 500_000)
    nested_record = RECORDS[2].decode()
    pages = [
        (2, "a\r\nWARC-Type: x", nested_record),
        (None, None, nested_record),
        *[(3, "b", long_html)] * 2,
    ]
    pages += [(4, "c", "tiny"), (5, "d", "tiny")]
    pages_df = spark.createDataFrame(pages, PAGES_SCHEMA).withColumns(
        {"salt": lit(1), "page": lit(1)}
    )
    warc_dir = tmp_path / "an odd %20 folder #é"
    write_warc(
        build_page_records(pages_df, min_revisit_bytes=5), str(warc_dir), file_bytes=100
    )
    assert to_multiset(read_pages(spark, str(warc_dir)), "*") == Counter(
        [
            (2, "a%0D%0AWARC-Type: x", "response", None, nested_record.encode()),
            (None, "about:blank", "revisit", 2, nested_record.encode()),
            (3, "b", "response", None, long_html.encode()),
            (3, "b", "revisit", 3, long_html.encode()),
            (4, "c", "response", None, b"tiny"),
            (5, "d", "response", None, b"tiny"),
        ]
    )
    contents = [
        gzip.decompress(file.read_bytes()) for file in warc_dir.glob("*.warc.gz")
    ]
    assert [content[:10] for content in contents] == [b"WARC/1.1\r\n"] * 6
    assert (
        read_warc(spark, str(warc_dir), columns=["record_id"]).distinct().count() == 6
    )


@pytest.mark.parametrize("layout", ARCHIVE_LAYOUTS)
@pytest.mark.parametrize("wanted", [{0, 1, 2, 3}, {0, 2}, {1, 3}, set()])
def test_blocks_are_read_or_skipped_in_every_layout(layout, wanted):
    stream = RecordStream(io.BytesIO(ARCHIVE_LAYOUTS[layout]))
    actual = []
    for index, (_, fields) in enumerate(iter(stream.next_header, None)):
        consume_block = stream.read_block if index in wanted else stream.skip_block
        actual.append(
            (
                fields.get("warc-target-uri"),
                consume_block(int(fields["content-length"])),
            )
        )
    assert actual == [
        (RECORD_TYPES_AND_URIS[n][1], BLOCKS[n] if n in wanted else None)
        for n in range(4)
    ]


@pytest.mark.parametrize("layout", ARCHIVE_LAYOUTS)
@pytest.mark.parametrize("action", ["read_block", "skip_block"])
def test_truncated_file_raises(layout, action):
    stream = RecordStream(io.BytesIO(ARCHIVE_LAYOUTS[layout][:200_000]))
    with pytest.raises(WarcError, match="cut short"):
        for _, fields in iter(stream.next_header, None):
            getattr(stream, action)(int(fields["content-length"]))


def test_filtered_or_pruned_payload_is_not_decompressed(spark, tmp_path):
    # Deliberately corrupt the middle of the second record's payload.
    corrupted = bytearray(ARCHIVE_LAYOUTS["sized members"])
    corrupted[100_000:200_000] = bytes(100_000)
    (tmp_path / "a.warc.gz").write_bytes(corrupted)
    filtered_df = read_warc(
        spark, str(tmp_path), "record_type = 'resource' AND target_uri LIKE '%/2'"
    )
    assert [row.payload for row in filtered_df.collect()] == [BLOCKS[2]]
    assert "StringEndsWith(target_uri,/2)" in get_physical_plan(filtered_df)
    assert read_warc(spark, str(tmp_path), columns=["record_type"]).count() == 4
    with pytest.raises(Exception, match="a.warc.gz: broken gzip member"):
        read_warc(spark, str(tmp_path)).collect()


def test_pushed_filters_match_spark_and_do_not_leak_into_other_queries(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(ARCHIVE_LAYOUTS["plain"])
    unfiltered_df = read_warc(spark, str(tmp_path))
    for condition in [
        "target_uri IS NULL",
        "target_uri <> 'ftp:c' AND content_length < 300000",
        "NOT target_uri <=> 'ftp:c' AND record_type IN ('warcinfo', 'x') AND file LIKE '%a.warc'",
        "target_uri NOT LIKE 'http%' AND length(payload) = 1",
    ]:
        offsets = to_multiset(read_warc(spark, str(tmp_path), condition), "offset")
        assert (
            offsets == to_multiset(unfiltered_df.filter(condition), "offset")
            and len(offsets) == 1
        )
    assert unfiltered_df.count() == 4


def test_partitions_pack_whole_files_and_exclude_hidden_files(tmp_path):
    sizes = {
        "a.warc": 90,
        "b.warc": 50,
        "sub/c.warc.gz": 40,
        "_d.warc": 9,
        "e.warc": 0,
        "f.txt": 9,
    }
    (tmp_path / "sub").mkdir()
    for name, size in sizes.items():
        (tmp_path / name).write_bytes(bytes(size))
    partitions = [
        partition.value
        for partition in WarcReader(str(tmp_path), StructType(), 100).partitions()
    ]
    names = [
        [file.path.removeprefix(f"{tmp_path}/") for file in partition]
        for partition in partitions
    ]
    assert names == [["a.warc"], ["b.warc", "sub/c.warc.gz"]]


def read_blocks_by_range(archive, split_bytes):
    blocks_by_range = []
    for start, stop in pairwise([*range(0, len(archive), split_bytes), len(archive)]):
        stream = RecordStream(io.BytesIO(archive))
        lengths = (
            int(fields["content-length"]) for _, fields in stream.headers(start, stop)
        )
        blocks_by_range.append([stream.read_block(length) for length in lengths])
    return blocks_by_range


@pytest.mark.parametrize("layout", ARCHIVE_LAYOUTS)
@pytest.mark.parametrize("step", [7, 50, 100_000])
def test_byte_ranges_yield_each_record_once_in_every_layout(layout, step):
    assert sum(read_blocks_by_range(ARCHIVE_LAYOUTS[layout], step), []) == BLOCKS


@pytest.mark.parametrize("level", [0, 6])
def test_gzip_members_of_nested_archive_are_not_parsed_as_records(level):
    random_blocks = [random.Random(n).randbytes(300 * n) for n in range(40)]
    members = [
        gzip.compress(make_warc_record("resource", "http://inner", block))
        for block in random_blocks
    ]
    blocks = [b"".join(members), *random_blocks, members[3], b"".join(members[:9])]
    archive = b"".join(
        gzip.compress(make_warc_record("resource", None, block), level)
        for block in blocks
    )
    blocks_by_range = read_blocks_by_range(archive, 1000)
    assert sum(blocks_by_range, []) == blocks and max(map(len, blocks_by_range)) <= 3


def test_corruption_just_after_split_boundary_raises():
    members = [
        gzip.compress(make_warc_record("x", None, random.Random(n).randbytes(999)))
        for n in range(9)
    ]
    # Deliberately corrupt the checksum of one gzip member.
    members[5] = members[5][:-8] + bytes(8)
    with pytest.raises(WarcError, match="broken gzip member"):
        read_blocks_by_range(b"".join(members), 4000)


def test_large_file_is_split_across_tasks(spark, settings, tmp_path):
    blocks = [random.Random(n).randbytes(2000) for n in range(400)]
    archive = b"".join(
        gzip.compress(make_warc_record("resource", None, block)) for block in blocks
    )
    (tmp_path / "a.warc.gz").write_bytes(archive)
    settings({"spark.sql.files.maxPartitionBytes": str(len(archive) // 4)})
    rows = (
        read_warc(spark, str(tmp_path))
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted(row.payload for row in rows) == sorted(blocks)
    assert max(Counter(row.task for row in rows).values()) <= 101


def test_body_over_decompression_limit_stays_compressed():
    headers = b"HTTP/1.1 200 OK\r\nContent-Encoding: gzip\r\n\r\n"
    body = gzip.compress(bytes(MAX_INFLATED_BYTES + 1), 1)
    assert parse_http_message(headers + body)[2] == body


def test_http_bodies_are_decoded_unless_encoding_headers_are_wrong():
    headers = b"HTTP/1.1 404 Gone\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n\r\n"
    body = gzip.compress(b"page")
    chunked = b"5;note\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        body[:5],
        len(body) - 5,
        body[5:],
    )
    assert (
        parse_http_message(headers + chunked)
        == parse_http_message(headers + b"page")
        == (404, None, b"page")
    )


def test_undecoded_payloads_report_encoding_and_preserve_it_on_rewrite(spark, tmp_path):
    # All bodies are synthetic, and two are deliberately truncated.
    small = gzip.compress(b"page")
    oversized = gzip.compress(bytes(MAX_INFLATED_BYTES + 1), 1)
    gzip_header = "Content-Encoding: gzip"
    truncated_chunk = b"ff\r\n" + small
    cases = [
        ("Server: example", small, small, None),
        ("Content-Encoding: identity", b"page", b"page", None),
        (gzip_header, small, b"page", None),
        (gzip_header, small * 2, b"pagepage", None),
        (gzip_header, b"page", b"page", None),
        (gzip_header, b"", b"", None),
        (gzip_header, oversized, oversized, "gzip"),
        (gzip_header, small + oversized, small + oversized, "gzip"),
        (gzip_header, small[:-9], small[:-9], "gzip"),
        (
            f"{gzip_header}\r\nTransfer-Encoding: chunked",
            truncated_chunk,
            truncated_chunk,
            "gzip, chunked",
        ),
        ("Content-Encoding: BR", b"\x8b\x01", b"\x8b\x01", "br"),
    ]
    blocks = [
        f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + body
        for headers, body, *_ in cases
    ]
    rows = [
        ("response", str(n), "application/http", block)
        for n, block in enumerate(blocks)
    ]
    schema = (
        "record_type string, target_uri string, content_type string, payload binary"
    )
    original_dir = str(tmp_path / "first")
    rewritten_dir = str(tmp_path / "second")
    write_warc(spark.createDataFrame(rows, schema), original_dir)
    write_warc(read_warc(spark, original_dir), rewritten_dir)
    expected = Counter((str(n), *case[2:]) for n, case in enumerate(cases))
    columns = ("payload", "payload_encoding")
    for warc_dir in (original_dir, rewritten_dir):
        assert (
            to_multiset(read_warc(spark, warc_dir), "target_uri", *columns) == expected
        )
    assert (
        to_multiset(
            read_pages(spark, original_dir, *map(col, columns)), "url", *columns
        )
        == expected
    )
    gzip_encoded_df = read_warc(
        spark, original_dir, "payload_encoding = 'gzip'", ["payload_encoding"]
    )
    assert gzip_encoded_df.count() == 3
