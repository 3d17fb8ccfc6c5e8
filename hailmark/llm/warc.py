"""Read and write web pages as WARC archives, deduplicating identical payloads."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    inline,
    length,
    lit,
    lpad,
    map_from_arrays,
    md5,
    nullif,
    regexp_extract_all,
    regexp_replace,
    sha1,
    sha2,
    struct,
    to_json,
    transform,
    translate,
    unhex,
    when,
)

from hailmark.llm.frames import (
    deterministic_salt,
    salted_aggregates,
    salted_join,
    store,
)
from hailmark.llm.warc_source import COLUMN_TYPES, FILE_BYTES, WarcDataSource
from hailmark.sources.filesystem import Folder

# Standard WARC profile for a revisit whose payload is identical to an earlier record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "Page-ID"

_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    columns: Sequence[str] = tuple(COLUMN_TYPES),
) -> DataFrame:
    """Read `columns` of the records matching `where` from a WARC file or directory.

    Filters on the file and header columns are pushed down, so the reader skips the payloads of
    non-matching records. A directory without archives yields no rows; a corrupt archive raises.

    HTTP bodies are decoded. A body that is corrupt, has an unknown encoding or decompresses to more
    than 64 MB stays encoded, and `payload_encoding` holds its encoding (e.g. `gzip`). Otherwise
    `payload_encoding` is null.
    """
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    records = spark.read.load(
        Folder(spark, path).uri(),
        format="warc",
        schema=", ".join(f"{name} {COLUMN_TYPES[name]}" for name in columns),
        partitionBytes=spark._jsparkSession.sessionState()
        .conf()
        .filesMaxPartitionBytes(),
    )
    # Spark 4.1 keeps one set of pushed filters per load, so filters from one use of this DataFrame
    # would leak into all other uses. The generator blocks pushdown of any later filter.
    return records.filter(where).select(inline(array(struct("*"))))


def write_warc(records: DataFrame, path: str, file_bytes: int = FILE_BYTES) -> None:
    """Append records with `read_warc`-style columns to a directory of WARC archives."""
    records.sparkSession.dataSource.register(WarcDataSource)
    output_uri = Folder(records.sparkSession, path).uri()
    records.write.save(output_uri, format="warc", mode="append", fileBytes=file_bytes)


def build_page_records(
    pages: DataFrame, min_revisit_bytes: int = 0, crawled_at: datetime | None = None
) -> DataFrame:
    """Build one WARC record per (`page_id`, `url`, `html`) row, with the UTF-8 HTML as payload.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest
    ID becomes the response and the rest become revisits of it. Null IDs sort last, the smaller URL
    breaks ties, and duplicate rows also become revisits. Null HTML is treated as empty, a null URL
    becomes `about:blank`, and other columns are ignored.
    """
    date = lit(
        f"{(crawled_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    url = coalesce(nullif(col("url").cast("string"), lit("")), lit("about:blank"))
    page_key = struct(
        col("page_id").isNull().alias("unnamed"), "page_id", url.alias("url")
    )
    payload = coalesce(col("html").cast("binary"), lit(b""))
    hashed_pages = pages.select(
        page_key.alias("page"), payload.alias("payload")
    ).withColumns(
        {"content": unhex(sha2("payload", 256)), "salt": deterministic_salt("page")}
    )
    canonical_pages = salted_aggregates(
        hashed_pages, ["content"], F.min("page").alias("first")
    )
    row_number = F.row_number().over(
        Window.partitionBy("content", "salt").orderBy("page")
    )
    hashed_pages = hashed_pages.join(canonical_pages, ["content", "salt"]).withColumn(
        "place", row_number
    )

    is_canonical = (col("page") == col("first")) & (col("place") == 1)
    is_revisit = ~is_canonical & (length("payload") >= min_revisit_bytes)
    headers = {
        PAGE_ID_FIELD: col("page.page_id").cast("string"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("first.url")),
        "WARC-Refers-To-Date": when(is_revisit, date),
    }
    return hashed_pages.select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page", col("place"), date).alias("record_id"),
        date.alias("date"),
        col("page.url").alias("target_uri"),
        concat(lit("sha1:"), sha1_base32(col("payload"))).alias("payload_digest"),
        when(is_revisit, _record_id("first", lit(1), date)).alias("refers_to"),
        lit("application/http; msgtype=response").alias("content_type"),
        map_from_arrays(lit(list(headers)), array(*headers.values())).alias("headers"),
        lit(200).alias("http_status"),
        lit("text/html; charset=utf-8").alias("http_content_type"),
        when(~is_revisit, col("payload")).alias("payload"),
    )


def read_pages(spark: SparkSession, path: str, *payload_exprs: Column) -> DataFrame:
    """Read responses and revisits as `page_id`, `url`, `record_type`, `refers_to` and `payload`.

    A revisit gets the payload of the response it references, and that page's ID as `refers_to`;
    both are null if the response is not in these archives. If given, the aliased `payload_exprs`
    replace the payload column. They are evaluated once per response to avoid shuffling payloads,
    and may use `payload_encoding` to detect payloads that `read_warc` left encoded.
    """
    page_id = col("headers")[PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id")
    page_cols = [page_id, col("target_uri").alias("url"), "record_type"]
    header_cols = ["record_type", "record_id", "target_uri", "refers_to", "headers"]
    body_cols = ["payload", "payload_encoding"]
    responses = read_warc(
        spark, path, "record_type = 'response'", [*header_cols, *body_cols]
    )
    content = struct(*payload_exprs or ["payload"]).alias("content")
    responses = store(responses.select(*page_cols, "record_id", content))
    revisits = read_warc(spark, path, "record_type = 'revisit'", header_cols)
    revisits = store(revisits.select(*page_cols, col("refers_to").alias("record_id")))

    targets = responses.select(
        "record_id", col("page_id").alias("refers_to"), "content"
    )
    targets = targets.dropDuplicates(["record_id"])
    revisits = salted_join(
        revisits, targets, ["record_id"], deterministic_salt("page_id", "url"), "left"
    )
    pages = responses.unionByName(revisits, allowMissingColumns=True)
    return pages.select("page_id", "url", "record_type", "refers_to", "content.*")


def sha1_base32(data: Column) -> Column:
    """Return the SHA-1 digest in uppercase Base32, as used in WARC headers.

    Each group of ten hex digits converts to eight Base32 digits.
    """
    hex_groups = regexp_extract_all(sha1(data), lit(".{10}"), 0)
    base32_groups = transform(
        hex_groups, lambda group: lpad(conv(group, 16, 32), 8, "0")
    )
    return translate(array_join(base32_groups, ""), _BASE32_DIGITS, _BASE32_ALPHABET)


def _record_id(page_col: str, row_number: Column, date: Column) -> Column:
    """Build a name-based UUID, so a revisit can derive its response's ID without a lookup."""
    name = concat_ws(" ", to_json(page_col), F.hex("content"), row_number, date)
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(md5(name), uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
