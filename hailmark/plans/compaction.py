"""Small-file compaction for table partitions fragmented by many small appends."""

import math
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from hailmark.operators.keyed import line_up
from hailmark.operators.spread import spread_groups
from hailmark.runtime import collect_bounded, create_local_df
from hailmark.sources.partitioned import PartitionedTable

MAX_ROWS_PER_FILE = 1_000_000


class RowCountError(RuntimeError):
    """Raised when the row counts of rewritten partitions do not match the originals."""


def file_statistics(table: PartitionedTable) -> DataFrame:
    """Return `rows`, `files` and `largest_file_rows` per partition without reading data columns."""
    return (
        table.read()
        .groupBy(table.partition_column, col("_metadata.file_name").alias("data_file"))
        .agg(F.count("*").alias("rows"))
        .groupBy(table.partition_column)
        .agg(
            F.sum("rows").alias("rows"),
            F.count("*").alias("files"),
            F.max("rows").alias("largest_file_rows"),
        )
    )


def compact(
    table: PartitionedTable, max_rows_per_file: int = MAX_ROWS_PER_FILE
) -> DataFrame:
    """Rewrite partitions that have an oversized file or too many small files.

    A partition has too many files if it would need fewer at half of `max_rows_per_file` each. Row
    counts are validated before anything is replaced. Returns the pre-compaction `file_statistics`.
    """
    table.recover()
    statistics = file_statistics(table)
    before = collect_bounded(statistics, "partitions")
    to_compact = {
        partition: row_count
        for partition, row_count, file_count, largest_file_rows in before
        if largest_file_rows > max_rows_per_file
        or file_count > math.ceil(2 * row_count / max_rows_per_file)
    }
    if to_compact:
        table.replace(
            to_compact,
            _repartition_for_compaction(table, to_compact, max_rows_per_file),
            arranged=True,
            rows_per_file=max_rows_per_file,
            verify=partial(_check_row_counts, table.partition_column, to_compact),
        )
    return create_local_df(
        table.spark, (row.asDict() for row in before), statistics.schema
    )


def compact_base(
    base: PartitionedTable, max_rows_per_file: int = MAX_ROWS_PER_FILE
) -> DataFrame:
    """Compact the base table and return each month's trips and before/after file counts."""
    before = compact(base, max_rows_per_file).selectExpr(
        "year_month", "files AS files_before"
    )
    after = file_statistics(base).withColumnsRenamed(
        {"rows": "trips", "files": "files_after"}
    )
    source_files = count_distinct("file_name").alias("source_files")
    source_counts = base.read().groupBy("year_month").agg(source_files)
    metric_cols = (
        "trips",
        "source_files",
        "files_before",
        "files_after",
        "largest_file_rows",
    )
    return line_up([before, after, source_counts], ["year_month"]).select(
        "year_month", *metric_cols
    )


def _repartition_for_compaction(
    table: PartitionedTable, row_counts: dict, max_rows_per_file: int
) -> DataFrame:
    """Read the partitions in `row_counts` with one task per `max_rows_per_file` rows, rounded up.

    Only partitions that fit in one file are shuffled. Larger ones are coalesced: regardless of
    skew, each task writes at most one partially filled file, so files are at least half full on
    average.
    """
    small_partitions = {
        partition: count
        for partition, count in row_counts.items()
        if count <= max_rows_per_file
    }
    dfs = [
        table.read([partition]).coalesce(math.ceil(count / max_rows_per_file))
        for partition, count in row_counts.items()
        if partition not in small_partitions
    ]
    if small_partitions:
        column = table.partition_column
        dfs.append(
            spread_groups(
                table.read(small_partitions),
                column,
                small_partitions,
                max_rows_per_file,
            )
        )
    return reduce(DataFrame.union, dfs)


def _check_row_counts(
    partition_column: str, expected: dict, written: DataFrame
) -> None:
    actual = dict(written.groupBy(partition_column).count().collect())
    if actual != expected:
        raise RowCountError(f"expected the rows {expected}, but wrote {actual}")
