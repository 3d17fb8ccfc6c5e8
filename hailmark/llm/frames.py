"""DataFrame utilities shared by the corpus operators."""

import math
import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from hailmark.llm.words import BLOCK_BYTES, iter_text_blocks
from hailmark.runtime import collect_bounded, materialize

# Salting spreads the rows of a single key across up to this many tasks.
NUM_SALTS = 1024

# With more logical partitions than this, each task processes several sequentially.
MAX_TASKS = 100_000

# Size of the key bitmap in 64-bit words; about 25 MB as a broadcast table when fully populated.
BITMAP_WORDS = 2**19

# Maximum number of distinct labels a classifier can be trained on.
MAX_CLASSES = 2_000

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_of(column: str = "text") -> Column:
    """Cast `column` to string, replacing null with "" and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def annotate(
    docs: DataFrame, schema: str, block_fn: Callable[..., Mapping], *inputs: Column
) -> DataFrame:
    """Add the columns in `schema` to `docs` without a shuffle, replacing any with the same name.

    `block_fn` receives Arrow arrays for one block of rows (the texts, followed by `inputs`) and
    returns one array or list per output column. All other columns stay in the JVM.
    """
    _limit_arrow_batch_size(docs)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    @arrow_udf(output_schema)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in iter_text_blocks(batch.field(0)):
                values = block_fn(*batch[rows].flatten())
                arrays = [pa.array(values[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Unlike struct field access, a generator stops downstream filters from re-evaluating the UDF.
    new_columns = inline(array(process_batches(struct(text_of(), *inputs))))
    replaced_columns = [
        docs[name] for name in docs.columns if name.lower() in output_schema.names
    ]
    return docs.select("*", new_columns).drop(*replaced_columns)


def map_blocks(
    texts: DataFrame, schema: str, block_fn: Callable[[pa.RecordBatch], pa.RecordBatch]
) -> DataFrame:
    """Apply `block_fn` to each block of rows in `texts`. The `text` column must be non-null."""
    _limit_arrow_batch_size(texts)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                block_fn(batch[rows]) for rows in iter_text_blocks(batch["text"])
            )
            pa.default_memory_pool().release_unused()

    return texts.mapInArrow(process_batches, schema)


def _limit_arrow_batch_size(df: DataFrame) -> None:
    """Cap Arrow batches at two blocks instead of 64 MB, unless the session already sets a limit.

    Each batch is held in memory twice: off-heap in the executor and in the Python worker.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONF, 2 * BLOCK_BYTES)


def broadcast_helper(docs: DataFrame, helper: object) -> Broadcast:
    """Broadcast a small object so that its lazily built or cached state is reused across tasks.

    Its class is serialized with it because the package is not installed on the executors.
    """
    return docs.sparkSession.sparkContext.broadcast(
        _CloudpickleWrapper(cloudpickle.dumps(helper))
    )


class _CloudpickleWrapper(bytes):
    """Cloudpickle payload that plain pickle (used by broadcasts) loads as the original object."""

    def __reduce_ex__(self, protocol: int) -> tuple:
        return pickle.loads, (bytes(self),)


def estimate_partition_count(docs: DataFrame, bytes_per_partition: int) -> int:
    """Return the number of partitions needed for about `bytes_per_partition` of text in each."""
    total_bytes = docs.agg(F.sum(octet_length(text_of()) + 1)).first()[0]
    return math.ceil((total_bytes or 1) / bytes_per_partition)


def group_by_partition(
    rows: DataFrame, partition_column: str, parts: int
) -> GroupedData:
    """Group `rows` by a partition id in [0, `parts`), spreading the groups evenly across tasks."""
    return rows.repartitionById(min(parts, MAX_TASKS), partition_column).groupBy(
        partition_column
    )


def store(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to shared storage and clean up the shuffle files used to compute them.

    Spark would otherwise keep those files until its next garbage collection, so disk usage would
    accumulate across consecutive steps.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def deterministic_salt(*columns: str | Column) -> Column:
    """Hash `columns` to a salt in [0, `NUM_SALTS`) that is stable across task retries."""
    return pmod(xxhash64(*columns), lit(NUM_SALTS)).cast("int").alias("salt")


def salted_aggregates(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by key and replicate the result for each `salt` value in that key's rows.

    Joining the result back on the keys and `salt` is equivalent to a window partitioned by the
    keys, but avoids sending all rows of a skewed key to a single task.
    """
    aggregated = rows.groupBy(*keys).agg(*aggregates, collect_set("salt").alias("salt"))
    return aggregated.withColumn("salt", explode("salt"))


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt: Column,
    how: str = "inner",
) -> DataFrame:
    """Join arbitrarily skewed `rows` to a `table` with one row per join key, using salting."""
    salted = rows.withColumn("salt", salt)
    replicated = salted.select(*keys, "salt").distinct().join(table, list(keys))
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")


def prefilter_by_bitmap(rows: DataFrame, build_side: DataFrame, key: str) -> DataFrame:
    """Filter `rows` to those whose `key` may occur in `build_side`, to reduce a join's shuffle.

    The keys are hashed into a fixed-size bitmap, which is broadcast. The false positive rate grows
    with the number of keys, but there are no false negatives.
    """
    key_hash = xxhash64(key)
    slot = shiftrightunsigned(key_hash, 6) % BITMAP_WORDS
    bit = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, 64).cast("int")
    )
    bitmap = broadcast(
        build_side.groupBy(slot.alias("slot")).agg(bit_or(bit).alias("bits"))
    )
    is_set = (slot == col("slot")) & (bit.bitwiseAND(col("bits")) != 0)
    return rows.join(bitmap, is_set, "left_semi")


def stratified_sample(labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` (`doc_id`, `label`) rows by hash, with an equal quota per label.

    `weight` is the number of input rows each sampled row represents. Rows with nulls are dropped.
    """
    labelled = labels.select("doc_id", "label").dropna()
    label_counts = store(labelled.groupBy("label").count())
    num_classes = len(
        collect_bounded(label_counts, "labels", min(MAX_CLASSES, max_rows))
    )
    quota = max_rows // max(num_classes, 1)
    sample_key = pmod(xxhash64("doc_id"), lit(2**40)) / 2**40
    # Prefilter so that only about twice the quota reaches the window, regardless of class size.
    candidates = labelled.join(broadcast(label_counts), "label").where(
        sample_key * col("count") < 2 * quota + 50
    )
    rank = row_number().over(Window.partitionBy("label").orderBy(sample_key, "doc_id"))
    weight = greatest(col("count") / quota, lit(1.0))
    ranked = candidates.distinct().withColumn("place", rank)
    return ranked.where(col("place") <= quota).select(
        "doc_id", "label", weight.alias("weight")
    )
