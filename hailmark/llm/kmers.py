"""Find the first occurrence of every k-mer (k consecutive words) in a corpus.

There is one k-mer per word, so they are shuffled as packed records of about eleven bytes rather
than as rows. K-mers are deduplicated within each block of texts before the shuffle, so even a
passage found in a third of all documents adds only one record per block to its bucket.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from hailmark.llm.frames import (
    group_by_partition,
    map_blocks,
    prefilter_by_bitmap,
    estimate_partition_count,
    store,
)
from hailmark.llm.words import (
    RollingHash,
    Words,
    to_byte_buffer,
    split_at_offsets,
    sizes_to_offsets,
    splitmix64_finalize,
)

# Input text per bucket. Processing a bucket's k-mers takes about ten times this much memory.
TEXT_BYTES_PER_BUCKET = 8 * 2**20

# At this fan-out a block has about ten k-mers per bucket. Above it, k-mers are shuffled in two
# stages, by bucket group and then by bucket, so that rows stay densely packed at any scale.
MAX_FANOUT = 2**15

# Each k-mer is split into two records to separate compressible bytes from incompressible ones.
_HIGH_ENTROPY_DTYPE = np.dtype([("kmer", "<u8"), ("low", "<u2")])
_LOW_ENTROPY_DTYPE = np.dtype([("doc_id", "<i8"), ("high", "<i8")])
# Index of a k-mer's target bucket within its bucket group.
_MEMBER_DTYPE = np.dtype("<u2")
_PACKED_SCHEMA = "bucket int, noisy binary, steady binary, echoes binary"

_POSITION_COLUMNS = ("doc_id", "position", "source_id", "source_position")
_REPEAT_DTYPE = np.dtype([(name, "<i8") for name in _POSITION_COLUMNS])


def repeated_kmers(
    texts: DataFrame,
    k: int,
    bytes_per_bucket: int = TEXT_BYTES_PER_BUCKET,
    max_fanout: int = MAX_FANOUT,
) -> DataFrame:
    """Return (`doc_id`, `position`) of each k-mer that also occurs in a document with a lower id.

    `texts` must have non-null `doc_id`, `text` and `base` (the position of the text's first word).
    (`source_id`, `source_position`) is the k-mer's first occurrence. K-mers are considered equal if
    both their 64-bit hash and their independently hashed bucket match, which keeps the false
    positive rate near 1e-13 per k-mer at any corpus size.
    """
    shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    buckets = max(estimate_partition_count(texts, bytes_per_bucket), shuffle_partitions)
    group_size = 1 if buckets <= max_fanout else math.isqrt(buckets)
    # Sort so that a retried task produces the same blocks.
    packed = map_blocks(
        texts.sortWithinPartitions("doc_id", "base"),
        f"{_PACKED_SCHEMA}, members binary",
        partial(_pack_block, k=k, buckets=buckets, group_size=group_size),
    )
    if group_size > 1:
        bucket_groups = packed.repartitionById(
            math.ceil(buckets / group_size), "bucket"
        )
        packed = bucket_groups.mapInArrow(
            partial(_repack_by_bucket, group_size=group_size), _PACKED_SCHEMA
        )
    by_bucket = group_by_partition(packed.drop("members"), "bucket", buckets)
    schema = ", ".join(
        [*(f"{name} long" for name in _POSITION_COLUMNS), "is_echo boolean"]
    )
    duplicates = store(by_bucket.applyInArrow(_match_bucket, schema))

    # A block-local duplicate (`is_echo`) points to the first occurrence in its own block, which may
    # itself be a duplicate of an occurrence in another block.
    cross_block_dups = duplicates.filter("NOT is_echo").select(*_POSITION_COLUMNS)
    local_dups = duplicates.filter("is_echo")
    source_lookup = cross_block_dups.toDF(
        "source_id", "source_position", "first_id", "first_position"
    )
    source_lookup = prefilter_by_bitmap(source_lookup, local_dups, "source_id")
    resolved = local_dups.join(
        source_lookup, ["source_id", "source_position"], "left"
    ).select(
        "doc_id",
        "position",
        coalesce("first_id", "source_id"),
        coalesce("first_position", "source_position"),
    )
    return cross_block_dups.union(resolved).filter(col("source_id") < col("doc_id"))


def _pack_block(
    block: pa.RecordBatch, k: int, buckets: int, group_size: int
) -> pa.RecordBatch:
    """Pack a block's first k-mer occurrences by bucket group, with local duplicates in `echoes`."""
    words = Words(block["text"])
    starts = words.window_starts(k)
    word_hashes = words.hashes()
    kmers = RollingHash(word_hashes).of(starts, k)
    bucket_ids = (
        splitmix64_finalize(RollingHash(splitmix64_finalize(word_hashes)).of(starts, k))
        % buckets
    ).astype(np.int32)
    row_idx = words.text_of[starts]
    doc_ids = block["doc_id"].to_numpy()[row_idx]
    positions = starts + (block["base"].to_numpy() - words.bounds[:-1])[row_idx]

    first_occurrence = _first_occurrence_indices(
        kmers + splitmix64_finalize(bucket_ids)
    )
    is_first = first_occurrence == np.arange(len(kmers))
    first_idx, local_dups = np.flatnonzero(is_first), np.flatnonzero(~is_first)
    first_idx = first_idx[
        np.argsort(
            bucket_ids[first_idx].astype(np.min_scalar_type(buckets)), kind="stable"
        )
    ]
    group_ids, counts = np.unique(
        bucket_ids[first_idx] // group_size, return_counts=True
    )
    members = (bucket_ids[first_idx] % group_size).astype(_MEMBER_DTYPE)
    source_idx = first_occurrence[local_dups]
    high_entropy = _records(
        _HIGH_ENTROPY_DTYPE, kmers[first_idx], positions[first_idx] & 0xFFFF
    )
    low_entropy = _records(
        _LOW_ENTROPY_DTYPE, doc_ids[first_idx], positions[first_idx] >> 16
    )
    local_dups = _records(
        _REPEAT_DTYPE,
        *(
            column[idx]
            for idx in (local_dups, source_idx)
            for column in (doc_ids, positions)
        ),
    )
    # Local duplicates pass through the buckets unchanged, so distribute them evenly, not by k-mer.
    dup_offsets = np.linspace(0, len(local_dups), len(group_ids) + 1).astype(np.int64)
    return pa.record_batch(
        {
            "bucket": group_ids,
            "noisy": split_at_offsets(high_entropy, sizes_to_offsets(counts)).cast(
                pa.binary()
            ),
            "steady": split_at_offsets(low_entropy, sizes_to_offsets(counts)).cast(
                pa.binary()
            ),
            "echoes": split_at_offsets(local_dups, dup_offsets).cast(pa.binary()),
            "members": split_at_offsets(members, sizes_to_offsets(counts)).cast(
                pa.binary()
            ),
        }
    )


def _repack_by_bucket(
    batches: Iterator[pa.RecordBatch], group_size: int
) -> Iterator[pa.RecordBatch]:
    """Repack one bucket group's rows by bucket. Bucket assignment is independent of row order."""
    for batch in batches:
        high_entropy, low_entropy, local_dups = _unpack_records(pa.table(batch))
        members = to_byte_buffer(batch["members"])[0].view(_MEMBER_DTYPE)
        dup_members = (splitmix64_finalize(local_dups["doc_id"]) % group_size).astype(
            _MEMBER_DTYPE
        )
        first_bucket = batch["bucket"][0].as_py() * group_size
        repacked = {
            "bucket": np.arange(
                first_bucket, first_bucket + group_size, dtype=np.int32
            ),
            "noisy": _split_by_member(high_entropy, members, group_size),
            "steady": _split_by_member(low_entropy, members, group_size),
            "echoes": _split_by_member(local_dups, dup_members, group_size),
        }
        yield pa.record_batch(repacked).take(np.union1d(members, dup_members))


def _split_by_member(
    records: np.ndarray, members: np.ndarray, group_size: int
) -> pa.Array:
    counts = np.bincount(members, minlength=group_size)
    return split_at_offsets(
        records[np.argsort(members, kind="stable")], sizes_to_offsets(counts)
    ).cast(pa.binary())


def _unpack_records(packed: pa.Table) -> list[np.ndarray]:
    dtypes = {
        "noisy": _HIGH_ENTROPY_DTYPE,
        "steady": _LOW_ENTROPY_DTYPE,
        "echoes": _REPEAT_DTYPE,
    }
    return [
        to_byte_buffer(packed[name].combine_chunks())[0].view(dtype)
        for name, dtype in dtypes.items()
    ]


def _match_bucket(packed: pa.Table) -> pa.Table:
    """Map each duplicate k-mer in a bucket to its first occurrence."""
    high_entropy, low_entropy, local_dups = _unpack_records(packed)
    kmer_ids = _first_occurrence_indices(np.ascontiguousarray(high_entropy["kmer"]))
    repeated_idx = np.flatnonzero(np.bincount(kmer_ids)[kmer_ids] > 1)
    doc_ids = low_entropy["doc_id"][repeated_idx]
    positions = (
        low_entropy["high"][repeated_idx] << 16 | high_entropy["low"][repeated_idx]
    )
    order = np.lexsort((positions, doc_ids))
    source_idx = order[_first_occurrence_indices(kmer_ids[repeated_idx[order]])]
    dup_idx, source_idx = order[source_idx != order], source_idx[source_idx != order]
    cross_block_dups = _records(
        _REPEAT_DTYPE,
        *(
            column[idx]
            for idx in (dup_idx, source_idx)
            for column in (doc_ids, positions)
        ),
    )
    duplicates = {
        name: np.concatenate([cross_block_dups[name], local_dups[name]])
        for name in _POSITION_COLUMNS
    }
    return pa.table(
        duplicates
        | {
            "is_echo": np.repeat(
                [False, True], [len(cross_block_dups), len(local_dups)]
            )
        }
    )


def _first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each element's value."""
    order = np.argsort(values)
    sorted_values = values[order]
    first_occurrence = np.empty_like(order)
    run_starts = np.flatnonzero(np.diff(sorted_values, prepend=~sorted_values[:1]))
    first_occurrence[order] = np.repeat(
        np.minimum.reduceat(order, run_starts), np.diff(run_starts, append=len(order))
    )
    return first_occurrence


def _records(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns):
        records[name] = column
    return records
