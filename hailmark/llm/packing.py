"""Pack tokenized documents into full training sequences with balanced compute cost.

With attention masked to each document, a piece of n tokens costs a * n + b * n^2, and the most
expensive sequence is the bottleneck of a training step. Pieces are therefore assigned greedily,
longest first, to the lowest-cost sequence with enough remaining capacity.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from heapq import heapify, heappop, heappush
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from hailmark.llm.frames import (
    group_by_partition,
    map_blocks,
    estimate_partition_count,
    broadcast_helper,
    text_of,
)
from hailmark.llm.vocabulary import Vocabulary
from hailmark.llm.words import to_byte_buffer, split_at_offsets, sizes_to_offsets

SEQUENCE_TOKENS = 4096

# Target text size of a pool, a group of pieces packed together. Each pool needs less than one
# sequence of padding.
TEXT_BYTES_PER_POOL = 8 * 2**20

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECES_SCHEMA = "doc_id long, copy long, doc_tokens long, start long, token_ids binary"
_PACKED_SCHEMA = """
    doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,
    token_ids binary
"""


@dataclass(frozen=True)
class AttentionCost:
    """Cost model for one piece, in units of one token's pass through the dense layers.

    A layer of width d takes 24 d^2 operations per token and, with causal attention, 2 d n^2 per
    piece. The default is their ratio at d = 1024.
    """

    per_token: float = 1.0
    per_token_pair: float = 1 / (12 * 1024)

    def __call__(self, tokens):
        return self.per_token * tokens + self.per_token_pair * tokens * tokens


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    cost_model: AttentionCost = AttentionCost(),
    bytes_per_pool: int = TEXT_BYTES_PER_POOL,
) -> DataFrame:
    """Pack documents into sequences of at most `capacity` tokens, returning one row per piece.

    Each `text` is tokenized in full and terminated with `end_id`, giving `doc_tokens` tokens. A
    piece holds `length` of them from `start`, stored in `token_ids` as little-endian 32-bit
    integers. Pieces are laid out contiguously, each at `offset` in `sequence_id`, and the `cost`
    column holds their estimated compute cost. A document is split only if it is longer than a
    sequence, or to fill the gaps left at the end of packing.

    Pieces are hash-partitioned into pools, so pools are evenly sized and mix all sources. A null or
    empty text produces only `end_id`. Every row is packed, including duplicates and rows with a
    null id. Ties are broken by document id and by lowest sequence index. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    vocabulary = broadcast_helper(docs, Vocabulary(tokenizer_path))
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_of().alias("text")
    )
    n_pools = estimate_partition_count(texts, bytes_per_pool)
    pool_id = pmod(
        xxhash64("doc_id", "copy", "doc_tokens", "start"), lit(n_pools)
    ).cast("int")
    tokenize = partial(
        _tokenize, vocabulary=vocabulary, end_id=end_id, capacity=capacity
    )
    pieces = map_blocks(_with_copy_numbers(texts), _PIECES_SCHEMA, tokenize).withColumn(
        "pool", pool_id
    )
    return (
        group_by_partition(pieces, "pool", n_pools)
        .applyInArrow(
            lambda pool: _pack_pool(pool, capacity, cost_model), _PACKED_SCHEMA
        )
        .withColumn("cost", cost_model(col("length")))
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its `token_ids` and piece boundaries, for a data loader."""
    piece = struct("offset", "doc_id", "length", "token_ids")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sum("cost").alias("cost"),
        sort_array(collect_list(piece)).alias("pieces"),
    )
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return sequences.withColumns(
        {
            "doc_ids": col("pieces.doc_id"),
            "lengths": col("pieces.length"),
            "token_ids": token_ids,
        }
    ).drop("pieces")


def assign_by_cost(
    lengths: Sequence[int], capacity: int, cost_model: AttentionCost
) -> list[tuple[int, int, int, int, int]]:
    """Bin-pack pieces into the minimum number of sequences. `lengths` must be in descending order.

    Returns (piece, start within piece, length, sequence, offset) tuples. Pieces that do not fit are
    deferred until all smaller ones are assigned, then split to fill the largest gaps.
    """
    sequences = range(-(-sum(lengths) // capacity))
    costs = [0.0] * len(sequences)
    used = [0] * len(sequences)
    assignments = []
    deferred = []

    def assign_piece(piece: int, start: int, length: int, sequence: int) -> None:
        assignments.append((piece, start, length, sequence, used[sequence]))
        used[sequence] += length
        costs[sequence] += cost_model(length)
        heappush(usage_heap, (used[sequence], sequence))

    # Lengths are descending, so a sequence that fits one piece stays eligible until assigned one.
    usage_heap, cost_heap = [(0, sequence) for sequence in sequences], []
    for piece, length in enumerate(lengths):
        while usage_heap and usage_heap[0][0] + length <= capacity:
            _, sequence = heappop(usage_heap)
            heappush(cost_heap, (costs[sequence], sequence))
        if cost_heap:
            assign_piece(piece, 0, length, heappop(cost_heap)[1])
        else:
            deferred.append(piece)

    usage_heap = list(zip(used, sequences))
    heapify(usage_heap)
    for piece in deferred:
        start = 0
        while start < lengths[piece]:
            n_used, sequence = heappop(usage_heap)
            length = min(lengths[piece] - start, capacity - n_used)
            assign_piece(piece, start, length, sequence)
            start += length
    return assignments


def _with_copy_numbers(texts: DataFrame) -> DataFrame:
    """Add a `copy` salt column so that rows with the same id do not all hash to one pool.

    Rows are sorted before numbering to make the salt deterministic. A retried task may receive its
    rows in a different order, and would drop or duplicate pieces if it sent them to other pools.
    """
    if texts.groupBy("doc_id").count().filter(col("count") > 1).count() == 0:
        return texts.withColumn("copy", lit(0).cast("long"))
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    return sorted_texts.withColumn("copy", monotonically_increasing_id())


def _tokenize(
    block: pa.RecordBatch, vocabulary: Broadcast, end_id: int, capacity: int
) -> pa.RecordBatch:
    """Tokenize a batch of documents and split them into pieces of at most `capacity` tokens."""

    def encode(chunk: str) -> bytes:
        ids = vocabulary.value.encode(chunk)
        return pack(f"<{len(ids)}I", *ids)

    chunks, chunk_offsets = vocabulary.value.map_chunks(
        block["text"], encode, pa.binary()
    )
    data, byte_offsets = to_byte_buffer(chunks)
    bounds = byte_offsets[chunk_offsets] // _TOKEN_ID_DTYPE.itemsize
    ids = np.insert(data.view(_TOKEN_ID_DTYPE), bounds[1:], end_id)
    token_counts = np.diff(bounds) + 1
    piece_counts = -(-token_counts // capacity)
    doc_idx = np.repeat(np.arange(len(block)), piece_counts)
    starts = (
        np.arange(len(doc_idx)) - sizes_to_offsets(piece_counts)[doc_idx]
    ) * capacity
    piece_offsets = np.append(
        sizes_to_offsets(token_counts)[doc_idx] + starts, len(ids)
    )
    return pa.record_batch(
        {
            "doc_id": block["doc_id"].take(doc_idx),
            "copy": block["copy"].take(doc_idx),
            "doc_tokens": token_counts[doc_idx],
            "start": starts,
            "token_ids": split_at_offsets(ids, piece_offsets).cast(pa.binary()),
        }
    )


def _pack_pool(pieces: pa.Table, capacity: int, cost_model: AttentionCost) -> pa.Table:
    sizes = np.minimum(
        pieces["doc_tokens"].to_numpy() - pieces["start"].to_numpy(), capacity
    )
    tiebreakers = [
        (name, "ascending") for name in ("doc_id", "start", "doc_tokens", "token_ids")
    ]
    pieces = pieces.append_column("size", [sizes]).sort_by(
        [("size", "descending"), *tiebreakers]
    )
    assignments = sorted(
        assign_by_cost(pieces["size"].to_pylist(), capacity, cost_model)
    )
    piece_idx, start, length, sequence_idx, offset = np.array(
        assignments, np.int64
    ).T.copy()
    ids = to_byte_buffer(pieces["token_ids"].combine_chunks())[0].view(_TOKEN_ID_DTYPE)
    return pa.table(
        {
            "doc_id": pieces["doc_id"].take(piece_idx),
            "start": pieces["start"].to_numpy()[piece_idx] + start,
            "length": length,
            "doc_tokens": pieces["doc_tokens"].take(piece_idx),
            "sequence_id": (pieces["pool"][0].as_py() << 32) + sequence_idx,
            "offset": offset,
            "token_ids": split_at_offsets(ids, sizes_to_offsets(length)).cast(
                pa.binary()
            ),
        }
    )
