"""Near-duplicate detection with SimHash (Charikar 2002; Manku, Jain and Das Sarma 2007)."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    spark_partition_id,
    struct,
    xxhash64,
)

from hailmark.llm.components import connected_components
from hailmark.llm.frames import (
    annotate,
    deterministic_salt,
    salted_aggregates,
    store,
    text_of,
)
from hailmark.llm.hamming import find_near_pairs
from hailmark.llm.words import Words

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def with_simhash(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return `docs` with a `simhash` column holding the signed 64-bit fingerprint of each `text`.

    A-Z are lowercased, words are split on ASCII whitespace, and each shingle's words are joined
    with spaces. A bit is set if it is set in more than half of the shingles' XXH64 hashes,
    duplicates included, so a tie gives 0. A text shorter than `shingle_words` is a single shingle.
    A null or blank text gets fingerprint 0.
    """
    return annotate(
        docs,
        "simhash long",
        partial(_compute_fingerprints, shingle_words=shingle_words),
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `simhash` and the near-duplicate group for each row of `docs`.

    Fingerprints within Hamming distance `max_distance` are linked, and each connected component is
    a group. `component_id` is the group's smallest `doc_id`. `is_first` marks its representative:
    the document with that id, with ties broken by the smallest `text_hash`.

    Fingerprints are deduplicated before the search, and all texts without words share one.
    Duplicate rows get identical results. Null ids sort last, so `component_id` is null only if no
    member has an id. Other columns are ignored.
    """
    fingerprints = with_simhash(docs.select("doc_id", "text"), shingle_words)
    # The salt is materialised, so it can safely use the partition id to spread identical rows.
    text_hash = xxhash64(text_of())
    salt = deterministic_salt("doc_id", spark_partition_id())
    fingerprints = store(
        fingerprints.select("doc_id", text_hash.alias("text_hash"), "simhash", salt)
    )
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    vertices = store(
        fingerprints.groupBy(col("simhash").alias("code")).agg(
            F.min(sort_key).alias("member"), collect_set("salt").alias("salts")
        )
    )
    components = connected_components(find_near_pairs(vertices, max_distance)).toDF(
        "code", "root"
    )
    vertices = vertices.join(components, "code", "left").withColumns(
        {"root": coalesce("root", "code"), "salt": deterministic_salt("code")}
    )
    representatives = salted_aggregates(
        vertices, ["root"], F.min("member").alias("first")
    )
    labels = vertices.join(representatives, ["root", "salt"]).select(
        col("code").alias("simhash"), explode("salts").alias("salt"), "first"
    )
    return fingerprints.join(labels, ["simhash", "salt"]).select(
        "doc_id",
        "text_hash",
        "simhash",
        col("first.doc_id").alias("component_id"),
        sort_key.eqNullSafe(col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group, with all its columns.

    Ties between rows with the same id and text are broken arbitrarily.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    keys_to_keep = groups.filter("is_first").select(
        concat_ws(" ", "doc_id", "text_hash").alias("key")
    )
    join_key = concat_ws(" ", "doc_id", xxhash64(text_of()))
    keyed_docs = docs.select(join_key.alias("key"), struct("*").alias("row"))
    return (
        keyed_docs.dropDuplicates(["key"])
        .join(store(keys_to_keep).distinct(), "key")
        .select("row.*")
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> dict[str, np.ndarray]:
    words = Words(pc.ascii_lower(texts))
    is_short = (words.counts > 0) & (words.counts < shingle_words)
    starts = np.concatenate(
        [words.window_starts(shingle_words), words.bounds[:-1][is_short]]
    )
    text_indices = words.text_of[starts]
    stops = np.minimum(starts + shingle_words, words.bounds[1:][text_indices])
    hashes = words.phrase_hashes(starts, stops, HASH_SEED)

    # A histogram of byte values takes an eighth of the work of counting each bit.
    n_shingles = np.bincount(text_indices, minlength=len(texts))[:, None]
    fingerprints = np.empty((len(texts), 8), np.uint8)
    for byte_index, byte_values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        byte_counts = np.bincount(
            text_indices * 256 + byte_values, minlength=len(texts) * 256
        )
        bit_counts = byte_counts.reshape(-1, 256) @ _BITS_OF_BYTE.astype(float)
        fingerprints[:, byte_index] = np.packbits(
            2 * bit_counts > n_shingles, axis=1, bitorder="little"
        )[:, 0]
    return {"simhash": fingerprints.view("<i8")[:, 0]}
