"""Exact substring deduplication across documents, using a compacted de Bruijn graph.

Each k-mer (k consecutive words) is an edge from the node of its first k - 1 words to the node of
its last k - 1, and each document is a walk along these edges. An edge is identified by its source
coordinates, the document and position of its first occurrence, so edge p of a source connects its
nodes p and p + 1.

1. `kmers.repeated_kmers` finds the edges that are repeated in later documents.
2. `_build_walks` groups each document's consecutive edges from the same source into walks.
3. The graph branches at the nodes where a walk enters or leaves a source. `_build_unitigs` compacts
   the repeated non-branching path between consecutive junctions into a unitig.
4. `_collect_unitig_words` reads the words of each unitig at its source coordinates. Unitigs do not
   overlap, so a source is read once even if a third of the corpus quotes parts of it.
5. `_build_candidate_matches` joins each walk to its unitigs, and `_remove_verified_matches` removes
   the passage if its words match the source.
"""

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    dense_rank,
    element_at,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    sha2,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    stack,
    struct,
    unhex,
    when,
    xxhash64,
)

from hailmark.llm.frames import (
    annotate,
    prefilter_by_bitmap,
    deterministic_salt,
    salted_join,
    store,
    text_of,
)
from hailmark.llm.kmers import TEXT_BYTES_PER_BUCKET, repeated_kmers
from hailmark.llm.words import Words, merge_ranges

WINDOW_WORDS = 13

# To limit skew, a heavily quoted source is replicated to one task per this many walks.
WALKS_PER_TASK = 50_000

# A position is a text's `base` plus a word index stored in this many low bits.
_WORD_BITS = 31
_SOURCE_KEYS = ["source_id", "source_base"]
_PATH_KEYS = [*_SOURCE_KEYS, "head", "tail"]
_RESULT_SCHEMA = """
    text string, n_words long, n_removed long,
    removed array<struct<start: long, n_words: long, source_id: long, source_start: long>>
"""


def remove_repeated_passages(
    docs: DataFrame,
    k: int = WINDOW_WORDS,
    bytes_per_bucket: int = TEXT_BYTES_PER_BUCKET,
) -> DataFrame:
    """Remove every run of `k` words that also occurs in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared exactly, always against the original input.
    `text` keeps its formatting around removed passages, and is unchanged (even if null) when
    nothing is removed. `n_words` is the original word count and `n_removed` the number of words
    removed. `removed` lists the passages, which may overlap, each with its start index, its length
    and the location of its first occurrence.

    All rows and columns are returned, and existing columns with these names are overwritten.
    Repeats within a document are kept. Rows that share an id are not deduplicated against each
    other, and rows with a null id are neither modified nor used as sources.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    keyed_docs = _with_base_offset(docs)
    texts = keyed_docs.filter("doc_id IS NOT NULL").select(
        "doc_id", "base", text_of().alias("text")
    )
    walks = store(
        _select_covering_walks(
            _build_walks(repeated_kmers(texts, k, bytes_per_bucket)), k
        )
    )
    unitigs = store(_build_unitigs(walks))
    candidates = store(
        _build_candidate_matches(
            walks, unitigs, _collect_unitig_words(unitigs, texts, k), k
        )
    )

    result_cols = ["n_words", "n_removed", "removed"]
    keyed_docs = keyed_docs.join(candidates, ["doc_id", "base"], "left")
    keyed_docs = keyed_docs.withColumn("was_null", col("text").isNull())
    deduplicated = annotate(
        keyed_docs, _RESULT_SCHEMA, _remove_verified_matches, col("claims")
    )
    row = col("row").withField("text", when(~col("was_null"), col("text")))
    input_cols = [
        row[name].alias(name)
        for name in docs.columns
        if name.lower() not in result_cols
    ]
    return deduplicated.select(*input_cols, *result_cols)


def _with_base_offset(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `base` and `text`, with the other columns packed into a `row` struct.

    `base` is 0 if the id identifies a single text. Otherwise it is derived from the text's hash.
    """
    payload = struct("*").withField("text", lit(""))
    df = docs.select(
        col("doc_id").cast("long").alias("doc_id"), "text", payload.alias("row")
    )
    text_hash = xxhash64(text_of())
    by_id = df.dropna(subset="doc_id").groupBy("doc_id")
    ambiguous_ids = store(
        by_id.agg((F.min(text_hash) != F.max(text_hash)).alias("ambiguous")).filter(
            "ambiguous"
        )
    )
    if ambiguous_ids.isEmpty():
        df = df.withColumn("ambiguous", lit(False))
    else:
        df = df.join(ambiguous_ids, "doc_id", "left")
    hash_offset = shiftleft(shiftrightunsigned(text_hash, _WORD_BITS + 2), _WORD_BITS)
    base = when(col("ambiguous") | col("doc_id").isNull(), hash_offset).otherwise(0)
    return df.select("doc_id", base.alias("base"), "text", "row")


def _build_walks(edges: DataFrame) -> DataFrame:
    """Group edges into walks that begin at word `start` and follow a source from `head` to `tail`."""
    word_index, source_index = (
        col(name) % 2**_WORD_BITS for name in ("position", "source_position")
    )
    decoded_edges = edges.select(
        "doc_id",
        (col("position") - word_index).alias("base"),
        word_index.alias("word"),
        "source_id",
        (col("source_position") - source_index).alias("source_base"),
        (source_index - word_index).alias("shift"),
    )
    alignment_keys = [*_SOURCE_KEYS, "shift"]
    # Gaps and islands: word index minus rank is constant within a run of consecutive edges.
    rank = dense_rank().over(
        Window.partitionBy("doc_id", "base").orderBy(*alignment_keys, "word")
    )
    return (
        decoded_edges.withColumn("stretch", col("word") - rank)
        .groupBy("doc_id", "base", *alignment_keys, "stretch")
        .agg(F.min("word").alias("start"), F.max("word").alias("last"))
        .select(
            "doc_id",
            "base",
            "start",
            *_SOURCE_KEYS,
            (col("start") + col("shift")).alias("head"),
            (col("last") + col("shift") + 1).alias("tail"),
        )
    )


def _select_covering_walks(walks: DataFrame, k: int) -> DataFrame:
    """Keep at most two walks per k words of a text, without changing which words are covered.

    A text that loops on one edge, such as a single repeated word, starts a walk at every word.
    Walks that start within k words overlap, so the first and last in each bucket are sufficient.
    """
    bucket_window = Window.partitionBy("doc_id", "base", floor(col("start") / k))
    is_needed = col("start").isin(
        F.min("start").over(bucket_window), F.max("start").over(bucket_window)
    )
    return (
        walks.withColumn("is_needed", is_needed).filter("is_needed").drop("is_needed")
    )


def _build_unitigs(walks: DataFrame) -> DataFrame:
    """Return the maximal repeated paths from `head` to `tail` that no walk enters or leaves midway.

    `salts` is the number of tasks across which the walks of the path's source are distributed.
    """
    endpoints = walks.select(
        *_SOURCE_KEYS,
        stack(lit(2), "head", lit(1), "tail", lit(-1)).alias("node", "entering"),
    )
    node_window = Window.partitionBy(_SOURCE_KEYS).orderBy("node")
    total_walks = F.sum("turns").over(Window.partitionBy(_SOURCE_KEYS)) / 2
    junctions = (
        endpoints.groupBy(*_SOURCE_KEYS, "node")
        .agg(F.sum("entering").alias("entering"), count("*").alias("turns"))
        .withColumns(
            {
                "rank": row_number().over(node_window),
                "walks": F.sum("entering").over(node_window),
            }
        )
        .withColumn("salts", ceil(total_walks / WALKS_PER_TASK))
    )
    heads = junctions.filter(col("walks") > 0).select(
        *_SOURCE_KEYS, "rank", "node", "salts"
    )
    tails = junctions.select(*_SOURCE_KEYS, col("rank") - 1, "node").toDF(
        *_SOURCE_KEYS, "rank", "tail"
    )
    paths = heads.join(tails, [*_SOURCE_KEYS, "rank"]).withColumn(
        "unitig", row_number().over(node_window)
    )
    return paths.select(
        *_SOURCE_KEYS, col("node").alias("head"), "tail", "unitig", "salts"
    )


def _collect_unitig_words(unitigs: DataFrame, texts: DataFrame, k: int) -> DataFrame:
    """Collect the words of each source's unitigs in order: one per edge, plus the tail node's."""
    paths = sort_array(collect_list(array("head", "tail"))).alias("paths")
    candidates = prefilter_by_bitmap(
        texts.toDF(*_SOURCE_KEYS, "text"), unitigs, "source_id"
    )
    sources = unitigs.groupBy(_SOURCE_KEYS).agg(paths, F.max("salts").alias("salts"))
    sources = sources.join(candidates, _SOURCE_KEYS)
    schema = "edge_words array<string>, tail_words array<string>"
    return annotate(
        sources, schema, partial(_extract_path_words, k=k), col("paths")
    ).drop("text", "paths")


def _extract_path_words(texts: pa.Array, paths: pa.Array, k: int) -> dict[str, list]:
    words = Words(texts)
    edge_words, tail_words = [], []
    for word_offset, row_paths in zip(words.bounds.tolist(), paths.to_pylist()):
        spans = [(word_offset + head, word_offset + tail) for head, tail in row_paths]
        edge_words.append([words.phrase(head, tail) for head, tail in spans])
        tail_words.append(
            [words.phrase(tail, tail + k - 1) if k > 1 else None for _, tail in spans]
        )
    return {"edge_words": edge_words, "tail_words": tail_words}


def _build_candidate_matches(
    walks: DataFrame, unitigs: DataFrame, unitig_words: DataFrame, k: int
) -> DataFrame:
    """Collect each text's walks, with the SHA-256 digest of each walk's source passage."""
    first_unitigs = unitigs.select(
        *_SOURCE_KEYS, "head", col("unitig").alias("first"), "salts"
    )
    last_unitigs = unitigs.select(*_SOURCE_KEYS, "tail", col("unitig").alias("last"))
    exploded_salts = explode(sequence(lit(0), col("salts") - 1))
    source_passage = concat_ws(
        " ",
        F.slice("edge_words", col("first"), col("last") - col("first") + 1),
        element_at("tail_words", col("last")),
    )
    path_digests = (
        walks.select(_PATH_KEYS)
        .distinct()
        .join(first_unitigs, [*_SOURCE_KEYS, "head"])
        .join(last_unitigs, [*_SOURCE_KEYS, "tail"])
        .withColumn("salt", pmod(xxhash64("head", "tail"), col("salts")))
        .join(unitig_words.withColumn("salt", exploded_salts), [*_SOURCE_KEYS, "salt"])
        .select(*_PATH_KEYS, unhex(sha2(source_passage, 256)).alias("digest"))
    )
    candidate = struct(
        "start",
        (col("tail") - col("head") + k - 1).alias("n_words"),
        "source_id",
        col("head").alias("source_start"),
        "digest",
    )
    by_text = salted_join(
        walks, path_digests, _PATH_KEYS, deterministic_salt("doc_id")
    ).groupBy("doc_id", "base")
    return by_text.agg(sort_array(collect_list(candidate)).alias("claims"))


def _remove_verified_matches(texts: pa.Array, claims: pa.Array) -> dict[str, list]:
    words = Words(texts)
    cleaned_texts = texts.cast(pa.binary()).to_pylist()
    n_removed = [0] * len(texts)
    removed = []
    for row, candidates in enumerate(claims.to_pylist()):
        word_offset = words.bounds[row]
        removed.append(
            [
                match
                for match in candidates or []
                if _matches_digest(match, words, word_offset)
            ]
        )
        if removed[row]:
            starts = word_offset + np.array([match["start"] for match in removed[row]])
            lengths = np.array([match["n_words"] for match in removed[row]])
            starts, stops = merge_ranges(starts, starts + lengths)
            n_removed[row] = int(np.sum(stops - starts))
            cleaned_texts[row] = _remove_word_ranges(words, row, starts, stops)
    return {
        "text": cleaned_texts,
        "n_words": words.counts,
        "n_removed": n_removed,
        "removed": removed,
    }


def _matches_digest(match: dict, words: Words, word_offset: int) -> bool:
    start = word_offset + match["start"]
    return (
        hashlib.sha256(words.phrase(start, start + match["n_words"])).digest()
        == match["digest"]
    )


def _remove_word_ranges(
    words: Words, row: int, starts: np.ndarray, stops: np.ndarray
) -> bytes:
    """Return the text without the given word ranges, keeping the whitespace after each range."""
    text_start = words.text_offsets[row]
    text_end = words.text_offsets[row + 1] - 1
    removal_starts = np.where(
        starts > words.bounds[row], words.stops[starts - 1], text_start
    )
    retained_spans = zip(
        [text_start, *words.stops[stops - 1]], [*removal_starts, text_end]
    )
    text = b"".join(words.data[start:stop] for start, stop in retained_spans)
    return text.lstrip() if removal_starts[0] == text_start else text
