"""Benchmark contamination detection using an Aho-Corasick automaton and a single corpus scan.

Each benchmark item is indexed once, as non-overlapping chunks of half a window, rather than as
every sliding window. Every window contains a complete chunk, so there are no false negatives. The
words around each chunk match are then checked to determine exactly which windows occur.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache, cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    explode,
    lit,
    pmod,
    size,
    xxhash64,
)

from hailmark.llm.frames import (
    annotate,
    estimate_partition_count,
    broadcast_helper,
    store,
    text_of,
)
from hailmark.llm.words import Words, byte_class, merge_ranges, sizes_to_offsets

WINDOW_WORDS = 10

# Benchmark text per automaton. Each Python worker needs about 35 times this much memory for it.
BYTES_PER_AUTOMATON = 8 * 2**20

# Digits, a-z and all non-ASCII bytes.
WORD_BYTES = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")

_SPANS_SCHEMA = (
    "array<struct<first_word: long, n_words: long, start: long, stop: long>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    bytes_per_automaton: int = BYTES_PER_AUTOMATON,
) -> DataFrame:
    """Annotate `docs` with the spans anywhere in `text` that share a word window with a benchmark.

    `benchmark` has `item_id` and the text `fields`, such as a question and an answer. A-Z are
    lowercased, and text is tokenized on ASCII punctuation and whitespace. A field with at least one
    word but fewer than `window` counts as a single window.

    These columns are added, replacing any with the same name:

    - `n_words`, `n_hit`: the total word count and the number of words inside a matched window.
    - `hit_spans`: contiguous runs of matched words, with character offsets into the original text.
    - `hit_items`: the distinct ids of the matched items, as sorted strings.
    - `contaminated`: whether any word matched.

    A benchmark larger than `bytes_per_automaton` is sharded across several automata, with one pass
    each and the same result. Null texts have no words. Items with a null id still match but are
    omitted from `hit_items`. Rows are scanned independently, so document ids and duplicate rows do
    not affect matching.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    texts = explode(array([text_of(field) for field in fields])).alias("text")
    items = benchmark.select(
        col("item_id").cast("string").alias("item_id"), texts
    ).distinct()
    num_shards = estimate_partition_count(items, bytes_per_automaton)
    annotated = docs.withColumns(
        {
            "hit_spans": array().cast(_SPANS_SCHEMA),
            "hit_items": array().cast("array<string>"),
        }
    )
    for shard in range(num_shards):
        shard_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        )
        annotated = _scan(
            store(annotated) if shard else annotated,
            _Scanner(shard_items.toArrow(), window),
        )
    hit_count = aggregate(
        "hit_spans.n_words", lit(0).cast("long"), lambda acc, x: acc + x
    )
    return annotated.withColumns(
        {"n_hit": hit_count, "contaminated": size("hit_spans") > 0}
    )


def _scan(docs: DataFrame, scanner: "_Scanner") -> DataFrame:
    broadcast_scanner = broadcast_helper(docs, scanner)
    schema = f"n_words long, hit_spans {_SPANS_SCHEMA}, hit_items array<string>"
    previous_hits = col("hit_spans"), col("hit_items")
    return annotate(
        docs,
        schema,
        lambda *columns: broadcast_scanner.value.scan(*columns),
        *previous_hits,
    )


def _normalise_texts(texts: pa.Array) -> tuple[Words, str]:
    """Return the lowercased words and a space-delimited string of them, one character per byte."""
    words = Words(pc.ascii_lower(texts), WORD_BYTES)
    return words, " " + words.spaced.tobytes().decode("latin-1")


class _WindowIndex:
    """Index of benchmark windows sorted by hash, used to verify candidate matches."""

    def __init__(self, ids: Sequence[str | None], words: Words, window: int):
        is_short = (words.counts > 0) & (words.counts < window)
        starts = np.concatenate(
            [words.window_starts(window), words.bounds[:-1][is_short]]
        )
        stops = starts + np.minimum(words.counts, window)[words.text_of[starts]]
        hashes = words.phrase_hashes(starts, stops)
        order = np.argsort(hashes)
        self._ids = ids
        self._words = words
        self._hashes = hashes[order]
        self._ranges = np.column_stack([starts, stops])[order]

    def among(self, words: Words, ranges: np.ndarray) -> Iterator[tuple[int, int, set]]:
        """Yield (start, stop, item ids) for the `ranges` of `words` matching an indexed window."""
        hashes = words.phrase_hashes(*ranges.T)
        lows, highs = (
            np.searchsorted(self._hashes, hashes, side) for side in ("left", "right")
        )
        lookup_item_ids = cache(self._items_with)
        for start, stop, low, high in np.column_stack([ranges, lows, highs])[
            lows < highs
        ].tolist():
            if ids := lookup_item_ids(words.phrase(start, stop), low, high):
                yield start, stop, ids

    def _items_with(self, phrase: bytes, low: int, high: int) -> set:
        return {
            self._ids[self._words.text_of[start]]
            for start, stop in self._ranges[low:high].tolist()
            if self._words.phrase(start, stop) == phrase
        }


class _Scanner:
    """Benchmark matcher, broadcast as raw items. Each Python worker builds the automaton once."""

    def __init__(self, items: pa.Table, window: int):
        self._ids = items["item_id"].to_pylist()
        self._texts = items["text"].to_pylist()
        self._window = window
        self._piece = (window + 1) // 2

    @cached_property
    def _index(self) -> tuple[ahocorasick.Automaton, _WindowIndex]:
        """Build the automaton (chunk to word count) and window index. A short item is one chunk."""
        words, joined_text = _normalise_texts(pa.array(self._texts, pa.string()))
        window_index = _WindowIndex(self._ids, words, self._window)
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        offsets = words.spaced_offsets
        for word_offset, word_count in zip(
            words.bounds.tolist(), words.counts.tolist()
        ):
            chunk_size = (
                self._piece if word_count >= self._window else max(word_count, 1)
            )
            for start in range(
                word_offset, word_offset + word_count - chunk_size + 1, chunk_size
            ):
                automaton.add_word(
                    joined_text[offsets[start] : offsets[start + chunk_size] + 1],
                    chunk_size,
                )
        automaton.make_automaton()
        return automaton, window_index

    def scan(
        self, texts: pa.Array, spans: pa.Array, items: pa.Array
    ) -> dict[str, Sequence]:
        """Scan `texts` and merge the matches into the `spans` and `items` from previous passes."""
        words, joined_text = _normalise_texts(texts)
        spans, items = spans.to_pylist(), items.to_pylist()
        for row, matches in self._matches_by_text(words, joined_text).items():
            word_offset = words.bounds[row]
            ranges = [(start, stop) for start, stop, _ in matches]
            ranges += [
                (
                    word_offset + span["first_word"],
                    word_offset + span["first_word"] + span["n_words"],
                )
                for span in spans[row]
            ]
            spans[row] = _to_original_spans(
                words, row, *merge_ranges(*np.array(ranges).T)
            )
            items[row] = sorted(
                set(items[row]).union(*(ids for *_, ids in matches)) - {None}
            )
        return {"n_words": words.counts, "hit_spans": spans, "hit_items": items}

    def _matches_by_text(
        self, words: Words, joined_text: str
    ) -> dict[int, list[tuple[int, int, set]]]:
        """Return the word range and item ids of every matched window, keyed by text index."""
        automaton, window_index = self._index
        matches_by_text = defaultdict(list)
        chunk_matches = list(automaton.iter(joined_text)) if len(automaton) else []
        if chunk_matches:
            end_offsets, lengths = np.array(chunk_matches).T
            candidates = self._around(
                words, np.searchsorted(words.spaced_offsets, end_offsets), lengths
            )
            for start, stop, ids in window_index.among(words, candidates):
                matches_by_text[words.text_of[start]].append((start, stop, ids))
        return matches_by_text

    def _around(
        self, words: Words, stops: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return candidate ranges: each matched chunk and the windows that contain it.

        The chunk itself may be a whole short item. Ranges that cross a text boundary are dropped.
        """
        shifts = np.arange(self._piece, self._window + 1)
        starts = np.unique(stops[lengths == self._piece, None] - shifts)
        ranges = np.hstack(
            [[stops - lengths, stops], [starts, starts + self._window]]
        ).T
        ranges = ranges[(ranges[:, 0] >= 0) & (ranges[:, 1] <= len(words))]
        return ranges[words.text_of[ranges[:, 0]] == words.text_of[ranges[:, 1] - 1]]


def _to_original_spans(
    words: Words, row: int, starts: np.ndarray, stops: np.ndarray
) -> list[dict]:
    byte_start, byte_stop = words.text_offsets[row : row + 2]
    char_offsets = sizes_to_offsets(words.data[byte_start:byte_stop] & 0xC0 != 0x80)
    return [
        {
            "first_word": start - words.bounds[row],
            "n_words": stop - start,
            "start": char_offsets[words.starts[start] - byte_start],
            "stop": char_offsets[words.stops[stop - 1] - byte_start],
        }
        for start, stop in zip(starts, stops)
    ]
