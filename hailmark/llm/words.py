"""Vectorized word tokenization and hashing for batches of texts, avoiding per-word Python loops."""

import re
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text a task processes at a time, unless a single text is longer. The working arrays use
# 20 times as much memory.
BLOCK_BYTES = 2 * 2**20

_SPACE = ord(" ")
# Any odd number with well-mixed bits works; this is 2^64 divided by the golden ratio.
_HASH_BASE = 0x9E3779B97F4A7C15


def byte_class(pattern: bytes) -> np.ndarray:
    """Build a boolean lookup table of which of the 256 byte values match the regex."""
    return np.array(
        [re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)]
    )


NOT_WHITE_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of about `block_bytes` each, without splitting any text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    block_ids = (np.cumsum(sizes) - sizes) // block_bytes
    block_starts = np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*block_starts, len(texts)]))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings, and their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `data` into a zero-copy Arrow binary array. Offsets count elements, not bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets * data.itemsize),
        pa.py_buffer(data.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def hash_byte_strings(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each byte string."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, np.asarray(values)), np.uint64)


def merge_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open ranges into sorted, disjoint ranges."""
    starts, stops = np.sort(starts), np.sort(stops)
    gaps = np.flatnonzero(starts[1:] > stops[:-1])
    return np.concatenate([starts[:1], starts[gaps + 1]]), np.concatenate(
        [stops[gaps], stops[-1:]]
    )


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every output bit depends on all 64 input bits."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class Words:
    """Texts tokenized into words (maximal runs of `word_bytes`), indexed across the whole batch.

    `data` holds the texts in UTF-8, each followed by a line feed and starting at its entry in
    `text_offsets`. Word i is `data[starts[i]:stops[i]]`, and text t contains the words from
    `bounds[t]` up to, but not including, `bounds[t + 1]`.
    """

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray = NOT_WHITE_SPACE):
        data, offsets = to_byte_buffer(texts)
        self.data = np.insert(data, offsets[1:], ord("\n"))
        self.text_offsets = offsets + np.arange(len(offsets))
        self._in_word = word_bytes[self.data]
        word_boundaries = np.flatnonzero(np.diff(self._in_word, prepend=False))
        self.starts = word_boundaries[::2]
        self.stops = word_boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def spaced(self) -> np.ndarray:
        """The bytes of all words, each followed by a single space."""
        mask = self._in_word.copy()
        mask[self.stops] = True
        spaced = self.data[mask]
        spaced[self.spaced_offsets[1:] - 1] = _SPACE
        return spaced

    @cached_property
    def spaced_offsets(self) -> np.ndarray:
        """The start offset of each word in `spaced`."""
        return sizes_to_offsets(self.stops - self.starts + 1)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return split_at_offsets(self.spaced, self.spaced_offsets).dictionary_encode()

    @property
    def ids(self) -> np.ndarray:
        """Dictionary-encoded word IDs. Each distinct word has its own ID within this batch."""
        return self._encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across tasks."""
        return hash_byte_strings(self._encoded.dictionary)[self.ids]

    def code_points(self) -> np.ndarray:
        """Return the length of each word in Unicode code points."""
        spaced_words = split_at_offsets(self.spaced, self.spaced_offsets).view(
            pa.large_string()
        )
        return pc.utf8_length(spaced_words).to_numpy() - 1

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of `length` words that fits within one text."""
        return np.flatnonzero(
            np.arange(len(self)) + length <= self.bounds[1:][self.text_of]
        )

    def phrase(self, start: int, stop: int) -> bytes:
        """Return the words in the non-empty range [start, stop), joined by single spaces."""
        return self.spaced[
            self.spaced_offsets[start] : self.spaced_offsets[stop] - 1
        ].tobytes()

    def phrase_hashes(
        self, starts: np.ndarray, stops: np.ndarray, seed: int = 0
    ) -> np.ndarray:
        """Return the XXH64 hash of the `phrase` for each (start, stop) pair."""
        spaced = self.spaced.tobytes()
        digest = xxhash.xxh64_intdigest
        ranges = zip(
            self.spaced_offsets[starts].data, (self.spaced_offsets[stops] - 1).data
        )
        return np.array(
            [digest(spaced[start:stop], seed) for start, stop in ranges], "<u8"
        )

    def total_by_text(
        self, word_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the given words per text, or sum their `weights` if provided."""
        return np.bincount(
            self.text_of[word_indices], weights, len(self.counts)
        ).astype(np.int64)


class RollingHash:
    """Polynomial rolling hash modulo 2^64 that hashes a window of any length in constant time."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._powers(_HASH_BASE, len(values)), out=self._sums[1:])
        self._inverses = self._powers(pow(_HASH_BASE, -1, 2**64), len(values))

    @staticmethod
    def _powers(base: int, count: int) -> np.ndarray:
        return np.cumprod(np.full(count, base, np.uint64))

    def of(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return the hash of the window of `length` values at each index in `starts`."""
        return (self._sums[starts + length] - self._sums[starts]) * self._inverses[
            starts
        ]
