"""A tokenizer file in tasks, applied once to each distinct word and not to every occurrence."""

import os
from collections.abc import Callable
from functools import cached_property
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hailmark.llm.words import (
    byte_class,
    to_byte_buffer,
    split_at_offsets,
    hash_byte_strings,
)
from hailmark.runtime import SizeLimitError

# The file is broadcast, so executors need no copy of it.
MAX_TOKENIZER_BYTES = 64 * 2**20

# A worker remembers this much, about a million chunks, and then starts anew.
MAX_REMEMBERED_BYTES = 40 * 2**20

_BLANK = byte_class(rb"[ \n]")
_VISIBLE = byte_class(rb"[!-~]")
_LETTER = byte_class(rb"[A-Za-z]")
# ASCII punctuation, less what special tokens are made of.
_PUNCTUATION = byte_class(rb"[!-/:;=?@^`{}~]")
# The last byte but one of a character beyond ASCII that is certainly no white space.
_BEFORE_VISIBLE_END = byte_class(rb"[^\x00-\x81\x9A\xA0\xC2]")
# The first byte of an accented Latin or a Cyrillic letter, and the last of the exceptions: × and ÷,
# and İ, whose lower case ends in a mark.
_LETTER_LEAD = byte_class(rb"[\xC3-\xC9\xD0\xD1]")
_SIGN_END = byte_class(rb"[\x97\xB0\xB7]")

# Each byte in lower case, and a line feed as a space.
_CASE_FOLD_TABLE = bytes(range(256)).lower().replace(b"\n", b" ")
_FIRST_MARK_LEAD = 0xCC

# A text with all mixes of some kinds of characters, on which to try what a tokenizer ignores.
_PROBE_PARTS = (
    "a",
    "the",
    "I",
    "é",
    "12",
    "'s",
    ".",
    "#",
    "!?",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
)
_PROBE_TEXT = "".join(map("".join, product(_PROBE_PARTS, repeat=3)))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """The path of a tokenizer in `folder`, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class _ChunkCache:
    """Applies a function to chunks, and keeps its results in a third of the space of a dict."""

    def __init__(self, convert: Callable[[str], object], kind: pa.DataType):
        self._convert = convert
        self._chunks = pa.array([b""])
        self._values = pa.array([convert("")], kind)
        # Sorted hashes and the places of their chunks. The last entry ends every search.
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._places = np.zeros(1, np.int32)

    @property
    def nbytes(self) -> int:
        """The size of the chunks and their results."""
        return self._chunks.nbytes + self._values.nbytes

    def __call__(self, distinct: pa.Array) -> pa.Array:
        distinct, hashes = distinct.cast(pa.binary()), hash_byte_strings(distinct)
        slots = np.searchsorted(self._hashes, hashes)
        places = self._places[slots]
        new = np.flatnonzero(pc.not_equal(self._chunks.take(places), distinct))
        new = new[np.argsort(hashes[new])]
        places[new] = len(self._chunks) + np.arange(len(new))
        values = [
            self._convert(chunk.decode()) for chunk in distinct.take(new).to_pylist()
        ]
        self._values = pa.concat_arrays(
            [self._values, pa.array(values, self._values.type)]
        )
        self._chunks = pa.concat_arrays([self._chunks, distinct.take(new)])
        self._hashes = np.insert(self._hashes, slots[new], hashes[new])
        self._places = np.insert(self._places, slots[new], places[new])
        return self._values.take(places)


class Vocabulary:
    """A JSON file of the `tokenizers` library, without truncation or padding.

    Texts are cut into chunks where a word ends, as no token spans such a place, and what a chunk
    gives is remembered. A tokenizer for which that changes the ids gets whole texts as chunks. For
    one that ignores case and line breaks, chunks that differ only in those are one.
    """

    def __init__(self, path: str | Path):
        if Path(path).stat().st_size > MAX_TOKENIZER_BYTES:
            raise SizeLimitError(f"{path} has more than {MAX_TOKENIZER_BYTES:,} bytes")
        self.definition = Path(path).read_text(encoding="utf-8")
        self._memo: _ChunkCache | None = None

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The library's tokenizer, on one thread, as a task has one core."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, text: str) -> list[int]:
        """The library's ids for a text, with no special token added."""
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def map_chunks(
        self, texts: pa.Array, convert: Callable[[str], object], kind: pa.DataType
    ) -> tuple[pa.Array, np.ndarray]:
        """What `convert` makes of every chunk of the texts, and where each text's chunks start."""
        data, offsets = to_byte_buffer(texts)
        data = self._folded(data)
        cuts = _find_word_ends(data, offsets) if self._may_cut else np.unique(offsets)
        chunks = split_at_offsets(data, cuts).dictionary_encode()
        if self._memo is None or self._memo.nbytes > MAX_REMEMBERED_BYTES:
            self._memo = _ChunkCache(convert, kind)
        return self._memo(chunks.dictionary).take(chunks.indices), np.searchsorted(
            cuts, offsets
        )

    @cached_property
    def _special_strings(self) -> list[str]:
        return [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]

    @cached_property
    def _may_cut(self) -> bool:
        """Whether cutting leaves the ids alone."""
        probe = _PROBE_TEXT + "".join(
            f"a {token} a.  {token}.\n" for token in self._special_strings
        )
        data, offsets = to_byte_buffer(pa.array([probe]))
        chunks = split_at_offsets(data, _find_word_ends(data, offsets)).to_pylist()
        return [
            i for chunk in chunks for i in self.encode(chunk.decode())
        ] == self.encode(probe)

    @cached_property
    def _ignores_case(self) -> bool:
        return self.encode(_PROBE_TEXT.lower().replace("\n", " ")) == self.encode(
            _PROBE_TEXT
        )

    def _folded(self, data: np.ndarray) -> np.ndarray:
        """The bytes folded if that changes no id. Special tokens do mind the case."""
        if not self._ignores_case:
            return data
        folded = data.tobytes().translate(_CASE_FOLD_TABLE)
        if any(
            token.encode().translate(_CASE_FOLD_TABLE) in folded
            for token in self._special_strings
        ):
            return data
        # Some combining marks compose with a small letter but not with its capital.
        before_mark = np.append(data[1:] >= _FIRST_MARK_LEAD, False)[: len(data)]
        return np.where(before_mark, data, np.frombuffer(folded, np.uint8))


def _find_word_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The `offsets`, each blank after a visible character, and each mark after a letter."""
    is_cut = np.zeros(len(data) + 1, bool)
    blanks, marks = (
        np.flatnonzero(kind[data[2:]]) + 2 for kind in (_BLANK, _PUNCTUATION)
    )
    is_cut[blanks] = _VISIBLE[data[blanks - 1]] | (
        (data[blanks - 1] >= 0x80) & _BEFORE_VISIBLE_END[data[blanks - 2]]
    )
    is_cut[marks] = _LETTER[data[marks - 1]] | (
        _LETTER_LEAD[data[marks - 2]] & ~_SIGN_END[data[marks - 1]]
    )
    is_cut[offsets] = True
    return np.flatnonzero(is_cut)
