"""BPE token counting without building token lists: initial symbols minus merges applied."""

import json
import re
from collections.abc import Mapping
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from hailmark.llm.frames import annotate, broadcast_helper, text_of
from hailmark.llm.vocabulary import Vocabulary
from hailmark.llm.words import sizes_to_offsets

_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def count_tokens(docs: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Return `docs` with the UTF-8 size (`n_bytes`) and token count (`n_tokens`) of each `text`.

    The count matches the `tokenizers` library for a byte-level BPE file, without adding special
    tokens. A special token that appears in the text counts as one token. Other tokenizer types
    raise a ValueError.

    Each row is counted independently on its full text, so ids and duplicate rows have no effect.
    Both counts are 0 for a null or empty text. Existing columns with these names are overwritten.
    """
    counter = broadcast_helper(docs, TokenCounter(tokenizer_path))
    counts_df = annotate(
        docs, "n_tokens long", lambda texts: {"n_tokens": counter.value(texts)}
    )
    return counts_df.withColumn("n_bytes", octet_length(text_of()).cast("long"))


def count_after_merging(
    symbols: list[str | None], ranks: Mapping[tuple[str, str], int]
) -> int:
    """Return the number of symbols left after applying all BPE merges. Mutates `symbols`.

    A min-heap yields the lowest-ranked pair, leftmost first on ties, and a doubly linked list
    tracks its neighbours, so a word of n symbols takes O(n log n) time.
    """
    size = len(symbols)
    prev_index = list(range(-1, size))
    next_index = list(range(1, size + 2))
    heap = [
        (ranks[pair], left)
        for left, pair in enumerate(pairwise(symbols))
        if pair in ranks
    ]
    heapify(heap)
    # A single sentinel is the neighbour of both ends, at indices -1 and size.
    symbols.append(None)
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if ranks.get((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        successor = next_index[left] = next_index[right]
        prev_index[successor] = left
        n_merges += 1
        if (rank := ranks.get((symbols[prev_index[left]], merged))) is not None:
            heappush(heap, (rank, prev_index[left]))
        if (rank := ranks.get((merged, symbols[successor]))) is not None:
            heappush(heap, (rank, left))
    return size - n_merges


class TokenCounter(Vocabulary):
    """Counts tokens per text, using `tokenizers` only to normalise and pre-tokenize."""

    def __init__(self, path: str | Path):
        super().__init__(path)
        config = json.loads(self.definition)
        model = config["model"]
        added_tokens = config["added_tokens"]
        if (
            model["type"] != "BPE"
            or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
            or any(map(model.get, _UNSUPPORTED_MODEL_OPTIONS))
            or any(
                token[option]
                for token in added_tokens
                for option in _UNSUPPORTED_TOKEN_OPTIONS
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self._word_end = model.get("end_of_word_suffix") or ""
        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")

    def __call__(self, texts: pa.Array) -> np.ndarray:
        chunk_counts, text_bounds = self.map_chunks(texts, self._count, pa.int64())
        return np.diff(sizes_to_offsets(chunk_counts.to_numpy())[text_bounds])

    @cached_property
    def _steps(self) -> tuple:
        merges = json.loads(self.definition)["model"]["merges"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        return self.tokenizer.normalizer, self.tokenizer.pre_tokenizer, ranks

    def _count(self, chunk: str) -> int:
        normalizer, pre_tokenizer, ranks = self._steps
        parts = self._specials.split(chunk)
        count = len(parts) - 1
        for part in filter(None, parts):
            normalized = (
                normalizer.normalize_str(part) if normalizer is not None else part
            )
            for word, _ in pre_tokenizer.pre_tokenize_str(normalized):
                count += count_after_merging(
                    [*word[:-1], word[-1] + self._word_end], ranks
                )
        return count
