"""Repetition quality filters based on the fraction of a text in duplicate n-grams and lines."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, size, when

from hailmark.llm.frames import annotate
from hailmark.llm.words import (
    RollingHash,
    Words,
    byte_class,
    sizes_to_offsets,
    splitmix64_finalize,
)

SYMBOLS = byte_class(rb"[#*$%&|<>]")

# Maximum fraction of a text's characters in duplicate n-grams, keyed by n. The thresholds come
# from Rae et al. 2021, "Scaling Language Models", table A1.
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds a text must meet to pass the repetition filter."""

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_words_pct: int = 20
    max_line_share: float = 0.20
    max_ngram_shares: Mapping[int, float] = field(
        default_factory=lambda: dict(NGRAM_LIMITS)
    )


def judge_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return `docs` with repetition metrics for each `text` and a pass/fail flag, `kept`.

    Words are split on ASCII whitespace, and characters are counted as code points within words.

    - `n_words`, `word_chars`, `n_symbols`: counts of words, characters and the symbols `#*$%&|<>`.
    - `n_repeat_words`: words in windows that occur at least twice, including the first occurrence.
    - `n_dup_lines`, `dup_line_share`: non-blank lines that duplicate an earlier line, and the
      fraction of characters in them.
    - `dup_5gram_share` etc.: the fraction of characters in n-grams that duplicate an earlier one.
    - `base_failed`: true if there are too few words or too many repeated words.
    - `failed_rules`: the metrics that violate their threshold. `kept` is true if this is empty.

    Each row is evaluated independently on its full text, so ids and duplicate rows have no effect.
    A null or empty text gets zero for every metric and fails the minimum word count. A metric
    exactly at its threshold passes. Existing columns with these names are overwritten.
    """
    limits = {"dup_line_share": rules.max_line_share}
    limits |= {
        f"dup_{n}gram_share": limit
        for n, limit in sorted(rules.max_ngram_shares.items())
    }
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    fields = [
        *(f"{name} long" for name in count_cols),
        *(f"{name} double" for name in limits),
    ]
    metrics_df = annotate(
        docs, ", ".join(fields), partial(_measure_repetition, rules=rules)
    )

    n_words = col("n_words")
    base_failures = {
        "n_words": n_words < rules.min_words,
        "n_repeat_words": 100 * col("n_repeat_words")
        > rules.max_repeat_words_pct * n_words,
    }
    failed = _true_condition_names(
        base_failures | {name: col(name) > limit for name, limit in limits.items()}
    )
    return metrics_df.withColumns(
        {
            "base_failed": reduce(or_, base_failures.values()),
            "failed_rules": failed,
            "kept": size(failed) == 0,
        }
    )


def _true_condition_names(conditions: Mapping[str, Column]) -> Column:
    return array_compact(
        array([when(condition, name) for name, condition in conditions.items()])
    )


def _measure_repetition(
    texts: pa.Array, rules: RepetitionRules
) -> dict[str, np.ndarray]:
    words = Words(texts)
    char_offsets = sizes_to_offsets(words.code_points())
    word_chars = np.diff(char_offsets[words.bounds])

    def compute_char_share(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        n_chars = words.total_by_text(
            starts, char_offsets[stops] - char_offsets[starts]
        )
        return n_chars / np.maximum(word_chars, 1)

    symbol_offsets = np.flatnonzero(SYMBOLS[words.data])
    line_starts, line_stops = _find_repeated_lines(texts, words)
    metrics = {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": np.diff(np.searchsorted(symbol_offsets, words.text_offsets)),
        "n_dup_lines": words.total_by_text(line_starts),
        "dup_line_share": compute_char_share(line_starts, line_stops),
    }
    lengths = sorted({rules.repeat_window, *rules.max_ngram_shares})
    for length, occurrences, repeats in _find_repeated_ngrams(words, lengths):
        metrics[f"dup_{length}gram_share"] = compute_char_share(
            repeats, _non_overlapping_stops(repeats, length)
        )
        if length == rules.repeat_window:
            span_lengths = _non_overlapping_stops(occurrences, length) - occurrences
            metrics["n_repeat_words"] = words.total_by_text(occurrences, span_lengths)
    return metrics


def _non_overlapping_stops(starts: np.ndarray, length: int) -> np.ndarray:
    """Return the end of each window in the sorted `starts`, clipped to the next window's start."""
    return np.minimum(starts + length, np.append(starts[1:], starts[-1:] + length))


def _find_repeated_lines(
    texts: pa.Array, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word ranges of non-blank lines that duplicate an earlier line in the same text."""
    lines = pc.split_pattern(texts, "\n").flatten()
    bounds = np.searchsorted(
        words.starts, sizes_to_offsets(pc.binary_length(lines).to_numpy() + 1)
    )
    non_blank = np.flatnonzero(np.diff(bounds))
    line_ids = lines.dictionary_encode().indices.to_numpy()[non_blank]
    _, first_indices = np.unique(
        words.text_of[bounds[non_blank]] * len(lines) + line_ids, return_index=True
    )
    duplicates = np.delete(non_blank, first_indices)
    return bounds[duplicates], bounds[duplicates + 1]


def _find_repeated_ngrams(
    words: Words, lengths: list[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Find the n-grams that repeat within a text, for each of the ascending `lengths`.

    Yields the length, the start indices of all occurrences, and those of all but the first.
    Sorting by rolling hash makes equal n-grams adjacent, and comparing their words rules out hash
    collisions. An n-gram can only repeat if its prefix does, so each length checks only the
    matches from the previous one.
    """
    ids = words.text_of << 32 | words.ids
    rolling_hash = RollingHash(splitmix64_finalize(ids + 1))
    starts = np.arange(len(words))
    for length in lengths:
        starts = starts[starts + length <= words.bounds[1:][words.text_of[starts]]]
        hashes = rolling_hash.of(starts, length)
        order = np.argsort(hashes, kind="stable")
        pairs = np.flatnonzero(np.diff(hashes[order]) == 0)
        earlier, later = starts[order[pairs]], starts[order[pairs + 1]]
        is_match = np.all(
            [ids[earlier + i] == ids[later + i] for i in range(length)], axis=0
        )
        starts = np.union1d(earlier[is_match], later[is_match])
        yield length, starts, np.sort(later[is_match])
