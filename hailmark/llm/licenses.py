"""License detection using conditional compression.

Text containing a license compresses much better with that license's template as the compression
dictionary, even if it has been rewrapped or edited. Each span that matches most of a template is
compressed separately. Templates are ranked by bytes saved, then a word-level diff against the top
candidates identifies the license and detects changes to its terms.
"""

import heapq
import math
import re
from array import array
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from hailmark.llm.frames import annotate, broadcast_helper
from hailmark.llm.license_texts import TEMPLATES
from hailmark.llm.words import merge_ranges

# Keyword prefilter. Every notice contains at least one cue, and long notices have them throughout.
CUE_PATTERN = r"licen[cs]|copyright|rights\s+reserved|permission|redistribut|public\s+domain|cc[ -]by"
# Minimum context on each side of a cue. It is widened if a template needs more, allowing
# LAYOUT_FACTOR characters per template character for line wrapping and indentation.
CONTEXT_CHARS = 320
LAYOUT_FACTOR = 1.25

# A matching template saves about half a byte per template byte.
MIN_SAVING_PER_BYTE = 0.12
# Fraction of a template's words that a notice must match, and that may differ in a confirmed one.
MIN_MATCHED_RATIO = 0.75
MAX_CHANGED_RATIO = 0.10
# Maximum notice length as a multiple of the template's word count. Sparser matches are rejected.
MAX_SPAN_FACTOR = 3

# Version numbers and words that affect license terms. A difference in these prevents confirmation.
CRITICAL_WORD_PATTERN = re.compile(
    r"\d[\d.]*|affero|commercial|except|later|lesser|may|must|nc|nd|never|no|non|noncommercial"
    r"|not|only|sa|shall|with|without"
)

_WORD = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")
_CLAUSE_NUMBER = re.compile(
    r"(?m)^\W{0,8}\d[.)](?=[ \t]+[A-Z])|(?<=[:.] )\d[.)](?= [A-Z])"
)
_COMPRESSION_LEVEL = 9
_RESULT_SCHEMA = """
    licenses array<string>,
    notices array<struct<
        license: string, confirmed: boolean, start: long, stop: long, bytes_saved: long,
        missing_words: array<string>, added_words: array<string>
    >>
"""


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    cues: str = CUE_PATTERN,
) -> DataFrame:
    """Add the license `notices` found in each full `text`, and the confirmed ids as `licenses`.

    Each notice records its character span, the bytes saved by its template and the words that
    differ from it, ignoring case and punctuation. A notice is unconfirmed if too many words differ
    or any critical word does. If several templates match the same span, the most similar is used,
    with ties broken by bytes saved.

    A null or empty text produces two empty lists. Rows are scanned independently, so ids and
    duplicate rows have no effect. Existing columns with the same names are overwritten.
    """
    scanner = broadcast_helper(docs, LicenseScanner(templates, cues))
    return annotate(docs, _RESULT_SCHEMA, lambda texts: scanner.value.scan(texts))


class TemplateMatcher:
    """Finds spans that contain most of a template's words in order."""

    def __init__(self, words: list[str]):
        self.words = words
        self.line = _encode_words(words)
        self._needed = math.ceil(MIN_MATCHED_RATIO * len(words))
        self.room = MAX_SPAN_FACTOR * len(words)
        self._openers = set(words[: len(words) - self._needed + 1])
        self._bits: dict[str, int] = {}
        for pos, word in enumerate(words):
            self._bits[word] = self._bits.get(word, 0) | 1 << pos

    def starts(self, words: list[str]) -> Iterator[int]:
        """Yield candidate start positions that are followed by enough template words to match."""
        match_positions = [pos for pos, word in enumerate(words) if word in self._bits]
        for first, last in zip(match_positions, match_positions[self._needed - 1 :]):
            if last - first < self.room and words[first] in self._openers:
                yield first

    def closest(self, words: list[str]) -> tuple[int, int] | None:
        """Return (similarity, length) for the best-matching prefix of `words`, or None.

        Similarity is the number of matched words minus the number of missing or added words.
        """
        candidates, row, n_matched = [], 0, 0
        for length, word in enumerate(words, 1):
            if (
                word in self._bits
                and (row := self._next_row(row, word)).bit_count() > n_matched
            ):
                n_matched += 1
                if n_matched >= self._needed:
                    n_changed = len(self.words) + length - 2 * n_matched
                    candidates.append((n_matched - n_changed, length))
        return max(candidates, default=None)

    def differences(
        self, words: list[str], span: range, bounds: range
    ) -> tuple[int, int, list[str], list[str]]:
        """Diff a notice against the template and return (start, stop, missing words, added words).

        `span` is extended within `bounds` where the template continues to match, so that an
        insertion near either end does not truncate the notice.
        """
        alignment = self._pairs(range(len(self.words)), words, span)
        head = range(min(alignment))
        tail = range(max(alignment) + 1, len(self.words))
        slack = int(MAX_CHANGED_RATIO * len(self.words))
        before = range(
            max(span.start - MAX_SPAN_FACTOR * len(head) - slack, bounds.start),
            span.start,
        )
        after = range(
            span.stop, min(span.stop + MAX_SPAN_FACTOR * len(tail) + slack, bounds.stop)
        )
        alignment |= self._pairs(head, words, before) | self._pairs(
            tail[::-1], words, after[::-1]
        )
        matched = set(alignment.values())
        start, stop = min(matched), max(matched) + 1
        missing = [word for i, word in enumerate(self.words) if i not in alignment]
        return (
            start,
            stop,
            missing,
            [words[i] for i in range(start, stop) if i not in matched],
        )

    def _next_row(self, row: int, word: str) -> int:
        """Compute the next longest common subsequence (LCS) row, with one set bit per matched word.

        Uses the bit-parallel algorithm of Allison and Dix.
        """
        combined = row | self._bits.get(word, 0)
        return combined & (combined ^ (combined - (row << 1 | 1)))

    def _pairs(
        self, template_span: range, words: list[str], text_span: range
    ) -> dict[int, int]:
        """Return the LCS alignment of two spans, mapping template positions to text positions."""
        matcher = TemplateMatcher([self.words[i] for i in template_span])
        rows = list(
            accumulate((words[pos] for pos in text_span), matcher._next_row, initial=0)
        )
        alignment, i, j = {}, len(template_span), len(text_span)
        while i and j:
            if matcher.words[i - 1] == words[text_span[j - 1]]:
                i, j = i - 1, j - 1
                alignment[template_span[i]] = text_span[j]
            elif rows[j] >> (i - 1) & 1:
                j -= 1
            else:
                i -= 1
        return alignment


class LicenseScanner:
    """Detects license notices with one compressor per template, created once per Python worker."""

    def __init__(self, templates: Mapping[str, Sequence[str]], cues: str):
        self._cues = re.compile(cues, re.IGNORECASE)
        template_texts = [
            (name, text) for name, texts in sorted(templates.items()) for text in texts
        ]
        if names_without_cues := [
            name for name, text in template_texts if not self._cues.search(text)
        ]:
            raise ValueError(
                f"no cue would lead to a wording of {', '.join(names_without_cues)}"
            )
        self._templates = [
            (name, TemplateMatcher(_words(text)[0])) for name, text in template_texts
        ]
        max_distance = max(
            (_max_cue_distance(text, self._cues) for _, text in template_texts),
            default=0,
        )
        self._context = max(CONTEXT_CHARS, int(LAYOUT_FACTOR * max_distance))

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        dict_type = zstandard.DICT_TYPE_RAWCONTENT
        dicts = [
            zstandard.ZstdCompressionDict(matcher.line, dict_type)
            for _, matcher in self._templates
        ]
        return [
            zstandard.ZstdCompressor(_COMPRESSION_LEVEL, dictionary)
            for dictionary in [None, *dicts]
        ]

    def scan(self, texts: pa.Array) -> dict[str, list]:
        """Compute the `scan_licenses` output columns for a batch of texts."""
        cue_mask = pc.match_substring_regex(
            texts, self._cues.pattern, ignore_case=True
        ).to_pylist()
        notices = [
            self.notices(text.as_py()) if has_cue else []
            for text, has_cue in zip(texts, cue_mask)
        ]
        licenses = [
            sorted({n["license"] for n in doc_notices if n["confirmed"]})
            for doc_notices in notices
        ]
        return {"licenses": licenses, "notices": notices}

    def notices(self, text: str) -> list[dict]:
        """Return the non-overlapping notices in `text`, ordered by position."""
        return [
            notice
            for block in self._blocks(text)
            for notice in self._matches(text, *block)
        ]

    def rank(self, words: list[str]) -> list[tuple[int, str, TemplateMatcher]]:
        """Return (bytes saved, license, matcher) for templates meeting the savings threshold, best first."""
        encoded = _encode_words(words)
        baseline_size, *sizes = (
            len(compressor.compress(encoded)) for compressor in self._compressors
        )
        savings = [
            (baseline_size - size, *template)
            for size, template in zip(sizes, self._templates)
        ]
        candidates = [
            entry
            for entry in savings
            if entry[0] >= MIN_SAVING_PER_BYTE * len(entry[2].line)
        ]
        return sorted(candidates, key=lambda candidate: -candidate[0])

    def _blocks(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the context ranges around all cues, merging those that overlap."""
        cue_positions = np.array(
            [cue.start() for cue in self._cues.finditer(text)], np.int64
        )
        for start, stop in zip(
            *merge_ranges(cue_positions - self._context, cue_positions + self._context)
        ):
            yield max(int(start), 0), int(stop)

    def _matches(self, text: str, block_start: int, block_stop: int) -> Iterator[dict]:
        """Yield the notices in one block of text, ordered by position."""
        words, char_spans = _words(text[block_start:block_stop])
        matches = sorted(self._choose(words), key=lambda match: match[0].start)
        limits = [span.start for span, *_ in matches[1:]] + [len(words)]
        stop = 0
        for (span, bytes_saved, name, matcher), limit in zip(matches, limits):
            start, stop, missing, added = matcher.differences(
                words, span, range(stop, limit)
            )
            changed = missing + added
            within_tolerance = len(changed) <= MAX_CHANGED_RATIO * len(matcher.words)
            yield {
                "license": name,
                "confirmed": within_tolerance
                and not any(map(CRITICAL_WORD_PATTERN.fullmatch, changed)),
                "start": block_start + int(char_spans[start, 0]),
                "stop": block_start + int(char_spans[stop - 1, 1]),
                "bytes_saved": bytes_saved,
                "missing_words": missing,
                "added_words": added,
            }

    def _choose(
        self, words: list[str]
    ) -> Iterator[tuple[range, int, str, TemplateMatcher]]:
        """Yield non-overlapping spans, most similar first, each with its best template from `rank`.

        Selection is lazy greedy: each start position enters a priority queue with the score of a
        perfect match. When popped, it is rescored against the words that are still unassigned, and
        requeued if its score has dropped.

        Only the words inside a span are compressed: a small dictionary makes the surrounding text
        compress worse, which would cancel out the savings.
        """
        matchers = [matcher for _, matcher in self._templates]
        assigned_mask = bytearray(len(words))
        queue = sorted(
            (-len(matcher.words), -len(matcher.words), start, matcher_idx)
            for matcher_idx, matcher in enumerate(matchers)
            for start in matcher.starts(words)
        )
        while queue:
            _, _, start, matcher_idx = estimated = heapq.heappop(queue)
            end = start + matchers[matcher_idx].room
            overlap = assigned_mask.find(1, start, end)
            if not (
                match := matchers[matcher_idx].closest(
                    words[start : end if overlap < 0 else overlap]
                )
            ):
                continue
            similarity, length = match
            if (actual := (-similarity, -length, start, matcher_idx)) != estimated:
                heapq.heappush(queue, actual)
                continue
            span_words = words[start : start + length]
            for bytes_saved, name, matcher in self.rank(span_words):
                if matcher.closest(span_words) == match:
                    assigned_mask[start : start + length] = b"\1" * length
                    yield range(start, start + length), bytes_saved, name, matcher
                    break


def _max_cue_distance(text: str, cues: re.Pattern) -> float:
    """Return the maximum distance from any character in `text` to its nearest cue."""
    positions = [cue.start() for cue in cues.finditer(text)]
    return max(positions[0], len(text) - positions[-1], *np.diff(positions) / 2)


def _words(text: str) -> tuple[list[str], np.ndarray]:
    """Return lower-cased words and version numbers with their spans, skipping clause numbers."""
    words, char_spans, interned = [], array("q"), {}
    for match in _WORD.finditer(
        _CLAUSE_NUMBER.sub(lambda number: " " * len(number[0]), text)
    ):
        word = match[0].lower().replace("licenc", "licens")
        # Intern words to save memory, since a block can span the entire document.
        words.append(interned.setdefault(word, word))
        char_spans.extend(match.span())
    return words, np.asarray(char_spans).reshape(-1, 2)


def _encode_words(words: list[str]) -> bytes:
    """Encode words for compression, padded because zstd finds no match in the last eight bytes."""
    return f" {' '.join(words)} ".encode() + bytes(range(8))
