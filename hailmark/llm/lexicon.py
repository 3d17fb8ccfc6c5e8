"""Lexicon term matching that handles obfuscation such as homoglyphs and leetspeak."""

import re
import unicodedata
from collections import Counter
from collections.abc import Iterable
from functools import cached_property

import ahocorasick

# Latin letters mapped to their Cyrillic, Greek and phonetic homoglyphs.
HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "ВьΒ",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "еЕεΕ",
    "g": "ɡ",
    "h": "һНΗ",
    "i": "іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏł",
    "m": "мМΜ",
    "n": "пηΝ",
    "o": "оОοΟø",
    "p": "рРρΡ",
    "q": "ԛ",
    "r": "г",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУγΥ",
    "z": "Ζ",
}

# Leetspeak substitutions: digits to the letters they replace, and symbols to equivalent digits.
DIGIT_LETTERS = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
}
SYMBOL_DIGITS = {"!": "1", "@": "4", "$": "5"}

# Suffix wildcards: match zero or more, or one or more, characters after a stem in the same word.
ANY_ENDING, SOME_ENDING = "*", "+"

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_SYMBOL = re.compile(f"[{re.escape(''.join(SYMBOL_DIGITS))}]")
_SYMBOL_IN_WORD = re.compile(_SYMBOL.pattern + r"(?=\w)")
# A skeleton maps each digit and all the letters it can replace to one canonical letter.
_SKELETON_TABLE = bytes.maketrans(
    "".join(digit + letters for digit, letters in DIGIT_LETTERS.items()).encode(),
    "".join(
        letters[0] * (len(letters) + 1) for letters in DIGIT_LETTERS.values()
    ).encode(),
)


class TextNormaliser(dict):
    """Normalises text to plain lower-case words, caching each character's translation."""

    def __missing__(self, code: int) -> str:
        decomposed = unicodedata.normalize(
            "NFKD", _HOMOGLYPH_TO_LATIN.get(chr(code), chr(code))
        )
        casefolded = "".join(
            _HOMOGLYPH_TO_LATIN.get(char, char) for char in decomposed
        ).casefold()
        return self.setdefault(code, "".join(map(self._plain, casefolded)))

    @staticmethod
    def _plain(char: str) -> str:
        category = unicodedata.category(char)
        if category in ("Mn", "Cf"):
            return ""
        return (
            _HOMOGLYPH_TO_LATIN.get(char, char)
            if category[0] in "LNM" or char in SYMBOL_DIGITS
            else " "
        )

    def readings(self, text: str) -> list[list[str]]:
        """Return tokenizations of `text` with accents and invisible characters removed.

        The first treats symbols as separators. A second is added if a symbol could be a letter.
        """
        normalised = text.translate(self)
        substituted, n_symbols = _SYMBOL_IN_WORD.subn(
            lambda match: SYMBOL_DIGITS[match[0]], normalised
        )
        variants = [normalised, substituted] if n_symbols else [normalised]
        return [_SYMBOL.sub(" ", variant).split() for variant in variants]


class TermMatcher:
    """Counts words and phrases with one Aho-Corasick automaton, ignoring matches in `exceptions`.

    Terms match whole words unless they end in a wildcard: `idiot*` matches any word with that
    prefix, and `dumb+` matches any word with that prefix except `dumb` itself.
    """

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str]):
        self._phrases = [(term, True) for term in terms] + [
            (text, False) for text in exceptions
        ]
        self._folding = TextNormaliser()

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for phrase, is_term in self._phrases:
            if words := self._folding.readings(phrase)[0]:
                is_stem = phrase.endswith((ANY_ENDING, SOME_ENDING))
                spelling = (
                    _encode_words(words).rstrip() if is_stem else _encode_words(words)
                )
                key = _to_skeleton(spelling)
                automaton.add_word(
                    key, [*automaton.get(key, []), (spelling, phrase, is_term)]
                )
        automaton.make_automaton()
        return automaton

    def count(self, text: str) -> tuple[int, Counter]:
        """Return the word count of `text` and the number of matches for each term."""
        variants = self._folding.readings(text)
        term_counts = Counter()
        for words in variants if len(self._automaton) else []:
            term_counts |= self._count_in(_encode_words(words))
        return len(variants[0]), term_counts

    def _count_in(self, encoded: bytes) -> Counter:
        matches = []
        exception_mask = bytearray(len(encoded))
        for last, candidates in self._automaton.iter(_to_skeleton(encoded)):
            for spelling, phrase, is_term in candidates:
                start = last + 1 - len(spelling)
                missing_suffix = phrase.endswith(SOME_ENDING) and encoded[
                    last + 1
                ] == ord(" ")
                if missing_suffix or not _matches_spelling(
                    encoded[start : last + 1], spelling
                ):
                    continue
                if is_term:
                    matches.append((phrase, slice(start + 1, last)))
                else:
                    exception_mask[start + 1 : last] = b"\1" * (last - start - 1)
        return Counter(
            phrase for phrase, span in matches if not all(exception_mask[span])
        )


def _encode_words(words: list[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


def _to_skeleton(encoded: bytes) -> str:
    return encoded.translate(_SKELETON_TABLE).decode("latin-1")


def _matches_spelling(candidate: bytes, spelling: bytes) -> bool:
    """Check whether `candidate` equals `spelling` apart from digit substitutions.

    Assumes their skeletons are equal. A purely numeric candidate must match exactly.
    """
    if candidate == spelling:
        return True
    mismatches = bytes(
        actual for actual, expected in zip(candidate, spelling) if actual != expected
    )
    return mismatches.isdigit() and not candidate.replace(b" ", b"").isdigit()
