"""Toxicity scoring with a weighted lexicon, either supplied or learned from labelled documents.

The score is sigmoid(bias + sum of weight * occurrences / sqrt(words)). Square-root length
normalisation lets a single insult flag a short comment but not a book, while a long text with
frequent insults still scores high.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    log,
    struct,
    when,
    zeroifnull,
)

from hailmark.llm.frames import annotate, stratified_sample, store
from hailmark.llm.lexicon import SOME_ENDING, TextNormaliser, TermMatcher
from hailmark.runtime import SizeLimitError, collect_bounded

# Allowlist of common phrases in which an otherwise insulting word is harmless.
EXCEPTIONS = (
    "circus clown",
    "clown fish",
    "dumb luck",
    "garbage collection",
    "garbage collector",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "not stupid",
    "not worthless",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash bin",
    "trash can",
)

# Critical values of the likelihood-ratio test (G-test) at p = 0.01 and p = 0.00001.
MIN_EVIDENCE = 6.63
STRONG_EVIDENCE = 19.51

# A term's rate in toxic documents must exceed its rate in clean documents by this factor.
MIN_RATE_RATIO = 3

# Insults are inflected and compounded, so word prefixes are also candidate terms.
STEM_LENGTHS = range(4, 9)

_NUM_MINHASHES = 4
_TERMS_SCHEMA = "n_words long, terms map<string, long>"


@dataclass(frozen=True)
class Lexicon:
    """Weights for words, `stems*` and phrases, plus exception phrases that suppress matches."""

    weights: Mapping[str, float]
    bias: float = -4.0
    exceptions: Sequence[str] = EXCEPTIONS


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return `docs` with a `score` from 0 to 1, `n_words` and the matched `terms` for each `text`.

    Matching ignores case and accents, and handles homoglyphs and digits or symbols used as letters.
    A null or empty text scores the same as any text with no matches. The full text is the only
    input, so ids and duplicate rows have no effect. Existing columns with these names are
    overwritten.
    """
    matcher = TermMatcher(lexicon.weights, lexicon.exceptions)

    def score_batch(texts: pa.Array) -> dict[str, Sequence]:
        matches = _find_terms(texts, matcher)
        weighted_sums = [
            sum(lexicon.weights[term] * n for term, n in counts)
            for counts in matches["terms"]
        ]
        length_norms = np.sqrt(np.maximum(matches["n_words"], 1))
        return matches | {
            "score": _sigmoid(lexicon.bias + np.array(weighted_sums) / length_norms)
        }

    return annotate(docs, f"{_TERMS_SCHEMA}, score double", score_batch)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Sequence[str] = EXCEPTIONS,
    max_docs: int = 20_000,
    max_terms: int = 100_000,
    penalty: float = 2.0,
) -> Lexicon:
    """Learn terms and weights from the `docs` listed in `labels` (`doc_id`, `toxic` as 0 or 1).

    Training uses a stratified sample of at most `max_docs` documents, half per label. Spark finds
    all words and stems associated with the toxic class. A logistic regression then drops redundant
    terms, using an L1 `penalty` divided by each term's G-statistic. Label rows with a null or with
    no matching document are ignored. The lexicon is empty unless both classes are present.

    The lexicon is sent to every task, so exceeding `max_terms` raises a SizeLimitError.
    """
    doc_labels = labels.select("doc_id", col("toxic").cast("int").alias("label"))
    sampled_labels = stratified_sample(
        doc_labels.filter(col("label").isin(0, 1)), max_docs
    )
    sample = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    sample = store(_deduplicate_sample(sample))
    terms = _find_toxic_terms(sample)
    if not terms:
        return Lexicon({}, exceptions=exceptions)
    matches = annotate(
        sample,
        _TERMS_SCHEMA,
        partial(_find_terms, matcher=TermMatcher(terms, exceptions)),
    )
    examples = matches.select("doc_id", "label", "weight", "n_words", "terms").toArrow()
    weights, bias = _fit_weights(
        examples.sort_by("doc_id").combine_chunks(), terms, penalty
    )
    term_weights = {term: weight for term, weight in zip(terms, weights) if weight > 0}
    if len(term_weights) > max_terms:
        raise SizeLimitError(
            f"more than {max_terms:,} terms have a weight; raise the penalty"
        )
    return Lexicon(term_weights, bias, exceptions)


def _find_terms(texts: pa.Array, matcher: TermMatcher) -> dict[str, list]:
    matches = [matcher.count(text) for text in texts.to_pylist()]
    return {
        "n_words": [n for n, _ in matches],
        "terms": [sorted(counts.items()) for _, counts in matches],
    }


def _with_candidate_terms(
    docs: DataFrame, stem_lengths: Sequence[int] = ()
) -> DataFrame:
    """Add `candidates`: each text's distinct normalised words and their stems of `stem_lengths`."""
    normaliser = TextNormaliser()

    def extract_candidates(text: str) -> list[str]:
        words = set(normaliser.readings(text)[0])
        stems = [
            word[:n] + SOME_ENDING
            for word in words
            for n in stem_lengths
            if n < len(word)
        ]
        return [*words, *stems]

    def process_batch(texts: pa.Array) -> dict[str, list]:
        return {"candidates": [extract_candidates(text) for text in texts.to_pylist()]}

    return annotate(docs, "candidates array<string>", process_batch)


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Keep one row per label and id, then drop exact and near duplicates using MinHash.

    Otherwise, every word of a heavily duplicated text would appear associated with its label.
    Near duplicates usually share their few smallest word hashes, and those missed by one hash
    function are caught by the next.
    """
    texts = store(
        sample.groupBy("doc_id", "label", "weight").agg(F.min("text").alias("text"))
    )
    signatures = [
        expr(
            f"slice(sort_array(transform(candidates, word -> xxhash64({seed}, word))), 1, 4)"
        )
        for seed in range(_NUM_MINHASHES)
    ]
    doc_signatures = _with_candidate_terms(texts).select(
        "doc_id", "label", array(signatures).alias("keys")
    )
    for seed in range(_NUM_MINHASHES):
        first_row = F.min(struct("*")).alias("first")
        doc_signatures = (
            doc_signatures.groupBy("label", col("keys")[seed])
            .agg(first_row)
            .select("first.*")
        )
    return texts.join(broadcast(doc_signatures), ["doc_id", "label"], "left_semi")


def _find_toxic_terms(sample: DataFrame) -> dict[str, float]:
    """Return the terms significantly overrepresented in toxic documents, with their G-statistics.

    A document counts once per distinct word that a term matches in it. This detects a family of
    insults even if each variant is rare, and gives no extra weight to a repeated word. Among a
    stem and the terms it covers, only the most significant is kept.
    """
    terms = _with_candidate_terms(sample, STEM_LENGTHS).withColumn(
        "term", explode("candidates")
    )
    toxic_id = when(col("label") == 1, col("doc_id"))
    counts = store(
        terms.groupBy("term").agg(
            count(toxic_id).alias("toxic"),
            count_if(col("label") == 0).alias("clean"),
            (F.min(toxic_id) < F.max(toxic_id)).alias("recurs"),
        )
    )
    toxic, clean = col("toxic"), col("clean")
    total_toxic, total_clean = counts.agg(
        *(zeroifnull(F.sum(n)) for n in (toxic, clean))
    ).first()
    g_statistic = 2 * (
        _entropy(lit(total_toxic).cast("long"), lit(total_clean))
        - _entropy(toxic, clean)
        - _entropy(total_toxic - toxic, total_clean - clean)
    )
    is_overrepresented = col("recurs") & (
        toxic * total_clean > MIN_RATE_RATIO * clean * total_toxic
    )
    significant = counts.filter(
        is_overrepresented & (g_statistic >= MIN_EVIDENCE)
    ).select("term", g_statistic)
    return _prune_overlapping_terms(dict(collect_bounded(significant, "typical terms")))


def _prune_overlapping_terms(term_scores: Mapping[str, float]) -> dict[str, float]:
    """Drop terms that cover or are covered by a higher-scoring one. Ties favour the narrower term."""
    lengths = {term: len(term.rstrip(SOME_ENDING)) for term in term_scores}
    selected, covering_stems = {}, set()
    for term in sorted(
        term_scores, key=lambda term: (-term_scores[term], -lengths[term], term)
    ):
        stems = {term[:n] + SOME_ENDING for n in range(lengths[term])}
        if term not in covering_stems and selected.keys().isdisjoint(stems):
            selected[term] = term_scores[term]
            covering_stems |= stems
    return selected


def _entropy(count_a: Column, count_b: Column) -> Column:
    """Return the entropy of two class counts in nats, multiplied by their total."""
    xlogx_total, xlogx_a, xlogx_b = (
        n * log(greatest(n, lit(1))) for n in (count_a + count_b, count_a, count_b)
    )
    return xlogx_total - xlogx_a - xlogx_b


def _fit_weights(
    examples: pa.Table,
    term_scores: Mapping[str, float],
    penalty: float,
    n_iterations: int = 60,
) -> tuple[list[float], float]:
    """Fit non-negative weights and a bias by coordinate descent with damped Newton steps.

    Highly significant terms get a shared weight in addition to their own. Otherwise, an insult
    that only co-occurs with others in the sample would get zero weight.
    """
    labels = examples["label"].to_numpy()
    sample_weights = examples["weight"].to_numpy()
    term_counts = examples["terms"].chunk(0)
    rows = np.repeat(np.arange(len(term_counts)), np.diff(term_counts.offsets))
    values = term_counts.items.to_numpy() / np.sqrt(
        examples["n_words"].to_numpy()[rows]
    )
    term_ids = pc.index_in(term_counts.keys, pa.array(list(term_scores))).to_numpy()
    order = np.argsort(term_ids, kind="stable")
    entries_by_term = np.split(
        order, np.searchsorted(term_ids[order], range(1, len(term_scores)))
    )
    features = [(rows[entries], values[entries]) for entries in entries_by_term]
    has_strong_evidence = np.array(list(term_scores.values())) >= STRONG_EVIDENCE
    shared_feature = np.bincount(rows, values * has_strong_evidence[term_ids])
    features = [
        (np.flatnonzero(shared_feature), shared_feature[shared_feature > 0]),
        *features,
    ]
    l1_penalties = [
        penalty / score for score in (max(term_scores.values()), *term_scores.values())
    ]

    def compute_newton_step(
        indices: np.ndarray | slice, inputs: np.ndarray, l1_penalty: float
    ) -> float:
        probs = _sigmoid(logits[indices])
        gradient = (
            np.sum(sample_weights[indices] * (labels[indices] - probs) * inputs)
            - l1_penalty
        )
        curvature = (
            np.sum(sample_weights[indices] * probs * (1 - probs) * inputs**2) + 1e-9
        )
        max_step = 2 / np.mean(inputs)
        return float(np.clip(gradient / curvature, -max_step, max_step))

    bias = math.log(
        sample_weights[labels == 1].sum() / sample_weights[labels == 0].sum()
    )
    weights, logits = np.zeros(len(features)), np.full(len(labels), bias)
    for _ in range(n_iterations):
        for feature, ((indices, inputs), l1_penalty) in enumerate(
            zip(features, l1_penalties)
        ):
            step = (
                max(compute_newton_step(indices, inputs, l1_penalty), -weights[feature])
                if len(indices)
                else 0.0
            )
            weights[feature] += step
            logits[indices] += step * inputs
        step = compute_newton_step(slice(None), np.ones(1), 0.0)
        bias += step
        logits += step
    return (weights[0] * has_strong_evidence + weights[1:]).tolist(), bias


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
