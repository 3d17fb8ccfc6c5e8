"""Test repeated-passage removal against the reference SQL and a brute-force k-mer index."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from hailmark.llm import substrings
from hailmark.llm.definitions import PASSAGE_REMOVAL_SQL
from hailmark.llm.kmers import repeated_kmers
from hailmark.llm.queries import passage_removal
from hailmark.llm.substrings import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    column,
    documents,
    create_documents_df,
    generate_text,
    run_corpus_sql,
    words_of,
)
from tests.support import assert_same_rows


def brute_force_remove_repeated_passages(rows, k):
    def enumerate_kmers(words):
        return enumerate(zip(*(words[offset:] for offset in range(k))))

    first_doc_by_kmer, results = {}, Counter()
    for doc_id, text in sorted((i, text or "") for i, text in rows if i is not None):
        for _, kmer in enumerate_kmers(words_of(text)):
            first_doc_by_kmer.setdefault(kmer, doc_id)
    for doc_id, text in rows:
        words = words_of(text)
        repeat_starts = [
            pos
            for pos, kmer in enumerate_kmers(words)
            if doc_id is not None and first_doc_by_kmer[kmer] < doc_id
        ]
        removed_positions = {
            pos + offset for pos in repeat_starts for offset in range(k)
        }
        remaining_words = tuple(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        results[doc_id, len(words), len(removed_positions), remaining_words] += 1
    return results


def outcome(result_df):
    rows = result_df.select("doc_id", "n_words", "n_removed", "text").collect()
    return Counter((*row[:3], tuple(words_of(row.text))) for row in rows)


def test_sample_documents_match_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(PASSAGE_REMOVAL_SQL, sample_dir)
    assert_same_rows(passage_removal(spark, sample_dir), expected)


@pytest.mark.parametrize(("k", "vocabulary"), [(1, 900), (4, 6), (13, 2)])
def test_handles_branching_cyclic_graph_with_edge_case_ids_and_texts(
    spark, k, vocabulary
):
    rng = random.Random(k)
    ids = [*range(-20, 40), None, 2**63 - 1, -(2**63)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "a " * 40,
        "a " * 30,
        *(generate_text(n, n, vocabulary) for n in range(80)),
    ]
    rows = [(rng.choice(ids), text) for text in texts]
    rows += rng.sample(rows, 20)
    result_df = remove_repeated_passages(
        documents(spark, rows, parts=5), k, bytes_per_bucket=20_000
    )
    assert outcome(result_df) == brute_force_remove_repeated_passages(rows, k)


def test_handles_many_near_duplicates_and_very_long_text(spark):
    rng = random.Random(1)
    original = generate_text(0, 120).split()
    rows = [(doc_id, generate_text(doc_id, 40)) for doc_id in range(1, 1200)]
    for doc_id in range(1200, 1800):
        edited = list(original)
        edited[rng.randrange(120)] = f"edit{doc_id % 7}"
        rows.append((doc_id, " ".join(edited)))
    rows += [
        (0, f"{generate_text(-5000, 300_000)} {generate_text(3, 40)}"),
        (1800, generate_text(-5000, 70_000)),
    ]
    assert outcome(
        remove_repeated_passages(documents(spark, rows, 7))
    ) == brute_force_remove_repeated_passages(rows, 13)


@pytest.mark.parametrize("max_fanout", [1, 100])
def test_kmers_resolve_to_first_occurrence_directly_or_via_groups(spark, max_fanout):
    texts = ["", "a " * 30, *(generate_text(n, n, 5) for n in range(90))]
    first_occurrences = {}
    expected = Counter()
    for doc_id, words in enumerate(map(words_of, texts)):
        for pos in range(len(words) - 3):
            source = first_occurrences.setdefault(
                tuple(words[pos : pos + 4]), (doc_id, pos)
            )
            expected[doc_id, pos, *source] += source[0] < doc_id
    docs_df = create_documents_df(spark, texts).withColumn("base", lit(0).cast("long"))
    assert to_multiset(repeated_kmers(docs_df, 4, 700, max_fanout), "*") == +expected


def test_heavily_quoted_source_is_salted_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(substrings, "WALKS_PER_TASK", 40)
    rng = random.Random(1)
    source = generate_text(0, 400).split()
    quotes = [
        " ".join(source[rng.randrange(350) :][: rng.randint(10, 50)])
        for _ in range(300)
    ]
    rows = list(
        enumerate(
            [" ".join(source), *quotes, generate_text(1, 20), generate_text(1, 20)]
        )
    )
    assert outcome(
        remove_repeated_passages(documents(spark, rows))
    ) == brute_force_remove_repeated_passages(rows, 13)
    walks_df = spark.range(101).selectExpr(
        "id DIV 100 source_id", "0 source_base", "id head"
    )
    unitigs_df = substrings._build_unitigs(walks_df.withColumn("tail", col("head") + 5))
    assert set(to_multiset(unitigs_df, "source_id", "salts")) == {(0, 3), (1, 1)}


def test_removal_preserves_whitespace_and_records_passage_sources(spark):
    texts = [
        "x a b c y",
        " a b c\nrest  here ",
        "one\ttwo a b c\nthree\n",
        "c y z a b c y",
        None,
    ]
    result_df = remove_repeated_passages(create_documents_df(spark, texts), k=3).cache()
    assert column(result_df, "text") == [
        texts[0],
        "rest  here ",
        "one\ttwo\nthree\n",
        "c y z",
        None,
    ]
    passages = [
        [tuple(span.values()) for span in spans]
        for spans in column(result_df, "removed")
    ]
    assert passages == [[], [(0, 3, 0, 1)], [(2, 3, 0, 1)], [(3, 4, 0, 1)], []]


def test_compacts_paths_into_unitigs_between_walk_endpoints(spark):
    walks = [
        (0, 0, head, tail) for head, tail in [(2, 40), (2, 40), (10, 25), (60, 61)]
    ]
    walks = spark.createDataFrame(
        walks, "source_id long, source_base long, head long, tail long"
    )
    unitigs_df = substrings._build_unitigs(walks).select("unitig", "head", "tail")
    assert sorted(unitigs_df.collect()) == [
        (1, 2, 10),
        (2, 10, 25),
        (3, 25, 40),
        (4, 60, 61),
    ]


def test_hash_collision_does_not_remove_text(spark, monkeypatch):
    original = substrings.repeated_kmers
    collision_df = spark.range(1).select(lit(2), lit(0), lit(0), lit(0))
    monkeypatch.setattr(
        substrings, "repeated_kmers", lambda *args: original(*args).union(collision_df)
    )
    result_df = remove_repeated_passages(
        create_documents_df(spark, ["a b c", "a b c", "a b x"]), k=3
    )
    assert column(result_df, "text") == ["a b c", "", "a b x"]
