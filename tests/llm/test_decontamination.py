"""Tests for benchmark contamination detection against reference SQL and hand-computed results."""

import pytest

from hailmark.llm.decontamination import find_contamination
from hailmark.llm.definitions import BENCHMARK_OVERLAP_SQL
from hailmark.llm.queries import benchmark_overlap
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    create_documents_df,
    generate_text,
    run_corpus_sql,
    write_corpus,
)
from tests.support import assert_same_rows


def items(spark, rows):
    return documents(spark, rows, parts=1).toDF("item_id", "text")


def test_sample_documents_match_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(BENCHMARK_OVERLAP_SQL, sample_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(benchmark_overlap(spark, sample_dir), expected)


def test_short_overlapping_and_edge_case_items_match_reference_sql(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, n, 2).replace("w0 ", "W0, ") for n in range(60)),
    ]
    benchmark = [
        *EDGE_CASE_TEXTS[:9],
        "école",
        *(generate_text(-n, 4 + n, 2) for n in range(1, 15)),
    ]
    data_dir = write_corpus(tmp_path, texts, benchmark * 2)
    expected = run_corpus_sql(BENCHMARK_OVERLAP_SQL, data_dir)
    assert_same_rows(benchmark_overlap(spark, data_dir), expected)


@pytest.mark.parametrize("window", [1, 2, 3, 7, 10, 13])
def test_matches_full_ngram_at_any_item_offset_but_not_partial_ngram(spark, window):
    words = generate_text(5, 3 * window + 2).split()
    ngrams = [words[start : start + window] for start in range(len(words) - window + 1)]
    texts = [
        " ".join(["so", *ngram[skip:], "on"]) for skip in (0, 1) for ngram in ngrams
    ]
    benchmark = items(spark, [(1, " ".join(words))])
    result = find_contamination(
        create_documents_df(spark, texts), benchmark, window=window
    )
    assert column(result, "n_hit") == [window] * len(ngrams) + [0] * len(ngrams)


def test_short_item_match_does_not_report_longer_item_containing_it(spark):
    benchmark = items(spark, [(1, "a b c d e f g h i j k"), (2, "a b c d e")])
    docs = create_documents_df(
        spark, ["a b c d e f", "f g h i j", "a b c d e f g h i j"]
    )
    assert column(find_contamination(docs, benchmark), "hit_items") == [
        ["2"],
        [],
        ["1", "2"],
    ]


def test_question_and_answer_spans_index_original_text(spark):
    schema = "item_id string, question string, answer string"
    benchmark = spark.createDataFrame(
        [("q1", "Où est la gare?", "Près du pont.")], schema
    )
    text = "😀 Bonjour!  Où   EST... la\ngare -- très près du PONT, près du ponton"
    row = find_contamination(
        create_documents_df(spark, [text]), benchmark, ["question", "answer"]
    ).first()
    matched_texts = [text[span.start : span.stop] for span in row.hit_spans]
    assert matched_texts == ["Où   EST... la\ngare", "près du PONT"]
    assert (row.n_hit, row.hit_items) == (7, ["q1"])


def test_respects_document_boundaries_and_scans_long_documents_fully(spark):
    docs = documents(
        spark,
        enumerate(["x red", "", "fox y", f"{generate_text(1, 400_000)} red fox"]),
        1,
    )
    result = find_contamination(docs, items(spark, [(1, "red fox")]))
    assert column(result, "n_hit") == [0, 0, 0, 2]


def test_handles_null_and_duplicate_items(spark):
    benchmark = items(
        spark, [(None, "red"), (10, "fox"), (10, "fox"), (9, "fox"), (3, None)]
    )
    result = find_contamination(create_documents_df(spark, ["red", "fox"]), benchmark)
    assert column(result, "contaminated") == [True, True]
    assert column(result, "hit_items") == [[], ["10", "9"]]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "?!")]])
def test_benchmark_without_words_has_no_matches(spark, rows):
    row = find_contamination(
        create_documents_df(spark, ["two words"]), items(spark, rows)
    ).first()
    assert (row.n_words, row.n_hit, row.hit_spans, row.contaminated) == (
        2,
        0,
        [],
        False,
    )


def test_sharded_benchmark_matches_single_automaton_result(spark):
    docs = create_documents_df(spark, [generate_text(n, 80, 2) for n in range(30)])
    benchmark = items(spark, [(n, generate_text(100 + n, 14, 2)) for n in range(12)])
    unsharded, sharded = (
        sorted(find_contamination(docs, benchmark, bytes_per_automaton=size).collect())
        for size in (10**6, 200)
    )
    assert sharded == unsharded and any(len(row.hit_items) > 2 for row in unsharded)
