"""Test the repetition rules against the reference SQL and hand-computed results."""

import pytest

from hailmark.llm.definitions import REPETITION_VERDICTS_SQL
from hailmark.llm.queries import repetition_verdicts
from hailmark.llm.repetition import RepetitionRules, judge_repetition
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column,
    create_documents_df,
    generate_text,
    read_rows,
    run_corpus_sql,
    write_corpus,
)
from tests.support import assert_same_rows


def test_sample_documents_match_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(REPETITION_VERDICTS_SQL, sample_dir)
    assert_same_rows(repetition_verdicts(spark, sample_dir), expected)


def test_edge_case_and_repetitive_texts_match_reference_sql(spark, tmp_path):
    repetitive = [
        generate_text(seed, 5 * seed, vocabulary=2 + seed % 3) for seed in range(40)
    ]
    multiline = [text.replace("w0 ", "é\n") for text in repetitive]
    data_dir = write_corpus(
        tmp_path, [*EDGE_CASE_TEXTS, *repetitive, *repetitive, *multiline], []
    )
    expected = run_corpus_sql(REPETITION_VERDICTS_SQL, data_dir)
    assert_same_rows(repetition_verdicts(spark, data_dir), expected)


def test_metrics_match_hand_computed_values(spark):
    row = judge_repetition(
        create_documents_df(spark, ["a bb c d é\n#x#\na bb c d é\n\n\nz"])
    ).first()
    assert (row.n_words, row.word_chars, row.n_symbols) == (12, 16, 2)
    assert (row.n_dup_lines, row.n_repeat_words) == (1, 10)
    assert (row.dup_line_share, row.dup_5gram_share, row.dup_6gram_share) == (
        6 / 16,
        6 / 16,
        0,
    )
    assert row.failed_rules == ["n_repeat_words", "dup_line_share", "dup_5gram_share"]


def test_keeps_text_exactly_at_threshold(spark):
    template = "a b c d e {} a b c d e"
    texts = [
        generate_text(1, 9),
        generate_text(1, 10),
        template.format(generate_text(2, 39)),
        template.format(generate_text(2, 40)),
    ]
    assert column(judge_repetition(create_documents_df(spark, texts)), "kept") == [
        False,
        True,
        False,
        True,
    ]


def test_repeated_short_lines_and_long_words_fail_only_character_share_rules(spark):
    boilerplate = "\n".join(
        f"{generate_text(seed, 2)}\nSubscribe today" for seed in range(20)
    )
    long_words = " ".join(letter * 60 for letter in "abcde")
    verdicts_df = judge_repetition(
        create_documents_df(
            spark, [boilerplate, f"{long_words} {generate_text(3, 60)} {long_words}"]
        )
    )
    assert column(verdicts_df, "base_failed") == [False, False]
    assert column(verdicts_df, "failed_rules") == [
        ["dup_line_share"],
        ["dup_5gram_share"],
    ]


def test_custom_ngram_sizes_and_thresholds(spark):
    rules = RepetitionRules(min_words=1, repeat_window=3, max_ngram_shares={2: 0.25})
    row = judge_repetition(create_documents_df(spark, ["a b x a b y"]), rules).first()
    assert (row.n_repeat_words, row.dup_2gram_share, row.kept) == (
        0,
        pytest.approx(1 / 3),
        False,
    )


def test_counts_repeat_at_end_of_very_long_text(spark):
    text = f"a b c d e {generate_text(4, 600_000)} a b c d e"
    row = judge_repetition(create_documents_df(spark, [text])).drop("text").first()
    assert (row.n_words, row.n_repeat_words, row.kept) == (600_010, 10, True)


def test_share_rules_keep_high_quality_documents_that_pass_base_rules(
    spark, sample_dir
):
    high_quality_ids = {
        row["doc_id"] for row in read_rows(sample_dir, "labels") if row["quality"]
    }
    rejected_df = repetition_verdicts(spark, sample_dir).filter(
        "NOT kept AND NOT base_failed"
    )
    assert not high_quality_ids & {row.doc_id for row in rejected_df.collect()}
