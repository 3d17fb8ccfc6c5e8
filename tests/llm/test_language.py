"""Tests for language identification, including held-out accuracy and gradient checks."""

import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import expr

from hailmark.llm.frames import stratified_sample
from hailmark.llm.language import (
    WINDOW_BYTES,
    LanguageModel,
    TrainingConfig,
    identify_language,
    train_language_model,
)
from hailmark.llm.queries import document_languages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    column,
    create_documents_df,
    read_rows,
)

# Two synthetic languages that share an alphabet and differ only in letter order.
SYLLABLES = {"up": ["abc", "def", "géh"], "down": ["cba", "fed", "hég"]}
FAST_TRAINING = TrainingConfig(steps=150)


def generate_sentence(lang, num_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=2)) for _ in range(num_words)
    )


def create_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_sentence(lang, 40, n), lang)
        for n, lang in enumerate(list(SYLLABLES) * 20)
    ]
    rows += [*rows[:3], (None, "xyz", "other"), (90, "xyz", None), (91, None, "other")]
    return train_language_model(create_labelled_df(spark, rows), FAST_TRAINING)


def test_held_out_predictions_are_accurate_with_labels_masked(
    spark, sample_dir, tmp_path
):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")
    }
    masked_lang = expr("if(crc32(string(doc_id)) % 4 = 2, 'withheld', lang)")
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").withColumn(
        "lang", masked_lang
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    held_out = document_languages(spark, str(tmp_path)).filter("held_out").collect()
    assert 200 < len(held_out) < 300
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out]) > 0.98
    )


def test_training_skips_rows_missing_id_label_or_letters(model):
    assert model.languages == ["down", "up"]


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    long_text = (
        f"{generate_sentence('up', 100_000)} {generate_sentence('down', 300_000)}"
    )
    texts = [
        "abcdef",
        generate_sentence("down", 5).upper().replace(" ", "!! "),
        long_text,
    ]
    predictions = (
        identify_language(create_documents_df(spark, texts), model).drop("text").cache()
    )
    assert column(predictions, "lang_pred") == ["up", "down", "down"]
    assert column(predictions, "score")[2] == pytest.approx(0.75, abs=0.02)


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "😀 € ١٢", "日"]
    for row in identify_language(create_documents_df(spark, texts), model).collect():
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([(1, "a", "one")], ("one", 1))]
)
def test_training_with_zero_or_one_language(spark, rows, expected):
    model = train_language_model(create_labelled_df(spark, rows), FAST_TRAINING)
    assert (
        identify_language(create_documents_df(spark, ["text"]), model).first()[2:]
        == expected
    )


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    loaded = LanguageModel.load(spark, f"{tmp_path}/model")
    assert loaded.languages == model.languages
    assert all(map(np.array_equal, loaded.parameters, model.parameters))


def test_gradients_match_finite_differences(model):
    rng = np.random.default_rng(3)
    *filters, weights, bias = (
        rng.normal(0, 0.3, param.shape) for param in model.parameters
    )
    model = replace(model, filters=filters, weights=weights, bias=bias)
    windows = rng.integers(0, 256, (4, WINDOW_BYTES))
    labels = np.array([0, 1, 1, 0])

    def loss():
        return -np.log(model.probabilities(windows)[range(4), labels]).mean()

    for param, gradient in zip(model.parameters, model.gradients(windows, labels)):
        perturbation = rng.normal(0, 1e-8, param.shape)
        loss_before = loss()
        param += perturbation
        assert loss() - loss_before == pytest.approx(
            np.sum(gradient * perturbation), rel=1e-3
        )


def test_stratified_sample_is_bounded_and_keeps_rare_labels(spark):
    labels = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id < 5, 'rare', 'common') AS label"
    )
    sample = stratified_sample(labels, max_rows=100)
    assert to_multiset(sample, "label", "weight") == {
        ("rare", 1): 5,
        ("common", 29_995 / 50): 50,
    }
