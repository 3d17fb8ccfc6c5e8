"""Test lexicon matching against hand-computed results and lexicon training by held-out accuracy.

All insults here, plain and obfuscated, are synthetic test data.
"""

import math
import os
import random
from itertools import product

import pytest
from pyspark.sql.functions import expr

from hailmark.llm.lexicon import TermMatcher
from hailmark.llm.queries import toxicity_scores
from hailmark.llm.toxicity import EXCEPTIONS, Lexicon, learn_lexicon, score_toxicity
from hailmark.runtime import SizeLimitError
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column,
    create_documents_df,
    generate_text,
    read_rows,
)

TERMS = ["idiot*", "loser", "trash", "ass", "shut up", "fail", "dumb+"]


def create_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("IDIOT!! idiots, idiotic", {"idiot*": 3}),
        (
            "1d10t l0s3r 1oser tr@sh a$s",
            {"idiot*": 1, "loser": 2, "trash": 1, "ass": 1},
        ),
        ("іdіоt ｌｏｓｅｒ ТRАЅН 𝐭𝐫𝐚𝐬𝐡", {"idiot*": 1, "loser": 1, "trash": 2}),
        ("lósér tra\u200bsh lo\u00adser", {"loser": 2, "trash": 1}),
        ("trash$$$ loser!You Shut\n  UP", {"trash": 1, "loser": 1, "shut up": 1}),
        ("dumb, dumber and DUMBEST dumb", {"dumb+": 2}),
        ("closer classic trashy 455 fall", {}),
        ("a tr4sh can, you trash; idiot-proof", {"trash": 1}),
    ],
)
def test_matches_obfuscated_terms_and_ignores_benign_words(text, found):
    assert TermMatcher(TERMS, EXCEPTIONS).count(text)[1] == found


def test_score_normalizes_term_weights_by_sqrt_of_word_count(spark):
    texts = [
        "you loser, loser trash",
        f"{generate_text(1, 249_999)} loser",
        *EDGE_CASE_TEXTS,
    ]
    scored_df = score_toxicity(
        create_documents_df(spark, texts), Lexicon({"loser": 5, "trash": 2}, bias=-4)
    )
    logits = [-4 + 12 / 2, -4 + 5 / 500, *[-4] * len(EDGE_CASE_TEXTS)]
    assert column(scored_df, "score") == pytest.approx(
        [1 / (1 + math.exp(-x)) for x in logits]
    )


def test_detects_held_out_toxic_documents_despite_flipped_labels(spark, tmp_path):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    true_labels = {row["doc_id"]: row["toxic"] for row in read_rows(data_dir, "labels")}
    toxic_expr = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet").withColumn(
        "toxic", toxic_expr
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    scored_rows = toxicity_scores(spark, str(tmp_path)).filter("held_out").collect()
    outcomes = [
        (true_labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.doc_id in true_labels
    ]
    true_positives, false_negatives, false_positives = map(
        outcomes.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_positives > 0.85 * (true_positives + false_negatives)
        and false_positives < 0.05 * true_positives
    )


def test_near_duplicates_of_toxic_text_do_not_displace_insults_from_lexicon(spark):
    rng = random.Random(2)
    shared_text = generate_text(0, 300)
    insults = ["blorp", "zinker", "zinkish", "zinkhead"]
    texts = [f"{generate_text(n, 30)} {rng.choice(insults)}" for n in range(1, 81)]
    texts += [f"{shared_text} blorp copy{n}" for n in range(400)]
    texts += [generate_text(n, 30) for n in range(100, 500)]
    labels_df = create_labels_df(spark, ((n, int(n < 480)) for n in range(len(texts))))
    lexicon = learn_lexicon(create_documents_df(spark, texts), labels_df, max_terms=40)
    assert lexicon.weights.keys() == {"blorp", "zink+"}


def test_learns_shared_prefix_of_rare_insults_from_three_documents(spark):
    suffix_groups = ["a b c d", "e f g h", "i j k l"]
    texts = [
        f"{generate_text(n, 30)} zink{suffixes.replace(' ', ' zink')}"
        for n, suffixes in enumerate(suffix_groups)
    ]
    texts += [f"{generate_text(n, 30)} blorp" for n in range(3, 60)]
    texts += [generate_text(n, 30) for n in range(60, 120)]
    labels_df = create_labels_df(spark, ((n, int(n < 60)) for n in range(len(texts))))
    assert learn_lexicon(
        create_documents_df(spark, texts), labels_df
    ).weights.keys() == {"blorp", "zink+"}


def test_learns_thousands_of_terms_and_raises_above_max_terms(spark):
    insults = ["".join(letters) for letters in product("bcdfghjkmnpqrs", repeat=3)]
    rng, texts = random.Random(3), []
    for _ in range(25):
        shuffled = rng.sample(insults, len(insults))
        texts += [" ".join(shuffled[start::49]) for start in range(49)]
    labels_df = create_labels_df(
        spark, ((n, int(n < len(texts))) for n in range(2 * len(texts)))
    )
    docs_df = create_documents_df(
        spark, texts + [generate_text(n, 56) for n in range(len(texts))]
    )
    assert learn_lexicon(docs_df, labels_df).weights.keys() == set(insults)
    with pytest.raises(SizeLimitError):
        learn_lexicon(docs_df, labels_df, max_terms=2_000)


@pytest.mark.parametrize(
    "rows", [[], [(0, 1)], [(0, 0), (1, None), (None, 1), (77, 1), (0, 0)]]
)
def test_predicts_non_toxic_when_a_label_class_is_missing(spark, rows):
    docs_df = create_documents_df(spark, ["you loser", None])
    lexicon = learn_lexicon(docs_df, create_labels_df(spark, rows))
    assert (
        lexicon.weights == {}
        and max(column(score_toxicity(docs_df, lexicon), "score")) < 0.5
    )
