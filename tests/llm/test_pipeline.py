"""Pipeline integration tests, plus operator checks for empty tables and column name conflicts."""

import inspect
import os
import re
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import create_map, length, lit

import corpus_pipeline
from hailmark.llm import queries
from hailmark.llm.decontamination import find_contamination
from hailmark.llm.language import LanguageModel, identify_language
from hailmark.llm.licenses import scan_licenses
from hailmark.llm.repetition import judge_repetition
from hailmark.llm.simhash import near_duplicate_groups
from hailmark.llm.substrings import remove_repeated_passages
from hailmark.llm.token_counts import count_tokens
from hailmark.llm.toxicity import Lexicon, score_toxicity
from hailmark.llm.vocabulary import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    generate_text,
    write_corpus,
)
from tests.support import get_physical_plan

QUERIES = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    and name[0] != "_"
]

OPERATORS = {
    "packing": queries.training_pieces,
    "simhash": near_duplicate_groups,
    "substrings": remove_repeated_passages,
    "licenses": scan_licenses,
    "language": lambda docs: identify_language(docs, LanguageModel([], [], None, None)),
    "repetition": judge_repetition,
    "toxicity": lambda docs: score_toxicity(docs, Lexicon({"one": 9.0})),
    "benchmark": lambda docs: find_contamination(
        docs, docs.selectExpr("doc_id item_id", "text")
    ),
    "tokens": lambda docs: count_tokens(
        docs, resolve_tokenizer_path(queries.COUNTING_TOKENIZER)
    ),
}

CONFLICTING_COLUMNS = """
    N_Words kept base row salt key claims removed n_removed simhash component_id contaminated n_hit
    hit_spans score lang_pred terms licenses n_tokens n_bytes start pool copy odd.name back`tick
""".split()


def with_conflicting_columns(docs):
    return docs.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, create_map(lit("own"), lit(1)))
    )


@pytest.fixture(scope="module")
def no_corpus(sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no-corpus")
    for name in ("documents", "benchmark", "labels", "pages"):
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_tables_return_no_rows_without_cross_joins_or_row_udfs(
    spark, no_corpus, query
):
    result = query(spark, no_corpus)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result)
    )
    assert result.collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_conflicting_column_names_do_not_affect_results(spark, name):
    rows = [
        *enumerate(EDGE_CASE_TEXTS[:-1]),
        (None, None),
        *[(50, generate_text(1, 20))] * 2,
        (51, generate_text(1, 20)),
    ]
    baseline = OPERATORS[name](documents(spark, rows, parts=1))
    result = OPERATORS[name](with_conflicting_columns(documents(spark, rows, parts=1)))
    expected = sorted(map(str, baseline.collect()))
    assert sorted(map(str, result.select(baseline.columns).collect())) == expected
    assert len(expected) == len(rows)


def test_queries_run_without_package_installed_on_workers(sample_dir, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
from hailmark.llm import queries
from hailmark.session import build_session
spark = build_session("elsewhere", {{"spark.master": "local[2]"}})
for name in ("packed_pieces", "license_notices", "benchmark_overlap", "document_tokens"):
    assert getattr(queries, name)(spark, {sample_dir!r}).collect()
"""
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, env=env, check=True, timeout=300
    )


def test_invalid_utf8_is_decoded_as_replacement_character(spark):
    docs = spark.range(1).selectExpr("id AS doc_id", "string(X'61FF2062') AS text")
    assert OPERATORS["tokens"](docs).drop("text").first().n_bytes == 6
    assert OPERATORS["toxicity"](docs).drop("text").first().n_words == 2


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    original = generate_text(1, 3000)
    passage = generate_text(2, 60)
    question = generate_text(3, 15)
    texts = {
        0: original,
        1: f"{generate_text(4, 80)}\n\n  {passage} ",
        2: "spam " * 50,
        3: None,
        4: original,
        5: f"{original} edited",
        6: f"{generate_text(5, 200)}\n{passage}\n{generate_text(6, 200)}",
        7: passage,
        8: f"{generate_text(7, 50)} {question.upper()}",
        None: generate_text(8, 40),
    }
    data_dir = write_corpus(tmp_path, [], [question])
    docs = with_conflicting_columns(documents(spark, [*texts.items(), (1, texts[1])]))
    docs = docs.withColumns(
        {"n_chars": length("text"), "lang": lit(None).cast("string")}
    )
    removed_ids_by_stage = [{2, 3}, {4, 5}, {7}, {8}]
    for (name, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        stage(spark, docs, data_dir).write.parquet(f"{tmp_path}/{name}")
        input_dtypes, docs = docs.dtypes, spark.read.parquet(f"{tmp_path}/{name}")
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in removed_ids
        }
        assert (
            docs.dtypes == input_dtypes
            and {row.doc_id for row in docs.collect()} == texts.keys()
        )
    texts[6] = f"{generate_text(5, 200)}\n{generate_text(6, 200)}"
    remaining_rows = to_multiset(
        docs.filter("kept.own = 1 AND row.own = 1"), "doc_id", "text", "n_chars"
    )
    assert remaining_rows == {
        (doc_id, text, len(text)): 1 for doc_id, text in texts.items()
    }
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert {piece.doc_id for piece in pieces.collect()} == texts.keys()


def test_packed_sample_corpus_excludes_rejected_documents(spark, sample_dir):
    packed_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, sample_dir).collect()
    }
    rejected = (
        queries.repetition_verdicts(spark, sample_dir).filter("NOT kept").collect()
    )
    assert 700 < len(packed_ids) < 950 and not packed_ids & {
        row.doc_id for row in rejected
    }
