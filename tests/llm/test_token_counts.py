"""Test token counts against the `tokenizers` library."""

import json
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hailmark.llm import vocabulary
from hailmark.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER, document_tokens
from hailmark.llm.token_counts import TokenCounter, count_after_merging, count_tokens
from hailmark.llm.vocabulary import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column,
    create_documents_df,
    generate_text,
    read_rows,
    write_corpus,
)

TEXT_FRAGMENTS = [
    *" \n\t.,!?'aZé1\u00a0\u0085\u2028\u3000\u0301\x1c",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]
TEXT_FRAGMENTS += [*"#×÷ßЯİ-", "'S", "J\u030c", "<|ENDOFTEXT|>"]


def reference_token_counts(path, texts):
    tokenizer = Tokenizer.from_file(str(path))
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.fixture(scope="module", params=[COUNTING_TOKENIZER, PACKING_TOKENIZER])
def counter(request):
    return TokenCounter(resolve_tokenizer_path(request.param))


def test_sample_document_counts_match_reference(spark, sample_dir):
    rows = read_rows(sample_dir, "documents")
    counts = reference_token_counts(
        resolve_tokenizer_path(COUNTING_TOKENIZER), [row["text"] for row in rows]
    )
    assert sorted(document_tokens(spark, sample_dir).collect()) == sorted(
        (row["doc_id"], len(row["text"].encode()), n, n > 1024)
        for row, n in zip(rows, counts)
    )


def test_counts_edge_case_texts_and_very_long_words(spark):
    long_word = "".join(random.Random(1).choices("aeinrst", k=200_000))
    texts = [*EDGE_CASE_TEXTS, long_word, generate_text(1, 300_000)]
    path = resolve_tokenizer_path(COUNTING_TOKENIZER)
    counts_df = count_tokens(create_documents_df(spark, texts), path)
    assert column(counts_df, "n_tokens") == reference_token_counts(path, texts)
    assert column(counts_df, "n_bytes") == [
        len((text or "").encode()) for text in texts
    ]


def test_count_exactly_at_limit_is_not_flagged(spark, tmp_path):
    counts_df = document_tokens(
        spark, write_corpus(tmp_path, [" a" * 1024, " a" * 1025], [])
    )
    assert column(counts_df, "over_limit") == [False, True]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
def test_counts_match_library_for_arbitrary_texts(counter, texts):
    assert counter(pa.array(texts)).tolist() == [
        len(counter.encode(text)) for text in texts
    ]


def test_chunking_preserves_counts_across_common_unicode_scripts(counter):
    texts = [f"T{chr(code)}. {chr(code)}  {chr(code)}\n" for code in range(0x3100)]
    assert counter(pa.array(texts)).tolist() == [
        len(counter.encode(text)) for text in texts
    ]


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    assert (
        count_after_merging(list("abc"), {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2})
        == 2
    )
    assert (
        count_after_merging(list("abc"), {("a", "b"): 0, ("b", "c"): 1, ("ab", "c"): 2})
        == 1
    )
    assert count_after_merging(list("aaa"), {("a", "a"): 0, ("a", "aa"): 1}) == 2
    assert count_after_merging([], {}) == 0


def test_chunk_cache_eviction_preserves_counts(counter, monkeypatch):
    monkeypatch.setattr(vocabulary, "MAX_REMEMBERED_BYTES", 300)
    for text in (generate_text(seed, 30, 20) for seed in range(5)):
        assert counter(pa.array([text]))[0] == len(counter.encode(text))


def test_other_tokenizers_fall_back_to_whole_texts_or_are_rejected(tmp_path):
    config = json.loads(resolve_tokenizer_path(COUNTING_TOKENIZER).read_text())
    path = tmp_path / "t"
    config["pre_tokenizer"]["add_prefix_space"] = True
    path.write_text(json.dumps(config))
    texts = ["one, two.\nthree", ""]
    assert TokenCounter(path)(pa.array(texts)).tolist() == reference_token_counts(
        path, texts
    )
    config["model"]["dropout"] = 0.1
    path.write_text(json.dumps(config))
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        TokenCounter(path)
