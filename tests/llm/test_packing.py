"""Tests that sequence packing preserves all tokens, leaves no gaps and balances attention cost."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from hailmark.llm import frames
from hailmark.llm.packing import (
    AttentionCost,
    assemble_sequences,
    assign_by_cost,
    pack_documents,
)
from hailmark.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER, packed_pieces
from hailmark.llm.vocabulary import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    create_documents_df,
    generate_text,
    read_rows,
)


def reference_token_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 2] for encoding in encodings]


def assert_contiguous_and_get_ends(pieces, group_col, offset_col):
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == end_offsets[piece[group_col]] and piece.length > 0
        end_offsets[piece[group_col]] += piece.length
    return end_offsets


def test_packs_each_sample_token_once_into_fewest_sequences(spark, sample_dir):
    rows = read_rows(sample_dir, "documents")
    encoded = reference_token_ids(PACKING_TOKENIZER, [row["text"] for row in rows])
    tokens_by_doc = {
        row["doc_id"]: np.array(tokens, "<u4") for row, tokens in zip(rows, encoded)
    }
    pieces = packed_pieces(spark, sample_dir).collect()
    assert assert_contiguous_and_get_ends(pieces, "doc_id", "start") == {
        i: len(tokens) for i, tokens in tokens_by_doc.items()
    }
    for piece in pieces:
        assert piece.doc_tokens == len(tokens_by_doc[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
    sizes = assert_contiguous_and_get_ends(pieces, "sequence_id", "offset").values()
    assert max(sizes) == 4096 and len(sizes) == -(-sum(sizes) // 4096)


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, COUNTING_TOKENIZER])
def test_edge_case_and_long_texts_round_trip_through_sequences(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, n) for n in range(60)),
        generate_text(1, 30_000),
    ]
    docs = create_documents_df(spark, texts)
    packed = pack_documents(
        docs, resolve_tokenizer_path(name), 2, 64, bytes_per_pool=10**5
    )
    pieces = packed.cache().collect()
    tokens_by_doc = defaultdict(list)
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    for piece in sorted(pieces, key=lambda piece: piece.start):
        tokens = np.frombuffer(sequences[piece.sequence_id].token_ids, "<u4")
        tokens_by_doc[piece.doc_id] += tokens[piece.offset :][: piece.length].tolist()
    assert tokens_by_doc == dict(enumerate(reference_token_ids(name, texts)))
    assert all(sum(row.lengths) == row.n_tokens <= 64 for row in sequences.values())
    pools = {sequence_id >> 32 for sequence_id in sequences}
    assert len(pools) > 1 and sum(
        64 - row.n_tokens for row in sequences.values()
    ) < 64 * len(pools)


def test_packing_is_independent_of_partition_and_task_counts(spark, monkeypatch):
    rows = [(n, generate_text(n, n % 9)) for n in range(200)]
    path = resolve_tokenizer_path(PACKING_TOKENIZER)
    expected = to_multiset(
        pack_documents(documents(spark, rows, 1), path, 2, 50, bytes_per_pool=999), "*"
    )
    monkeypatch.setattr(frames, "MAX_TASKS", 2)
    result = pack_documents(documents(spark, rows, 5), path, 2, 50, bytes_per_pool=999)
    assert to_multiset(result, "*") == expected


def test_duplicate_rows_and_null_ids_are_packed_without_pool_skew(spark):
    docs = documents(spark, [(7, "the the"), (None, "the the")] * 1000)
    pieces = pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), 2, 9, bytes_per_pool=4000
    )
    assert to_multiset(pieces.cache(), "doc_id", "length") == {
        (7, 3): 1000,
        (None, 3): 1000,
    }
    pool_sizes = Counter(piece.sequence_id >> 32 for piece in pieces.collect())
    assert len(pool_sizes) == 4 and max(pool_sizes.values()) < 650


def test_packing_duplicate_ids_is_independent_of_row_order(spark):
    rows = [(None if n % 2 else 7, generate_text(n % 50, n % 9)) for n in range(200)]
    path = resolve_tokenizer_path(PACKING_TOKENIZER)
    forward_result, reversed_result = (
        to_multiset(
            pack_documents(
                documents(spark, input_rows, 1), path, 2, 50, bytes_per_pool=999
            ),
            "*",
        )
        for input_rows in (rows, rows[::-1])
    )
    assert forward_result == reversed_result


def test_duplicates_from_many_small_partitions_do_not_skew_pools(spark):
    docs = spark.range(0, 40, 1, 20).selectExpr("7 AS doc_id", "'the the' AS text")
    pieces = pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), 2, 9, bytes_per_pool=40
    )
    pool_sizes = Counter(piece.sequence_id >> 32 for piece in pieces.collect())
    assert pool_sizes.total() == 40 and max(pool_sizes.values()) < 14


@pytest.mark.parametrize("seed", range(20))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(seed):
    rng = random.Random(seed)
    cost = AttentionCost(1, 0.05)
    lengths = sorted(
        (rng.choice([1, 5, 5, 100, rng.randint(1, 99)]) for _ in range(60))
    )[::-1]
    sequences = [[] for _ in range(-(-sum(lengths) // 100))]
    expected = []
    for piece_index, length in enumerate(lengths):
        if candidates := [
            n for n, seq in enumerate(sequences) if sum(seq) + length <= 100
        ]:
            best_index = min(
                candidates, key=lambda n: sum(map(cost, sequences[n]), np.float64(0))
            )
            expected.append(
                (piece_index, 0, length, best_index, sum(sequences[best_index]))
            )
            sequences[best_index].append(length)
    assignments = assign_by_cost(lengths, 100, cost)
    assert assignments[: len(expected)] == expected
    assert sum(length for _, _, length, _, _ in assignments) == sum(lengths)


def test_balances_costs_better_than_first_fit():
    rng = random.Random(1)
    cost = AttentionCost(1, 1 / 1024)
    lengths = sorted(
        (min(int(rng.lognormvariate(5, 1)) + 1, 1500) for _ in range(3000))
    )[::-1]
    balanced_costs, first_fit = defaultdict(float), []
    for _, _, length, sequence_id, _ in assign_by_cost(lengths, 4096, cost):
        balanced_costs[sequence_id] += cost(length)
    for length in lengths:
        if (
            target := next(
                (seq for seq in first_fit if sum(seq) + length <= 4096), None
            )
        ) is None:
            first_fit.append(target := [])
        target.append(length)
    first_fit_std = np.std([sum(map(cost, seq)) for seq in first_fit])
    assert np.std(list(balanced_costs.values())) < first_fit_std / 2
