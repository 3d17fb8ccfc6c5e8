"""Test SimHash fingerprints, Hamming search and near-duplicate grouping against brute force."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
import xxhash

from hailmark.llm.components import connected_components
from hailmark.llm.hamming import find_near_pairs
from hailmark.llm.queries import simhash_groups
from hailmark.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    with_simhash,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    column,
    documents,
    create_documents_df,
    generate_text,
    read_rows,
    words_of,
    write_corpus,
)


def fingerprint(text, size=3):
    words = [word.encode().lower() for word in words_of(text)]
    shingles = [
        words[i : i + size] for i in range(max(len(words) - size + 1, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    bits = (
        "01"[2 * bit_column.count("1") > len(hashes)] for bit_column in zip(*hashes)
    )
    return int("0" + "".join(bits), 2)


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def generate_clustered_hashes(
    seed, n_random_centres, samples_per_centre, bit_positions
):
    rng = random.Random(seed)
    codes = {
        centre ^ sum(1 << bit for bit in rng.sample(bit_positions, rng.randrange(5)))
        for centre in [
            0,
            2**64 - 1,
            *(rng.getrandbits(64) for _ in range(n_random_centres)),
        ]
        for _ in range(samples_per_centre)
    }
    return sorted(code - 2**63 for code in codes)


@pytest.mark.parametrize("size", [1, 3, 5])
def test_fingerprints_match_reference_for_edge_cases_bit_ties_and_long_texts(
    spark, size
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, n, 4).upper() for n in range(9)),
        generate_text(1, 70_000),
    ]
    actual = column(with_simhash(create_documents_df(spark, texts), size), "simhash")
    assert [value % 2**64 for value in actual] == [
        fingerprint(text, size) for text in texts
    ]


@pytest.mark.parametrize(
    ("max_distance", "segments"), [(0, None), (2, None), (3, 4), (4, 2)]
)
def test_hamming_search_finds_each_near_pair_once(spark, max_distance, segments):
    codes = generate_clustered_hashes(
        max_distance, 6, 60, [*range(0, 64, 5), 31, 32, 63]
    )
    pairs_df = find_near_pairs(
        spark.createDataFrame(pa.table({"code": codes})), max_distance, segments
    )
    expected = [
        pair for pair in combinations(codes, 2) if distance(*pair) <= max_distance
    ]
    assert to_multiset(pairs_df, "code", "neighbour") == Counter(expected)


def test_splits_oversized_buckets_without_losing_pairs(spark):
    codes = generate_clustered_hashes(7, 0, 400, [0, 17, *range(32, 64, 2), 63])
    pairs_df = find_near_pairs(
        spark.createDataFrame(pa.table({"code": codes})), 2, max_bucket=12
    )
    expected = [pair for pair in combinations(codes, 2) if distance(*pair) <= 2]
    assert to_multiset(pairs_df, "code", "neighbour") == Counter(expected)


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = random.Random(2).sample(range(-50, 50), 100)
    edges = [*pairwise(chain), *((900, leaf) for leaf in range(100, 400)), (7000, 7000)]
    edges += [(1000, 1001), (1001, 1000)]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert to_multiset(components_df, "node", "root") == Counter(
        (n, r) for n, r in roots.items() if n != r
    )


def test_groups_of_sample_and_edited_texts_match_brute_force(
    spark, sample_dir, tmp_path
):
    texts = [row["text"] for row in read_rows(sample_dir, "documents")]
    texts += [
        f"{text} {generate_text(0, n_added)}"
        for text in texts[:20]
        for n_added in range(1, 9)
    ]
    simhashes = dict(enumerate(map(fingerprint, texts)))
    edges = [
        (a, b)
        for a, b in combinations(simhashes, 2)
        if distance(simhashes[a], simhashes[b]) <= 2
    ]
    assert any(simhashes[a] != simhashes[b] for a, b in edges)
    roots = reference_connected_components(simhashes, edges)
    assert to_multiset(
        simhash_groups(spark, write_corpus(tmp_path, texts, [])), "*"
    ) == Counter(
        (doc_id, f"{simhashes[doc_id]:016x}", root) for doc_id, root in roots.items()
    )


ROWS = [
    *[(5, "a b c d")] * 3,
    (9, "A  b c\nD"),
    (None, "a b c d"),
    (5, generate_text(1, 30)),
    *[(None, generate_text(2, 30))] * 2,
    (2, None),
    (3, " "),
]


def test_grouping_handles_duplicate_rows_duplicate_ids_and_nulls(spark):
    assert to_multiset(
        near_duplicate_groups(documents(spark, ROWS)), "doc_id", "component_id"
    ) == {
        (5, 5): 4,
        (9, 5): 1,
        (None, 5): 1,
        (None, None): 2,
        (2, 2): 1,
        (3, 2): 1,
    }


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    duplicates = [(doc_id, generate_text(3, 30)) for doc_id in range(100, 5_100)]
    deduplicated_df = drop_near_duplicates(documents(spark, [*ROWS, *duplicates]))
    assert to_multiset(deduplicated_df, "*") == Counter(
        [ROWS[0], ROWS[5], ROWS[6], (2, None), duplicates[0]]
    )
