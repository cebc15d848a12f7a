import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from footfall.llm import jaccard_join, shingle_census, signature_tree
from footfall.llm.components import connected_components
from footfall.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from footfall.llm.text import digest, select_id_and_text
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    lower_ascii,
    generate_text,
    replace_random_words,
    add_colliding_columns,
)
from tests.support import assert_same_rows, make_df, collect_sorted_rows

BOILERPLATE = generate_text(99, 60)
SEQUENTIAL_WORDS = [f"n{number}" for number in range(400)]


def corpus():
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two Words",
        "two\twords ",
        "two words more",
        "É a b c d",
        "é a b c d",
    ]
    texts += [" ".join(SEQUENTIAL_WORDS[:size]) for size in (7, 8)]
    texts += [
        " ".join(SEQUENTIAL_WORDS[start : start + 100]) for start in range(10, 300, 12)
    ]
    texts += [
        replace_random_words(generate_text(1, 120), seed, seed % 5)
        for seed in range(90)
    ]
    texts += [
        f"{BOILERPLATE} {generate_text(seed, seed % 30)}" for seed in range(100, 160)
    ]
    texts += [
        generate_text(2, 30_000),
        replace_random_words(generate_text(2, 30_000), 3, 500),
        "ha " * 500,
        "ha " * 7,
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


def reference_shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def reference_similar_pairs(sets, percent=75):
    return {
        (a, b): len(sets[a] & sets[b])
        for a, b in combinations(range(len(sets)), 2)
        if sets[a] & sets[b]
        and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    }


def reference_component_roots(num_nodes, edges):
    roots = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = [low if root == high else root for root in roots]
    return roots


def signature_tree_pairs(sets, percent, on_left=None):
    tokens = np.array([token for members in sets for token in sorted(members)])
    return signature_tree.find_similar_sets(
        tokens, np.array(list(map(len, sets))), percent, on_left
    )


@pytest.fixture
def small_tiles(as_if_large, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_SETS", 8)
    monkeypatch.setattr(shingle_census, "TEXT_BYTES_PER_BUCKET", 20_000)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 9), min_size=1), st.booleans()),
        min_size=1,
        max_size=90,
    ),
    st.integers(1, 100),
)
def test_signature_tree_matches_brute_force(rows, percent):
    sets, sides = zip(*rows)
    reference_pairs = reference_similar_pairs(sets, percent)
    for on_left in (None, np.array(sides)):
        pairs = signature_tree_pairs(sets, percent, on_left)
        expected = {
            (a, b): n
            for (a, b), n in reference_pairs.items()
            if on_left is None or sides[a] != sides[b]
        }
        assert sorted((tuple(sorted((a, b))), n) for a, b, n in zip(*pairs)) == sorted(
            expected.items()
        )
        assert signature_tree.label_components(
            len(sets), pairs
        ).tolist() == reference_component_roots(len(sets), expected)


def test_signature_tree_prunes_most_dissimilar_pairs(monkeypatch):
    comparison_counts = []
    original_count_bits = signature_tree._count_bits
    monkeypatch.setattr(
        signature_tree,
        "_count_bits",
        lambda pairs: comparison_counts.append(len(pairs))
        or original_count_bits(pairs),
    )
    monkeypatch.setattr(signature_tree, "WORDS_PER_STEP", 10_000)
    duplicated_sets = [set(range(i // 2 * 20, i // 2 * 20 + 20)) for i in range(1000)]
    assert len(signature_tree_pairs(duplicated_sets, 75).left) == 500
    assert sum(comparison_counts) < 1000 * 999 / 2 / 50


@pytest.mark.parametrize(
    "texts", [corpus(), [(1, ""), (2, None)]], ids=["linked", "wordless"]
)
def test_relayed_and_direct_counting_produce_same_prefixes(
    spark, small_tiles, monkeypatch, texts
):
    docs = select_id_and_text(documents(spark, texts, partitions=9)).withColumn(
        "digest", digest(col("text"))
    )
    direct_rows = collect_sorted_rows(shingle_census.compute_rare_prefixes(docs, 5, 75))
    monkeypatch.setattr(shingle_census, "MAX_DIRECT_BUCKETS", 0)
    assert (
        collect_sorted_rows(shingle_census.compute_rare_prefixes(docs, 5, 75))
        == direct_rows
    )


def test_relayed_count_requests_stay_batched_at_100_tb():
    num_buckets = 10**14 // shingle_census.TEXT_BYTES_PER_BUCKET
    batch = pa.record_batch(
        {"doc_id": [1], "digest": [b""], "text": [generate_text(0, 700_000)]}
    )
    _, requests = shingle_census._build_count_requests(
        batch, 0, 5, num_buckets, relayed=True
    )
    assert len(requests) < 700_000 / 150


@pytest.mark.parametrize("direct_buckets", [1000, 0], ids=["direct", "relayed"])
def test_groups_match_brute_force(spark, small_tiles, monkeypatch, direct_buckets):
    monkeypatch.setattr(shingle_census, "MAX_DIRECT_BUCKETS", direct_buckets)
    rows = corpus()
    sets = [reference_shingles(text) for _, text in rows]
    roots = reference_component_roots(len(sets), reference_similar_pairs(sets))
    result = find_near_duplicate_groups(
        add_colliding_columns(documents(spark, rows, partitions=7))
    )
    assert collect_sorted_rows(result) == [
        (doc_id, len(sets[doc_id]), roots[doc_id]) for doc_id, _ in rows
    ]


def test_pairs_match_brute_force(spark, small_tiles):
    rows = corpus()
    sets = [reference_shingles(text) for _, text in rows]
    first_id_by_text = {text: doc_id for doc_id, text in reversed(rows)}
    overlaps = {
        pair: overlap
        for pair, overlap in reference_similar_pairs(sets).items()
        if set(pair) <= set(first_id_by_text.values())
    }
    expected = [
        (a, b, overlap, overlap / len(sets[a] | sets[b]))
        for (a, b), overlap in overlaps.items()
    ]
    assert any(similarity == 0.75 for *_, similarity in expected)
    assert_same_rows(find_similar_pairs(documents(spark, rows)), expected)


@pytest.mark.parametrize(
    "own_words", [2, 16], ids=["near copies", "pages around one passage"]
)
def test_large_group_avoids_all_pairs_tile_comparison(spark, monkeypatch, own_words):
    input_counts = []
    original_walk_trees = jaccard_join._walk_trees

    def walk_trees_spy(tile_pairs, *args, **kwargs):
        input_counts.append(tile_pairs.count())
        return original_walk_trees(tile_pairs, *args, **kwargs)

    monkeypatch.setattr(jaccard_join, "_walk_trees", walk_trees_spy)
    monkeypatch.setattr(jaccard_join, "TILE_SETS", 16)
    suffixes = [
        "",
        *[
            "".join(f" own{page}x{word}" for word in range(own_words))
            for page in range(799)
        ],
    ]
    texts = [BOILERPLATE + suffix for suffix in suffixes]
    assert set(
        collect_sorted_rows(
            find_near_duplicate_groups(documents(spark, enumerate(texts))),
            "component_id",
        )
    ) == {(0,)}
    assert sum(input_counts) < 4 * len(texts)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    first = generate_text(1, 80)
    second = generate_text(2, 80)
    third = generate_text(3, 80)
    expected = [
        (3, first),
        (None, second),
        (7, third),
        (7, "another text"),
        (8, None),
        (8, None),
        (9, ""),
    ]
    duplicates = [
        (3, first),
        (4, first),
        (None, first),
        (5, replace_random_words(first, 1, 1)),
        (None, second),
        (10, third.upper()),
    ]
    result = drop_near_duplicates(
        add_colliding_columns(documents(spark, expected + duplicates))
    )
    assert_same_rows(result.select("doc_id", "text"), expected)
    assert_colliding_columns_preserved(result)


def test_empty_corpus_has_no_groups(spark):
    assert collect_sorted_rows(find_near_duplicate_groups(documents(spark, []))) == []


def test_connected_components_on_shuffled_chain(spark):
    nodes = random.Random(1).sample(range(40), 40)
    edges = [*zip(nodes, nodes[1:]), (50, 51), (51, 50), (60, 60)]
    result = connected_components(make_df(spark, edges, "left bigint, right bigint"))
    assert collect_sorted_rows(result) == [
        *[(node, 0) for node in range(1, 40)],
        (51, 50),
    ]
