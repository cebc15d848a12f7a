import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm import search
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_words,
    generate_text,
    add_colliding_columns,
)
from tests.support import assert_same_rows, make_df, collect_sorted_rows

QUERIES_SCHEMA = "query_id bigint, text string"


def reference_search(rows, query, k):
    term_freqs = [(doc_id, Counter(reference_words(text))) for doc_id, text in rows]
    mean_length = sum(tf.total() for _, tf in term_freqs) / len(term_freqs)
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    idf = {
        term: math.log(1 + (len(term_freqs) - count + 0.5) / (count + 0.5))
        for term, count in doc_freqs.items()
    }
    hits = []
    for doc_id, tf in term_freqs:
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() / mean_length)
        term_scores = [
            idf[term] * tf[term] * 2.2 / (tf[term] + length_norm)
            for term in tf.keys() & set(reference_words(query))
        ]
        hits += [(doc_id, round(math.fsum(term_scores), 6))] * bool(term_scores)
    hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
    return [(rank, *hit) for rank, hit in enumerate(hits[:k], 1)]


@pytest.mark.parametrize("partitions, k", [(1, 3), (20, 10)])
def test_search_matches_brute_force_regardless_of_sharding(
    spark, tmp_path, partitions, k
):
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(seed, 5 + seed % 90, 800) for seed in range(600)],
        generate_text(0, 40_000),
        *["Tie w1"] * 40,
    ]
    rows = [*enumerate(texts), (None, "tie w1"), (None, "rare"), (20, texts[20])]
    queries = [
        *enumerate(
            [*EDGE_CASE_TEXTS, "W1", "tie", "rare w1 w1", "unknown", *texts[10:40]]
        ),
        (None, "w2 w3"),
    ]
    search.write_index(
        add_colliding_columns(documents(spark, rows, partitions)),
        index_dir := str(tmp_path / "an [index]"),
    )
    result = search.search(
        index_dir,
        add_colliding_columns(make_df(spark, queries + queries[-3:], QUERIES_SCHEMA)),
        k,
    )
    assert_same_rows(
        result,
        [
            (query_id, *hit)
            for query_id, query in queries
            for hit in reference_search(rows, query, k)
        ],
    )


def test_block_max_pruning_skips_full_scoring_for_most_documents():
    texts = [generate_text(seed, 50 + seed % 50) for seed in range(3000)]
    (shard,) = search._build_shards(
        iter([pa.record_batch({"doc_id": range(len(texts)), "text": texts})])
    )
    searcher = search._open_shard(
        {name: shard[name][0] for name in shard.schema.names}, search.Bm25(), 75
    )
    posting_list_ids = searcher.lists_of(search._count_terms(pa.array(texts[:1]))[0])
    weights = (
        np.log(len(texts) / shard["sizes"][0].values.to_numpy()[posting_list_ids])
        + 0.01
    )
    doc_indices, _ = searcher.top(posting_list_ids, weights, 10, 0.0)
    assert shard["doc_ids"][0][doc_indices[0]].as_py() == 0
    assert searcher.fully_scored < len(texts) / 4


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "...")]])
def test_corpus_without_terms_returns_no_results(spark, tmp_path, rows):
    search.write_index(documents(spark, rows), str(tmp_path))
    assert (
        collect_sorted_rows(
            search.search(str(tmp_path), make_df(spark, [(1, "word")], QUERIES_SCHEMA))
        )
        == []
    )


def test_empty_query_table_returns_no_results(spark, tmp_path):
    search.write_index(documents(spark, [(1, "word")]), str(tmp_path))
    assert (
        collect_sorted_rows(
            search.search(str(tmp_path), make_df(spark, [], QUERIES_SCHEMA))
        )
        == []
    )
