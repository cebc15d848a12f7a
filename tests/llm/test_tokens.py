import json
import zlib
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from footfall.llm import copies, jobs, packing, token_store, tokenizer
from footfall.llm.elias_fano import EliasFano
from footfall.llm.tokenizer import Encoder, resolve_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_colliding_columns,
)
from tests.support import collect_sorted_rows, run_duckdb_query

WORD_LEVEL = resolve_vocabulary_path("word_bpe_49k.json")
BYTE_LEVEL = resolve_vocabulary_path("byte_bpe_50k.json")
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000\u0301'sAΣé語1.,<",
    "  ",
    "\n\n",
    "'ll",
    "the",
    "<|endoftext|>",
]

get_reference_tokenizer = cache(Tokenizer.from_file)
get_encoder = cache(lambda path: Encoder(path, 1))


def reference_token_ids(path, text, end_id):
    return [
        *get_reference_tokenizer(path).encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


def encode_texts(path, texts):
    ids, offsets = get_encoder(path).encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


def token_ids_to_bytes(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("path", [WORD_LEVEL, BYTE_LEVEL])
@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(path, texts):
    assert get_encoder(path)._by_word
    assert encode_texts(path, texts) == [
        reference_token_ids(path, text, 1) for text in texts
    ]


def test_word_cache_resets_when_full(monkeypatch):
    monkeypatch.setattr(tokenizer, "MAX_REMEMBERED_WORDS", 50)
    for seed in range(4):
        assert encode_texts(BYTE_LEVEL, [generate_text(seed, 200)]) == [
            reference_token_ids(BYTE_LEVEL, generate_text(seed, 200), 1)
        ]
        assert len(get_encoder(BYTE_LEVEL)._words) <= 50 + 200


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    config = json.loads(Path(BYTE_LEVEL).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "prefixed.json").write_text(json.dumps(config))
    assert encode_texts(str(path), ["one\ntwo three", ""]) == [
        reference_token_ids(str(path), "one\ntwo three", 1),
        [1],
    ]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 50) | st.integers(0, 2**64 - 1)),
    st.integers(1, 60),
    st.integers(-5, 2**64),
)
def test_elias_fano_round_trip(values, repeats, limit):
    values = sorted(values * repeats)
    encoded = EliasFano.from_bytes(
        EliasFano.encode(np.array(values, np.uint64)).to_bytes()
    )
    assert encoded.select(np.arange(len(values))[::-1]).tolist() == values[::-1]
    assert encoded.count_below(limit) == sum(value < limit for value in values)


def test_elias_fano_offsets_use_near_optimal_space():
    offsets = np.cumsum(np.random.default_rng(0).integers(1, 2000, 100_000))
    assert (
        8 * len(EliasFano.encode(offsets).to_bytes()) / len(offsets)
        < np.log2(1000) + 2.2
    )


def test_token_store_returns_documents_in_id_order(spark, as_if_large, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 100_000),
        *[generate_text(seed, seed % 40) for seed in range(700)],
    ]
    rows = [
        (None, "a"),
        (None, "b"),
        (-(2**63), "lowest"),
        *[(3 * n - 90, text) for n, text in enumerate(texts)],
    ]
    rows += [(5000, "twice"), (5000, "twice"), (5000, "zed"), (2**63 - 1, "highest")]
    expected, start = [], 0
    for doc_id, text in sorted(
        rows,
        key=lambda row: (
            row[0] is not None,
            row[0],
            zlib.crc32((row[1] or "").encode()),
        ),
    ):
        ids = reference_token_ids(WORD_LEVEL, text, 1)
        expected.append((start, doc_id, len(ids), token_ids_to_bytes(ids)))
        start += len(ids)

    store_dir = str(tmp_path / "a 100% [store]")
    token_store.write_token_store(
        add_colliding_columns(documents(spark, rows)), store_dir, WORD_LEVEL, 1
    )
    columns = "start", "doc_id", "n_tokens", "ids"
    assert len(list(Path(store_dir).glob("*.tokens"))) > 1
    assert (
        collect_sorted_rows(token_store.read_token_store(spark, store_dir), *columns)
        == expected
    )
    docs_in_range = token_store.read_token_store(spark, store_dir, between=(-90, 1000))
    assert collect_sorted_rows(docs_in_range, *columns) == [
        row for row in expected[2:] if -90 <= row[1] <= 1000
    ]
    with pytest.raises(FileExistsError):
        token_store.write_token_store(documents(spark, rows), store_dir, WORD_LEVEL, 1)


def test_heavily_duplicated_rows_are_distributed_across_shards(
    spark, as_if_large, monkeypatch, tmp_path
):
    monkeypatch.setattr(copies, "CROWD_BYTES", 100)
    rows = [(None, None)] * 200 + [(1, "c")] * 2 + [(2, "a b")] * 900 + [(3, "d")]
    token_store.write_token_store(
        add_colliding_columns(documents(spark, rows)), str(tmp_path), WORD_LEVEL, 1
    )
    stored_rows = collect_sorted_rows(
        token_store.read_token_store(spark, str(tmp_path)), "start", "doc_id", "ids"
    )
    assert [row[1:] for row in stored_rows] == [
        (doc_id, token_ids_to_bytes(reference_token_ids(WORD_LEVEL, text, 1)))
        for doc_id, text in rows
    ]
    assert max(
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "manifest")), "n_docs")
    ) < (len(rows) / 4,)


def test_large_token_ids_are_stored_in_32_bits(spark, tmp_path):
    docs = documents(spark, [(-(2**63), "a"), (2**63 - 1, None)])
    token_store.write_token_store(docs, str(tmp_path), WORD_LEVEL, 70_000)
    stored_rows = collect_sorted_rows(
        token_store.read_token_store(spark, str(tmp_path)), "doc_id", "ids"
    )
    assert stored_rows == [
        (-(2**63), token_ids_to_bytes(reference_token_ids(WORD_LEVEL, "a", 70_000))),
        (2**63 - 1, token_ids_to_bytes([70_000])),
    ]


def test_empty_input_produces_empty_store_and_no_sequences(spark, tmp_path):
    token_store.write_token_store(documents(spark, []), str(tmp_path), WORD_LEVEL, 1)
    assert collect_sorted_rows(token_store.read_token_store(spark, str(tmp_path))) == []
    assert packing.pack_sequences(documents(spark, []), BYTE_LEVEL, 0).collect() == []


@given(st.lists(st.integers(1, 20), max_size=80))
def test_first_fit_decreasing_matches_brute_force(sizes):
    bins = []
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        candidate_bins = [
            items
            for items in bins
            if sum(sizes[other] for other in items) + sizes[item] <= 20
        ]
        (candidate_bins[0] if candidate_bins else bins).append(
            item if candidate_bins else [item]
        )
    assert packing.first_fit_decreasing(sizes, 20) == bins


def test_each_token_is_packed_once_regardless_of_partitioning(spark, as_if_large):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(0, 20_000),
                *[generate_text(seed, seed % 50) for seed in range(400)],
            ]
        ),
        (None, "x"),
    ]
    input_dfs = [
        add_colliding_columns(documents(spark, rows, num_partitions))
        for num_partitions in (1, 5)
    ]
    options = {"end_id": 0, "capacity": 64, "pad_id": 9, "group_bytes": 50_000}
    first, second = (
        sorted(packing.pack_sequences(docs, BYTE_LEVEL, **options).collect())
        for docs in input_dfs
    )
    assert first == second and len({sequence.sequence_id for sequence in first}) == len(
        first
    )
    assert len({sequence.sequence_id >> 32 for sequence in first}) > 1
    pieces_by_doc = {doc_id: {} for doc_id, _ in rows}
    for sequence in first:
        ids, offset = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for piece in sequence.pieces:
            assert (
                piece.offset == offset
                and piece.start not in pieces_by_doc[piece.doc_id]
            )
            offset += piece.length
            pieces_by_doc[piece.doc_id][piece.start] = ids[piece.offset : offset]
        assert offset == sequence.n_tokens and ids[offset:] == [9] * (64 - offset) * (
            offset.bit_count() > 1
        )
    for doc_id, text in rows:
        assert [
            token for _, ids in sorted(pieces_by_doc[doc_id].items()) for token in ids
        ] == reference_token_ids(BYTE_LEVEL, text, 0)


def test_heavily_duplicated_rows_are_all_packed_and_distributed_across_groups(spark):
    docs = documents(spark, [(1, "a b")] * 500)
    sequences = packing.pack_sequences(
        docs, BYTE_LEVEL, 0, 6, group_bytes=100
    ).collect()
    group_sizes = Counter(
        sequence.sequence_id >> 32 for sequence in sequences for _ in sequence.pieces
    )
    assert max(group_sizes.values()) < 50
    assert sum(len(sequence.pieces) for sequence in sequences) == 500
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)


def test_token_jobs_match_reference_tokenizer(spark, shop_dir):
    texts = run_duckdb_query(
        "SELECT doc_id, text FROM documents ORDER BY doc_id", shop_dir
    )
    encoded_docs = [reference_token_ids(WORD_LEVEL, text, 1) for _, text in texts]
    starts = np.cumsum([0, *map(len, encoded_docs)]).tolist()
    expected = [
        (row[0], start, len(ids), zlib.crc32(token_ids_to_bytes(ids)))
        for row, start, ids in zip(texts, starts, encoded_docs)
    ]
    assert collect_sorted_rows(jobs.build_token_store(spark, shop_dir)) == expected

    ids = {doc_id: reference_token_ids(BYTE_LEVEL, text, 0) for doc_id, text in texts}
    pieces = collect_sorted_rows(jobs.pack_corpus(spark, shop_dir))
    for doc_id, start, length, checksum, doc_tokens, _, offset in pieces:
        assert checksum == zlib.crc32(
            token_ids_to_bytes(ids[doc_id][start : start + length])
        )
        assert doc_tokens == len(ids[doc_id]) and offset + length <= 1024
    total_tokens = sum(piece[2] for piece in pieces)
    assert total_tokens == sum(
        map(len, ids.values())
    ) and total_tokens > 0.99 * 1024 * len({piece[5] for piece in pieces})
