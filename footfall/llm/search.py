"""Exact top-k BM25 search over a sharded inverted index.

An index is a folder with two Parquet tables: ``shards``, where each row holds the postings of a few thousand documents,
and ``terms``, the corpus-wide document frequencies. Texts are indexed within their input partitions, without a shuffle.
Every shard scores with corpus-wide statistics, so merging the per-shard top k gives the exact global top k.

Terms are runs of ASCII letters, digits and non-ASCII characters, ASCII-lowercased and stored as 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    col,
    collect_set,
    count,
    desc,
    inline,
    log1p,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from footfall.llm.batches import (
    MAX_BATCH_ROWS,
    iter_bounded_batches,
    hash_strings,
    to_single_row_list,
    run_start_mask,
    split_words,
    translate_bytes,
)
from footfall.llm.shared_files import require_empty_folder
from footfall.llm.text import select_id_and_text, text_or_empty
from footfall.llm.wand import Postings, Searcher
from footfall.sources.arrow_files import list_file_sizes, open_input
from footfall.sources.files import Store, escape_glob
from footfall.tasks import register_pickle_by_value
from footfall.workspace import materialize, new_scratch_path

MAX_SHARD_POSTINGS = 1_200_000
MAX_SHARD_DOCS = (1 << 16) - MAX_BATCH_ROWS
QUERIES_PER_BLOCK = 256
WAVE_GROWTH = 8
GOLDEN_RATIO = (5**0.5 - 1) / 2

TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else ord(" ") for byte in range(256)
).lower()

SHARD_SCHEMA = (
    "n_docs bigint, n_words bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "terms array<bigint>, sizes array<bigint>, docs binary, counts binary"
)
HIT_SCHEMA = "query_id bigint, doc_id bigint, score double"


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters. A term scores ``idf * count * (k1 + 1) / (count + k1 * (1 - b + b * length / mean length))``."""

    k1: float = 1.2
    b: float = 0.75


def write_index(docs: DataFrame, folder: str) -> None:
    """Write an index of all rows to an empty folder. Null and empty texts count as zero-length documents."""
    spark = docs.sparkSession
    folder = require_empty_folder(spark, folder)
    # Golden ratio multiples are evenly distributed mod 1, so any ``turn`` range holds a proportional number of shards.
    wave_key = (spark_partition_id() * GOLDEN_RATIO) % 1
    select_id_and_text(docs).mapInArrow(_build_shards, SHARD_SCHEMA).withColumn(
        "turn", wave_key
    ).write.parquet(f"{folder}/shards")
    shard_terms = _read_shards(spark, folder).select(
        inline(arrays_zip("terms", "sizes"))
    )
    shard_terms.groupBy(col("terms").alias("term")).agg(
        F.sum("sizes").alias("df")
    ).write.parquet(f"{folder}/terms")


def search(
    folder: str, queries: DataFrame, k: int = 10, bm25: Bm25 = Bm25()
) -> DataFrame:
    """Return the top ``k`` documents for each query (``query_id``, ``text``), with a one-based ``rank`` and ``score``.

    Each distinct query term counts once, with ``idf = ln(1 + (N - df + 0.5) / (df + 0.5))``. Scores are rounded to six
    decimals, and ties are broken by ascending id, nulls last. Only documents containing a query term are returned, so
    a query without words returns no rows. Rows with the same ``query_id``, including null, form one query.

    Shards are searched in waves of increasing size. Each wave starts from the score thresholds of earlier waves, so
    later shards prune more and return very few hits. Tasks read the queries in blocks; they are never broadcast.
    """
    if k < 1:
        raise ValueError(f"Ask for at least one document, not {k}")
    spark = queries.sparkSession
    shards = _read_shards(spark, folder)
    n_shards, n_docs, n_words = shards.agg(
        count("*"), F.sum("n_docs"), F.sum("n_words")
    ).first()
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), asc_nulls_last("doc_id"))
    )
    top_k = spark.createDataFrame([], f"{HIT_SCHEMA}, rank int")
    if n_words:
        weighted = materialize(
            _add_query_weights(
                queries, spark.read.parquet(escape_glob(f"{folder}/terms")), n_docs
            )
        )
        for start, stop in pairwise(
            _wave_limits(n_shards, spark.sparkContext.defaultParallelism)
        ):
            thresholds = top_k.filter(col("rank") == k).select(
                "query_id", col("score").alias("threshold")
            )
            wave_shards = shards.filter(
                (col("turn") >= start) & (col("turn") < stop) & (col("n_words") > 0)
            )
            staging_path = require_empty_folder(
                spark, new_scratch_path(spark, "queries")
            )
            try:
                wave_queries = weighted.join(thresholds, "query_id", "left").fillna(
                    0.0, ["threshold"]
                )
                wave_queries.hint("rebalance").write.parquet(staging_path)
                hits = _search_shards(
                    wave_shards, staging_path, k, bm25, n_words / n_docs
                )
                top_k = materialize(
                    top_k.drop("rank")
                    .union(hits)
                    .withColumn("rank", rank)
                    .filter(col("rank") <= k)
                )
            finally:
                Store(spark, staging_path).remove(staging_path)
    return top_k.select("query_id", "rank", "doc_id", "score")


def _read_shards(spark, folder: str) -> DataFrame:
    return spark.read.schema(f"{SHARD_SCHEMA}, turn double").parquet(
        escape_glob(f"{folder}/shards")
    )


def _wave_limits(n_shards: int, parallelism: int) -> list[float]:
    """Return wave boundaries as shard fractions, starting at ``parallelism`` shards and scaling by ``WAVE_GROWTH``."""
    limits = [0.0, parallelism / n_shards]
    while limits[-1] < 1:
        limits.append(limits[-1] * WAVE_GROWTH)
    return limits


def _count_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the term hash, row index and term frequency for each distinct term of each text."""
    words = split_words(translate_bytes(texts, TERM_TRANSLATION_TABLE))
    pairs, counts = np.unique(
        words.codes.astype(np.int64) << 16 | words.rows, return_counts=True
    )
    terms = hash_strings(words.vocabulary).view(np.int64)[pairs >> 16]
    return terms, pairs.astype(np.uint16), counts.astype(np.uint32)


def _build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    doc_ids, parts = [], []
    for batch in iter_bounded_batches(batches):
        terms, rows, counts = _count_terms(batch["text"])
        parts.append((terms, rows + np.uint16(len(doc_ids)), counts))
        doc_ids += batch["doc_id"].to_pylist()
        if (
            len(doc_ids) >= MAX_SHARD_DOCS
            or sum(len(part[0]) for part in parts) >= MAX_SHARD_POSTINGS
        ):
            yield _build_shard(doc_ids, *map(np.concatenate, zip(*parts)))
            doc_ids, parts = [], []
    if parts:
        yield _build_shard(doc_ids, *map(np.concatenate, zip(*parts)))


def _build_shard(
    doc_ids: list[int | None], terms: np.ndarray, rows: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Build one row of the index. Documents are numbered in order of length to keep block-max bounds tight."""
    lengths = np.bincount(rows, counts, len(doc_ids)).astype(np.int64)
    length_order = np.argsort(lengths)
    term_order = np.argsort(terms)
    terms = terms[term_order]
    starts = np.flatnonzero(run_start_mask(terms))
    return pa.record_batch(
        {
            "n_docs": [len(doc_ids)],
            "n_words": [int(lengths.sum())],
            "doc_ids": to_single_row_list(
                pa.array(doc_ids, pa.int64()).take(length_order)
            ),
            "lengths": to_single_row_list(lengths[length_order]),
            "terms": to_single_row_list(terms[starts]),
            "sizes": to_single_row_list(np.diff(starts, append=len(terms))),
            "docs": [
                np.argsort(length_order).astype("<u2")[rows[term_order]].tobytes()
            ],
            "counts": [counts[term_order].astype("<u4").tobytes()],
        }
    )


def _add_query_weights(
    queries: DataFrame, doc_frequencies: DataFrame, n_docs: int
) -> DataFrame:
    """Return each query's ``terms`` that occur in the corpus, with their IDF ``weights``."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches):
            terms, rows, _ = _count_terms(batch["text"])
            yield pa.record_batch(
                {"query_id": batch["query_id"].take(rows), "term": terms}
            )

    texts = queries.select(
        col("query_id").cast("bigint"), text_or_empty().alias("text")
    ).hint("rebalance")
    idf = log1p((n_docs - col("df") + 0.5) / (col("df") + 0.5)).alias("weight")
    return (
        texts.mapInArrow(tokenize, "query_id bigint, term bigint")
        .join(doc_frequencies, "term")
        .groupBy("query_id")
        .agg(sort_array(collect_set(struct("term", idf))).alias("pairs"))
        .select(
            "query_id",
            col("pairs.term").alias("terms"),
            col("pairs.weight").alias("weights"),
        )
    )


def _search_shards(
    shards: DataFrame, query_folder: str, k: int, bm25: Bm25, mean_length: float
) -> DataFrame:
    def search_shard(shard: dict[str, pa.Scalar]) -> Iterator[pa.RecordBatch]:
        searcher = _open_shard(shard, bm25, mean_length)
        for block in _read_query_blocks(query_folder):
            yield _search_query_block(searcher, shard["doc_ids"].values, block, k)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield from search_shard(
                    {name: batch[name][row] for name in batch.schema.names}
                )

    return shards.mapInArrow(search_partition, HIT_SCHEMA)


def _open_shard(
    shard: dict[str, pa.Scalar], bm25: Bm25, mean_length: float
) -> Searcher:
    terms, sizes, lengths = (
        shard[name].values.to_numpy() for name in ("terms", "sizes", "lengths")
    )
    docs = np.frombuffer(shard["docs"].as_buffer(), "<u2")
    counts = np.frombuffer(shard["counts"].as_buffer(), "<u4")
    norms = bm25.k1 * (1 - bm25.b + bm25.b * lengths / mean_length)
    return Searcher(
        Postings(terms, sizes, docs, counts),
        norms,
        pc.rank(shard["doc_ids"].values).to_numpy(),
        bm25.k1,
    )


def _read_query_blocks(folder: str) -> Iterator[pa.RecordBatch]:
    for path in list_file_sizes(folder):
        if path.endswith(".parquet"):
            with open_input(path) as file:
                yield from pq.ParquetFile(file).iter_batches(
                    QUERIES_PER_BLOCK, use_threads=False
                )


def _search_query_block(
    searcher: Searcher, doc_ids: pa.Array, queries: pa.RecordBatch, k: int
) -> pa.RecordBatch:
    split_indices = np.cumsum(pc.list_value_length(queries["terms"]).to_numpy())[:-1]
    posting_lists = np.split(
        searcher.lists_of(queries["terms"].flatten().to_numpy()), split_indices
    )
    weights = np.split(queries["weights"].flatten().to_numpy(), split_indices)
    thresholds = queries["threshold"].to_pylist()
    doc_indices, scores = zip(
        *[
            searcher.top(*query, k, threshold)
            for *query, threshold in zip(posting_lists, weights, thresholds)
        ]
    )
    return pa.record_batch(
        {
            "query_id": queries["query_id"].take(
                np.repeat(np.arange(len(queries)), list(map(len, doc_indices)))
            ),
            "doc_id": doc_ids.take(np.concatenate(doc_indices)),
            "score": np.concatenate(scores),
        }
    )


register_pickle_by_value(__name__)
