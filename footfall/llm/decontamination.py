"""Detect and remove benchmark contamination in training documents, using only built-in Spark functions.

Benchmark items are split into word n-grams; a non-empty item with fewer than n words counts as a single n-gram. The
n-gram hashes are broadcast and documents are scanned against them map-side, so only candidate matches are shuffled
and verified word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    greatest,
    lit,
    pmod,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from footfall.functions.columns import bloom_filter_mask, bloom_might_contain
from footfall.llm.lookups import lookup_join
from footfall.llm.text import (
    SEPARATORS,
    projection_barrier,
    document_key,
    let,
    text_or_empty,
    unique_column_name,
    words_of,
)
from footfall.workspace import materialize

NGRAM_SIZE = 13
CONTAMINATION_THRESHOLD_PERCENT = 5

# Maximum number of slots in the hash set. Beyond this, n-grams share slots, which only adds false positives to verify.
MAX_BROADCAST_HASHES = 1 << 22
FIRST_WORD_BUCKETS = 1 << 16


def find_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    percent: int = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Measure each document's n-gram overlap with the items in ``benchmark`` (``item_id``, ``text``).

    A word is matched if it is part of any occurrence of a benchmark n-gram. Each row has ``doc_id``, ``n_words``,
    ``n_hit`` (the matched word count), the sorted ``item_ids`` of matching items, the ``spans`` of matched words
    (zero-based ``start``, exclusive ``stop``), and a ``contaminated`` flag, which is true if the document has a match
    and at least ``percent`` percent of its words are matched.

    Null text has no words. Rows with the same ID and text are reported once, and a null ID is treated like any other.
    Items with a null ID still produce matches but are omitted from ``item_ids``.
    """
    overlap = _compute_overlap(docs, benchmark, ngram_size, percent)
    return overlap.select(
        "document.doc_id", "n_words", "n_hit", "item_ids", "spans", "contaminated"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    percent: int = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Drop rows that ``find_overlap`` flags as contaminated. Keep all others, including duplicates and empty texts."""
    contaminated_keys = materialize(
        _compute_overlap(docs, benchmark, ngram_size, percent)
        .filter("contaminated")
        .select("document")
    )
    return lookup_join(docs, document_key(), contaminated_keys, "left_anti")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = NGRAM_SIZE
) -> DataFrame:
    """Remove each matched word and its trailing punctuation and whitespace from ``text``, keeping all rows."""
    spans_col = unique_column_name(docs, "spans")
    overlap = _compute_overlap(docs, benchmark, ngram_size, 0).filter("n_hit > 0")
    matched_spans = materialize(
        overlap.select("document", col("spans").alias(spans_col))
    )
    docs_with_spans = lookup_join(
        docs, document_key(), matched_spans, "left", size(spans_col)
    )
    cleaned_text = when(col(spans_col).isNull(), col("text")).otherwise(
        _remove_word_spans(col("text"), col(spans_col))
    )
    return docs_with_spans.withColumn("text", cleaned_text).drop(spans_col)


def _compute_overlap(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int, percent: int
) -> DataFrame:
    if ngram_size < 1:
        raise ValueError(f"A window has at least one word, not {ngram_size}")
    benchmark_ngrams = materialize(_build_benchmark_ngrams(benchmark, ngram_size))
    is_exact_match = col("run") == col("window")
    doc_matches = (
        _find_candidate_ngrams(docs, benchmark_ngrams)
        .join(benchmark_ngrams, "hash", "left")
        .groupBy("document", "n_words")
        .agg(
            collect_set(
                when(is_exact_match, struct("start", size("run").alias("length")))
            ).alias("hits"),
            sort_array(collect_set(when(is_exact_match, col("item_id")))).alias(
                "item_ids"
            ),
        )
    )
    matched_positions = flatten(
        transform("hits", lambda hit: sequence(hit.start, hit.start + hit.length - 1))
    )
    n_hit = size("hit_words").cast("bigint")
    return doc_matches.withColumn(
        "hit_words", sort_array(array_distinct(matched_positions))
    ).select(
        "document",
        "n_words",
        n_hit.alias("n_hit"),
        "item_ids",
        let(col("hit_words"), _collapse_to_ranges).alias("spans"),
        ((n_hit > 0) & (100 * n_hit >= percent * col("n_words"))).alias("contaminated"),
    )


def _build_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    tokenized = benchmark.select(
        "item_id", words_of(text_or_empty()).alias("words")
    ).filter(size("words") > 0)
    starts = explode(sequence(lit(1), greatest(size("words") - ngram_size + 1, lit(1))))
    ngrams = tokenized.withColumn("start", starts).select(
        "item_id", F.slice("words", "start", ngram_size).alias("window")
    )
    return ngrams.distinct().withColumn("hash", xxhash64("window"))


def _find_candidate_ngrams(docs: DataFrame, benchmark_ngrams: DataFrame) -> DataFrame:
    """Return the n-grams (``run``) whose ``hash`` may be in the benchmark, with at least one row per document."""

    def hash_to_bucket(word: Column) -> Column:
        return pmod(xxhash64(word), lit(FIRST_WORD_BUCKETS)).alias("opener")

    # The n-gram lengths to check for each first-word bucket: at most FIRST_WORD_BUCKETS rows per length.
    lengths_by_bucket = benchmark_ngrams.select(
        hash_to_bucket(col("window")[0]), size("window").alias("length")
    ).distinct()
    ngram_hash = col("hash")
    slot = (
        ngram_hash
        if benchmark_ngrams.count() <= MAX_BROADCAST_HASHES
        else pmod(ngram_hash, lit(MAX_BROADCAST_HASHES))
    )
    bloom_filter = benchmark_ngrams.groupBy(slot.alias("slot")).agg(
        bit_or(bloom_filter_mask(ngram_hash)).alias("bits")
    )

    key_and_words = projection_barrier(
        document_key().alias("document"), words_of(text_or_empty()).alias("words")
    )
    word_positions = docs.select(key_and_words).select(
        "*", posexplode_outer("words").alias("start", "word")
    )
    doc_ngrams = (
        word_positions.select("document", "words", "start", hash_to_bucket(col("word")))
        .join(broadcast(lengths_by_bucket), "opener", "left")
        .select(
            "document",
            size("words").cast("bigint").alias("n_words"),
            "start",
            F.slice("words", col("start") + 1, "length").alias("run"),
        )
    )
    # Placeholder rows have no n-gram, so hash their document key to avoid skewing them all into one partition.
    doc_ngrams = doc_ngrams.withColumn(
        "hash",
        when(col("run").isNull(), xxhash64("document")).otherwise(xxhash64("run")),
    )
    is_candidate = col("bits").isNotNull() & bloom_might_contain(
        ngram_hash, col("bits")
    )
    probed = doc_ngrams.join(broadcast(bloom_filter), slot == col("slot"), "left")
    return probed.filter(is_candidate | (coalesce("start", lit(0)) == 0)).drop(
        "slot", "bits"
    )


def _collapse_to_ranges(numbers: Column) -> Column:
    """Collapse sorted, distinct integers into ``[start, stop)`` ranges of consecutive values."""
    starts = F.filter(
        numbers, lambda number, i: ~get(numbers, i - 1).eqNullSafe(number - 1)
    )
    ends = F.filter(
        numbers, lambda number, i: ~get(numbers, i + 1).eqNullSafe(number + 1)
    )
    return zip_with(
        starts,
        ends,
        lambda start, end: struct(start.alias("start"), (end + 1).alias("stop")),
    )


def _remove_word_spans(text: Column, spans: Column) -> Column:
    def concat_unmatched_tokens(tokens: Column) -> Column:
        starts = array_prepend(spans.stop, 0)
        stops = array_append(spans.start, size(tokens))
        unmatched_slices = zip_with(
            starts, stops, lambda start, stop: F.slice(tokens, start + 1, stop - start)
        )
        return array_join(flatten(unmatched_slices), "")

    tokens = regexp_extract_all(text, lit(f"[^{SEPARATORS}]+[{SEPARATORS}]*"), 0)
    return concat(
        regexp_extract(text, f"^[{SEPARATORS}]*", 0),
        let(tokens, concat_unmatched_tokens),
    )
