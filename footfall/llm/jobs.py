"""Predefined corpus jobs. Each takes a SparkSession and a directory of Parquet tables, and returns a DataFrame.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text), ``pages``
(page_id, url, html) and ``conversations`` (conv_id, turn, role, text). Large outputs are summarized as lengths and
checksums, which can be used to compare runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from footfall.llm import (
    chat_template,
    decontamination,
    jaccard_join,
    licenses,
    line_dedup,
    packing,
    quality,
    search,
    token_store,
    warc,
)
from footfall.llm.tokenizer import resolve_vocabulary_path
from footfall.sources.files import Store
from footfall.sources.tables import read_table
from footfall.workspace import new_scratch_path

STORE_VOCABULARY = "word_bpe_49k.json"
STORE_END_ID = 1
PACKING_VOCABULARY = "byte_bpe_50k.json"
PACKING_END_ID = 0
FOLDS, HELD_OUT_FOLD = 4, 2


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 13-grams, and summarize the matching items."""
    docs = read_table(spark, data_dir, "documents")
    items = read_table(spark, data_dir, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.find_overlap(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a connected component, using a 75% Jaccard threshold on five-word shingles."""
    return jaccard_join.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )


def related_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten BM25 matches for each document whose id is divisible by 100, querying with its full text."""
    docs = read_table(spark, data_dir, "documents")
    index_dir = new_scratch_path(spark, "index")
    try:
        search.write_index(docs, index_dir)
        return search.search(
            index_dir,
            docs.filter("doc_id % 100 = 0").select(
                col("doc_id").alias("query_id"), "text"
            ),
        )
    finally:
        Store(spark, index_dir).remove(index_dir)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, its prediction, and whether it was held out of training."""
    score = quality.quality_score(spark, train_quality_model(spark, data_dir))
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (col("score") >= quality.MIN_QUALITY_SCORE).cast("int")
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Fit the quality classifier on the labels outside the held-out fold."""
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out())
        .select("doc_id", col("quality").alias("label"))
    )
    return quality.fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% of documents held out for evaluating the classifier."""
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(HELD_OUT_FOLD)


def deduplicate_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within two edits of an earlier line, and return each document's text and removed line counts."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.dedup_lines(docs, report_column="removed").select(
        "doc_id",
        "text",
        size("removed").cast("bigint").alias("n_removed"),
        size(F.filter("removed", lambda line: ~line.exact))
        .cast("bigint")
        .alias("n_near"),
    )


def build_token_store(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, and read back each document's offset, length and checksum."""
    output_dir = store_dir or new_scratch_path(spark, "tokens")
    vocabulary_path = resolve_vocabulary_path(STORE_VOCABULARY, tokenizer_dir)
    token_store.write_token_store(
        read_table(spark, data_dir, "documents"),
        output_dir,
        vocabulary_path,
        STORE_END_ID,
    )
    stored_docs = token_store.read_token_store(spark, output_dir)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def pack_corpus(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token sequences, and return the location of each document piece."""
    return pack_and_list_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def pack_and_list_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``docs`` as in ``pack_corpus``, and include each piece's token ``ids``."""
    sequences = packing.pack_sequences(
        docs, resolve_vocabulary_path(PACKING_VOCABULARY, tokenizer_dir), PACKING_END_ID
    )
    return packing.explode_sequence_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def check_formatting(turns: DataFrame) -> DataFrame:
    """Round-trip ``turns`` through the chat template, and summarize each conversation's turns and loss mask."""
    template = chat_template.ChatTemplate()
    # Disable splitting: a conversation's digest cannot be computed from the digests of its parts.
    formatted = chat_template.format_conversations(turns, template, part_turns=None)
    parsed = formatted.select(
        "conv_id",
        template.parse(col("text")).alias("turns"),
        array_join(template.loss_texts(col("text"), col("loss_spans")), "").alias(
            "trained"
        ),
        length("text").cast("bigint").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("bigint").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, and read back a summary of each record."""
    output_dir = archive_dir or new_scratch_path(spark, "archives")
    warc.write_warc(read_table(spark, data_dir, "pages"), output_dir)
    records = warc.summarize_records(warc.read_warc(spark, output_dir))
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "intact",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license phrase matches (``base``), all labels, and highest notice containment score."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("places").cast("bigint").alias("n_base"),
        array_min("places.word").alias("first_word"),
        array_max("places.word").alias("last_word"),
        format_labels(col("places.label")).alias("base_labels"),
        format_labels(concat("places.label", "matches.label")).alias("labels"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("score"),
    )
