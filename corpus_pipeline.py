"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. All stages but the last preserve their input columns. See each stage's operator
in ``footfall.llm`` for how it handles nulls, empty text and duplicate rows.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from footfall.llm import decontamination, jaccard_join, jobs, line_dedup, quality
from footfall.llm.text import unique_column_name
from footfall.sources.tables import read_table
from footfall.workspace import materialize_columnar, scratch_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keeps all documents if there are no usable labels."""
    return quality.drop_low_quality(docs, jobs.train_quality_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines and drop documents left blank as a result. Documents that were already empty are kept."""
    removed_col = unique_column_name(docs, "removed")
    deduped_df = line_dedup.dedup_lines(docs, report_column=removed_col)
    return deduped_df.filter((size(removed_col) == 0) | col("text").rlike(r"\S")).drop(
        removed_col
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, once."""
    return jaccard_join.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps with benchmark passages."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents. Returns one row per sequence piece, with its token ids."""
    return jobs.pack_and_list_pieces(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each intermediate Parquet output is deleted once the next is written."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with ExitStack() as scratch_tables:
        for _, stage in filter_stages:
            with scratch_tables.pop_all():
                docs = scratch_tables.enter_context(
                    scratch_table(stage(spark, docs, sf_dir))
                )
        return materialize_columnar(final_stage(spark, docs, sf_dir))
