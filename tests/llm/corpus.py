"""Synthetic documents and a reference word tokenizer for the corpus tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "document _document identity digest removed removed_lines spans words line key score group row label "
    "sha1 size original tree position branch count copy crowd large part run lookup_key _word _bits"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\n ",
    "!!! ... ???",
    "Ünïcödé É ß İ ΣΑΣ 日本語 😀 e\u0301 \u00a0 \u2003x \ufeff",
    "nul\x00 and \x1f control\x0b\x0c characters\x85",
    "it's <|endoftext|> we'll  <|endoftext|>\n <|startoftext|>x 'd 12 3,4",
]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    return make_df(spark, rows, DOCS_SCHEMA).repartition(partitions)


def add_colliding_columns(df: DataFrame) -> DataFrame:
    """Add columns that could collide with an operator's internal columns. Each holds its own name as its value."""
    return df.withColumns(
        {name: lit(name) for name in COLLIDING_COLUMNS if name not in df.columns}
    )


def assert_colliding_columns_preserved(df: DataFrame) -> None:
    assert df.select(COLLIDING_COLUMNS).distinct().collect() == [
        tuple(COLLIDING_COLUMNS)
    ]


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate synthetic text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for i in range(num_replacements):
        words[rng.randrange(len(words))] = f"x{seed}y{i}"
    return " ".join(words)


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def reference_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
