"""License notice detection via an exact set-containment join, using only built-in Spark functions.

Each text is split into blocks, and a block matches a notice if it contains enough of the notice's distinct words. With
words sorted by ascending corpus frequency, a match must contain one of the notice's first few words (prefix filter), be
large enough (length filter), and have enough words remaining from that position on (positional filter). See
Xiao, Wang, Lin and Yu, *Efficient Similarity Joins for Near Duplicate Detection*, 2008.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from footfall.frames import create_literal_df
from footfall.llm.license_notices import LICENSE_NOTICES, LICENSE_PHRASE_LABELS
from footfall.llm.text import (
    SEPARATORS,
    projection_barrier,
    document_key,
    text_or_empty,
    words_of,
)
from footfall.workspace import materialize_columnar

CONTAINMENT_THRESHOLD_PERCENT = 80

# Match a blank line or a line break after the end of a sentence, so line wrapping does not split a notice.
BLOCK_BREAK_PATTERN = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?=[ \t\r]*\n))"


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[tuple[str, str]] = LICENSE_NOTICES,
    phrases: Mapping[str, str] = LICENSE_PHRASE_LABELS,
    percent: int = CONTAINMENT_THRESHOLD_PERCENT,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, exact phrase matches (``places``) and notice matches (``matches``).

    ``notices`` holds (label, text) pairs, and ``phrases`` maps phrases to labels. Each ``places`` entry has the
    phrase's starting ``word`` index and its ``label``. Each ``matches`` entry has the ``block`` and ``notice`` indices,
    the ``label``, and the ``containment``: the fraction of the notice's words in the block, at least ``percent``
    percent. All indices are zero-based. Both arrays are sorted, and are empty for null or empty texts. Duplicate rows
    and rows with a null id each produce an output row.
    """
    notice_word_sets = [set(_words(wording)) for _, wording in notices]
    if (
        not 0 < percent <= 100
        or not notice_word_sets
        or not all([*notice_word_sets, *map(_words, phrases)])
    ):
        raise ValueError(
            "Give at least one notice, words in every wording, and a share from 1 to 100 percent"
        )
    vocabulary = sorted(set.union(*notice_word_sets))

    def filter_to_vocabulary(words: Column) -> Column:
        return array_distinct(F.filter(words, lambda word: word.isin(vocabulary)))

    blocks = transform(split(text_or_empty(), BLOCK_BREAK_PATTERN), words_of)
    tokenized = docs.select(
        projection_barrier(document_key().alias("document"), blocks.alias("blocks"))
    )
    tokenized = tokenized.select(
        "*", projection_barrier(flatten("blocks").alias("words"))
    )
    scanned = materialize_columnar(
        tokenized.select(
            "document",
            size("words").cast("bigint").alias("n_words"),
            _find_phrase_positions(col("words"), phrases).alias("places"),
            transform("blocks", filter_to_vocabulary).alias("blocks"),
        )
    )

    blocks = scanned.select("document", posexplode("blocks").alias("block", "words"))
    label = lit([label for label, _ in notices])[col("notice")].alias("label")
    sorted_matches = sort_array(
        collect_set(struct("block", "notice", label, "containment"))
    )
    matches = (
        _containment_join(blocks, notice_word_sets, percent)
        .groupBy("document")
        .agg(sorted_matches.alias("matches"))
    )
    return scanned.join(matches, "document", "left").select(
        "document.doc_id",
        "n_words",
        "places",
        coalesce("matches", array()).alias("matches"),
    )


def _words(wording: str) -> list[str]:
    return re.findall(f"[^{SEPARATORS}]+", wording.encode().lower().decode())


def _find_phrase_positions(words: Column, phrases: Mapping[str, str]) -> Column:
    def find_occurrences(phrase: list[str], label: str) -> Column:
        def matches_at(start: Column) -> Column:
            return (words[start] == phrase[0]) & (
                F.slice(words, start + 1, len(phrase)) == lit(phrase)
            )

        def build_occurrence(start: Column) -> Column:
            return struct(start.cast("bigint").alias("word"), lit(label).alias("label"))

        occurrences = transform(
            F.filter(sequence(lit(0), size(words) - 1), matches_at), build_occurrence
        )
        return when(array_contains(words, phrase[0]), occurrences).otherwise(array())

    empty_array = array().cast("array<struct<word: bigint, label: string>>")
    return sort_array(
        concat(
            empty_array,
            *[
                find_occurrences(_words(phrase), label)
                for phrase, label in phrases.items()
            ],
        )
    )


def _containment_join(
    blocks: DataFrame, notice_word_sets: list[set[str]], percent: int
) -> DataFrame:
    """Match blocks to notices by their distinct ``words``, and return each matching pair with its ``containment``."""
    # Blocks contain only notice words, so the size of the notices bounds the collected counts and the index.
    word_counts = dict(
        blocks.select(explode("words").alias("word")).groupBy("word").count().collect()
    )
    sorted_words = sorted(
        set.union(*notice_word_sets), key=lambda word: (-word_counts.get(word, 0), word)
    )
    word_ranks = {word: rank for rank, word in enumerate(sorted_words, 1)}

    entries = []
    for notice_id, notice_words in enumerate(notice_word_sets):
        tokens = sorted(map(word_ranks.get, notice_words), reverse=True)
        min_overlap = -(-percent * len(tokens) // 100)
        entries += [
            (token, notice_id, min_overlap, tokens)
            for token in tokens[: len(tokens) - min_overlap + 1]
        ]
    index = create_literal_df(
        blocks.sparkSession,
        entries,
        "token bigint, notice int, needed int, wording array<bigint>",
    )

    tokens = sort_array(
        transform("words", lambda word: array_position(lit(sorted_words), word)),
        asc=False,
    )
    eligible_blocks = blocks.filter(size("words") >= min(entry[2] for entry in entries))
    probes = eligible_blocks.select("*", projection_barrier(tokens.alias("tokens")))
    probes = probes.select("*", posexplode("tokens").alias("position", "token"))
    candidates = probes.join(broadcast(index), "token").filter(
        "size(tokens) - position >= needed"
    )
    overlap = array_intersect("tokens", "wording")
    # The join emits a pair once per shared prefix token. Deduplicate by keeping the row for the first one.
    verified = candidates.filter(
        (size(overlap) >= col("needed")) & (overlap[0] == col("token"))
    )
    return verified.select(
        "document",
        "block",
        "notice",
        (size(overlap) / size("wording")).alias("containment"),
    )
