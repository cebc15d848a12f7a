import random

import pytest

from footfall.llm.license_notices import LICENSE_NOTICES
from footfall.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_words,
    generate_text,
    add_colliding_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.mark.parametrize("percent", [40, 80, 100])
def test_candidate_filters_preserve_all_matches(
    spark, as_if_large, assert_native, percent
):
    rng = random.Random(percent)
    notice_word_sets = [
        set(reference_words(notice_text)) for _, notice_text in LICENSE_NOTICES
    ]

    def generate_noisy_notice():
        """Return a synthetic text with most words of a random notice, shuffled with noise words."""
        words = [
            word for word in sorted(rng.choice(notice_word_sets)) if rng.random() < 0.85
        ]
        words += rng.choices(
            sorted(set.union(*notice_word_sets)) + ["noise"] * 99, k=rng.randint(1, 9)
        )
        return " ".join(rng.sample(words, len(words)))

    texts = [[generate_noisy_notice() for _ in range(4)] for _ in range(150)]
    expected = [
        (
            doc_id,
            block_index,
            notice_index,
            LICENSE_NOTICES[notice_index][0],
            len(notice_words & set(text.split())) / len(notice_words),
        )
        for doc_id, blocks in enumerate(texts)
        for block_index, text in enumerate(blocks)
        for notice_index, notice_words in enumerate(notice_word_sets)
        if 100 * len(notice_words & set(text.split())) >= percent * len(notice_words)
    ]
    result = scan_licenses(
        documents(spark, enumerate(map(".\n".join, texts))), percent=percent
    )
    assert_same_rows(result.selectExpr("doc_id", "inline(matches)"), expected)
    assert_native(result)


def test_notices_match_across_wrapped_lines_but_not_across_blocks(spark):
    labels_by_text = {
        "# Licensed under the Apache\n# License, Version 2.0.": ["apache-2.0"],
        "Released under the MIT License.\r\nLicensed under CC BY-NC 4.0.": [
            "mit",
            "cc-by-nc",
        ],
        "All is well.\nThe rights\n\nare reserved": [],
    }
    result = scan_licenses(documents(spark, enumerate(labels_by_text)))
    assert collect_sorted_rows(result, "doc_id", "matches.label") == list(
        enumerate(labels_by_text.values())
    )


def test_reports_phrase_positions_across_blocks_and_in_edge_case_rows(spark):
    rows = [
        (1, "CC-BY, cc.\nBy! All rights"),
        (None, f"{generate_text(0, 50_000)} General Public LICENSE"),
        (2, "accby cc"),
    ]
    rows += [rows[0], *[(3, text) for text in EDGE_CASE_TEXTS]]
    result = scan_licenses(add_colliding_columns(documents(spark, rows)))
    result = result.select("doc_id", "n_words", "places.word", "places.label")
    expected = [
        *[(1, 6, [0, 2], ["cc-by"] * 2)] * 2,
        (None, 50_003, [50_000], ["gpl"]),
        (2, 2, [], []),
    ]
    assert_same_rows(
        result,
        expected
        + [(3, len(reference_words(text)), [], []) for text in EDGE_CASE_TEXTS],
    )


def test_empty_corpus_has_no_notices(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
