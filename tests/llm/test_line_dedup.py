import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, levenshtein

from footfall import frames
from footfall.llm import edit_join, jobs
from footfall.llm.edit_distance import banded_distance
from footfall.llm.line_dedup import dedup_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    add_colliding_columns,
)
from tests.support import (
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    run_duckdb_query,
)


def add_typos(text, num_edits, rng, alphabet="ab é😀"):
    """Apply up to `num_edits` random character insertions, deletions or substitutions."""
    for _ in range(num_edits):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", *alphabet])
            + text[position + rng.randint(0, 1) :]
        )
    return text


def is_within_edit_distance(left, right, max_edits):
    if left == right or not max_edits or abs(len(left) - len(right)) > max_edits:
        return left == right
    prefix_len = next(
        (n for n, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )
    return any(
        is_within_edit_distance(
            left[prefix_len + a :], right[prefix_len + b :], max_edits - 1
        )
        for a, b in ((0, 1), (1, 0), (1, 1))
    )


def reference_dedup_lines(rows, max_edits, min_chars):
    seen, result = set(), []
    for doc_id, text in rows:
        retained_lines = []
        for line in (text or "").split("\n"):
            fuzzy_matches = (
                min(len(line), len(other)) >= min_chars
                and is_within_edit_distance(line, other, max_edits)
                for other in seen
            )
            is_blank = not line.strip(" \t\r")
            if is_blank or not (line in seen or any(fuzzy_matches)):
                retained_lines.append(line)
            seen |= set() if is_blank else {line}
        result.append((doc_id, text and "\n".join(retained_lines)))
    return result


@pytest.mark.parametrize("max_edits", [0, 1, 3, 9])
def test_banded_distance_matches_capped_levenshtein(spark, max_edits):
    rng = random.Random(max_edits)
    texts = ["".join(rng.choices("ab😀", k=rng.randint(0, 90))) for _ in range(1500)]
    edited_texts = [
        add_typos(text, rng.randint(0, 2 * max_edits + 2), rng) for text in texts
    ]
    pairs = make_df(spark, zip(texts, edited_texts), "a string, b string")
    distances = pairs.select(
        banded_distance(col("a"), col("b"), max_edits), levenshtein("a", "b")
    ).collect()
    assert {banded for banded, _ in distances} == set(range(max_edits + 2))
    assert all(banded == min(exact, max_edits + 1) for banded, exact in distances)


@pytest.mark.parametrize(
    "max_edits, min_chars, tile_lines", [(2, 20, 3), (1, 2, 256), (3, 9, 256)]
)
def test_dedup_lines_matches_brute_force(
    spark, as_if_large, monkeypatch, assert_native, max_edits, min_chars, tile_lines
):
    monkeypatch.setattr(edit_join, "TILE_LINES", tile_lines)
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", tile_lines**3)
    rng = random.Random(max_edits)
    base_lines = [
        generate_text(size, 60)[:size] for size in [*range(1, 75), 95, 96, 97, 200]
    ]
    lines = [
        add_typos(base, rng.randint(0, max_edits + 1), rng)
        for base in base_lines
        for _ in range(6)
    ]
    lines += [
        f"{generate_text(1, 12)} {rng.randrange(10**5)} {generate_text(2, 5)}"
        for _ in range(60)
    ] + ["", " ", "\r"] * 3
    rng.shuffle(lines)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                *[
                    "\n".join(lines[start : start + 7])
                    for start in range(0, len(lines), 7)
                ],
            ]
        )
    )
    result = dedup_lines(documents(spark, rows), max_edits, min_chars)
    assert collect_sorted_rows(result) == reference_dedup_lines(
        rows, max_edits, min_chars
    )
    assert_native(result)


def test_templated_lines_avoid_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(0)
    comparison_counts = []
    original_matched = edit_join._matched

    def matched_spy(entries, max_edits, first_tile):
        comparison_counts.append(
            0
            if first_tile
            else entries.filter("probing").agg(F.sum("members")).first()[0] or 0
        )
        return original_matched(entries, max_edits, first_tile)

    def generate_name():
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(9, 12)))

    monkeypatch.setattr(edit_join, "_matched", matched_spy)
    monkeypatch.setattr(edit_join, "TILE_LINES", 32)
    lines = [
        f"{generate_name()} has written a comment about the page of {generate_name()}"
        for _ in range(250)
    ]
    lines += [
        f"Please send all your questions and complaints to {generate_name()}"
        for _ in range(250)
    ]
    lines += [
        line[:-9] + add_typos(line[-9:], rng.randint(1, 3), rng) for line in lines[::5]
    ]
    rows = list(enumerate(rng.sample(lines, len(lines))))
    assert collect_sorted_rows(
        dedup_lines(documents(spark, rows))
    ) == reference_dedup_lines(rows, 2, 20)
    assert len(comparison_counts) > 2 and sum(comparison_counts) < 250**2 / 10


def test_handles_edge_case_rows_and_very_long_lines(spark):
    long_line = generate_text(1, 20_000)
    rows = [(None, "a\nb"), (1, "b\nc\nc"), (1, "b\nc\nc"), (2, long_line)]
    rows += [(3, f"x{long_line[1:-1]}x\nd\n"), (4, f"yyy{long_line}"), (5, "a")]
    result = dedup_lines(
        add_colliding_columns(documents(spark, rows)), report_column="report"
    )
    assert_colliding_columns_preserved(result)
    actual = result.select("doc_id", "text", "report.line_no", "report.exact")
    duplicate_row = (1, "c", [0, 2], [True, True])
    expected = [
        (*rows[0], [], []),
        duplicate_row,
        duplicate_row,
        (*rows[3], [], []),
        (3, "d\n", [0], [False]),
        (*rows[5], [], []),
    ]
    assert_same_rows(actual, [*expected, (5, "", [0], [True])])


def test_empty_corpus_returns_no_rows(spark):
    assert collect_sorted_rows(dedup_lines(documents(spark, []))) == []


def test_job_removes_duplicate_lines(spark, shop_dir):
    input_texts = dict(run_duckdb_query("SELECT doc_id, text FROM documents", shop_dir))
    output_rows = collect_sorted_rows(jobs.deduplicate_document_lines(spark, shop_dir))
    retained_lines = [
        line for _, text, *_ in output_rows for line in text.split("\n") if line.strip()
    ]
    distinct_lines = {
        line
        for text in input_texts.values()
        for line in text.split("\n")
        if line.strip()
    }
    assert [row[0] for row in output_rows] == sorted(input_texts)
    assert (
        len(retained_lines)
        == len(set(retained_lines))
        == len(distinct_lines) - sum(row[3] for row in output_rows)
        < len(distinct_lines)
    )
    assert all(
        any(
            line != other and is_within_edit_distance(line, other, 2)
            for other in distinct_lines
        )
        for line in distinct_lines - set(retained_lines)
    )
