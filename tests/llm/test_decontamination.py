import pytest

from footfall.llm import decontamination
from footfall.llm.decontamination import (
    drop_contaminated,
    find_overlap,
    remove_contaminated_spans,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    reference_words,
    generate_text,
    add_colliding_columns,
)
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    make_df,
    collect_sorted_rows,
)

QUESTION = generate_text(1, 30)
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (2, "Två ORD"),
    (3, "solo"),
    (4, None),
    (5, "?!"),
    (10, QUESTION),
    (None, "no id here"),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    QUESTION.upper().replace(" ", ",\n"),
    " ".join(QUESTION.split()[:12]),
    " ".join(QUESTION.split()[:13]) + " " + generate_text(2, 247),
    " ".join(QUESTION.split()[-13:]) + " " + generate_text(3, 248),
    f"{generate_text(4, 50_000)} {QUESTION}",
    "TVå ord, TVÅ ord; solo solo. (två",
    "No ID here",
    generate_text(5, 100),
]


def items(spark, rows=BENCHMARK_ITEMS):
    return add_colliding_columns(make_df(spark, rows, "item_id bigint, text string"))


def reference_overlap(text):
    words = reference_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        item, ngram_size = reference_words(item), min(len(reference_words(item)), 13)
        ngrams = {
            tuple(item[start : start + ngram_size])
            for start in range(len(item) - ngram_size + 1)
            if ngram_size
        }
        for start in range(len(words) - ngram_size + 1):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions |= set(range(start, start + ngram_size))
                matched_item_ids |= {item_id} - {None}
    return (
        len(words),
        len(matched_positions),
        sorted(matched_item_ids),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


@pytest.mark.parametrize("broadcast_limit", [decontamination.MAX_BROADCAST_HASHES, 1])
def test_overlap_matches_brute_force(
    spark, as_if_large, monkeypatch, assert_native, broadcast_limit
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_HASHES", broadcast_limit)
    rows = [*enumerate(TEXTS), (None, "solo"), (None, "other"), (0, "solo again")]
    overlap_df = find_overlap(
        add_colliding_columns(documents(spark, rows + rows[5:9])), items(spark)
    )
    assert_same_rows(
        overlap_df.drop("spans"),
        [(doc_id, *reference_overlap(text)) for doc_id, text in rows],
    )
    assert_native(overlap_df)


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    rows = [*enumerate(TEXTS), (0, None), (None, QUESTION), (None, "clean")]
    clean_df = drop_contaminated(
        add_colliding_columns(documents(spark, rows)), items(spark)
    )
    assert reference_overlap(TEXTS[9])[3] and not reference_overlap(TEXTS[10])[3]
    assert_same_rows(
        clean_df.select("doc_id", "text"),
        [row for row in rows if not reference_overlap(row[1])[3]],
    )
    assert_colliding_columns_preserved(clean_df)


def test_removes_contaminated_spans_and_preserves_remaining_text(spark):
    rows = [
        (1, f"> Before: {QUESTION}. Between,\nSOLO! After."),
        (2, "solo"),
        (3, None),
        (4, " Clean, as it is "),
    ]
    docs_df = add_colliding_columns(documents(spark, rows))
    spans = find_overlap(docs_df, items(spark)).filter("doc_id = 1").first().spans
    assert [tuple(span) for span in spans] == [(1, 31), (32, 33)]
    clean_df = remove_contaminated_spans(docs_df, items(spark))
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [
        (1, "> Before: Between,\nAfter."),
        (2, ""),
        *rows[2:],
    ]
    assert_colliding_columns_preserved(clean_df)


def test_empty_tables(spark):
    assert collect_sorted_rows(find_overlap(documents(spark, []), items(spark))) == []
    assert collect_sorted_rows(
        find_overlap(documents(spark, [(1, "a b")]), items(spark, []))
    ) == [(1, 2, 0, [], [], False)]


def test_scans_documents_in_single_stage_without_shuffling_text(
    spark, as_if_large, tmp_path
):
    documents(spark, enumerate(TEXTS)).write.parquet(docs_dir := str(tmp_path / "docs"))
    plan_lines = get_executed_plan(
        find_overlap(spark.read.parquet(docs_dir), items(spark))
    ).splitlines()
    (scan_index,) = [i for i, line in enumerate(plan_lines) if "FileScan" in line]
    stage_lines = plan_lines[
        max(i for i in range(scan_index) if "Exchange" in plan_lines[i])
        + 1 : scan_index
    ]
    assert (
        all("*(" in line for line in stage_lines)
        and sum("BroadcastHashJoin" in line for line in stage_lines) == 2
    )
    assert "words#" not in stage_lines[0].replace("n_words", "")
