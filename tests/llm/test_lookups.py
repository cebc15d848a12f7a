import re

import pytest
from pyspark.sql.functions import lit

from footfall import frames
from footfall.llm import decontamination, jaccard_join, line_dedup, lookups, warc
from footfall.llm.text import document_key
from footfall.workspace import materialize, materialize_columnar
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    replace_random_words,
    add_colliding_columns,
)
from tests.support import get_executed_plan, make_df, collect_sorted_rows

ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *enumerate(EDGE_CASE_TEXTS),
    (None, None),
    *[(n, generate_text(n, 5)) for n in range(10, 200)],
]


def is_listed(doc_id):
    return doc_id is None or doc_id % 3 == 0


@pytest.fixture(scope="module")
def docs(spark):
    return materialize_columnar(add_colliding_columns(documents(spark, ROWS)))


@pytest.fixture(scope="module")
def decisions(docs):
    listed_docs = docs.filter("doc_id IS NULL OR doc_id % 3 = 0")
    return materialize(
        listed_docs.select(
            document_key().alias("document"), lit("drop").alias("verdict")
        ).distinct()
    )


@pytest.fixture
def nothing_is_small(monkeypatch, configure):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", -1)
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.mark.parametrize(
    "plan", ["broadcast", "sifted", "sifted by a crowded filter", "shuffled"]
)
def test_all_join_strategies_return_same_rows(
    docs, decisions, monkeypatch, request, plan
):
    if plan != "broadcast":
        request.getfixturevalue("nothing_is_small")
    if plan == "sifted by a crowded filter":
        monkeypatch.setattr(frames, "MAX_FILTER_WORDS", 3)
    if plan == "shuffled":
        monkeypatch.setattr(lookups, "MAX_SIFTED_KEYS", 0)
    rows = collect_sorted_rows(docs)
    expected = {
        "inner": [(*row, "drop") for row in rows if is_listed(row[0])],
        "left": [(*row, "drop" if is_listed(row[0]) else None) for row in rows],
        "left_semi": [row for row in rows if is_listed(row[0])],
        "left_anti": [row for row in rows if not is_listed(row[0])],
    }
    assert {
        how: collect_sorted_rows(
            lookups.lookup_join(docs, document_key(), decisions, how)
        )
        for how in expected
    } == expected
    assert (
        collect_sorted_rows(
            lookups.lookup_join(docs, document_key(), decisions.limit(0), "left_anti")
        )
        == rows
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_documents_are_prefiltered_before_any_shuffle(
    docs, decisions, nothing_is_small, how
):
    *fragments_above_scans, _ = get_executed_plan(
        lookups.lookup_join(docs, document_key(), decisions, how)
    ).split("FileScan")
    assert {
        re.findall("Exchange|BroadcastHashJoin", fragment)[-1]
        for fragment in fragments_above_scans
    } == {"BroadcastHashJoin"}


def make_benchmark_df(docs):
    return make_df(
        docs.sparkSession, [(1, generate_text(0, 20))], "item_id bigint, text string"
    )


OPERATORS = {
    "lines": lambda docs: line_dedup.dedup_lines(docs, report_column="report"),
    "near duplicates": jaccard_join.drop_near_duplicates,
    "contaminated": lambda docs: decontamination.drop_contaminated(
        docs, make_benchmark_df(docs)
    ),
    "spans": lambda docs: decontamination.remove_contaminated_spans(
        docs, make_benchmark_df(docs)
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_return_same_rows_when_lookup_exceeds_broadcast_limit(
    spark, request, name
):
    near_duplicates = (
        replace_random_words(generate_text(1, 100), 0, 1),
        generate_text(2, 100) + "!",
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(seed % 4, 100) for seed in range(6)],
        *near_duplicates,
    ]
    rows = [
        *enumerate(texts),
        (None, texts[-1]),
        (len(EDGE_CASE_TEXTS), generate_text(0, 100)),
    ]
    docs = materialize_columnar(add_colliding_columns(documents(spark, rows)))
    broadcast_rows = collect_sorted_rows(OPERATORS[name](docs))
    request.getfixturevalue("nothing_is_small")
    assert collect_sorted_rows(OPERATORS[name](docs)) == broadcast_rows
    assert [row[:2] for row in broadcast_rows] != collect_sorted_rows(
        docs, "doc_id", "text"
    )


def test_resolves_multi_chunk_revisits_when_lookup_exceeds_broadcast_limit(
    spark, nothing_is_small, tmp_path
):
    rows = [(page_id, "u", generate_text(page_id % 3, 100)) for page_id in range(5)]
    warc.write_warc(
        make_df(spark, rows, "page_id bigint, url string, html string"),
        str(tmp_path),
        chunk_bytes=50,
    )
    result = warc.summarize_records(warc.read_warc(spark, str(tmp_path)))
    expected = [
        (page_id, page_id - 3 if page_id >= 3 else None, len(html), True)
        for page_id, _, html in rows
    ]
    assert (
        collect_sorted_rows(result, "page_id", "refers_to", "payload_bytes", "intact")
        == expected
    )
