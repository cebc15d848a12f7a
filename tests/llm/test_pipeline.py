from pathlib import Path

import pytest

import corpus_pipeline
from footfall.workspace import materialize_columnar, get_checkpoint_dir
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    replace_random_words,
    add_colliding_columns,
)
from tests.support import make_df, collect_sorted_rows

FOOTER = generate_text(1000, 60)
QUESTION = generate_text(1001, 30)


def generate_junk_text(seed):
    """Generate intentionally low-quality text."""
    return generate_text(seed, 100).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [(seed, generate_text(seed, 100 + seed)) for seed in range(40)] + [
        (seed, generate_junk_text(seed)) for seed in range(40, 70)
    ]
    rows += [
        (100, f"{generate_text(100, 90)}\n{FOOTER}"),
        (101, f"{FOOTER}!\n{generate_text(101, 90)}"),
        (102, rows[0][1]),
    ]
    rows += [
        (103, replace_random_words(rows[1][1], 0, 2)),
        (104, f"{generate_text(104, 100)} {QUESTION}"),
        (105, generate_junk_text(105)),
        rows[2],
    ]
    labels = [(seed, int(seed < 40)) for seed in range(70)]
    add_colliding_columns(documents(spark, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    make_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_df(spark, [(1, QUESTION)], "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_expected_documents(spark, corpus_dir, monkeypatch):
    stage_inputs = []

    def spy_on_stage(stage):
        return lambda spark, docs, data_dir: stage_inputs.append(
            docs.toArrow()
        ) or stage(spark, docs, data_dir)

    def list_scratch_tables():
        return set(
            Path(get_checkpoint_dir(spark).removeprefix("file:")).glob("scratch-*")
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    initial_scratch_tables = list_scratch_tables()
    pieces = corpus_pipeline.run(spark, corpus_dir)
    ids = [set(table["doc_id"].to_pylist()) for table in stage_inputs]
    assert [before - after for before, after in zip(ids, ids[1:])] == [
        {*range(40, 70), 105},
        {102},
        {103},
        {104},
    ]
    assert all(
        table.column_names == stage_inputs[0].column_names for table in stage_inputs
    )
    texts = {row["doc_id"]: row["text"] for row in stage_inputs[-1].to_pylist()}
    assert (
        len(texts) == len(stage_inputs[-1])
        and texts[100].endswith(FOOTER)
        and texts[101] == generate_text(101, 90)
    )
    assert {doc_id for (doc_id,) in collect_sorted_rows(pieces, "doc_id")} == set(texts)
    assert list_scratch_tables() == initial_scratch_tables


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_handle_edge_case_rows_and_empty_input(spark, corpus_dir, name, stage):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(7, 120)),
        (50, generate_text(8, 30_000)),
    ]
    docs = materialize_columnar(add_colliding_columns(documents(spark, rows)))
    result = stage(spark, docs, corpus_dir)
    assert result.columns == docs.columns and {(None,), (50,)} <= set(
        collect_sorted_rows(result, "doc_id")
    )
    assert_colliding_columns_preserved(result)
    assert stage(spark, docs.limit(0), corpus_dir).collect() == []
