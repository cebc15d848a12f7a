import numpy as np
import pyarrow as pa
import pytest

from footfall.llm import quality
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    add_colliding_columns,
)
from tests.support import get_executed_plan, make_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, label int"


def generate_example_text(seed):
    """Generate synthetic prose for even seeds and one of three kinds of low-quality text for odd seeds."""
    text = generate_text(seed, 40 + seed % 200)
    return [
        text,
        text.upper().replace(" ", "!! "),
        text,
        text.replace(" ", " | "),
        text,
        f"w{seed} " * 90,
    ][seed % 6]


@pytest.fixture(scope="module")
def training(spark):
    docs = [
        *[(seed, generate_example_text(seed)) for seed in range(300)],
        (0, generate_example_text(0)),
        (None, "no id"),
        (300, None),
    ]
    labels = [
        *[(seed, 1 - seed % 2) for seed in range(300)],
        (0, 1),
        (2, None),
        (None, 0),
        (999, 0),
        (300, 0),
    ]
    return add_colliding_columns(documents(spark, docs)), make_df(
        spark, labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    return quality.fit_quality_model(*training)


def test_drop_low_quality_keeps_only_prose_on_unseen_data(spark, model):
    docs = add_colliding_columns(
        make_df(
            spark,
            [(seed, generate_example_text(seed)) for seed in range(1000, 1200)],
            DOCS_SCHEMA,
        )
    )
    result = quality.drop_low_quality(docs, model)
    assert collect_sorted_rows(result, "doc_id") == [
        (seed,) for seed in range(1000, 1200, 2)
    ]
    assert_colliding_columns_preserved(result)
    plan = get_executed_plan(result)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_scores_match_similarity_weighted_knn(model):
    mixed_texts = [
        f"{generate_example_text(seed)} {generate_example_text(seed + 1)}"
        for seed in range(500, 700)
    ]
    texts = pa.array([*mixed_texts, *EDGE_CASE_TEXTS[1:], generate_text(1, 100_000)])
    vectors = quality._embed(quality.compute_term_weights(texts), model.projection)
    examples = model.examples.astype(float)
    expected = []
    for vector in vectors.astype(float):
        similarities = (
            examples
            @ vector
            / np.linalg.norm(examples, axis=1)
            / np.linalg.norm(vector)
        )
        neighbour_mask = similarities >= sorted(similarities)[-model.neighbours]
        expected.append(
            np.average(
                model.labels[neighbour_mask], weights=similarities[neighbour_mask]
            )
        )
    assert model.scores(texts) == pytest.approx(expected, abs=1e-6)
    assert any(0.1 < score < 0.9 for score in expected)
    assert [
        model.scores(texts[i : i + 1])[0] for i in range(len(texts))
    ] == model.scores(texts).tolist()


def test_null_is_scored_as_empty(spark, model):
    docs = documents(spark, [(1, None), (None, "")])
    (first,), (second,) = collect_sorted_rows(
        docs.select(quality.quality_score(spark, model))
    )
    assert 0 <= first == second <= 1


def test_training_examples_are_capped_and_independent_of_partitioning(training):
    docs, labels = training
    first, second = (
        quality.fit_quality_model(
            docs.repartition(num_partitions), labels, max_examples=40
        )
        for num_partitions in (1, 5)
    )
    assert len(first.labels) == 40 and np.array_equal(first.examples, second.examples)


def test_model_without_labels_keeps_all_documents(spark, training):
    untrained_model = quality.fit_quality_model(
        training[0], make_df(spark, [], LABELS_SCHEMA)
    )
    assert (
        quality.drop_low_quality(training[0], untrained_model).count()
        == training[0].count()
    )
    assert (
        collect_sorted_rows(
            quality.drop_low_quality(documents(spark, []), untrained_model)
        )
        == []
    )
