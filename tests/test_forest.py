import math

import numpy as np
import pytest

from footfall.operators.activity import ACTIVITY_FEATURES
from footfall.operators.forest import run_isolation_forest
from footfall.plans import anomalies
from footfall.plans.anomalies_sql import USER_ACTIVITY_FEATURES
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    make_df,
    collect_sorted_rows,
    run_duckdb_query,
)

POINTS_SCHEMA = "user_id bigint, x double, y double"


def test_detects_injected_outliers_when_input_exceeds_training_sample(
    spark, as_if_large
):
    points = [
        *np.random.default_rng(6).normal(size=(30_000, 2)).tolist(),
        [9, 9],
        [-8, 9],
        [9, -7],
    ]
    users = make_df(
        spark, [(user, *point) for user, point in enumerate(points)], POINTS_SCHEMA
    )
    outlier_rows = collect_sorted_rows(
        run_isolation_forest(users, ["x", "y"], contamination=0.001).outliers()
    )
    assert {30_000, 30_001, 30_002} <= {row[0] for row in outlier_rows}
    assert len(outlier_rows) <= math.ceil(0.001 * len(points))
    assert (
        collect_sorted_rows(
            run_isolation_forest(
                users.repartition(3), ["x", "y"], contamination=0.001
            ).outliers()
        )
        == outlier_rows
    )


def test_unknown_features_are_skipped_and_missing_values_are_imputed_as_zero(spark):
    users = make_df(
        spark,
        [
            (0, None, 1.0),
            (1, math.nan, 2.0),
            *[(user, user - 2.0, 3.0) for user in range(2, 101)],
        ],
        POINTS_SCHEMA,
    )
    forest = run_isolation_forest(users, ["x", "absent"])
    assert (
        len(
            set(
                collect_sorted_rows(
                    forest.scored.filter("user_id < 3"), "anomaly_score"
                )
            )
        )
        == 1
    )
    total_users, anomaly_count, anomaly_rate, features_used = forest.metrics().first()
    assert (total_users, features_used, anomaly_rate) == (
        101,
        "x",
        round(100 * anomaly_count / 101, 2),
    ) and 0 < anomaly_count <= 10
    with pytest.raises(ValueError, match="None of the features"):
        run_isolation_forest(users, ["absent"])


@pytest.mark.parametrize("users", [0, 1, 2, 40])
def test_identical_users_are_never_outliers(spark, users):
    scored_df = run_isolation_forest(
        make_df(spark, [(user, 1.0, 2.0) for user in range(users)], POINTS_SCHEMA),
        ["x", "y"],
    ).scored
    assert (
        collect_sorted_rows(scored_df, "anomaly_score", "anomaly")
        == [(pytest.approx(-0.5), 1)] * users
    )


def test_spend_scores_match_reference_within_tolerance(spark, data_dir, logged):
    scored_df = anomalies.forest_spend_scores(spark, data_dir)
    assert_matches_sql(
        scored_df.drop("anomaly_score", "anomaly"), USER_ACTIVITY_FEATURES, data_dir
    )
    matrix = np.array(collect_sorted_rows(scored_df))
    features = matrix[:, 1:7]
    scores = matrix[:, 7]
    labels = matrix[:, 8]
    assert np.abs(scores - brute_force.expected_forest_scores(features)).max() < 0.07
    assert (labels == np.where(scores < np.percentile(scores, 10), -1, 1)).all()
    assert f"total_users={len(matrix)}" in logged.text


def test_reported_scores_match_reference_within_tolerance(spark, data_dir):
    matrix = np.array(sorted(run_duckdb_query(USER_ACTIVITY_FEATURES, data_dir)))
    expected = dict(
        zip(matrix[:, 0], brute_force.expected_forest_scores(matrix[:, 1:4]))
    )
    actual = dict(
        collect_sorted_rows(
            anomalies.forest_anomalies_report(spark, data_dir),
            "user_id",
            "anomaly_score",
        )
    )
    assert actual == pytest.approx({user: expected[user] for user in actual}, abs=0.07)
    assert all(
        score > max(actual.values()) - 0.07
        for user, score in expected.items()
        if user not in actual
    )


def test_report_lists_most_anomalous_users_first(spark, data_dir, tmp_path):
    report_rows = collect_sorted_rows(
        anomalies.forest_anomalies_report(spark, data_dir, str(tmp_path)),
        "anomaly_score",
        "user_id",
    )
    total_users, anomaly_count, _, features_used = anomalies.isolation_forest_metrics(
        spark, data_dir
    ).first()
    assert 0 < len(report_rows) == anomaly_count <= math.ceil(0.05 * total_users)
    assert features_used == ", ".join(ACTIVITY_FEATURES)
    files = sorted((tmp_path / "anomalies_isolation_forest").glob("*.csv"))
    written_user_ids = [
        int(line.split(",")[0])
        for file in files
        for line in file.read_text().splitlines()[1:]
    ]
    assert written_user_ids == [user for _, user in report_rows]
