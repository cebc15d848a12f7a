import numpy as np
import pytest

from footfall.operators import kmeans
from footfall.operators.cluster_model import (
    ClusterModel,
    assign,
    load_model,
    save_model,
)
from footfall.operators.rfm import RFM_METRICS
from footfall.operators.scaling import ScalingParams, fit_scaling
from footfall.plans import clusters
from footfall.plans.deliveries_sql import UPDATED_USER_RFM
from footfall.plans.inputs import BASELINE_MODEL, load_shop_rfm
from tests import brute_force
from tests.support import (
    RFM_SCHEMA,
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    run_duckdb_query,
)

IDENTITY_SCALING = ScalingParams(RFM_METRICS, (0.0,) * 3, (1.0,) * 3)


def make_rfm_df(spark, points):
    return make_df(
        spark,
        [(user, int(r), int(f), float(m)) for user, (r, f, m) in enumerate(points)],
        RFM_SCHEMA,
    )


def collect_points_and_columns(df, *columns):
    matrix = np.array(collect_sorted_rows(df, "user_id", *RFM_METRICS, *columns))
    return matrix[:, 1:4], *matrix[:, 4:].T.astype(int)


def generate_clustered_points(cluster_sizes):
    centres = np.repeat(
        [[20, 900, 50], [400, 30, 60], [390, 800, 9000], [30, 40, 8000]],
        cluster_sizes,
        axis=0,
    )
    return centres + np.random.default_rng(1).normal(size=centres.shape) * [8, 12, 90]


@pytest.fixture
def shop_points(spark, data_dir):
    return collect_points_and_columns(load_shop_rfm(spark, data_dir))[0]


def test_scaling_uses_population_stddev_and_zeroes_constant_features(spark):
    users = make_rfm_df(spark, [(recency, 3, 0.1) for recency in (0, 1, 4, 5)] * 3)
    scaling = fit_scaling(users, RFM_METRICS)
    assert scaling.divisors == pytest.approx((4.25**0.5, 1, 1))
    assert set(
        collect_sorted_rows(users.select(*scaling.columns()), "frequency", "monetary")
    ) == {(0, 0)}


def test_fit_recovers_imbalanced_synthetic_clusters(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(kmeans, "MAX_UNMERGED_TASKS", 2)
    cluster_sizes = [30_000, 15_000, 4_990, 10]
    users = make_rfm_df(spark, generate_clustered_points(cluster_sizes))
    fit = kmeans.fit_kmeans(users, 4)
    assert sorted(fit.sizes) == sorted(cluster_sizes)
    assert collect_sorted_rows(
        assign(users, fit.model).groupBy("cluster").count()
    ) == list(enumerate(fit.sizes))


def test_fit_on_unclustered_data_is_near_optimal_stable_and_independent_of_partitioning(
    spark,
):
    rng = np.random.default_rng(4)
    raw_points = np.column_stack(
        [
            rng.integers(0, 400, 30_000),
            rng.geometric(0.1, 30_000),
            rng.lognormal(3, 1, 30_000),
        ]
    )
    users = make_rfm_df(spark, raw_points)
    points = brute_force.standardize(raw_points)
    fit = kmeans.fit_kmeans(users)
    centres = fit.model.scaled_centres()
    labels = brute_force.assign_nearest_centres(points, centres)
    assert fit.inertia == pytest.approx(((points - centres[labels]) ** 2).sum())
    assert fit.inertia <= 1.02 * brute_force.best_reference_inertia(points, 5, tries=6)
    assert (
        brute_force.assign_nearest_centres(
            points, brute_force.compute_cluster_means(points, labels)
        )
        == labels
    ).mean() >= 0.99
    assert (
        (brute_force.compute_cluster_means(points, labels) - centres) ** 2
    ).sum() <= kmeans.TOLERANCE
    assert kmeans.fit_kmeans(users.repartition(3)).model.centres == fit.model.centres


def test_cache_eviction_between_iterations_does_not_change_model(spark, monkeypatch):
    users = make_rfm_df(spark, generate_clustered_points([50] * 4))
    initial_centres = [(0, 0, 0), (1, 1, 1), (2, 2, 2)]
    baseline_fit = kmeans.warm_start_kmeans(users, initial_centres)
    original_cluster_sums = kmeans._cluster_sums

    def cluster_sums_after_eviction(*args):
        spark.catalog.clearCache()
        return original_cluster_sums(*args)

    monkeypatch.setattr(kmeans, "_cluster_sums", cluster_sums_after_eviction)
    assert kmeans.warm_start_kmeans(users, initial_centres).model == baseline_fit.model


def test_more_clusters_than_points_leaves_some_empty(spark):
    assert sorted(
        kmeans.fit_kmeans(make_rfm_df(spark, [(1, 1, 1), (1, 1, 1), (9, 1, 1)])).sizes
    ) == [0, 0, 0, 1, 2]


def test_assignment_breaks_ties_by_lowest_cluster_id_and_requires_model(spark):
    users = make_rfm_df(spark, [(0, 0, 0)])
    model = ClusterModel(IDENTITY_SCALING, ((9, 9, 9), (3, 4, 0), (-3, 0, 4)))
    assert collect_sorted_rows(assign(users, model), "cluster", "distance") == [(1, 5)]
    with pytest.raises(ValueError, match="No cluster model"):
        assign(users, None)


def test_model_round_trips_exactly(spark, tmp_path):
    model = ClusterModel(
        ScalingParams(("a", "b"), (0.1, -1e-9), (1 / 3, 2.0)), ((1 / 7, 2), (3, 4e300))
    )
    for path in (tmp_path, tmp_path / "model"):
        with pytest.raises(FileNotFoundError, match="No cluster model"):
            load_model(spark, str(path))
    save_model(spark, model, str(tmp_path / "model"))
    assert load_model(spark, str(tmp_path / "model")) == model


def test_silhouette_job_matches_brute_force(spark, data_dir, shop_points):
    points = shop_points / BASELINE_MODEL.scaling.divisors
    labels = brute_force.assign_nearest_centres(points, BASELINE_MODEL.scaled_centres())
    expected_score = pytest.approx(brute_force.silhouette(points, labels), abs=1e-7)
    assert collect_sorted_rows(clusters.cluster_silhouette(spark, data_dir)) == [
        (len(points), len(set(labels)), expected_score)
    ]


def test_kmeans_rfm_finds_five_near_optimal_clusters(spark, data_dir, tmp_path, logged):
    raw_points, labels = collect_points_and_columns(
        clusters.kmeans_rfm(spark, data_dir, str(tmp_path)), "cluster"
    )
    points = brute_force.standardize(raw_points)
    means = brute_force.compute_cluster_means(points, labels)
    assert set(labels) == set(range(5))
    assert (brute_force.assign_nearest_centres(points, means) == labels).mean() >= 0.98
    assert (
        (points - means[labels]) ** 2
    ).sum() <= 1.05 * brute_force.best_reference_inertia(points, 5)
    assert (
        brute_force.assign_nearest_centres(
            points, load_model(spark, str(tmp_path)).scaled_centres()
        )
        == labels
    ).all()
    assert "Silhouette of 5 clusters: 0." in logged.text


def test_kmeans_sweep_is_near_optimal_for_every_k(spark, data_dir, shop_points):
    rows = collect_sorted_rows(clusters.kmeans_sweep(spark, data_dir))
    assert [k for k, *_ in rows] == list(range(3, 11))
    for k, _, inertia, _ in rows:
        reference_inertia = brute_force.best_reference_inertia(
            brute_force.standardize(shop_points), k, tries=15
        )
        assert inertia <= round(1.05 * reference_inertia, 2)
    assert [row for row in rows if row[3]] == [max(rows, key=lambda row: row[1])]


def test_cluster_report_is_deterministic_and_writes_csv(
    spark, data_dir, tmp_path, logged
):
    first_run, second_run = (
        collect_sorted_rows(
            clusters.user_clusters_report(spark, data_dir, str(tmp_path))
        )
        for _ in range(2)
    )
    assert first_run == second_run
    assert {row[4] for row in first_run} == set(range(first_run[0][5]))
    assert spark.read.csv(str(tmp_path / "user_clusters"), header=True).count() == len(
        first_run
    )
    assert all(
        fragment in logged.text
        for fragment in ("inertia=", "Silhouette of", "user_count=")
    )


def test_sampled_fit_assigns_all_users_using_sample_scaling(
    spark, data_dir, shop_points, logged
):
    raw_points, in_sample, labels = collect_points_and_columns(
        clusters.kmeans_sampled_fit(spark, data_dir), "in_sample", "cluster"
    )
    in_sample = in_sample.astype(bool)
    points = brute_force.standardize(raw_points, by=raw_points[in_sample])
    assert (in_sample.sum(), len(raw_points)) == (
        min(1000, len(raw_points)),
        len(shop_points),
    )
    assert (
        brute_force.assign_nearest_centres(
            points,
            brute_force.compute_cluster_means(points[in_sample], labels[in_sample]),
        )
        == labels
    ).mean() >= 0.98
    assert "median_diff_pct=" in logged.text


def test_warm_start_matches_lloyds_algorithm(spark, data_dir, shop_points):
    stddevs = shop_points.std(axis=0)
    centres, labels = brute_force.reference_kmeans(
        shop_points / stddevs, np.array(BASELINE_MODEL.centres) / stddevs
    )
    expected = [
        (cluster_id, (labels == cluster_id).sum(), *centre)
        for cluster_id, centre in enumerate(centres * stddevs)
    ]
    assert_same_rows(clusters.kmeans_warm_start(spark, data_dir), expected)


def test_warm_start_preserves_empty_cluster_centres_and_respects_max_iterations(spark):
    users = make_rfm_df(spark, [(recency, 1, 1) for recency in range(100)])
    fit = kmeans.warm_start_kmeans(
        users, [(0, 1, 1), (1, 1, 1), (1000, 7, 7)], max_iterations=1
    )
    assert_same_rows(fit.model.centres, [(0, 1, 1), (50, 1, 1), (1000, 7, 7)])
    assert not fit.settled


def test_saved_model_assigns_clusters_after_incremental_updates(
    spark, data_dir, tmp_path
):
    assignments_df = clusters.cluster_model_reuse(spark, data_dir, str(tmp_path))
    historical_points = collect_points_and_columns(load_shop_rfm(spark, data_dir))[0]
    model = load_model(spark, str(tmp_path))
    raw_points, labels = collect_points_and_columns(assignments_df, "cluster")
    expected_metrics = run_duckdb_query(
        f"SELECT user_id, recency, frequency, monetary FROM ({UPDATED_USER_RFM})",
        data_dir,
    )
    assert_same_rows(assignments_df.select("user_id", *RFM_METRICS), expected_metrics)
    assert (
        brute_force.assign_nearest_centres(
            brute_force.standardize(raw_points, by=historical_points),
            model.scaled_centres(),
        )
        == labels
    ).all()
    assert all(
        row[5:] == model.centres[row[4]] for row in collect_sorted_rows(assignments_df)
    )


def test_overlap_accounts_for_every_user(spark, data_dir):
    overlap = clusters.segment_cluster_overlap(spark, data_dir).toPandas()
    assert overlap.users.sum() == load_shop_rfm(spark, data_dir).count()
    for group_column in ("cluster", "segment"):
        assert np.allclose(
            overlap.groupby(group_column)[f"pct_of_{group_column}"].sum(),
            100,
            atol=0.05,
        )


def test_clustering_jobs_handle_empty_input(spark, eventless_dir):
    for job in (
        clusters.user_clusters_report,
        clusters.kmeans_sweep,
        clusters.kmeans_sampled_fit,
    ):
        assert collect_sorted_rows(job(spark, eventless_dir)) == []
    assert collect_sorted_rows(clusters.cluster_silhouette(spark, eventless_dir)) == [
        (0, 0, None)
    ]
    expected = [
        (cluster_id, 0, *centre)
        for cluster_id, centre in enumerate(BASELINE_MODEL.centres)
    ]
    assert_same_rows(clusters.kmeans_warm_start(spark, eventless_dir), expected)
