"""Jobs that cluster users with k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, size

from footfall.frames import broadcast_if_small, create_literal_df
from footfall.functions.numbers import rounded_percent
from footfall.operators import cluster_quality
from footfall.operators.cleaning import clean
from footfall.operators.cluster_model import (
    ClusterModel,
    add_centres,
    assign,
    describe_clusters,
    load_model,
    save_model,
)
from footfall.operators.kmeans import fit_kmeans, warm_start_kmeans
from footfall.operators.rfm import RFM_METRICS, add_scores, add_segment, user_rfm
from footfall.operators.sampling import sample_by_key
from footfall.operators.scaling import fit_scaling
from footfall.operators.validation import compare_samples, log_sample_comparison
from footfall.plans.inputs import BASELINE_MODEL, load_clean_shop_events, load_shop_rfm
from footfall.reporting import log_summary, write_report
from footfall.session import run_concurrently
from footfall.sources.tables import read_delivered_events, shop_events
from footfall.workspace import new_scratch_path

log = logging.getLogger(__name__)

MAX_REPORTED_CLUSTERS = 8
MAX_FITTED_USERS = 1_000_000


def standardize_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's RFM metrics as z-scores."""
    users = load_shop_rfm(spark, data_dir)
    return users.select("user_id", *fit_scaling(users, RFM_METRICS).columns("_z"))


def kmeans_rfm(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Fit k-means with five clusters, save the model to ``model_path`` and return each user's cluster."""
    users = load_shop_rfm(spark, data_dir)
    model = fit_kmeans(users).model
    save_model(spark, model, model_path or new_scratch_path(spark, "cluster-model"))
    _log_silhouette(model, *cluster_quality.silhouettes(users, [model]))
    return assign(users, model).drop("distance")


def kmeans_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silhouette score and inertia for k from 3 to 10, flagging the best k."""
    return cluster_quality.sweep_table(
        spark, cluster_quality.sweep_cluster_counts(load_shop_rfm(spark, data_dir))
    )


def user_clusters_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster users with the best k from 3 to 8, write the assignments as ``user_clusters`` and return them."""
    users = load_shop_rfm(spark, data_dir)
    return write_cluster_report(users, select_best_model(users), output_dir)


def select_best_model(
    users: DataFrame, max_clusters: int = MAX_REPORTED_CLUSTERS
) -> ClusterModel:
    """Fit a model using the k with the best silhouette score, or the minimum k if there are too few points."""
    candidates = cluster_quality.sweep_cluster_counts(users, max_clusters)
    log_summary(
        "Numbers of clusters",
        cluster_quality.sweep_table(users.sparkSession, candidates),
    )
    best = cluster_quality.best_candidate(candidates)
    if best and best.fit.settled:
        # Every initialization converged within the sweep's iteration limit, so a longer refit would be identical.
        model = best.fit.model
        silhouette = best.silhouette
    else:
        model = fit_kmeans(
            users, best.n_clusters if best else cluster_quality.MIN_CLUSTERS
        ).model
        (silhouette,) = cluster_quality.silhouettes(users, [model])
    _log_silhouette(model, silhouette)
    return model


def write_cluster_report(
    users: DataFrame, model: ClusterModel, output_dir: str | None
) -> DataFrame:
    """Assign all users to clusters, write the assignments and log each cluster's size and mean metrics."""
    clustered = (
        assign(users, model)
        .drop("distance")
        .withColumn("n_clusters", lit(len(model.centres)))
    )
    write_report(clustered, "user_clusters", output_dir)
    log_summary("Clusters", describe_clusters(clustered).orderBy("cluster"))
    return clustered


def kmeans_sampled_fit(
    spark: SparkSession, data_dir: str, cap: int = 1_000
) -> DataFrame:
    """Fit k-means on up to ``cap`` random users and return every user's cluster with an ``in_sample`` flag."""
    return cluster_by_sample(load_shop_rfm(spark, data_dir), cap)


def cluster_by_sample(users: DataFrame, cap: int = MAX_FITTED_USERS) -> DataFrame:
    """Fit k-means on a sample while validating it against the population, then assign all users to clusters."""
    sample = sample_by_key(users, cap)
    fit, _ = run_concurrently(
        users.sparkSession,
        [
            partial(fit_kmeans, sample),
            lambda: log_sample_comparison(
                compare_samples(users, sample, RFM_METRICS), "Clustering sample"
            ),
        ],
    )
    sample_flags = broadcast_if_small(
        sample.select("user_id", lit(True).alias("in_sample"))
    )
    return assign(
        users.join(sample_flags, "user_id", "left").fillna(False, ["in_sample"]),
        fit.model,
    ).drop("distance")


def kmeans_warm_start(
    spark: SparkSession, data_dir: str, model: ClusterModel = BASELINE_MODEL
) -> DataFrame:
    """Warm-start k-means from ``model`` on the current users and return the updated centroids and cluster sizes."""
    fit = warm_start_kmeans(load_shop_rfm(spark, data_dir), model.centres)
    return add_centres(
        create_literal_df(
            spark, enumerate(fit.sizes), "cluster int, user_count bigint"
        ),
        fit.model,
    )


def assign_clusters(
    spark: SparkSession, data_dir: str, model: ClusterModel | None = BASELINE_MODEL
) -> DataFrame:
    """Assign each user to the nearest centroid of a fitted model and include the distance to it."""
    return assign(user_rfm(load_clean_shop_events(spark, data_dir, "price")), model)


def cluster_profile(
    spark: SparkSession, data_dir: str, model: ClusterModel = BASELINE_MODEL
) -> DataFrame:
    """Return the size and mean RFM metrics of each cluster of a fitted model."""
    return describe_clusters(assign_clusters(spark, data_dir, model))


def cluster_silhouette(
    spark: SparkSession, data_dir: str, model: ClusterModel = BASELINE_MODEL
) -> DataFrame:
    """Return a fitted model's silhouette score (-1 to 1), along with user and cluster counts."""
    users = load_shop_rfm(spark, data_dir)
    (score,) = cluster_quality.silhouettes(users, [model])
    return assign(users, model).agg(
        count("*").alias("users"),
        size(collect_set("cluster")).alias("clusters"),
        lit(score).cast("double").alias("silhouette_score"),
    )


def cluster_model_reuse(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Fit and save a model on historical events, then reuse it to assign all users with deliveries included."""
    model_path = model_path or new_scratch_path(spark, "cluster-model")
    save_model(spark, fit_kmeans(load_shop_rfm(spark, data_dir)).model, model_path)
    return place_with_stored_model(spark, data_dir, model_path)


def place_with_stored_model(
    spark: SparkSession, data_dir: str, model_path: str
) -> DataFrame:
    """Return each user's cluster and centroid from a saved model, using both historical and delivered events."""
    model = load_model(spark, model_path)
    events = shop_events(spark, data_dir).unionByName(
        read_delivered_events(spark, data_dir).drop("delivered_on")
    )
    return add_centres(
        assign(user_rfm(clean(events, keep=["price"])), model).drop("distance"), model
    )


def segment_cluster_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by k-means cluster (k=5) and RFM segment, with percentages of the cluster and segment totals."""
    users = load_shop_rfm(spark, data_dir)
    fit, scored = run_concurrently(
        spark, [partial(fit_kmeans, users), partial(add_scores, users)]
    )
    overlap = (
        assign(add_segment(scored), fit.model)
        .groupBy("cluster", "segment")
        .agg(count("*").alias("users"))
    )
    pct_columns = {
        f"pct_of_{group}": rounded_percent(
            col("users"), F.sum("users").over(Window.partitionBy(group))
        )
        for group in ("cluster", "segment")
    }
    return add_centres(overlap.withColumns(pct_columns), fit.model)


def _log_silhouette(model: ClusterModel, silhouette: float | None) -> None:
    log.info("Silhouette of %d clusters: %s", len(model.centres), silhouette)
