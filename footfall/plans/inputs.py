"""Loaders for the cleaned inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.cleaning import clean, drop_invalid
from footfall.operators.cluster_model import ClusterModel
from footfall.operators.rfm import RFM_METRICS, user_rfm
from footfall.operators.scaling import ScalingParams
from footfall.sources.tables import checkout_events, shop_events
from footfall.workspace import materialize

# Baseline cluster model for shop users. Centroids are (recency, frequency, monetary).
BASELINE_MODEL = ClusterModel(
    ScalingParams(RFM_METRICS, means=(0.0, 0.0, 0.0), divisors=(120.0, 30.0, 300.0)),
    centres=((31, 6, 44), (172, 5, 37), (333, 4, 29), (93, 52, 455), (41, 210, 1830)),
)


def load_clean_shop_events(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load valid, deduplicated shop events with ``user_id``, ``timestamp`` and the given columns."""
    return clean(shop_events(spark, data_dir), keep=columns)


def load_valid_shop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid shop events for jobs unaffected by duplicates. Skipping dedup avoids a shuffle and prunes columns."""
    return drop_invalid(shop_events(spark, data_dir))


def load_clean_checkout_events(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load valid, deduplicated checkout events with ``user_id``, ``timestamp`` and the given columns."""
    return clean(checkout_events(spark, data_dir), keep=columns)


def load_shop_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return RFM metrics per shop user, materialized for jobs that scan them more than once."""
    return materialize(user_rfm(load_clean_shop_events(spark, data_dir, "price")))
