import logging
import os

import pytest
from pyspark.sql import DataFrameWriter

from footfall.session import build_session
from tests.awkward_tables import write_tables
from tests.support import LARGE_DATA_SETTINGS

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g -XX:ReservedCodeCacheSize=512m",
    # Use a zone far from UTC that observes DST to expose any dependence on the session time zone.
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    configure(LARGE_DATA_SETTINGS)


@pytest.fixture
def stored_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame that a test checkpoints or writes as Parquet."""
    plans, dataframe_cls = [], type(spark.range(0))

    def with_plan_capture(method, get_df):
        def wrapper(self, *args, **kwargs):
            plans.append(get_df(self)._jdf.queryExecution().executedPlan().toString())
            return method(self, *args, **kwargs)

        return wrapper

    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        with_plan_capture(dataframe_cls.checkpoint, lambda df: df),
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        with_plan_capture(DataFrameWriter.parquet, lambda writer: writer._df),
    )
    return plans


@pytest.fixture
def logged(caplog):
    caplog.set_level(logging.INFO, "footfall")
    return caplog


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def shop_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def eventless_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("eventless"), with_events=False)


@pytest.fixture(params=["shop_dir", "awkward_dir"])
def data_dir(request):
    """Parametrize a test over the realistic and edge-case datasets."""
    return request.getfixturevalue(request.param)
