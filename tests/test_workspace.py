import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark import cloudpickle

from footfall.operators.forest import average_path
from footfall.operators.kmeans import nearest_centre
from footfall.session import run_concurrently
from footfall.tasks import as_matrix
from footfall.workspace import materialize, scratch_table, get_checkpoint_dir


def make_fake_session(master, conf):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf), checkpoint_dirs


def test_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert [get_checkpoint_dir(session)] == checkpoint_dirs == ["hdfs:///shared"]


def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(get_checkpoint_dir(make_fake_session("local[2]", {})[0])).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_session("yarn", {})[0])


def test_materialized_rows_are_not_recomputed(spark):
    materialized_df = materialize(
        spark.range(5).selectExpr("current_timestamp() AS now")
    )
    assert materialized_df.collect() == materialized_df.select("*").collect()


def test_scratch_table_is_deleted_on_context_exit(spark):
    with scratch_table(spark.range(5)) as scratch_df:
        data_file = Path(urlparse(scratch_df.inputFiles()[0]).path)
        assert scratch_df.count() == 5
    assert not data_file.parent.exists() and data_file.parent.parent.exists()


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in range(10)]) == list(
        range(10)
    )
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0])


def test_task_functions_unpickle_without_package_installed(tmp_path):
    pickled_functions = cloudpickle.dumps([nearest_centre, average_path, as_matrix])
    unpickle_script = "import pickle, sys; sys.modules['footfall'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=pickled_functions,
        cwd=tmp_path,
        check=True,
        timeout=120,
    )
