"""Utilities for running NumPy code inside Spark tasks."""

from __future__ import annotations

import pickle
import sys
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, sequence


def register_pickle_by_value(module_name: str) -> None:
    """Pickle the given module's functions by value, so it doesn't need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def broadcast_by_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object whose class is pickled by value. A plain broadcast would pickle the class by reference."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def as_matrix(rows: pa.Table | pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Convert Arrow columns to a float matrix with one row per record."""
    matrix = np.column_stack(
        [np.asarray(rows.column(name), dtype=np.float64) for name in columns]
    )
    if not np.isfinite(matrix).all():
        raise ValueError(f"Missing or infinite values in {', '.join(columns)}")
    return matrix


def run_parallel_on_sample(
    sample_df: DataFrame,
    num_tasks: int,
    task_fn: Callable[[int, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Run ``task_fn(task_index, rows)`` in ``num_tasks`` parallel tasks, each on a copy of a bounded-size sample.

    Rows are sorted first, so seeded computations are deterministic regardless of input order.
    """
    sort_keys = [(name, "ascending") for name in sample_df.columns]

    def run_task(key, rows):
        return task_fn(key[0].as_py(), rows.sort_by(sort_keys))

    replicated_df = sample_df.withColumn(
        "_task", explode(sequence(lit(0), lit(num_tasks - 1)))
    )
    return (
        replicated_df.repartitionById(num_tasks, "_task")
        .groupBy("_task")
        .applyInArrow(run_task, schema)
    )


register_pickle_by_value(__name__)
