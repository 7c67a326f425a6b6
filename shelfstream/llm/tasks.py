"""Helpers for running vectorized code on executors with bounded memory and for cleaning up shuffle files."""

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_CHUNK_BYTES = 2**19
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def configure_workers(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless already configured, and add this library to local workers' `PYTHONPATH`.

    Both the JVM and the Python worker hold several off-heap copies of each batch and retain that memory afterwards.
    On a cluster, the library is distributed with `--py-files`.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(4 * _CHUNK_BYTES))
    sc = spark.sparkContext
    project_root = str(Path(__file__).resolve().parents[2])
    python_paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.startswith("local") and project_root not in python_paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*python_paths, project_root])


def iter_chunks(values: pa.Array, n_bytes: np.ndarray) -> Iterator[pa.Array]:
    """Yield consecutive slices of about 512 KiB to keep intermediate arrays small. Values are never split."""
    chunk_ids = (np.cumsum(n_bytes) - n_bytes) // _CHUNK_BYTES
    offsets = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(values)]
    return (values[start:end] for start, end in pairwise(offsets))


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array | np.ndarray | list],
    return_type: str,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to chunks of complete texts, treating nulls as empty strings.

    The UDF is marked nondeterministic only to stop Spark from inlining it into a filter and evaluating it twice.
    """
    configure_workers(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("").cast(pa.large_string())
        chunks = iter_chunks(texts, pc.binary_length(texts).to_numpy())
        return pa.concat_arrays([pa.array(func(chunk), arrow_type) for chunk in chunks])

    return F.arrow_udf(apply_in_chunks, spark_type).asNondeterministic()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when each query ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
