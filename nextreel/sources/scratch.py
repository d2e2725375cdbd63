"""Materialization of intermediate results in the cluster's shared checkpoint folder.

Results that several steps read are written there as Parquet. Unlike cached data, they survive
executor loss, and Spark plans downstream joins using their actual size.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import cache, wraps

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from nextreel.session import is_local
from nextreel.sources.files import TemporaryFolder

# Compresses ids and scores better than Spark's default codec.
COMPRESSION = "zstd"

_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scope_folder", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may do without; it then works in its SQL warehouse.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return spark.conf.get("spark.sql.warehouse.dir")


@cache
def _get_session_folder(spark: SparkSession) -> TemporaryFolder:
    return TemporaryFolder(spark, get_checkpoint_folder(spark))


def new_scratch_location(spark: SparkSession) -> str:
    """Return a unique path, cleaned up with the current ``scratch_scope`` or the application."""
    folder = _scope_folder.get() or _get_session_folder(spark)
    return f"{folder.location}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit. Required in long-running applications."""
    with closing(TemporaryFolder(spark, get_checkpoint_folder(spark))) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def frees_scratch(job: Callable) -> Callable:
    """Decorate a job to run in a ``scratch_scope``.

    The job must take the session as its first argument and publish its results before returning.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs):
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def write_with_metrics(
    rows: DataFrame, location: str, *partition_cols: str, **metric_exprs: Column
) -> dict:
    """Write ``rows`` to a new folder, optionally partitioned by ``partition_cols``.

    Returns ``n_rows`` and the aggregates in ``metric_exprs``, computed during the write.
    """
    observation = Observation()
    metric_exprs = {"n_rows": F.expr("count(*)"), **metric_exprs}
    aliased_exprs = [expr.alias(name) for name, expr in metric_exprs.items()]
    observed = rows.observe(observation, *aliased_exprs)
    observed.write.parquet(
        location, partitionBy=list(partition_cols) or None, compression=COMPRESSION
    )
    return observation.get


def materialize(rows: DataFrame, location: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, truncating their lineage."""
    location = location or new_scratch_location(rows.sparkSession)
    rows.write.parquet(location, compression=COMPRESSION)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def materialize_with_metrics(
    rows: DataFrame, **metric_exprs: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows``, also returning ``n_rows`` and ``metric_exprs`` from the same pass."""
    location = new_scratch_location(rows.sparkSession)
    metrics = write_with_metrics(rows, location, **metric_exprs)
    return rows.sparkSession.read.schema(rows.schema).parquet(location), metrics


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows``, also returning the row count."""
    materialized, metrics = materialize_with_metrics(rows)
    return materialized, metrics["n_rows"]
