"""Spark session configuration and concurrent submission of independent Spark actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings only affect performance and housekeeping; results do not depend on them.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "nextreel") -> SparkSession.Builder:
    """Return a builder with the recommended settings, leaving master and sizing to the cluster."""
    return SparkSession.builder.appName(app_name).config(map=DEFAULT_SPARK_CONF)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in a single process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def by_default(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` as defaults, skipping keys already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def prefer_shuffled_hash_join(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily prefer a shuffled hash join when one side is small in every partition.

    The large side is then streamed instead of being buffered in memory for sorting.
    """
    threshold = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return by_default(
        spark, {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": threshold}
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so stragglers don't leave the cluster idle.

    Results are returned in the order of ``actions``. A failure is raised after all have finished.
    """
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
