"""Read and write UTF-8 text logs partitioned into ``run=<name>`` directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from nextreel.operators.partitioning import (
    split_by_group_size,
    repartition_by_keys,
    task_count,
)
from nextreel.session import by_default

# Runs with more lines than this are written by multiple tasks.
LONG_RUN_LINES = 2_000_000


def append_run_logs(lines: DataFrame, destination: str) -> None:
    """Append ``(run, line)`` rows to the logs at ``destination``.

    Each run is shuffled into a single new file, except for runs over ``LONG_RUN_LINES`` lines,
    which keep their input partitioning.
    """
    regular_runs, long_runs = split_by_group_size(lines, ["run"], LONG_RUN_LINES)
    partitioned = repartition_by_keys(regular_runs, "run")
    if long_runs is not None:
        partitioned = partitioned.union(long_runs)
    partitioned.write.mode("append").partitionBy("run").text(destination)


def create_run_log_writer(
    lines: DataFrame, destination: str, checkpoint: str
) -> DataStreamWriter:
    """Create an exactly-once file sink for a stream of ``(run, line)`` rows."""
    # Opening files dominates the cost, so distribute runs across tasks. Including the input
    # partition id in the key keeps long runs split.
    partitioned = repartition_by_keys(lines, "run", F.spark_partition_id())
    writer = partitioned.writeStream.format("text").partitionBy("run")
    return writer.options(path=destination, checkpointLocation=checkpoint)


def read_run_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read the logs at ``path`` as one ``(run, line)`` row per physical line."""
    # By default, Spark launches one listing task for each of the many small partition directories.
    parallelism_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    with by_default(spark, {parallelism_key: str(task_count(spark))}):
        raw_lines = spark.read.text(path)
    run = F.col("run") if "run" in raw_lines.columns else F.lit(None).cast("string")
    return raw_lines.select(run.alias("run"), F.col("value").alias("line"))
