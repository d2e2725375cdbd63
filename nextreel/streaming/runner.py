"""Helpers to start streaming queries and commit each micro-batch to a store exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from nextreel.sources.scratch import (
    new_scratch_location,
    scratch_scope,
    write_with_metrics,
)
from nextreel.sources.store import Commit, Store
from nextreel.sources.tables import Table


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a streaming query.

    Without ``every``, the query processes the available files and stops; with an interval such as
    ``"1 minute"``, it keeps running. ``files_per_batch`` limits the size of a micro-batch.
    """

    files_per_batch: int | None = None
    every: str | None = None

    def read(self, spark: SparkSession, table: Table, location: str) -> DataFrame:
        """Read ``table`` as a streaming DataFrame."""
        return table.stream(spark, location, self.files_per_batch)

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start ``writer`` with the configured trigger."""
        if self.every is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(processingTime=self.every).start()


AVAILABLE_NOW = Pace()


def start_store_stream(
    stream: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, Commit], object],
    trigger_config: Pace,
) -> StreamingQuery:
    """Write each micro-batch to the store at ``output`` via ``process_batch``, in a single commit.

    The commit records the batch ID, which makes writes idempotent: Spark replays the last batch
    after a crash, and that batch is skipped if it was already committed.
    """
    spark = stream.sparkSession
    store = Store(spark, output)

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        last_batch_id = store.snapshot().notes.get("batch_id")
        if last_batch_id is not None and batch_id <= last_batch_id:
            return
        with scratch_scope(spark):
            staging_path = new_scratch_location(spark)
            if (
                write_with_metrics(batch, staging_path)["n_rows"]
                or last_batch_id is None
            ):
                with store.commit(batch_id=batch_id) as commit:
                    process_batch(
                        spark.read.schema(batch.schema).parquet(staging_path), commit
                    )

    writer = stream.writeStream.foreachBatch(commit_batch)
    return trigger_config.start(
        writer.option("checkpointLocation", f"{store.root}/_checkpoint")
    )
