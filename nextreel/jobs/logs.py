"""Jobs that write run logs as text and parse them back into tables."""

from pyspark.sql import SparkSession

from nextreel.functions.log_format import DEFAULT_LEVEL
from nextreel.logs.archive import assign_lines_to_entries, entries, filter_orphan_lines
from nextreel.logs.records import build_run_log_lines
from nextreel.logs.run_files import append_run_logs
from nextreel.sources.scratch import frees_scratch, materialize
from nextreel.sources.store import Store
from nextreel.sources.tables import LOG_ARCHIVE, LOG_RECORDS


@frees_scratch
def write_run_logs(
    spark: SparkSession, records: str, destination: str, level: str = DEFAULT_LEVEL
) -> None:
    """Append records at or above the given log level as text, in one directory per run."""
    append_run_logs(
        build_run_log_lines(LOG_RECORDS.read(spark, records), level), destination
    )


@frees_scratch
def parse_archive(spark: SparkSession, archive: str, output: str) -> None:
    """Reconstruct log entries from the lines of archived log files.

    Publishes ``entries``, and ``quarantine`` for orphan lines that belong to no entry.
    """
    assigned_lines = materialize(
        assign_lines_to_entries(LOG_ARCHIVE.read(spark, archive))
    )
    with Store(spark, output).commit() as commit:
        commit.write("entries", entries(assigned_lines))
        commit.write("quarantine", filter_orphan_lines(assigned_lines))
