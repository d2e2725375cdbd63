"""Parse the physical lines of archived log files into multiline log records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextreel.functions.clock import (
    DATE_TIME_PATTERN,
    OFFSET_HOURS_PATTERN,
    parse_instant,
)
from nextreel.functions.log_format import LEVELS, SEPARATOR
from nextreel.operators.ranking import collect_ordered_list
from nextreel.operators.sequences import with_running_aggregate

_TIMESTAMP_PATTERN = rf"{DATE_TIME_PATTERN}\.[0-9]{{6}}{OFFSET_HOURS_PATTERN}[0-5][0-9]"
_HEADER_PATTERN = rf"\A{_TIMESTAMP_PATTERN}{SEPARATOR}(?:{'|'.join(LEVELS)}){SEPARATOR}"

# Files are scanned in slices of this many lines, so even one huge file is processed in parallel.
LINES_PER_SLICE = 1 << 16


def assign_lines_to_entries(archive: DataFrame) -> DataFrame:
    """Add ``entry_no`` to each line: the ``line_no`` at which its log entry starts.

    Header lines have ``ts`` and ``level`` set, and ``text`` holds the rest of the line. For all
    other lines, ``text`` is the whole line. Lines before a file's first entry have a null
    ``entry_no``.
    """
    fields = F.when(F.col("line").rlike(_HEADER_PATTERN), F.split("line", SEPARATOR, 3))
    ts = parse_instant(F.expr("left(fields[0], 26)"), F.expr("right(fields[0], 5)"))
    parsed = (
        archive.withColumn("fields", fields)
        .withColumn("ts", ts)
        .selectExpr(
            "file_path",
            "line_no",
            "ts",
            "if(ts IS NULL, NULL, fields[1]) AS level",
            "if(ts IS NULL, line, fields[2]) AS text",
        )
    )
    header_line_no = F.expr("if(ts IS NULL, NULL, line_no)")
    forward_filled = with_running_aggregate(
        parsed,
        "entry_no",
        "max",
        header_line_no,
        ["file_path"],
        ["line_no"],
        slice_by=F.expr(f"line_no div {LINES_PER_SLICE}"),
    )
    return forward_filled.withColumn("entry_no", F.coalesce(header_line_no, "entry_no"))


def entries(assigned_lines: DataFrame) -> DataFrame:
    """Aggregate ``assign_lines_to_entries`` output into one row per entry with its full message."""
    return (
        assigned_lines.filter("entry_no IS NOT NULL")
        .groupBy("file_path", "entry_no")
        .agg(
            F.max("ts").alias("ts"),
            F.max("level").alias("level"),
            F.array_join(collect_ordered_list("text", "line_no"), "\n").alias(
                "message"
            ),
            F.expr("count(*) AS n_lines"),
        )
        .withColumnRenamed("entry_no", "line_no")
    )


def filter_orphan_lines(assigned_lines: DataFrame) -> DataFrame:
    """Return the lines from ``assign_lines_to_entries`` that do not belong to any entry."""
    return assigned_lines.filter("entry_no IS NULL").selectExpr(
        "file_path", "line_no", "text AS line"
    )
