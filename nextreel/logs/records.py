"""Stateless row-level transformations of log records, for both batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextreel.functions.log_format import DEFAULT_LEVEL, is_at_least, log_line, run_name


def filter_by_min_level(records: DataFrame, level: str = DEFAULT_LEVEL) -> DataFrame:
    """Keep records with severity ``level`` or higher. Unknown and null levels are dropped."""
    return records.filter(is_at_least(F.col("level"), level))


def with_module(records: DataFrame, name_col: str = "name") -> DataFrame:
    """Add ``module``: the logger name, or null if the name is empty or missing."""
    return records.withColumn("module", F.nullif(F.col(name_col), F.lit("")))


def format_log_lines(records: DataFrame) -> DataFrame:
    """Add ``line``: the record formatted for a log file."""
    return records.withColumn("line", log_line("ts", "level", "message"))


def build_run_log_lines(records: DataFrame, level: str = DEFAULT_LEVEL) -> DataFrame:
    """Return ``(run, line)`` for every record with severity ``level`` or higher."""
    lines = format_log_lines(filter_by_min_level(records, level))
    return lines.select(run_name("run_started").alias("run"), "line")
