"""Tests for writing, reading and parsing run logs."""

import pytest

from nextreel.jobs.logs import parse_archive, write_run_logs
from nextreel.logs.records import filter_by_min_level
from nextreel.logs.run_files import read_run_logs
from nextreel.sources.store import Store
from nextreel.sources.tables import LOG_ARCHIVE, LOG_RECORDS
from tests.support import assert_rows_equal, at, write_rows

# Synthetic test data. LOGGED falls in a daylight saving gap in the session time zone.
STARTED = at("2024-01-01 13:05:09.9")
LOGGED = at("2025-03-09 02:30:07.000080")
RUN = "log_2024-01-01_13-05-09"
STAMP = "2025-03-09T02:30:07.000080+0000"
RECORDS = [
    (1, STARTED, LOGGED, "ERROR", "api", "a - b\r\n\nend"),
    (2, STARTED, LOGGED, "INFO", None, None),
    (3, STARTED, LOGGED, "DEBUG", "api", "detail"),
    (4, STARTED, LOGGED, "error", "api", "unknown level"),
]


def test_write_run_logs_appends_and_filters_by_level(spark, tmp_path):
    records_path = write_rows(tmp_path / "in.parquet", LOG_RECORDS, RECORDS)
    logs_dir = f"{tmp_path}/a/logs"
    write_run_logs(spark, records_path, logs_dir)
    write_run_logs(spark, records_path, logs_dir, level="ERROR")
    error_lines = [(RUN, f"{STAMP} - ERROR - a - b"), (RUN, ""), (RUN, "end")]
    assert_rows_equal(
        read_run_logs(spark, logs_dir),
        [*error_lines, *error_lines, (RUN, f"{STAMP} - INFO - ")],
    )


def test_read_run_logs_handles_empty_log(spark, tmp_path):
    records_path = write_rows(tmp_path / "in.parquet", LOG_RECORDS, RECORDS)
    logs_dir = f"{tmp_path}/logs"
    write_run_logs(spark, records_path, logs_dir, level="CRITICAL")
    assert_rows_equal(read_run_logs(spark, logs_dir), [])


def test_filter_by_min_level_rejects_unknown_level(spark):
    with pytest.raises(ValueError, match="unknown level"):
        filter_by_min_level(spark.createDataFrame([], LOG_RECORDS.schema), "info")


def test_lines_before_first_entry_are_quarantined(spark, tmp_path):
    # Synthetic test data: a file that starts mid-entry and contains an invalid date.
    invalid_date_line = "2025-02-30T00:00:00.000000+0000 - INFO - never"
    lines = [
        "of an entry",
        invalid_date_line,
        "2025-03-04T05:06:07.000080-0330 - INFO - a",
        invalid_date_line,
    ]
    records = [("f", line_number, line) for line_number, line in enumerate(lines, 1)]
    store = Store(spark, tmp_path / "out")
    parse_archive(
        spark, write_rows(tmp_path / "in.parquet", LOG_ARCHIVE, records), store.root
    )
    assert_rows_equal(store.read("quarantine"), records[:2])
    expected_entry = (
        "f",
        3,
        at("2025-03-04 08:36:07.000080"),
        "INFO",
        f"a\n{invalid_date_line}",
        2,
    )
    assert_rows_equal(store.read("entries"), [expected_entry])
