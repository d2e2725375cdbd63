"""Tests for the commit test-coverage check and the audit jobs."""

import sys

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from nextreel.audit import changes
from nextreel.audit.listings import check_listings
from nextreel.functions.paths import LINE_BREAKS, WHITESPACE
from nextreel.jobs.audit import audit_history, gate_commits
from nextreel.sources.store import Store
from nextreel.sources.tables import FILE_CHANGES, REPO_COMMITS, STAGED_LISTINGS
from tests.support import assert_rows_equal, write_rows

# Commit ID -> (changes as status:path, expected verdict, expected untested paths).
CASES = {
    "plain match": ("M:src/model.py A:tests/test_model.py", "passed", ""),
    "no test": ("M:src/model.py M:src/model.py", "rejected", "src/model.py"),
    "no source": ("M:README.md M:tests/test_x.py", "no_source", ""),
    "nothing counts": ("D:src/model.py T:src/link.py m:src/a.py", "no_changes", ""),
    "deleted test": (
        "M:src/model.py D:tests/test_model.py",
        "rejected",
        "src/model.py",
    ),
    "package files": ("A:src/__init__.py A:src/my__init__.py", "no_source", ""),
    "near-miss folders": ("A:pipelines/run.py A:utilities/io.py", "no_source", ""),
    "root file": ("M:application.py M:ui/application.py", "rejected", "application.py"),
    "inside a word": ("M:utils/log.py M:tests/test_catalog.py", "passed", ""),
    "case matters": (
        "M:api/Model.py M:tests/test_model.py",
        "rejected",
        "api/Model.py",
    ),
    "no wildcards": ("M:src/a_b.py M:tests/test_axb.py", "rejected", "src/a_b.py"),
    "package test": ("A:src/init.py A:tests/__init__.py", "passed", ""),
    "two suffixes": ("R:src/a.b.py C:tests/test_a.py", "rejected", "src/a.b.py"),
    "folders ignored": (
        "M:src/model.py M:tests/model/test_x.py",
        "rejected",
        "src/model.py",
    ),
    "many to many": (
        "M:src/io.py M:api/io.py M:pipeline/fit.py M:tests/test_io.py M:tests/io_test.py",
        "rejected",
        "pipeline/fit.py",
    ),
    "only a suffix": ("A:src/.py A:tests/test_x.py", "rejected", "src/.py"),
    "across two tests": (
        "A:src/aa.py A:tests/aba.py A:tests/aca.py",
        "rejected",
        "src/aa.py",
    ),
}


def format_violation(path, stem):
    return f"  - {path}: no corresponding staged test found in tests/ for '{stem}'"


@pytest.mark.parametrize("crowded_rows", [0, 4096])
def test_commit_verdicts_and_untested_paths(spark, monkeypatch, crowded_rows):
    monkeypatch.setattr("nextreel.operators.containment.CROWDED_ROWS", crowded_rows)
    records = [
        (name, *change.split(":"))
        for name, case in CASES.items()
        for change in case[0].split()
    ]
    changes_df = spark.createDataFrame(records, FILE_CHANGES.schema)
    coverage_df = changes.check_test_coverage(changes_df)
    verdicts_df = changes.compute_commit_verdicts(changes_df, coverage_df)
    assert_rows_equal(
        verdicts_df.select("commit_id", "verdict", "exit_code"),
        [(name, case[1], int(case[1] == "rejected")) for name, case in CASES.items()],
    )
    assert_rows_equal(
        changes.filter_untested_changes(coverage_df).drop("stem"),
        [(name, path) for name, case in CASES.items() for path in case[2].split()],
    )


def test_path_transformations_compose(spark):
    paths = ["\tsrc/a.b.py ", " ", None, "tests/test_a.py", "docs/.hidden"]
    records = [("c", "M", path) for path in paths] + [("c", None, "src/x.py")]
    paths_df = changes.get_changed_paths(
        spark.createDataFrame(records, FILE_CHANGES.schema)
    )
    assert_rows_equal(changes.filter_source_changes(paths_df), [("c", "src/a.b.py")])
    assert_rows_equal(changes.filter_test_changes(paths_df), [("c", "tests/test_a.py")])
    assert_rows_equal(
        changes.with_stem(paths_df).select("stem"),
        [("a.b",), ("test_a",), (".hidden",)],
    )


def test_whitespace_and_line_breaks_match_python():
    characters = [chr(code) for code in range(sys.maxunicode + 1)]
    assert list(WHITESPACE) == [char for char in characters if char.isspace()]
    assert list(LINE_BREAKS) == [
        char for char in characters if len(f"a{char}b".splitlines()) == 2
    ]


@pytest.mark.parametrize("long_bytes", [0, 1000])
def test_check_listings_preserves_line_order_and_duplicates(
    spark, monkeypatch, long_bytes
):
    monkeypatch.setattr("nextreel.audit.listings.LONG_LISTING_BYTES", long_bytes)
    listings = [
        (1, 0, "src/z.py\r\n\n src/a.py\x85src/z.py\nsrc/ok.py\ntests/ok.py"),
        (2, 128, "src/z.py"),
        (3, 0, None),
        (4, 0, " \n\t\n"),
        (5, 0, '"src/\\303\\251.py"'),
    ]
    schema = "listing_id BIGINT, return_code INT, listing STRING"
    violation_a = format_violation("src/a.py", "a")
    violation_z = format_violation("src/z.py", "z")
    assert_rows_equal(
        check_listings(spark.createDataFrame(listings, schema)),
        [
            (1, "rejected", 1, [violation_z, violation_a, violation_z]),
            (2, "error", 1, []),
            (3, "no_changes", 0, []),
            (4, "no_changes", 0, []),
            (5, "no_source", 0, []),
        ],
    )


def test_gate_returns_exit_code_and_overwrites_results_on_rerun(spark, tmp_path):
    failing_path = write_rows(
        tmp_path / "bad.parquet", STAGED_LISTINGS, [(1, "r", None, 0, "src/a.py")]
    )
    passing_path = write_rows(
        tmp_path / "good.parquet", STAGED_LISTINGS, [(2, "r", None, 0, "a.md")]
    )
    store = Store(spark, tmp_path / "out")
    assert gate_commits(spark, failing_path, store.root) == 1
    assert gate_commits(spark, passing_path, store.root) == 0
    assert_rows_equal(store.read("results"), [(2, "no_source", 0, [])])


def test_gate_raises_on_unreadable_input_without_publishing(spark, tmp_path):
    store = Store(spark, tmp_path / "out")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        gate_commits(spark, str(tmp_path / "missing.parquet"), store.root)
    # Synthetic test data: a file that is not valid Parquet.
    (tmp_path / "torn.parquet").write_text("not a table")
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        gate_commits(spark, str(tmp_path / "torn.parquet"), store.root)
    wrong_schema_path = write_rows(
        tmp_path / "commits.parquet", REPO_COMMITS, [("c", "r")]
    )
    with pytest.raises(ValueError, match="lacks listing_id"):
        gate_commits(spark, wrong_schema_path, store.root)
    assert store.latest_version() == 0


def test_audit_history_supports_custom_source_layout(spark, tmp_path):
    records = [
        ("c", "A", path)
        for path in ("lib/a.py", "main.py", "src/b.py", "application.py")
    ]
    changes_path = write_rows(tmp_path / "changes.parquet", FILE_CHANGES, records)
    commits_path = write_rows(
        tmp_path / "commits.parquet", REPO_COMMITS, [("empty", "r")]
    )
    store = Store(spark, tmp_path / "out")
    audit_history(spark, changes_path, commits_path, store.root, ["lib/"], ["main.py"])
    assert_rows_equal(
        store.read("untested"), [("c", "lib/a.py", "a"), ("c", "main.py", "main")]
    )
    assert_rows_equal(
        store.read("verdicts"),
        [("c", None, 2, 0, 2, "rejected", 1), ("empty", "r", 0, 0, 0, "no_changes", 0)],
    )
