"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nextreel.plans.sql import load_sql
from nextreel.sources.tables import Table


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def write_rows(path: Path | str, table: Table, records: list[tuple]) -> str:
    """Write one Parquet file with the schema of ``table``, padding short records with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(table.schema))
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    row_dicts = [dict(zip(schema.names, record)) for record in records]
    pq.write_table(pa.Table.from_pylist(row_dicts, schema), path)
    return str(path)


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _row_sort_key(record: tuple) -> tuple:
    non_floats = [repr(value) for value in record if not isinstance(value, float)]
    return non_floats, [value for value in record if isinstance(value, float)]


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as a list of tuples, with timestamps normalized to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        tuple(map(_normalize_value, record.values())) for record in table.to_pylist()
    ]


def assert_rows_equal(result: DataFrame, expected: list[tuple]) -> None:
    """Assert that rows match in any order, with a tolerance for floating-point summation order."""
    actual = sorted(rows(result), key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def run_sql(name: str, data_dir: Path | str) -> pa.Table:
    """Run a named query from ``nextreel.plans.sql`` in DuckDB on the tables in ``data_dir``."""
    return _run_duckdb_query(load_sql(name), data_dir)


def _run_duckdb_query(sql: str, data_dir: Path | str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(result: DataFrame, name: str, data_dir: Path | str) -> None:
    """Call ``assert_matches_statement`` with a named query from ``nextreel.plans.sql``."""
    assert_matches_statement(result, load_sql(name), data_dir)


def assert_matches_statement(result: DataFrame, sql: str, data_dir: Path | str) -> None:
    """Assert that column names, column order and rows match the result of a DuckDB query."""
    expected = _run_duckdb_query(sql, data_dir)
    assert result.columns == expected.column_names
    assert_rows_equal(result, rows(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> int:
    """Return the total size of shuffle files written while building and evaluating a DataFrame."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    # Spark may delete shuffle files as soon as they are read, so poll them while the job runs.
    existing_files = list_shuffle_files()
    sizes = {}
    running = True
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            lambda: build_df().write.format("noop").mode("append").save()
        )
        while running:
            running = wait([future], 0.05).not_done
            for path in list_shuffle_files() - existing_files:
                with suppress(FileNotFoundError):
                    sizes[path] = path.stat().st_size
    future.result()
    return sum(sizes.values())


def crash_before_publishing():
    """Return a patch that fails every commit after the data write, before the manifest write."""
    return mock.patch(
        "nextreel.sources.files.publish_text", side_effect=InterruptedError
    )


def cosine_similarity_matrix(matrix: np.ndarray) -> np.ndarray:
    """Compute pairwise cosine similarity between rows, with ``-inf`` on the diagonal."""
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(1e-300)
    return np.where(np.eye(len(matrix)), -np.inf, unit_vectors @ unit_vectors.T)


def reference_page_rank(edges: list[tuple], steps: int) -> list[tuple]:
    """Compute PageRank over ``(source, target, weight)`` edges using a dense transition matrix."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        adjacency[nodes.index(source), nodes.index(target)] = weight
    adjacency[~adjacency.any(axis=1)] = 1
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(steps):
        scores = 0.15 / len(nodes) + 0.85 * scores @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )
    return list(zip(nodes, scores.tolist()))
