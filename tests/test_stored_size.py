"""Tests that scratch results and published tables are smaller than default Parquet output."""

from pathlib import Path

from nextreel.sources.scratch import materialize
from nextreel.sources.store import Store


def get_parquet_size(folder: Path) -> int:
    return sum(path.stat().st_size for path in folder.rglob("*.parquet"))


def test_stored_tables_are_smaller_than_default_parquet(spark, tmp_path):
    df = spark.range(0, 50_000, 1, 1).selectExpr(
        "7 * id AS user_id", "id % 977 AS item_id"
    )
    df.write.parquet(str(tmp_path / "plain"))
    materialize(df, str(tmp_path / "scratch"))
    with Store(spark, str(tmp_path / "store")).commit() as commit:
        commit.write("pairs", df)
    for name in ("scratch", "store"):
        assert (
            0
            < get_parquet_size(tmp_path / name)
            < 0.8 * get_parquet_size(tmp_path / "plain")
        )
