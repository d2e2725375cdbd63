"""Save and load versioned model artifacts: a set of tables and an optional factor model."""

from collections.abc import Mapping
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from nextreel.models.als import FactorModel
from nextreel.sources.store import Snapshot, Store


class ModelArtifacts(NamedTuple):
    """The tables, metadata and optional factor model of one saved version."""

    tables: Snapshot
    model: FactorModel | None


def save_artifacts(
    spark: SparkSession,
    path: str,
    tables: Mapping[str, DataFrame],
    model: FactorModel | None = None,
    **metadata: Any,
) -> int:
    """Commit a new version containing only ``tables`` and ``model``, and return its number."""
    with Store(spark, path).commit(**metadata) as commit:
        commit.start_over()
        for name, df in tables.items():
            commit.write(name, df)
        if model is not None:
            model.save(commit)
    return commit.version


def load_artifacts(
    spark: SparkSession, path: str, version: int | None = None
) -> ModelArtifacts:
    """Load a version written by ``save_artifacts``, defaulting to the latest."""
    snapshot = Store(spark, path).snapshot(version)
    if snapshot.version == 0:
        raise FileNotFoundError(f"nothing has been published at {path}")
    return ModelArtifacts(
        snapshot, FactorModel.load(snapshot) if "item_factors" in snapshot else None
    )
