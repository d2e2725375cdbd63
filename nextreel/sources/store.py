"""Versioned Parquet storage for job outputs, with atomic multi-table commits.

Data folders are immutable. A numbered manifest lists the folders that make up each table, and
writing it is the last step of a commit. Readers therefore see all of a run's output or none of it,
a rerun replaces what they see, and earlier versions stay readable.

Incremental jobs either add a delta folder whose changes supersede earlier rows (merge-on-read), or
replace some of a table's buckets (copy-on-write, see ``merging``).
"""

import json
import logging
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nextreel.sources import files
from nextreel.sources.scratch import write_with_metrics

# When a table has more parts than this, its newest parts are compacted into one.
MAX_PARTS = 16

_DATA_FOLDER_PATTERN = re.compile(
    r"(?P<whole>[^/]+/(?P<version>[0-9]+)-[0-9a-f]{12})(?P<bucket>/_bucket=-?[0-9]+)?$"
)
_log = logging.getLogger(__name__)


class Snapshot:
    """The tables, model folders and metadata (``notes``) of one version of a store."""

    def __init__(self, spark: SparkSession, root: str, manifest: dict):
        self.spark = spark
        self._root = root
        self._tables = manifest["tables"]
        self._folders = manifest["folders"]
        self.version: int = manifest["version"]
        self.notes: dict[str, Any] = manifest["notes"]

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str) -> DataFrame:
        """Read a table as of this version."""
        if name not in self:
            snapshot_label = f"version {self.version} of {self._root}"
            raise KeyError(
                f"{snapshot_label} has no table {name!r}, only {sorted(self._tables)}"
            )
        return self._merged(self._tables[name], self._tables[name]["parts"])

    def buckets(self, name: str) -> list[int]:
        """List the non-empty buckets of a table written by ``replace_buckets``."""
        return [part["bucket"] for part in self._tables[name]["parts"]]

    def read_buckets(self, name: str, buckets: Iterable[int]) -> DataFrame:
        """Read the given buckets of a bucketed table, without opening other buckets' files."""
        table = self._tables[name]
        bucket_ids = set(buckets)
        return self._merged(
            table, [part for part in table["parts"] if part["bucket"] in bucket_ids]
        )

    def folder(self, name: str) -> str:
        """Return the path of a non-table artifact, such as a saved MLlib model."""
        return f"{self._root}/{self._folders[name]}"

    def _scan(self, table: dict, *folders: str) -> DataFrame:
        schema = StructType.fromJson(table["schema"])
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(
            *[f"{self._root}/{folder}" for folder in folders]
        )

    def _merged(self, table: dict, parts: list[dict]) -> DataFrame:
        if len(parts) == 1 or not table["keys"]:
            return self._scan(table, *[part["rows"] for part in parts])

        def union_with_age(folders: list[tuple[int, str]]) -> DataFrame:
            scans = [
                self._scan(table, folder).withColumn("_age", F.lit(age))
                for age, folder in folders
            ]
            return reduce(DataFrame.union, scans)

        parts_by_age = list(enumerate(reversed(parts)))
        df = union_with_age([(age, part["rows"]) for age, part in parts_by_age])
        newer_df = union_with_age(
            [
                (age, folder)
                for age, part in parts_by_age[:-1]
                for folder in _get_part_folders(part)
            ]
        )
        key_conditions = [df[key].eqNullSafe(newer_df[key]) for key in table["keys"]]
        return df.join(
            newer_df, [*key_conditions, newer_df["_age"] < df["_age"]], "anti"
        ).drop("_age")


def _get_part_folders(part: dict) -> list[str]:
    """Return a part's data and tombstone folders. Keys in either supersede older rows."""
    return [part[kind] for kind in ("rows", "removed") if kind in part]


class Commit(Snapshot):
    """An in-progress version with read-your-writes semantics.

    Every write method returns the rows it was given, read back from storage.
    """

    def start_over(self) -> None:
        """Drop all tables and folders from this version. Earlier versions are unaffected."""
        self._tables.clear()
        self._folders.clear()

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df``."""
        self._tables.pop(name, None)
        return self._add(name, df)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to a table."""
        return self._add(name, df)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        remove: DataFrame | None = None,
    ) -> DataFrame:
        """Insert ``df``, dropping all existing rows whose key is in ``df`` or in ``remove``."""
        return self._add(name, df, keys, remove=remove if name in self else None)

    def replace_buckets(
        self, name: str, buckets: Iterable[int], df: DataFrame, bucket_expr: Column
    ) -> DataFrame:
        """Drop a table's ``buckets`` and write ``df`` partitioned by the integer ``bucket_expr``."""
        table = self._table(name, df)
        folder = self._fresh(name)
        bucketed_df = df.withColumn("_bucket", bucket_expr).hint("rebalance", "_bucket")
        location = f"{self._root}/{folder}"
        distinct_buckets = F.collect_set("_bucket")
        written_buckets = write_with_metrics(
            bucketed_df, location, "_bucket", found=distinct_buckets
        )["found"]
        replaced_buckets = {*buckets, *written_buckets}
        table["parts"] = [
            part for part in table["parts"] if part["bucket"] not in replaced_buckets
        ]
        table["parts"] += [
            {"rows": f"{folder}/_bucket={bucket}", "bucket": bucket}
            for bucket in written_buckets
        ]
        return self.read_buckets(name, written_buckets)

    def new_folder(self, name: str) -> str:
        """Allocate a unique path, which ``folder(name)`` returns from this version onwards."""
        self._folders[name] = self._fresh(name)
        return self.folder(name)

    def _fresh(self, name: str) -> str:
        return f"{name}/{self.version:08d}-{uuid.uuid4().hex[:12]}"

    def _part(
        self, name: str, df: DataFrame, keys: Sequence[str], remove: DataFrame | None
    ) -> dict:
        part = {"rows": self._fresh(name)}
        part |= write_with_metrics(df, f"{self._root}/{part['rows']}")
        if remove is not None:
            part["removed"] = self._fresh(name)
            remove.select(*keys).distinct().write.parquet(
                f"{self._root}/{part['removed']}"
            )
        return part

    def _table(self, name: str, df: DataFrame, keys: Sequence[str] = ()) -> dict:
        layout = {"columns": df.schema.simpleString(), "keys": list(keys)}
        new_table = {**layout, "schema": df.schema.jsonValue(), "parts": []}
        table = self._tables.setdefault(name, new_table)
        if any(table[field] != value for field, value in layout.items()):
            raise ValueError(f"table {name!r} was written with other columns or keys")
        return table

    def _add(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str] = (),
        remove: DataFrame | None = None,
    ) -> DataFrame:
        table = self._table(name, df, keys)
        part = self._part(name, df, keys, remove)
        table["parts"].append(part)
        if len(table["parts"]) > MAX_PARTS:
            self._compact(name, table)
        return self._scan(table, part["rows"])

    def _compact(self, name: str, table: dict) -> None:
        """Compact the newest parts, skipping older ones larger than all later parts combined."""
        parts = table["parts"]
        row_counts = [part["n_rows"] for part in parts]
        start = 0
        while start < len(parts) - 2 and row_counts[start] > sum(
            row_counts[start + 1 :]
        ):
            start += 1
        tombstone_folders = [
            part["removed"] for part in parts[start:] if "removed" in part
        ]
        tombstones = (
            self._scan(table, *tombstone_folders)
            if start and tombstone_folders
            else None
        )
        merged = self._merged(table, parts[start:])
        parts[start:] = [self._part(name, merged, table["keys"], tombstones)]


class Store:
    """The versioned outputs of one job under ``root``. Supports a single writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def latest_version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        # Versions are contiguous, so a galloping search avoids listing a long history.
        version, step = 0, 1
        while step:
            if files.exists(self.spark, self._manifest_location(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of ``version``, defaulting to the latest."""
        return Snapshot(self.spark, self.root, self._manifest(version))

    def read(self, name: str) -> DataFrame:
        """Read a table as of the latest version."""
        return self.snapshot().read(name)

    @contextmanager
    def commit(self, **notes: Any) -> Iterator[Commit]:
        """Write the next version, publishing it only if the block exits without an error.

        Tables and notes that the block does not modify carry over from the previous version.
        """
        manifest = self._manifest(None)
        manifest["version"] += 1
        manifest["notes"].update(notes)
        yield Commit(self.spark, self.root, manifest)
        location = self._manifest_location(manifest["version"])
        files.publish_text(
            self.spark, location, json.dumps(manifest, indent=1, default=str)
        )
        _log.info("published version %d of %s", manifest["version"], self.root)

    def obsolete_folders(self, oldest_wanted: int | None = None) -> list[str]:
        """List the data folders not referenced by version ``oldest_wanted`` or any later version.

        ``oldest_wanted`` defaults to the latest version. The folders are safe to delete, even while
        a job is writing. The store itself never deletes data.
        """
        manifest = self._manifest(oldest_wanted)
        parts = [
            part for table in manifest["tables"].values() for part in table["parts"]
        ]
        referenced = {
            *manifest["folders"].values(),
            *(folder for part in parts for folder in _get_part_folders(part)),
        }
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
        # Later versions only reference folders that this one does, or that were written after it.
        return [
            location
            for pattern in ("[0-9]*-*", "[0-9]*-*/_bucket=*")
            for location in files.glob_paths(self.spark, f"{self.root}/[^_]*/{pattern}")
            if (match := _DATA_FOLDER_PATTERN.search(location))
            and int(match["version"]) <= manifest["version"]
            and match[0] not in referenced
            and bool(match["bucket"]) == (match["whole"] in referenced_parents)
        ]

    def _manifest_location(self, version: int) -> str:
        return f"{self.root}/_versions/{version:08d}.json"

    def _manifest(self, version: int | None) -> dict:
        version = self.latest_version() if version is None else version
        if version == 0:
            return {"version": 0, "notes": {}, "tables": {}, "folders": {}}
        return json.loads(files.read_text(self.spark, self._manifest_location(version)))
