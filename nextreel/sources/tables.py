"""The raw input tables and their declared schemas."""

import re
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from nextreel.sources import files

# Corrupt or missing files must fail the job, regardless of the session's defaults.
_STRICT_READ_OPTIONS = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}


@dataclass(frozen=True)
class Table:
    """A Parquet input with a fixed schema, stored as a single file or a folder of files."""

    name: str
    schema: str

    def location(self, data_dir: str) -> str:
        """Return this table's path under the input folder ``data_dir``."""
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, location: str) -> DataFrame:
        """Read the data at ``location`` with this table's schema."""
        self._require_columns(spark, location)
        return (
            spark.read.schema(self.schema)
            .options(**_STRICT_READ_OPTIONS)
            .parquet(location)
        )

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read this table from the input folder ``data_dir``."""
        return self.read(spark, self.location(data_dir))

    def stream(
        self, spark: SparkSession, location: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the files at ``location`` as a stream, oldest first."""
        self._require_columns(spark, location)
        reader = spark.readStream.schema(self.schema).options(**_STRICT_READ_OPTIONS)
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if files.is_file(spark, location):
            # The file source requires a folder or a glob, so express a single file as a glob.
            location = re.sub(r"[^/]+$", r"{\g<0>}", location)
        return reader.parquet(location)

    def _require_columns(self, spark: SparkSession, location: str) -> None:
        """Raise ``ValueError`` if declared columns are missing, as Spark would read them as nulls.

        This catches paths that point to the wrong table. An empty folder is allowed.
        """
        try:
            actual_cols = (
                spark.read.options(**_STRICT_READ_OPTIONS).parquet(location).columns
            )
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return
            raise
        missing_cols = [
            name
            for name in StructType.fromDDL(self.schema).names
            if name not in actual_cols
        ]
        if missing_cols:
            raise ValueError(
                f"{location} is no {self.name} table: it lacks {', '.join(missing_cols)}"
            )


FEEDBACK = Table(
    "feedback",
    "user_id BIGINT, item_id BIGINT, ts TIMESTAMP, weight DOUBLE, received_at TIMESTAMP",
)
TITLES = Table(
    "titles",
    "item_id BIGINT, block STRING, tags ARRAY<STRING>, name STRING, synopsis STRING, "
    "released_on DATE, prequel_id BIGINT",
)
VIEWERS = Table(
    "viewers", "user_id BIGINT, joined_at TIMESTAMP, liked_tags ARRAY<STRING>"
)
TITLE_UPDATES = Table(
    "title_updates",
    "update_id BIGINT, item_id BIGINT, changed_at TIMESTAMP, action STRING, block STRING, "
    "tags ARRAY<STRING>",
)
FEEDBACK_INBOX = Table(
    "feedback_inbox", "line_id BIGINT, received_at TIMESTAMP, payload STRING"
)
IMPRESSIONS = Table(
    "impressions",
    "request_id BIGINT, user_id BIGINT, shown_at TIMESTAMP, variant STRING, slot INT, "
    "item_id BIGINT",
)
REPO_COMMITS = Table(
    "repo_commits",
    "commit_id STRING, repo STRING, author STRING, committed_at TIMESTAMP, review_id BIGINT",
)
FILE_CHANGES = Table("file_changes", "commit_id STRING, status STRING, path STRING")
STAGED_LISTINGS = Table(
    "staged_listings",
    "listing_id BIGINT, repo STRING, taken_at TIMESTAMP, return_code INT, listing STRING",
)
LOG_RECORDS = Table(
    "log_records",
    "record_id BIGINT, run_started TIMESTAMP, ts TIMESTAMP, level STRING, name STRING, "
    "message STRING",
)
LOG_ARCHIVE = Table("log_archive", "file_path STRING, line_no BIGINT, line STRING")
