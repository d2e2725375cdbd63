"""Helpers for small metadata files on any Hadoop-compatible file system."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a single file."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path) and fs.getFileStatus(path).isFile()


def get_file_size(spark: SparkSession, location: str) -> int:
    """Return a file's size in bytes, given its URI as returned by ``DataFrame.inputFiles``."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        spark._jvm.java.net.URI(location)
    )
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .getFileStatus(path)
        .getLen()
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or ()]


def read_text(spark: SparkSession, location: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, path = _resolve_hadoop_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a text file atomically, raising ``FileExistsError`` instead of overwriting."""
    fs, path = _resolve_hadoop_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(f"{location} was written by another run")


class TemporaryFolder:
    """A temporary folder under ``parent``, deleted on ``close`` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.location = f"{parent.rstrip('/')}/nextreel-{uuid.uuid4().hex}"
        self._system, self._path = _resolve_hadoop_path(spark, self.location)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def close(self) -> None:
        """Delete the folder and its contents."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
