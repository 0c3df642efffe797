"""Hadoop FileSystem helpers for file operations that Spark has no API for."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

COMMIT_MARKER = "_COMMITTED"


def join_path(folder: str, *parts: str) -> str:
    """Append path segments to `folder`, which may be a plain path or a URI."""
    return "/".join([folder.rstrip("/"), *parts])


def mark_committed(spark: SparkSession, folder: str) -> None:
    """Create the commit marker that indicates a folder is fully written."""
    fs, marker_path = _resolve_hadoop_path(spark, join_path(folder, COMMIT_MARKER))
    fs.create(marker_path).close()


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder has a commit marker."""
    fs, marker_path = _resolve_hadoop_path(spark, join_path(folder, COMMIT_MARKER))
    return fs.exists(marker_path)


def list_committed_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the names of the committed folders directly under `parent`."""
    marker_paths = glob_paths(spark, join_path(parent, "*", COMMIT_MARKER))
    return [marker_path.split("/")[-2] for marker_path in marker_paths]


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths of the files and folders that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def ensure_temp_folder(spark: SparkSession, path: str) -> str:
    """Return a folder's URI. If the folder is missing, create it and delete it on exit."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


@contextmanager
def own_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Create a uniquely named folder under `parent` and delete it when the context exits."""
    path = join_path(parent, f"{label}-{uuid4().hex}")
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
