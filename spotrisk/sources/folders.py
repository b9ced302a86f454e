"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide.

Outputs are written to a hidden staging folder and then renamed, so a failed job never publishes partial output.
Outputs are never deleted: a replaced output is archived in a sibling ``_superseded`` folder, which readers skip.
"""

import json
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession

# Sibling folder that holds the previous output while its replacement is renamed into place.
BACKUP_FOLDER = "_outgoing"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the normalized, fully qualified form of ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def create(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Return the sorted names directly in ``folder`` that start with ``prefix``, or ``[]`` if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    entries = (
        _extract_paths(spark, fs.listStatus(hadoop_path))
        if fs.exists(hadoop_path)
        else []
    )
    names = (_split_path(entry)[1] for entry in entries)
    return sorted(name for name in names if name.startswith(prefix))


def list_subfolders(
    spark: SparkSession, root: str, *levels: Iterable[str]
) -> list[str]:
    """Return the existing paths under ``root`` that match, at each depth, one of the names given for that level."""
    level_globs = (f"{{{','.join(map(literal, names))}}}" for names in levels)
    fs, pattern = _resolve_hadoop_path(spark, "/".join([literal(root), *level_globs]))
    return _extract_paths(spark, fs.globStatus(pattern))


def size(spark: SparkSession, paths: Iterable[str]) -> int:
    """Return the total size in bytes of all files under ``paths``."""
    resolved_paths = (_resolve_hadoop_path(spark, path) for path in paths)
    return sum(
        fs.getContentSummary(hadoop_path).getLength()
        for fs, hadoop_path in resolved_paths
    )


def literal(path: str) -> str:
    """Escape glob characters in ``path``, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def new_staging_path(folder: str) -> str:
    """Return a unique, hidden staging path with the same parent as ``folder``."""
    return f"{_split_path(folder)[0]}/_staging-{uuid.uuid4().hex}"


def publish(
    spark: SparkSession, staging: str, folder: str, replace: bool = False
) -> None:
    """Rename ``staging`` to ``folder``. Fails if ``folder`` already exists, unless ``replace`` is set."""
    if not replace:
        rename(spark, staging, folder)
        return
    parent, name = _split_path(folder)
    recover_replacement(spark, folder)
    try:
        if exists(spark, folder):
            rename(spark, folder, f"{parent}/{BACKUP_FOLDER}/{name}")
        rename(spark, staging, folder)
    finally:
        recover_replacement(spark, folder)


def recover_replacement(spark: SparkSession, folder: str) -> None:
    """Resolve a pending replacement of ``folder``: archive the backup if the new output exists, else restore it."""
    parent, name = _split_path(folder)
    if exists(spark, backup_path := f"{parent}/{BACKUP_FOLDER}/{name}"):
        archive_path = (
            f"{parent}/_superseded/{datetime.now(UTC):%Y%m%dT%H%M%S%f}/{name}"
        )
        rename(spark, backup_path, archive_path if exists(spark, folder) else folder)


def rename(spark: SparkSession, source: str, target: str) -> None:
    create(spark, _split_path(target)[0])
    fs, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(
            f"Could not rename {source} to {target}. Is another job writing there?"
        )


class Scratch:
    """A uniquely named temporary folder under ``parent``, deleted on release or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/scratch-{uuid.uuid4().hex}"
        self._files, self._location = _resolve_hadoop_path(spark, self.path)
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)

    def release(self) -> None:
        self._files.delete(self._location, True)
        self._files.cancelDeleteOnExit(self._location)


@contextmanager
def published(spark: SparkSession, folder: str, replace: bool = False) -> Iterator[str]:
    """Yield a staging path to write to, and :func:`publish` it as ``folder`` if the block succeeds."""
    staging = new_staging_path(folder)
    yield staging
    publish(spark, staging, folder, replace)


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON file. Fails if the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(content, indent=1).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def _split_path(folder: str) -> tuple[str, str]:
    parent, separator, name = folder.rstrip("/").rpartition("/")
    return parent if separator else ".", name


def _extract_paths(spark: SparkSession, statuses: Any) -> list[str]:
    """Return the paths in ``statuses``, fetched from the JVM as one string to avoid a ~1 ms Py4J call per entry."""
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        if paths
        else ""
    )
    return joined_paths.split("\0") if joined_paths else []


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
