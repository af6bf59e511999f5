"""File operations missing from the DataFrame API, for any file system Spark can write to."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession

# Writer options that force the _SUCCESS marker `is_complete` needs, in case a cluster disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    file_system, path = _resolve(spark, location)
    return file_system.exists(path)


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file if it does not already exist."""
    file_system, path = _resolve(spark, location)
    file_system.createNewFile(path)


def write_marker(spark: SparkSession, location: str, text: str) -> None:
    """Create or overwrite a marker file containing one short line of text."""
    file_system, path = _resolve(spark, location)
    with closing(file_system.create(path, True)) as stream:
        stream.write(text.encode())


def read_marker(spark: SparkSession, location: str) -> str:
    """Return the text written by `write_marker`, or an empty string if the file does not exist."""
    file_system, path = _resolve(spark, location)
    if not file_system.exists(path):
        return ""
    with closing(file_system.open(path)) as stream:
        return stream.readAllBytes().decode()


def glob_paths(spark: SparkSession, base_dir: str, pattern: str) -> Iterator[str]:
    """Yield the paths under `base_dir` that match a glob pattern, relative to `base_dir`."""
    root = qualify_path(spark, base_dir)
    file_system, glob = _resolve(
        spark, re.sub(r"[][{}*?\\]", r"\\\g<0>", root) + f"/{pattern}"
    )
    for status in file_system.globStatus(glob) or ():
        yield status.getPath().toString()[len(root) + 1 :]


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the normalized, fully qualified path of `location`."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toString().rstrip("/")


def is_complete(spark: SparkSession, location: str) -> bool:
    """Return whether `location` is a single file or a directory with a `_SUCCESS` marker."""
    file_system, path = _resolve(spark, location)
    return file_system.isFile(path) or exists(spark, f"{location}/_SUCCESS")


class TemporaryFolder:
    """A randomly named temporary directory, deleted by `remove` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.location = f"{parent.rstrip('/')}/tillhouse-{label}-{uuid4().hex}"
        self._file_system, self._path = _resolve(spark, self.location)
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)


def _resolve(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
