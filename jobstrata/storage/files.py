"""Hadoop FileSystem helpers for operations that DataFrame readers and writers don't support."""

import re
import sys
from contextlib import closing

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create the directory if it does not exist and return its fully qualified URI."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def count_lines(spark: SparkSession, path: str) -> int:
    """Count the lines in a metadata file that Spark's own readers ignore."""
    fs, hadoop_path = _resolve(spark, path)
    java_io = spark._jvm.java.io
    with closing(
        java_io.LineNumberReader(java_io.InputStreamReader(fs.open(hadoop_path)))
    ) as reader:
        reader.skip(sys.maxsize)
        return reader.getLineNumber()


def write_marker_file(spark: SparkSession, path: str, line: str) -> None:
    """Write a single-line marker file, skipping the write if its content is unchanged."""
    if read_marker_file(spark, path) != line:
        fs, hadoop_path = _resolve(spark, path)
        with closing(fs.create(hadoop_path)) as stream:
            stream.write(f"{line}\n".encode())


def read_marker_file(spark: SparkSession, path: str) -> str | None:
    """Return the line written by :func:`write_marker_file`, or None if the file does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return None
    java_io = spark._jvm.java.io
    with closing(
        java_io.BufferedReader(java_io.InputStreamReader(fs.open(hadoop_path), "UTF-8"))
    ) as reader:
        return reader.readLine()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """List the paths under ``base_dir`` that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, f"{escape_glob(base_dir)}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


class OwnFolder:
    """A new directory created by this process. The library never deletes any other directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._system, self._target = _resolve(spark, path)
        if self._system.exists(self._target):
            raise FileExistsError(path)
        self.path = make_folder(spark, path)

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._system.delete(self._target, True)

    def remove_at_exit(self) -> None:
        """Schedule the directory for deletion when the Spark application exits."""
        self._system.deleteOnExit(self._target)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
