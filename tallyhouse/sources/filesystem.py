"""Helpers for small files and directories on any Hadoop file system (local, HDFS, object store)."""

import json
import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Matches Spark writer output: data files, partition directories, metadata and staging files.
_SPARK_OUTPUT_GLOB = "{part-*,*=*,_*,.spark-staging-*,.*.crc}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def count_files(spark: SparkSession, folder: str) -> int:
    """Count the files and directories directly under ``folder``; return 0 if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    return len(fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else 0


def check_replaceable(spark: SparkSession, folder: str) -> None:
    """Raise ``FileExistsError`` if ``folder`` exists and contains anything but Spark output.

    Spark's overwrite mode deletes the whole directory, so a mistyped path would cause data loss.
    """
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return
    escaped_folder = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", folder)
    _, output_glob = _resolve_path(spark, f"{escaped_folder}/{_SPARK_OUTPUT_GLOB}")
    if len(fs.globStatus(output_glob)) < len(fs.listStatus(hadoop_path)):
        raise FileExistsError(
            f"{folder} holds other files than earlier output; it is left alone"
        )


def read_metadata(spark: SparkSession, path: str) -> Any:
    """Read a small JSON metadata file; return None if it is missing or only partially written."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        content = bytes(stream.readAllBytes())
    try:
        return json.loads(content)
    except json.JSONDecodeError:
        return None


def write_metadata(spark: SparkSession, path: str, content: dict | list) -> None:
    """Write ``content`` to a small JSON metadata file, overwriting any existing file."""
    write_text(spark, path, json.dumps(content, indent=2, default=str))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a small UTF-8 file, overwriting any existing file."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode("utf-8"))


class TemporaryFolder:
    """A uniquely named directory, deleted on application exit without affecting ``parent``."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self._file_system, self._location = _resolve_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


@contextmanager
def folder_until_done(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named directory under ``parent`` and yield its name.

    On success, only that directory is deleted. On failure, it is kept for recovery.
    """
    name = f"{prefix}-{uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, f"{parent}/{name}")
    fs.mkdirs(hadoop_path)
    yield name
    fs.delete(hadoop_path, True)


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
