"""Helpers for small files and directories on any Hadoop-compatible file system: local, HDFS or an object store."""

import json
import posixpath
import uuid
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

join = posixpath.join

# Matches Spark output: data files, marker files, checksums and partition directories.
_OUTPUT_GLOB = "{part-*,_*,.*,*=*}"


class FileInfo(NamedTuple):
    path: str
    size: int
    modified: int


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def total_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_entries(spark: SparkSession, pattern: str) -> list[FileInfo]:
    """List the files and directories matching a glob pattern, sorted by path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(hadoop_path) or []
    return sorted(
        FileInfo(m.getPath().toString(), m.getLen(), m.getModificationTime())
        for m in matches
    )


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path in sort order that matches a glob pattern, or None if nothing matches."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` contains anything but previous job output, since a rerun overwrites it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    output_entries = (
        fs.globStatus(_resolve_hadoop_path(spark, join(path, _OUTPUT_GLOB))[1]) or []
    )
    if len(output_entries) < len(fs.listStatus(hadoop_path)):
        raise FileExistsError(
            f"{path} holds files that are not job output; choose another output path"
        )


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_text(spark, path))


def publish_json(spark: SparkSession, path: str, content: Any) -> None:
    """Create a new JSON file atomically, so it can serve as a commit marker."""
    temp_path = join(posixpath.dirname(path), f".draft-{uuid.uuid4().hex}")
    write_text(spark, temp_path, json.dumps(content))
    fs, target_path = _resolve_hadoop_path(spark, path)
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, temp_path)[1], target_path
    ):
        raise FileExistsError(f"{path} was published by another writer")


class ManagedFolder:
    """A uniquely named directory created by this run. The library never deletes any other kind of directory."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex[:16]}"
        self.path = join(parent, self.name)
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_entry(self, name: str) -> None:
        self._system.delete(self._location.suffix(f"/{name}"), True)

    def remove_on_exit(self) -> None:
        self._system.deleteOnExit(self._location)
