"""Streaming file I/O for tasks on shared storage: a mounted directory, HDFS or an object store."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from shelfrank.sources.filesystem import ManagedFolder, qualified
from shelfrank.sources.scratch import resolve_output_folder


def create_output_dir(spark: SparkSession, out_dir: str | None, label: str) -> str:
    """Create an empty directory under ``out_dir``, or in shared scratch space if unset, and return its URI."""
    return qualified(
        spark, ManagedFolder(spark, resolve_output_folder(spark, out_dir), label).path
    )


def mounted_path(uri: str) -> str | None:
    """Return the local path of a ``file:`` URI, or None for any other URI."""
    return re.sub(r"^file:/+", "/", uri) if uri.startswith("file:") else None


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if path := mounted_path(uri):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so that failed or retried tasks never expose partial output."""
    filesystem, path = _resolve_filesystem(uri)
    temp_path = posixpath.join(posixpath.dirname(path), f".draft-{uuid.uuid4().hex}")
    try:
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as stream:
            yield stream
        filesystem.move(temp_path, path)
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise
