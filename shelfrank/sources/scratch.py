"""Intermediate tables, stored in the cluster's shared checkpoint folder so they survive executor loss."""

import re
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from shelfrank.sources.filesystem import ManagedFolder, qualified

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], ManagedFolder] = {}
_scope_folders: ContextVar[list[ManagedFolder]] = ContextVar("scope_folders")


def _shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return tempfile.gettempdir()
    raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder that all executors share")


def is_pyarrow_readable(spark: SparkSession) -> bool:
    """Return whether PyArrow supports the shared folder's filesystem."""
    try:
        FileSystem.from_uri(quote(qualified(spark, _shared_root(spark)), safe=":/@"))
    except (OSError, ValueError, NotImplementedError):
        return False
    return True


def _application_folder(spark: SparkSession) -> str:
    root = _shared_root(spark)
    cache_key = spark.sparkContext.applicationId, root
    if cache_key not in _application_folders:
        folder = _application_folders[cache_key] = ManagedFolder(
            spark, root, "shelfrank"
        )
        folder.remove_on_exit()
    return _application_folders[cache_key].path


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Create an empty folder, deleted when the enclosing ``scratch_scope`` exits or otherwise on application exit."""
    folder = ManagedFolder(spark, _application_folder(spark), label)
    _scope_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in the block on exit. DataFrames that read them must not outlive it."""
    folders: list[ManagedFolder] = []
    token = _scope_folders.set(folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for folder in folders:
            folder.remove()


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if provided, otherwise the path of a new scratch folder."""
    return out_dir or create_scratch_folder(spark, "output").path


def store_in(
    folder: ManagedFolder, rows: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    rows.write.mode("append").partitionBy(*partition_by).parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back to avoid recomputation and truncate its lineage.

    Unlike ``checkpoint()``, a Parquet table preserves column pruning and gives the planner accurate size statistics.
    """
    return store_in(
        create_scratch_folder(rows.sparkSession, "table"), rows, partition_by
    )


class IterationCheckpoint:
    """Checkpointed state of an iterative job. Writing a new checkpoint deletes the previous one."""

    def __init__(self, rows: DataFrame | None = None):
        self._folder: ManagedFolder | None = None
        if rows is not None:
            self.advance(rows)

    def advance(
        self,
        rows: DataFrame,
        store: Callable[[ManagedFolder, DataFrame], DataFrame] = store_in,
    ) -> DataFrame:
        folder = create_scratch_folder(rows.sparkSession, "state")
        self.rows = store(folder, rows)
        self.release()
        self._folder = folder
        return self.rows

    def release(self) -> None:
        if self._folder:
            self._folder.remove()
