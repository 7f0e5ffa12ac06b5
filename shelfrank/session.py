"""Spark session configuration and concurrent execution of independent actions."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from threading import Event
from typing import TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Performance tuning only; these settings do not affect results.
DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each sort and aggregate in a task allocates a full memory page (64 MB on a large heap), even for a few rows.
    "spark.buffer.pageSize": "4m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_PARALLEL_ACTIONS = 16
GC_INTERVAL_SECONDS = 10.0


def create_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    conf = (
        SparkConf()
        .setAppName("shelfrank")
        .setAll(list({**DEFAULTS, **(settings or {})}.items()))
    )
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()


@contextmanager
def _temporary_conf_default(
    spark: SparkSession, key: str, value: str
) -> Iterator[None]:
    """Set a config value for the duration of the block, unless the session already sets it."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Delete shuffle files as each action finishes instead of waiting for garbage collection.

    Intended for pipelines that materialize the result of each step.
    """
    return _temporary_conf_default(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


@contextmanager
def frequent_garbage_collection(spark: SparkSession) -> Iterator[None]:
    """Trigger JVM GC periodically to delete unreferenced shuffle files during a long MLlib call.

    ``eager_shuffle_cleanup`` does not cover such calls, and the equivalent ``spark.cleaner.periodicGC.interval``
    cannot be set in a running session.
    """
    stop_event = Event()

    def run_periodic_gc() -> None:
        while not stop_event.wait(GC_INTERVAL_SECONDS):
            spark._jvm.System.gc()

    with ThreadPoolExecutor(max_workers=1) as pool:
        pool.submit(run_periodic_gc)
        try:
            yield
        finally:
            stop_event.set()


def small_arrow_batches(
    spark: SparkSession, max_bytes: int = 2**20
) -> AbstractContextManager:
    """Limit Arrow batch size for large rows, so the JVM and Python run concurrently and batches fit in CPU cache."""
    return _temporary_conf_default(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(max_bytes)
    )


def prefer_shuffled_hash_joins(spark: SparkSession) -> AbstractContextManager:
    """Let AQE use a shuffled hash join to avoid sorting when every partition on one side is small."""
    return _temporary_conf_default(
        spark, "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "64m"
    )


def disable_dictionary_encoding(spark: SparkSession) -> AbstractContextManager:
    """Disable Parquet dictionary encoding, which has no benefit for tables of hashes."""
    return _temporary_conf_default(spark, "parquet.enable.dictionary", "false")


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent actions concurrently, so one can start while another's last tasks finish."""
    actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=MAX_PARALLEL_ACTIONS) as pool:
        futures = [pool.submit(copy_context().run, action) for action in actions]
        return [future.result() for future in futures]
