"""Read a table as a stream and merge its micro-batches into a target table exactly once.

Events are accepted however late they arrive, so there is no watermark for evicting state. The target table is
therefore the only state: each batch is aggregated independently and merged in with an associative function.
"""

import posixpath
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfrank.sources.filesystem import is_file, join
from shelfrank.sources.versioned import MergeFunction, VersionedTables


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings: run until stopped if ``every_seconds`` is set, otherwise process available data and exit."""

    files_per_batch: int = 10_000
    every_seconds: float | None = None


def read_stream(
    spark: SparkSession, path: str, schema: StructType | str, config: TriggerConfig
) -> DataFrame:
    """Create a streaming DataFrame from a folder of Parquet files or a single file."""
    if is_file(spark, path):
        # The file source treats a plain path as a folder, so pass a single file as a glob pattern.
        path = join(posixpath.dirname(path), f"{{{posixpath.basename(path)}}}")
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", config.files_per_batch)
        .parquet(path)
    )


def run_stream(
    stream_df: DataFrame,
    tables: VersionedTables,
    process_batch: Callable[[DataFrame, int], None],
    config: TriggerConfig,
) -> None:
    """Run the streaming query, checkpointing alongside the tables so that a restart resumes where it left off.

    If no data has ever arrived, process an empty batch to initialize the table schemas.
    """
    trigger = (
        {"processingTime": f"{config.every_seconds} seconds"}
        if config.every_seconds
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.option(
        "checkpointLocation", join(tables.path, "_stream")
    ).trigger(**trigger)
    query = writer.foreachBatch(process_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not tables.parts:
        process_batch(stream_df.sparkSession.createDataFrame([], stream_df.schema), -1)


@dataclass(frozen=True)
class LiveTable:
    """Definition of a keyed table that is incrementally updated by a stream.

    ``merge`` reduces any mix of stored and new rows to the current records, and ``present`` derives the view exposed
    to readers. Each upsert writes a new part, so its cost scales with the batch size rather than the table size.
    """

    name: str
    merge: MergeFunction
    present: Callable[[DataFrame], DataFrame] = lambda df: df

    def follow(
        self,
        stream_df: DataFrame,
        compute_updates: Callable[[DataFrame], DataFrame],
        out_dir: str,
        config: TriggerConfig,
    ) -> DataFrame:
        """Upsert the output of ``compute_updates`` (one row per key) for each batch and return the resulting table."""
        tables = VersionedTables(
            stream_df.sparkSession, out_dir, {self.name: self.merge}
        )

        def upsert(batch_df: DataFrame, batch_id: int) -> None:
            already_committed = (
                tables.parts and batch_id <= tables.version.note["batch"]
            )
            if not already_committed:
                tables.append(
                    {self.name: compute_updates(batch_df)}, {"batch": batch_id}
                )

        run_stream(stream_df, tables, upsert, config)
        return self.present(tables.read(self.name))

    def read(self, spark: SparkSession, out_dir: str) -> DataFrame:
        return self.present(
            VersionedTables(spark, out_dir, {self.name: self.merge}).read(self.name)
        )
