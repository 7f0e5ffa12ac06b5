"""Per-task size limits. Data that exceeds a limit is split across tasks, never dropped."""

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64


class Limit(NamedTuple):
    """A size limit that can be overridden by setting ``key`` in the Spark session config."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# A key with more rows than this may be a hot key: window operations split its group into slices, and joins salt it.
SLICE_ROWS = Limit("spark.shelfrank.sliceRows", 65_536)
# A candidate list with more rows than this is ranked across tasks.
LIST_ROWS = Limit("spark.shelfrank.listRows", 32_768)
# Rows passed to NumPy per block: training examples, candidates, vectors or graph edges.
BLOCK_ROWS = Limit("spark.shelfrank.blockRows", 131_072)
# Item vectors up to this total size are broadcast. Larger sets are stored in chunks of this size, read one at a time.
PIECE_BYTES = Limit("spark.shelfrank.pieceBytes", 16 * 2**20)
# Shard size for searching a catalogue too large for every task to read. Users are shuffled to the shards.
SHARD_BYTES = Limit("spark.shelfrank.shardBytes", 128 * 2**20)
# Maximum size of a multiline CSV record. A longer record is treated as an unclosed quote and raises an error.
RECORD_BYTES = Limit("spark.shelfrank.recordBytes", 64 * 2**20)


def ceil_div(dividend: int, divisor: int) -> int:
    return -(-dividend // divisor)


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_block_count(spark: SparkSession, n_rows: int, min_rows: int = 4_096) -> int:
    """Return a block count that keeps blocks within ``BLOCK_ROWS`` and fills the task slots as ``min_rows`` allows."""
    return max(
        ceil_div(n_rows, BLOCK_ROWS.of(spark)),
        min(task_slots(spark), n_rows // min_rows),
        1,
    )


def repartition_by_block(df: DataFrame, block_id: Column, n_blocks: int) -> DataFrame:
    """Add ``block`` and assign blocks to partitions round-robin; hashing so few keys would leave task slots idle."""
    spark = df.sparkSession
    n_partitions = min(n_blocks, max(task_slots(spark), shuffle_partitions(spark)))
    return df.withColumn("block", block_id.cast("int")).repartitionById(
        max(n_partitions, 1), "block"
    )


def repartition_by_key_hash(
    df: DataFrame, keys: Sequence[str], n_blocks: int
) -> DataFrame:
    """Hash-partition rows into blocks so that rows with the same key are in the same block."""
    return repartition_by_block(df, pmod(xxhash64(*keys), lit(n_blocks)), n_blocks)


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a small DataFrame as an Arrow table, raising ``ValueError`` if it exceeds ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"expected at most {max_rows} {description}")
    return table
