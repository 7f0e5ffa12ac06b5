"""Weighted rendezvous hashing of records over shards.

Each shard gets an exponentially distributed score per key, derived from the key hash and the shard id, and the key
is assigned to the lowest-scoring shard (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005). Shards
receive keys in proportion to their weight. Adding a shard only moves records into it, and removing a shard only
moves the records it held.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    expr,
    log,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from shelfrank.llm.documents import pack_row, unpack_row
from shelfrank.operators.joins import quoted
from shelfrank.operators.ordering import number_rows
from shelfrank.sources.parquet import write_table

# Either a count of equally weighted shards with ids 0, 1, ..., or a mapping from shard id to weight.
Shards = int | Mapping[int, float]


def shard_for_key(key: Column, shards: Shards) -> Column:
    """Return a key's shard id. Keys are hashed as strings, so 7 and "7" share a shard, as do all null keys."""
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "at least one shard is needed, and weights must be positive and finite"
        )
    shard_ids = sorted(weights)
    shard_structs = ", ".join(
        f"named_struct('id', {int(shard)}, 'weight', {float(weights[shard])!r}D)"
        for shard in shard_ids
    )

    def score_all_shards(key_hash: Column) -> Column:
        def score_shard(shard: Column) -> Column:
            uniform = (
                shiftrightunsigned(xxhash64(key_hash, shard["id"]), 12) + 0.5
            ) / 2.0**52
            return struct(-log(uniform) / shard["weight"], shard["id"].alias("shard"))

        return transform(expr(f"array({shard_structs})"), score_shard)

    # Bind the key hash through a one-element array so that it is computed once instead of once per shard.
    return array_min(
        transform(array(xxhash64(key.cast("string"))), score_all_shards)[0]
    )["shard"]


def assign_shards(records: DataFrame, key_column: str, shards: Shards) -> DataFrame:
    """Add each record's ``shard`` and ``slot``, its contiguous 0-based position within the shard in key order.

    Null keys sort first. Records with equal keys share a shard and get consecutive slots, ordered by content hash.
    Numbering a large shard is distributed across tasks. Empty input returns no rows.
    """
    keyed = records.select(pack_row(records), col(quoted(key_column)).alias("key"))
    keyed = keyed.withColumn("shard", shard_for_key(col("key"), shards))
    numbered = number_rows(
        keyed, ["shard"], ["key", xxhash64(col("row").cast("string"))], "slot"
    )
    return unpack_row(numbered, {"shard": col("shard"), "slot": col("slot")})


def find_moved_records(
    records: DataFrame, key_column: str, old_shards: Shards, new_shards: Shards
) -> DataFrame:
    """Return the records that resharding moves, with their ``old_shard`` and new ``shard``.

    These two columns overwrite any existing columns of the same name, including the key column. Duplicate records
    move together, as do records with a null key. Empty input returns no rows.
    """
    shard_columns = {
        "old_shard": shard_for_key(col(quoted(key_column)), old_shards),
        "shard": shard_for_key(col(quoted(key_column)), new_shards),
    }
    return records.withColumns(shard_columns).where("old_shard != shard")


def write_shards(
    records: DataFrame, key_column: str, shards: Shards, path: str
) -> DataFrame:
    """Write the records as Parquet, partitioned into ``shard=N`` directories, and return the written table.

    Spark splits a large shard across several tasks. An existing ``shard`` column is overwritten, and empty shards
    get no directory. Empty input produces an empty table with the usual schema.
    """
    sharded = records.withColumn(
        "shard", shard_for_key(col(quoted(key_column)), shards)
    )
    return write_table(sharded.hint("rebalance", "shard"), path, ["shard"])
