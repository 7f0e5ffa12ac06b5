"""Build a conversation prefix trie, showing which conversations share each prefix and how much text that saves.

Each conversation is keyed by the concatenated fixed-width big-endian ids of its turns. Keys are deduplicated, range
partitioned and sorted, and each task loads its partition into an adaptive radix tree, one bounded block at a time. The
radix tree branches on bytes; only depths at turn boundaries become trie nodes.

A node that is a prefix of neither the first nor the last key of its block has its whole subtree there, and is final.
Each block therefore forwards only those two boundary paths, annotated with partial aggregates (``marks``). These are
sorted and loaded in the same way until the remaining paths fit in one block. This avoids skew: a prefix shared by a
third of all conversations spans a third of the blocks. The number of passes does not depend on conversation length.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import attrgetter, itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    lit,
    lower,
    lpad,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from shelfrank.functions.arrays import to_lists, to_numpy
from shelfrank.limits import Limit, ceil_div, shuffle_partitions
from shelfrank.llm import radix_tree
from shelfrank.llm.documents import limit_arrow_batch_size, clean_text_column
from shelfrank.operators.joins import skew_join, union_all
from shelfrank.sources.scratch import materialize

# Approximate total size, in bytes, of the keys loaded into one radix tree.
TRIE_BLOCK_BYTES = Limit("spark.shelfrank.llm.trieBlockBytes", 2 * 2**20)
# A turn's id is a 160-bit number: 128 bits of the SHA-256 of its role and text, then the text's length.
TURN_BYTES, _LENGTH_BYTES = 20, 4
# Each block forwards two paths, so this minimum block size ensures that every pass reduces the path count.
_MIN_BLOCK_PATHS = 8

_COUNT_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_MARK_FIELDS = ("depth", "conv_id", *_COUNT_COLUMNS, "ends_sha256")
_MARK_SCHEMA = f"depth long, conv_id long, {', '.join(f'{name} long' for name in _COUNT_COLUMNS)}, ends_sha256 string"
_PATHS_SCHEMA = f"key binary, marks array<struct<{_MARK_SCHEMA}>>"
_NODES_SCHEMA = f"{_MARK_SCHEMA}, node_id binary, parent_id binary, parent_conv_id long"


def build_prefix_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Return one row per distinct conversation prefix of (``role``, ``text``) turns, including the empty prefix.

    A node's members are the conversations that start with its prefix, and its subtree includes the node itself.

    * ``conv_id`` is its smallest member id and ``depth`` its number of turns; together they identify the node.
    * ``parent_conv_id`` is its parent's smallest member id, or null for the root.
    * ``n_convs``, ``n_children`` and ``n_leaves`` count its members, its children and the leaves of its subtree.
    * ``saved_tokens`` counts the code points the subtree saves by storing each turn once instead of once per member.
    * ``ends_sha256`` hashes the ascending, comma-separated ids of the conversations that end at this node.
    * ``node_id`` and ``parent_id`` depend only on the turns, so they can be compared across corpora.

    Turns are ordered by ``turn`` (nulls first), then by role and text; duplicate rows count as separate turns. A null
    role or text is treated as empty. Rows with a null ``conv_id`` and all other columns are ignored. An id in
    ``conv_ids`` with no turns belongs only to the root. The result is empty if there are no conversations.
    """
    limit_arrow_batch_size(turns.sparkSession)
    first_pass, *later_passes = _iter_finalized_nodes(
        _deduplicate_paths(materialize(build_conversation_keys(turns, conv_ids)))
    )
    nodes = union_all([first_pass, *later_passes])
    if later_passes:
        is_unresolved = col("parent_conv_id").isNull() & (col("depth") > 0)
        unresolved = nodes.where(is_unresolved).drop("parent_conv_id")
        parents = union_all(later_passes).selectExpr(
            "node_id AS parent_id", "conv_id AS parent_conv_id"
        )
        nodes = nodes.where(~is_unresolved).unionByName(
            skew_join(unresolved, parents, ["parent_id"], origin=unresolved)
        )
    ends_sha256 = coalesce("ends_sha256", sha2(lit(""), 256)).alias("ends_sha256")
    hex_ids = (lower(F.hex(name)).alias(name) for name in ("node_id", "parent_id"))
    return nodes.select(
        "conv_id", "depth", "parent_conv_id", *_COUNT_COLUMNS, ends_sha256, *hex_ids
    )


def build_conversation_keys(
    turns: DataFrame, conv_ids: DataFrame | None = None
) -> DataFrame:
    """Return each ``conv_id`` with its ``key``. Text is shuffled only where needed to break ties in turn order."""
    conv_id = col("conv_id").cast("long")
    rows = turns.select(
        conv_id,
        "turn",
        clean_text_column("role").alias("role"),
        clean_text_column().alias("text"),
    )
    rows = rows.dropna(subset="conv_id").withColumn("place", xxhash64("turn"))
    ties = materialize(
        rows.groupBy("conv_id", "place")
        .agg(count("*").alias("n_tied"))
        .where("n_tied > 1")
    )
    tie_break = when(col("n_tied").isNotNull(), struct("role", "text")).alias(
        "tie_break"
    )
    entry = struct(
        "turn", tie_break, _turn_id(col("role"), col("text")).alias("id")
    ).alias("entry")
    entries = skew_join(rows, ties, ["conv_id", "place"], "left").select(
        "conv_id", entry
    )
    if conv_ids is not None:
        entries = union_all([entries, conv_ids.select(conv_id).dropna()])
    key = unhex(array_join(sort_array(collect_list("entry"))["id"], ""))
    return entries.groupBy("conv_id").agg(key.alias("key"))


def _turn_id(role: Column, text: Column) -> Column:
    """Return the turn id as a big-endian hexadecimal string."""
    digest = sha2(concat_ws(":", F.length(role), role, text), 256)
    length = lpad(F.hex(F.length(text)), 2 * _LENGTH_BYTES, "0")
    return concat(substring(digest, 1, 2 * (TURN_BYTES - _LENGTH_BYTES)), length)


def _deduplicate_paths(keys: DataFrame) -> DataFrame:
    """Return one path per distinct key, with the aggregates of its conversations attached to the last node.

    The conversation ids of each key are sorted and serialized across many tasks. SHA-256 cannot be computed in
    parallel, so the serialized chunks are then streamed through a single hasher.
    """
    schema = to_arrow_schema(StructType.fromDDL(_PATHS_SCHEMA))

    def serialize_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            starts = np.flatnonzero(
                np.r_[True, to_numpy(pc.not_equal(batch["key"][1:], batch["key"][:-1]))]
            )
            sizes = np.diff(starts, append=len(batch))
            ids = pc.binary_join(
                to_lists(batch["conv_id"].cast(pa.string()), sizes), ","
            )
            yield batch.take(starts).append_column(
                "n_convs", pa.array(sizes)
            ).append_column("ids", ids)

    def build_path(key: bytes, chunks: Iterator[dict]) -> dict:
        first = next(chunks)
        hasher = hashlib.sha256(first["ids"].encode())
        n_convs = first["n_convs"]
        for chunk in chunks:
            hasher.update(b"," + chunk["ids"].encode())
            n_convs += chunk["n_convs"]
        return {
            "key": key,
            "marks": [
                (
                    len(key) // TURN_BYTES,
                    first["conv_id"],
                    n_convs,
                    0,
                    0,
                    0,
                    hasher.hexdigest(),
                )
            ],
        }

    def merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (
            build_path(*group)
            for group in groupby(_iter_rows(batches), itemgetter("key"))
        )
        return (
            pa.RecordBatch.from_pylist(block, schema)
            for block in _iter_blocks(paths, TRIE_BLOCK_BYTES.default)
        )

    sorted_keys = keys.repartitionByRange("key", "conv_id").sortWithinPartitions(
        "key", "conv_id"
    )
    chunks = sorted_keys.mapInArrow(
        serialize_ids, f"{keys.schema.toDDL()}, n_convs long, ids string"
    )
    return materialize(
        chunks.repartition("key")
        .sortWithinPartitions("key", "conv_id")
        .mapInArrow(merge_chunks, _PATHS_SCHEMA)
    )


def _iter_finalized_nodes(paths: DataFrame) -> Iterator[DataFrame]:
    """Yield the nodes finalized in each pass. ``parent_conv_id`` is null if the parent is finalized in a later pass."""
    spark = paths.sparkSession
    schema = StructType.fromDDL(f"{_NODES_SCHEMA}, {_PATHS_SCHEMA}")
    block_bytes = TRIE_BLOCK_BYTES.of(spark)
    is_last = False
    while not is_last:
        n_paths, n_bytes = paths.agg(
            count("*"), coalesce(F.sum(F.length("key")), lit(0))
        ).first()
        n_tasks = min(ceil_div(n_bytes, block_bytes), n_paths // _MIN_BLOCK_PATHS)
        is_last = n_tasks <= 1
        n_tasks = min(n_tasks, shuffle_partitions(spark))
        partitioned = (
            paths.coalesce(1) if is_last else paths.repartitionByRange(n_tasks, "key")
        )
        finalize = partial(
            _finalize_range,
            block_bytes=block_bytes,
            is_whole=is_last,
            schema=to_arrow_schema(schema),
        )
        result = materialize(
            partitioned.sortWithinPartitions("key").mapInArrow(finalize, schema)
        )
        paths = result.where("key IS NOT NULL").select("key", "marks")
        yield result.where("node_id IS NOT NULL").drop("key", "marks")


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _iter_blocks(paths: Iterable[dict], block_bytes: int) -> Iterator[list[dict]]:
    block, n_bytes = [], 0
    for path in paths:
        block.append(path)
        n_bytes += len(path["key"])
        if n_bytes >= block_bytes and len(block) >= _MIN_BLOCK_PATHS:
            yield block
            block, n_bytes = [], 0
    yield block


def _finalize_range(
    batches: Iterator[pa.RecordBatch],
    block_bytes: int,
    is_whole: bool,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    for block in filter(
        None,
        (
            [list(_iter_rows(batches))]
            if is_whole
            else _iter_blocks(_iter_rows(batches), block_bytes)
        ),
    ):
        boundary_keys = set() if is_whole else {block[0]["key"], block[-1]["key"]}
        yield pa.RecordBatch.from_struct_array(
            pa.array(_finalize_block(block, boundary_keys), pa.struct(schema))
        )


@dataclass(slots=True)
class _Prefix:
    """A trie node with running aggregates. It is open if other blocks may contain part of its subtree."""

    parent: "_Prefix | None"
    turn: bytes
    node_id: bytes
    depth: int
    conv_id: int = 2**63 - 1
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    ends_sha256: str | None = None
    is_open: bool = False

    def take_in(
        self,
        conv_id: int,
        n_convs: int,
        n_children: int,
        n_leaves: int,
        n_saved: int,
        digest: str | None,
    ) -> None:
        self.conv_id, self.ends_sha256 = (
            min(self.conv_id, conv_id),
            self.ends_sha256 or digest,
        )
        self.n_convs += n_convs
        self.n_children += n_children
        self.n_leaves += n_leaves
        self.saved_tokens += n_saved

    def close(self) -> None:
        """Add this node's own contribution and propagate the totals to its parent. Its children must be closed first."""
        self.n_leaves = self.n_leaves or 1
        self.saved_tokens += (self.n_convs - 1) * int.from_bytes(
            self.turn[-_LENGTH_BYTES:], "big"
        )
        if self.parent:
            self.parent.take_in(
                self.conv_id, self.n_convs, 1, self.n_leaves, self.saved_tokens, None
            )


def _finalize_block(block: list[dict], boundary_keys: set[bytes]) -> list[tuple]:
    """Return a block's finalized nodes, plus one path per boundary key carrying the remaining partial aggregates."""
    root = radix_tree.Node(b"", 0)
    get_mark = attrgetter(*_MARK_FIELDS)
    for path in block:
        for depth, *totals in map(dict.values, path["marks"]):
            radix_tree.insert(root, path["key"], depth * TURN_BYTES, totals)
    prefixes, boundary_prefixes = _turn_aligned_prefixes(root, boundary_keys)

    open_paths = {key: [] for key in boundary_prefixes}
    for key, prefix in boundary_prefixes.items():
        while prefix and not prefix.is_open:
            prefix.is_open = True
            open_paths[key].append(prefix)
            prefix = prefix.parent
    finalized = [prefix for prefix in reversed(prefixes) if not prefix.is_open]
    for prefix in finalized:
        prefix.close()

    def get_parent_ids(parent: _Prefix | None) -> tuple:
        return (
            (parent.node_id, None if parent.is_open else parent.conv_id)
            if parent
            else (None, None)
        )

    def collect_marks(path: list[_Prefix]) -> list[tuple]:
        return [get_mark(prefix) for prefix in path if prefix.n_convs]

    null_node = (None,) * (len(_MARK_FIELDS) + 3)
    nodes = [
        (*get_mark(prefix), prefix.node_id, *get_parent_ids(prefix.parent), None, None)
        for prefix in finalized
    ]
    return nodes + [
        (*null_node, key, collect_marks(path)) for key, path in open_paths.items()
    ]


def _turn_aligned_prefixes(
    root: radix_tree.Node, keys: set[bytes]
) -> tuple[list[_Prefix], dict[bytes, _Prefix]]:
    """Return a prefix for every turn boundary in the tree, parents first, and a map from ``keys`` to their prefixes."""
    prefixes = []
    prefix_by_key = {}
    stack = [(root, None)]
    while stack:
        node, prefix = stack.pop()
        for depth in range(
            prefix.depth + 1 if prefix else 0, node.depth // TURN_BYTES + 1
        ):
            turn = node.key[(depth - 1) * TURN_BYTES : depth * TURN_BYTES]
            prefix = _Prefix(
                prefix,
                turn,
                xxh3_128_digest(prefix.node_id + turn if prefix else b""),
                depth,
            )
            prefixes.append(prefix)
        for totals in node.values:
            prefix.take_in(*totals)
        if node.values and node.key[: node.depth] in keys:
            prefix_by_key[node.key[: node.depth]] = prefix
        stack.extend((child, prefix) for _, child in node.children.items())
    return prefixes, prefix_by_key
