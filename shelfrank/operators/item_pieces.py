"""A search index over the item catalogue, split into partitions that a task reads one at a time.

Partitions are stored in the shared folder, or spilled to a task-local temporary file if their items came from a shuffle.
"""

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name
from pyspark.sql.pandas.types import to_arrow_schema

from shelfrank.functions.arrays import pack_segments, to_matrix, to_numpy, to_packed
from shelfrank.functions.cones import Cones
from shelfrank.functions.matching import Shard, build_screening_vectors
from shelfrank.sources.parquet import write_table
from shelfrank.sources.scratch import create_scratch_folder

_READ_BUFFER_BYTES = 2**20
_VECTORS_PER_READ = 1_024


class IndexPartition(NamedTuple):
    """A Parquet file of items in search order. ``dtype`` is the vector type, ``details`` the other columns' schema."""

    uri: str
    first_cell: int
    last_cell: int
    dtype: type
    details: pa.Schema

    def visitors(self, users: pa.RecordBatch) -> np.ndarray:
        """Return the indices of users whose probed ``cells`` overlap this partition, or all if that column is absent."""
        if "cells" not in users.column_names:
            return np.arange(users.num_rows)
        user_indices = np.repeat(
            np.arange(users.num_rows), to_numpy(users["cells"].value_lengths())
        )
        cells = to_numpy(users["cells"].flatten())
        return np.unique(
            user_indices[(self.first_cell <= cells) & (cells <= self.last_cell)]
        )

    def read(self, metric: str) -> tuple[Shard, pa.Table]:
        with self._open() as file:
            vectors = self._vectors_in(file)
            table = file.read(
                [*self.details.names, "_cell", "_norm", "_cone"], use_threads=False
            )
        cone_params = to_matrix(table["_cone"].drop_null())
        ids, cells, norms = (
            to_numpy(table[name]) for name in ("item_id", "_cell", "_norm")
        )
        cones = (
            Cones(
                cone_params[:, :-2], np.arange(len(cone_params)), *cone_params[:, -2:].T
            )
            if len(cone_params)
            else None
        )
        table = table.select(self.details.names).cast(self.details).combine_chunks()
        pa.default_memory_pool().release_unused()
        return (
            Shard(
                np.arange(len(ids)),
                ids,
                cells,
                vectors,
                norms,
                build_screening_vectors(vectors, norms, metric),
                cones,
            ),
            table,
        )

    def read_columns(self, names: Sequence[str]) -> pa.Table:
        with self._open() as file:
            return file.read(names, use_threads=False).cast(
                pa.schema(map(self.details.field, names))
            )

    @contextmanager
    def _open(self) -> Iterator[pq.ParquetFile]:
        filesystem, path = FileSystem.from_uri(self.uri)
        with filesystem.open_input_file(path) as file:
            yield pq.ParquetFile(file, buffer_size=_READ_BUFFER_BYTES, pre_buffer=False)

    def _vectors_in(self, file: pq.ParquetFile) -> np.ndarray:
        """Decode the vectors in batches. Decoding all at once would use several times their size in memory."""
        vectors, offset = None, 0
        for batch in file.iter_batches(
            _VECTORS_PER_READ, columns=["vec"], use_threads=False
        ):
            batch_vectors = to_matrix(batch["vec"], self.dtype)
            if vectors is None:
                vectors = np.empty(
                    (file.metadata.num_rows, batch_vectors.shape[1]), self.dtype
                )
            vectors[offset : offset + len(batch_vectors)] = batch_vectors
            offset += len(batch_vectors)
        return vectors


class SpilledPiece(NamedTuple):
    """An index partition spilled to a task-local file at ``offset``."""

    file: BinaryIO
    offset: int

    @classmethod
    def write(cls, file: BinaryIO, shard: Shard, items: pa.Table) -> "SpilledPiece":
        partition, (*index, details) = cls(file, file.tell()), serialize_shard(
            shard, items
        )
        for payload in (details, index):
            pickle.dump(payload, file, pickle.HIGHEST_PROTOCOL)
        return partition

    def visitors(self, users: pa.RecordBatch) -> np.ndarray:
        return np.arange(users.num_rows)

    def read(self, _metric: str) -> tuple[Shard, pa.Table]:
        self.file.seek(self.offset)
        details = pickle.load(self.file)
        return deserialize_shard((*pickle.load(self.file), details))

    def read_columns(self, names: Sequence[str]) -> pa.Table:
        self.file.seek(self.offset)
        return pickle.load(self.file).select(names)


def take_item_columns(
    partitions: Sequence[IndexPartition | SpilledPiece],
    indices: np.ndarray,
    names: Sequence[str],
) -> pa.Table:
    """Return the named item columns at the given row indices into the concatenated partitions."""
    (unique_indices, inverse), chunks, offset = (
        np.unique(indices, return_inverse=True),
        [],
        0,
    )
    for partition in partitions:
        table = partition.read_columns(names)
        in_partition = slice(
            *np.searchsorted(unique_indices, [offset, offset + table.num_rows])
        )
        chunks.append(table.take(unique_indices[in_partition] - offset))
        offset += table.num_rows
    return pa.concat_tables(chunks).take(inverse)


def serialize_shard(shard: Shard, items: pa.Table) -> tuple:
    """Convert a shard and its non-vector item columns to plain tuples, which executors can read without this package."""
    *arrays, cones = shard
    return arrays, cones and tuple(cones), items.drop_columns("vec").combine_chunks()


def deserialize_shard(serialized: tuple) -> tuple[Shard, pa.Table]:
    arrays, cones, details = serialized
    return Shard(*arrays, cones and Cones(*cones)), details


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    """Regroup non-empty item batches into tables with at most ``max_bytes`` of vectors, but at least one row."""
    buffered = []
    for batch in batches:
        max_rows = max(max_bytes * batch.num_rows // batch["vec"].nbytes, 1)
        table = pa.Table.from_batches([*buffered, batch])
        while table.num_rows > max_rows:
            yield table[:max_rows]
            table = table[max_rows:]
        buffered = table.to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def write_index_partitions(
    items: DataFrame, n_partitions: int, build_index: Callable[[pa.Table], Shard]
) -> dict[int, list[IndexPartition]]:
    """Index each (``space``, ``shard``) group in a task and write it as a partition. Return the partitions by space."""
    partition_keys = ["space", "shard"]
    dtype = np.float64 if dict(items.dtypes)["vec"] == "array<double>" else np.float32
    passthrough_schema = items.drop("vec").schema

    def index_group(table: pa.Table) -> pa.Table:
        shard = build_index(table)
        cones = pa.nulls(len(shard.ids), pa.binary())
        if shard.cones is not None:
            # Store each cone once, on the row of its first item.
            axes, axis_indices, *extents = shard.cones
            cone_indices = pa.array(
                shard.cells, mask=np.diff(shard.cells, prepend=-1) == 0
            )
            cones = to_packed(np.column_stack([axes[axis_indices], *extents])).take(
                cone_indices
            )
        columns = {
            name: table[name].take(shard.origins) for name in passthrough_schema.names
        }
        vectors = pack_segments(
            np.asarray(shard.vectors, dtype), np.ones(len(shard.ids), np.int64)
        )
        columns |= {"vec": vectors, "_norm": shard.norms, "_cone": cones}
        return pa.table(
            {
                **columns,
                "_cell": shard.cells.astype(np.int64),
                "_place": np.arange(len(shard.ids)),
            }
        )

    schema = f"{passthrough_schema.toNullable().toDDL()}, vec binary, _norm double, _cone binary, _cell long, _place long"
    indexed = (
        items.repartitionById(n_partitions, "shard")
        .groupBy(*partition_keys)
        .applyInArrow(index_group, schema)
    )
    folder = create_scratch_folder(items.sparkSession, "pieces")
    stored = write_table(
        indexed.sortWithinPartitions(*partition_keys, "_place"),
        folder.path,
        partition_keys,
    )
    by_file = stored.select("space", input_file_name().alias("uri"), "_cell").groupBy(
        "space", "uri"
    )
    details_schema = to_arrow_schema(items.drop(*partition_keys, "vec").schema)
    partitions = defaultdict(list)
    for space, *file_metadata in sorted(
        by_file.agg(F.min("_cell"), F.max("_cell")).collect()
    ):
        partitions[space].append(IndexPartition(*file_metadata, dtype, details_schema))
    return dict(partitions)
