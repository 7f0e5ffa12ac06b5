"""Exact top-k retrieval over item vectors.

User-item pairs are scored as matrix products inside tasks and never materialized as rows. A small catalogue is
broadcast and users are streamed against it. A larger one is stored as index partitions ("pieces"): a task keeps the
top-k lists of a few thousand users and reads one partition at a time, so its memory does not grow with the catalogue
and no result list is shuffled.

The largest catalogues are split into shards, which a shuffle co-locates with blocks of users. Shards are searched in
rounds of increasing size. A user's current k-th best score is the threshold (the ``floor`` column) for later shards, so
a round emits a small multiple of k rows per user regardless of how many shards it covers. A task spills the shard it
receives and also searches it one partition at a time. If only Spark can read the shared folder, every catalogue larger
than one index partition uses this strategy.

When there are enough users to amortize the cost, items are clustered into cones, and any cluster whose score upper
bound is below a user's threshold is pruned: whole shards before the shuffle, and clusters within a shard inside the
task. Pruning does not change the results.

Several models, such as the epochs of a run, can be searched at once. In this module, ``space`` identifies the model.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby
from tempfile import TemporaryFile
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    count_if,
    expr,
    get,
    inline,
    length,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from shelfrank.functions.arrays import (
    positions_in_segments,
    chunk_slices,
    to_matrix,
    to_numpy,
)
from shelfrank.functions.cones import should_cluster
from shelfrank.functions.matching import (
    COSINE,
    DOT,
    Probes,
    Shard,
    find_top_k_matches,
    build_shard,
    cluster_into_cones,
)
from shelfrank.functions.ranked_lists import top_k_indices
from shelfrank.limits import (
    BLOCK_ROWS,
    PIECE_BYTES,
    SHARD_BYTES,
    compute_block_count,
    ceil_div,
    repartition_by_block,
    shuffle_partitions,
    task_slots,
)
from shelfrank.operators.embeddings import Embeddings
from shelfrank.operators.item_pieces import (
    IndexPartition,
    SpilledPiece,
    take_item_columns,
    rebatch_by_size,
    deserialize_shard,
    write_index_partitions,
    serialize_shard,
)
from shelfrank.operators.joins import union_all
from shelfrank.operators.ordering import score_desc_order, top_k_per_group
from shelfrank.operators.shard_routing import shard_by_cluster
from shelfrank.schemas import PAIR_KEY
from shelfrank.sources.scratch import (
    IterationCheckpoint,
    is_pyarrow_readable,
    materialize,
)

# Top-k sizes for re-ranking and for evaluation.
N_CANDIDATES = 300
RECALL_K = 50

_QUERIES_PER_BATCH = 1_024
# A match uses on the order of 100 bytes during search, merge and output, so a larger k means fewer queries per batch.
_MATCHES_PER_BATCH = 512 * N_CANDIDATES
_MIN_BLOCKS_PER_SHARD = 8
# Number of matches a task keeps in memory while scanning the index partitions.
_MATCHES_PER_PASS = 1_500_000
# Above this many shards of items, a model is too large for every task to read in full.
_MAX_SHARDS_IN_PIECES = 8
# Below this shard size, computing cluster bounds takes as long as scoring the items.
MIN_GROUPED_ITEMS = 16_384

# Matches sorted by query and rank: their query row indices, and a table of their scores and item columns.
_SearchResult = tuple[np.ndarray, pa.Table]


class SearchSize(NamedTuple):
    n_users: int
    n_items: int
    n_spaces: int
    items_per_shard: int
    items_per_piece: int

    @classmethod
    def of(cls, model: Embeddings) -> "SearchSize":
        is_item = col("side") == "item"
        is_packed = model.items.schema["vec"].dataType == BinaryType()
        space_stats = (
            model.stacked()
            .groupBy(*model.keys)
            .agg(
                count_if(~is_item).alias("users"),
                count_if(is_item).alias("items"),
                F.max(
                    when(is_item, length("vec") if is_packed else 4 * F.size("vec"))
                ).alias("width"),
            )
        )
        n_users, n_items, n_spaces, vector_bytes = space_stats.selectExpr(
            "sum(users)", "sum(items)", "count(*)", "max(width)"
        ).first()
        return cls.given(
            model.items.sparkSession, n_users or 0, n_items or 0, vector_bytes or 1
        )._replace(n_spaces=max(n_spaces, 1))

    @classmethod
    def given(
        cls, spark: SparkSession, n_users: int, n_items: int, vector_bytes: int
    ) -> "SearchSize":
        capacities = (
            max(limit.of(spark) // vector_bytes, 1)
            for limit in (SHARD_BYTES, PIECE_BYTES)
        )
        return cls(n_users, n_items, 1, *capacities)

    def suits_pieces(self, spark: SparkSession) -> bool:
        """Return whether index partitions reduce the items a task holds in memory and a task can read them all."""
        reduces_memory = self.items_per_piece < min(self.n_items, self.items_per_shard)
        within_scan_limit = (
            self.n_items <= _MAX_SHARDS_IN_PIECES * self.items_per_shard * self.n_spaces
        )
        return reduces_memory and within_scan_limit and is_pyarrow_readable(spark)


class SearchConfig(NamedTuple):
    """Top-k search parameters; see ``nearest_items``."""

    k: int
    metric: str
    carry: Sequence[str] = ()
    skip_own_id: bool = False

    @property
    def depth(self) -> int:
        """Number of matches to retrieve so that ``k`` remain if self-matches are excluded."""
        return self.k + self.skip_own_id

    def schema(self, users: DataFrame, items: DataFrame) -> str:
        dtypes = dict([*users.dtypes, *items.dtypes])
        carry_fields = (f"{name} {dtypes[name]}" for name in self.carry)
        return ", ".join(
            [
                "space int, user_id long, item_id long, score double, rank int",
                *carry_fields,
            ]
        )

    def index(self, items: pa.Table, n_users: int) -> Shard:
        """Build a search index over the items, tuned for approximately ``n_users`` queries."""
        has_cells = "cell" in items.column_names
        cells = (
            to_numpy(items["cell"]) if has_cells else np.zeros(items.num_rows, np.int32)
        )
        shard = build_shard(
            to_numpy(items["item_id"]),
            cells,
            to_matrix(items["vec"]),
            self.depth,
            self.metric,
        )
        pa.default_memory_pool().release_unused()
        if (
            has_cells
            or len(shard.ids) < MIN_GROUPED_ITEMS
            or not should_cluster(n_users, len(shard.ids))
        ):
            return shard
        return cluster_into_cones(shard, overwrite=True)

    def run(
        self, shard: Shard, items: pa.Table, users: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        """Yield the matches for a batch of users in the shard built from ``items``."""
        items = items.select(["item_id", *self._carried_by_items(users)])
        for queries in self._batches(users):
            yield from self._lists(
                queries,
                *self._find(shard, items, queries, _get_score_thresholds(queries)),
            )

    def run_over(
        self, partitions: Sequence[IndexPartition | SpilledPiece], users: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        """Yield the users' matches across all partitions, pruning each with the score thresholds from earlier ones."""
        for chunk in chunk_slices(
            users.num_rows, ceil_div(_MATCHES_PER_PASS, self.depth)
        ):
            yield from self._pass_over(partitions, users[chunk])

    def _batches(self, users: pa.RecordBatch) -> list[pa.RecordBatch]:
        batch_size = min(ceil_div(_MATCHES_PER_BATCH, self.depth), _QUERIES_PER_BATCH)
        return [users[chunk] for chunk in chunk_slices(users.num_rows, batch_size)]

    def _carried_by_items(self, users: pa.RecordBatch) -> list[str]:
        return [name for name in self.carry if name not in users.column_names]

    def _pass_over(
        self, partitions: Sequence[IndexPartition | SpilledPiece], users: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        """Scan the partitions, tracking item row offsets and fetching ``carry`` columns only for the final top-k."""
        partitions = [
            partition for partition in partitions if len(partition.visitors(users))
        ]
        batches = self._batches(users)
        carry_columns = self._carried_by_items(users)
        thresholds = [_get_score_thresholds(batch) for batch in batches]
        top_k_by_batch = {}

        def scan_partition(partition: IndexPartition | SpilledPiece, start: int) -> int:
            shard, items = partition.read(self.metric)
            items, stop = items.select(["item_id"]), start + items.num_rows
            if carry_columns:
                items = items.append_column(
                    "_place", pa.array(np.arange(start, stop), pa.int32())
                )
            for batch_idx, batch in enumerate(batches):
                if len(routed_idx := partition.visitors(batch)):
                    query_idx, matches = self._find(
                        shard,
                        items,
                        batch.take(routed_idx),
                        thresholds[batch_idx][routed_idx],
                    )
                    query_idx, matches = top_k_by_batch[batch_idx] = self._merge(
                        top_k_by_batch.get(batch_idx), routed_idx[query_idx], matches
                    )
                    is_kth = (
                        positions_in_segments(np.bincount(query_idx)) == self.depth - 1
                    )
                    thresholds[batch_idx][query_idx[is_kth]] = to_numpy(
                        matches["score"]
                    )[is_kth]
            return stop

        offset = 0
        for partition in partitions:
            offset = scan_partition(partition, offset)
        for batch_idx in sorted(top_k_by_batch):
            query_idx, matches = top_k_by_batch.pop(batch_idx)
            if carry_columns:
                item_attrs = take_item_columns(
                    partitions, to_numpy(matches["_place"]), carry_columns
                )
                matches = pa.table(
                    [matches["item_id"], matches["score"], *item_attrs.columns],
                    ["item_id", "score", *carry_columns],
                )
            yield from self._lists(batches[batch_idx], query_idx, matches)

    def _find(
        self,
        shard: Shard,
        items: pa.Table,
        queries: pa.RecordBatch,
        thresholds: np.ndarray,
    ) -> _SearchResult:
        probes = (
            _build_probes(shard, queries["cells"])
            if "cells" in queries.column_names
            else None
        )
        matches = find_top_k_matches(
            shard,
            to_matrix(queries["vec"]),
            self.depth,
            self.metric,
            thresholds,
            probes,
        )
        return matches.queries, items.take(matches.items).append_column(
            "score", pa.array(matches.scores)
        )

    def _merge(
        self, previous: _SearchResult | None, query_idx: np.ndarray, matches: pa.Table
    ) -> _SearchResult:
        query_idx = query_idx.astype(np.min_scalar_type(_QUERIES_PER_BATCH))
        if previous is None:
            return query_idx, matches
        query_idx = np.concatenate([previous[0], query_idx])
        matches = pa.concat_tables([previous[1], matches]).combine_chunks()
        top_idx = top_k_indices(
            query_idx,
            to_numpy(matches["score"]),
            to_numpy(matches["item_id"]),
            self.depth,
        )
        return query_idx[top_idx], matches.take(top_idx)

    def _lists(
        self, queries: pa.RecordBatch, query_idx: np.ndarray, matches: pa.Table
    ) -> list[pa.RecordBatch]:
        if self.skip_own_id:
            non_self_idx = np.flatnonzero(
                to_numpy(queries["user_id"])[query_idx] != to_numpy(matches["item_id"])
            )
            non_self_idx = non_self_idx[
                positions_in_segments(np.bincount(query_idx[non_self_idx])) < self.k
            ]
            query_idx = query_idx[non_self_idx]
            matches = matches.take(non_self_idx)
        ranks = positions_in_segments(np.bincount(query_idx)).astype(np.int32) + 1
        if "wanted" in queries.column_names:
            allowed_idx = np.flatnonzero(
                _is_allowed_item(queries["wanted"], query_idx, matches["item_id"])
            )
            query_idx = query_idx[allowed_idx]
            matches = matches.take(allowed_idx)
            ranks = ranks[allowed_idx]
        columns = {"rank": ranks}
        for name in ("space", *PAIR_KEY, "score", *self.carry):
            columns[name] = (
                matches[name]
                if name in matches.column_names
                else queries[name].take(query_idx)
            )
        return (
            pa.table(columns)
            .select(["space", *PAIR_KEY, "score", "rank", *self.carry])
            .to_batches()
        )


def nearest_items(
    model: Embeddings,
    k: int = N_CANDIDATES,
    metric: str = COSINE,
    carry: Sequence[str] = (),
    skip_own_id: bool = False,
    size: SearchSize | None = None,
) -> DataFrame:
    """Return up to ``k`` top items per user as (user_id, item_id, score, rank), per epoch if the model has epochs.

    ``metric`` is cosine similarity (rounded to 6 decimals, 0 for a zero vector) or the raw dot product.
    Ties are broken by ascending item id. Each top-k list is in a single partition of the result. The ``carry``
    columns are passed through from the model's tables, which avoids a join with a table k times their size.
    ``skip_own_id`` excludes the item whose id equals the user's. Pass ``size``, if known, to avoid recomputing it.

    Users may have an array column ``wanted`` with an allowlist of item ids. Other matches may then be dropped inside
    the search task; ranks still refer to the unfiltered list.
    """
    if metric not in (COSINE, DOT) or k < 1:
        raise ValueError(
            f"need a positive k and the metric {COSINE!r} or {DOT!r}, got {k} and {metric!r}"
        )
    config = SearchConfig(k, metric, carry, skip_own_id)
    size = size or SearchSize.of(model)
    space = (col("epoch") if model.keys else lit(0)).alias("space")
    input_columns = (*PAIR_KEY, "vec", "wanted", *carry)
    users, items = model.each(
        lambda df: df.select(
            space, *(name for name in df.columns if name in input_columns)
        )
    )
    if size.suits_pieces(users.sparkSession):
        n_partitions = ceil_div(size.n_items, size.items_per_piece * size.n_spaces)
        matches = search_partitions(
            users,
            _shard_by_hash(items, n_partitions),
            size.n_users,
            n_partitions,
            config,
        )
    elif size.n_items <= min(size.items_per_piece, size.items_per_shard):
        matches = _search_broadcast(users, items, size.n_users, config)
    else:
        # Drop the allowlist, since merging results across shards requires unfiltered top-k lists.
        matches = _search_sharded(
            materialize(users.drop("wanted")), items, size, config
        )
    return (
        matches.withColumnRenamed("space", "epoch")
        if model.keys
        else matches.drop("space")
    )


def similar_items(item_vectors: DataFrame, k: int = RECALL_K) -> DataFrame:
    """Return each item's ``k`` nearest neighbors by cosine similarity, excluding the item itself."""
    queries = item_vectors.withColumnRenamed("item_id", "user_id")
    ranked = nearest_items(Embeddings(queries, item_vectors), k, skip_own_id=True)
    return ranked.selectExpr(
        "user_id AS item_id", "item_id AS neighbor_id", "score", "rank"
    )


def _get_score_thresholds(users: pa.RecordBatch) -> np.ndarray:
    """Return each user's minimum match score as a new array."""
    return (
        to_numpy(users["floor"]).copy()
        if "floor" in users.column_names
        else np.full(users.num_rows, -np.inf)
    )


def _is_allowed_item(
    allowlists: pa.ListArray, query_idx: np.ndarray, item_ids: pa.ChunkedArray
) -> np.ndarray:
    """Return a mask of the matches whose item is in their query's allowlist. A null allowlist allows all items."""
    allowlist_idx = np.repeat(
        np.arange(len(allowlists)), to_numpy(allowlists.value_lengths().fill_null(0))
    )
    allowed_pairs = pa.table(
        {"owner": allowlist_idx, "item_id": allowlists.flatten().cast(item_ids.type)}
    )
    matches = pa.table(
        {
            "owner": query_idx.astype(allowlist_idx.dtype),
            "item_id": item_ids,
            "row": np.arange(len(query_idx)),
        }
    )
    allowed_matches = matches.join(
        allowed_pairs,
        allowed_pairs.column_names,
        join_type="left semi",
        use_threads=False,
    )
    is_allowed = to_numpy(allowlists.is_null())[query_idx]
    is_allowed[to_numpy(allowed_matches["row"])] = True
    return is_allowed


def _group_by_space(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, pa.Table | pa.RecordBatch]]:
    spaces = to_numpy(rows["space"])
    return ((int(space), rows.filter(spaces == space)) for space in np.unique(spaces))


def _search_broadcast(
    users: DataFrame, items: DataFrame, n_users: int, config: SearchConfig
) -> DataFrame:
    """Broadcast and search a catalogue that is known to fit in one index partition."""
    spark = users.sparkSession
    items_by_space = dict(_group_by_space(items.toArrow()))
    indexes = {
        space: serialize_shard(config.index(rows, n_users // len(items_by_space)), rows)
        for space, rows in items_by_space.items()
    }
    broadcast_indexes = spark.sparkContext.broadcast(indexes)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for space, queries in _group_by_space(batch):
                if space in broadcast_indexes.value:
                    yield from config.run(
                        *deserialize_shard(broadcast_indexes.value[space]), queries
                    )

    n_tasks = compute_block_count(spark, n_users, min_rows=256)
    return users.repartition(n_tasks, "user_id").mapInArrow(
        search_batches, config.schema(users, items)
    )


def search_partitions(
    users: DataFrame,
    items: DataFrame,
    n_users: int,
    n_partitions: int,
    config: SearchConfig,
) -> DataFrame:
    """Search items partitioned by ``shard``. If items have a ``cell`` column, users only probe their ``cells``."""
    spark = users.sparkSession
    partitions_by_space = write_index_partitions(
        items, n_partitions, partial(config.index, n_users=n_users)
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for space, queries in _group_by_space(batch):
                yield from config.run_over(partitions_by_space.get(space, []), queries)

    sort_keys = ["space", get("cells", 0)] if "cells" in users.columns else ["space"]
    partitioned_users = users.repartition(
        compute_block_count(spark, n_users, min_rows=256), "user_id"
    ).sortWithinPartitions(*sort_keys)
    return partitioned_users.mapInArrow(search_batches, config.schema(users, items))


def _shard_by_hash(items: DataFrame, n_shards: int) -> DataFrame:
    return items.withColumn(
        "shard", pmod(xxhash64("item_id"), lit(n_shards)).cast("int")
    )


def _search_sharded(
    users: DataFrame, items: DataFrame, size: SearchSize, config: SearchConfig
) -> DataFrame:
    """Shard by cluster and search. With too few users or items to justify clustering, hash and search every shard."""
    if size.n_items > size.items_per_shard and should_cluster(
        size.n_users // size.n_spaces, size.n_items
    ):
        items, shard_map = shard_by_cluster(items, size.items_per_shard)
        return search_shards(
            users,
            items,
            partial(shard_map.visits, config.metric),
            len(shard_map.shards),
            config,
        )

    n_shards = ceil_div(size.n_items, size.items_per_shard * size.n_spaces)

    def route_sequentially(start: int, count: int) -> Column:
        return arrays_zip(
            expr(f"sequence({start}, {min(start + count, n_shards) - 1})").alias(
                "shard"
            )
        )

    return search_shards(
        users, _shard_by_hash(items, n_shards), route_sequentially, n_shards, config
    )


def search_shards(
    users: DataFrame,
    items: DataFrame,
    route: Callable[[int, int], Column],
    max_probes: int,
    config: SearchConfig,
    growth_factor: int = 4,
) -> DataFrame:
    """Return each user's top items from at most ``max_probes`` shard probes, each a struct with a ``shard`` field.

    ``route(start, count)`` returns ``count`` probes from the 0-based offset ``start``, and may prune those that cannot
    reach the user's score threshold (``floor``).
    ``items`` must have a ``shard`` column. If it also has a ``cell`` column, a probe only searches its ``cells``.
    Each round multiplies the number of shards probed so far by ``growth_factor``.
    """
    query_key = ["space", "user_id"]
    initial_matches = _visit(
        users.withColumn("floor", lit(-np.inf)), items, route(0, 1), config
    )
    if max_probes == 1:
        return initial_matches
    checkpoint = IterationCheckpoint(initial_matches)
    n_probed = 1
    while True:
        thresholds = checkpoint.rows.where(col("rank") == config.k).select(
            *query_key, col("score").alias("floor")
        )
        queries = users.join(thresholds, query_key, "left").fillna(-np.inf, ["floor"])
        round_matches = _visit(
            queries, items, route(n_probed, n_probed * (growth_factor - 1)), config
        )
        merged = top_k_per_group(
            checkpoint.rows.unionByName(round_matches),
            query_key,
            score_desc_order("score"),
            config.k,
        )
        n_probed *= growth_factor
        if n_probed >= max_probes:
            return merged
        checkpoint.advance(merged)


def _visit(
    users: DataFrame, items: DataFrame, shard_probes: Column, config: SearchConfig
) -> DataFrame:
    """Run one search round, replicating each shard once per block of users routed to it."""
    spark = users.sparkSession
    shard_key = ["space", "shard"]
    routed_users = users.select("*", inline(shard_probes)).drop("visits")
    n_blocks_expr = f"ceil(greatest(count(*) / {BLOCK_ROWS.of(spark)}, least(count(*) / 512, {_MIN_BLOCKS_PER_SHARD})))"
    # Safe to broadcast: one small row per shard, or 750,000 rows for 100 TB of item vectors.
    block_counts = routed_users.groupBy(*shard_key).agg(
        expr(n_blocks_expr).alias("n_blocks"), F.count("*").alias("n_visits")
    )
    block_counts = broadcast(block_counts)
    replicated_items = items.join(block_counts, shard_key).withColumn(
        "user_block", expr("explode(sequence(0L, n_blocks - 1))")
    )
    salted_users = routed_users.join(block_counts, shard_key).withColumn(
        "user_block", expr("pmod(xxhash64(user_id), n_blocks)")
    )
    tile_key = [*shard_key, "user_block"]
    item_columns = items.columns
    user_columns = routed_users.columns
    partition_bytes = PIECE_BYTES.of(spark)

    def spill_partition(spill_file: BinaryIO, rows: pa.Table) -> SpilledPiece:
        n_users = rows["n_visits"][0].as_py() // rows["n_blocks"][0].as_py()
        rows = rows.select(item_columns)
        return SpilledPiece.write(spill_file, config.index(rows, n_users), rows)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Spill each tile's items, which sort first, as index partitions, then stream its users against them."""
        for _, tile in groupby(
            _split_by_key(batches, [*tile_key, "is_user"]),
            lambda segment: segment[0][:-1],
        ):
            with TemporaryFile() as spill_file:
                partitions = []
                for is_user, segments in groupby(tile, lambda segment: segment[0][-1]):
                    side_batches = (rows for _, rows in segments)
                    if is_user:
                        for rows in side_batches:
                            yield from config.run_over(
                                partitions, rows.select(user_columns)
                            )
                    else:
                        partitions = [
                            spill_partition(spill_file, rows)
                            for rows in rebatch_by_size(side_batches, partition_bytes)
                        ]

    tiles = union_all([replicated_items, salted_users]).withColumn(
        "is_user", col("user_id").isNotNull()
    )
    n_tasks = max(task_slots(spark), shuffle_partitions(spark))
    task_id = expr(f"pmod(hash(space) + shard * n_blocks + user_block, {n_tasks})")
    sorted_tiles = repartition_by_block(tiles, task_id, n_tasks).sortWithinPartitions(
        *tile_key, "is_user"
    )
    return sorted_tiles.mapInArrow(search_batches, config.schema(users, items))


def _split_by_key(
    batches: Iterator[pa.RecordBatch], key: Sequence[str]
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    """Split sorted batches at key boundaries."""
    for batch in filter(len, batches):
        keys = np.column_stack([to_numpy(batch[name]) for name in key])
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
        for start, stop in zip(starts, [*starts[1:], batch.num_rows], strict=True):
            yield keys[start].tolist(), batch[start:stop]


def _build_probes(shard: Shard, cells: pa.ListArray) -> Probes:
    """Return the shard's row ranges for each query's cells, skipping cells that are not in this shard."""
    query_idx = np.repeat(np.arange(len(cells)), to_numpy(cells.value_lengths()))
    starts, stops = (
        np.searchsorted(shard.cells, to_numpy(cells.flatten()), side)
        for side in ("left", "right")
    )
    in_shard = stops > starts
    return Probes(query_idx[in_shard], starts[in_shard], (stops - starts)[in_shard])
