"""Test the per-task memory usage of each search step."""

import tracemalloc
from functools import partial
from tempfile import TemporaryFile

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.functions.arrays import to_matrix, to_vectors
from shelfrank.functions.matching import COSINE, DOT
from shelfrank.operators import item_pieces
from shelfrank.operators.search import SearchConfig
from tests.helpers import assert_rows_equal
from tests.test_search import brute_force_search


def make_normal_vectors(count, dimensions, seed):
    return np.random.default_rng(seed).standard_normal((count, dimensions), np.float32)


def make_vector_batch(id_col, vectors):
    columns = {
        "space": np.zeros(len(vectors), np.int32),
        id_col: np.arange(len(vectors)),
        "vec": to_vectors(vectors),
    }
    return pa.record_batch(columns)


def listed(batches):
    return [
        tuple(row.values())
        for batch in batches
        for row in batch.drop_columns("space").to_pylist()
    ]


def measure_peak_memory(func):
    """Call ``func`` and return its result and its peak Python and NumPy memory usage in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_large_k_uses_smaller_user_batches_to_bound_memory():
    users = make_normal_vectors(1_000, 8, 1)
    items = make_normal_vectors(3_000, 8, 2)
    config = SearchConfig(2_000, COSINE)
    item_table = pa.table(make_vector_batch("item_id", items))
    batches = config.run(
        config.index(item_table, len(users)),
        item_table,
        make_vector_batch("user_id", users),
    )
    samples, peak_bytes = measure_peak_memory(
        lambda: [
            batch.filter(batch["user_id"].to_numpy() % 111 == 0) for batch in batches
        ]
    )
    assert peak_bytes < 32 * 2**20
    assert_rows_equal(
        listed(samples),
        [
            (111 * user, *rest)
            for user, *rest in brute_force_search(users[::111], items, config.k)
        ],
    )


@pytest.mark.parametrize("metric", [COSINE, DOT])
def test_cone_clustering_makes_no_extra_copy_of_vectors(metric):
    users = make_normal_vectors(3, 64, 1)
    items = make_normal_vectors(65_536, 64, 2)
    config = SearchConfig(50, metric)
    item_table = pa.table(make_vector_batch("item_id", items))
    shard, peak_bytes = measure_peak_memory(
        lambda: config.index(item_table, n_users=100_000)
    )
    assert shard.cones is not None and peak_bytes < 3 * items.nbytes
    assert_rows_equal(
        listed(config.run(shard, item_table, make_vector_batch("user_id", users))),
        brute_force_search(users, items, config.k, metric),
    )


def test_stored_index_partition_is_decoded_in_small_batches(spark, monkeypatch):
    items = make_normal_vectors(60_000, 64, 2)
    config = SearchConfig(50, COSINE, skip_own_id=True)
    allocated_bytes = []
    items_df = spark.createDataFrame(
        pa.table(make_vector_batch("item_id", items))
    ).selectExpr("*", "0 AS shard")
    partitions = item_pieces.write_index_partitions(
        items_df, 1, partial(config.index, n_users=len(items))
    )[0]

    def to_matrix_spy(*args):
        allocated_bytes.append(pa.total_allocated_bytes())
        return to_matrix(*args)

    monkeypatch.setattr(item_pieces, "to_matrix", to_matrix_spy)
    baseline_bytes = pa.total_allocated_bytes()
    actual = listed(
        config.run_over(partitions, make_vector_batch("user_id", items[:3]))
    )
    assert max(allocated_bytes) - baseline_bytes < items.nbytes / 2
    assert_rows_equal(
        actual,
        [
            (*row, rank - 1)
            for *row, rank in brute_force_search(items[:3], items, config.depth)
            if rank > 1
        ],
    )


def test_user_probing_many_items_does_not_inflate_score_matrix_for_other_users():
    rng = np.random.default_rng(0)
    config = SearchConfig(10, COSINE)
    centroids = make_normal_vectors(100, 32, 1)
    items = (
        centroids[np.r_[np.zeros(10_000, int), rng.integers(1, 100, 30_000)]]
        + make_normal_vectors(40_000, 32, 2) / 20
    )
    users = (
        centroids[np.r_[rng.integers(1, 100, 1_023), 0]]
        + make_normal_vectors(1_024, 32, 3) / 20
    )
    item_table = pa.table(make_vector_batch("item_id", items))
    batches = config.run(
        config.index(item_table, n_users=100_000),
        item_table,
        make_vector_batch("user_id", users),
    )
    results, peak_bytes = measure_peak_memory(lambda: list(batches))
    assert peak_bytes < 16 * 2**20
    expected = [
        (31 * user, *rest)
        for user, *rest in brute_force_search(users[::31], items, config.k)
    ]
    assert_rows_equal([row for row in listed(results) if row[0] % 31 == 0], expected)


def test_passthrough_columns_are_not_materialized_for_all_matches_at_once():
    users = make_normal_vectors(5_000, 8, 1)
    items = make_normal_vectors(900, 8, 2)
    config = SearchConfig(300, COSINE, carry=["note"])
    notes = [f"{item:0100d}" if item % 50 else None for item in range(len(items))]
    item_table = pa.table(make_vector_batch("item_id", items)).append_column(
        "note", pa.array(notes)
    )
    samples = []
    allocated_bytes = []
    with TemporaryFile() as spill_file:
        chunks = item_table[400:], item_table[:100], item_table[100:400]
        partitions = [
            item_pieces.SpilledPiece.write(
                spill_file, config.index(chunk, len(users)), chunk
            )
            for chunk in chunks
        ]
        baseline_bytes = pa.total_allocated_bytes()
        for batch in config.run_over(partitions, make_vector_batch("user_id", users)):
            allocated_bytes.append(pa.total_allocated_bytes() - baseline_bytes)
            samples.append(batch.filter(batch["user_id"].to_numpy() % 499 == 0))
    assert max(allocated_bytes) < len(users) * config.k * len(notes[1]) / 2
    expected = brute_force_search(users[::499], items, config.k)
    assert_rows_equal(
        listed(samples),
        [(499 * user, item, *rest, notes[item]) for user, item, *rest in expected],
    )
