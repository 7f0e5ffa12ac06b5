"""Model persistence. Each model is a folder of plain Parquet tables, readable without this library."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.forest import Forest, Node, Tree
from shelfrank.limits import collect_bounded
from shelfrank.operators.embeddings import Embeddings
from shelfrank.operators.encoding import side_encoder
from shelfrank.schemas import (
    ITEM,
    SIDES,
    TREE_NODES,
    encoder_schema,
    snapshot_schema,
    vector_schema,
)
from shelfrank.sources.parquet import (
    read_table,
    create_local_table,
    table_path,
    write_table,
    write_tables,
)
from shelfrank.sources.scratch import materialize

# The ensemble is sent to every task. Training produces at most 500 trees of 63 leaves, or 62,500 nodes.
MAX_TREE_NODES = 1_000_000


def _write_sides(
    tables: Sequence[DataFrame], folder: str, suffix: str
) -> list[DataFrame]:
    tables_by_name = {
        f"{side.name}_{suffix}": df for side, df in zip(SIDES, tables, strict=True)
    }
    return list(write_tables(folder, tables_by_name).values())


def _read_sides(
    spark: SparkSession, folder: str, suffix: str, get_schema: Callable
) -> list[DataFrame]:
    return [
        read_table(spark, table_path(folder, f"{side.name}_{suffix}"), get_schema(side))
        for side in SIDES
    ]


def save_embeddings(model: Embeddings, folder: str) -> Embeddings:
    return Embeddings(*_write_sides(model, folder, "vectors"))


def load_embeddings(spark: SparkSession, folder: str) -> Embeddings:
    """Load embeddings from the folder's ``user_vectors`` and ``item_vectors`` tables."""
    tables = _read_sides(spark, folder, "vectors", vector_schema)
    return Embeddings(
        *(df.select(side.id, "vec") for side, df in zip(SIDES, tables, strict=True))
    )


def load_item_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(
        spark, table_path(folder, "item_vectors"), vector_schema(ITEM)
    ).select(ITEM.id, "vec")


def load_snapshots(spark: SparkSession, folder: str) -> Embeddings:
    """Load per-epoch embeddings from the folder's ``user_snapshots`` and ``item_snapshots`` tables."""
    return Embeddings(*_read_sides(spark, folder, "snapshots", snapshot_schema))


def save_encoders(encoders: DataFrame, folder: str) -> DataFrame:
    """Write the ``user_encoder`` and ``item_encoder`` tables and return their (side, id, code) rows."""
    encoders = materialize(encoders)
    _write_sides([side_encoder(encoders, side) for side in SIDES], folder, "encoder")
    return encoders


def load_encoders(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Load the (user_id, userid) and (item_id, itemid) mapping tables."""
    return _read_sides(spark, folder, "encoder", encoder_schema)


def save_ranker(
    spark: SparkSession, trees: Sequence[Tree] | Mapping[int, Tree], folder: str
) -> DataFrame:
    """Write the ensemble, using mapping keys or zero-based sequence indices as tree IDs."""
    indexed_trees = trees.items() if isinstance(trees, Mapping) else enumerate(trees)
    rows = [
        (tree_id, node_id, *node)
        for tree_id, tree in indexed_trees
        for node_id, node in tree.items()
    ]
    nodes_df = create_local_table(spark, rows, TREE_NODES.toDDL())
    return write_table(nodes_df.coalesce(1), table_path(folder, "ranker_nodes"))


def load_numbered_trees(spark: SparkSession, folder: str) -> dict[int, Tree]:
    """Load a saved ensemble's trees, keyed by tree ID in ascending order."""
    nodes_df = read_table(spark, table_path(folder, "ranker_nodes"), TREE_NODES).select(
        TREE_NODES.names
    )
    columns = (
        collect_bounded(nodes_df, MAX_TREE_NODES, "tree nodes").to_pydict().values()
    )
    trees = defaultdict(dict)
    for tree_id, node_id, *node_fields in zip(*columns, strict=True):
        trees[tree_id][node_id] = Node(*node_fields)
    return dict(sorted(trees.items()))


def load_trees(spark: SparkSession, folder: str) -> list[Tree]:
    return list(load_numbered_trees(spark, folder).values())


def load_ranker(spark: SparkSession, folder: str) -> Forest:
    """The ensemble in a folder's ``ranker_nodes`` table. Broken trees and unknown features are refused."""
    return Forest(load_trees(spark, folder))
