"""Incremental training: update a saved ensemble on new labels by appending trees instead of retraining."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from shelfrank.functions.forest import Forest, LeafTable, Tree
from shelfrank.operators.scoring import with_gbm_score
from shelfrank.schemas import FEATURES, SCORED_COLUMNS
from shelfrank.sources.scratch import materialize, scratch_scope
from shelfrank.training.boosting_rows import BoostingRows, Request, SampleSize
from shelfrank.training.trees import BestFirstTree, TreeShape, exact_edges

# Without L2 regularization a leaf's hessian can be tiny, so gradients need nearly full precision.
_GRADIENT_PRECISION_BITS = 50


@dataclass(frozen=True)
class ExtensionSettings:
    learning_rate: float = 0.05
    max_leaves: int = 63
    min_leaf_rows: int = 20
    l2: float = 0.0


class FittedTree(NamedTuple):
    """A fitted tree, its row count per node, and the mean per-user NDCG@10 after adding it (None if no users)."""

    nodes: Tree
    sizes: list[int]
    train_ndcg: float | None


@scratch_scope()
def append_trees(
    labelled: DataFrame,
    forest: Forest,
    n_trees: int,
    settings: ExtensionSettings = ExtensionSettings(),
) -> list[FittedTree]:
    """Grow additional trees best-first on all rows and features, fitting each to the current ensemble's gradients."""
    if n_trees < 0:
        raise ValueError(f"cannot append {n_trees} trees")
    train_df = materialize(
        with_gbm_score(labelled, forest).selectExpr(
            "0 AS trial", "false AS valid", *SCORED_COLUMNS
        )
    )
    tree_params = TreeShape(
        settings.max_leaves, settings.min_leaf_rows, settings.learning_rate, settings.l2
    )
    bin_edges = exact_edges(train_df)
    fitted_trees = []
    leaf_tables = []
    ndcg_losses = {}
    with BoostingRows(
        train_df, bin_edges, count_all=True, gradient_bits=_GRADIENT_PRECISION_BITS
    ) as dataset:
        n_users = dataset.sample_sizes().get(0, SampleSize()).n_train_users
        for iteration in range(n_trees):
            builder = BestFirstTree([*range(len(FEATURES))], tree_params)
            while not builder.is_grown:
                splits, ndcg_losses[iteration], _ = dataset.measure(
                    {0: Request.of(leaf_tables, [builder])}
                )[0]
                builder.take_splits(splits)
            fitted_trees.append((builder.tree(bin_edges), builder.sizes))
            leaf_tables.append(LeafTable.of(builder.tree(bin_edges), bin_edges))
        ndcg_losses[n_trees] = dataset.measure({0: Request.of(leaf_tables, [])})[
            0
        ].train_shortfall
    ndcgs = (
        1 - ndcg_losses[iteration + 1] / n_users if n_users else None
        for iteration in range(n_trees)
    )
    return [
        FittedTree(*tree, ndcg) for tree, ndcg in zip(fitted_trees, ndcgs, strict=True)
    ]
