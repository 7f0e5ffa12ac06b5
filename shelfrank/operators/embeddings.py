"""User and item embeddings for the retrieval model."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct

from shelfrank.functions.draws import SEED, draw
from shelfrank.functions.vectors import dot, norm, random_normal_vector, l2_normalize
from shelfrank.limits import collect_bounded
from shelfrank.operators.encoding import as_code
from shelfrank.operators.joins import skew_join, union_all
from shelfrank.operators.ordering import number_rows
from shelfrank.operators.splits import get_distinct_pairs
from shelfrank.schemas import ITEM, SIDES, USER, Side

DIMENSIONS = 64
MAX_EPOCHS = 10_000


class Embeddings(NamedTuple):
    """Tables of (user_id, vec) and (item_id, vec). Training snapshots also have an ``epoch`` column."""

    users: DataFrame
    items: DataFrame

    @classmethod
    def from_stacked(cls, stacked: DataFrame) -> "Embeddings":
        def select_side(side: Side) -> DataFrame:
            return (
                stacked.where(col("side") == side.name)
                .drop("side")
                .withColumnRenamed("id", side.id)
            )

        return cls(select_side(USER), select_side(ITEM))

    def stacked(self) -> DataFrame:
        """Union the user and item vectors into one table of (side, id, vec)."""
        return union_all(
            vectors.selectExpr(
                *self.keys, f"'{side.name}' AS side", f"{side.id} AS id", "vec"
            )
            for side, vectors in zip(SIDES, self, strict=True)
        )

    @property
    def keys(self) -> list[str]:
        """The key columns that identify a model snapshot in these tables."""
        return ["epoch"] if "epoch" in self.items.columns else []

    def each(self, transform: Callable[[DataFrame], DataFrame]) -> "Embeddings":
        return Embeddings(transform(self.users), transform(self.items))

    def epochs(self) -> list[int]:
        """Return the epochs that have both user and item vectors, in ascending order."""
        side_counts = (
            self.stacked().groupBy("epoch").agg(count_distinct("side").alias("n_sides"))
        )
        return sorted(
            collect_bounded(side_counts.where("n_sides = 2"), MAX_EPOCHS, "epochs")[
                "epoch"
            ].to_pylist()
        )

    def at_epoch(self, epoch: int | None) -> "Embeddings":
        """Return the model for ``epoch``, or an empty model if it is None."""
        return self.each(
            lambda vectors: vectors.where(col("epoch") == epoch).drop("epoch")
        )

    def known(
        self, interactions: DataFrame, origin: DataFrame | None = None
    ) -> DataFrame:
        """Filter to rows whose user and item both have a vector. For snapshots, emit one row per matching epoch.

        If ``interactions`` is not materialized, pass its materialized source as ``origin`` for hot key detection.
        """
        origin = interactions if origin is None else origin
        matched = skew_join(
            interactions,
            self.users.select(USER.id, *self.keys),
            [USER.id],
            origin=origin,
        )
        items = self.items.select(
            ITEM.id, *(col(key).alias("_epoch") for key in self.keys)
        )
        matched = skew_join(matched, items, [ITEM.id], origin=origin)
        return matched.where("epoch = _epoch").drop("_epoch") if self.keys else matched

    def score_pairs(self, interactions: DataFrame) -> DataFrame:
        """Compute the ``dot_product`` of each distinct pair whose user and item both have a vector."""
        pairs = get_distinct_pairs(interactions)
        for side, vectors in zip(SIDES, self, strict=True):
            pairs = skew_join(
                pairs,
                vectors.selectExpr(side.id, f"vec AS _{side.name}"),
                [side.id],
                origin=interactions,
            )
        return pairs.withColumn("dot_product", dot("_user", "_item")).drop(
            "_user", "_item"
        )


def init_random_vectors(
    ids: DataFrame, dimensions: int = DIMENSIONS, std: float = 1.0, seed: int = SEED
) -> DataFrame:
    """Add a ``vec`` of independent, normally distributed values, deterministic for a given side, id and seed."""
    return ids.withColumn(
        "vec", random_normal_vector(draw(seed, "start", "side", "id"), dimensions, std)
    )


def build_search_export(item_vectors: DataFrame) -> DataFrame:
    """Prepare item vectors for a cosine search service, adding contiguous row numbers and an L2-normalised copy."""
    return number_rows(item_vectors, [], ["item_id"], "code").select(
        "item_id",
        as_code(col("code")).alias("code"),
        norm("vec").alias("norm"),
        l2_normalize("vec").cast("array<float>").alias("unit_vec"),
        "vec",
    )
