"""Cold-start vectors for users and items missing from the saved model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, size

from shelfrank.functions.vectors import l2_normalize
from shelfrank.operators.categories import CATEGORY
from shelfrank.operators.embeddings import Embeddings
from shelfrank.operators.joins import skew_join
from shelfrank.operators.properties import get_latest_value
from shelfrank.operators.splits import get_distinct_pairs
from shelfrank.sources.scratch import materialize


def mean_unit_vectors(
    members: DataFrame, item_vectors: DataFrame, group_key: str, count_col: str
) -> DataFrame:
    """Return the mean L2-normalised vector and item count per ``group_key`` of the materialized ``members``.

    Items without a vector are ignored. Each dimension is summed separately, so groups of any size are partially
    aggregated before the shuffle.
    """
    size_rows = item_vectors.select(size("vec")).head(1)
    means_sql = ", ".join(
        f"sum(vec[{i}]) / count(*)" for i in range(size_rows[0][0] if size_rows else 1)
    )
    unit_vectors = item_vectors.select("item_id", l2_normalize("vec").alias("vec"))
    return (
        skew_join(members, unit_vectors, ["item_id"], origin=members)
        .groupBy(group_key)
        .agg(count("*").alias(count_col), expr(f"array({means_sql})").alias("vec"))
    )


def cold_user_vectors(interactions: DataFrame, model: Embeddings) -> DataFrame:
    """Embed each unknown user as the mean unit vector of the distinct items they interacted with."""
    known_users = model.users.select("user_id")
    history = materialize(
        skew_join(
            get_distinct_pairs(interactions),
            known_users,
            ["user_id"],
            "left_anti",
            origin=interactions,
        )
    )
    return mean_unit_vectors(history, model.items, "user_id", "n_items")


def cold_item_vectors(versions: DataFrame, item_vectors: DataFrame) -> DataFrame:
    """Embed each unknown item as the mean unit vector of the known items with the same category string."""
    members = materialize(
        get_latest_value(versions, CATEGORY)
        .dropna()
        .withColumnRenamed("value", CATEGORY)
    )
    category_means = mean_unit_vectors(members, item_vectors, CATEGORY, "n_peers")
    return skew_join(
        members.join(item_vectors, "item_id", "left_anti"),
        category_means,
        [CATEGORY],
        origin=members,
    )
