"""Re-ranking candidates with a tree ensemble."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from shelfrank.functions.arrays import to_numpy
from shelfrank.functions.events import PURCHASE
from shelfrank.functions.forest import Forest, feature_columns
from shelfrank.functions.ranked_lists import batch_top_k_mask
from shelfrank.operators.features import fill_features
from shelfrank.operators.joins import skew_join
from shelfrank.operators.labels import positive_pairs
from shelfrank.operators.ordering import score_desc_order, rank_rows, top_k_per_group
from shelfrank.operators.properties import get_latest_value
from shelfrank.schemas import FEATURES, PAIR_KEY

N_RECOMMENDATIONS = 10


def with_gbm_score(
    candidates: DataFrame, forest: Forest, top_k: int | None = None
) -> DataFrame:
    """Zero-fill the features and add ``gbm_score``, the sum of each row's leaf values across all trees.

    Every row is scored. If ``top_k`` is set, rows outranked by at least that many nearby rows of the same user
    within an Arrow batch are pruned before the batch is returned to Spark.
    """

    @arrow_udf("double")
    def gbm_score(*features: pa.Array) -> pa.Array:
        return pa.array(forest.scores([to_numpy(feature) for feature in features]))

    def score_and_prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = forest.scores(feature_columns(batch))
            yield batch.append_column("gbm_score", pa.array(scores)).filter(
                batch_top_k_mask(batch, scores, top_k)
            )

    if top_k is None:
        return fill_features(candidates).withColumn("gbm_score", gbm_score(*FEATURES))
    features_df = fill_features(candidates).drop("gbm_score")
    return features_df.mapInArrow(
        score_and_prune, f"{features_df.schema.toDDL()}, gbm_score double"
    )


def rerank(scored: DataFrame) -> DataFrame:
    """Add each candidate's per-user ``rank`` by ``gbm_score``. No rows are dropped."""
    return rank_rows(scored, ["user_id"], score_desc_order("gbm_score"))


def top_per_user(
    rows: DataFrame, score: str = "gbm_score", n: int = N_RECOMMENDATIONS
) -> DataFrame:
    return top_k_per_group(rows, ["user_id"], score_desc_order(score), n)


def filter_servable(
    candidates: DataFrame, interactions: DataFrame, versions: DataFrame
) -> DataFrame:
    """Drop stored candidates that the user has already purchased or that are known to be out of stock."""
    out_of_stock = (
        get_latest_value(versions, "available")
        .where(col("value") == "0")
        .select("item_id")
    )
    in_stock = skew_join(
        candidates, out_of_stock, ["item_id"], "left_anti", origin=candidates
    )
    return in_stock.join(
        positive_pairs(interactions, [PURCHASE]), PAIR_KEY, "left_anti"
    )
