"""Labels indicating which candidates a user later interacted with."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from shelfrank.functions.events import POSITIVE_EVENTS, STRONG_EVENTS, is_event
from shelfrank.operators.features import fill_features, with_features
from shelfrank.operators.splits import Splits, drop_null_ids
from shelfrank.schemas import PAIR_KEY


def positive_events(
    interactions: DataFrame, event_types: Sequence[str] = POSITIVE_EVENTS
) -> DataFrame:
    return drop_null_ids(interactions).where(is_event(*event_types))


def positive_pairs(
    interactions: DataFrame, event_types: Sequence[str] = POSITIVE_EVENTS
) -> DataFrame:
    """Return distinct user-item pairs with any of the event types; ``strong`` flags an add-to-cart or purchase."""
    return (
        positive_events(interactions, event_types)
        .groupBy(*PAIR_KEY)
        .agg(F.max(is_event(*STRONG_EVENTS)).alias("strong"))
    )


def label_candidates(
    candidates: DataFrame, positives: DataFrame, label_column: str = "label"
) -> DataFrame:
    """Label candidates 1 if they match one of the distinct positive pairs, else 0. No row is added, dropped or duplicated."""
    labels = positives.select(*PAIR_KEY, lit(1).cast("byte").alias(label_column))
    return candidates.join(labels, PAIR_KEY, "left").fillna(0, [label_column])


def build_ranking_rows(candidates: DataFrame, interactions: DataFrame) -> DataFrame:
    """Add statistics and a label to the candidates, both computed from the same events.

    This leaks the label into the statistics; use ``build_leak_free_rows`` to avoid that.
    """
    return label_candidates(
        with_features(candidates, interactions), positive_pairs(interactions)
    )


def build_leak_free_rows(candidates: DataFrame, splits: Splits) -> DataFrame:
    """Add statistics from the train split and one label each from the validation and test splits."""
    rows = fill_features(with_features(candidates, splits.train))
    rows = label_candidates(rows, positive_pairs(splits.valid), "valid_label")
    return label_candidates(rows, positive_pairs(splits.test), "test_label")


def list_sizes(rows: DataFrame, group_keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Count the rows and positive labels in each candidate list."""
    return rows.groupBy(*group_keys).agg(
        count("*").alias("n_rows"), F.sum("label").alias("n_positive")
    )
