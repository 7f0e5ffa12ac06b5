import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from shelfrank.plans import ranking
from shelfrank.schemas import FEATURES
from shelfrank.sources.metrics import read_recorded_report
from tests.helpers import mean_ndcg


@pytest.fixture(scope="module")
def planted(table):
    """Synthetic candidate lists where a high buy rate gives a positive label and all other features are noise."""
    rng, rows = random.Random(0), []
    for user_id in range(120):
        for item_id in range(300 if user_id == 0 else rng.randint(1, 30)):
            noise = [rng.choice([None, rng.random()]) for _ in range(5)]
            buy_rate = rng.random()
            rows.append(
                (user_id, item_id, rng.random(), *noise, buy_rate, int(buy_rate > 0.8))
            )
    feature_schema = ", ".join(f"{name} double" for name in FEATURES)
    return table(rows, f"user_id long, item_id long, {feature_schema}, label byte")


def test_reranker_improves_ndcg_over_retrieval_on_validation_users(
    spark, medium_dir, out_dir
):
    scored_df = ranking.train_lambdarank(spark, medium_dir, out_dir)
    rows = scored_df.join(
        spark.read.parquet(f"{out_dir}/labelled").drop("label"), ["user_id", "item_id"]
    ).collect()
    users_per_fold = Counter(dict((row.user_id, row.fold) for row in rows).values())
    assert (
        users_per_fold["valid"]
        == (users_per_fold["train"] + users_per_fold["valid"]) // 10
    )
    validation_rows = [row for row in rows if row.fold == "valid"]
    assert mean_ndcg(validation_rows, "gbm_score") > mean_ndcg(validation_rows, "score")


def test_classifier_is_calibrated_and_exceeds_min_validation_auc(
    spark, medium_dir, out_dir
):
    pdf = ranking.train_pointwise_ranker(spark, medium_dir, out_dir).toPandas()
    train = pdf[pdf.fold == "train"]
    valid = pdf[pdf.fold == "valid"]
    assert train.probability.mean() == pytest.approx(train.label.mean(), rel=0.05)
    positives, negatives = (
        valid.probability[valid.label == label].to_numpy() for label in (1, 0)
    )
    assert (np.sign(positives[:, None] - negatives).mean() + 1) / 2 > 0.72
    ndcg = mean_ndcg(valid.to_dict("records"), "probability")
    assert read_recorded_report(spark, out_dir, "pointwise")[0][
        "valid_ndcg"
    ] == pytest.approx(ndcg)
    assert PipelineModel.load(f"{out_dir}/classifier").stages
