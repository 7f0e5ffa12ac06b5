"""Queries that train, apply and evaluate the re-ranker."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.jobs import backtest
from shelfrank.jobs import ranking as jobs
from shelfrank.operators import examples, lambdas, ranking_metrics, replay
from shelfrank.operators.features import with_features
from shelfrank.operators.labels import build_ranking_rows
from shelfrank.operators.scoring import filter_servable, top_per_user, with_gbm_score
from shelfrank.plans.features import build_labelled_candidates, write_ranking_rows
from shelfrank.schemas import PAIR_KEY
from shelfrank.sources.filesystem import join
from shelfrank.sources.inputs import EVENT_LOG, Inputs
from shelfrank.sources.parquet import table_path, write_table
from shelfrank.sources.scratch import materialize, resolve_output_folder


def _score_candidates(inputs: Inputs) -> DataFrame:
    return with_gbm_score(
        build_ranking_rows(inputs.candidates, inputs.interactions), inputs.ranker
    )


def train_lambdarank(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a LambdaRank ensemble, and score every candidate with it."""
    folder = resolve_output_folder(spark, out_dir)
    return jobs.train_lambdarank(
        spark, write_ranking_rows(Inputs(spark, data_dir), folder), folder
    )


def extend_ranker(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extend the saved ensemble with ten trees trained on the current labels, and return their nodes."""
    folder = resolve_output_folder(spark, out_dir)
    return jobs.extend_ranker(
        spark, data_dir, write_ranking_rows(Inputs(spark, data_dir), folder), folder
    )


def train_pointwise_ranker(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a baseline classifier, and return each candidate's predicted probability."""
    folder = resolve_output_folder(spark, out_dir)
    return jobs.train_pointwise_ranker(
        spark, write_ranking_rows(Inputs(spark, data_dir), folder), folder
    )


def tune_ranker(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report cross-validated NDCG@10 per learning rate, leaf count and negative sampling rate; save the best model."""
    folder = resolve_output_folder(spark, out_dir)
    return jobs.tune_ranker(
        spark, write_ranking_rows(Inputs(spark, data_dir), folder), folder
    )


def backtest_retraining(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Retrain the retrieval model and re-ranker at successive cutoffs, and evaluate them on the following period."""
    return backtest.backtest_retraining(
        spark, table_path(data_dir, EVENT_LOG), resolve_output_folder(spark, out_dir)
    )


def lambda_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's LambdaRank gradient and Hessian at its retrieval score."""
    return lambdas.lambda_gradients(build_labelled_candidates(Inputs(spark, data_dir)))


def score_candidates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the labelled candidates with the saved ensemble and write the re-ranked lists."""
    folder = resolve_output_folder(spark, out_dir)
    labelled_dir = write_ranking_rows(Inputs(spark, data_dir), folder)
    return jobs.score_candidates(spark, labelled_dir, data_dir, join(folder, "scored"))


def recommend_from_saved_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each known user's top 10 recommendations using the saved retrieval model and re-ranker."""
    return jobs.recommend(
        spark,
        data_dir,
        data_dir,
        table_path(data_dir, EVENT_LOG),
        resolve_output_folder(spark, out_dir),
    )


def servable_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's re-ranked top 10, excluding already purchased and out-of-stock items."""
    inputs = Inputs(spark, data_dir)
    candidates = materialize(
        filter_servable(inputs.candidates, inputs.interactions, inputs.versions)
    )
    candidates = with_features(candidates, inputs.interactions)
    return top_per_user(with_gbm_score(candidates, inputs.ranker)).select(
        *PAIR_KEY, "rank", "gbm_score"
    )


def top_n_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 stored candidates by retrieval score, as served without a re-ranker."""
    return top_per_user(Inputs(spark, data_dir).candidates, "score")


def _export_examples(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    write_table(_score_candidates(Inputs(spark, data_dir)), join(folder, "scored"))
    return jobs.export_prompt_examples(
        spark, join(folder, "scored"), join(folder, "examples")
    )


def export_prompt_examples(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export prompt examples with five negatives per positive, and return them with their position."""
    return _export_examples(spark, data_dir, resolve_output_folder(spark, out_dir))


def example_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export prompt examples and read them back as raw JSON lines."""
    folder = resolve_output_folder(spark, out_dir)
    _export_examples(spark, data_dir, folder)
    return spark.read.text(join(folder, "examples")).withColumnRenamed("value", "line")


def candidate_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a prompt for every scored candidate, without sampling."""
    return examples.candidate_prompts(_score_candidates(Inputs(spark, data_dir)))


def retrieval_ndcg(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute retrieval NDCG@10 over users whose full candidate list is eligible for evaluation."""
    folder = resolve_output_folder(spark, out_dir)
    write_table(
        build_labelled_candidates(Inputs(spark, data_dir)), join(folder, "labelled")
    )
    return jobs.retrieval_ndcg(spark, join(folder, "labelled"), folder)


def reranker_ndcg(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the saved re-ranker's NDCG@10 over users whose top 10 is eligible for evaluation."""
    folder = resolve_output_folder(spark, out_dir)
    return jobs.reranker_ndcg(
        spark, write_ranking_rows(Inputs(spark, data_dir), folder), data_dir, folder
    )


def eligible_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users eligible for evaluation: at least ten candidates, with both positive and negative labels."""
    return ranking_metrics.eligible_users(
        build_labelled_candidates(Inputs(spark, data_dir))
    )


def ndcg_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved re-ranker's NDCG@10 per user, taking the ideal ranking from the full candidate list."""
    return ranking_metrics.ndcg_per_user(_score_candidates(Inputs(spark, data_dir)))


def early_stopping_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute NDCG@10 after each boosting round of the saved ensemble, until early stopping triggers."""
    inputs = Inputs(spark, data_dir)
    return replay.early_stopping_curve(
        build_ranking_rows(inputs.candidates, inputs.interactions), inputs.ranker
    )


def compare_rankers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare retrieval order, the re-ranker and a popularity baseline on the same users and metrics."""
    return ranking_metrics.compare_rankers(_score_candidates(Inputs(spark, data_dir)))


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature importance for the saved re-ranker by zeroing one feature at a time."""
    inputs = Inputs(spark, data_dir)
    return replay.feature_ablation(
        build_ranking_rows(inputs.candidates, inputs.interactions), inputs.ranker
    )


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure catalog coverage and exposure concentration of the top 10 lists, before and after re-ranking."""
    return ranking_metrics.catalog_coverage(_score_candidates(Inputs(spark, data_dir)))
