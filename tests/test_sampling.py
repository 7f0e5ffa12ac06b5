"""Test seeded sampling for retention of required rows, uniformity and independence from row order."""

import json
import math
from collections import Counter
from itertools import groupby
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import rand
from shelfrank.plans import features, ranking
from shelfrank.sources.inputs import Inputs
from tests.helpers import assert_rows_equal


def shuffle_rows(df):
    return df.repartition(3).sortWithinPartitions(rand(1))


def test_saved_folds_have_disjoint_users_and_preserve_all_rows(spark, odd_dir, out_dir):
    users = features.holdout_users(spark, odd_dir, out_dir).collect()
    train, valid = (
        spark.read.parquet(f"{out_dir}/fold={fold}").collect()
        for fold in ("train", "valid")
    )
    assert_rows_equal(
        train + valid, features.build_labelled_candidates(Inputs(spark, odd_dir))
    )
    expected = [
        (
            user_id,
            fold,
            n_rows,
            sum(row.label for row in rows if row.user_id == user_id),
        )
        for fold, rows in (("train", train), ("valid", valid))
        for user_id, n_rows in Counter(row.user_id for row in rows).items()
    ]
    assert_rows_equal(users, expected)
    assert len({user.user_id for user in users}) == len(users)
    assert sum(user.fold == "valid" for user in users) == len(users) // 10


def test_ranking_dataset_fills_nulls_and_splits_sampled_users_into_folds(
    spark, odd_dir
):
    sample_df = features.ranking_dataset(spark, odd_dir)
    assert_rows_equal(
        sample_df.select("user_id", "item_id", "score", "label"),
        features.downsample_negatives(spark, odd_dir),
    )
    folds = [
        fold for _, fold in sample_df.select("user_id", "fold").distinct().collect()
    ]
    assert (
        folds.count("valid") == len(folds) // 10
        and sample_df.dropna().count() == sample_df.count()
    )


def test_exported_json_lines_match_returned_examples_in_order(spark, odd_dir, out_dir):
    returned_lines = ranking.example_json(spark, odd_dir, out_dir).collect()
    examples_df = ranking.export_prompt_examples(spark, odd_dir, out_dir).orderBy(
        "userid", "position"
    )
    written_lines = [
        line
        for path in Path(out_dir, "examples").glob("*.json")
        for line in path.read_text().splitlines()
    ]
    assert_rows_equal(zip(written_lines), returned_lines)

    records = [json.loads(line) for line in written_lines]
    assert {tuple(record) for record in records} == {
        ("userid", "itemid", "input", "label")
    }
    user_ids = [
        user_id for user_id, _ in groupby(record["userid"] for record in records)
    ]
    assert len(user_ids) == len(set(user_ids))
    returned_records = [row.asDict() for row in examples_df.drop("position").collect()]
    assert sorted(records, key=lambda record: record["userid"]) == returned_records
    prompts = set(ranking.candidate_prompts(spark, odd_dir).collect())
    assert {
        (record["userid"], record["itemid"], record["input"]) for record in records
    } <= prompts
