"""Test the end-to-end pipeline, the backtest and the CLI."""

from dataclasses import replace
from pathlib import Path

import pytest

from shelfrank import cli
from shelfrank.jobs import features
from shelfrank.operators.labels import positive_pairs
from shelfrank.sources.parquet import table_path


def test_cli_runs_jobs_and_queries(spark, odd_dir, out_dir, capsys):
    cli.main(
        [
            "job",
            "build_candidates",
            "--model-dir",
            odd_dir,
            "--out-dir",
            out_dir,
            "--k",
            "2",
        ]
    )
    assert {row.rank for row in spark.read.parquet(out_dir).collect()} == {1, 2}
    cli.main(
        [
            "query",
            "split_sizes",
            "--data-dir",
            odd_dir,
            "--show",
            "3",
            "--save-result",
            out_dir,
        ]
    )
    assert "valid" in capsys.readouterr().out and list(Path(out_dir).glob("*.parquet"))


def test_cli_parses_config_fields_and_list_options():
    command = "job tune_ranker --labelled-dir a --out-dir b --leaf-counts 3 7 --ranker.learning-rate 0.5"
    args = vars(cli.build_parser().parse_args(command.split()))
    assert (
        args["leaf_counts"],
        args["ranker.learning_rate"],
        args["ranker.max_leaves"],
    ) == ([3, 7], 0.5, 63)
