"""Command-line interface: ``python -m shelfrank job NAME ...`` and ``python -m shelfrank query NAME ...``.

Each command's options are generated from its function signature, which keeps the two in sync.
"""

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Sequence
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from shelfrank.jobs import (
    backtest,
    features,
    ingestion,
    preparation,
    ranking,
    retraining,
    retrieval,
    updates,
)
from shelfrank.plans.registry import QUERIES
from shelfrank.session import create_session
from shelfrank.sources.parquet import write_table
from shelfrank.streaming import jobs as streams

JOBS = (
    retraining.retrain_end_to_end,
    preparation.prepare_data,
    preparation.split_events,
    preparation.wide_item_table,
    ingestion.ingest_event_files,
    retrieval.train_two_tower,
    retrieval.resume_two_tower,
    retrieval.select_checkpoint,
    retrieval.evaluate_recall,
    retrieval.build_candidates,
    retrieval.covisit_candidates,
    retrieval.export_item_vectors,
    retrieval.cluster_items,
    retrieval.train_factor_baseline,
    features.user_stats,
    features.item_stats,
    features.merge_features,
    features.build_labels,
    features.holdout_users,
    features.chunk_candidates,
    ranking.train_lambdarank,
    ranking.extend_ranker,
    ranking.tune_ranker,
    ranking.train_pointwise_ranker,
    ranking.score_candidates,
    ranking.retrieval_ndcg,
    ranking.reranker_ndcg,
    ranking.export_prompt_examples,
    ranking.recommend,
    backtest.backtest_retraining,
    updates.upsert_item_properties,
    updates.count_item_events,
    updates.merge_item_stats,
    updates.extend_id_encoders,
    updates.import_candidates,
    updates.refresh_candidates,
    streams.stream_event_files,
    streams.stream_user_stats,
    streams.stream_item_windows,
    streams.stream_latest_properties,
    streams.stream_candidate_labels,
    streams.stream_rerank,
    streams.stream_daily_hit_rate,
)


def _get_job_parameters(function: Callable) -> list[inspect.Parameter]:
    """Return the function's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(function).parameters.values())[1:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, hint: Any, default: Any
) -> None:
    options: dict[str, Any] = {
        "dest": name,
        "required": default is inspect.Parameter.empty,
    }
    if not options["required"]:
        options |= {"default": default, "help": f"default: {default}"}
    if hint is bool:
        options["action"] = "store_true"
    else:
        options |= {
            "type": (get_args(hint) or [hint])[0],
            "nargs": "+" if get_origin(hint) is Sequence else None,
        }
    parser.add_argument("--" + name.replace("_", "-"), **options)


def add_command(subparsers: Any, function: Callable) -> None:
    description = inspect.getdoc(function)
    summary = description.splitlines()[0].replace("%", "%%")
    parser = subparsers.add_parser(
        function.__name__, help=summary, description=description
    )
    parser.set_defaults(function=function)
    for parameter in _get_job_parameters(function):
        if dataclasses.is_dataclass(parameter.default):
            for field in dataclasses.fields(parameter.default):
                _add_option(
                    parser, f"{parameter.name}.{field.name}", field.type, field.default
                )
        else:
            _add_option(parser, parameter.name, parameter.annotation, parameter.default)
    parser.add_argument(
        "--show", type=int, metavar="N", help="print the first N rows of the result"
    )
    parser.add_argument(
        "--save-result", metavar="PATH", help="also write the result as a Parquet table"
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfrank", description="Offline recommendation jobs on Spark."
    )
    groups = parser.add_subparsers(required=True)
    for group, summary, functions in (
        ("job", "run a job on inputs given by path", JOBS),
        (
            "query",
            "run a ready-made query on a folder of input tables",
            QUERIES.values(),
        ),
    ):
        subparsers = groups.add_parser(group, help=summary).add_subparsers(
            required=True, metavar="NAME"
        )
        for function in functions:
            add_command(subparsers, function)
    return parser


def _resolve_argument(parameter: inspect.Parameter, args: dict[str, Any]) -> Any:
    if not dataclasses.is_dataclass(parameter.default):
        return args[parameter.name]
    names = (field.name for field in dataclasses.fields(parameter.default))
    return dataclasses.replace(
        parameter.default, **{name: args[f"{parameter.name}.{name}"] for name in names}
    )


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    args = (parser or build_parser()).parse_args(argv)
    kwargs = {
        param.name: _resolve_argument(param, vars(args))
        for param in _get_job_parameters(args.function)
    }
    result = args.function(create_session(), **kwargs)
    if isinstance(result, DataFrame):
        if args.save_result:
            result = write_table(result, args.save_result)
        if args.show:
            result.show(args.show, truncate=60)
