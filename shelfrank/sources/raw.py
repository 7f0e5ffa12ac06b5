"""Readers for the shop's raw data exports."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators.joins import union_all
from shelfrank.operators.splits import to_interactions
from shelfrank.schemas import CATEGORIES, EVENTS, PROPERTIES
from shelfrank.session import run_in_parallel
from shelfrank.sources.csv_files import read_csv
from shelfrank.sources.filesystem import join, list_entries
from shelfrank.sources.parquet import read_table

# Expected contents of a raw data folder. Each entry is a CSV file or a folder of CSV files.
EVENTS_FILE = "events.csv"
PROPERTY_FILES = "item_properties*.csv"
CATEGORY_FILE = "category_tree.csv"


def is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read the event log as Parquet if the path ends in ``.parquet``, otherwise as CSV."""
    return (
        read_table(spark, path, EVENTS)
        if is_parquet(path)
        else read_csv(spark, path, EVENTS)
    )


def read_interactions(spark: SparkSession, path: str) -> DataFrame:
    return to_interactions(read_events(spark, path))


def list_property_paths(spark: SparkSession, raw_dir: str) -> list[str]:
    paths = [entry.path for entry in list_entries(spark, join(raw_dir, PROPERTY_FILES))]
    if not paths:
        raise FileNotFoundError(f"{raw_dir} holds no {PROPERTY_FILES}")
    return paths


def read_property_files(
    spark: SparkSession, paths: Sequence[str], required: Sequence[str] = ()
) -> DataFrame:
    """Read and union several item property exports, parsing each with its own CSV header."""
    return union_all(
        run_in_parallel(
            spark,
            (partial(read_csv, spark, path, PROPERTIES, required) for path in paths),
        )
    )


def read_property_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an item property export as Parquet if the path ends in ``.parquet``, otherwise as CSV."""
    return (
        read_table(spark, path, PROPERTIES)
        if is_parquet(path)
        else read_csv(spark, path, PROPERTIES)
    )


def read_category_tree(spark: SparkSession, path: str) -> DataFrame:
    """Read the category tree, keeping any extra columns as strings."""
    return read_csv(spark, path, CATEGORIES, keep_others=True)
