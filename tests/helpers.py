"""Assertions and test doubles shared across test modules."""

import math
import re
from collections import Counter, defaultdict
from functools import wraps
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id


def connect_duckdb(folder: str | Path):
    """Open a DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
    return connection


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(sorted(value.items()))
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _contains_float(value) -> bool:
    return isinstance(value, float) or (
        isinstance(value, tuple) and any(map(_contains_float, value))
    )


def _sort_key(row: tuple):
    return [repr(value) for value in row if not _contains_float(value)], repr(row)


def _is_close(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows_equal(actual, expected) -> None:
    """Assert that both inputs contain the same rows, ignoring order and comparing floats within a tolerance."""
    actual, expected = (
        sorted(
            map(
                _normalize_value,
                rows.collect() if isinstance(rows, DataFrame) else rows,
            ),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    differences = [
        pair for pair in zip(actual, expected, strict=False) if not _is_close(*pair)
    ]
    assert (
        not differences
    ), f"{len(differences)} rows differ; (actual, expected): {str(differences[:2])[:1500]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual_df: DataFrame, sql: str, folder: str | Path) -> None:
    expected = connect_duckdb(folder).sql(sql)
    assert actual_df.columns == list(expected.columns)
    assert_rows_equal(actual_df, expected.fetchall())


def max_partition_size(rows: DataFrame) -> int:
    return max(
        Counter(
            row[0] for row in rows.select(spark_partition_id(), "*").collect()
        ).values()
    )


def shuffled_columns(rows: DataFrame) -> set[str]:
    """Return the names of all columns shuffled in the physical plan."""
    plan = rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted"
    )
    return set(
        re.findall(r"(\w+)#", " ".join(re.findall(r"\) Exchange\s*\nInput (.*)", plan)))
    )


def get_shuffle_ids_on_disk(spark) -> set[int]:
    """Return the IDs of the shuffles that have files on disk in a local session."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        int(path.name.split("_")[1])
        for folder in local_dirs
        for path in Path(folder).glob("*/shuffle_*.data")
    }


def read_user_partitioned_files(folder: str | Path) -> list[list[dict]]:
    """Recursively read each Parquet file's rows, asserting Snappy compression and that no user spans files."""
    files = [pq.ParquetFile(path) for path in Path(folder).rglob("part-*.parquet")]
    assert all(
        file.metadata.row_group(0).column(0).compression == "SNAPPY"
        for file in files
        if file.num_row_groups
    )
    rows_per_file = [file.read().to_pylist() for file in files]
    user_ids = [
        user_id
        for rows in rows_per_file
        for user_id in {row["user_id"] for row in rows}
    ]
    assert user_ids and len(user_ids) == len(set(user_ids))
    return rows_per_file


def mean_ndcg(rows, score_col: str, k: int = 10, count_all: bool = False) -> float:
    """Compute mean NDCG@k of collected rows. Users with no positive label are skipped, or score 1 if ``count_all``."""
    labels_by_user, ndcgs = defaultdict(list), []
    for row in sorted(rows, key=lambda row: (-row[score_col], row["item_id"])):
        labels_by_user[row["user_id"]].append(row["label"])
    for labels in filter(any, labels_by_user.values()):
        dcg, ideal_dcg = (
            sum(
                label / math.log2(rank + 2)
                for rank, label in enumerate(ranked_labels[:k])
            )
            for ranked_labels in (labels, sorted(labels, reverse=True))
        )
        ndcgs.append(dcg / ideal_dcg)
    ndcgs += [1] * (len(labels_by_user) - len(ndcgs)) * count_all
    return sum(ndcgs) / len(ndcgs)


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def inject_failure(
    monkeypatch, target, name: str, should_fail=lambda *args: True
) -> None:
    """Patch a function to raise ``Stopped`` instead of running whenever ``should_fail(*args)`` is true."""
    original = getattr(target, name)

    @wraps(original)
    def wrapper(*args, **kwargs):
        if should_fail(*args):
            raise Stopped(name)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)
