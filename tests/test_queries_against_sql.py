"""Compare every query that can be expressed in SQL against its reference SQL in DuckDB."""

import importlib
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfrank.plans.registry import QUERIES
from tests.helpers import assert_matches_sql


def get_reference_sql(name):
    return getattr(
        importlib.import_module(f"{QUERIES[name].__module__}_sql"),
        f"{name.upper()}_SQL",
        None,
    )


@pytest.fixture(scope="module")
def empty_dir(odd_dir, tmp_path_factory):
    """Write an empty copy of every input table, except the saved tree ensemble, which keeps its rows."""
    folder = tmp_path_factory.mktemp("empty")
    for path in Path(odd_dir).glob("*.parquet"):
        arrow_table = pq.read_table(path)
        pq.write_table(
            arrow_table if path.stem == "ranker_nodes" else arrow_table[:0],
            folder / path.name,
        )
    return str(folder)


@pytest.fixture(scope="module", params=["small_dir", "odd_dir", "empty_dir"])
def comparisons(request, spark, as_if_large):
    """Run the selected comparisons concurrently, since each spends most of its time waiting on small Spark jobs."""
    folder = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    query_names = [
        case["name"] for case in cases if case["comparisons"] == request.param
    ]

    def compare(name):
        assert_matches_sql(
            QUERIES[name](spark, folder), get_reference_sql(name), folder
        )

    with (
        as_if_large() if request.param == "odd_dir" else nullcontext()
    ), ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(compare, name) for name in query_names}


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
