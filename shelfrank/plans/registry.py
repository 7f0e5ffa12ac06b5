"""Registry of all built-in queries, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from shelfrank.plans import (
    catalog,
    features,
    log,
    monitoring,
    ranking,
    retrieval,
    streams,
)


def _discover_queries(module: ModuleType) -> dict[str, Callable]:
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


QUERIES = {
    name: query
    for module in (log, catalog, retrieval, features, ranking, monitoring, streams)
    for name, query in _discover_queries(module).items()
}
