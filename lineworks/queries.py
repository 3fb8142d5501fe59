"""Discovery of the `query_*` functions, each of which runs one report or job on a directory of Parquet tables."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lineworks import jobs, models, plans, streaming

_QUERY_PREFIX = "query_"


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by function name without the `query_` prefix."""
    modules = [
        importlib.import_module(module.name)
        for package in (plans, jobs, models, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return {
        name.removeprefix(_QUERY_PREFIX): function
        for module in modules
        for name, function in vars(module).items()
        if name.startswith(_QUERY_PREFIX)
    }
