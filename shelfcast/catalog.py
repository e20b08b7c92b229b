"""Discovery of the built-in queries and jobs by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfcast import plans, streaming


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``plans`` and ``streaming`` whose first parameters are ``(spark, source)``."""
    queries = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, func in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                has_query_signature = list(inspect.signature(func).parameters)[:2] == [
                    "spark",
                    "source",
                ]
                if (
                    has_query_signature
                    and func.__module__ == module_info.name
                    and not name.startswith("_")
                ):
                    queries[name] = func
    return queries
