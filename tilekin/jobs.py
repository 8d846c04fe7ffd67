"""Registry of all jobs that run on a data directory, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tilekin.plans import (
    archives,
    catalog,
    comparisons,
    duplicates,
    embeddings,
    ground,
    index,
    lookups,
    maintenance,
    neighbours,
    pixels,
    search,
    tiles,
    tuning,
)
from tilekin.streaming import catalog as catalog_streams
from tilekin.streaming import imagery as imagery_streams
from tilekin.streaming import search as search_streams

_MODULES = (
    search,
    archives,
    tiles,
    pixels,
    catalog,
    comparisons,
    ground,
    index,
    lookups,
    tuning,
    embeddings,
    neighbours,
    duplicates,
    maintenance,
    imagery_streams,
    catalog_streams,
    search_streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
