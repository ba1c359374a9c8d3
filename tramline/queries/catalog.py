"""Registry of all predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tramline.queries import (
    matches,
    metrics,
    players,
    quality,
    questions,
    refreshes,
    search,
    summaries,
    tables,
)

_MODULES = (
    tables,
    refreshes,
    summaries,
    metrics,
    players,
    matches,
    quality,
    search,
    questions,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
