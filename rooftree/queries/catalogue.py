"""Look up the predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rooftree.queries import (
    enrichment,
    files,
    merging,
    modelling,
    prices,
    profiles,
    samples,
    streams,
    texts,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    files,
    enrichment,
    merging,
    profiles,
    prices,
    modelling,
    texts,
    streams,
    samples,
)


def get_all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and not name.startswith("_")
    }


def get_query_sql(query: Query) -> str | None:
    """Return the query's reference SQL, or ``None`` if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
