"""Registry for looking up reports and their SQL queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pingtrail.queries import (
    behaviour,
    contacts,
    counts,
    graphs,
    homes,
    intake,
    models,
    streams,
    travel,
    visits,
)
from pingtrail.sources.dataset import DataFolder

Report = Callable[[SparkSession, DataFolder], DataFrame]

REPORTS: dict[str, Report] = {
    name: function
    for module in (
        intake,
        homes,
        counts,
        travel,
        visits,
        contacts,
        behaviour,
        graphs,
        models,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def sql_for(name: str) -> str | None:
    """Return the equivalent DuckDB query for a report, or None if it has none."""
    return getattr(inspect.getmodule(REPORTS[name]), f"{name.upper()}_SQL", None)
