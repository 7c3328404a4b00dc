"""Aggregate and window expressions with deterministic tie-breaking."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def earliest_ping(code_col: str, among: Column | None = None) -> Column:
    """Aggregate to the earliest ping, as a struct with ``utc_timestamp`` and ``code``.

    Timestamp ties are broken by the smallest code, nulls last. ``among`` is an optional filter condition.
    """
    ping = F.struct(
        "utc_timestamp",
        F.isnull(code_col).alias("unlocated"),
        F.col(code_col).alias("code"),
    )
    return F.min(ping if among is None else F.when(among, ping))


def highest_scoring(value_col: str, score: Column) -> Column:
    """Aggregate to the ``value_col`` value with the highest non-null ``score``, breaking ties by smallest value."""
    candidate = F.struct((-score).alias("rank"), F.col(value_col).alias("value"))
    return F.min(F.when(score.isNotNull(), candidate))["value"]


def share_of_group_total(amount_col: str, *keys: str) -> Column:
    """Divide ``amount_col`` by its total within each ``keys`` group, returning null if the total is 0.

    Uses a window function, so it is intended for tables already aggregated to zone level.
    """
    return F.try_divide(
        F.col(amount_col), F.sum(amount_col).over(Window.partitionBy(*keys))
    )
