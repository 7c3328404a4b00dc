"""Geographic keys for assigning pings to zones.

Codes are strings and are never trimmed or case-folded, so a mistyped code stays visible as a separate zone.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

STATE_WIDTH = 2
MUNICIPALITY_WIDTH = 3
FULL_KEY_WIDTH = STATE_WIDTH + MUNICIPALITY_WIDTH


@dataclass(frozen=True)
class Zoning:
    """A geographic key definition: its output column, required ping columns, and the expression that derives it."""

    column: str
    needs: tuple[str, ...]
    code: Callable[[], Column]


TRACT = Zoning("cvegeo", ("cvegeo",), lambda: F.col("cvegeo"))

# 09002: the raw state code, followed by the municipality code zero-padded or truncated to three characters.
MUNICIPALITY = Zoning(
    "cve_mun_full",
    ("cve_ent", "cve_mun"),
    lambda: F.concat("cve_ent", F.lpad("cve_mun", MUNICIPALITY_WIDTH, "0")),
)

# 09_002: both raw codes, joined by an underscore. The origin-destination files use this format.
UNDERSCORE_MUNICIPALITY = Zoning(
    "municipio",
    ("cve_ent", "cve_mun"),
    lambda: F.concat("cve_ent", F.lit("_"), "cve_mun"),
)

# 002: municipalities with the same number in different states collide. Only for comparison with legacy series.
BARE_MUNICIPALITY = Zoning("cve_mun", ("cve_mun",), lambda: F.col("cve_mun"))


def normalize_municipality_key(key: Column) -> Column:
    """Zero-pad or truncate a key to five characters, restoring leading zeros dropped by spreadsheets."""
    return F.lpad(key.cast("string"), FULL_KEY_WIDTH, "0")


def municipality_of_tract(tract: Column) -> Column:
    """Extract the five-character municipality key from the start of a tract code."""
    return F.substring(tract, 1, FULL_KEY_WIDTH)


def state_of_municipality(key: Column) -> Column:
    """Extract the raw state code from a ``MUNICIPALITY`` key."""
    return F.left(key, F.length(key) - MUNICIPALITY_WIDTH)
