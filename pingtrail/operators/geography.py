"""Coordinates and distances derived from the municipality catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingtrail.operators.skew import broadcast_if_small


def get_municipality_centres(municipalities: DataFrame) -> DataFrame:
    """Return municipalities with known centre coordinates as ``zone, x_km, y_km, population``."""
    with_coordinates = municipalities.dropna(subset=["x_km", "y_km"])
    return with_coordinates.select(
        F.col("cve_mun_full").alias("zone"), "x_km", "y_km", "population"
    )


def with_distance(edges: DataFrame, centres: DataFrame) -> DataFrame:
    """Add the distance ``km`` from ``origen`` to ``destino``, and their ``centres`` rows as ``start`` and ``end``.

    Edges with an endpoint missing from ``centres`` are dropped.
    """
    centres = broadcast_if_small(centres)
    for join_key, struct_col in (("origen", "start"), ("destino", "end")):
        edges = edges.join(
            centres.select(
                F.col("zone").alias(join_key), F.struct("*").alias(struct_col)
            ),
            join_key,
        )
    dx, dy = (
        F.col(f"end.{axis}") - F.col(f"start.{axis}") for axis in ("x_km", "y_km")
    )
    return edges.withColumn("km", F.sqrt(dx * dx + dy * dy))
