"""SparkSession setup for command-line jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs and micro-batches reuse more stages than the default 100-entry codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str = "pingtrail", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Results do not depend on its configuration, including the time zone."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULTS, **(conf or {})})
        .getOrCreate()
    )
