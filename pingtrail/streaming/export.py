"""Export streaming job results as plain Parquet for downstream tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pingtrail.sources.days import ALL_DATES, Days
from pingtrail.sources.filesystem import Folder
from pingtrail.streaming.contacts import LIVE_CONTACTS
from pingtrail.streaming.jobs import LIVE_COUNTS, LIVE_EDGES, LIVE_HOMES, LIVE_OCCUPANCY
from pingtrail.streaming.sessions import SESSIONS, read_sessions

_READERS = {
    table.name: table.read
    for table in (LIVE_HOMES, LIVE_COUNTS, LIVE_EDGES, LIVE_OCCUPANCY, LIVE_CONTACTS)
}
_READERS[SESSIONS] = read_sessions


def read_live(spark: SparkSession, stream: str, days: Days = ALL_DATES) -> DataFrame:
    """Read the current result of the streaming job whose output directory is ``stream``."""
    for table_name, read_table in _READERS.items():
        if Folder(spark, stream).has(table_name):
            return read_table(spark, stream, days)
    raise FileNotFoundError(f"{stream} holds no live table")


def export_live(
    spark: SparkSession, stream: str, output: str, days: Days = ALL_DATES
) -> None:
    """Write a snapshot of a streaming job's result as a plain Parquet table. The job may still be running."""
    read_live(spark, stream, days).write.parquet(output)
