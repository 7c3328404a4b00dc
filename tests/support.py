"""Test helpers for building small inputs and comparing results."""

import calendar
import math
from datetime import date
from pathlib import Path

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pingtrail.sources.pings import PING_SCHEMA, write_pings

DAY1, DAY2, DAY3, DAY4 = (date(2020, 3, day) for day in (15, 16, 17, 18))

# Sample tract codes. X and Y share a state; X and Z share a municipality number.
X = "0900200010010"
Y = "090030001002A"
Z = "1500200010034"


def midnight_epoch(day):
    return calendar.timegm(day.timetuple())


def make_ping(caid, time_of_day, tract, day=DAY1):
    """Build a ping row at ``time_of_day`` (``hh:mm`` or seconds after midnight). A None tract makes all codes null."""
    if isinstance(time_of_day, str):
        hours, minutes = time_of_day.split(":")
        time_of_day = int(hours) * 3600 + int(minutes) * 60
    return (
        caid,
        midnight_epoch(day) + time_of_day,
        tract and tract[:2],
        tract and tract[2:5],
        tract,
        day,
    )


def make_device_pings(caid, *stops, day=DAY1):
    """Build ping rows for one device from ``(time_of_day, tract)`` pairs."""
    return [make_ping(caid, time_of_day, tract, day) for time_of_day, tract in stops]


def make_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark, rows, schema=PING_SCHEMA):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def day_folders(spark, rows, path):
    write_pings(make_df(spark, rows).coalesce(1), str(path))
    return str(path)


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as tuples in a deterministic order, nulls last."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows):
    def sort_key(row):
        exact_values = [
            (value is None, value)
            for value in row
            if not isinstance(value, float) and value is not None
        ]
        return (
            [value is None for value in row],
            exact_values,
            [value for value in row if isinstance(value, float)],
        )

    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected):
    """Assert that two collections of rows match, ignoring row order and floating-point rounding error."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _values_match(got, wanted):
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return got == wanted


def get_file_mtimes(path):
    """Map each non-hidden file under ``path`` to its modification time, so tests can detect rewrites."""
    visible_files = (file for file in Path(path).rglob("[!._]*") if file.is_file())
    return {
        str(file.relative_to(path)): file.stat().st_mtime_ns for file in visible_files
    }
