"""Read Parquet ping files with schema drift.

With an explicit schema, Spark fills missing columns with nulls and fails on codes stored as integers, so the files
are first validated on the executors. Each column gets a sentinel default that never occurs in real pings, and the
scan filters on that value: valid files are skipped using footer statistics, while files missing the column match.
"""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Default value for a missing column, by data type. Any value that never occurs in real data works.
_MISSING_COLUMN_SENTINELS = {
    "string": "'\U0010ffff absent'",
    "bigint": "-8765432109876543210L",
    "date": "DATE '9876-05-04'",
    "timestamp": "TIMESTAMP '9876-05-04 03:02:01Z'",
}
_PARTITION_COLUMNS = ("year", "month", "day")


class PingFiles(NamedTuple):
    """A read result: ``rows`` holds the data and ``lacking`` maps each missing column to one affected file.

    A job that uses a missing column fails when it reads an affected file. Other jobs run normally.
    """

    rows: DataFrame
    lacking: dict[str, str]


def _with_defaults(schema: StructType, columns: Collection[str]) -> StructType:
    def add_default(field: StructField) -> StructField:
        return StructField(
            field.name,
            field.dataType,
            True,
            {
                "EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[
                    field.dataType.simpleString()
                ]
            },
        )

    return StructType(
        [add_default(field) if field.name in columns else field for field in schema]
    )


def _read_compatible_files(
    spark: SparkSession, schema: StructType, paths: Sequence[str], base_path: str | None
) -> PingFiles:
    def read_with_defaults(columns: Collection[str]) -> DataFrame:
        reader = spark.read.option("basePath", base_path) if base_path else spark.read
        return reader.schema(_with_defaults(schema, columns)).parquet(*paths)

    data_fields = [field for field in schema if field.name not in _PARTITION_COLUMNS]
    is_missing = {
        field.name: f"{field.name} = {_MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]}"
        for field in data_fields
    }
    missing_cols = {}
    if paths:
        first_rows_df = read_with_defaults(is_missing).filter(
            f"({' OR '.join(is_missing.values())}) AND _metadata.row_index = 0"
        )
        for file_path, *flags in first_rows_df.selectExpr(
            "_metadata.file_path", *is_missing.values()
        ).collect():
            missing_cols |= {
                name: file_path for name, flag in zip(is_missing, flags) if flag
            }
    df = read_with_defaults(missing_cols)
    for name, file_path in missing_cols.items():
        error_expr = F.raise_error(f"The column {name} is missing from {file_path}")
        df = df.withColumn(
            name, F.when(F.expr(is_missing[name]), error_expr).otherwise(F.col(name))
        )
    return PingFiles(df, missing_cols)


def _group_by_integer_columns(
    spark: SparkSession, schema: StructType, paths: Sequence[str]
) -> Iterator[tuple[frozenset[str], Sequence[str]]]:
    """Yield groups of paths with the same integer columns, bisecting recursively when schemas cannot be merged."""
    try:
        merged_schema = spark.read.parquet(
            *paths, mergeSchema=True, recursiveFileLookup=True
        ).schema
    except (PySparkException, Py4JJavaError):
        if len(paths) == 1:
            paths = sorted(
                map(unquote, spark.read.schema(schema).parquet(*paths).inputFiles())
            )
            if len(paths) == 1:
                raise
        for half in filter(None, (paths[: len(paths) // 2], paths[len(paths) // 2 :])):
            yield from _group_by_integer_columns(spark, schema, half)
    else:
        yield frozenset(
            field.name.lower()
            for field in merged_schema
            if isinstance(field.dataType, IntegralType)
        ), paths


def read_ping_files(
    spark: SparkSession, schema: str, paths: Sequence[str], base_path: str | None
) -> PingFiles:
    """Read ``paths`` under the table root ``base_path`` with ``schema``, casting integer codes to unpadded strings."""
    expected_schema = StructType.fromDDL(schema)
    try:
        return _read_compatible_files(spark, expected_schema, paths, base_path)
    except (PySparkException, Py4JJavaError) as error:
        if "PARQUET_COLUMN_DATA_TYPE_MISMATCH" not in str(error):
            raise

    string_cols = {
        field.name for field in expected_schema if field.dataType == StringType()
    }.difference(_PARTITION_COLUMNS)
    path_groups = defaultdict(list)
    dfs = []
    missing_cols = {}
    for int_cols, group_paths in _group_by_integer_columns(
        spark, expected_schema, paths
    ):
        path_groups[int_cols & string_cols] += group_paths
    for int_cols, group_paths in path_groups.items():
        read_schema = StructType(
            [
                StructField(field.name, LongType()) if field.name in int_cols else field
                for field in expected_schema
            ]
        )
        result = _read_compatible_files(spark, read_schema, group_paths, base_path)
        dfs.append(
            result.rows.withColumns(
                {name: F.col(name).cast("string") for name in int_cols}
            )
        )
        missing_cols |= result.lacking
    return PingFiles(functools.reduce(DataFrame.unionByName, dfs), missing_cols)
