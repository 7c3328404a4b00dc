"""Manually maintained CSV lookup tables: the study area allowlist and the tract-to-cluster mapping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingtrail.sources.csv_files import csv_reader, write_single_csv

TRACT_HEADER = "CVEGEO"
CLUSTER_HEADER = "cluster_label"


def read_lookup(spark: SparkSession, path: str, headers: Sequence[str]) -> DataFrame:
    """Read only the given columns of a lookup CSV, as strings. Header matching is case-insensitive."""
    lookup_df = csv_reader(spark).csv(path)
    file_headers = [header.strip().lower() for header in lookup_df.columns]
    if missing_headers := [
        header for header in headers if header.lower() not in file_headers
    ]:
        raise ValueError(f"{path} has no column {', '.join(missing_headers)}")
    # Select by position, because headers may contain characters that are invalid in column names.
    lookup_df = lookup_df.toDF(
        *(f"field_{position}" for position in range(len(file_headers)))
    )
    return lookup_df.select(
        [
            F.col(f"field_{file_headers.index(header.lower())}").alias(header)
            for header in headers
        ]
    )


def write_lookup(lookup_df: DataFrame, path: str) -> None:
    """Write a DataFrame that includes a ``cvegeo`` column to a single CSV file, sorted by tract."""
    write_single_csv(
        lookup_df.withColumnRenamed("cvegeo", TRACT_HEADER), path, [TRACT_HEADER]
    )


def read_allowlist(spark: SparkSession, path: str) -> DataFrame:
    """Read an allowlist as a single ``cvegeo`` column."""
    return read_lookup(spark, path, [TRACT_HEADER]).toDF("cvegeo")


def read_cluster_map(
    spark: SparkSession, path: str, label_header: str = CLUSTER_HEADER
) -> DataFrame:
    """Read a cluster mapping as ``cvegeo, cluster_label``, taking labels from the ``label_header`` column."""
    return read_lookup(spark, path, [TRACT_HEADER, label_header]).toDF(
        "cvegeo", "cluster_label"
    )
