"""Parquet tables partitioned by date or by month."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pingtrail.functions.clock import date_from_parts
from pingtrail.sources.days import Days
from pingtrail.sources.filesystem import Folder, generate_unique_name

# Device IDs account for most of a table's size, and Snappy, Spark's default codec, does not compress them.
CODEC = "zstd"

_MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 32


@dataclass(frozen=True)
class PartitionLayout:
    """A partition scheme: ``folder`` is the path's date format and ``holding`` builds a partition filter for dates."""

    folder: str
    holding: Callable[[Sequence[date]], Column]

    @property
    def columns(self) -> list[str]:
        """The partition columns."""
        return [level.partition("=")[0] for level in self.folder.split("/")]

    def date_of(self, partition: str) -> date | None:
        """Parse a partition path, zero-padded or not, into its date or month start. Return None if it is invalid."""
        try:
            return datetime.strptime(partition, self.folder).date()
        except ValueError:
            return None

    def partitions(self, table_dir: Folder) -> dict[str, date]:
        """Map each of a table's partition paths to its date."""
        partitions = table_dir.glob("/".join(f"{column}=*" for column in self.columns))
        return {
            partition: day
            for partition in partitions
            if (day := self.date_of(partition))
        }


def _month_partition_filter(dates: Sequence[date]) -> Column:
    return F.concat("year", "month").isin(sorted({f"{day:%Y%m}" for day in dates}))


BY_DATE = PartitionLayout(
    "obs_date=%Y-%m-%d", lambda dates: Days.of(dates).include(F.col("obs_date"))
)
BY_DAY = PartitionLayout(
    "year=%Y/month=%m/day=%d", lambda dates: Days.of(dates).include(date_from_parts())
)
BY_MONTH = PartitionLayout("year=%Y/month=%m", _month_partition_filter)


def with_concurrent_writers(df: DataFrame) -> DataFrame:
    """Return ``df`` with concurrent output writers enabled, so a partitioned write avoids sorting and spilling.

    Each task keeps one file open per partition; beyond a month of daily partitions Spark falls back to sorting.
    The config is set on a copy of the session, since changing it during another thread's write would break that write.
    """
    spark = df.sparkSession
    view_name = "rows_" + generate_unique_name().replace("-", "_")
    write_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if write_session.conf.isModifiable(key) or not key.startswith("spark."):
            write_session.conf.set(key, value)
    write_session.conf.set(
        _MAX_OPEN_FILES_SETTING,
        max(_MAX_OPEN_FILES, int(spark.conf.get(_MAX_OPEN_FILES_SETTING))),
    )
    df.createGlobalTempView(view_name)
    try:
        return write_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def column_names(schema: str) -> list[str]:
    """Return the column names of a DDL schema string."""
    return StructType.fromDDL(schema).fieldNames()


@dataclass(frozen=True)
class ParquetTable:
    """The schema and partition layout of a Parquet table.

    ``rebalance`` shuffles rows before writing, which splits large partitions across tasks and avoids
    writing many tiny files for small ones.
    """

    schema: str
    layout: PartitionLayout = BY_DATE
    rebalance: bool = True

    def write(self, df: DataFrame, path: str, dates: Iterable[date] = ()) -> None:
        """Overwrite only the partitions present in ``df``, archiving their previous versions.

        ``dates`` lists the dates that were processed. Any of their partitions that no longer has rows is emptied,
        so a rerun leaves no stale data.
        """
        table_dir = Folder(df.sparkSession, path)
        partition_cols = self.layout.columns
        processed_partitions = (
            {day.strftime(self.layout.folder) for day in dates}
            if table_dir.has()
            else set()
        )
        output_df = df.select(column_names(self.schema))
        writer = (
            output_df.hint("rebalance", *partition_cols)
            if self.rebalance
            else output_df
        ).write
        with table_dir.replacing_partitions(len(partition_cols)) as staging_dir:
            writer.parquet(
                table_dir / staging_dir, partitionBy=partition_cols, compression=CODEC
            )
            for partition in processed_partitions:
                if table_dir.holds_data(partition) and not table_dir.has(
                    f"{staging_dir}/{partition}"
                ):
                    output_df.drop(*partition_cols).limit(0).write.parquet(
                        table_dir / f"{staging_dir}/{partition}"
                    )

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table. The explicit schema preserves zero padding in partition values."""
        return (
            spark.read.schema(self.schema)
            .parquet(path)
            .select(column_names(self.schema))
        )

    def publish(self, df: DataFrame, path: str, dates: Sequence[date]) -> DataFrame:
        """Write ``df``, then read back the partitions for ``dates``."""
        self.write(df, path, dates)
        return self.read(df.sparkSession, path).filter(self.layout.holding(dates))

    def dates(self, spark: SparkSession, path: str) -> list[date]:
        """Return the sorted partition dates, using the first of the month for monthly partitions."""
        return sorted(set(self.layout.partitions(Folder(spark, path)).values()))

    def withdraw(self, spark: SparkSession, path: str, days: Days) -> None:
        """Archive the partitions for ``days``. Used when a rerun no longer has input for those dates."""
        table_dir = Folder(spark, path)
        for partition, day in self.layout.partitions(table_dir).items():
            if day in days:
                table_dir.retire(partition)
