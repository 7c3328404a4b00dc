"""Streaming state from earlier micro-batches, laid out so that a new batch reads only the data it affects."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pingtrail.functions.clock import DAY, local_hour_to_timestamp
from pingtrail.operators.skew import join_lookup
from pingtrail.sources.filesystem import Folder
from pingtrail.sources.parquet_tables import BY_DATE, CODEC, column_names
from pingtrail.sources.scratch import materialize

SLICE_SECONDS = 900
DEVICE_BUCKETS = 1024


def time_slice(timestamp_col: str = "utc_timestamp") -> Column:
    """Return the ID of the 15-minute slice within ``obs_date``, with one overflow slice on each side of the day."""
    overflow_index = DAY // SLICE_SECONDS + 1
    slice_index = (
        F.floor(
            (F.col(timestamp_col).cast("double") - local_hour_to_timestamp(0))
            / SLICE_SECONDS
        )
        + 1
    )
    return F.unix_date("obs_date") * (overflow_index + 1) + F.least(
        F.greatest(slice_index, F.lit(0)), F.lit(overflow_index)
    )


def device_bucket() -> Column:
    """Hash the device ID into one of ``DEVICE_BUCKETS`` buckets."""
    return F.pmod(F.xxhash64("caid"), F.lit(DEVICE_BUCKETS))


class BatchLog:
    """A Parquet table partitioned by date and batch, with files sorted by bucket ID (the ``shelf`` column).

    The bucket is a ``time_slice`` or a ``device_bucket``. Lookups filter on bucket IDs, so predicate pushdown skips
    the Parquet pages of other buckets. Writes are idempotent: a retried batch overwrites its own partitions.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, bucket_expr: Column
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._shelf = bucket_expr
        self._columns = column_names(schema)
        self._folder.create()

    def append(self, df: DataFrame, batch_id: int) -> tuple[DataFrame, list[date]]:
        """Write a batch and return the stored rows and their dates."""
        bucketed_df = df.select(
            *self._columns, self._shelf.alias("shelf"), F.lit(batch_id).alias("batch")
        )
        writer = bucketed_df.sortWithinPartitions(
            "obs_date", "batch", "shelf"
        ).write.partitionBy("obs_date", "batch")
        with self._folder.replacing_partitions(depth=2) as staging_dir:
            writer.parquet(self._folder / staging_dir, compression=CODEC)
        partitions = self._folder.glob(f"obs_date=*/batch={batch_id}")
        return self._scan(partitions).select(self._columns), [
            BY_DATE.date_of(partition.split("/")[0]) for partition in partitions
        ]

    def dates(self) -> list[date]:
        """Return the dates that have rows."""
        return [
            BY_DATE.date_of(partition) for partition in self._folder.glob("obs_date=*")
        ]

    def begun_before(self, batch_id: int, dates: Iterable[date]) -> list[date]:
        """Return the subset of ``dates`` that already have data from an earlier batch."""
        listings = ((day, self._folder.entries(f"obs_date={day}")) for day in dates)
        return [
            day
            for day, batches in listings
            if any(entry.name != f"batch={batch_id}" for entry in batches)
        ]

    def _scan(self, partitions: Iterable[str]) -> DataFrame:
        reader = self._spark.read.schema(f"{self._schema}, shelf bigint, batch bigint")
        existing_paths = (
            self._folder / partition
            for partition in partitions
            if self._folder.has(partition)
        )
        return reader.option("basePath", self._folder.path).parquet(*existing_paths)

    def before(
        self,
        batch_id: int,
        dates: Iterable[date],
        bucket_ids: Iterable[int] | None = None,
    ) -> DataFrame:
        """Read rows for ``dates`` from batches before ``batch_id``, optionally filtered to ``bucket_ids``."""
        df = self._scan(f"obs_date={day}" for day in dates).filter(
            F.col("batch") < batch_id
        )
        if bucket_ids is not None:
            df = df.filter(f"shelf IN ({', '.join(map(str, bucket_ids)) or 'NULL'})")
        return df.select(self._columns)

    def related(
        self,
        df: DataFrame,
        join_keys: Sequence[str],
        batch_id: int,
        dates: Iterable[date],
    ) -> DataFrame:
        """Return rows from earlier batches that match ``df`` on ``join_keys``, scanning only the buckets in ``df``."""
        existing_dates = self.begun_before(batch_id, dates)
        if not existing_dates:
            return self.before(batch_id, [], [])
        keys_df = materialize(
            df.filter(BY_DATE.holding(existing_dates))
            .select(*join_keys, self._shelf.alias("shelf"))
            .distinct()
        )
        # Safe to collect: there are at most about 1,000 device buckets, or 100 time slices per date.
        bucket_ids = [row.shelf for row in keys_df.select("shelf").distinct().collect()]
        return materialize(
            join_lookup(
                self.before(batch_id, existing_dates, bucket_ids),
                keys_df.select(*join_keys),
                join_keys,
                "left_semi",
            )
        )
