"""Streaming ingestion of a ping feed into day partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingtrail.functions.clock import date_parts
from pingtrail.operators.prepare import DEVICE_DAY
from pingtrail.operators.skew import apply_per_key
from pingtrail.sources.days import Days
from pingtrail.sources.filesystem import Folder
from pingtrail.sources.parquet_tables import BY_DATE, BY_DAY, CODEC
from pingtrail.sources.pings import (
    DAY_FOLDER_GLOB,
    PING_COLUMNS,
    REPORT_COLUMNS,
    PingSource,
)
from pingtrail.streaming.batch_log import time_slice
from pingtrail.streaming.feed import Feed, is_valid_ping


def stored_around(batch: DataFrame, store: str) -> DataFrame:
    """Read the stored pings in the time ranges covered by ``batch`` (at most 100 ranges per date)."""
    time_ranges = (
        batch.groupBy("obs_date", time_slice())
        .agg(F.min("utc_timestamp"), F.max("utc_timestamp"))
        .collect()
    )
    predicate = " OR ".join(
        f"utc_timestamp >= {min_ts} AND utc_timestamp <= {max_ts}"
        for *_, min_ts, max_ts in time_ranges
    )
    dates = Days.of(row.obs_date for row in time_ranges)
    return (
        PingSource(batch.sparkSession, store).read(dates).filter(predicate or "false")
    )


def _deduplicate_against(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct pings in ``batch`` that are not in ``existing``, using null-safe equality."""

    def keep_new_pings(pings: DataFrame) -> DataFrame:
        return (
            pings.groupBy(PING_COLUMNS)
            .agg(F.bool_or("known").alias("known"))
            .filter(~F.col("known"))
            .drop("known")
        )

    combined = batch.withColumn("known", F.lit(False)).unionByName(
        existing.withColumn("known", F.lit(True))
    )
    return apply_per_key(combined, DEVICE_DAY, keep_new_pings)


def stream_ingest(feed: Feed, output: str) -> DataFrame:
    """Write deduplicated pings to day partitions in pings/, and those missing an id, time or date to quarantine/.

    Batches are idempotent because they append only pings not already stored. Files are sorted by timestamp so that
    later batches can skip most of them. The output is a regular ping store, so late pings can be merged into it.
    """
    folder = Folder(feed.spark, output)
    pings = feed.pings()
    store = Folder(feed.spark, folder / "pings")
    store.create()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_pings = _deduplicate_against(
            batch, stored_around(batch, store.path)
        ).withColumns(date_parts())
        ordered = new_pings.select(
            *REPORT_COLUMNS, *BY_DAY.columns
        ).sortWithinPartitions(*BY_DAY.columns, "utc_timestamp")
        with store.staging() as staging:
            ordered.write.parquet(
                store / f"{staging}/days", partitionBy=BY_DAY.columns, compression=CODEC
            )
            for file in store.glob(f"{staging}/days/{DAY_FOLDER_GLOB}/part-*"):
                store.move(file, file.removeprefix(f"{staging}/days/"))

    quarantine_writer = (
        pings.filter(~is_valid_ping())
        .writeStream.format("parquet")
        .partitionBy(*BY_DATE.columns)
    )
    valid_writer = feed.in_batches(pings.filter(is_valid_ping()), process_batch)
    feed.run(
        output,
        batches=valid_writer,
        quarantine=quarantine_writer.option("path", folder / "quarantine"),
    )
    return PingSource(feed.spark, store.path).read()
