"""Read the ping stream, run streaming queries on it and replay historical pings into it."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pingtrail.operators.prepare import is_identified
from pingtrail.sources.days import collect_distinct_dates
from pingtrail.sources.filesystem import Folder
from pingtrail.sources.parquet_tables import CODEC, with_concurrent_writers
from pingtrail.sources.pings import PING_COLUMNS, PING_SCHEMA
from pingtrail.sources.scratch import scratch_scope

_POLL_SECONDS = 10


def is_valid_ping() -> Column:
    """Check that a ping has a device ID, a timestamp and an ``obs_date`` that is valid as a partition value."""
    return is_identified() & F.coalesce(
        F.year("obs_date").between(1, 9999), F.lit(False)
    )


@dataclass(frozen=True)
class Feed:
    """A streaming source that reads Parquet ping files recursively from ``inbox``, with its trigger settings.

    ``every`` is the trigger interval (such as "5 minutes"); without it, a job processes the available data and stops.
    A date's result is compacted once more than ``compact_after`` batches have updated it and that many have not.
    """

    spark: SparkSession
    inbox: str
    every: str | None = None
    files_per_batch: int | None = None
    compact_after: int = 8

    def __post_init__(self) -> None:
        if self.compact_after < 1:
            raise ValueError(
                "A date can be compacted only after at least one batch without its pings"
            )

    def pings(self) -> DataFrame:
        """Return the pings as a streaming DataFrame."""
        reader = self.spark.readStream.schema(PING_SCHEMA).option(
            "recursiveFileLookup", True
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.inbox)

    def usable_pings(self) -> DataFrame:
        """Return the stream of valid pings, excluding those the ingest job would quarantine."""
        return self.pings().filter(is_valid_ping())

    def in_batches(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        """Return a writer that calls ``process_batch(batch_df, batch_id)``. A batch may be retried after a restart."""

        def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                process_batch(batch_df, batch_id)

        return stream_df.writeStream.foreachBatch(process_in_scratch_scope)

    def run(self, output: str, **writers: DataStreamWriter) -> None:
        """Run the named queries concurrently, checkpointing under ``output``. If one fails, stop them all."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        output_dir, active_queries = Folder(self.spark, output), []
        try:
            for name, writer in writers.items():
                active_queries.append(
                    writer.trigger(**trigger).start(
                        checkpointLocation=output_dir / f"checkpoints/{name}"
                    )
                )
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        finally:
            for query in active_queries:
                query.stop()


def replay(pings_df: DataFrame, inbox: str, num_chunks: int = 3) -> Iterator[Feed]:
    """Replay historical pings into ``inbox`` in date-ordered chunks, yielding the feed after each one.

    Use this to backfill a new streaming job. As on a live feed, chunk boundaries fall partway through a date.
    """
    spark = pings_df.sparkSession
    dates = collect_distinct_dates(pings_df)
    split_dates = (
        [dates[len(dates) * i // num_chunks] for i in range(1, num_chunks)]
        if dates
        else []
    )
    obs_date = F.col("obs_date")
    is_deferred = F.hash(*PING_COLUMNS) > 0
    after_split_flags = [
        (obs_date > split_date) | ((obs_date == split_date) & is_deferred)
        for split_date in split_dates
    ]
    chunked_df = pings_df.withColumn(
        "delivery", sum((flag.cast("int") for flag in after_split_flags), F.lit(0))
    )
    inbox_dir = Folder(spark, inbox)
    with inbox_dir.staging() as staging_dir:
        with_concurrent_writers(chunked_df).write.parquet(
            inbox_dir / f"{staging_dir}/all", partitionBy="delivery", compression=CODEC
        )
        for chunk_id in range(num_chunks):
            if inbox_dir.has(staged_path := f"{staging_dir}/all/delivery={chunk_id}"):
                inbox_dir.move(staged_path, f"replay-{chunk_id:05d}")
            yield Feed(spark, inbox)
