"""Merge-on-read output tables for streaming jobs. Each batch appends its changes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingtrail.sources.days import ALL_DATES, Days
from pingtrail.sources.filesystem import Folder
from pingtrail.sources.parquet_tables import BY_DATE, CODEC, column_names
from pingtrail.streaming.feed import Feed

_COMPACTED = "_compacted"


def sum_deltas(deltas: DataFrame, *value_columns: str) -> DataFrame:
    """Sum ``value_columns`` grouped by all other columns, dropping groups where every sum is zero."""
    totals = deltas.groupBy(deltas.drop(*value_columns).columns).agg(
        *(F.sum(column).alias(column) for column in value_columns)
    )
    return totals.filter(" OR ".join(f"{column} != 0" for column in value_columns))


def compute_deltas(
    aggregate: Callable[[DataFrame], DataFrame],
    existing: DataFrame,
    new_rows: DataFrame,
    value_columns: Sequence[str],
) -> DataFrame:
    """Return the change in the ``value_columns`` of ``aggregate`` when ``new_rows`` are added to ``existing``."""
    retractions = aggregate(existing).withColumns(
        {column: -F.col(column) for column in value_columns}
    )
    return sum_deltas(
        aggregate(new_rows.unionByName(existing)).unionByName(retractions),
        *value_columns,
    )


@dataclass(frozen=True)
class LiveTable:
    """A changelog partitioned by date and batch, stored in the ``name`` folder of a job's output.

    ``merge`` reduces the changes to the current rows. Once a date has accumulated many batches and become idle, it is
    compacted into a new generation, making it as cheap to read as a plain table. Late data is appended to that
    generation. Files are never rewritten, so the table can be read while the job runs. Older generations may be expired.
    """

    name: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]

    def _folder(self, spark: SparkSession, output: str) -> Folder:
        return Folder(spark, Folder(spark, output) / self.name)

    @staticmethod
    def _generations(folder: Folder) -> dict[date, int]:
        """Return the current generation of each compacted date. All other dates are at generation 0."""
        markers = (
            name.split("/")
            for name in folder.glob(f"obs_date=*/generation=*/{_COMPACTED}")
        )
        return dict(
            sorted(
                (BY_DATE.date_of(date_dir), int(generation_dir.partition("=")[2]))
                for date_dir, generation_dir, _ in markers
            )
        )

    def unmerged(
        self, spark: SparkSession, output: str, days: Days = ALL_DATES
    ) -> DataFrame:
        """Read the unmerged changes in the current generation of each selected date."""
        folder = self._folder(spark, output)
        generations = self._generations(folder)
        dates = map(BY_DATE.date_of, folder.glob("obs_date=*"))
        paths = (
            folder / f"obs_date={day}/generation={generations.get(day, 0)}"
            for day in dates
            if day in days
        )
        reader = spark.read.schema(
            f"{self.schema}, generation int, batch bigint"
        ).option("basePath", folder.path)
        return reader.parquet(*paths).select(column_names(self.schema))

    def read(
        self, spark: SparkSession, output: str, days: Days = ALL_DATES
    ) -> DataFrame:
        """Read the current, merged rows for the selected dates."""
        return self.merge(self.unmerged(spark, output, days)).select(
            column_names(self.schema)
        )

    def _compact_quiet_dates(
        self, spark: SparkSession, output: str, batch_id: int, compact_after: int
    ) -> None:
        folder = self._folder(spark, output)
        generations = self._generations(folder)
        cutoff_batch_id = batch_id - compact_after
        for name in folder.glob(f"obs_date=*/generation=*/batch={cutoff_batch_id}"):
            day = BY_DATE.date_of(name.split("/")[0])
            current_dir, next_dir = (
                f"obs_date={day}/generation={generations.get(day, 0) + offset}"
                for offset in (0, 1)
            )
            batch_ids = [
                int(entry.name.partition("=")[2])
                for entry in folder.entries(current_dir)
            ]
            if len(batch_ids) > compact_after and max(batch_ids) == cutoff_batch_id:
                merged = self.read(spark, output, Days.of([day])).drop("obs_date")
                with folder.replacing_partitions(depth=2) as staging:
                    merged.write.parquet(
                        folder / f"{staging}/{next_dir}/batch={cutoff_batch_id}",
                        compression=CODEC,
                    )
                folder.write_text(f"{next_dir}/{_COMPACTED}")

    def _append(self, changes: DataFrame, folder: Folder, batch_id: int) -> None:
        map_entries = ", ".join(
            f"DATE '{day}', {generation_id}"
            for day, generation_id in self._generations(folder).items()
        )
        generation = F.expr(
            f"coalesce(map({map_entries})[obs_date], 0)" if map_entries else "0"
        ).alias("generation")
        writer = changes.select(
            *column_names(self.schema), generation, F.lit(batch_id).alias("batch")
        ).write
        with folder.replacing_partitions(depth=3) as staging:
            writer.parquet(
                folder / staging,
                partitionBy=["obs_date", "generation", "batch"],
                compression=CODEC,
            )

    def follow(
        self,
        feed: Feed,
        stream: DataFrame,
        output: str,
        compute_changes: Callable[[DataFrame, int], DataFrame],
    ) -> DataFrame:
        """Append ``compute_changes(batch, batch_id)`` per batch of ``stream``; return the table when the feed ends."""
        folder = self._folder(feed.spark, output)
        folder.create()

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            self._append(compute_changes(batch, batch_id), folder, batch_id)
            self._compact_quiet_dates(feed.spark, output, batch_id, feed.compact_after)

        feed.run(output, batches=feed.in_batches(stream, process_batch))
        return self.read(feed.spark, output)
