"""Incremental aggregation over track steps when pings arrive out of order."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingtrail.operators.chunks import cluster_rows_by_device
from pingtrail.operators.prepare import DEVICE_DAY
from pingtrail.operators.skew import apply_per_key
from pingtrail.operators.tracks import apply_per_track
from pingtrail.sources.days import collect_distinct_dates
from pingtrail.sources.filesystem import Folder
from pingtrail.sources.parquet_tables import BY_DATE
from pingtrail.streaming.batch_log import BatchLog, device_bucket, time_slice
from pingtrail.streaming.tables import compute_deltas

_POINT_SCHEMA = "caid string, obs_date date, utc_timestamp bigint, zone string"


def _get_slice_endpoints(points: DataFrame) -> DataFrame:
    """Return the first and last ping of each device in each time slice."""
    ping = F.struct("utc_timestamp", "zone")
    first_and_last = F.array_distinct(F.array(F.min(ping), F.max(ping)))
    endpoints = points.groupBy(*DEVICE_DAY, time_slice()).agg(
        first_and_last.alias("ends")
    )
    return endpoints.select(*DEVICE_DAY, F.inline("ends"))


class TrackLog:
    """A log of the located pings a job has processed, by time slice, plus each device's slice endpoints.

    A new ping affects only the step it splits. That step either lies within the ping's slice or connects to an
    endpoint of another, so only that slice and the endpoints are reprocessed, regardless of track length.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        folder = Folder(spark, output)
        self._points = BatchLog(
            spark, folder / "logs/points", _POINT_SCHEMA, time_slice()
        )
        self._ends = BatchLog(
            spark, folder / "logs/slice_ends", _POINT_SCHEMA, device_bucket()
        )

    def add(
        self,
        points: DataFrame,
        batch_id: int,
        aggregate: Callable[[DataFrame], DataFrame],
        value_columns: Sequence[str],
    ) -> DataFrame:
        """Append a batch and return the deltas of the ``value_columns`` that ``aggregate`` sums over steps.

        Steps between the endpoints of unaffected slices are artificial, but they are identical with and without
        the batch, so they cancel out.
        """
        # Grouping by track stores each device id once per file and makes later shuffles cheap.
        new_points, dates = self._points.append(
            apply_per_key(points, DEVICE_DAY, lambda tracks: tracks), batch_id
        )
        self._ends.append(
            apply_per_key(new_points, DEVICE_DAY, _get_slice_endpoints), batch_id
        )
        slice_points, endpoints = (
            log.related(new_points, DEVICE_DAY, batch_id, dates)
            for log in (self._points, self._ends)
        )

        def aggregate_tracks(track_points: DataFrame) -> DataFrame:
            return apply_per_track(track_points, lambda steps, _: aggregate(steps))

        return compute_deltas(
            aggregate_tracks,
            slice_points.unionByName(endpoints),
            cluster_rows_by_device(new_points),
            value_columns,
        )


def filter_first_ping_candidates(
    first_pings: DataFrame, existing: DataFrame
) -> DataFrame:
    """Drop ``first_pings`` that are later than the earliest ``first_ts`` in ``existing`` for their device and date."""
    existing_dates = collect_distinct_dates(existing)
    if not existing_dates:
        return first_pings
    earliest = existing.groupBy(*DEVICE_DAY).agg(F.min("first_ts").alias("known_ts"))
    joined = first_pings.filter(BY_DATE.holding(existing_dates)).join(
        earliest, DEVICE_DAY, "left"
    )
    candidates = joined.filter(
        F.col("first_ts") == F.least("first_ts", "known_ts")
    ).drop("known_ts")
    return first_pings.filter(~BY_DATE.holding(existing_dates)).unionByName(candidates)
