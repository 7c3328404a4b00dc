"""Tracks: the pings of one device on one date, ordered by time and then by zone.

A typical track is short, so one window does all per-device work in a single shuffle. The track of an id shared by
many devices can contain billions of pings. Such tracks are split into slices at sampled timestamps, and pings on
a boundary are replicated to the next slice. Every slice therefore has access to the ping preceding its first,
and all tracks, long and short, are still processed in one scan and one shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pingtrail.functions.zones import Zoning
from pingtrail.operators.prepare import DEVICE_DAY, get_located_pings
from pingtrail.operators.skew import (
    MAX_HOT_KEYS,
    join_lookup,
    sample_with_skew_threshold,
)
from pingtrail.sources.scratch import materialize

# Maximum number of slice boundaries in a long track: one per equal-width bucket of its time span.
MAX_SLICES = 256
# A long track is skewed in time, with pings concentrated in a few seconds, if one bucket exceeds this share of it.
SKEW_SHARE_THRESHOLD = 0.1

_ORDER_COLUMNS = ["utc_timestamp", "zone"]
_SLICE_KEYS = [*DEVICE_DAY, "slice"]


def _ordered_window(keys: list[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*_ORDER_COLUMNS)


def _cumulative_window(keys: list[str]) -> WindowSpec:
    return _ordered_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


class TrackWindows:
    """Window operations for tracks that fit in a single task."""

    part = DEVICE_DAY

    def with_previous(self, df: DataFrame, **columns: str) -> DataFrame:
        """Add a lag column for each ``name=source`` keyword, holding the previous row's value of ``source``."""
        return df.withColumns(
            {
                name: F.lag(source).over(_ordered_window(DEVICE_DAY))
                for name, source in columns.items()
            }
        )

    def with_running_count(
        self, df: DataFrame, name: str, condition: Column
    ) -> DataFrame:
        """Add a running count of the rows that match ``condition``, including the current row."""
        return df.withColumn(
            name, F.count_if(condition).over(_cumulative_window(DEVICE_DAY))
        )


class SlicedTrackWindows:
    """Equivalent of ``TrackWindows`` for data whose long tracks are split by a ``slice`` column."""

    part = _SLICE_KEYS

    def with_previous(self, df: DataFrame, **columns: str) -> DataFrame:
        """Add a lag column for each ``name=source`` keyword, holding the previous row's value of ``source``."""
        values = F.struct(
            *(F.col(source).alias(name) for name, source in columns.items())
        )
        last_values = F.max(F.struct(*_ORDER_COLUMNS, values.alias("values")))["values"]
        sliced = self._with_carry(
            df, last_values, lambda summary, window: F.lag(summary).over(window)
        )
        previous = F.coalesce(F.lag(values).over(_ordered_window(_SLICE_KEYS)), "carry")
        return sliced.withColumn("previous", previous).select(*df.columns, "previous.*")

    def with_running_count(
        self, df: DataFrame, name: str, condition: Column
    ) -> DataFrame:
        """Add a running count of the rows that match ``condition``, including the current row."""
        count = F.count_if(condition)
        sliced = self._with_carry(
            df, count, lambda summary, window: F.sum(summary).over(window) - summary
        )
        return sliced.select(
            *df.columns,
            (F.zeroifnull("carry") + count.over(_cumulative_window(_SLICE_KEYS))).alias(
                name
            ),
        )

    @staticmethod
    def _with_carry(
        df: DataFrame,
        summary: Column,
        compute_carry: Callable[[Column, WindowSpec], Column],
    ) -> DataFrame:
        df = materialize(df)
        summaries = (
            df.filter(F.col("slice").isNotNull())
            .groupBy(*_SLICE_KEYS)
            .agg(summary.alias("summary"))
        )
        carry = compute_carry(
            F.col("summary"), Window.partitionBy(*DEVICE_DAY).orderBy("slice")
        )
        return join_lookup(
            df,
            materialize(summaries.select(*_SLICE_KEYS, carry.alias("carry"))),
            _SLICE_KEYS,
            "left",
        )


AnyTrackWindows = TrackWindows | SlicedTrackWindows

_TIME_BUCKET_EXPR = f"int(least(greatest((utc_timestamp - span[0]) / (span[1] - span[0] + 1) * {MAX_SLICES}, 0), {MAX_SLICES - 1}))"
_NO_BOUNDARY = 2**63 - 1


def _detect_long_tracks(pings: DataFrame) -> pa.Table:
    """Detect up to ``MAX_HOT_KEYS`` long tracks from a sample, and return one row of about 2 kB for each.

    For each time bucket of the track's ``span``, ``cuts`` holds the first sampled timestamp in or after that bucket.
    """
    sample, hot_threshold = sample_with_skew_threshold(
        pings.select(*DEVICE_DAY, "utc_timestamp")
    )
    track_window = Window.partitionBy(*DEVICE_DAY)
    hot_sample = sample.withColumn("hits", F.count("*").over(track_window)).filter(
        F.col("hits") >= hot_threshold
    )
    with_span = hot_sample.withColumn(
        "span",
        F.expr("percentile_approx(double(utc_timestamp), array(0.01, 0.99))").over(
            track_window
        ),
    )
    buckets = with_span.groupBy(
        *DEVICE_DAY, "hits", "span", F.expr(_TIME_BUCKET_EXPR).alias("stretch")
    )
    buckets = buckets.agg(
        F.min("utc_timestamp").alias("cut"), F.count("*").alias("load")
    )
    tracks = buckets.groupBy(*DEVICE_DAY, "hits", "span").agg(
        F.expr("sort_array(collect_list(struct(stretch, cut)))").alias("cuts"),
        (
            F.max("load")
            > F.greatest(F.col("hits") * SKEW_SHARE_THRESHOLD, F.lit(hot_threshold))
        ).alias("crowded"),
    )
    boundaries = F.expr(
        f"transform(sequence(0, {MAX_SLICES}), n -> nvl(get(filter(cuts, c -> c.stretch >= n), 0).cut, {_NO_BOUNDARY}))"
    )
    return (
        tracks.withColumn("cuts", boundaries)
        .orderBy(F.desc("hits"))
        .limit(MAX_HOT_KEYS)
        .drop("hits")
        .toArrow()
    )


def _assign_slices(pings: DataFrame, long_tracks: DataFrame) -> DataFrame:
    """Add ``slice`` (its end boundary; null for short tracks) and copies of boundary pings, flagged ``handed_on``."""
    with_boundaries = pings.join(F.broadcast(long_tracks), DEVICE_DAY, "left").select(
        *pings.columns,
        F.expr(f"cuts[{_TIME_BUCKET_EXPR}]").alias("cut"),
        F.expr(f"cuts[{_TIME_BUCKET_EXPR} + 1]").alias("next_cut"),
    )
    slices = F.expr("""
        CASE WHEN utc_timestamp = cut AND cut < next_cut THEN array(cut, next_cut)
             ELSE array(if(utc_timestamp <= cut, cut, next_cut)) END""")
    return with_boundaries.select(
        *pings.columns, F.posexplode(slices).alias("handed_on", "slice")
    )


def apply_per_track(
    pings: DataFrame, transform: Callable[[DataFrame, AnyTrackWindows], DataFrame]
) -> DataFrame:
    """Apply ``transform``, which must process each track independently, to located pings.

    ``transform`` receives the pings with ``previous_ts`` and ``previous_zone`` (null at the start of a track) and
    ``copies``, the number of identical pings that the row represents. Its second argument provides window
    operations for adding other order-dependent columns.
    """
    long_tracks = _detect_long_tracks(pings)
    lag_columns = {"previous_ts": "utc_timestamp", "previous_zone": "zone"}
    if any(long_tracks["crowded"].to_pylist()):
        # Slicing cannot split pings with the same timestamp. Deduplicate to at most one row per second and zone.
        counted_pings = pings.groupBy(*DEVICE_DAY, *_ORDER_COLUMNS).agg(
            F.count("*").alias("copies")
        )
    else:
        counted_pings = pings.withColumn("copies", F.lit(1).cast("long"))
    if not long_tracks.num_rows:
        return transform(
            TrackWindows().with_previous(counted_pings, **lag_columns), TrackWindows()
        )
    sliced = _assign_slices(
        counted_pings, pings.sparkSession.createDataFrame(long_tracks)
    )
    track_pings = sliced.withColumns(
        {
            name: F.lag(source).over(_ordered_window(_SLICE_KEYS))
            for name, source in lag_columns.items()
        }
    )
    return transform(
        track_pings.filter(F.col("handed_on") == 0).drop("handed_on"),
        SlicedTrackWindows(),
    )


def has_moved() -> Column:
    """Return a predicate for a zone change since the previous ping, for use in an ``apply_per_track`` transform."""
    return F.col("previous_zone") != F.col("zone")


def to_moves(arrivals: DataFrame, *extra_columns: str) -> DataFrame:
    return arrivals.select(
        "obs_date",
        "caid",
        *extra_columns,
        F.col("previous_zone").alias("origen"),
        F.col("zone").alias("destino"),
        F.col("previous_ts").alias("left_ts"),
        F.col("utc_timestamp").alias("arrived_ts"),
    )


def moves(pings: DataFrame, zoning: Zoning) -> DataFrame:
    """Return one row per pair of consecutive located pings in different zones, regardless of the time gap.

    Columns: ``obs_date, caid, origen, destino, left_ts, arrived_ts``. A move never spans two dates.
    """
    return apply_per_track(
        get_located_pings(pings, zoning),
        lambda track_pings, _: to_moves(track_pings.filter(has_moved())),
    )


def numbered_moves(pings: DataFrame, zoning: Zoning) -> DataFrame:
    """Return ``moves`` with ``seq``, a 1-based sequence number within each track."""

    def number_moves(track_pings: DataFrame, windows: AnyTrackWindows) -> DataFrame:
        return to_moves(
            windows.with_running_count(
                track_pings.filter(has_moved()), "seq", F.lit(True)
            ),
            "seq",
        )

    return apply_per_track(get_located_pings(pings, zoning), number_moves)


def three_stop_routes(pings: DataFrame, zoning: Zoning) -> DataFrame:
    """Return one row of ``obs_date, caid, stop1, stop2, stop3`` per pair of consecutive moves."""

    def build_routes(track_pings: DataFrame, windows: AnyTrackWindows) -> DataFrame:
        move_pairs = windows.with_previous(
            track_pings.filter(has_moved()), stop1="previous_zone"
        )
        return move_pairs.filter(F.col("stop1").isNotNull()).select(
            "obs_date",
            "caid",
            "stop1",
            F.col("previous_zone").alias("stop2"),
            F.col("zone").alias("stop3"),
        )

    return apply_per_track(get_located_pings(pings, zoning), build_routes)


def stays(pings: DataFrame, zoning: Zoning, min_seconds: int = 300) -> DataFrame:
    """Sessionize tracks into stays: runs of consecutive pings in one zone that last at least ``min_seconds``.

    Columns: ``obs_date, caid, start_ts, end_ts, <zone>, num_pings``. A shorter run is dropped but still
    separates the adjacent stays.
    """

    def merge_segments(segments: DataFrame, partition_keys: list[str]) -> DataFrame:
        return segments.groupBy(*partition_keys, "stay", "zone").agg(
            F.min("utc_timestamp").alias("utc_timestamp"),
            F.max("end_ts").alias("end_ts"),
            F.sum("copies").alias("copies"),
            F.bool_or("arrives").alias("arrives"),
        )

    def sessionize(track_pings: DataFrame, windows: AnyTrackWindows) -> DataFrame:
        stay_id = F.count_if(has_moved()).over(_cumulative_window(windows.part))
        pings = track_pings.withColumns(
            {"end_ts": F.col("utc_timestamp"), "arrives": has_moved(), "stay": stay_id}
        )
        segments = merge_segments(pings, windows.part).drop("stay")
        if windows.part == DEVICE_DAY:
            return segments
        return merge_segments(
            windows.with_running_count(segments, "stay", F.col("arrives")), DEVICE_DAY
        )

    sessions = apply_per_track(get_located_pings(pings, zoning), sessionize)
    renamed = sessions.withColumnsRenamed(
        {"utc_timestamp": "start_ts", "zone": zoning.column, "copies": "num_pings"}
    )
    valid_stays = renamed.filter(F.col("end_ts") - F.col("start_ts") >= min_seconds)
    return valid_stays.select(
        "obs_date", "caid", "start_ts", "end_ts", zoning.column, "num_pings"
    )
