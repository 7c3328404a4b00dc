"""Streaming sessionization of device activity.

Spark's session windows emit a session only after it closes, and never reopen it. Instead, each batch here appends the
partial sessions formed by its own pings on each date, and these are merged during compaction and on read. This makes
open sessions queryable, and lets a ping that arrives a week late still merge the two sessions around it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pingtrail.functions.clock import is_within_obs_date, floor_timestamp, utc_date
from pingtrail.operators.prepare import DEVICE_DAY
from pingtrail.operators.skew import Transform, broadcast_if_small, apply_per_key
from pingtrail.sources.days import ALL_DATES, Days
from pingtrail.sources.filesystem import Folder
from pingtrail.sources.scratch import materialize
from pingtrail.streaming.feed import Feed
from pingtrail.streaming.tables import LiveTable

SESSIONS = "sessions"
# A session is stored as one row per tract, so that distinct tracts can be counted after any merge.
_PARTIAL_SESSION_SCHEMA = "obs_date date, caid string, start_ts bigint, end_ts bigint, cvegeo string, num_pings bigint"
_GAP_FILE = f"{SESSIONS}/_gap_seconds"


def _to_partial_sessions(pings: DataFrame) -> DataFrame:
    """Convert each ping to a zero-length partial session."""
    timestamp = F.col("utc_timestamp")
    return pings.select(
        *DEVICE_DAY,
        timestamp.alias("start_ts"),
        timestamp.alias("end_ts"),
        "cvegeo",
        F.lit(1).alias("num_pings"),
    )


def _with_session_bounds(
    parts: DataFrame, keys: list[str], gap_seconds: int
) -> DataFrame:
    """Set each partial session's bounds to those of its full session. A gap over ``gap_seconds`` starts a new one."""
    ordered_window = Window.partitionBy(*keys).orderBy("start_ts")
    gap = F.col("start_ts") - F.max("end_ts").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    parts = parts.withColumn("breaks", gap > gap_seconds).withColumn(
        "session", F.count_if("breaks").over(ordered_window)
    )
    session_window = Window.partitionBy(*keys, "session")
    return parts.withColumns(
        {
            "start_ts": F.min("start_ts").over(session_window),
            "end_ts": F.max("end_ts").over(session_window),
        }
    )


def _with_session_bounds_by_slot(
    parts: DataFrame, keys: list[str], gap_seconds: int
) -> DataFrame:
    """Variant of ``_with_session_bounds`` for hot keys that pre-aggregates into slots of ``gap_seconds``.

    Partial sessions that start in the same slot always belong to the same session.
    """
    slotted = parts.withColumn("slot", floor_timestamp(gap_seconds, "start_ts"))
    slots = slotted.groupBy(*keys, "slot").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts")
    )
    session_bounds = broadcast_if_small(
        materialize(_with_session_bounds(slots, keys, gap_seconds))
    )
    return slotted.drop("start_ts", "end_ts").join(session_bounds, [*keys, "slot"])


def _aggregate_by_tract(parts: DataFrame, keys: list[str]) -> DataFrame:
    return parts.groupBy(*keys, "start_ts", "end_ts", "cvegeo").agg(
        F.sum("num_pings").alias("num_pings")
    )


def _sessionize_by_date(pings: DataFrame, gap_seconds: int) -> DataFrame:
    """Group ``pings`` into sessions per device and date."""
    return apply_per_key(
        pings.select(*DEVICE_DAY, "utc_timestamp", "cvegeo"),
        DEVICE_DAY,
        lambda regular: _aggregate_by_tract(
            _with_session_bounds(
                _to_partial_sessions(regular), DEVICE_DAY, gap_seconds
            ),
            DEVICE_DAY,
        ),
        lambda skewed: _aggregate_by_tract(
            _with_session_bounds_by_slot(
                _to_partial_sessions(skewed), DEVICE_DAY, gap_seconds
            ),
            DEVICE_DAY,
        ),
    )


def _merge_partial_sessions(
    parts: DataFrame, gap_seconds: int, finalize: Transform
) -> DataFrame:
    """Merge each device's partial sessions across dates.

    ``finalize`` is applied to the resulting rows, one per session and tract, within the same shuffle.
    """
    keys = ["caid"]
    return apply_per_key(
        parts.drop("obs_date"),
        keys,
        lambda regular: finalize(
            _aggregate_by_tract(_with_session_bounds(regular, keys, gap_seconds), keys)
        ),
        lambda skewed: finalize(
            _aggregate_by_tract(
                _with_session_bounds_by_slot(skewed, keys, gap_seconds), keys
            )
        ),
    )


def _with_start_date(parts: DataFrame) -> DataFrame:
    return parts.withColumn("obs_date", utc_date(F.col("start_ts")))


def _aggregate_sessions(parts: DataFrame) -> DataFrame:
    return parts.groupBy("caid", "start_ts", "end_ts").agg(
        F.sum("num_pings").alias("num_pings"), F.count("cvegeo").alias("tracts")
    )


def _build_session_table(gap_seconds: int) -> LiveTable:
    return LiveTable(
        SESSIONS,
        _PARTIAL_SESSION_SCHEMA,
        lambda parts: _merge_partial_sessions(parts, gap_seconds, _with_start_date),
    )


def read_sessions(
    spark: SparkSession, output: str, days: Days = ALL_DATES
) -> DataFrame:
    """Read open and closed sessions for pings on the selected dates as ``caid, start_ts, end_ts, num_pings, tracts``."""
    gap_seconds = int(Folder(spark, output).read_text(_GAP_FILE))
    return _merge_partial_sessions(
        _build_session_table(gap_seconds).unmerged(spark, output, days),
        gap_seconds,
        _aggregate_sessions,
    )


def stream_sessions(feed: Feed, output: str, gap_seconds: int = 1800) -> DataFrame:
    """Sessionize each device's pings. Sessions end after more than ``gap_seconds`` of inactivity, not at midnight."""
    folder = Folder(feed.spark, output)
    if not folder.has("checkpoints"):
        folder.write_text(_GAP_FILE, str(gap_seconds))
    if (stored_gap := int(folder.read_text(_GAP_FILE))) != gap_seconds:
        raise ValueError(
            f"The sessions in {output} were begun with a gap of {stored_gap} seconds"
        )
    pings = feed.usable_pings().filter(is_within_obs_date())
    _build_session_table(gap_seconds).follow(
        feed, pings, output, lambda batch, _: _sessionize_by_date(batch, gap_seconds)
    )
    return read_sessions(feed.spark, output)
