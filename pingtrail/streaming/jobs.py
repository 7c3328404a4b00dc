"""Streaming jobs for homes, resident counts, travel network and occupancy. Each returns its table when the feed ends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingtrail.functions.aggregates import earliest_ping, highest_scoring
from pingtrail.functions.clock import UTC, floor_timestamp
from pingtrail.functions.zones import MUNICIPALITY, UNDERSCORE_MUNICIPALITY
from pingtrail.operators.counts import count_homes
from pingtrail.operators.homes import (
    SHORT_NIGHT_END_HOUR,
    earliest_homes,
    infer_first_ping_homes,
)
from pingtrail.operators.prepare import (
    DEVICE_DAY,
    filter_by_clock_window,
    get_located_pings,
    restrict_to_zones,
)
from pingtrail.operators.skew import apply_per_key
from pingtrail.operators.tracks import to_moves, has_moved
from pingtrail.operators.travel import od_matrix
from pingtrail.sources.days import collect_distinct_dates
from pingtrail.sources.filesystem import Folder
from pingtrail.sources.lookups import read_allowlist
from pingtrail.sources.parquet_tables import CODEC
from pingtrail.sources.scratch import materialize
from pingtrail.streaming.batch_log import BatchLog, device_bucket, time_slice
from pingtrail.streaming.feed import Feed
from pingtrail.streaming.tables import LiveTable, compute_deltas, sum_deltas
from pingtrail.streaming.tracks import TrackLog, filter_first_ping_candidates

LIVE_HOMES = LiveTable(
    "homes",
    "obs_date date, caid string, cvegeo string, first_ts bigint",
    earliest_homes,
)
LIVE_COUNTS = LiveTable(
    "counts",
    "obs_date date, cve_mun_full string, num_dispositivos bigint",
    lambda deltas: sum_deltas(deltas, "num_dispositivos"),
)
LIVE_EDGES = LiveTable(
    "edges",
    "obs_date date, origen string, destino string, peso bigint",
    lambda deltas: sum_deltas(deltas, "peso"),
)
LIVE_OCCUPANCY = LiveTable(
    "occupancy",
    "obs_date date, cvegeo string, start_ts bigint, num_pings bigint, devices bigint",
    lambda deltas: sum_deltas(deltas, "num_pings", "devices"),
)

_EVIDENCE_SCHEMA = "caid string, obs_date date, zone string, dwell bigint, pairs bigint, first_ts bigint"
_VISIT_SCHEMA = (
    "caid string, obs_date date, cvegeo string, start_ts bigint, num_pings bigint"
)


def stream_homes(feed: Feed, output: str) -> DataFrame:
    """Maintain each device's daily home tract, updating it when an earlier ping arrives late."""
    return LIVE_HOMES.follow(
        feed,
        feed.usable_pings(),
        output,
        lambda batch, _: infer_first_ping_homes(batch),
    )


def _aggregate_dwell(steps: DataFrame) -> DataFrame:
    """Count ``pairs`` of consecutive same-zone pings and sum their ``dwell`` seconds per device, date and zone."""
    return steps.groupBy(*DEVICE_DAY, "zone").agg(
        F.sum(
            F.when(
                ~has_moved(), F.col("utc_timestamp") - F.col("previous_ts")
            ).otherwise(0)
        ).alias("dwell"),
        (F.count_if(~has_moved()) + F.sum(F.col("copies") - 1)).alias("pairs"),
    )


def _count_residents(evidence: DataFrame) -> DataFrame:
    # Each batch adds about one row per device and zone, so even a hot key fits in one task
    # and both aggregations can share a shuffle.
    zones = (
        evidence.repartition(*DEVICE_DAY)
        .groupBy(*DEVICE_DAY, "zone")
        .agg(
            F.when(F.sum("pairs") > 0, F.sum("dwell")).alias("dwell"),
            F.min("first_ts").alias("utc_timestamp"),
        )
    )
    first_zone = earliest_ping("zone", among=F.col("utc_timestamp").isNotNull())["code"]
    home = F.coalesce(highest_scoring("zone", F.col("dwell")), first_zone).alias(
        MUNICIPALITY.column
    )
    return count_homes(zones.groupBy(*DEVICE_DAY).agg(home), MUNICIPALITY.column)


def stream_counts(feed: Feed, output: str, time_zone: str = UTC) -> DataFrame:
    """Maintain daily resident counts per municipality, using night dwell time and falling back to the first ping.

    Only night pings and first pings are kept as state. When a device's home changes, the previous one is retracted.
    """
    night_tracks = TrackLog(feed.spark, output)
    evidence = BatchLog(
        feed.spark,
        Folder(feed.spark, output) / "logs/evidence",
        _EVIDENCE_SCHEMA,
        device_bucket(),
    )

    def compute_changes(batch: DataFrame, batch_id: int) -> DataFrame:
        night_pings = filter_by_clock_window(
            get_located_pings(batch, MUNICIPALITY), 0, SHORT_NIGHT_END_HOUR, time_zone
        )
        dwell_deltas = night_tracks.add(
            night_pings, batch_id, _aggregate_dwell, ["dwell", "pairs"]
        )
        first_pings = infer_first_ping_homes(batch, MUNICIPALITY, skip_unlocated=True)
        first_pings = materialize(
            first_pings.withColumnRenamed(MUNICIPALITY.column, "zone"), CODEC
        )
        existing = evidence.related(
            first_pings, DEVICE_DAY, batch_id, collect_distinct_dates(first_pings)
        )
        new_rows = filter_first_ping_candidates(first_pings, existing).unionByName(
            dwell_deltas, allowMissingColumns=True
        )
        return compute_deltas(
            _count_residents,
            existing,
            evidence.append(new_rows, batch_id)[0],
            ["num_dispositivos"],
        )

    return LIVE_COUNTS.follow(feed, feed.usable_pings(), output, compute_changes)


def stream_od(feed: Feed, output: str) -> DataFrame:
    """Maintain the daily origin-destination network, revising a move when a late ping falls between its endpoints."""
    tracks = TrackLog(feed.spark, output)

    def compute_changes(batch: DataFrame, batch_id: int) -> DataFrame:
        points = get_located_pings(batch, UNDERSCORE_MUNICIPALITY)
        return tracks.add(
            points,
            batch_id,
            lambda steps: od_matrix(to_moves(steps.filter(has_moved()))),
            ["peso"],
        )

    return LIVE_EDGES.follow(feed, feed.usable_pings(), output, compute_changes)


def stream_occupancy(
    feed: Feed,
    allowlist: str,
    output: str,
    window_seconds: int = 900,
    slide_seconds: int = 300,
) -> DataFrame:
    """Maintain ping counts and exact distinct device counts per allowlisted tract over sliding windows."""
    if window_seconds % slide_seconds:
        raise ValueError("The window must be a whole number of slides long")
    allowed_tracts = read_allowlist(feed.spark, allowlist)
    window_keys = ["cvegeo", "start_ts", "obs_date"]
    visit_log = BatchLog(
        feed.spark,
        Folder(feed.spark, output) / "logs/visits",
        _VISIT_SCHEMA,
        time_slice("start_ts"),
    )
    window_starts = F.array(
        *(
            floor_timestamp(slide_seconds) - offset
            for offset in range(0, window_seconds, slide_seconds)
        )
    )

    def count_by_window(pings: DataFrame) -> DataFrame:
        grouped = pings.withColumn("start_ts", F.explode(window_starts)).groupBy(
            "caid", *window_keys
        )
        return grouped.agg(F.count("*").alias("num_pings"))

    def compute_changes(batch: DataFrame, batch_id: int) -> DataFrame:
        # Explode pings into their windows only after the shuffle. Skewed tracts are repartitioned by device.
        pings = restrict_to_zones(batch, allowed_tracts).select(
            *DEVICE_DAY, "utc_timestamp", "cvegeo"
        )
        visits = apply_per_key(
            pings,
            ["cvegeo", "obs_date"],
            count_by_window,
            lambda skewed: apply_per_key(skewed, DEVICE_DAY, count_by_window),
        )
        new_visits, dates = visit_log.append(visits, batch_id)
        already_counted = (
            visit_log.related(new_visits, ["caid", *window_keys], batch_id, dates)
            .drop("num_pings")
            .distinct()
        )
        corrections = already_counted.withColumns(
            {"num_pings": F.lit(0), "devices": F.lit(-1)}
        )
        deltas = new_visits.withColumn("devices", F.lit(1)).unionByName(corrections)
        return sum_deltas(deltas.drop("caid"), "num_pings", "devices")

    return LIVE_OCCUPANCY.follow(feed, feed.usable_pings(), output, compute_changes)
