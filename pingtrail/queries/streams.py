"""Reports that replay stored pings through the streaming jobs and return the final output.

Each job is restarted for every input batch, so it resumes from its checkpoint each time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pingtrail.operators.panel import summarize_pings_by_state
from pingtrail.queries import sql_parts as sql
from pingtrail.sources.dataset import DataFolder, Dataset
from pingtrail.sources.scratch import scratch_path
from pingtrail.streaming import jobs
from pingtrail.streaming.contacts import stream_contacts
from pingtrail.streaming.feed import replay
from pingtrail.streaming.ingest import stream_ingest
from pingtrail.streaming.sessions import stream_sessions


def _run_stream_replay(
    data: Dataset, job: Callable[..., DataFrame], **options: str
) -> DataFrame:
    output_path = scratch_path(data.spark, "stream")
    feeds = replay(data.pings(), scratch_path(data.spark, "inbox"))
    *_, final_df = (job(feed, output=output_path, **options) for feed in feeds)
    return final_df


def stream_ping_ingest(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Ingest the feed into daily partitions and count deduplicated pings and devices per date and state."""
    return summarize_pings_by_state(
        _run_stream_replay(Dataset(spark, data_dir), stream_ingest)
    ).drop("first_ts", "last_ts")


STREAM_PING_INGEST_SQL = f"""
    SELECT obs_date, cve_ent, count(*) AS num_pings, count(DISTINCT caid) AS devices
    FROM (SELECT DISTINCT * FROM {sql.VALID_PINGS}) GROUP BY ALL"""


def stream_home_tracts(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return each device's daily home tract from the streaming job."""
    return _run_stream_replay(Dataset(spark, data_dir), jobs.stream_homes)


STREAM_HOME_TRACTS_SQL = (
    f"SELECT obs_date, caid, home AS cvegeo, first_ts FROM {sql.TRACT_HOMES}"
)


def stream_hybrid_counts(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return daily resident counts per municipality from the streaming job."""
    return _run_stream_replay(Dataset(spark, data_dir), jobs.stream_counts)


STREAM_HYBRID_COUNTS_SQL = sql.home_counts(sql.hybrid_homes(sql.MUNICIPALITY_PINGS))


def stream_od_matrix(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return the daily origin-destination network from the streaming job."""
    return _run_stream_replay(Dataset(spark, data_dir), jobs.stream_od)


STREAM_OD_MATRIX_SQL = sql.daily_edges(sql.UNDERSCORE_KEY_PINGS)


def stream_tract_occupancy(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Compute occupancy per study-area tract over 15-minute windows that slide by five minutes."""
    data = Dataset(spark, data_dir)
    return _run_stream_replay(
        data, jobs.stream_occupancy, allowlist=data.export_sheet("zone_allowlist")
    )


STREAM_TRACT_OCCUPANCY_SQL = f"""
    SELECT obs_date, cvegeo, start_ts, count(*) AS num_pings, count(DISTINCT caid) AS devices
    FROM (SELECT *, {sql.TIME_BIN} - unnest([0, 300, 600]) AS start_ts FROM {sql.STUDY_AREA_PINGS}) GROUP BY ALL"""


def stream_contact_network(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return the daily contact network from the streaming job, using the previous day's homes."""
    return _run_stream_replay(Dataset(spark, data_dir), stream_contacts)


STREAM_CONTACT_NETWORK_SQL = sql.contacts(f"""(
    SELECT p.obs_date, {sql.TIME_BIN} AS bin, cvegeo, home, count(*) AS n
    FROM {sql.VALID_PINGS} p JOIN {sql.residents()} r ON p.caid = r.caid AND p.obs_date = r.obs_date + 1 GROUP BY ALL
)""")


def stream_device_sessions(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Sessionize each device's pings with a 30-minute inactivity gap."""
    return _run_stream_replay(Dataset(spark, data_dir), stream_sessions)


STREAM_DEVICE_SESSIONS_SQL = f"""
    SELECT caid, start_ts, max(utc_timestamp) AS end_ts, count(*) AS num_pings, count(DISTINCT cvegeo) AS tracts
    FROM (
        SELECT *,
               max(if(silence <= 1800, NULL, utc_timestamp)) OVER (PARTITION BY caid ORDER BY utc_timestamp) AS start_ts
        FROM (
            SELECT *, utc_timestamp - lag(utc_timestamp) OVER (PARTITION BY caid ORDER BY utc_timestamp) AS silence
            FROM {sql.VALID_PINGS} WHERE {sql.before_hour(24)}
        )
    ) GROUP BY ALL"""
