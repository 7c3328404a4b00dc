"""Queries for ping ingestion, filtering and data quality checks."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingtrail.operators import panel, quality
from pingtrail.operators.prepare import is_identified
from pingtrail.plans import intake
from pingtrail.queries import sql_parts as sql
from pingtrail.sources.dataset import DataFolder, Dataset
from pingtrail.sources.days import Days
from pingtrail.sources.lookups import read_allowlist, read_cluster_map
from pingtrail.sources.pings import PingSource
from pingtrail.sources.scratch import scratch_path

# One example of each supported date selection format.
SELECTIONS = {
    "all": "all",
    "day": "2020-03-19",
    "month": "2020-04",
    "range": "2020-03-24..2020-04-02",
    "list": "2020-03-01,2020-03-15,2020-04-01,2020-04-15",
}


def tract_catalog(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Write the distinct tracts in the pings to a lookup file and read it back as an allowlist."""
    return intake.extract_catalog(
        spark, Dataset(spark, data_dir).location(), scratch_path(spark, "catalog")
    )


TRACT_CATALOG_SQL = "SELECT DISTINCT cvegeo FROM pings WHERE cvegeo IS NOT NULL"


def ping_day_store(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Summarize the daily ping partitions by date and state for each date selection format."""
    source = PingSource(spark, Dataset(spark, data_dir).export_day_folders())
    summaries = [
        panel.summarize_pings_by_state(source.require(Days.parse(date_spec))).select(
            F.lit(name).alias("selection"), "*"
        )
        for name, date_spec in SELECTIONS.items()
    ]
    return functools.reduce(DataFrame.unionByName, summaries)


PING_DAY_STORE_SQL = f"""
    SELECT selection, obs_date, cve_ent, count(*) AS num_pings, count(DISTINCT caid) AS devices,
           min(utc_timestamp) AS first_ts, max(utc_timestamp) AS last_ts
    FROM (
        SELECT *, unnest([
            'all',
            CASE WHEN obs_date = DATE '2020-03-19' THEN 'day' END,
            CASE WHEN {sql.MONTH} = '2020-04' THEN 'month' END,
            CASE WHEN obs_date BETWEEN DATE '2020-03-24' AND DATE '2020-04-02' THEN 'range' END,
            CASE WHEN obs_date IN ('2020-03-01', '2020-03-15', '2020-04-01', '2020-04-15') THEN 'list' END
        ]) AS selection FROM {sql.VALID_PINGS}
    ) WHERE selection IS NOT NULL GROUP BY ALL"""


def zone_filter(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Filter pings to the study area and write them as a separate dataset."""
    data = Dataset(spark, data_dir)
    allowlist_path = data.export_sheet("zone_allowlist")
    return intake.extract_study_area(
        spark, data.location(), allowlist_path, scratch_path(spark, "study-area")
    )


ZONE_FILTER_SQL = f"SELECT caid, utc_timestamp, cve_ent, cve_mun, cvegeo, obs_date FROM {sql.STUDY_AREA_PINGS}"


def device_panel_sample(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Write a deterministic 10% sample of devices and count pings and active days per device."""
    sample = intake.extract_sample(
        spark, Dataset(spark, data_dir).location(), scratch_path(spark, "sample")
    )
    return panel.summarize_device_activity(sample)


def lookup_audit(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Audit the allowlist and cluster lookups for duplicate, conflicting, unused and missing tract codes."""
    data = Dataset(spark, data_dir)
    allowlist = read_allowlist(spark, data.export_sheet("zone_allowlist"))
    return quality.lookup_audit(
        allowlist,
        read_cluster_map(spark, data.export_sheet("zone_clusters")),
        data.pings(),
    )


LOOKUP_AUDIT_SQL = """
    SELECT cvegeo, count(*) FILTER (origin = 'list') AS list_rows, count(*) FILTER (origin = 'map') AS map_rows,
           count(DISTINCT cluster_label) AS clusters, count(*) FILTER (origin = 'ping') AS num_pings
    FROM (
        SELECT cvegeo, 'map' AS origin, cluster_label FROM zone_clusters
        UNION ALL SELECT cvegeo, 'list', NULL FROM zone_allowlist
        UNION ALL SELECT cvegeo, 'ping', NULL FROM pings
    ) WHERE cvegeo IS NOT NULL GROUP BY ALL"""


def municipality_key_audit(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """List each raw municipality code in the pings, its derived keys and whether it matches the catalog."""
    data = Dataset(spark, data_dir)
    return quality.municipality_key_audit(data.pings(), data.table("municipalities"))


MUNICIPALITY_KEY_AUDIT_SQL = f"""
    SELECT cve_ent, cve_mun, {sql.FULL_KEY} AS cve_mun_full, {sql.UNDERSCORE_KEY} AS municipio,
           lpad({sql.FULL_KEY}, 5, '0') AS normalized,
           {sql.FULL_KEY} IN (SELECT cve_mun_full FROM municipalities) AS in_catalog,
           lpad({sql.FULL_KEY}, 5, '0') IN (SELECT cve_mun_full FROM municipalities) AS normalized_in_catalog, num_pings
    FROM (SELECT cve_ent, cve_mun, count(*) AS num_pings FROM pings GROUP BY ALL)
    WHERE cve_ent IS NOT NULL AND cve_mun IS NOT NULL"""


def ping_validation(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Validate regular and late pings, counting valid and quarantined rows by date and failure reason."""

    def validate_source(source_name: str) -> DataFrame:
        validation_counts = intake.validate_pings(
            spark,
            Dataset(spark, data_dir).location(source_name),
            scratch_path(spark, source_name),
        )
        return validation_counts.select(F.lit(source_name).alias("source"), "*")

    return validate_source("pings").unionByName(validate_source("late_pings"))


PING_VALIDATION_SQL = f"""
    SELECT source, obs_date,
           CASE WHEN coalesce(caid, '') = '' THEN 'no_device'
                WHEN utc_timestamp IS NULL THEN 'no_time'
                WHEN NOT {sql.before_hour(24)} THEN 'off_day'
                WHEN cve_ent || cve_mun || cvegeo IS NULL THEN 'unlocated'
                WHEN regexp_full_match(cve_ent, '[0-9]{{2}}') AND regexp_full_match(cve_mun, '[0-9]{{3}}')
                     AND cvegeo[:5] = cve_ent || cve_mun AND regexp_full_match(cvegeo[6:], '[0-9A-Z]{{8}}') THEN 'ok'
                ELSE 'bad_code' END AS verdict,
           count(*) AS num_rows
    FROM (SELECT 'pings' AS source, * FROM pings UNION ALL BY NAME SELECT 'late_pings' AS source, * FROM late_pings)
    GROUP BY ALL"""


def late_ping_merge(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Upsert late-arriving pings and count kept, replaced and inserted rows by date and location."""
    data = Dataset(spark, data_dir)
    target_path = data.export_day_folders()
    applied_changes = intake.merge_late_pings(
        spark, data.path("late_pings"), target_path, data.study.days
    )
    return quality.summarize_merge(
        PingSource(spark, target_path).read().filter(is_identified()), applied_changes
    )


LATE_PING_MERGE_SQL = f"""
    WITH winners AS (
        FROM late_pings WHERE caid IS NOT NULL AND utc_timestamp IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY obs_date, caid, utc_timestamp
            ORDER BY received_at DESC, batch_id DESC, cvegeo NULLS LAST, cve_ent NULLS LAST, cve_mun NULLS LAST)
    )
    SELECT obs_date, cve_ent, cve_mun, cvegeo, count(*) FILTER (fate = 'kept') AS kept,
           count(*) FILTER (fate = 'replaced') AS replaced, count(*) FILTER (fate = 'inserted') AS inserted
    FROM (
        SELECT *, 'kept' AS fate FROM {sql.VALID_PINGS} ANTI JOIN winners USING (obs_date, caid, utc_timestamp)
        UNION ALL BY NAME
        SELECT *, 'replaced' AS fate FROM winners SEMI JOIN pings USING (obs_date, caid, utc_timestamp)
        UNION ALL BY NAME
        SELECT *, 'inserted' AS fate FROM winners ANTI JOIN pings USING (obs_date, caid, utc_timestamp)
    ) GROUP BY ALL"""


def device_count_anomalies(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Detect feed outages and surges by comparing each state's daily device count with the prior seven-day median."""
    return quality.device_count_anomalies(Dataset(spark, data_dir).pings())


DEVICE_COUNT_ANOMALIES_SQL = f"""
    WITH seen AS (FROM {sql.pings_with_known_place("cve_ent")}),
    calendar AS (
        SELECT unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date FROM seen
    ),
    series AS (
        SELECT obs_date, cve_ent, count(DISTINCT caid) AS devices
        FROM (FROM calendar, (SELECT DISTINCT cve_ent FROM seen)) LEFT JOIN seen USING (obs_date, cve_ent) GROUP BY ALL
    )
    SELECT *, CASE WHEN devices < usual / 2 THEN 'drop' WHEN devices > usual * 2 THEN 'surge' ELSE 'normal' END AS flag
    FROM (
        SELECT s.obs_date, s.cve_ent, s.devices, CASE WHEN count(b.devices) >= 3 THEN median(b.devices) END AS usual
        FROM series s LEFT JOIN series b ON s.cve_ent = b.cve_ent AND s.obs_date - b.obs_date BETWEEN 1 AND 7
        GROUP BY ALL
    )"""


def implausible_jumps(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Find devices moving between municipalities at over 200 km/h, which suggests shared IDs or location errors."""
    data = Dataset(spark, data_dir)
    return quality.implausible_jumps(data.pings(), data.table("municipalities"))


IMPLAUSIBLE_JUMPS_SQL = f"""
    SELECT caid, count(*) AS moves, count(*) FILTER (jump) AS jumps, max(km) FILTER (jump) AS longest_km
    FROM (
        SELECT caid, sqrt((a.x_km - b.x_km) ^ 2 + (a.y_km - b.y_km) ^ 2) AS km, 18 * km > arrived_ts - left_ts AS jump
        FROM {sql.moves(f"(FROM {sql.MUNICIPALITY_PINGS} SEMI JOIN {sql.CENTRES} USING (place))")}
        JOIN {sql.CENTRES} a ON origen = a.place JOIN {sql.CENTRES} b ON destino = b.place
    ) GROUP BY caid HAVING jumps > 0"""
