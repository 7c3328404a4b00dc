"""Queries for inferred device home locations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pingtrail.functions.zones import MUNICIPALITY
from pingtrail.operators import counts, homes
from pingtrail.plans.home_history import load_home_history
from pingtrail.plans.homes import (
    assign_municipality_homes,
    assign_tract_homes,
    build_home_panel,
    publish_tract_homes,
)
from pingtrail.queries import sql_parts as sql
from pingtrail.sources.dataset import DataFolder, Dataset
from pingtrail.sources.days import Days, collect_distinct_dates
from pingtrail.sources.pings import PingSource
from pingtrail.sources.scratch import scratch_path

# Start date of the second incremental load; the initial load covers all earlier dates.
SECOND_LOAD = date(2020, 4, 1)


def home_first_tract(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Assign each device's daily home tract from its first ping, as published in the daily home files."""
    return assign_tract_homes(
        spark, Dataset(spark, data_dir).location(), scratch_path(spark, "homes")
    )


HOME_FIRST_TRACT_SQL = f"SELECT obs_date, caid, home AS cvegeo FROM {sql.TRACT_HOMES}"


def home_first_tract_in_zones(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Assign each device's daily home tract from its first ping in a tract on the study area allowlist."""
    data = Dataset(spark, data_dir)
    allowlist_path = data.export_sheet("zone_allowlist")
    return assign_tract_homes(
        spark, data.location(), scratch_path(spark, "homes"), allowlist=allowlist_path
    )


HOME_FIRST_TRACT_IN_ZONES_SQL = f"""
    SELECT obs_date, caid, home AS cvegeo FROM {sql.first_homes(sql.pings_with_place("cvegeo", sql.STUDY_AREA_PINGS))}"""


def home_first_municipality(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Assign each device's daily home from its first ping's municipality code, without the state prefix."""
    return assign_municipality_homes(
        spark, Dataset(spark, data_dir).location(), scratch_path(spark, "homes")
    )


HOME_FIRST_MUNICIPALITY_SQL = f"SELECT obs_date, caid, home AS cve_mun FROM {sql.first_homes(sql.pings_with_place('cve_mun'))}"


def home_panel(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Union the daily home files into the monthly panels used to build the visit network."""
    pings = Dataset(spark, data_dir).pings()
    homes_path = scratch_path(spark, "homes")
    publish_tract_homes(pings, homes_path, collect_distinct_dates(pings))
    return build_home_panel(spark, homes_path, scratch_path(spark, "panel"))


HOME_PANEL_SQL = f"SELECT obs_date AS date, {sql.DATE_PARTS}, caid, home AS ageb FROM {sql.TRACT_HOMES}"


def home_summary(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Count devices and distinct home zones per date for each first-ping assignment level."""
    data = Dataset(spark, data_dir)
    return homes.summarize_first_ping_homes(data.pings(), data.table("zone_allowlist"))


HOME_SUMMARY_SQL = f"""
    SELECT obs_date, level, count(DISTINCT caid) AS devices, count(DISTINCT home) AS zones
    FROM (
        SELECT *, 'tract' AS level FROM {sql.TRACT_HOMES}
        UNION ALL SELECT *, 'municipality' FROM {sql.first_homes(sql.pings_with_place("cve_mun"))}
        UNION ALL SELECT *, 'tract_in_zones' FROM {sql.first_homes(sql.pings_with_place("cvegeo", sql.STUDY_AREA_PINGS))}
    ) GROUP BY ALL"""


def night_dwell_time(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Compute dwell time per device and municipality for the 00:00-05:00 and 00:00-08:00 windows."""
    return homes.compute_night_dwell(Dataset(spark, data_dir).pings())


NIGHT_DWELL_TIME_SQL = f"""
    SELECT end_hour, obs_date, caid, place AS cve_mun_full, seconds AS tiempo_total
    FROM (
        SELECT 5 AS end_hour, * FROM {sql.dwell(sql.MUNICIPALITY_PINGS, sql.before_hour(5))}
        UNION ALL SELECT 8, * FROM {sql.dwell(sql.MUNICIPALITY_PINGS, sql.before_hour(8))}
    )"""


def home_night_dwell(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Infer each device's home municipality from its longest dwell time before 05:00, with no fallback."""
    return homes.night_homes(Dataset(spark, data_dir).pings())


HOME_NIGHT_DWELL_SQL = f"""
    SELECT obs_date, caid, home AS cve_mun_full FROM {sql.night_homes(sql.MUNICIPALITY_PINGS, sql.before_hour(5))}"""


def home_hybrid(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return each device's daily home municipality with the inference method and first ping time."""
    homes_df = homes.hybrid_homes(Dataset(spark, data_dir).pings()).withColumnRenamed(
        "first_ts", "primer_ping"
    )
    return homes_df.withColumn("grupo", counts.activation_group("primer_ping"))


HOME_HYBRID_SQL = f"""
    SELECT obs_date, caid, home AS cve_mun_full, if(by_night, 'night', 'first_ping') AS method, first_ts AS primer_ping,
           if(first_ts < epoch(obs_date + INTERVAL 8 HOUR), 'antes_08', 'despues_08') AS grupo
    FROM {sql.hybrid_homes(sql.MUNICIPALITY_PINGS)}"""


def home_method_agreement(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Count how often the first-ping method and the two night-dwell methods agree on a device's home."""
    return homes.compute_method_agreement(Dataset(spark, data_dir).pings())


HOME_METHOD_AGREEMENT_SQL = f"""
    SELECT obs_date, count(*) AS devices, count(s.home) AS night_05, count(l.home) AS night_08,
           count(*) FILTER (f.home = s.home) AS same_first_05, count(*) FILTER (f.home = l.home) AS same_first_08,
           count(*) FILTER (s.home = l.home) AS same_05_08
    FROM {sql.first_homes(sql.MUNICIPALITY_PINGS)} f
    LEFT JOIN {sql.night_homes(sql.MUNICIPALITY_PINGS, sql.before_hour(5))} s USING (obs_date, caid)
    LEFT JOIN {sql.night_homes(sql.MUNICIPALITY_PINGS, sql.before_hour(8))} l USING (obs_date, caid)
    GROUP BY obs_date"""


def monthly_usual_home(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return the most frequent home tract per device and month, with the number of days it was assigned."""
    return homes.infer_usual_homes(
        homes.infer_first_ping_homes(Dataset(spark, data_dir).pings()), "cvegeo"
    )


MONTHLY_USUAL_HOME_SQL = f"""
    SELECT obs_month, caid, first(home ORDER BY n DESC, home) FILTER (home IS NOT NULL) AS cvegeo,
           max(if(home IS NULL, 0, n)) AS home_days, CAST(sum(n) AS BIGINT) AS days_seen, count(home) AS num_homes
    FROM (SELECT {sql.MONTH} AS obs_month, caid, home, count(*) AS n FROM {sql.TRACT_HOMES} GROUP BY ALL)
    GROUP BY ALL"""


def home_relocation_flows(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Count month-to-month device flows between usual home municipalities, including unchanged homes."""
    daily_homes = homes.infer_first_ping_homes(
        Dataset(spark, data_dir).pings(), MUNICIPALITY, skip_unlocated=True
    )
    return homes.compute_relocation_flows(
        homes.infer_usual_homes(daily_homes, MUNICIPALITY.column), MUNICIPALITY.column
    )


HOME_RELOCATION_FLOWS_SQL = f"""
    WITH usual AS (
        SELECT began, caid, first(home ORDER BY n DESC, home) AS home
        FROM (
            SELECT date_trunc('month', obs_date) AS began, caid, home, count(*) AS n
            FROM {sql.first_homes(sql.MUNICIPALITY_PINGS)} GROUP BY ALL
        ) WHERE n >= 2 GROUP BY ALL
    )
    SELECT *, devices / sum(devices) OVER (PARTITION BY obs_month, from_mun) AS share
    FROM (
        SELECT strftime(b.began, '%Y-%m') AS obs_month, a.home AS from_mun, b.home AS to_mun, count(*) AS devices
        FROM usual a JOIN usual b ON a.caid = b.caid AND a.began + INTERVAL 1 MONTH = b.began GROUP BY ALL
    )"""


def home_history(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return each device's home tract history (SCD Type 2) after two regular loads and one of late-arriving pings."""
    data = Dataset(spark, data_dir)
    history_path = scratch_path(spark, "history")
    dates = PingSource(spark, data.location()).dates()
    load_home_history(
        spark,
        data.location(),
        history_path,
        Days.of(day for day in dates if day < SECOND_LOAD),
    )
    load_home_history(
        spark,
        data.location(),
        history_path,
        Days.of(day for day in dates if day >= SECOND_LOAD),
    )
    return load_home_history(spark, data.location("late_pings"), history_path)


HOME_HISTORY_SQL = f"""
    SELECT caid, min(obs_date) AS valid_from,
           lead(min(obs_date)) OVER (PARTITION BY caid ORDER BY min(obs_date)) AS valid_to,
           home AS cvegeo, max(obs_date) AS last_seen, count(*) AS num_days
    FROM (
        SELECT *, row_number() OVER (PARTITION BY caid ORDER BY obs_date)
                  - row_number() OVER (PARTITION BY caid, home ORDER BY obs_date) AS island
        FROM {sql.first_homes(sql.pings_with_place("cvegeo", sql.PINGS_WITH_LATE))} WHERE home IS NOT NULL
    ) GROUP BY caid, home, island"""
