"""Reports on mobility behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pingtrail.functions.zones import TRACT
from pingtrail.operators import behaviour
from pingtrail.operators.tracks import stays
from pingtrail.queries import sql_parts as sql
from pingtrail.sources.dataset import DataFolder, Dataset


def stay_at_home_index(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return the daily share of each municipality's resident devices that never leave their home tract."""
    return behaviour.stay_at_home_index(Dataset(spark, data_dir).pings())


STAY_AT_HOME_INDEX_SQL = f"""
    SELECT obs_date, home[:5] AS cve_mun_full, count(*) AS devices, count(*) FILTER (at_home) AS stayed,
           avg(CAST(at_home AS INTEGER)) AS share
    FROM (
        SELECT obs_date, caid, home, bool_and(place = home) AS at_home
        FROM {sql.TRACT_PINGS} JOIN {sql.first_homes(sql.TRACT_PINGS)} USING (obs_date, caid)
        GROUP BY ALL HAVING count(DISTINCT utc_timestamp) >= 2
    ) GROUP BY ALL"""


def stay_episodes(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Sessionize each device's daily pings into stays of at least five minutes in one tract."""
    return stays(Dataset(spark, data_dir).pings(), TRACT)


STAY_EPISODES_SQL = f"""
    SELECT obs_date, caid, min(utc_timestamp) AS start_ts, max(utc_timestamp) AS end_ts, cvegeo, count(*) AS num_pings
    FROM (
        SELECT *, n - row_number() OVER (PARTITION BY obs_date, caid, cvegeo ORDER BY n) AS island
        FROM {sql.numbered_pings(sql.TRACT_PINGS)}
    ) GROUP BY obs_date, caid, cvegeo, island HAVING end_ts - start_ts >= 300"""


def commuting_matrix(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Count commuters between tracts, using each device's night-time tract and weekday work tract."""
    return behaviour.commuting_matrix(Dataset(spark, data_dir).pings())


COMMUTING_MATRIX_SQL = f"""
    WITH habits AS (
        SELECT caid, cvegeo, count(DISTINCT obs_date) FILTER ({sql.before_hour(5)}) AS nights,
               count(DISTINCT obs_date) FILTER (
                   {sql.SECOND_OF_DAY} BETWEEN 9 * 3600 AND 17 * 3600 - 1 AND isodow(obs_date) <= 5) AS workdays
        FROM {sql.TRACT_PINGS} GROUP BY caid, cvegeo
    )
    SELECT home, workplace, count(*) AS devices, count(*) / sum(count(*)) OVER (PARTITION BY home) AS share
    FROM (SELECT caid, first(cvegeo ORDER BY nights DESC, cvegeo) AS home
          FROM habits WHERE nights > 0 GROUP BY caid)
    JOIN (SELECT caid, first(cvegeo ORDER BY workdays DESC, cvegeo) AS workplace
          FROM habits WHERE workdays > 0 GROUP BY caid)
    USING (caid) GROUP BY home, workplace"""


def hourly_presence(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Count the residents and visitors in each municipality per hour."""
    return behaviour.hourly_presence(Dataset(spark, data_dir).pings())


HOURLY_PRESENCE_SQL = f"""
    SELECT obs_date, CAST({sql.SECOND_OF_DAY} // 3600 AS INTEGER) AS utc_hour, place AS cve_mun_full,
           count(DISTINCT caid) FILTER (place = home) AS residents,
           count(DISTINCT caid) FILTER (place <> home) AS visitors
    FROM {sql.MUNICIPALITY_PINGS} JOIN {sql.first_homes(sql.MUNICIPALITY_PINGS)} USING (obs_date, caid)
    WHERE {sql.before_hour(24)} GROUP BY ALL"""


def device_travel_range(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return each device's monthly radius of gyration and location entropy."""
    dataset = Dataset(spark, data_dir)
    return behaviour.compute_travel_range(
        dataset.pings(), dataset.table("municipalities")
    )


DEVICE_TRAVEL_RANGE_SQL = f"""
    SELECT {sql.MONTH} AS obs_month, caid, count(*) AS num_pings, count(DISTINCT place) AS places,
           entropy(place) * ln(2) AS entropy,
           if(count(DISTINCT place) = 1, 0, sqrt(var_pop(x_km) + var_pop(y_km))) AS gyration_km
    FROM {sql.MUNICIPALITY_PINGS} JOIN {sql.CENTRES} USING (place) GROUP BY 1, 2"""


def device_exposure(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return each device's daily exposure, counting other devices in the same tract and five-minute bin."""
    return behaviour.device_exposure(Dataset(spark, data_dir).pings())


DEVICE_EXPOSURE_SQL = f"""
    SELECT obs_date, caid, count(*) AS cells, CAST(sum(company) AS BIGINT) AS exposure, max(company) AS peak
    FROM (
        SELECT *, count(*) OVER (PARTITION BY obs_date, cvegeo, bin) - 1 AS company
        FROM (SELECT DISTINCT obs_date, cvegeo, {sql.TIME_BIN} AS bin, caid FROM {sql.TRACT_PINGS})
    ) GROUP BY ALL"""
