"""Queries for resident device counts and panel coverage and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pingtrail.operators import counts, panel
from pingtrail.plans.backfill import with_run_number
from pingtrail.plans.counts import (
    COUNT_METHODS,
    backfill_counts,
    compare_counts,
    count_residents,
    restate_counts,
    summarize_activation,
)
from pingtrail.queries import sql_parts as sql
from pingtrail.sources.dataset import DataFolder, Dataset
from pingtrail.sources.days import Days
from pingtrail.sources.scratch import scratch_path

LOCAL_TIME_ZONE = "America/Mexico_City"
# Dates published before the late-arriving pings were received.
FIRST_RELEASE = Days.between("2020-03-15", "2020-03-22")


def _publish_counts(
    spark: SparkSession, data_dir: DataFolder, method: str
) -> DataFrame:
    return count_residents(
        spark,
        Dataset(spark, data_dir).location(),
        scratch_path(spark, method),
        method=method,
    )


def count_hybrid(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Count resident devices per municipality and day using night dwell time, falling back to the first ping."""
    return count_residents(
        spark, Dataset(spark, data_dir).day_folders(), scratch_path(spark, "hybrid")
    )


COUNT_HYBRID_SQL = sql.home_counts(sql.hybrid_homes(sql.MUNICIPALITY_PINGS))


def count_hybrid_local_time(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Compute hybrid counts with a night window of 00:00-08:00 local time, accounting for daylight saving time."""
    return COUNT_METHODS["hybrid_00_08"].count(
        Dataset(spark, data_dir).pings(), LOCAL_TIME_ZONE
    )


_LOCAL_NIGHT = f"""
    utc_timestamp >= epoch(timezone('{LOCAL_TIME_ZONE}', obs_date + TIME '00:00'))
    AND utc_timestamp < epoch(timezone('{LOCAL_TIME_ZONE}', obs_date + TIME '08:00'))"""
COUNT_HYBRID_LOCAL_TIME_SQL = sql.home_counts(
    sql.hybrid_homes(sql.MUNICIPALITY_PINGS, _LOCAL_NIGHT)
)


def count_first_ping(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Count devices per day by the municipality of their first ping with a known location."""
    return _publish_counts(spark, data_dir, "first_ping")


COUNT_FIRST_PING_SQL = sql.home_counts(sql.first_homes(sql.MUNICIPALITY_PINGS))


def count_first_ping_underscore(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Compute first-ping counts by the underscore-separated key used in the origin-destination files."""
    return _publish_counts(spark, data_dir, "first_ping_underscore")


COUNT_FIRST_PING_UNDERSCORE_SQL = sql.home_counts(
    sql.first_homes(sql.UNDERSCORE_KEY_PINGS), "municipio"
)


def count_first_ping_bare(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Compute first-ping counts by municipality code without the state prefix, grouping unknown locations as null."""
    return _publish_counts(spark, data_dir, "first_ping_bare")


COUNT_FIRST_PING_BARE_SQL = sql.home_counts(
    sql.first_homes(sql.pings_with_place("cve_mun")), "cve_mun"
)


def count_night_00_05(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Count devices per day by the municipality with their longest dwell time before 05:00, with no fallback."""
    return _publish_counts(spark, data_dir, "night_00_05")


COUNT_NIGHT_00_05_SQL = sql.home_counts(
    sql.night_homes(sql.MUNICIPALITY_PINGS, sql.before_hour(5))
)


def count_night_00_08(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Count devices per day by the municipality with their longest dwell time before 08:00, with no fallback."""
    return _publish_counts(spark, data_dir, "night_00_08")


COUNT_NIGHT_00_08_SQL = sql.home_counts(
    sql.night_homes(sql.MUNICIPALITY_PINGS, sql.before_hour(8))
)


def first_activation(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return each device's first daily timestamp with a known location and whether it is before 08:00."""
    return counts.get_first_activations(Dataset(spark, data_dir).pings())


FIRST_ACTIVATION_SQL = f"""
    SELECT obs_date, caid, min(utc_timestamp) AS primer_ping,
           if(min({sql.SECOND_OF_DAY}) < 8 * 3600, 'antes_08', 'despues_08') AS grupo
    FROM {sql.MUNICIPALITY_PINGS} GROUP BY obs_date, caid"""


def activation_by_day(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Count devices per day, split by whether they were first seen before 08:00."""
    summary_path = f"{scratch_path(spark, 'activation')}/primer_ping_08.csv"
    return summarize_activation(
        spark, Dataset(spark, data_dir).location(), summary_path
    )


ACTIVATION_BY_DAY_SQL = f"""
    SELECT obs_date AS fecha, count(*) FILTER (grupo = 'antes_08') AS antes_08,
           count(*) FILTER (grupo = 'despues_08') AS despues_08
    FROM ({FIRST_ACTIVATION_SQL}) GROUP BY ALL"""


def compare_home_methods(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Combine counts from the two night-dwell methods and the first-ping method, with one column per method."""
    method_paths = {
        method: scratch_path(spark, method)
        for method in ("night_00_08", "night_00_05", "first_ping")
    }
    for method, path in method_paths.items():
        count_residents(spark, Dataset(spark, data_dir).location(), path, method=method)
    return compare_counts(spark, **method_paths, output=scratch_path(spark, "combined"))


COMPARE_HOME_METHODS_SQL = f"""
    WITH counts AS (
        SELECT *, 8 AS night FROM ({COUNT_NIGHT_00_08_SQL})
        UNION ALL SELECT *, 5 FROM ({COUNT_NIGHT_00_05_SQL})
        UNION ALL SELECT *, 0 FROM ({COUNT_FIRST_PING_SQL})
    )
    SELECT obs_date, lpad(cve_mun_full, 5, '0') AS cve_mun_full,
           CAST(sum(if(night = 8, num_dispositivos, 0)) AS BIGINT) AS num_dispositivos_home_00_08,
           CAST(sum(if(night = 5, num_dispositivos, 0)) AS BIGINT) AS num_dispositivos_home_00_05,
           CAST(sum(if(night = 0, num_dispositivos, 0)) AS BIGINT) AS num_dispositivos_home_primero
    FROM counts WHERE obs_date IN (SELECT obs_date FROM counts WHERE night = 8) GROUP BY 1, 2"""


def backfill_home_counts(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return counts after three backfills: the first release, the remaining dates including late pings, and a no-op."""
    data = Dataset(spark, data_dir)
    output_path = scratch_path(spark, "hybrid")
    all_sources = [data.location(), data.location("late_pings")]
    runs = [
        backfill_counts(spark, data.location(), output_path, FIRST_RELEASE),
        backfill_counts(spark, all_sources, output_path),
        backfill_counts(spark, all_sources, output_path),
    ]
    return with_run_number(COUNT_METHODS["hybrid"].files.read(spark, output_path), runs)


BACKFILL_HOME_COUNTS_SQL = f"""
    WITH released AS (SELECT obs_date FROM pings WHERE obs_date BETWEEN DATE '2020-03-15' AND DATE '2020-03-22')
    SELECT *, 1 AS run FROM ({COUNT_HYBRID_SQL}) SEMI JOIN released USING (obs_date)
    UNION ALL
    SELECT *, 2 FROM ({sql.home_counts(sql.hybrid_homes(sql.pings_with_known_place(sql.FULL_KEY, sql.PINGS_WITH_LATE)))})
    ANTI JOIN released USING (obs_date)"""


def restate_home_counts(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return the published first-ping counts that change when late-arriving pings are included."""
    data = Dataset(spark, data_dir)
    output_path = scratch_path(spark, "first_ping")
    count_residents(spark, data.location(), output_path, method="first_ping")
    return restate_counts(
        spark,
        data.location(),
        data.location("late_pings"),
        output_path,
        method="first_ping",
    )


RESTATE_HOME_COUNTS_SQL = f"""
    SELECT obs_date, cve_mun_full, coalesce(a.num_dispositivos, 0) AS old_count,
           coalesce(b.num_dispositivos, 0) AS new_count
    FROM ({COUNT_FIRST_PING_SQL}) a
    FULL JOIN ({sql.home_counts(sql.first_homes(sql.pings_with_known_place(sql.FULL_KEY, sql.PINGS_WITH_LATE)))}) b
    USING (obs_date, cve_mun_full)
    WHERE old_count <> new_count"""


def panel_coverage(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Compute resident devices per 1,000 inhabitants for every municipality and day."""
    data = Dataset(spark, data_dir)
    return panel.compute_coverage(
        COUNT_METHODS["first_ping"].count(data.pings()), data.table("municipalities")
    )


PANEL_COVERAGE_SQL = f"""
    WITH counts AS ({COUNT_FIRST_PING_SQL})
    SELECT obs_date, cve_mun_full, coalesce(c.num_dispositivos, 0) AS num_dispositivos,
           CASE WHEN population > 0 THEN 1000 * coalesce(c.num_dispositivos, 0) / population END AS per_thousand
    FROM (FROM municipalities, (SELECT DISTINCT obs_date FROM counts))
    LEFT JOIN counts c USING (obs_date, cve_mun_full)"""


def panel_retention(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Compute device retention by first-seen cohort to distinguish panel churn from real change."""
    return panel.compute_retention(Dataset(spark, data_dir).pings())


PANEL_RETENTION_SQL = f"""
    SELECT cohort_date, obs_date, count(DISTINCT caid) AS devices, cohort_size, devices / cohort_size AS retention
    FROM {sql.VALID_PINGS} JOIN (
        SELECT caid, min(obs_date) AS cohort_date, count(*) OVER (PARTITION BY min(obs_date)) AS cohort_size
        FROM {sql.VALID_PINGS} GROUP BY caid
    ) USING (caid) GROUP BY cohort_date, obs_date, cohort_size"""
