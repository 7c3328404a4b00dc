"""Reports on device visits to tracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pingtrail.operators import overlap, privacy, similarity, sketches, visits
from pingtrail.plans.visits import (
    VISITS,
    VisitShares,
    compute_visit_shares,
    run_monthly_visits,
    sketch_visitors,
)
from pingtrail.queries import sql_parts as sql
from pingtrail.sources.dataset import DataFolder, Dataset
from pingtrail.sources.scratch import scratch_path

_PINGS_WITH_HOME = (
    f"(FROM {sql.VALID_PINGS} JOIN {sql.TRACT_HOMES} USING (obs_date, caid))"
)


def _build_visits(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    return visits.first_ping_visits(Dataset(spark, data_dir).pings())


def monthly_visit_network(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return each device's home and daily ping count per tract, built from home files and monthly panels."""
    return run_monthly_visits(
        spark, Dataset(spark, data_dir).day_folders(), scratch_path(spark, "visits")
    )


MONTHLY_VISIT_NETWORK_SQL = f"""
    SELECT {sql.DATE_PARTS}, caid, home, cvegeo AS location, count(cvegeo) AS numpings
    FROM {_PINGS_WITH_HOME} GROUP BY ALL"""


def monthly_visit_network_in_zones(
    spark: SparkSession, data_dir: DataFolder
) -> DataFrame:
    """Build the visit network for devices with a home in the study area, including their visits outside it."""
    data = Dataset(spark, data_dir)
    allowlist_path = data.export_sheet("zone_allowlist")
    return run_monthly_visits(
        spark, data.location(), scratch_path(spark, "visits"), allowlist=allowlist_path
    )


MONTHLY_VISIT_NETWORK_IN_ZONES_SQL = f"""
    SELECT {sql.DATE_PARTS}, caid, home, cvegeo AS location, count(cvegeo) AS numpings
    FROM {sql.VALID_PINGS} JOIN {sql.first_homes(sql.pings_with_place("cvegeo", sql.STUDY_AREA_PINGS))} USING (obs_date, caid)
    GROUP BY ALL"""


def home_location_totals(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Aggregate the visit network across devices into monthly ping counts per home tract and visited tract."""
    return visits.home_location_totals(_build_visits(spark, data_dir))


HOME_LOCATION_TOTALS_SQL = f"""
    SELECT year, month, home, location, CAST(sum(numpings) AS BIGINT) AS numpings
    FROM ({MONTHLY_VISIT_NETWORK_SQL}) GROUP BY ALL"""


def location_totals(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Count pings per tract and month, used as the denominator of the visit shares."""
    return visits.pings_per_location(Dataset(spark, data_dir).pings())


LOCATION_TOTALS_SQL = f"""
    SELECT year, month, cvegeo AS location, count(cvegeo) AS norm
    FROM (SELECT {sql.DATE_PARTS}, cvegeo FROM {sql.VALID_PINGS}) GROUP BY ALL"""

_LABELLED_TOTALS = f"""(
    SELECT t.*, cluster_label AS cluster, norm
    FROM ({HOME_LOCATION_TOTALS_SQL}) t
    LEFT JOIN ({LOCATION_TOTALS_SQL}) USING (year, month, location)
    LEFT JOIN (SELECT DISTINCT cvegeo, cluster_label FROM zone_clusters) ON home = cvegeo
)"""


def _build_share_tables(spark: SparkSession, data_dir: DataFolder) -> VisitShares:
    network_path = scratch_path(spark, "visits")
    clusters_path = Dataset(spark, data_dir).export_sheet("zone_clusters")
    VISITS.write(_build_visits(spark, data_dir), network_path)
    return compute_visit_shares(
        spark, network_path, clusters_path, scratch_path(spark, "shares")
    )


def visit_share_by_home(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Compute the share of each tract's monthly pings by home tract, labelled with the home's cluster."""
    return _build_share_tables(spark, data_dir).by_home


VISIT_SHARE_BY_HOME_SQL = (
    f"SELECT * EXCLUDE (norm), numpings / norm AS norm_numpings FROM {_LABELLED_TOTALS}"
)


def visit_share_by_cluster(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Compute monthly shares by home cluster, merging only rows with equal totals to match the existing series."""
    return _build_share_tables(spark, data_dir).by_cluster


VISIT_SHARE_BY_CLUSTER_SQL = f"""
    SELECT year, month, cluster, location, t.numpings * count(*) AS numpings,
           t.numpings * count(*) / norm AS norm_numpings
    FROM {_LABELLED_TOTALS} t GROUP BY year, month, cluster, location, norm, t.numpings"""


def visit_share_by_cluster_merged(
    spark: SparkSession, data_dir: DataFolder
) -> DataFrame:
    """Compute ping shares with one row per month, visited tract and home cluster."""
    clusters_df = Dataset(spark, data_dir).table("zone_clusters")
    return visits.share_by_cluster(
        home_location_totals(spark, data_dir), clusters_df, merge=True
    )


VISIT_SHARE_BY_CLUSTER_MERGED_SQL = f"""
    SELECT year, month, cluster, location, CAST(sum(t.numpings) AS BIGINT) AS numpings,
           sum(t.numpings) / any_value(norm) AS norm_numpings
    FROM {_LABELLED_TOTALS} t GROUP BY ALL"""


def location_catchment(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Compute each tract's monthly ping count and the diversity of its visitors' home tracts."""
    return visits.location_catchment(_build_visits(spark, data_dir))


LOCATION_CATCHMENT_SQL = f"""
    SELECT obs_month, cvegeo AS location, count(*) AS norm, count(DISTINCT caid) AS visitors,
           count(DISTINCT home) AS num_homes, avg(CAST(home <> cvegeo AS INTEGER)) AS outside_share,
           avg(ln(from_any / nullif(from_same, 0))) AS entropy
    FROM (
        SELECT *, count(home) OVER (PARTITION BY obs_month, cvegeo, home) AS from_same,
               count(home) OVER (PARTITION BY obs_month, cvegeo) AS from_any
        FROM (SELECT *, {sql.MONTH} AS obs_month FROM {_PINGS_WITH_HOME}) WHERE cvegeo IS NOT NULL
    ) GROUP BY ALL"""


def home_shared_places(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """For each home tract, return the top five other home tracts by number of visited tracts in common."""
    return similarity.shared_places(_build_visits(spark, data_dir))


HOME_SHARED_PLACES_SQL = f"""
    WITH places AS (
        SELECT *, count(*) OVER (PARTITION BY home) AS size
        FROM (SELECT DISTINCT home, cvegeo FROM {_PINGS_WITH_HOME} WHERE home IS NOT NULL AND cvegeo IS NOT NULL)
    )
    SELECT home, CAST(row_number() OVER (PARTITION BY home ORDER BY shared DESC, other_home) AS INTEGER) AS place_rank,
           other_home, shared, shared / (sizes - shared) AS jaccard
    FROM (
        SELECT a.home, b.home AS other_home, a.size + b.size AS sizes, count(*) AS shared
        FROM places a JOIN places b ON a.cvegeo = b.cvegeo AND a.home <> b.home GROUP BY ALL
    ) QUALIFY place_rank <= 5"""


def approx_unique_visitors(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Estimate distinct devices per tract by day, by month and overall from stored daily sketches."""
    sketches_df = sketch_visitors(
        spark, Dataset(spark, data_dir).location(), scratch_path(spark, "sketches")
    )
    return sketches.unique_visitors(sketches_df)


def approx_visitor_overlap(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Find pairs of tracts whose sets of visiting devices largely overlap."""
    return overlap.compute_visitor_overlap(Dataset(spark, data_dir).pings())


def reidentification_risk(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Compute monthly anonymity set sizes from each device's most visited tracts; 1 means uniquely identifiable."""
    return privacy.compute_anonymity_sets(Dataset(spark, data_dir).pings())


REIDENTIFICATION_RISK_SQL = f"""
    SELECT obs_month, caid, len(ranked) AS places,
           count(*) OVER (PARTITION BY obs_month, ranked[1]) AS same_top1,
           count(*) OVER (PARTITION BY obs_month, list_sort(ranked[:2])) AS same_top2,
           count(*) OVER (PARTITION BY obs_month, list_sort(ranked[:3])) AS same_top3,
           count(*) OVER (PARTITION BY obs_month, list_sort(ranked)) AS same_all
    FROM (
        SELECT obs_month, caid, list(cvegeo ORDER BY n DESC, cvegeo) AS ranked
        FROM (SELECT {sql.MONTH} AS obs_month, caid, cvegeo, count(*) AS n FROM {sql.TRACT_PINGS} GROUP BY ALL)
        GROUP BY ALL
    )"""
