"""Queries for contact networks between home tracts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pingtrail.operators import contacts
from pingtrail.operators.homes import infer_first_ping_homes
from pingtrail.plans.contacts import (
    CONTACTS,
    ContactTotals,
    build_contact_network,
    load_contact_totals,
    run_daily_networks,
)
from pingtrail.plans.homes import publish_tract_homes, filter_to_study_area
from pingtrail.queries import sql_parts as sql
from pingtrail.sources.dataset import DataFolder, Dataset
from pingtrail.sources.days import Days, collect_distinct_dates
from pingtrail.sources.scratch import scratch_path

# Start date of the second incremental load; the initial load covers all earlier dates.
SECOND_LOAD = date(2020, 4, 1)


def _build_network_from_home_files(data: Dataset, allowlist: str | None) -> DataFrame:
    pings = data.pings()
    homes_path = scratch_path(data.spark, "homes")
    publish_tract_homes(
        filter_to_study_area(pings, allowlist),
        homes_path,
        collect_distinct_dates(pings),
    )
    output_path = scratch_path(data.spark, "contacts")
    return build_contact_network(
        data.spark, data.location(), homes_path, output_path, allowlist=allowlist
    )


def contact_network(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Build the daily contact network between home tracts from co-presence in the same tract and five-minute bin."""
    return _build_network_from_home_files(Dataset(spark, data_dir), None)


CONTACT_NETWORK_SQL = sql.contacts(sql.presence_cells())


def contact_network_in_zones(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Build the daily contact network with homes and contacts restricted to the study area."""
    data = Dataset(spark, data_dir)
    return _build_network_from_home_files(data, data.export_sheet("zone_allowlist"))


CONTACT_NETWORK_IN_ZONES_SQL = sql.contacts(sql.presence_cells(sql.STUDY_AREA_PINGS))


def contact_network_devices(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Build the daily contact network over the full 24 hours, counting distinct devices instead of pings."""
    return contacts.aggregate_daily_contacts(
        contacts.build_first_ping_cells(
            Dataset(spark, data_dir).pings(), contacts.BY_DEVICES
        )
    )


CONTACT_NETWORK_DEVICES_SQL = sql.contacts(
    sql.presence_cells(bins=288, counted="DISTINCT caid")
)


def eligible_homes(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return devices eligible for the contact network: those whose home tract has at least 50 devices that day."""
    return contacts.filter_eligible_homes(
        infer_first_ping_homes(Dataset(spark, data_dir).pings()).drop("first_ts")
    )


ELIGIBLE_HOMES_SQL = f"SELECT obs_date, caid, home AS cvegeo FROM {sql.residents()}"


def resident_pings(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return the contact network's input pings, joined to each device's home tract."""
    return contacts.get_resident_pings(
        Dataset(spark, data_dir).pings(), eligible_homes(spark, data_dir)
    )


RESIDENT_PINGS_SQL = f"""
    SELECT obs_date, caid, utc_timestamp, cvegeo, home
    FROM {sql.VALID_PINGS} JOIN {sql.residents()} USING (obs_date, caid)"""


def copresence_cells(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return the home tracts represented in each tract and five-minute bin."""
    return contacts.build_first_ping_cells(Dataset(spark, data_dir).pings())


COPRESENCE_CELLS_SQL = f"""
    SELECT obs_date, CAST(bin AS INTEGER) AS bin, cvegeo, home, n AS numdev,
           count(*) OVER (PARTITION BY obs_date, bin, cvegeo) AS numhome
    FROM {sql.presence_cells()} QUALIFY numdev * numhome > 1"""


def contact_pairs(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Build the contact network per time bin, for analyses that depend on contact timing."""
    return contacts.build_contact_pairs(copresence_cells(spark, data_dir))


CONTACT_PAIRS_SQL = f"""
    SELECT obs_date, CAST(bin AS INTEGER) AS bin, home1, home2, contact, weight AS count
    FROM {sql.copresence_pairs(sql.presence_cells())}"""


def daily_networks(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Write homes, contact networks and visit networks in one run and return their daily row counts and totals."""
    return run_daily_networks(
        spark, Dataset(spark, data_dir).location(), scratch_path(spark, "networks")
    )


DAILY_NETWORKS_SQL = f"""
    SELECT obs_date, home_rows, coalesce(links, 0) AS contact_rows,
           CAST(coalesce(weight, 0) AS BIGINT) AS contact_weight, visit_rows, visit_pings
    FROM (
        SELECT obs_date, count(DISTINCT caid) AS home_rows, count(DISTINCT [caid, cvegeo]) AS visit_rows,
               count(cvegeo) AS visit_pings
        FROM {sql.VALID_PINGS} GROUP BY ALL
    ) LEFT JOIN (SELECT obs_date, count(*) AS links, sum(count) AS weight FROM ({CONTACT_NETWORK_SQL}) GROUP BY ALL)
    USING (obs_date)"""


def contact_totals_upsert(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return the cumulative contact network after two incremental loads and an idempotent replay of the second."""
    network_path = scratch_path(spark, "contacts")
    output_path = scratch_path(spark, "totals")
    CONTACTS.write(
        contacts.aggregate_daily_contacts(copresence_cells(spark, data_dir)),
        network_path,
    )
    dates = CONTACTS.dates(spark, network_path)
    first_batch = Days.of(day for day in dates if day < SECOND_LOAD)
    second_batch = Days.of(day for day in dates if day >= SECOND_LOAD)
    for days in (first_batch, second_batch, second_batch):
        load_contact_totals(spark, network_path, output_path, days)
    return ContactTotals(spark, output_path).read()


CONTACT_TOTALS_UPSERT_SQL = f"""
    SELECT home1, home2, contact, CAST(sum(count) AS BIGINT) AS count, count(*) AS num_days, max(obs_date) AS last_date
    FROM ({CONTACT_NETWORK_SQL}) GROUP BY ALL"""


def cluster_contact_mixing(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Compute the daily mixing matrix between home clusters for use in epidemic models."""
    return contacts.compute_cluster_mixing(
        copresence_cells(spark, data_dir),
        Dataset(spark, data_dir).table("zone_clusters"),
    )


CLUSTER_CONTACT_MIXING_SQL = f"""
    WITH labels AS (SELECT cvegeo, min(cluster_label) AS label FROM zone_clusters GROUP BY ALL HAVING label IS NOT NULL)
    SELECT *, weight / sum(weight) OVER (PARTITION BY obs_date) AS share
    FROM (
        SELECT obs_date, greatest(a.label, b.label) AS cluster1, least(a.label, b.label) AS cluster2,
               CAST(sum(count) AS BIGINT) AS weight
        FROM ({CONTACT_NETWORK_SQL}) JOIN labels a ON home1 = a.cvegeo JOIN labels b ON home2 = b.cvegeo GROUP BY ALL
    )"""


def contact_hotspots(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return the top 20 tracts per day by contact weight between residents of different home tracts."""
    return contacts.find_hotspots(copresence_cells(spark, data_dir))


CONTACT_HOTSPOTS_SQL = f"""
    SELECT obs_date, CAST(row_number() OVER (
               PARTITION BY obs_date ORDER BY mixed_weight DESC, total_weight DESC, contact) AS INTEGER) AS spot_rank,
           contact, mixed_weight, total_weight
    FROM (
        SELECT obs_date, contact, CAST(sum(if(home1 <> home2, count, 0)) AS BIGINT) AS mixed_weight,
               CAST(sum(count) AS BIGINT) AS total_weight
        FROM ({CONTACT_NETWORK_SQL}) GROUP BY ALL
    ) QUALIFY spot_rank <= 20"""
