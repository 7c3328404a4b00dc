"""Jobs that publish the daily origin-destination files and derived outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pingtrail.functions.zones import (
    BARE_MUNICIPALITY,
    FULL_KEY_WIDTH,
    STATE_WIDTH,
    TRACT,
    UNDERSCORE_MUNICIPALITY,
)
from pingtrail.graphs.communities import detect_best_communities
from pingtrail.operators import travel
from pingtrail.operators.tracks import moves
from pingtrail.plans.backfill import RunReport, backfill
from pingtrail.sources.csv_files import DailyCsv, write_single_csv
from pingtrail.sources.days import ALL_DATES, Days, collect_distinct_dates
from pingtrail.sources.filesystem import Folder
from pingtrail.sources.lookups import CLUSTER_HEADER, read_cluster_map, write_lookup
from pingtrail.sources.parquet_tables import ParquetTable
from pingtrail.sources.pings import Locations, PingSource

_EDGE_SCHEMA = "origen string, destino string, peso bigint"

OD_EDGES = DailyCsv("od_municipio", _EDGE_SCHEMA, ranked_by="peso")
OD_RELEASE = DailyCsv("od_publico", f"{_EDGE_SCHEMA}, devices bigint", ranked_by="peso")
NODE_METRICS = DailyCsv(
    "metrics",
    "cve_mun string, grado_entrante bigint, grado_saliente bigint, fuerza_entrante bigint, fuerza_saliente bigint",
    ranked_by="fuerza_entrante",
)
FRAMES = ParquetTable(f"frame int, obs_date date, {_EDGE_SCHEMA}, width double")


def daily_edges(pings: DataFrame, bare_codes: bool = False) -> DataFrame:
    """Compute the daily weighted origin-destination edges between municipalities."""
    return travel.od_matrix(
        moves(pings, BARE_MUNICIPALITY if bare_codes else UNDERSCORE_MUNICIPALITY)
    )


def build_od_matrix(
    spark: SparkSession,
    pings: Locations,
    output: str,
    days: Days = ALL_DATES,
    bare_codes: bool = False,
) -> DataFrame:
    """Write the flows between municipalities, one CSV file per date, sorted by descending edge weight."""
    pings_df, dates = PingSource(spark, pings).select(days)
    return OD_EDGES.publish(daily_edges(pings_df, bare_codes), output, dates)


def backfill_od(
    spark: SparkSession, pings: Locations, output: str, days: Days = ALL_DATES
) -> RunReport:
    """Backfill the origin-destination files for pending dates, continuing past missing or failed dates."""
    return backfill(PingSource(spark, pings), daily_edges, OD_EDGES, output, days)


def measure_nodes(
    spark: SparkSession, edges: str, output: str, days: Days = ALL_DATES
) -> DataFrame:
    """Write each municipality's degree and strength for every non-empty origin-destination file."""
    edges_df, dates = OD_EDGES.select(spark, edges, days)
    # Overwrite dates with existing metrics even if they no longer have edges, to avoid stale results.
    existing_dates = NODE_METRICS.dates(spark, output, Days.of(dates))
    return NODE_METRICS.publish(
        travel.node_metrics(edges_df),
        output,
        sorted({*collect_distinct_dates(edges_df), *existing_dates}),
    )


def prepare_animation(
    spark: SparkSession, edges: str, output: str, days: Days = ALL_DATES
) -> DataFrame:
    """Write the frame-by-frame edge table (frames/) and the fixed node list (nodes.csv) for an animation.

    Frames are numbered within a run, so a rerun into the same folder must cover all dates already stored there.
    """
    edges_df, dates = OD_EDGES.select(spark, edges, days)
    folder = Folder(spark, output)
    if uncovered_dates := set(FRAMES.dates(spark, folder / "frames")) - set(dates):
        raise ValueError(
            f"{output} holds an animation that also covers {Days.of(uncovered_dates)}"
        )
    write_single_csv(travel.od_nodes(edges_df), folder / "nodes.csv", ["zone"])
    return FRAMES.publish(travel.od_frames(edges_df), folder / "frames", dates)


def release_od(
    spark: SparkSession,
    pings: Locations,
    output: str,
    days: Days = ALL_DATES,
    min_devices: int = 10,
) -> DataFrame:
    """Write daily flows for public release, with no device IDs or counts based on fewer than ``min_devices`` devices."""
    pings_df, dates = PingSource(spark, pings).select(days)
    return OD_RELEASE.publish(
        travel.public_release(moves(pings_df, UNDERSCORE_MUNICIPALITY), min_devices),
        output,
        dates,
    )


def map_communities(
    spark: SparkSession, pings: Locations, output: str, days: Days = ALL_DATES
) -> DataFrame:
    """Detect communities in the tract-level travel network and write them as a cluster map.

    The resulting modularity is at least as high as that of grouping by state or by municipality.
    """
    pings_df, _ = PingSource(spark, pings).select(days)
    communities_df = detect_best_communities(
        travel.travel_links(moves(pings_df, TRACT)), [STATE_WIDTH, FULL_KEY_WIDTH]
    )
    write_lookup(communities_df.toDF("cvegeo", CLUSTER_HEADER), output)
    return read_cluster_map(spark, output)
