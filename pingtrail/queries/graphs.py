"""Queries for graph analysis of the travel and contact networks."""

from __future__ import annotations

import calendar

from pyspark.sql import DataFrame, SparkSession

from pingtrail.functions.zones import MUNICIPALITY, TRACT, UNDERSCORE_MUNICIPALITY
from pingtrail.graphs import cohesion, communities, components, evolution, paths
from pingtrail.graphs.betweenness import betweenness
from pingtrail.graphs.pagerank import pagerank
from pingtrail.operators.contacts import (
    build_copresence_cells,
    filter_eligible_homes,
    build_home_links,
)
from pingtrail.operators.homes import infer_first_ping_homes
from pingtrail.operators.tracks import moves
from pingtrail.operators.travel import to_graph_edges, od_matrix, travel_links
from pingtrail.plans.travel import map_communities
from pingtrail.queries import sql_parts as sql
from pingtrail.sources.dataset import DataFolder, Dataset
from pingtrail.sources.scratch import scratch_path


def _build_municipal_graph(
    spark: SparkSession, data_dir: DataFolder, by: list[str]
) -> DataFrame:
    return to_graph_edges(
        od_matrix(moves(Dataset(spark, data_dir).pings(), UNDERSCORE_MUNICIPALITY), by)
    )


def _build_tract_links(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    return travel_links(moves(Dataset(spark, data_dir).pings(), TRACT))


def od_pagerank(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Compute each municipality's daily PageRank in the weighted travel network."""
    ranks = pagerank(
        _build_municipal_graph(spark, data_dir, ["obs_date"]), ["obs_date"]
    )
    return ranks.withColumnRenamed("node", "municipio")


def od_betweenness(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Compute betweenness centrality to identify the municipalities most relevant to travel restrictions."""
    return betweenness(_build_municipal_graph(spark, data_dir, [])).withColumnRenamed(
        "node", "municipio"
    )


def od_strong_components(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Find the strongly connected components of the daily municipality travel network."""
    scc_df = components.strongly_connected_components(
        _build_municipal_graph(spark, data_dir, ["obs_date"]), ["obs_date"]
    )
    return scc_df.withColumnRenamed("node", "municipio")


OD_STRONG_COMPONENTS_SQL = f"""
    WITH RECURSIVE edges AS MATERIALIZED ({sql.daily_edges(sql.UNDERSCORE_KEY_PINGS)}),
    reach(obs_date, a, b) AS (
        SELECT obs_date, node, node FROM (SELECT obs_date, unnest([origen, destino]) AS node FROM edges)
        UNION
        SELECT r.obs_date, a, destino FROM reach r JOIN edges e ON r.obs_date = e.obs_date AND b = origen
    )
    SELECT obs_date, a AS municipio, min(b) AS component, count(*) AS component_size
    FROM (FROM reach INTERSECT SELECT obs_date, b, a FROM reach) GROUP BY ALL"""


def od_effective_distance(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Compute effective distances from the busiest municipality, a predictor of outbreak arrival order."""
    return paths.compute_effective_distance(
        _build_municipal_graph(spark, data_dir, [])
    ).withColumnRenamed("node", "municipio")


def earliest_arrival(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Compute the earliest arrival time at each tract from the busiest tract, following observed moves."""
    data = Dataset(spark, data_dir)
    edges = to_graph_edges(moves(data.pings(), TRACT))
    start_ts = calendar.timegm(data.study.outbreak_start.timetuple())
    return paths.compute_earliest_arrival(edges, start_ts).withColumnRenamed(
        "node", "cvegeo"
    )


def functional_regions(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Group tracts into regions using the connected components formed by each tract's highest-weight travel edge."""
    regions = components.heaviest_link_components(_build_tract_links(spark, data_dir))
    return regions.toDF("cvegeo", "region_id", "region_size")


FUNCTIONAL_REGIONS_SQL = f"""
    WITH RECURSIVE links AS MATERIALIZED {sql.TRACT_LINKS},
    partners AS MATERIALIZED (
        SELECT a, first(b ORDER BY weight DESC, b) AS b
        FROM (FROM links UNION ALL SELECT b, a, weight FROM links) GROUP BY a
    ),
    chain(cvegeo, stop) AS (FROM partners UNION SELECT cvegeo, b FROM chain JOIN partners ON stop = a),
    anchors AS (SELECT p.a AS stop FROM partners p JOIN partners q ON p.a = q.b AND p.b = q.a WHERE p.a < p.b)
    SELECT cvegeo, min(cvegeo) OVER (PARTITION BY stop) AS region_id, count(*) OVER (PARTITION BY stop) AS region_size
    FROM chain JOIN anchors USING (stop)"""


def travel_communities(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Detect communities in the travel network as an alternative to the manually maintained cluster map."""
    csv_path = f"{scratch_path(spark, 'communities')}/travel_communities.csv"
    return map_communities(spark, Dataset(spark, data_dir).location(), csv_path).toDF(
        "cvegeo", "community"
    )


def community_evolution(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Detect when daily travel communities of municipalities appear, continue, split, merge or dissolve."""
    edges = travel_links(
        moves(Dataset(spark, data_dir).pings(), MUNICIPALITY), ["obs_date"]
    )
    return evolution.detect_community_events(
        communities.detect_communities_per_graph(edges, ["obs_date"])
    )


def tract_clustering_coefficient(
    spark: SparkSession, data_dir: DataFolder
) -> DataFrame:
    """Compute each tract's local clustering coefficient from triangle counts in the travel network."""
    return cohesion.compute_clustering_coefficients(
        _build_tract_links(spark, data_dir)
    ).withColumnRenamed("node", "cvegeo")


TRACT_CLUSTERING_COEFFICIENT_SQL = f"""
    WITH links AS MATERIALIZED {sql.TRACT_LINKS},
    corners AS (
        SELECT unnest([x.a, x.b, y.b]) AS cvegeo
        FROM links x JOIN links y ON x.b = y.a JOIN links z ON z.a = x.a AND z.b = y.b
    )
    SELECT cvegeo, degree, coalesce(n, 0) AS triangles,
           if(degree = 1, 0, 2 * triangles / (degree * (degree - 1))) AS coefficient
    FROM (SELECT cvegeo, count(*) AS degree FROM (SELECT unnest([a, b]) AS cvegeo FROM links) GROUP BY ALL)
    LEFT JOIN (SELECT cvegeo, count(*) AS n FROM corners GROUP BY ALL) USING (cvegeo)"""


def contact_core_numbers(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Compute the degree and k-core number of each eligible home tract in the contact network."""
    pings = Dataset(spark, data_dir).pings()
    residents = filter_eligible_homes(infer_first_ping_homes(pings))
    edges = build_home_links(
        build_copresence_cells(pings, residents, first_ts="first_ts")
    )
    core_numbers = cohesion.compute_core_numbers(edges).withColumnRenamed(
        "node", "home"
    )
    return (
        residents.select("cvegeo")
        .distinct()
        .toDF("home")
        .join(core_numbers, "home", "left")
        .fillna(0)
    )
