"""Test graph metrics against their definitions, using small edge-case graphs and the sample data."""

import itertools
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pingtrail.graphs import blocks, cohesion, communities, components, evolution, paths
from pingtrail.graphs.betweenness import betweenness
from pingtrail.graphs.louvain import block_communities
from pingtrail.graphs.pagerank import pagerank
from pingtrail.queries import graphs as reports
from pingtrail.queries import sql_parts as sql
from tests import brute_force
from tests.support import (
    DAY1,
    DAY2,
    DAY4,
    assert_same_rows,
    make_df,
    midnight_epoch,
    collect_sorted_rows,
)

EDGES_SCHEMA = "src string, dst string, weight bigint"
POOLED_EDGES_SQL = f"SELECT origen, destino, count(*) FROM {sql.moves(sql.UNDERSCORE_KEY_PINGS)} GROUP BY ALL"

# Two cycles joined by a directed edge, tied shortest paths, a sink, a disconnected component and an empty node ID.
EDGE_CASE_GRAPH = [
    (*endpoints, weight)
    for weight, endpoints in enumerate(
        ["ab", "bc", "ca", "cd", "de", "ed", "ef", "eg", "fh", "gh", "xy", ("", "a")], 1
    )
]


def make_clique(nodes):
    return [(src, dst, 1) for src, dst in itertools.combinations(nodes, 2)]


def test_daily_pagerank(spark, data_dir, duck):
    edges_sql = sql.daily_edges(sql.UNDERSCORE_KEY_PINGS)
    daily_edges = duck.sql(
        f"SELECT obs_date, list((origen, destino, peso)) FROM ({edges_sql}) GROUP BY 1"
    )
    expected = [
        (day, *rank)
        for day, edges in daily_edges.fetchall()
        for rank in brute_force.pagerank(edges).items()
    ]
    assert_same_rows(
        collect_sorted_rows(reports.od_pagerank(spark, data_dir)), expected
    )


def test_pagerank_across_multiple_blocks(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_EDGES", 4)
    ranks = dict(
        collect_sorted_rows(
            pagerank(make_df(spark, EDGE_CASE_GRAPH, EDGES_SCHEMA), tolerance=1e-4)
        )
    )
    assert ranks == pytest.approx(brute_force.pagerank(EDGE_CASE_GRAPH), rel=1e-3)


@pytest.mark.parametrize("edges", [EDGE_CASE_GRAPH, [("a", "b", 1), ("b", "a", 1)], []])
def test_betweenness_of_small_graphs(spark, edges):
    assert_same_rows(
        collect_sorted_rows(betweenness(make_df(spark, edges, EDGES_SCHEMA))),
        brute_force.betweenness(edges).items(),
    )


def test_betweenness_with_sources_partitioned_across_tasks(spark, monkeypatch):
    monkeypatch.setattr("pingtrail.graphs.betweenness.SOURCES_PER_TASK", 2)
    assert_same_rows(
        collect_sorted_rows(betweenness(make_df(spark, EDGE_CASE_GRAPH, EDGES_SCHEMA))),
        brute_force.betweenness(EDGE_CASE_GRAPH).items(),
    )


def test_betweenness_of_municipalities(spark, data_dir, duck):
    expected = brute_force.betweenness(duck.sql(POOLED_EDGES_SQL).fetchall())
    assert_same_rows(
        collect_sorted_rows(reports.od_betweenness(spark, data_dir)), expected.items()
    )


@pytest.mark.parametrize("block_edges", [1, 6, 100])
@pytest.mark.usefixtures("as_if_huge")
def test_strongly_connected_components_respect_edge_direction(
    spark, monkeypatch, block_edges
):
    monkeypatch.setattr(blocks, "BLOCK_EDGES", block_edges)
    components_df = components.strongly_connected_components(
        make_df(spark, EDGE_CASE_GRAPH, EDGES_SCHEMA)
    )
    assert_same_rows(
        collect_sorted_rows(components_df),
        brute_force.strong_components(EDGE_CASE_GRAPH),
    )


def test_long_path_graph_is_one_connected_component(spark):
    nodes = [f"{i:03d}" for i in range(200)]
    random.Random(2).shuffle(nodes)
    edges_df = make_df(
        spark, [(src, dst, 1) for src, dst in itertools.pairwise(nodes)], EDGES_SCHEMA
    )
    assert collect_sorted_rows(
        components.connected_components(edges_df).drop("node").distinct()
    ) == [("000", 200)]


def test_effective_distances(spark, data_dir, duck):
    distances_df = paths.compute_effective_distance(
        make_df(spark, EDGE_CASE_GRAPH, EDGES_SCHEMA)
    )
    assert_same_rows(
        collect_sorted_rows(distances_df),
        brute_force.effective_distances(EDGE_CASE_GRAPH),
    )
    expected = brute_force.effective_distances(duck.sql(POOLED_EDGES_SQL).fetchall())
    assert_same_rows(
        collect_sorted_rows(reports.od_effective_distance(spark, data_dir)), expected
    )


def test_earliest_arrival_requires_time_ordered_trips(spark):
    trips = [("s", "a", 5, 9), ("s", "a", 10, 20), ("s", "b", 10, 90)]
    trips += [("a", "b", 20, 20), ("b", "c", 20, 30), ("a", "d", 19, 21)]
    arrivals_df = paths.compute_earliest_arrival(
        make_df(
            spark, trips, "src string, dst string, left_ts bigint, arrived_ts bigint"
        ),
        10,
    )
    assert dict(collect_sorted_rows(arrivals_df)) == {
        "s": 10,
        "a": 20,
        "b": 20,
        "c": 30,
        "d": None,
    }


def test_trip_is_dominated_by_later_departure_arriving_no_later(spark):
    trips = [
        ("a", "b", 1, 9),
        ("a", "b", 2, 9),
        ("a", "b", 2, 20),
        ("a", "b", 3, 10),
        ("b", "a", 0, 99),
    ]
    flagged_df = paths.flag_dominated_departures(
        make_df(
            spark, trips, "src string, dst string, left_ts bigint, arrived_ts bigint"
        )
    )
    expected = [(0, 99, 1, False), (1, 9, 1, True), (2, 9, 2, False), (3, 10, 1, False)]
    assert (
        collect_sorted_rows(flagged_df, "left_ts", "arrived_ts", "trips", "beaten")
        == expected
    )


def test_earliest_arrival_in_tracts(spark, data_dir, duck):
    trips = duck.sql(
        f"SELECT origen, destino, left_ts, arrived_ts FROM {sql.moves(sql.TRACT_PINGS)}"
    ).fetchall()
    expected = brute_force.earliest_arrivals(trips, midnight_epoch(DAY1))
    assert_same_rows(
        collect_sorted_rows(reports.earliest_arrival(spark, data_dir)), expected
    )


def test_core_numbers_of_cliques_with_a_tail_and_a_star(spark):
    edges = (
        make_clique("abcde")
        + make_clique("efg")
        + [("a", "t", 1), ("t", "u", 1), *(("hub", leaf, 1) for leaf in "123456")]
    )
    assert_same_rows(
        collect_sorted_rows(
            cohesion.compute_core_numbers(make_df(spark, edges, EDGES_SCHEMA))
        ),
        brute_force.core_numbers(edges),
    )


def test_core_numbers_of_home_tracts(spark, data_dir, duck):
    edges = duck.sql(
        f"SELECT DISTINCT home1, home2 FROM {sql.copresence_pairs(sql.presence_cells())} WHERE home1 <> home2"
    ).fetchall()
    expected = {
        home: (home, 0, 0)
        for (home,) in duck.sql(f"SELECT home FROM {sql.residents()}").fetchall()
    }
    expected |= {row[0]: row for row in brute_force.core_numbers(edges)}
    assert_same_rows(
        collect_sorted_rows(reports.contact_core_numbers(spark, data_dir)),
        expected.values(),
    )


def assert_valid_communities(edges, community_by_node, prefix_lengths):
    adjacency = brute_force.build_adjacency(edges)
    assert set(community_by_node) == set(adjacency)
    for label in set(community_by_node.values()):
        members = {
            node for node in community_by_node if community_by_node[node] == label
        }
        assert label == min(members) and brute_force.is_connected(members, adjacency)
    modularity, best_merge_gain = brute_force.modularity_and_best_merge(
        edges, community_by_node.get
    )
    assert best_merge_gain <= 1e-12
    for length in prefix_lengths:
        prefix_by_node = {node: node[:length] for node in adjacency}
        assert (
            modularity
            >= brute_force.modularity_and_best_merge(edges, prefix_by_node.get)[0]
            - 1e-12
        )


def test_travel_communities_are_connected_and_meet_admin_area_modularity_baseline(
    spark, data_dir, duck
):
    community_by_node = dict(
        collect_sorted_rows(reports.travel_communities(spark, data_dir))
    )
    assert_valid_communities(
        duck.sql(f"FROM {sql.TRACT_LINKS}").fetchall(), community_by_node, [2, 5]
    )


def test_separates_loosely_connected_cliques_regardless_of_row_order(spark):
    edges = (
        make_clique("abcde")
        + make_clique("klmno")
        + make_clique("vwxyz")
        + [("e", "k", 1), ("o", "v", 1)]
    )
    expected = {
        node: clique[0] for clique in ("abcde", "klmno", "vwxyz") for node in clique
    }
    for rows in (edges, edges[::-1]):
        assert (
            dict(
                collect_sorted_rows(
                    communities.detect_communities(make_df(spark, rows, EDGES_SCHEMA))
                )
            )
            == expected
        )


def make_random_edges(seed, nodes):
    rng = random.Random(seed)
    pairs = list(itertools.combinations(nodes, 2))
    return [
        (*pair, rng.randint(1, 3))
        for pair in rng.sample(pairs, rng.randint(len(nodes), 3 * len(nodes)))
    ]


def test_block_communities_are_valid_and_independent_of_row_order():
    for seed in range(40):
        edges = make_random_edges(seed, ["", "É", *"abcdefghijklmnopqrstuvwxyz"])
        symmetric_edges = [*edges, *((dst, src, weight) for src, dst, weight in edges)]
        block_pdf = pd.DataFrame(
            symmetric_edges, columns=["src", "dst", "weight"]
        ).assign(total=sum(edge[2] for edge in symmetric_edges))
        members_pdf = block_communities(block_pdf)
        assert members_pdf.equals(
            block_communities(block_pdf.sample(frac=1, random_state=seed))
        )
        assert_valid_communities(
            edges, dict(zip(members_pdf["node"], members_pdf["community"])), []
        )


@pytest.mark.parametrize("block_edges", [20, 1000])
def test_daily_communities_are_valid_with_single_or_multiple_blocks(
    spark, monkeypatch, block_edges
):
    monkeypatch.setattr(blocks, "BLOCK_EDGES", block_edges)
    edges_by_day = {
        day: make_random_edges(day.day, "abcdefghijklmnop") for day in (DAY1, DAY2)
    }
    edges_df = make_df(
        spark,
        [(day, *edge) for day in edges_by_day for edge in edges_by_day[day]],
        f"obs_date date, {EDGES_SCHEMA}",
    )
    members = collect_sorted_rows(
        communities.detect_communities_per_graph(edges_df, ["obs_date"])
    )
    for day in edges_by_day:
        assert_valid_communities(
            edges_by_day[day],
            {node: label for date, node, label in members if date == day},
            [],
        )


def test_empty_graph_has_no_communities(spark):
    assert communities.detect_communities_per_graph(
        make_df(spark, [], f"obs_date date, {EDGES_SCHEMA}"), ["obs_date"]
    ).isEmpty()
    assert communities.detect_best_communities(
        make_df(spark, [], EDGES_SCHEMA), [1]
    ).isEmpty()


def test_computes_modularity_for_multiple_groupings(spark):
    edges_df = make_df(
        spark,
        make_clique(["a1", "a2", "a3"])
        + make_clique(["b1", "b2", "b3"])
        + [("a1", "b1", 2)],
        EDGES_SCHEMA,
    )
    nodes_df = make_df(
        spark,
        [(f"{area}{number}",) for area in "ab" for number in "123"],
        "node string",
    )
    groupings = (F.substring("node", 1, length) for length in range(3))
    assert communities.compute_modularities(
        edges_df, nodes_df, *groupings
    ) == pytest.approx([0, 1 / 4, -3 / 16])


def test_communities_are_reseeded_from_higher_modularity_grouping(spark):
    # Without reseeding, merging assigns b2 to the same community as a2 and a3.
    edges = [("a2", "a3", 1), ("a2", "b2", 1), ("b1", "b2", 2), ("b1", "b3", 1)]
    community_by_node = dict(
        collect_sorted_rows(
            communities.detect_best_communities(
                make_df(spark, edges, EDGES_SCHEMA), [1]
            )
        )
    )
    assert_valid_communities(edges, community_by_node, [1])


def test_community_events(spark):
    communities_by_day = {
        DAY1: ["abcd", "ef", "gh", "pq"],
        DAY2: ["ab", "cd", "efgh", "xy"],
        DAY4: ["abz", "cd", "efgh", "xy"],
    }
    rows = [
        (day, node, group[0])
        for day, groups in communities_by_day.items()
        for group in groups
        for node in group
    ]
    events_df = evolution.detect_community_events(
        make_df(spark, rows, "obs_date date, node string, community string")
    )
    expected = [
        *((DAY1, "appear", label, None) for label in "aegp"),
        *((DAY2, "split", label, "a") for label in "ac"),
        *((DAY2, "merge", "e", label) for label in "eg"),
        (DAY2, "appear", "x", None),
        (DAY2, "dissolve", None, "p"),
        *((DAY4, "continue", label, label) for label in "acex"),
    ]
    assert_same_rows(
        collect_sorted_rows(
            events_df, "obs_date", "event", "community", "previous_community"
        ),
        expected,
    )


def test_daily_communities_cover_all_municipalities_with_trips(spark, data_dir, duck):
    events_df = reports.community_evolution(spark, data_dir)
    member_counts_df = (
        events_df.select("obs_date", "community", "size")
        .distinct()
        .groupBy("obs_date")
        .sum("size")
    )
    endpoints_sql = f"SELECT obs_date, unnest([origen, destino]) AS zone FROM {sql.moves(sql.MUNICIPALITY_PINGS)}"
    expected_counts = duck.sql(
        f"SELECT obs_date, count(DISTINCT zone) FROM ({endpoints_sql}) GROUP BY 1"
    )
    assert_same_rows(collect_sorted_rows(member_counts_df), expected_counts.fetchall())
