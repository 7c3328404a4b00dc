"""Test SimHash fingerprints, BK-tree search and connected components against brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pytest

from pingtrail.llm import bk_trees, queries, simhash
from pingtrail.llm.bk_trees import BKForest
from pingtrail.llm.components import find_component_roots
from pingtrail.llm.simhash import SimHashRules
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_ROWS, make_edge_case_documents, prose
from tests.support import make_df, sort_rows, collect_sorted_rows

FINGERPRINT_SCHEMA = "doc_id bigint, fingerprint bigint"


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def make_clustered_fingerprints(count, seed=0):
    """Generate unsigned fingerprints, most within a small Hamming distance of an earlier one."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        fingerprints.append(
            rng.choice(fingerprints) ^ flip_mask
            if rng.random() < 0.9
            else rng.getrandbits(64)
        )
    return fingerprints


@pytest.mark.parametrize("radius", [0, 4, 9])
def test_forest_search_returns_exactly_the_nodes_within_radius(radius):
    fingerprints = np.array(make_clustered_fingerprints(300), np.uint64)
    offsets = np.array([0, 1, 120, 300])
    tree_ids = np.arange(300) % 3
    matches = BKForest.grow(fingerprints.view(np.int64), offsets).search(
        fingerprints.view(np.int64), tree_ids, radius
    )
    expected = [
        (probe, node)
        for probe, tree_id in enumerate(tree_ids)
        for node in range(offsets[tree_id], offsets[tree_id + 1])
        if int(fingerprints[probe] ^ fingerprints[node]).bit_count() <= radius
    ]
    assert sorted(zip(*matches)) == expected


def test_children_have_distinct_distances_and_search_prunes_most_nodes(monkeypatch):
    fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63, 2000)
    forest = BKForest.grow(fingerprints, np.array([0, 2000]))
    distance_fn = bk_trees._distances
    visit_counts = []
    edges = list(
        zip(
            forest.parents[1:],
            distance_fn(fingerprints, fingerprints[forest.parents])[1:],
        )
    )
    assert len(set(edges)) == len(edges)
    monkeypatch.setattr(
        bk_trees,
        "_distances",
        lambda left, right: visit_counts.append(len(left)) or distance_fn(left, right),
    )
    forest.search(fingerprints[-1:], np.array([0]), 1)
    assert sum(visit_counts[1:]) < 200


def test_shard_key_width_scales_with_corpus_to_bound_shard_size():
    assert [
        SimHashRules().sized_for(count).key_blocks
        for count in (0, 10**8, 10**9, 10**11)
    ] == [2, 2, 3, 4]
    for count in (10**power for power in range(13)):
        key_widths = [
            (mask % 2**64).bit_count()
            for mask in SimHashRules().sized_for(count).masks()
        ]
        assert count / 2 ** min(key_widths) < 200


@pytest.mark.parametrize("count", [0, 10**9, 10**11])
def test_fingerprints_within_radius_always_share_a_shard(count):
    masks = SimHashRules().sized_for(count).masks()
    for flipped_bits in itertools.combinations([*range(12), 62, 63], 4):
        assert any(
            mask & to_signed_int64(sum(1 << bit for bit in flipped_bits)) == 0
            for mask in masks
        )


@pytest.mark.parametrize(
    "rules, broadcast_bytes",
    [
        (SimHashRules(), 10**7),
        (SimHashRules(key_blocks=1, tree_size=8), -1),
        (SimHashRules().sized_for(10**11), -1),
    ],
)
def test_groups_match_brute_force_regardless_of_sharding(
    spark, monkeypatch, rules, broadcast_bytes
):
    monkeypatch.setattr(simhash, "TREE_BROADCAST_BYTES", broadcast_bytes)
    fingerprints = dict(
        enumerate(random.Random(1).sample(make_clustered_fingerprints(600), 600))
    )
    groups_df = simhash.assign_fingerprint_groups(
        make_df(
            spark,
            [
                (doc_id, to_signed_int64(fingerprints[doc_id]))
                for doc_id in fingerprints
            ],
            FINGERPRINT_SCHEMA,
        ),
        rules,
    )
    assert dict(
        collect_sorted_rows(groups_df, "doc_id", "component_id")
    ) == brute_force.components(fingerprints)


def test_dense_cluster_produces_far_fewer_links_than_pairs(spark):
    cluster_df = spark.range(2048).toDF("fingerprint")
    assert simhash.find_fingerprint_links(cluster_df).count() < 15 * 2048


def test_long_shuffled_chain_forms_one_connected_component(spark):
    nodes = random.Random(2).sample(range(300), 300)
    edges_df = make_df(
        spark,
        [(max(pair), min(pair)) for pair in itertools.pairwise(nodes)],
        "high bigint, low bigint",
    )
    assert collect_sorted_rows(find_component_roots(edges_df)) == [
        (node, 0) for node in range(1, 300)
    ]


@pytest.mark.usefixtures("as_if_huge")
def test_grouping_handles_edge_case_rows_and_fingerprint_skew(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + i, "one two three") for i in range(80)),
        (None, "One  two\nthree"),
    ]
    fingerprints = [(doc_id, brute_force.fingerprint(text)) for doc_id, text in rows]
    component_by_doc = brute_force.components(
        {doc_id: value for doc_id, value in fingerprints if doc_id is not None}
    )
    component_by_fingerprint = {
        value: component_by_doc[doc_id]
        for doc_id, value in fingerprints
        if doc_id is not None
    }
    expected = sort_rows(
        (doc_id, to_signed_int64(value), component_by_fingerprint.get(value))
        for doc_id, value in fingerprints
    )
    assert (
        collect_sorted_rows(
            simhash.find_near_duplicate_groups(make_edge_case_documents(spark, rows))
        )
        == expected
    )
    assert simhash.find_near_duplicate_groups(
        make_edge_case_documents(spark, [])
    ).isEmpty()


def test_deduplication_keeps_smallest_id_per_group_with_all_columns(spark):
    original_text = prose(20, words=3000)
    rows = [*EDGE_CASE_ROWS, (20, original_text), (21, f"{original_text} Thanks.")]
    expected_rows = {
        row for row in rows if row[0] not in (2, 3, 6, 21) and row != (None, None)
    }
    docs_df = make_edge_case_documents(spark, rows)
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and collect_sorted_rows(
        deduped_df
    ) == collect_sorted_rows(make_edge_case_documents(spark, expected_rows))


@pytest.mark.usefixtures("as_if_huge")
def test_deduplication_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    first, second, third, fourth = map(prose, range(4))
    rows = [(1, first), (2, f"{first} "), (None, f" {first}"), *[(2, second)] * 40]
    rows += [
        (doc_id, text + suffix)
        for doc_id, text in ((3, third), (None, fourth))
        for suffix in ("", " ", "\n")
    ]
    deduped_rows = collect_sorted_rows(
        simhash.drop_near_duplicates(make_edge_case_documents(spark, rows)),
        "doc_id",
        "text",
    )
    expected = [(1, first), (2, second), (3, third), (None, fourth)]
    assert [(doc_id, text.strip()) for doc_id, text in deduped_rows] == sort_rows(
        expected
    )


def test_near_duplicates_query_on_sample_corpus(spark, corpus_dir, sample_texts):
    fingerprints = {
        doc_id: brute_force.fingerprint(text) for doc_id, text in sample_texts.items()
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in brute_force.components(fingerprints).items()
    ]
    assert collect_sorted_rows(queries.near_duplicates(spark, corpus_dir)) == sorted(
        expected
    )
