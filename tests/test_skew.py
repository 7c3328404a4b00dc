"""Check that hot keys are distributed across tasks and that query plans stay efficient on unskewed data."""

import collections
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from pingtrail.functions.zones import TRACT
from pingtrail.operators import pairs, similarity, skew
from pingtrail.operators.homes import hybrid_homes
from pingtrail.operators.similarity import shared_places
from pingtrail.operators.tracks import moves
from pingtrail.operators.visits import first_ping_visits, pings_per_location
from pingtrail.queries.catalog import sql_for
from pingtrail.sources.dataset import Dataset
from tests.support import (
    DAY1,
    DAY2,
    X,
    Y,
    assert_same_rows,
    make_df,
    midnight_epoch,
    collect_sorted_rows,
)


def get_physical_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def shared_id_pings(spark):
    """600,000 pings for one date, a third of them from a single device ID that frequently changes tract."""
    row_id = F.col("id")
    return spark.range(600_000).select(
        F.when(row_id % 3 == 0, "shared")
        .otherwise((row_id % 50_000).cast("string"))
        .alias("caid"),
        (midnight_epoch(DAY1) + F.pmod(F.xxhash64(row_id), F.lit(86_400))).alias(
            "utc_timestamp"
        ),
        F.when(F.hash(row_id) > 0, X).otherwise(Y).alias("cvegeo"),
        F.lit(DAY1).alias("obs_date"),
    )


def test_detects_only_high_frequency_keys_as_hot(shared_id_pings):
    is_hot_key = skew.detect_hot_keys(shared_id_pings, ["caid", "obs_date"])
    assert collect_sorted_rows(
        shared_id_pings.filter(is_hot_key).select("caid").distinct()
    ) == [("shared",)]
    assert (
        skew.detect_hot_keys(shared_id_pings.filter(~is_hot_key), ["caid", "obs_date"])
        is None
    )


def test_hot_key_track_is_distributed_across_partitions(
    shared_id_pings, session_setting
):
    session_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    moves_df = (
        moves(shared_id_pings, TRACT)
        .withColumn("task", F.spark_partition_id())
        .filter("caid = 'shared'")
    )
    partition_sizes = [
        count for _, count in collect_sorted_rows(moves_df.groupBy("task").count())
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_skewed_input_is_scanned_once_after_sampling(
    spark, shared_id_pings, tmp_path, monkeypatch, capsys
):
    shared_id_pings.write.parquet(str(tmp_path / "pings"))
    pings_df = spark.read.parquet(str(tmp_path / "pings"))
    homes_df = hybrid_homes(pings_df, TRACT)
    plan = get_physical_plan(homes_df, capsys)
    assert (
        plan.count("FileScan") == 1 and homes_df.inputFiles() == pings_df.inputFiles()
    )
    assert len(re.findall(r"Exchange hashpartitioning\(.*slice", plan)) == 1
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 10**7)
    assert collect_sorted_rows(homes_df) == collect_sorted_rows(
        hybrid_homes(pings_df, TRACT)
    )


def test_pings_are_deduplicated_before_shuffle(shared_id_pings, capsys):
    skewed_timestamp = F.when(
        F.col("caid") == "shared", midnight_epoch(DAY1)
    ).otherwise(F.col("utc_timestamp"))
    moves_df = moves(
        shared_id_pings.withColumn("utc_timestamp", skewed_timestamp), TRACT
    )
    assert re.search(
        r"HashAggregate\(keys=\[caid.*utc_timestamp",
        get_physical_plan(moves_df, capsys),
    )
    assert collect_sorted_rows(
        moves_df.filter("caid = 'shared'"), "origen", "destino"
    ) == [(X, Y)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.usefixtures("as_if_huge")
def test_skew_join_matches_regular_join(spark, how):
    keys = (
        ["hot"] * 50
        + ["hot and unmatched"] * 50
        + [None] * 50
        + ["rare", "rare and unmatched"]
    )
    skewed_df = make_df(spark, list(enumerate(keys)), "number int, key string")
    lookup_df = make_df(
        spark,
        [("hot", 1), ("rare", 2), (None, 3), ("unused", 4)],
        "key string, value int",
    )
    assert collect_sorted_rows(
        skew.join_lookup(skewed_df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(skewed_df.join(lookup_df, "key", how))


def test_long_values_count_towards_the_broadcast_limit(spark):
    def make_text_df(length):
        return spark.range(1000).select(F.repeat(F.lit("x"), length).alias("text"))

    assert skew.fits_broadcast(make_text_df(1000))
    assert not skew.fits_broadcast(make_text_df(skew.BROADCAST_BYTES // 1000))
    assert not skew.fits_broadcast(
        make_text_df(skew.BROADCAST_BYTES // 1000).selectExpr(
            "array(struct(text)) AS t"
        )
    )


def test_hot_key_lookup_rows_are_broadcast_only_within_size_limit(
    spark, monkeypatch, session_setting, capsys
):
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 30)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 1000)
    skewed_df = spark.range(100).select((F.col("id") % 2).alias("id"))
    assert "Broadcast" in get_physical_plan(
        skew.join_lookup(skewed_df, spark.range(100), ["id"], "left_semi"), capsys
    )
    assert "Broadcast" not in get_physical_plan(
        skew.join_lookup(skewed_df, skewed_df, ["id"], "left_semi"), capsys
    )


@pytest.mark.usefixtures("as_if_huge")
def test_tiling_generates_each_pair_exactly_once(spark):
    groups = {"alone": range(1), "small": range(3), "crowded": range(37)}
    members_df = make_df(
        spark,
        [(name, n) for name, member_ids in groups.items() for n in member_ids],
        "name string, n int",
    )
    expected = [
        (name, high, low)
        for name, member_ids in groups.items()
        for low, high in itertools.combinations_with_replacement(member_ids, 2)
    ]
    assert_same_rows(
        collect_sorted_rows(
            pairs.build_tiled_pairs(members_df, ["name"], ["n"]),
            "name",
            "first.n",
            "second.n",
        ),
        expected,
    )


@pytest.mark.parametrize("side", [3, 1024])
def test_pairwise_dot_products_match_brute_force_beyond_53_bits(
    spark, monkeypatch, side
):
    monkeypatch.setattr(pairs, "MATRIX_SIDE", side)
    rng = random.Random(3)
    cells = rng.sample(
        list(itertools.product([DAY1, DAY2], ["", *"abcdefghijk😀"], range(6))), 70
    )
    rows = [(*cell, rng.choice([1, 2, 3, 999_999_937])) for cell in cells]
    expected = collections.Counter()
    for (day, home, slot, amount), other_row in itertools.product(rows, repeat=2):
        if (day, slot) == (other_row[0], other_row[2]) and home >= other_row[1]:
            expected[day, home, other_row[1]] += amount * other_row[3]
    amounts_df = make_df(spark, rows, "day date, home string, slot int, amount bigint")
    result_df = pairs.compute_pairwise_dot_products(
        amounts_df, ["day"], "home", "slot", "amount"
    )
    assert_same_rows(
        collect_sorted_rows(result_df),
        [(*key, total) for key, total in expected.items()],
    )


@pytest.mark.parametrize("homes, visits", [(100, 10**6), (10**6, 3000)])
def test_shared_places_match_sql_regardless_of_tile_size(
    spark, data_dir, duck, monkeypatch, homes, visits
):
    monkeypatch.setattr(pairs, "MATRIX_SIDE", homes)
    monkeypatch.setattr(similarity, "VISITS_PER_SIDE", visits)
    result_df = shared_places(first_ping_visits(Dataset(spark, data_dir).pings()))
    assert_same_rows(
        collect_sorted_rows(result_df),
        duck.sql(sql_for("home_shared_places")).fetchall(),
    )


def test_hybrid_homes_use_one_pruned_scan_and_one_shuffle(spark, data_dir, capsys):
    plan = get_physical_plan(hybrid_homes(Dataset(spark, data_dir).pings()), capsys)
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange") == 1
    assert "cvegeo" not in plan
    assert re.search(r"PushedFilters: \[IsNotNull", plan)
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_location_totals_use_one_shuffle(spark, data_dir, capsys):
    assert (
        get_physical_plan(
            pings_per_location(Dataset(spark, data_dir).pings()), capsys
        ).count("Exchange")
        == 1
    )
