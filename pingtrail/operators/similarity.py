"""Similarity between home tracts, based on the locations their residents visit.

A popular location links nearly every pair of homes, so the pairs are never enumerated. Instead, homes are bucketed
into blocks of bounded size (``side``), and each pair of blocks forms a tile that holds all locations of its homes.
Each tile counts shared locations by matrix multiplication and emits only the top matches for each home.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingtrail.operators import pairs
from pingtrail.operators.skew import join_lookup, repartition_for_compute
from pingtrail.shipping import ship_package
from pingtrail.sources.scratch import materialize

# In addition to the limit on homes per block, bound a block's (home, location) pairs and each matrix product's width.
VISITS_PER_SIDE = 4_000_000
PLACES_PER_PRODUCT = 4096


def _count_shared_places(
    places: pa.ListArray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return the matrix of shared location counts between the homes indexed by ``rows`` and by ``columns``."""
    home_indices = places.value_parent_indices().to_numpy()
    place_ids = places.flatten().to_numpy()
    common_ids = np.intersect1d(
        place_ids[np.isin(home_indices, rows)],
        place_ids[np.isin(home_indices, columns)],
    )
    is_common = np.isin(place_ids, common_ids)
    home_indices, (batch_ids, offsets) = home_indices[is_common], np.divmod(
        np.searchsorted(common_ids, place_ids[is_common]), PLACES_PER_PRODUCT
    )
    shared_counts = np.zeros((len(rows), len(columns)), np.int64)
    for batch_id in range(math.ceil(len(common_ids) / PLACES_PER_PRODUCT)):
        matrix = np.zeros(
            (len(places), min(len(common_ids), PLACES_PER_PRODUCT)), np.float32
        )
        matrix[home_indices[batch_ids == batch_id], offsets[batch_ids == batch_id]] = 1
        shared_counts += (matrix[rows] @ matrix[columns].T).astype(np.int64)
    return shared_counts


def _top_matches_in_tile(tile: pa.Table, count: int) -> pa.Table:
    tile = tile.sort_by("home").combine_chunks()
    places = tile["places"].chunk(0)
    sides = tile["side"].to_numpy()
    low_idx, high_idx = (
        np.flatnonzero(sides == tile[side][0].as_py()) for side in ("low", "high")
    )
    shared_counts = _count_shared_places(places, low_idx, high_idx)
    shared_counts[low_idx[:, None] == high_idx] = 0

    def select_top_matches(
        home_idx: np.ndarray, other_idx: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        top_idx = np.argsort(-counts, axis=1, kind="stable")[:, :count]
        top_counts = np.take_along_axis(counts, top_idx, axis=1)
        return np.stack(
            (
                np.repeat(home_idx, top_idx.shape[1]),
                other_idx[top_idx].ravel(),
                top_counts.ravel(),
            )
        )

    directions = (
        [(low_idx, high_idx, shared_counts)]
        if np.array_equal(low_idx, high_idx)
        else [(low_idx, high_idx, shared_counts), (high_idx, low_idx, shared_counts.T)]
    )
    matches = np.hstack([select_top_matches(*direction) for direction in directions])
    (home_idx, other_idx, counts), sizes = (
        matches[:, matches[2] > 0],
        places.value_lengths().to_numpy(),
    )
    jaccard = counts / (sizes[home_idx] + sizes[other_idx] - counts)
    home_codes = tile["home"]
    return pa.table(
        {
            "home": home_codes.take(home_idx),
            "other_home": home_codes.take(other_idx),
            "shared": counts,
            "jaccard": jaccard,
        }
    )


def shared_places(visits: DataFrame, count: int = 5) -> DataFrame:
    """Return each home tract's top ``count`` matches by shared locations, breaking ties by lowest tract code.

    Columns: ``home, place_rank, other_home, shared, jaccard``.
    """
    ship_package(visits.sparkSession)
    home_locations = materialize(visits.select("home", "location").dropna().distinct())
    place_ids = materialize(
        home_locations.select("location")
        .distinct()
        .withColumn("place", F.monotonically_increasing_id())
    )
    homes = (
        join_lookup(home_locations, place_ids, ["location"])
        .groupBy("home")
        .agg(F.collect_list("place").alias("places"))
    )
    home_count, visit_count = home_locations.agg(
        F.count_distinct("home"), F.count("*")
    ).first()
    block_count = math.ceil(
        max(home_count / pairs.MATRIX_SIDE, visit_count / VISITS_PER_SIDE, 1)
    )

    tiles = repartition_for_compute(
        pairs.replicate_to_tiles(homes.withColumn("sides", F.lit(block_count)), "home"),
        *pairs.TILE,
    ).groupBy(*pairs.TILE)
    schema = "home string, other_home string, shared bigint, jaccard double"
    candidates = tiles.applyInArrow(
        lambda tile: _top_matches_in_tile(tile, count), schema
    )
    rank = F.row_number().over(
        Window.partitionBy("home").orderBy(F.desc("shared"), "other_home")
    )
    ranked = candidates.select(
        "home", rank.alias("place_rank"), "other_home", "shared", "jaccard"
    )
    return ranked.filter(F.col("place_rank") <= count)
