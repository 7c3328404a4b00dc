"""Tiled pairwise computations over zones.

The input must already be aggregated by zone. Members of a large group are hashed into blocks (``side``), and each
pair of blocks forms a tile of bounded size. Tiles are distributed across tasks so that large groups do not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingtrail.operators.skew import join_lookup, repartition_for_compute
from pingtrail.sources.scratch import materialize

# Members per block for pair enumeration and for matrix multiplication, respectively.
LISTED_SIDE = 256
MATRIX_SIDE = 1024

TILE = ["low", "high"]


def replicate_to_tiles(members: DataFrame, zone: str) -> DataFrame:
    """Hash each row to a block (``side``, out of ``sides``) and replicate it to every tile containing that block."""
    replicated = members.select(
        "*",
        F.pmod(F.hash(zone), F.col("sides")).alias("side"),
        F.explode(F.sequence(F.lit(0), F.col("sides") - 1)).alias("facing"),
    )
    tile_exprs = {
        "low": F.least("side", "facing"),
        "high": F.greatest("side", "facing"),
    }
    return replicated.withColumns(tile_exprs).drop("sides", "facing")


def build_tiled_pairs(
    members: DataFrame,
    group_cols: Sequence[str],
    member_cols: Sequence[str],
    together: Sequence[str] | None = None,
    size: str | None = None,
) -> DataFrame:
    """Generate the unordered pairs within each group, including self-pairs, as structs ``first >= second``.

    ``members`` has one row per group and zone; ``member_cols`` lists the zone column, then any payload columns. Groups
    with equal values in the ``together`` columns are co-partitioned, so a sum across them reduces the pairs before
    any shuffle. ``size`` optionally names a column with the precomputed group size.
    """
    group_size = (
        F.col(size) if size else F.count("*").over(Window.partitionBy(*group_cols))
    )
    # Round up to a power of two so that groups of similar size assign a given pair to the same tile.
    num_blocks = F.pow(2, F.ceil(F.log2(F.ceil(group_size / LISTED_SIDE)))).cast("int")
    replicated = replicate_to_tiles(
        members.select(*group_cols, *member_cols, num_blocks.alias("sides")),
        member_cols[0],
    )
    tiles = repartition_for_compute(
        replicated, *(together or group_cols), *TILE
    ).groupBy(*group_cols, *TILE)
    tiles = tiles.agg(
        F.collect_list(
            F.when(F.col("side") == F.col("low"), F.struct(*member_cols))
        ).alias("rows"),
        F.collect_list(
            F.when(F.col("side") == F.col("high"), F.struct(*member_cols))
        ).alias("columns"),
    )
    pairs = tiles.withColumn("one", F.explode("rows")).withColumn(
        "other", F.explode("columns")
    )
    return pairs.filter(
        (F.col("low") < F.col("high")) | (F.col("one") >= F.col("other"))
    ).select(
        *group_cols,
        F.greatest("one", "other").alias("first"),
        F.least("one", "other").alias("second"),
    )


def compute_pairwise_dot_products(
    entries: DataFrame,
    group_cols: Sequence[str],
    zone: str,
    index_col: str,
    value_col: str,
) -> DataFrame:
    """Compute the dot product (``total``) of the sparse vectors of each zone pair, ``first >= second``, per group.

    ``entries`` must be materialized, with one positive integer per group, zone and index, and at most about a thousand
    indices per group. Each tile is a single matrix multiplication, so a pair is emitted once rather than per index.
    Pairs with no index in common are omitted.
    """

    def multiply_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        zones, dimensions = (
            tile[name].combine_chunks().dictionary_encode()
            for name in (zone, index_col)
        )
        zone_indices = zones.indices.to_numpy()
        block_ids = tile["side"].to_numpy()
        matrix = np.zeros((len(zones.dictionary), len(dimensions.dictionary)))
        matrix[zone_indices, dimensions.indices.to_numpy()] = tile[value_col].to_numpy()
        low, high = (block_id.as_py() for block_id in key[-2:])
        rows = np.unique(zone_indices[block_ids == low])
        columns = np.unique(zone_indices[block_ids == high])
        products = matrix[rows] @ matrix[columns].T
        nonzero = np.nonzero(np.tril(products) if low == high else products)
        left = rows[nonzero[0]]
        right = columns[nonzero[1]]
        totals = np.minimum(products[nonzero], 2**53).astype(np.int64)
        # float64 is exact for integers below 2**53. Recompute the rare larger sums with integer arithmetic.
        for i in np.flatnonzero(totals == 2**53):
            totals[i] = sum(
                int(a) * int(b) for a, b in zip(matrix[left[i]], matrix[right[i]])
            )
        key_arrays = {
            name: pa.repeat(value, len(totals)) for name, value in zip(group_cols, key)
        }
        zone_codes = zones.dictionary
        return pa.table(
            {
                **key_arrays,
                "one": zone_codes.take(left),
                "other": zone_codes.take(right),
                "total": totals,
            }
        )

    block_counts = entries.groupBy(*group_cols).agg(
        F.ceil(F.count_distinct(zone) / MATRIX_SIDE).cast("int").alias("sides")
    )
    replicated = replicate_to_tiles(
        join_lookup(
            entries.select(*group_cols, zone, index_col, value_col),
            materialize(block_counts),
            group_cols,
        ),
        zone,
    )
    schema = (
        entries.select(*group_cols, zone, zone, F.col(value_col).cast("long"))
        .toDF(*group_cols, "one", "other", "total")
        .schema
    )
    pairs = (
        repartition_for_compute(replicated, *group_cols, *TILE)
        .groupBy(*group_cols, *TILE)
        .applyInArrow(multiply_tile, schema)
    )
    return pairs.select(
        *group_cols,
        F.greatest("one", "other").alias("first"),
        F.least("one", "other").alias("second"),
        "total",
    )
