"""Partition graphs into bounded-size blocks, for algorithms that would otherwise need many joins.

Each block is processed within one task, and cross-block edges are handled with joins. A table of many small
graphs, such as one per date, has no cross-block edges and is processed in a single parallel pass.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pingtrail.graphs.edges import with_graph_total
from pingtrail.operators.skew import repartition_for_compute

# Target number of edges per block, which determines how many blocks a graph's nodes are partitioned into.
BLOCK_EDGES = 1_000_000


def with_block_count(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``blocks``, the number of blocks in each graph. ``edges`` should already be materialized."""
    return with_graph_total(
        edges, F.ceil(F.count("*") / BLOCK_EDGES).alias("blocks"), by
    )


def block_id(node: str) -> Column:
    """Return the node's block id, assigned by hash partitioning."""
    return F.pmod(F.hash(node), F.col("blocks"))


def is_cross_block_edge() -> Column:
    """Check whether an edge's endpoints are in different blocks."""
    return block_id("src") != block_id("dst")


def apply_per_block(
    edges: DataFrame,
    by: Sequence[str],
    block_fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Apply ``block_fn`` to edges grouped by destination block. Return the ``by`` columns followed by ``schema``."""

    def apply_with_keys(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        return block_fn(block).assign(**dict(zip(by, key)))

    output_fields = [*edges.select(*by).schema, *StructType.fromDDL(schema)]
    blocks = repartition_for_compute(
        edges.withColumn("block", block_id("dst")), *by, "block"
    ).groupBy(*by, "block")
    return blocks.applyInPandas(apply_with_keys, StructType(output_fields))
