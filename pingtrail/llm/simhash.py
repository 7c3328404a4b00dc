"""Near-duplicate document detection using SimHash fingerprints and sharded BK-trees.

Split a fingerprint into ``radius + k`` blocks: two fingerprints within the Hamming radius match on at least k of
them. For each combination of k blocks, the fingerprints that match on those blocks form a shard, so a fingerprint
only needs to probe the trees of its own shards. No link is missed, and each distinct fingerprint is searched once,
however many documents share it.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingtrail.llm.batches import (
    Columns,
    split_by_weight,
    map_partitions,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from pingtrail.llm.bk_trees import BKForest
from pingtrail.llm.components import find_component_roots, label_components
from pingtrail.llm.documents import (
    ascii_lower,
    let,
    row_key,
    unique_column_name,
    select_texts,
    split_words,
)
from pingtrail.operators.skew import join_lookup, repartition_for_compute
from pingtrail.sources.scratch import materialize

# Broadcast the shard trees if their measured size is within this limit; otherwise shuffle-join them to their probes.
TREE_BROADCAST_BYTES = 16 * 1024 * 1024
# Limit the number of shingles and (probe, node) pairs that a task holds in memory at a time.
_SLICE_SHINGLES = 250_000
_SLICE_PAIRS = 1_000_000
# Estimated cost of replicating a fingerprint to one more shard, as an equivalent number of extra tree nodes.
_SHARD_COST = 50

_SHARD = ["choice", "key"]
_TREE_SCHEMA = "choice int, key bigint, tree bigint, trees bigint, values array<bigint>, parents array<int>"


@dataclass(frozen=True)
class SimHashRules:
    """Fingerprints of ``shingle_words``-word shingles are linked if their Hamming distance is at most ``radius``.

    The other fields only affect partitioning. ``key_blocks`` is the minimum k (see the module docstring), which
    ``sized_for`` increases for a large corpus. A shard is split into trees of about ``tree_size`` nodes.
    """

    shingle_words: int = 4
    radius: int = 4
    key_blocks: int = 2
    tree_size: int = 1024

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.key_blocks, self.tree_size) < 1
            or not 0 <= self.radius <= 64 - self.key_blocks
        ):
            raise ValueError(f"{self} cannot be applied to fingerprints of 64 bits")

    def sized_for(self, num_fingerprints: int) -> SimHashRules:
        """Return a copy with the lowest-cost k for this many distinct fingerprints. The links are unaffected.

        With a fixed k, shards would fill up with unrelated fingerprints and the search would grow quadratically.
        At radius 4, two blocks (15 combinations, 21-bit keys) handle up to about 180 million fingerprints, three
        (35 combinations, 27 bits) up to ten billion, and four (70 combinations, 32 bits) up to 200 billion.
        """

        def estimate_cost(num_blocks: int) -> float:
            num_shards = 2 ** (64 * num_blocks / (self.radius + num_blocks))
            return math.comb(self.radius + num_blocks, num_blocks) * (
                _SHARD_COST + num_fingerprints / num_shards
            )

        return replace(
            self,
            key_blocks=min(range(self.key_blocks, 65 - self.radius), key=estimate_cost),
        )

    def masks(self) -> list[int]:
        """Return the bitmask for each combination of blocks as a signed 64-bit integer."""
        num_blocks = self.radius + self.key_blocks
        blocks = [
            sum(1 << bit for bit in range(first_bit, 64, num_blocks))
            for first_bit in range(num_blocks)
        ]
        masks = [
            sum(combination)
            for combination in itertools.combinations(blocks, self.key_blocks)
        ]
        return np.array(masks, np.uint64).view(np.int64).tolist()


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def _shingle_hashes(words: Column, length: int) -> Column:
    """Hash each shingle with XXH64, using Spark's seed of 42. Fewer than ``length`` words form a single shingle."""
    first_words = F.slice(words, 1, F.greatest(F.size(words) - length + 1, F.lit(1)))

    def hash_shingle(first_word: Column, idx: Column) -> Column:
        return F.xxhash64(
            F.concat_ws(
                " ",
                first_word,
                *(F.get(words, idx + offset) for offset in range(1, length)),
            )
        )

    return F.transform(first_words, hash_shingle)


def majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the bitwise majority of each segment of 64-bit ``hashes``: the bits set in more than half of them."""
    sizes = np.diff(offsets)
    bin_offsets = offsets_to_parent_indices(offsets) * 16
    nibble_bits = (np.arange(16)[:, None] >> np.arange(4)) & 1
    bit_counts = [
        np.bincount(
            bin_offsets + ((hashes >> shift) & 15), minlength=16 * len(sizes)
        ).reshape(-1, 16)
        @ nibble_bits
        for shift in range(0, 64, 4)
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > sizes[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )


def _with_fingerprint(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Replace the ``text`` column with its SimHash ``fingerprint``."""

    def add_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for chunk in split_by_weight(
                batch["hashes"].value_lengths().to_numpy(), _SLICE_SHINGLES
            ):
                columns = {name: batch[name][chunk] for name in batch.column_names}
                yield {
                    **columns,
                    "fingerprint": majority_bits(*_flatten_lists(columns["hashes"])),
                }

    hashes = let(
        split_words(ascii_lower(F.col("text"))),
        lambda words: _shingle_hashes(words, shingle_words),
    )
    shingled = texts.withColumn("hashes", hashes).drop("text")
    return map_partitions(
        shingled,
        add_fingerprints,
        f"{texts.drop('text').schema.toDDL()}, fingerprint bigint",
    )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SimHashRules.shingle_words
) -> DataFrame:
    """Return ``doc_id, fingerprint`` (a signed 64-bit integer), ignoring ASCII case. Texts without words get zero."""
    return _with_fingerprint(select_texts(docs), shingle_words)


def _build_shard_trees(distinct: DataFrame, rules: SimHashRules) -> DataFrame:
    """Build one row per BK-tree, splitting skewed shards into several ``trees`` and skipping singleton shards."""

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for chunk in split_by_weight(
                batch["values"].value_lengths().to_numpy(), _SLICE_PAIRS
            ):
                forest = BKForest.grow(*_flatten_lists(batch["values"][chunk]))
                parents = pa.ListArray.from_arrays(forest.offsets, forest.parents)
                yield {
                    **{name: batch[name][chunk] for name in batch.column_names},
                    "parents": parents,
                }

    fingerprint = F.col("fingerprint")
    keys = F.array(
        *(fingerprint.bitwiseAND(F.lit(mask).cast("long")) for mask in rules.masks())
    )
    members = distinct.select("fingerprint", F.posexplode(keys).alias(*_SHARD))
    sizes = members.groupBy(*_SHARD).count().filter(F.col("count") > rules.tree_size)
    skewed_shards = materialize(
        sizes.select(*_SHARD, F.ceil(F.col("count") / rules.tree_size).alias("trees"))
    )
    members = join_lookup(members, skewed_shards, _SHARD, "left").fillna({"trees": 1})
    groups = members.groupBy(
        *_SHARD, "trees", F.pmod(F.xxhash64(fingerprint), F.col("trees")).alias("tree")
    )
    buckets = groups.agg(F.sort_array(F.collect_list(fingerprint)).alias("values"))
    return map_partitions(
        buckets.filter((F.size("values") > 1) | (F.col("trees") > 1)),
        build_trees,
        _TREE_SCHEMA,
    )


def _find_star_links(searches: pa.RecordBatch, radius: int) -> Columns:
    """Probe each tree and link every matched fingerprint to the smallest one in its connected component."""
    forest = BKForest(
        *_flatten_lists(searches["values"]), searches["parents"].flatten().to_numpy()
    )
    probes, offsets = _flatten_lists(searches["probes"])
    probe_indices, node_indices = forest.search(
        probes, offsets_to_parent_indices(offsets), radius
    )
    values, vertex_ids = np.unique(
        np.concatenate((probes, forest.values)), return_inverse=True
    )
    roots = values[
        label_components(
            len(values),
            vertex_ids[probe_indices],
            vertex_ids[len(probes) + node_indices],
        )
    ]
    return {"high": values[roots != values], "low": roots[roots != values]}


def find_fingerprint_links(
    distinct: DataFrame, rules: SimHashRules = SimHashRules()
) -> DataFrame:
    """Return ``high, low`` edges that give the same connected components as all pairs within the radius.

    Expects materialized, distinct fingerprints. The trees of a shard form a ring, and each tree's nodes probe that
    tree and the next half of the ring. Each search has a bounded size and is partitioned by its target tree, so a
    skewed shard is spread evenly across tasks.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            nodes, probes = (
                batch[name].value_lengths().to_numpy().astype(np.int64)
                for name in ("values", "probes")
            )
            for chunk in split_by_weight(nodes * probes, _SLICE_PAIRS):
                yield _find_star_links(batch[chunk], rules.radius)

    trees = materialize(_build_shard_trees(distinct, rules.sized_for(distinct.count())))
    join_keys = [*_SHARD, "tree"]
    targets = F.expr(
        "explode(transform(sequence(0, trees div 2), step -> (tree + step) % trees))"
    ).alias("tree")
    probes = repartition_for_compute(
        trees.select(*_SHARD, targets, F.col("values").alias("probes")), *join_keys
    )
    tree_lookup = trees.select(*join_keys, "values", "parents")
    if (
        trees.agg(F.sum(96 + 12 * F.size("parents"))).first()[0] or 0
    ) <= TREE_BROADCAST_BYTES:
        tree_lookup = F.broadcast(tree_lookup)
    searches = probes.join(tree_lookup, join_keys).select("values", "parents", "probes")
    return map_partitions(searches, search, "high bigint, low bigint")


def _find_group_leaders(
    fingerprints: DataFrame, sort_key: Column, rules: SimHashRules
) -> DataFrame:
    """Return ``fingerprint, leader`` for groups of multiple materialized rows. The leader is the min ``sort_key``."""
    by_fingerprint = fingerprints.groupBy("fingerprint")
    distinct = materialize(
        by_fingerprint.agg(F.min(sort_key).alias("first"), F.count("*").alias("rows"))
    )
    roots = find_component_roots(
        find_fingerprint_links(distinct, rules)
    ).withColumnRenamed("node", "fingerprint")
    labeled = materialize(
        distinct.join(roots, "fingerprint", "left").withColumn(
            "root", F.nvl("root", "fingerprint")
        )
    )
    groups = labeled.groupBy("root").agg(
        F.min("first").alias("leader"), F.sum("rows").alias("size")
    )
    duplicate_groups = materialize(groups.filter(F.col("size") > 1))
    return materialize(
        labeled.join(duplicate_groups, "root").select("fingerprint", "leader")
    )


def assign_fingerprint_groups(
    df: DataFrame, rules: SimHashRules = SimHashRules()
) -> DataFrame:
    """Add ``component_id`` to materialized ``doc_id, fingerprint`` rows: the smallest id in the connected component."""
    with_leaders = join_lookup(
        df, _find_group_leaders(df, F.col("doc_id"), rules), ["fingerprint"], "left"
    )
    return with_leaders.select(
        "doc_id", "fingerprint", F.coalesce("leader", "doc_id").alias("component_id")
    )


def find_near_duplicate_groups(
    docs: DataFrame, rules: SimHashRules = SimHashRules()
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for each row. The texts are read once and never shuffled.

    Null texts and texts without words get fingerprint zero, which is linked like any other. Duplicate rows are
    preserved. A row with a null id can connect other rows but never supplies the ``component_id``; if it has no
    matches, its ``component_id`` is null.
    """
    return assign_fingerprint_groups(
        materialize(compute_fingerprints(docs, rules.shingle_words)), rules
    )


def _find_duplicate_rows(docs: DataFrame, rules: SimHashRules) -> DataFrame:
    """Return ``row_key, leads`` for non-leader rows and for group leaders that have exact duplicates."""
    hashed = materialize(
        _with_fingerprint(
            select_texts(docs).withColumn("row_key", row_key()), rules.shingle_words
        )
    )
    sort_key = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "row_key")
    with_leaders = join_lookup(
        hashed, _find_group_leaders(hashed, sort_key, rules), ["fingerprint"]
    )
    counts = with_leaders.groupBy(
        "row_key", (F.col("row_key") == F.col("leader.row_key")).alias("leads")
    ).count()
    return materialize(
        counts.filter(~F.col("leads") | (F.col("count") > 1)).drop("count")
    )


def drop_near_duplicates(
    docs: DataFrame, rules: SimHashRules = SimHashRules()
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest id.

    Each row is matched on its own text, even if its id is duplicated or null. A row with a null id is kept only if
    all ids in its group are null. Ties on id go to the smallest ``row_key``, and exact duplicates are kept once.
    """
    key_col = unique_column_name(docs, "row_key")
    duplicates = _find_duplicate_rows(docs, rules)
    keyed = docs.withColumn(key_col, row_key())
    lookup_key = F.col("row_key").alias(key_col)
    deduped = join_lookup(keyed, duplicates.select(lookup_key), [key_col], "left_anti")
    if not (
        repeated_leaders := duplicates.filter("leads").select(lookup_key)
    ).isEmpty():
        deduped = deduped.union(
            join_lookup(keyed, repeated_leaders, [key_col], "left_semi").dropDuplicates(
                [key_col]
            )
        )
    return deduped.drop(key_col)
