"""Find tracts with overlapping visitors, using MinHash LSH to avoid an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingtrail.functions.zones import TRACT
from pingtrail.operators.pairs import build_tiled_pairs
from pingtrail.operators.prepare import get_located_pings
from pingtrail.operators.skew import join_lookup
from pingtrail.sources.scratch import materialize

# At a Jaccard similarity of 0.3, a pair matches on a band 97% of the time for small tracts and 99% for large ones.
BANDS = 168
MINHASHES_PER_BAND = 3
# Theta sketches of 2**12 hashes: exact up to 4,096 visitors, with a standard error of 1.6% beyond.
THETA_BITS = 12


def find_minhash_candidates(visitors: DataFrame, min_overlap: float) -> DataFrame:
    """Return tract pairs that match on an LSH band and whose visitor counts are close enough to reach ``min_overlap``.

    Each band splits devices into hash bins and takes the minimum hash of each. Matching tracts therefore share
    three distinct devices, so one or two IDs that appear in every tract do not create spurious candidates.
    """
    banded = visitors.select(
        "zone", "device", F.explode(F.sequence(F.lit(1), F.lit(BANDS))).alias("band")
    )
    hashed = banded.withColumn("hash", F.xxhash64("device", "band"))
    bin_conditions = (
        F.pmod("hash", F.lit(MINHASHES_PER_BAND)) == bin_id
        for bin_id in range(MINHASHES_PER_BAND)
    )
    bucket = F.xxhash64(
        *(F.min(F.when(in_bin, F.col("hash"))) for in_bin in bin_conditions)
    )
    buckets = hashed.groupBy("zone", "band").agg(
        bucket.alias("bucket"), F.count("*").alias("size")
    )
    # Nearly all buckets contain a single tract, so drop those before generating pairs.
    shared_buckets = buckets.withColumn(
        "tracts", F.count("*").over(Window.partitionBy("bucket"))
    ).filter(F.col("tracts") > 1)
    pairs = build_tiled_pairs(
        shared_buckets, ["bucket"], ["zone", "size"], size="tracts"
    ).filter(F.col("first") != F.col("second"))
    candidates = pairs.filter(
        F.least("first.size", "second.size") / F.greatest("first.size", "second.size")
        >= min_overlap
    )
    return candidates.select(
        F.col("second.zone").alias("tract1"), F.col("first.zone").alias("tract2")
    ).distinct()


def compute_visitor_overlap(
    pings: DataFrame, min_visitors: int = 20, min_overlap: float = 0.2
) -> DataFrame:
    """Return tract pairs, ``tract1 < tract2``, whose visitor overlap is at least ``min_overlap``.

    MinHash banding generates candidate pairs, then a bounded-size theta sketch per tract estimates their ``jaccard``
    similarity: the intersection of their visitor sets over the union.
    """
    visitors = materialize(
        get_located_pings(pings, TRACT)
        .select("zone", F.xxhash64("caid").alias("device"))
        .distinct()
    )
    sketches = visitors.groupBy("zone").agg(
        F.count("*").alias("size"),
        F.theta_sketch_agg("device", THETA_BITS).alias("sketch"),
    )
    sketches = materialize(sketches.filter(F.col("size") >= min_visitors).drop("size"))
    candidates = find_minhash_candidates(
        join_lookup(visitors, sketches.select("zone"), ["zone"], "left_semi"),
        min_overlap,
    )
    sketch_pairs = candidates.join(sketches.toDF("tract1", "one"), "tract1").join(
        sketches.toDF("tract2", "other"), "tract2"
    )
    intersection_size, union_size = (
        F.theta_sketch_estimate(set_op("one", "other"))
        for set_op in (F.theta_intersection, F.theta_union)
    )
    return sketch_pairs.select(
        "tract1", "tract2", (intersection_size / union_size).alias("jaccard")
    ).filter(F.col("jaccard") >= min_overlap)
