"""Measure re-identification risk from a device's visited tracts, for review before sharing a visit network."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pingtrail.functions.clock import month_label
from pingtrail.functions.zones import TRACT
from pingtrail.operators.prepare import get_located_pings
from pingtrail.operators.skew import join_lookup
from pingtrail.sources.scratch import materialize

_DEVICE_MONTH = ["caid", "obs_month"]


def compute_anonymity_sets(pings: DataFrame, top_n: int = 3) -> DataFrame:
    """Compute each device's monthly tract count (``places``) and anonymity set sizes, including the device itself.

    ``same_top1`` to ``same_top<top_n>`` count devices with the same set of most visited tracts, with ties broken by
    smallest code; ``same_all`` uses all visited tracts. Sets are compared by a 128-bit digest, which avoids pairing
    devices or collecting lists of tracts.
    """
    ping_counts = (
        get_located_pings(pings, TRACT)
        .groupBy("caid", month_label().alias("obs_month"), "zone")
        .count()
    )
    rank = F.row_number().over(
        Window.partitionBy(*_DEVICE_MONTH).orderBy(F.desc("count"), "zone")
    )
    measure_filters = {
        f"same_top{n}": F.col("rank") <= n for n in range(1, top_n + 1)
    } | {"same_all": F.lit(True)}

    def build_digest(measure: str) -> Column:
        hashes = (
            F.bit_xor(
                F.when(measure_filters[measure], F.xxhash64(F.lit(salt), "zone"))
            ).alias(salt)
            for salt in ("a", "b")
        )
        return F.struct(F.lit(measure).alias("measure"), *hashes)

    devices = ping_counts.withColumn("rank", rank).groupBy(*_DEVICE_MONTH)
    devices = devices.agg(
        F.count("*").alias("places"),
        F.array(*map(build_digest, measure_filters)).alias("sets"),
    )
    digests = materialize(devices.select(*_DEVICE_MONTH, "places", F.inline("sets")))
    digest_keys = ["a", "b", "measure", "obs_month"]
    shared_digests = materialize(
        digests.groupBy(*digest_keys).count().filter(F.col("count") > 1)
    )
    with_set_size = join_lookup(digests, shared_digests, digest_keys, "left").fillna(
        {"count": 1}
    )
    size_exprs = (
        F.max(F.when(F.col("measure") == measure, F.col("count"))).alias(measure)
        for measure in measure_filters
    )
    return with_set_size.groupBy("obs_month", "caid", "places").agg(*size_exprs)
