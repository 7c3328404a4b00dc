"""Approximate distinct visitor counts from sketches that can be stored, shared and merged without device ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingtrail.functions.clock import month_label
from pingtrail.functions.zones import TRACT
from pingtrail.operators.prepare import get_located_pings

# 2**14 HyperLogLog registers: 16 kB at most, with a standard error below 1%.
REGISTER_BITS = 14


def daily_visitor_sketches(pings: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the devices per date and tract."""
    # Hash the id first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("caid"), REGISTER_BITS)
    return (
        get_located_pings(pings, TRACT)
        .groupBy("obs_date", F.col("zone").alias("cvegeo"))
        .agg(sketch.alias("sketch"))
    )


def unique_visitors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ``devices`` per tract and ``period``: each date, each month, and ``all``."""
    periods = F.array(F.col("obs_date").cast("string"), month_label(), F.lit("all"))
    period_sketches = sketches.select(
        "cvegeo", F.explode(periods).alias("period"), "sketch"
    )
    return period_sketches.groupBy("cvegeo", "period").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("devices")
    )
