"""Device panel metrics: population coverage, retention and activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingtrail.operators.prepare import DEVICE_DAY, is_identified
from pingtrail.sources.scratch import materialize


def compute_coverage(counts: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Compute resident devices ``per_thousand`` inhabitants for every catalog municipality and date in ``counts``."""
    counts = materialize(counts)
    with_dates = municipalities.withColumn(
        "dates", counts.agg(F.collect_set("obs_date")).scalar()
    )
    date_spine = with_dates.select(
        F.explode("dates").alias("obs_date"), "cve_mun_full", "population"
    )
    filled_counts = date_spine.join(
        counts, ["obs_date", "cve_mun_full"], "left"
    ).fillna({"num_dispositivos": 0})
    rate = F.when(
        F.col("population") > 0, 1000 * F.col("num_dispositivos") / F.col("population")
    )
    return filled_counts.select(
        "obs_date", "cve_mun_full", "num_dispositivos", rate.alias("per_thousand")
    )


def compute_retention(pings: DataFrame) -> DataFrame:
    """Compute daily retention for each cohort of devices first seen on ``cohort_date``."""
    device_days = pings.filter(is_identified()).select(*DEVICE_DAY).distinct()
    with_cohort = device_days.withColumn(
        "cohort_date", F.min("obs_date").over(Window.partitionBy("caid"))
    )
    counts = with_cohort.groupBy("cohort_date", "obs_date").agg(
        F.count("*").alias("devices")
    )
    # Every device is active on its cohort date, so the maximum daily count is the cohort size.
    with_cohort_size = counts.withColumn(
        "cohort_size", F.max("devices").over(Window.partitionBy("cohort_date"))
    )
    return with_cohort_size.withColumn(
        "retention", F.col("devices") / F.col("cohort_size")
    )


def summarize_device_activity(pings: DataFrame) -> DataFrame:
    """Count pings (``num_pings``) and active days (``num_days``) per device."""
    return pings.groupBy("caid").agg(
        F.count("*").alias("num_pings"), F.count_distinct("obs_date").alias("num_days")
    )


def summarize_pings_by_state(pings: DataFrame) -> DataFrame:
    """Summarize identified pings per date and state: ping count, distinct devices, and first and last timestamp."""
    grouped_pings = pings.filter(is_identified()).groupBy("obs_date", "cve_ent")
    return grouped_pings.agg(
        F.count("*").alias("num_pings"),
        F.count_distinct("caid").alias("devices"),
        F.min("utc_timestamp").alias("first_ts"),
        F.max("utc_timestamp").alias("last_ts"),
    )
