"""Data quality checks: invalid rows, late-arriving data, lookup errors, outages and implausible movement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pingtrail.functions.clock import HOUR, is_within_obs_date
from pingtrail.functions.zones import (
    MUNICIPALITY,
    UNDERSCORE_MUNICIPALITY,
    normalize_municipality_key,
)
from pingtrail.operators.geography import get_municipality_centres, with_distance
from pingtrail.operators.prepare import is_identified
from pingtrail.operators.skew import join_lookup
from pingtrail.operators.tracks import moves
from pingtrail.sources.scratch import materialize

VALID = "ok"

# Natural key of a ping: rows that share these values are versions of the same record.
PING_KEY_COLUMNS = ["caid", "utc_timestamp", "obs_date"]


def validation_status() -> Column:
    """Return the first validation check that a ping fails, or ``VALID``."""
    state = F.col("cve_ent")
    municipality = F.col("cve_mun")
    tract = F.col("cvegeo")
    is_well_formed = (
        state.rlike(r"\A[0-9]{2}\z")
        & municipality.rlike(r"\A[0-9]{3}\z")
        & tract.rlike(r"\A[0-9A-Z]{13}\z")
        & tract.startswith(F.concat(state, municipality))
    )
    return (
        F.when(F.col("caid").isNull() | (F.col("caid") == ""), "no_device")
        .when(F.col("utc_timestamp").isNull(), "no_time")
        .when(~is_within_obs_date(), "off_day")
        .when(state.isNull() | municipality.isNull() | tract.isNull(), "unlocated")
        .when(~is_well_formed, "bad_code")
        .otherwise(VALID)
    )


def get_latest_versions(late_pings: DataFrame) -> DataFrame:
    """Deduplicate late-arriving pings by key, keeping the latest batch and breaking ties by smallest location codes."""
    tie_breakers = map(F.asc_nulls_last, ["cvegeo", "cve_ent", "cve_mun"])
    version_window = Window.partitionBy(*PING_KEY_COLUMNS).orderBy(
        F.desc("received_at"), F.desc("batch_id"), *tie_breakers
    )
    ranked = late_pings.filter(is_identified()).withColumn(
        "version", F.row_number().over(version_window)
    )
    return ranked.filter(F.col("version") == 1).drop(
        "version", "received_at", "batch_id"
    )


def upsert_pings(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``existing``, replacing all rows with a matching key and inserting the rest."""
    return join_lookup(
        existing, updates.select(*PING_KEY_COLUMNS), PING_KEY_COLUMNS, "left_anti"
    ).unionByName(updates)


def with_replaces_flag(updates: DataFrame, existing: DataFrame) -> DataFrame:
    """Add a ``replaces`` flag indicating whether ``existing`` has a row with the same key."""
    matched_keys = join_lookup(
        existing.select(*PING_KEY_COLUMNS),
        updates.select(*PING_KEY_COLUMNS),
        PING_KEY_COLUMNS,
        "left_semi",
    )
    flagged = updates.join(
        matched_keys.distinct().withColumn("replaces", F.lit(True)),
        PING_KEY_COLUMNS,
        "left",
    )
    return flagged.fillna({"replaces": False})


def summarize_merge(merged: DataFrame, applied_updates: DataFrame) -> DataFrame:
    """Count the ``kept``, ``replaced`` and ``inserted`` rows of ``merged`` per date and location."""
    group_cols = ["obs_date", "cve_ent", "cve_mun", "cvegeo"]
    combined = merged.select(*group_cols).unionByName(
        applied_updates.select(*group_cols, "replaces"), allowMissingColumns=True
    )
    return combined.groupBy(*group_cols).agg(
        (F.count_if(F.col("replaces").isNull()) - F.count("replaces")).alias("kept"),
        F.count_if("replaces").alias("replaced"),
        F.count_if(~F.col("replaces")).alias("inserted"),
    )


def lookup_audit(
    allowlist: DataFrame, clusters: DataFrame, pings: DataFrame
) -> DataFrame:
    """Count the rows in each lookup table, distinct cluster labels and pings per tract code.

    This exposes duplicate, conflicting or unused entries, and high-volume tracts missing from the lookups.
    """
    count_dfs = [
        allowlist.groupBy("cvegeo").agg(F.count("*").alias("list_rows")),
        clusters.groupBy("cvegeo").agg(
            F.count("*").alias("map_rows"),
            F.count_distinct("cluster_label").alias("clusters"),
        ),
        pings.groupBy("cvegeo").agg(F.count("*").alias("num_pings")),
    ]
    allowlist_counts, cluster_counts, ping_counts = (
        df.filter(F.col("cvegeo").isNotNull()) for df in count_dfs
    )
    return (
        allowlist_counts.join(cluster_counts, "cvegeo", "full")
        .join(ping_counts, "cvegeo", "full")
        .fillna(0)
    )


def municipality_key_audit(pings: DataFrame, municipalities: DataFrame) -> DataFrame:
    """List each raw state and municipality code pair, its derived keys, and whether they match the catalog.

    Reports join the catalog on ``cve_mun_full``, so they drop pings whose key is not ``in_catalog``.
    ``normalized_in_catalog`` shows where restoring a leading zero would fix the join.
    """
    raw_codes = pings.dropna(subset=list(MUNICIPALITY.needs)).groupBy(
        *MUNICIPALITY.needs
    )
    key_counts = raw_codes.agg(F.count("*").alias("num_pings")).withColumns(
        {
            "cve_mun_full": MUNICIPALITY.code(),
            "municipio": UNDERSCORE_MUNICIPALITY.code(),
            "normalized": normalize_municipality_key(MUNICIPALITY.code()),
        }
    )
    flag_cols = {"cve_mun_full": "in_catalog", "normalized": "normalized_in_catalog"}
    for join_key, flag_col in flag_cols.items():
        catalog = municipalities.select(
            F.col("cve_mun_full").alias(join_key), F.lit(True).alias(flag_col)
        )
        key_counts = key_counts.join(catalog, join_key, "left").fillna(
            {flag_col: False}
        )
    return key_counts.select(
        "cve_ent",
        "cve_mun",
        "cve_mun_full",
        "municipio",
        "normalized",
        *flag_cols.values(),
        "num_pings",
    )


def device_count_anomalies(
    pings: DataFrame, history_days: int = 7, min_history: int = 3
) -> DataFrame:
    """Compare each state's daily ``devices`` count with the rolling median (``usual``) of the preceding days.

    ``flag`` is ``drop`` below half the median and ``surge`` above twice the median. Days without pings count as 0.
    """
    valid_pings = pings.filter(is_identified() & F.col("cve_ent").isNotNull())
    counts = materialize(
        valid_pings.groupBy("obs_date", "cve_ent").agg(
            F.count_distinct("caid").alias("devices")
        )
    )
    date_range = counts.agg(F.sequence(F.min("obs_date"), F.max("obs_date"))).scalar()
    states = counts.select("cve_ent").distinct().withColumn("calendar", date_range)
    series = states.select(F.explode("calendar").alias("obs_date"), "cve_ent")
    series = series.join(counts, ["obs_date", "cve_ent"], "left").fillna(0)
    lookback_window = (
        Window.partitionBy("cve_ent").orderBy("obs_date").rowsBetween(-history_days, -1)
    )
    rolling_median = F.when(
        F.count("*").over(lookback_window) >= min_history,
        F.percentile("devices", 0.5).over(lookback_window),
    )
    device_count = F.col("devices")
    flag = F.when(device_count < F.col("usual") / 2, "drop").when(
        device_count > F.col("usual") * 2, "surge"
    )
    return series.withColumn("usual", rolling_median).withColumn(
        "flag", flag.otherwise("normal")
    )


def implausible_jumps(
    pings: DataFrame, municipalities: DataFrame, max_kmh: float = 200
) -> DataFrame:
    """Find devices that move between municipalities faster than ``max_kmh``, indicating shared IDs or bad locations.

    Columns: ``caid, moves, jumps, longest_km``. Pings in a municipality without a known centre are ignored.
    """
    centres = get_municipality_centres(municipalities)
    matched_pings = join_lookup(
        pings.withColumn("zone", MUNICIPALITY.code()),
        centres.select("zone"),
        ["zone"],
        "left_semi",
    )
    exceeds_max_speed = F.col("km") * (HOUR / max_kmh) > F.col("arrived_ts") - F.col(
        "left_ts"
    )
    moves_by_device = with_distance(
        moves(matched_pings, MUNICIPALITY), centres
    ).groupBy("caid")
    return moves_by_device.agg(
        F.count("*").alias("moves"),
        F.count_if(exceeds_max_speed).alias("jumps"),
        F.max(F.when(exceeds_max_speed, F.col("km"))).alias("longest_km"),
    ).filter(F.col("jumps") > 0)
