"""Jobs that ingest, validate, upsert and extract subsets of the ping dataset."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingtrail.operators import prepare, quality
from pingtrail.plans.backfill import RunReport, process_pending_dates
from pingtrail.sources.days import ALL_DATES, Days, collect_distinct_dates
from pingtrail.sources.filesystem import SUCCESS_MARKER, Folder
from pingtrail.sources.lookups import read_allowlist, write_lookup
from pingtrail.sources.parquet_tables import BY_DAY, ParquetTable
from pingtrail.sources.pings import (
    DAY_FOLDER_GLOB,
    PING_SCHEMA,
    STREAM_LOG,
    Locations,
    PingSource,
    read_late_pings,
    write_pings,
)
from pingtrail.sources.scratch import materialize

QUARANTINE = ParquetTable(f"{PING_SCHEMA}, verdict string")

# Staging folder prefix for a merge's new day partitions, and the marker written once all of them are staged.
_MERGE_AREA, _PREPARED = "_merging", "prepared"


def _validate_output_path(source: PingSource, output: str) -> None:
    if Folder(source.spark, output).uri() in {
        Folder(source.spark, path).uri() for path in source.paths
    }:
        raise ValueError(f"Writing to {output} would overwrite the input")


def _write_and_reload(
    source: PingSource, pings_df: DataFrame, output: str, dates: Sequence[date]
) -> DataFrame:
    _validate_output_path(source, output)
    write_pings(pings_df, output, dates)
    return PingSource(source.spark, output).read(Days.of(dates))


def store_pings(
    spark: SparkSession, pings: Locations, output: str, days: Days = ALL_DATES
) -> DataFrame:
    """Write pings to year=/month=/day= partitions to enable partition pruning in downstream jobs."""
    source = PingSource(spark, pings)
    pings_df, dates = source.select(days)
    return _write_and_reload(source, pings_df, output, dates)


def import_archive(
    spark: SparkSession, pings: Locations, output: str, days: Days = ALL_DATES
) -> RunReport:
    """Copy an archive with schema drift into day partitions with a uniform schema, skipping completed dates.

    Integer codes are converted to strings and extra columns are dropped. If a file is unreadable or is missing a
    column, its entire date fails, and a later run imports it once the file has been repaired.
    """
    source = PingSource(spark, pings)
    store = Folder(spark, output)
    _validate_output_path(source, output)

    def write_partitions(dates: Sequence[date]) -> None:
        pings_df = source.read(Days.of(dates), all_columns=True)
        with store.staging() as staging_dir:
            write_pings(pings_df, store / f"{staging_dir}/days")
            for partition in (day.strftime(BY_DAY.folder) for day in dates):
                store.create(f"{staging_dir}/days/{partition}")
                store.replace(f"{staging_dir}/days/{partition}", partition)
                store.write_text(f"{partition}/{SUCCESS_MARKER}")

    store.create()
    existing_partitions = BY_DAY.partitions(store).items()
    completed_dates = {
        day
        for partition, day in existing_partitions
        if day in days and store.has(f"{partition}/{SUCCESS_MARKER}")
    }
    return process_pending_dates(
        source, sorted(completed_dates), days, write_partitions
    )


def extract_catalog(
    spark: SparkSession, pings: Locations, output: str, days: Days = ALL_DATES
) -> DataFrame:
    """Write the distinct tracts in the pings to todos_agebs.csv, which can be used as an allow-list."""
    path = Folder(spark, output) / "todos_agebs.csv"
    write_lookup(
        prepare.build_tract_catalog(PingSource(spark, pings).require(days)), path
    )
    return read_allowlist(spark, path)


def extract_study_area(
    spark: SparkSession,
    pings: Locations,
    allowlist: str,
    output: str,
    days: Days = ALL_DATES,
) -> DataFrame:
    """Write the subset of pings that have a device ID and are in an allow-listed tract."""
    source = PingSource(spark, pings)
    pings_df, dates = source.select(days)
    study_area_df = prepare.restrict_to_zones(
        pings_df.filter(prepare.is_identified()), read_allowlist(spark, allowlist)
    )
    return _write_and_reload(source, study_area_df, output, dates)


def extract_sample(
    spark: SparkSession,
    pings: Locations,
    output: str,
    days: Days = ALL_DATES,
    fraction: float = 0.1,
) -> DataFrame:
    """Write the full ping histories of a deterministic sample of devices as a trial dataset."""
    source = PingSource(spark, pings)
    pings_df, dates = source.select(days)
    return _write_and_reload(
        source, prepare.sample_devices(pings_df, fraction), output, dates
    )


def validate_pings(
    spark: SparkSession, pings: Locations, output: str, days: Days = ALL_DATES
) -> DataFrame:
    """Write valid pings to valid/ and invalid pings, unchanged and with their ``verdict``, to quarantine/.

    Nothing is written if a selected file is missing a column. Returns stored row counts by date and ``verdict``.
    """
    source = PingSource(spark, pings)
    folder = Folder(spark, output)
    pings_df, dates = source.select(days, all_columns=True)
    checked_df = pings_df.withColumn("verdict", quality.validation_status())
    is_valid = F.col("verdict") == quality.VALID
    valid_df = _write_and_reload(
        source, checked_df.filter(is_valid), folder / "valid", dates
    ).withColumn("verdict", F.lit(quality.VALID))
    rejected_df = QUARANTINE.publish(
        checked_df.filter(~is_valid), folder / "quarantine", dates
    )
    return (
        valid_df.unionByName(rejected_df)
        .groupBy("obs_date", "verdict")
        .agg(F.count("*").alias("num_rows"))
    )


def _commit_staged_partitions(store: Folder) -> None:
    """Move the day partitions of every fully staged merge into place, including those left by an interrupted run."""
    for marker in store.glob(f"{_MERGE_AREA}-*/{_PREPARED}"):
        staging_prefix = f"{marker.removesuffix(_PREPARED)}days/"
        existing_partitions = BY_DAY.partitions(store)
        for partition in (
            path.removeprefix(staging_prefix)
            for path in store.glob(staging_prefix + DAY_FOLDER_GLOB)
        ):
            for old_partition in (
                name
                for name, day in existing_partitions.items()
                if day == BY_DAY.date_of(partition)
            ):
                store.retire(old_partition)
            store.move(staging_prefix + partition, partition)


def merge_late_pings(
    spark: SparkSession, late: str, store: str, days: Days = ALL_DATES
) -> DataFrame:
    """Upsert late-arriving, resent and location-corrected pings, rewriting only the affected day partitions.

    All new partitions are staged before any is swapped in, and a rerun first completes any interrupted swap,
    so a failure cannot lose or duplicate rows. Returns the applied pings with a ``replaces`` flag.
    """
    folder = Folder(spark, store)
    if folder.has(STREAM_LOG) or not all(
        entry.name.startswith("year=") for entry in folder.entries()
    ):
        raise ValueError(
            f"{store} is not a batch store of day folders; copy it with store_pings first"
        )
    _commit_staged_partitions(folder)
    updates_df = materialize(
        quality.get_latest_versions(read_late_pings(spark, late, days))
    )
    existing_df = PingSource(spark, store).read(
        Days.of(collect_distinct_dates(updates_df))
    )
    applied_df = materialize(quality.with_replaces_flag(updates_df, existing_df))
    with folder.staging(_MERGE_AREA) as staging_dir:
        write_pings(
            quality.upsert_pings(existing_df, updates_df),
            folder / f"{staging_dir}/days",
        )
        folder.write_text(f"{staging_dir}/{_PREPARED}")
        _commit_staged_partitions(folder)
    return applied_df
