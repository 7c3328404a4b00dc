"""Tests for date selection and file format round trips."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pingtrail.plans.homes import TRACT_HOMES
from pingtrail.plans.travel import OD_EDGES
from pingtrail.sources.days import ALL_DATES, Days
from pingtrail.sources.lookups import read_allowlist, read_cluster_map, write_lookup
from pingtrail.sources.parquet_tables import ParquetTable
from pingtrail.sources.pings import PingSource
from pingtrail.sources.scratch import (
    CHECKPOINT_SETTING,
    IterationCheckpointer,
    materialize,
    scratch_scope,
)
from tests.odd_rows import IDS
from tests.support import (
    DAY1,
    DAY2,
    DAY3,
    DAY4,
    X,
    Y,
    assert_same_rows,
    day_folders,
    get_file_mtimes,
    make_df,
    make_ping,
    collect_sorted_rows,
)

EDGES_SCHEMA = f"obs_date date, {OD_EDGES.schema}"


def test_date_selection_parses_dates_months_and_ranges():
    days = Days.parse("2020-01-05, 2020-02,2020-03-01..2020-03-02")
    assert str(days) == "2020-01-05,2020-02-01..2020-03-02"
    assert date(2020, 2, 29) in days and date(2020, 3, 3) not in days
    assert Days.parse("all") == ALL_DATES


@pytest.mark.parametrize("text", ["", "2020-13", "2020-03-05..2020-03-01", "yesterday"])
def test_date_selection_rejects_invalid_input(text):
    with pytest.raises(ValueError):
        Days.parse(text)


def test_date_selection_finds_missing_dates():
    assert Days.between(DAY1, DAY4).absent_from([DAY2]) == [DAY1, DAY3, DAY4]
    assert ALL_DATES.absent_from([DAY1, DAY3]) == [DAY2]


def test_ping_source_uses_partition_date_and_prunes_other_partitions(spark, tmp_path):
    early_ping = make_ping("a", -5000, X, DAY1)
    other_ping = make_ping("a", 0, Y, DAY3)
    source = PingSource(spark, day_folders(spark, [early_ping, other_ping], tmp_path))
    assert (tmp_path / "year=2020/month=03/day=15").is_dir()
    pings_df, dates = source.select(Days.between(DAY1, DAY2))
    assert (collect_sorted_rows(pings_df), dates) == ([early_ping], [DAY1])
    assert all("day=15" in file for file in pings_df.inputFiles())


def test_selection_without_files_raises_descriptive_error(spark, tmp_path):
    source = PingSource(spark, day_folders(spark, [make_ping("a", 0, X)], tmp_path))
    (tmp_path / "year=2020/month=03/day=16").mkdir()
    with pytest.raises(FileNotFoundError, match="2020-03-16"):
        source.require(Days.of([DAY2]))
    with pytest.raises(FileNotFoundError, match="day=16"):
        PingSource(spark, str(tmp_path / "year=2020/month=03/day=16")).require(
            ALL_DATES
        )
    with pytest.raises(FileNotFoundError, match="nowhere"):
        PingSource(spark, str(tmp_path / "nowhere"))


def test_daily_files_round_trip_arbitrary_strings(spark, tmp_path):
    rows = [(DAY1, caid, home) for caid in [*IDS, "\uffff"] for home in IDS]
    stored_df = TRACT_HOMES.publish(
        make_df(spark, rows, f"obs_date date, {TRACT_HOMES.schema}"),
        str(tmp_path),
        [DAY1],
    )
    assert_same_rows(collect_sorted_rows(stored_df), rows)


def test_large_date_partition_is_written_by_multiple_tasks(
    spark, tmp_path, session_setting
):
    session_setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    homes_df = spark.range(50_000, numPartitions=8).selectExpr(
        f"DATE '{DAY1}' AS obs_date", "md5(string(id)) AS caid", "'0042' AS cvegeo"
    )
    stored_df = TRACT_HOMES.publish(homes_df, str(tmp_path), [DAY1])
    assert len(stored_df.inputFiles()) > 1 and stored_df.count() == 50_000


def test_sorted_output_is_one_file_per_date_and_header_only_when_empty(spark, tmp_path):
    rows = [(DAY1, "01", "02", 3), (DAY1, "02", "01", 20), (DAY1, "01", "03", 3)]
    OD_EDGES.write(make_df(spark, rows, EDGES_SCHEMA), str(tmp_path), [DAY1, DAY2])
    assert (
        tmp_path / "od_municipio_2020_03_15.csv"
    ).read_text() == "origen,destino,peso\n02,01,20\n01,02,3\n01,03,3\n"
    assert (
        tmp_path / "od_municipio_2020_03_16.csv"
    ).read_text() == "origen,destino,peso\n"
    assert len(get_file_mtimes(tmp_path)) == 2


def test_rerun_overwrites_only_selected_daily_files_and_archives_previous_version(
    spark, tmp_path
):
    OD_EDGES.write(
        make_df(spark, [(DAY1, "a", "b", 1), (DAY2, "a", "b", 2)], EDGES_SCHEMA),
        str(tmp_path),
        [DAY1, DAY2],
    )
    OD_EDGES.write(
        make_df(spark, [(DAY2, "b", "c", 3)], EDGES_SCHEMA), str(tmp_path), [DAY2]
    )
    assert collect_sorted_rows(OD_EDGES.read(spark, str(tmp_path))) == [
        (DAY1, "a", "b", 1),
        (DAY2, "b", "c", 3),
    ]
    (archived_file,) = (tmp_path / "_superseded" / OD_EDGES.name(DAY2)).glob("[!.]*")
    assert "a,b,2" in archived_file.read_text()


def test_external_daily_files_are_discovered_by_filename(spark, tmp_path):
    for suffix in (
        "2020_03_15",
        "2020_03_17",
        "2020_03_18",
        "2020_13_45",
        "backup_2020_03_16",
    ):
        (tmp_path / f"HomeAssign_StartAGEB_{suffix}.csv").write_bytes(
            b"caid,cvegeo\r\n007,0042\r\n"
        )
    (tmp_path / "notes.txt").write_text("not a home file")
    stored_df = TRACT_HOMES.read(spark, str(tmp_path), Days.between(DAY1, DAY3))
    assert collect_sorted_rows(stored_df) == [
        (DAY1, "007", "0042"),
        (DAY3, "007", "0042"),
    ]
    assert TRACT_HOMES.read(spark, str(tmp_path), Days.of([DAY2])).isEmpty()


@pytest.mark.parametrize(
    "text", ["destino,origen,peso\na,b,1\n", "origen,destino,peso\na,b,many\n"]
)
def test_daily_file_read_fails_on_schema_mismatch(spark, tmp_path, text):
    (tmp_path / OD_EDGES.name(DAY1)).write_text(text)
    with pytest.raises(Exception, match=OD_EDGES.name(DAY1)):
        OD_EDGES.read(spark, str(tmp_path)).collect()


def test_rerun_clears_partition_with_no_remaining_rows(spark, tmp_path):
    table = ParquetTable(EDGES_SCHEMA)
    table.write(
        make_df(
            spark, [(day, "a", "b", 1) for day in (DAY1, DAY2, DAY3)], EDGES_SCHEMA
        ),
        str(tmp_path),
    )
    table.write(
        make_df(spark, [(DAY3, "a", "b", 9)], EDGES_SCHEMA), str(tmp_path), [DAY2, DAY3]
    )
    assert collect_sorted_rows(table.read(spark, str(tmp_path))) == [
        (DAY1, "a", "b", 1),
        (DAY3, "a", "b", 9),
    ]


def test_partition_overwrite_archives_previous_version_and_preserves_other_partitions(
    spark, tmp_path
):
    april_ping = make_ping("a", 0, X, date(2020, 4, 1))
    day_folders(spark, [make_ping("a", 0, X), make_ping("a", 0, X, DAY2)], tmp_path)
    day1_mtimes = get_file_mtimes(tmp_path / "year=2020/month=03/day=15")
    day_folders(spark, [make_ping("b", 0, Y, DAY2), april_ping], tmp_path)
    assert_same_rows(
        collect_sorted_rows(PingSource(spark, str(tmp_path)).read()),
        [make_ping("a", 0, X), make_ping("b", 0, Y, DAY2), april_ping],
    )
    assert get_file_mtimes(tmp_path / "year=2020/month=03/day=15") == day1_mtimes
    (archived_partition,) = (
        tmp_path / "_superseded/year=2020/month=03/day=16"
    ).iterdir()
    assert collect_sorted_rows(
        spark.read.parquet(str(archived_partition)), "caid", "cvegeo"
    ) == [("a", X)]
    assert sorted(entry.name for entry in tmp_path.iterdir()) == [
        "_superseded",
        "year=2020",
    ]


def test_failed_rerun_leaves_table_unchanged(spark, tmp_path):
    table = ParquetTable(EDGES_SCHEMA)
    edges_df = make_df(spark, [(DAY1, "a", "b", 1)], EDGES_SCHEMA)
    table.write(edges_df, str(tmp_path))
    with pytest.raises(Exception, match="power cut"):
        table.write(
            edges_df.withColumn("peso", F.raise_error("power cut").cast("long")),
            str(tmp_path),
            [DAY1],
        )
    assert collect_sorted_rows(table.read(spark, str(tmp_path))) == [
        (DAY1, "a", "b", 1)
    ]


def test_lookup_readers_select_by_header_and_ignore_extra_columns(spark, tmp_path):
    csv_path = tmp_path / "clusters.csv"
    csv_path.write_text(
        '\ufeffa.remark,Grupo,CveGeo\n"one, ""two""\nthree",01,0042\n,, 7\n'
    )
    assert collect_sorted_rows(read_allowlist(spark, str(csv_path))) == [
        (" 7",),
        ("0042",),
    ]
    assert collect_sorted_rows(read_cluster_map(spark, str(csv_path), "grupo")) == [
        ("0042", "01"),
        (" 7", None),
    ]
    with pytest.raises(ValueError, match="cluster_label"):
        read_cluster_map(spark, str(csv_path))


def test_catalog_round_trip_preserves_codes(spark, tmp_path):
    codes = [(code,) for code in IDS if code is not None]
    csv_path = tmp_path / "catalog.csv"
    write_lookup(make_df(spark, codes, "cvegeo string"), str(csv_path))
    assert csv_path.read_text().startswith("CVEGEO\n")
    assert_same_rows(collect_sorted_rows(read_allowlist(spark, str(csv_path))), codes)


def test_catalog_is_readable_after_manual_edit(spark, tmp_path):
    csv_path = tmp_path / "catalog.csv"
    write_lookup(make_df(spark, [(X,), (Y,)], "cvegeo string"), str(csv_path))
    csv_path.write_text(csv_path.read_text().replace(f"{X}\n", ""))
    assert collect_sorted_rows(read_allowlist(spark, str(csv_path))) == [(Y,)]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        (file_uri,) = materialize(spark.range(3).coalesce(1)).inputFiles()
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None)
            or spark.sparkContext.getCheckpointDir()
        )
        scratch_file = Path(file_uri.removeprefix("file:"))
        assert scratch_file.exists() and scratch_file.is_relative_to(
            checkpoint_dir.removeprefix("file:")
        )
    assert not scratch_file.exists()


def test_iteration_checkpointer_retains_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.keep(spark.range(3).coalesce(1))
    (file_uri,) = first_df.inputFiles()
    second_df = checkpointer.keep(first_df.selectExpr("id + 1 AS id"))
    assert (
        collect_sorted_rows(second_df) == [(1,), (2,), (3,)]
        and not Path(file_uri.removeprefix("file:")).exists()
    )
