"""Test ping archives with missing columns, integer codes and irregular partition names. All defects are synthetic."""

from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pingtrail.plans import counts, intake, travel
from pingtrail.plans.backfill import RunReport
from pingtrail.sources.days import Days
from pingtrail.sources.pings import (
    LATE_PING_SCHEMA,
    PING_SCHEMA,
    MissingColumnsError,
    PingSource,
)
from tests.support import (
    DAY1,
    DAY2,
    DAY3,
    DAY4,
    X,
    Y,
    Z,
    make_arrow_table,
    get_file_mtimes,
    make_df,
    make_ping,
    collect_sorted_rows,
)


@pytest.fixture
def archive(tmp_path):
    return tmp_path / "archive"


def write_archive_file(archive, name, rows, without=(), **type_overrides):
    """Write a Parquet file for a ``month/day/file`` name (e.g. ``03/15/a``), optionally dropping or casting columns."""
    month, day, file_stem = name.split("/")
    table = make_arrow_table(rows, PING_SCHEMA).drop_columns(["obs_date", *without])
    partition_dir = archive / f"year=2020/month={month}/day={day}"
    partition_dir.mkdir(parents=True, exist_ok=True)
    target_schema = pa.schema(
        [
            (field.name, type_overrides.get(field.name, field.type))
            for field in table.schema
        ]
    )
    pq.write_table(table.cast(target_schema), partition_dir / f"{file_stem}.parquet")
    return partition_dir / f"{file_stem}.parquet"


@pytest.fixture
def second_day_lacks_a_column(archive):
    write_archive_file(archive, "03/15/a", [make_ping("a", 0, X)])
    write_archive_file(archive, "03/16/a", [make_ping("a", 0, X, DAY2)])
    write_archive_file(
        archive, "03/16/b", [make_ping("a", 9, Y, DAY2)], without=["cve_mun"]
    )


@pytest.mark.usefixtures("second_day_lacks_a_column")
def test_validation_rejects_only_partitions_with_missing_columns(
    spark, archive, tmp_path
):
    with pytest.raises(
        MissingColumnsError, match="day=16/b.parquet lacks the column cve_mun"
    ):
        intake.validate_pings(
            spark, str(archive), str(tmp_path / "output"), Days.of([DAY2])
        )
    assert not (tmp_path / "output").exists()
    validation_df = intake.validate_pings(
        spark, str(archive), str(tmp_path / "output"), Days.of([DAY1])
    )
    assert collect_sorted_rows(validation_df) == [(DAY1, "ok", 1)]


@pytest.mark.parametrize("backfill", [counts.backfill_counts, travel.backfill_od])
@pytest.mark.usefixtures("second_day_lacks_a_column")
def test_backfill_fails_partition_missing_required_column_until_repaired(
    spark, archive, tmp_path, backfill
):
    write_archive_file(
        archive, "03/17/a", [make_ping("a", 0, X, DAY3)], without=["cvegeo"]
    )
    assert backfill(spark, str(archive), str(tmp_path / "output")) == RunReport(
        [DAY1, DAY3], [], [], failed=[DAY2]
    )
    write_archive_file(archive, "03/16/b", [make_ping("a", 9, Y, DAY2)])
    assert backfill(spark, str(archive), str(tmp_path / "output")) == RunReport(
        [DAY2], [DAY1, DAY3], [], failed=[]
    )


def test_reads_padded_and_unpadded_date_partitions_and_skips_invalid_ones(
    spark, archive, tmp_path, caplog
):
    write_archive_file(archive, "03/15/a", [make_ping("a", 0, X)])
    write_archive_file(archive, "3/15/a", [make_ping("b", 0, X)])
    write_archive_file(archive, "03/15.bak/a", [make_ping("a", 0, X)])
    write_archive_file(archive, "02/31/a", [make_ping("a", 0, X)])
    assert collect_sorted_rows(PingSource(spark, str(archive)).read()) == [
        make_ping("a", 0, X),
        make_ping("b", 0, X),
    ]
    assert "day=15.bak" in caplog.text and "month=02/day=31" in caplog.text

    late_df = make_df(
        spark,
        [(1, datetime(2020, 3, 20, tzinfo=timezone.utc), *make_ping("b", 0, Z))],
        LATE_PING_SCHEMA,
    )
    late_df.write.parquet(str(tmp_path / "late"))
    intake.merge_late_pings(spark, str(tmp_path / "late"), str(archive))
    assert collect_sorted_rows(PingSource(spark, str(archive)).read()) == [
        make_ping("a", 0, X),
        make_ping("b", 0, Z),
    ]


def test_integer_codes_are_cast_to_strings_across_mixed_schemas(spark, archive):
    write_archive_file(archive, "03/15/a", [make_ping("a", 0, X)])
    write_archive_file(
        archive,
        "03/15/b c",
        [make_ping("b", 0, X), make_ping("b", 1, None)],
        cve_ent=pa.int8(),
        cve_mun=pa.int32(),
    )
    write_archive_file(
        archive,
        "03/16/a",
        [make_ping("c", 0, Y, DAY2)],
        cve_mun=pa.int64(),
        utc_timestamp=pa.int32(),
    )
    codes = collect_sorted_rows(
        PingSource(spark, str(archive)).read(), "obs_date", "cve_ent", "cve_mun"
    )
    assert codes == [
        (DAY1, "09", "002"),
        (DAY1, "9", "2"),
        (DAY2, "09", "3"),
        (DAY1, None, None),
    ]


@pytest.mark.usefixtures("second_day_lacks_a_column")
def test_import_normalizes_schema_and_loads_repaired_partition(
    spark, archive, tmp_path
):
    drifted_path = write_archive_file(
        archive, "03/18/a", [make_ping("a", 0, Z, DAY4)], cve_ent=pa.int32()
    )
    table = pq.ParquetFile(drifted_path).read().rename_columns({"cvegeo": "CVEGEO"})
    pq.write_table(table.append_column("accuracy", [[25]]), drifted_path)
    store = tmp_path / "store"
    assert intake.import_archive(spark, str(archive), str(store)) == RunReport(
        [DAY1, DAY4], [], [DAY3], [DAY2]
    )
    assert PingSource(spark, str(store)).dates() == [DAY1, DAY4]

    mtimes_before = get_file_mtimes(store)
    write_archive_file(archive, "03/16/b", [make_ping("a", 9, Y, DAY2)])
    assert intake.import_archive(spark, str(archive), str(store)).written == [DAY2]
    mtimes_after = get_file_mtimes(store)
    assert mtimes_before.items() < mtimes_after.items()
    assert (
        len({pq.read_schema(store / name).remove_metadata() for name in mtimes_after})
        == 1
    )
    expected = [
        make_ping("a", 0, X),
        make_ping("a", 0, X, DAY2),
        make_ping("a", 9, Y, DAY2),
        make_ping("a", 0, Z, DAY4),
    ]
    assert collect_sorted_rows(PingSource(spark, str(store)).read()) == expected
    assert (
        intake.import_archive(spark, str(archive), str(store)).written == []
        and get_file_mtimes(store) == mtimes_after
    )
