"""Operational tests for the batch jobs: reruns, restarts, missing dates and corrupt input."""

from datetime import date, datetime, timezone

import pyarrow.parquet as pq
import pytest

from pingtrail.cli import main
from pingtrail.operators.contacts import ContactRules
from pingtrail.plans import (
    contacts,
    counts,
    home_history,
    homes,
    intake,
    travel,
    visits,
)
from pingtrail.plans.backfill import RunReport
from pingtrail.sources.days import Days
from pingtrail.sources.filesystem import Folder
from pingtrail.sources.pings import LATE_PING_SCHEMA, PingSource
from tests.support import (
    DAY1,
    DAY2,
    DAY3,
    DAY4,
    X,
    Y,
    Z,
    make_arrow_table,
    day_folders,
    get_file_mtimes,
    make_df,
    make_ping,
    collect_sorted_rows,
    make_device_pings,
)

FOUR_DAYS = Days.between(DAY1, DAY4)
APRIL = date(2020, 4, 2)


def make_commute_pings(day):
    return make_device_pings("a", ("01:00", X), ("02:00", X), ("09:00", Y), day=day)


def write_late_pings(spark, rows, path):
    received_at = datetime(2020, 3, 20, tzinfo=timezone.utc)
    make_df(
        spark, [(1, received_at, *row) for row in rows], LATE_PING_SCHEMA
    ).write.parquet(str(path))
    return str(path)


def fail_on_rename(monkeypatch, call_number):
    """Simulate a crash by interrupting the job on rename ``call_number`` (1-based)."""
    original_move, calls = Folder.move, []

    def failing_move(self, source, target):
        calls.append(source)
        if len(calls) == call_number:
            raise KeyboardInterrupt
        original_move(self, source, target)

    monkeypatch.setattr(Folder, "move", failing_move)


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


@pytest.fixture
def pings(spark, tmp_path):
    """Date-partitioned pings with moves on days 1 and 3, no moves on day 4, and no partition for day 2."""
    return day_folders(
        spark,
        [
            *make_commute_pings(DAY1),
            *make_commute_pings(DAY3),
            make_ping("a", "10:00", Z, DAY4),
        ],
        tmp_path / "pings",
    )


@pytest.fixture
def broken_third_day(tmp_path, pings):
    # Simulate a corrupt Parquet file.
    (tmp_path / "pings/year=2020/month=03/day=17/part-broken.parquet").write_text(
        "not Parquet"
    )
    return pings


@pytest.mark.usefixtures("broken_third_day")
def test_backfill_continues_after_missing_and_failed_dates(spark, pings, output):
    report = counts.backfill_counts(spark, pings, str(output), FOUR_DAYS)
    assert report == RunReport(
        written=[DAY1, DAY4], skipped=[], missing=[DAY2], failed=[DAY3]
    )
    assert (
        output / "conteo_home_2020_03_15.csv"
    ).read_text() == "cve_mun_full,num_dispositivos\n09002,1\n"


def test_interrupted_backfill_resumes_and_is_idempotent(
    spark, pings, output, monkeypatch
):
    fail_on_rename(monkeypatch, 2)
    with pytest.raises(KeyboardInterrupt):
        travel.backfill_od(spark, pings, str(output), FOUR_DAYS)
    day1_mtime = (output / travel.OD_EDGES.name(DAY1)).stat().st_mtime_ns
    # Simulate another writer's partial output: part files without a success marker.
    partial_output = output / travel.OD_EDGES.name(DAY3)
    partial_output.mkdir()
    (partial_output / "part-0.csv").write_text("origen,destino,peso\n09_0")

    report = travel.backfill_od(spark, pings, str(output), FOUR_DAYS)
    assert report == RunReport(
        written=[DAY3, DAY4], skipped=[DAY1], missing=[DAY2], failed=[]
    )
    assert (output / travel.OD_EDGES.name(DAY1)).stat().st_mtime_ns == day1_mtime
    assert collect_sorted_rows(travel.OD_EDGES.read(spark, str(output))) == [
        (day, "09_002", "09_003", 1) for day in (DAY1, DAY3)
    ]

    mtimes_before = get_file_mtimes(output)
    assert travel.backfill_od(spark, pings, str(output), FOUR_DAYS).written == []
    assert get_file_mtimes(output) == mtimes_before


@pytest.mark.usefixtures("broken_third_day")
def test_activation_summary_logs_missing_and_unreadable_dates(
    spark, pings, output, caplog
):
    counts.summarize_activation(spark, pings, str(output / "summary.csv"), FOUR_DAYS)
    assert (
        output / "summary.csv"
    ).read_text() == "fecha,antes_08,despues_08\n2020-03-15,1,0\n2020-03-18,0,1\n"
    assert (
        "No pings for 2020-03-16" in caplog.text
        and "Could not process 2020-03-17" in caplog.text
    )


def test_restatement_rewrites_only_dates_with_late_pings_and_drops_zero_counts(
    spark, pings, output, tmp_path
):
    files = counts.COUNT_METHODS["first_ping"].files
    counts.count_residents(spark, pings, str(output), method="first_ping")
    mtimes_before = get_file_mtimes(output)
    late_path = write_late_pings(
        spark,
        [make_ping("a", "00:30", Z), make_ping("b", 0, Y, DAY2)],
        tmp_path / "late",
    )
    changes_df = counts.restate_counts(spark, pings, late_path, str(output))
    assert collect_sorted_rows(changes_df) == [
        (DAY1, "09002", 1, 0),
        (DAY1, "15002", 0, 1),
        (DAY2, "09003", 0, 1),
    ]
    assert (
        output / files.name(DAY1)
    ).read_text() == "cve_mun_full,num_dispositivos\n15002,1\n"
    assert get_file_mtimes(output)[files.name(DAY3)] == mtimes_before[files.name(DAY3)]


def test_count_files_are_matched_by_full_date(spark, tmp_path, output):
    files = {
        "long/conteo_home_00_08_2020_03_20.csv": "2004,3",
        "long/conteo_home_00_08_2020_04_20.csv": "02004,4",
        "short/conteo_home_00_08_2020_03_20.csv": "02004,2",
        "first/conteo_home_primer_ping_2020_03_19.csv": "02004,9",
    }
    for name, line in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(f"cve_mun_full,num_dispositivos\n{line}\n")
    combined_df = counts.compare_counts(
        spark,
        *(str(tmp_path / name) for name in ("long", "short", "first")),
        str(output),
    )
    assert collect_sorted_rows(combined_df) == [
        (date(2020, 3, 20), "02004", 3, 2, 0),
        (date(2020, 4, 20), "02004", 4, 0, 0),
    ]


def test_metrics_and_frames_skip_empty_edge_files(spark, pings, tmp_path, output):
    edges_path = str(tmp_path / "edges")
    travel.build_od_matrix(spark, pings, edges_path)
    travel.measure_nodes(spark, edges_path, str(output / "metrics"))
    assert sorted(get_file_mtimes(output / "metrics")) == [
        "metrics_2020_03_15.csv",
        "metrics_2020_03_17.csv",
    ]
    frames_df = travel.prepare_animation(spark, edges_path, str(output))
    assert collect_sorted_rows(frames_df, "frame", "obs_date", "width") == [
        (0, DAY1, 0.1),
        (1, DAY3, 0.1),
    ]
    assert (output / "nodes.csv").read_text() == "zone\n09_002\n09_003\n"
    with pytest.raises(ValueError, match="also covers 2020-03-15"):
        travel.prepare_animation(spark, edges_path, str(output), Days.of([DAY3]))
    assert collect_sorted_rows(
        travel.FRAMES.read(spark, str(output / "frames")), "frame", "obs_date"
    ) == [(0, DAY1), (1, DAY3)]


def test_monthly_visits_rerun_preserves_other_months(spark, tmp_path, output):
    initial_path = day_folders(
        spark, make_commute_pings(DAY1) + make_commute_pings(APRIL), tmp_path / "first"
    )
    updated_path = day_folders(
        spark,
        [make_ping("b", 0, Z, DAY1), make_ping("b", 0, Z, APRIL)],
        tmp_path / "second",
    )
    visits.run_monthly_visits(spark, initial_path, str(output))
    april_df = visits.run_monthly_visits(
        spark, updated_path, str(output), Days.month("2020-04")
    )
    stored_df = visits.VISITS.read(spark, str(output / "visits"))
    assert collect_sorted_rows(stored_df, "month", "caid", "location") == [
        ("03", "a", X),
        ("03", "a", Y),
        ("04", "b", Z),
    ]
    from_panel_df = visits.build_visit_network(
        spark, updated_path, str(output / "panel"), str(tmp_path / "again")
    )
    assert collect_sorted_rows(from_panel_df) == collect_sorted_rows(april_df)


@pytest.mark.parametrize("days", [Days.month("2020-03"), Days()])
def test_monthly_rerun_removes_stale_output_for_dates_without_pings(
    spark, tmp_path, output, days
):
    initial_path = day_folders(
        spark,
        [
            *make_commute_pings(DAY1),
            make_ping("b", 0, Z, DAY2),
            *make_commute_pings(APRIL),
        ],
        tmp_path / "first",
    )
    visits.run_monthly_visits(spark, initial_path, str(output))
    april_mtimes = {
        name: mtime
        for name, mtime in get_file_mtimes(output).items()
        if "month=04" in name or "2020_04" in name
    }
    visits.run_monthly_visits(
        spark,
        day_folders(spark, make_commute_pings(DAY1), tmp_path / "second"),
        str(output),
        days,
    )

    for table, name in (
        (homes.TRACT_HOMES, "homes"),
        (homes.PANEL, "panel"),
        (visits.VISITS, "visits"),
    ):
        assert table.dates(spark, str(output / name)) == [DAY1, APRIL]
    assert (
        len(april_mtimes) == 3
        and april_mtimes.items() <= get_file_mtimes(output).items()
    )
    (tmp_path / "clusters.csv").write_text("CVEGEO,cluster_label\n")
    shares = visits.compute_visit_shares(
        spark,
        str(output / "visits"),
        str(tmp_path / "clusters.csv"),
        str(tmp_path / "shares"),
        Days.of([DAY2]),
    )
    assert collect_sorted_rows(shares.by_home, "month", "location") == [
        ("03", X),
        ("03", Y),
    ]


def test_reads_panel_and_visit_network_from_single_external_files(
    spark, pings, tmp_path, output
):
    panel_path = str(tmp_path / "panel.parquet")
    network_path = str(tmp_path / "visits_2020_03.parquet")
    string_schema = homes.PANEL.schema.replace("date date", "date string")
    pq.write_table(
        make_arrow_table([("2020-03-15", "2020", "03", "15", "a", Z)], string_schema),
        panel_path,
    )
    visits_df = visits.build_visit_network(spark, pings, panel_path, str(output))
    pq.write_table(visits_df.drop("year", "month").toArrow(), network_path)
    (tmp_path / "clusters.csv").write_text(f"CVEGEO,cluster_label\n{Z},07\n")
    shares = visits.compute_visit_shares(
        spark, network_path, str(tmp_path / "clusters.csv"), str(tmp_path / "shares")
    )
    assert collect_sorted_rows(shares.by_home) == [
        ("2020", "03", Z, X, 2, "07", 1.0),
        ("2020", "03", Z, Y, 1, "07", 1.0),
    ]


def test_contact_network_uses_and_requires_stored_homes_for_every_date(
    spark, pings, tmp_path, output
):
    (tmp_path / "homes").mkdir()
    (tmp_path / "homes" / homes.TRACT_HOMES.name(DAY1)).write_text(
        f"caid,cvegeo\na,{Z}\n"
    )
    args = (spark, pings, str(tmp_path / "homes"), str(output))
    stored_df = contacts.build_contact_network(
        *args, Days.of([DAY1]), rules=ContactRules(min_residents=1)
    )
    assert collect_sorted_rows(stored_df) == []
    stored_df = contacts.build_contact_network(
        *args, Days.of([DAY1]), rules=ContactRules(1, bin_seconds=7200)
    )
    assert collect_sorted_rows(stored_df) == [(DAY1, Z, Z, X, 4)]
    with pytest.raises(FileNotFoundError, match="2020-03-17..2020-03-18"):
        contacts.build_contact_network(*args)


def test_contact_totals_load_is_idempotent_and_recovers_from_interruption(
    spark, tmp_path, output, monkeypatch
):
    network_path = str(tmp_path / "network")
    totals = contacts.ContactTotals(spark, str(output))
    daily_contacts = [(DAY1, Y, X, X, 1), (DAY2, Y, X, X, 2), (DAY2, Z, Z, X, 5)]
    contacts.CONTACTS.write(
        make_df(spark, daily_contacts, contacts.CONTACTS.schema), network_path
    )
    contacts.load_contact_totals(spark, network_path, str(output), Days.of([DAY1]))
    fail_on_rename(monkeypatch, 1)
    with pytest.raises(KeyboardInterrupt):
        contacts.load_contact_totals(spark, network_path, str(output))
    assert collect_sorted_rows(totals.read()) == [(Y, X, X, 1, 1, DAY1)]
    assert contacts.load_contact_totals(spark, network_path, str(output)).written == [
        DAY2
    ]
    assert contacts.load_contact_totals(spark, network_path, str(output)).skipped == [
        DAY1,
        DAY2,
    ]
    assert collect_sorted_rows(totals.read()) == [
        (Y, X, X, 3, 2, DAY2),
        (Z, Z, X, 5, 1, DAY2),
    ]


def test_small_incremental_load_of_contact_totals_writes_only_new_rows(spark, output):
    totals = contacts.ContactTotals(spark, str(output))
    schema = contacts.CONTACTS.schema
    totals.add(
        make_df(
            spark,
            [(day, str(n), X, X, 1) for day in (DAY1, DAY2) for n in range(100)],
            schema,
        ),
        [DAY1, DAY2],
    )
    mtimes_before = get_file_mtimes(output)
    totals.add(make_df(spark, [(DAY3, "7", X, X, 5)], schema), [DAY3])
    new_files = [
        name
        for name in get_file_mtimes(output).keys() - mtimes_before.keys()
        if name.endswith(".parquet")
    ]
    assert sum(pq.read_metadata(output / name).num_rows for name in new_files) == 1
    assert totals.read().count() == 100 and collect_sorted_rows(
        totals.read().filter("home1 = '7'")
    ) == [("7", X, X, 7, 3, DAY3)]


def test_late_pings_split_merge_and_delete_home_history_intervals(
    spark, tmp_path, output, monkeypatch
):
    def load_batch(name, *rows):
        return collect_sorted_rows(
            home_history.load_home_history(
                spark, day_folders(spark, rows, tmp_path / name), str(output)
            )
        )

    march_pings = [make_ping("split", 50, X, day) for day in (DAY1, DAY2, DAY3)] + [
        make_ping("gone", 50, X)
    ]
    march_pings += [
        make_ping("joined", 50, tract, day)
        for tract, day in ((X, DAY1), (Y, DAY2), (X, DAY4))
    ]
    load_batch("march", *march_pings)
    history_before = load_batch("april", make_ping("joined", 50, X, APRIL))
    assert ("joined", DAY4, None, X, APRIL, 2) in history_before and len(
        history_before
    ) == 5

    late_pings = [
        make_ping("split", 10, Z, DAY2),
        make_ping("joined", 10, X, DAY2),
        make_ping("gone", 10, None),
        make_ping("split", 60, Y),
    ]
    fail_on_rename(monkeypatch, 1)
    with pytest.raises(KeyboardInterrupt):
        load_batch("stopped", *late_pings)
    assert (
        collect_sorted_rows(home_history.read_home_history(spark, str(output)))
        == history_before
    )
    assert load_batch("late", *late_pings) == [
        ("split", DAY1, DAY2, X, DAY1, 1),
        ("split", DAY2, DAY3, Z, DAY2, 1),
        ("joined", DAY1, None, X, APRIL, 4),
        ("split", DAY3, None, X, DAY3, 1),
    ]
    mtimes_before = get_file_mtimes(output)
    load_batch("replayed", *march_pings, *late_pings)
    assert get_file_mtimes(output) == mtimes_before


def test_daily_home_summary_is_written_regardless_of_log_level(
    spark, pings, output, caplog
):
    caplog.set_level("ERROR", "pingtrail")
    homes.assign_municipality_homes(spark, pings, str(output), Days.between(DAY1, DAY3))
    (summary_file,) = (output / "_summaries").glob("[!.]*.csv")
    assert (
        summary_file.read_text()
        == "obs_date,devices,zones\n2020-03-15,1,1\n2020-03-17,1,1\n"
    )


@pytest.mark.usefixtures("broken_third_day")
def test_population_shift_reuses_count_files_with_legacy_names(
    spark, pings, tmp_path, output
):
    (tmp_path / "counts").mkdir()
    legacy_file = tmp_path / "counts/conteo_home_00_08_2020_03_17.csv"
    legacy_file.write_text("cve_mun_full,num_dispositivos\n09003,3\n15002,1\n")
    mtimes_before = get_file_mtimes(tmp_path / "counts")
    counts_path = str(tmp_path / "counts")
    shift_df = counts.report_population_shift(
        spark, pings, counts_path, str(output), Days.of([DAY3]), Days.of([DAY1, DAY2])
    )
    expected = [
        ("09003", 0, 0.75, 0.0),
        ("15002", 0, 0.25, 0.0),
        ("09002", 1, 0.0, None),
    ]
    assert collect_sorted_rows(shift_df.drop("obs_date")) == expected
    written_files = dict(
        get_file_mtimes(tmp_path / "counts").items() - mtimes_before.items()
    )
    assert list(written_files) == ["conteo_home_00_05_2020_03_15.csv"]
    assert list(get_file_mtimes(output)) == ["cambio_poblacion_2020_03_15.csv"]


def test_backfill_distinguishes_long_and_short_night_window_files(spark, pings, output):
    counts.count_residents(
        spark, pings, str(output), Days.of([DAY1]), method="night_00_08"
    )
    assert counts.backfill_counts(
        spark, pings, str(output), Days.of([DAY1]), method="night_00_05"
    ).written == [DAY1]


@pytest.mark.parametrize("stop_at", [1, 2, 3, 4])
def test_merge_recovers_from_interruption_at_any_rename(
    spark, pings, tmp_path, monkeypatch, stop_at
):
    late_path = write_late_pings(
        spark,
        [make_ping("a", "02:00", Z), make_ping("b", 0, Y, DAY2), make_ping(None, 0, Y)],
        tmp_path / "late",
    )
    day3_mtimes = get_file_mtimes(tmp_path / "pings/year=2020/month=03/day=17")
    fail_on_rename(monkeypatch, stop_at)
    with pytest.raises(KeyboardInterrupt):
        intake.merge_late_pings(spark, late_path, pings)
    intake.merge_late_pings(spark, late_path, pings)
    merged_df = PingSource(spark, pings).read(Days.of([DAY1, DAY2]))
    assert collect_sorted_rows(merged_df) == [
        *make_device_pings("a", ("01:00", X), ("02:00", Z), ("09:00", Y)),
        make_ping("b", 0, Y, DAY2),
    ]
    assert get_file_mtimes(tmp_path / "pings/year=2020/month=03/day=17") == day3_mtimes


def test_merge_rejects_target_not_partitioned_by_date(spark, tmp_path):
    late_path = write_late_pings(spark, make_commute_pings(DAY1), tmp_path / "late")
    with pytest.raises(ValueError, match="day folders"):
        intake.merge_late_pings(spark, late_path, late_path)


def test_missing_date_is_skipped_by_home_assignment_but_fails_catalog_extraction(
    spark, pings, output, caplog
):
    assert homes.assign_tract_homes(
        spark, pings, str(output), Days.of([DAY2])
    ).isEmpty()
    assert "No pings for the dates 2020-03-16" in caplog.text
    with pytest.raises(FileNotFoundError, match="2020-03-16"):
        intake.extract_catalog(spark, pings, str(output), Days.of([DAY2]))


def test_jobs_refuse_to_overwrite_input_or_replace_directory_with_file(spark, pings):
    with pytest.raises(ValueError, match="overwrite the input"):
        intake.extract_sample(spark, pings, f"{pings}/../pings/")
    with pytest.raises(IsADirectoryError):
        counts.summarize_activation(spark, pings, pings)


def test_validation_quarantines_invalid_rows_unchanged(spark, tmp_path, output):
    valid_row = make_ping("a", 0, X)
    invalid_rows = [
        make_ping("", 0, X),
        make_ping("a", -1, X),
        make_ping("a", 0, None),
        make_ping("a", 0, Y.lower()),
    ]
    intake.validate_pings(
        spark,
        day_folders(spark, [valid_row, *invalid_rows], tmp_path / "pings"),
        str(output),
    )
    assert collect_sorted_rows(PingSource(spark, str(output / "valid")).read()) == [
        valid_row
    ]
    quarantined_rows = collect_sorted_rows(
        intake.QUARANTINE.read(spark, str(output / "quarantine"))
    )
    assert {row[:-1]: row[-1] for row in quarantined_rows} == dict(
        zip(invalid_rows, ["no_device", "off_day", "unlocated", "bad_code"])
    )


def test_validation_rejects_input_without_a_required_column(spark, tmp_path, output):
    make_df(spark, make_commute_pings(DAY1)).drop("cve_mun").write.parquet(
        str(tmp_path / "pings")
    )
    with pytest.raises(ValueError, match="cve_mun"):
        intake.validate_pings(spark, str(tmp_path / "pings"), str(output))


def test_cli_runs_job_and_logs_report(pings, tmp_path, output, caplog):
    (tmp_path / "area.csv").write_text(f"CVEGEO\n{Y}\n")
    options = [
        "--pings",
        pings,
        "--output",
        str(output),
        "--allowlist",
        str(tmp_path / "area.csv"),
    ]
    assert (
        main(["assign-tract-homes", *options, "--days", "2020-03-15..2020-03-16"]) == 0
    )
    (part_file,) = (output / "HomeAssign_StartAGEB_2020_03_15.csv").glob("part-*")
    assert part_file.read_text() == f"caid,cvegeo\na,{Y}\n"
    assert "2020-03-15: 1 devices in 1 homes" in caplog.text

    (tmp_path / "area.csv").write_text(f"tract\n{Y}\n")
    assert main(["assign-tract-homes", *options]) == 1
    assert "has no column CVEGEO" in caplog.text


def test_cli_passes_grouped_options_and_prints_summary(pings, output, capsys):
    options = ["--pings", pings, "--output", str(output), "--days", "2020-03-15"]
    assert (
        main(
            [
                "run-daily-networks",
                *options,
                "--min-residents",
                "1",
                "--bin-seconds",
                "7200",
            ]
        )
        == 0
    )
    assert capsys.readouterr().out.splitlines()[1] == "2020-03-15\t1\t1\t4\t2\t3"


@pytest.mark.usefixtures("broken_third_day")
def test_cli_returns_nonzero_exit_code_for_failed_dates(pings, output, capsys):
    assert (
        main(
            [
                "backfill-od",
                "--pings",
                pings,
                "--output",
                str(output),
                "--days",
                "2020-03-17",
            ]
        )
        == 1
    )
    assert "failed: 2020-03-17" in capsys.readouterr().out


def test_report_prunes_partitions_and_accepts_study_date_options(
    spark, tmp_path, output
):
    day_folders(
        spark,
        [
            *make_commute_pings(DAY1),
            *make_commute_pings(DAY2),
            *make_commute_pings(APRIL),
        ],
        tmp_path / "pings.parquet",
    )
    # Simulate a corrupt Parquet file.
    (
        tmp_path / "pings.parquet/year=2020/month=03/day=16/part-broken.parquet"
    ).write_text("not Parquet")

    def run_report(name, *options):
        assert (
            main(
                [
                    "report",
                    "--name",
                    name,
                    "--data",
                    str(tmp_path),
                    "--output",
                    str(output / name),
                    *options,
                ]
            )
            == 0
        )
        return spark.read.parquet(str(output / name))

    assert collect_sorted_rows(run_report("count_hybrid", "--days", "2020-03-15")) == [
        (DAY1, "09002", 1)
    ]
    travel_index_df = run_report(
        "outflow_vs_baseline", "--days", "2020-04", "--baseline-week", "2020-04-01"
    )
    assert collect_sorted_rows(travel_index_df, "obs_date", "travel_index") == [
        (APRIL, 1.0),
        (APRIL, None),
    ]
