"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Iterator, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from pingtrail.operators.contacts import ContactRules
from pingtrail.plans import (
    contacts,
    counts,
    home_history,
    homes,
    intake,
    models,
    travel,
    visits,
)
from pingtrail.plans.backfill import RunReport
from pingtrail.queries.catalog import REPORTS
from pingtrail.session import build_session
from pingtrail.sources.dataset import Study
from pingtrail.sources.days import Days
from pingtrail.streaming import export, ingest, jobs, sessions
from pingtrail.streaming.contacts import stream_contacts
from pingtrail.streaming.feed import Feed

log = logging.getLogger("pingtrail")


def report(spark: SparkSession, name: str, study: Study, output: str) -> None:
    """Run one of the built-in reports on a dataset directory and write its result as Parquet."""
    REPORTS[name](spark, study).write.parquet(output)


COMMANDS = [
    intake.store_pings,
    intake.import_archive,
    intake.validate_pings,
    intake.merge_late_pings,
    intake.extract_catalog,
    intake.extract_study_area,
    intake.extract_sample,
    homes.assign_tract_homes,
    homes.assign_municipality_homes,
    homes.build_home_panel,
    home_history.load_home_history,
    models.fit_home_model,
    counts.count_residents,
    counts.backfill_counts,
    counts.restate_counts,
    counts.compare_counts,
    counts.report_population_shift,
    counts.summarize_activation,
    travel.build_od_matrix,
    travel.backfill_od,
    travel.measure_nodes,
    travel.prepare_animation,
    travel.release_od,
    travel.map_communities,
    visits.build_visit_network,
    visits.run_monthly_visits,
    visits.compute_visit_shares,
    visits.sketch_visitors,
    contacts.build_contact_network,
    contacts.load_contact_totals,
    contacts.run_daily_networks,
    ingest.stream_ingest,
    jobs.stream_homes,
    jobs.stream_counts,
    jobs.stream_od,
    jobs.stream_occupancy,
    stream_contacts,
    sessions.stream_sessions,
    export.export_live,
    report,
]

# Commands that return a run summary with a few rows per date.
SUMMARY_COMMANDS = {intake.validate_pings, contacts.run_daily_networks}

# Parameters that expand into several CLI options.
PARAMETER_GROUPS = {"rules": ContactRules, "feed": Feed, "study": Study}

OPTIONS = {
    "pings": {
        "nargs": "+",
        "help": "ping locations: day folders, or Parquet tables with an obs_date column",
    },
    "output": {"help": "where the result goes"},
    "days": {
        "type": Days.parse,
        "help": "dates, months and ranges, such as 2020-03-19,2020-04,2020-05-01..2020-05-07",
    },
    "late": {"help": "Parquet table of late pings, with batch_id and received_at"},
    "store": {"help": "the day folders to merge into"},
    "allowlist": {"help": "CSV sheet of the study area's tracts, with a CVEGEO column"},
    "clusters": {
        "help": "CSV sheet that maps the tracts in its CVEGEO column to clusters"
    },
    "label_header": {"help": "the cluster sheet's column of labels"},
    "merge": {"help": "give each cluster one row per location"},
    "fraction": {"help": "share of the devices to keep"},
    "homes": {"help": "folder of daily tract home files"},
    "panel": {"help": "stored home panel"},
    "network": {"help": "stored network to read"},
    "edges": {"help": "folder of daily origin-destination files"},
    "method": {
        "choices": list(counts.COUNT_METHODS),
        "help": "how a device's home is chosen",
    },
    "time_zone": {
        "help": "the clock on which the night and 08:00 are read, such as America/Mexico_City"
    },
    "night_00_08": {"help": "folder of counts by night dwell until 08:00"},
    "night_00_05": {"help": "folder of counts by night dwell until 05:00"},
    "first_ping": {"help": "folder of counts by first ping"},
    "baseline": {
        "type": Days.parse,
        "help": "the dates to compare with, written like --days",
    },
    "survey": {"help": "Parquet table of the homes that owners have declared"},
    "bare_codes": {
        "help": "key municipalities by their number alone, as the earlier series does"
    },
    "min_devices": {"help": "fewest devices that a published figure may rest on"},
    "min_residents": {"help": "fewest devices that a home tract needs to take part"},
    "bin_seconds": {"help": "length of a time bin"},
    "bins": {"help": "number of time bins per date"},
    "count_devices": {"help": "count distinct devices instead of pings"},
    "inbox": {"help": "folder into which Parquet files of pings are delivered"},
    "every": {
        "help": "keep running with a batch this often, such as '5 minutes', instead of stopping when caught up"
    },
    "files_per_batch": {"type": int, "help": "most files to take into one batch"},
    "compact_after": {
        "help": "number of batches without a date's pings after which its result is compacted"
    },
    "stream": {"help": "output folder of a streaming job"},
    "window_seconds": {"help": "length of a window"},
    "slide_seconds": {"help": "time between the starts of two windows"},
    "gap_seconds": {"help": "longest silence within a session"},
    "name": {
        "choices": list(REPORTS),
        "metavar": "NAME",
        "help": "one of the reports below",
    },
    "data": {"help": "folder that holds pings.parquet and its companion tables"},
    "baseline_week": {
        "type": date.fromisoformat,
        "help": "first day of the week that travel is compared with",
    },
    "outbreak_start": {
        "type": date.fromisoformat,
        "help": "the date on which an outbreak begins",
    },
    "held_out_answers": {
        "type": date.fromisoformat,
        "help": "homes declared from this date on only test a model",
    },
    "held_out_pings": {
        "type": date.fromisoformat,
        "help": "pings from this date on only test a model",
    },
}


def _iter_parameters(function: Callable) -> Iterator[inspect.Parameter]:
    for name, parameter in inspect.signature(function).parameters.items():
        if name in PARAMETER_GROUPS:
            yield from _iter_parameters(PARAMETER_GROUPS[name])
        elif name != "spark":
            yield parameter


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    kwargs = dict(OPTIONS[parameter.name])
    default = parameter.default
    if default is inspect.Parameter.empty:
        kwargs["required"] = True
    elif default is False:
        kwargs["action"] = "store_true"
    elif default is not None:
        kwargs = {"type": type(default), **kwargs, "default": default}
        kwargs["help"] += " (default: %(default)s)"
    parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(
        "pingtrail", description="Mobility analytics over device location pings."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(command=command)
        if command is report:
            subparser.formatter_class = argparse.RawDescriptionHelpFormatter
            subparser.epilog = "reports:" + "".join(
                f"\n  {name}\n      {report_fn.__doc__}"
                for name, report_fn in REPORTS.items()
            )
        for parameter in _iter_parameters(command):
            _add_option(subparser, parameter)
    return parser


def _call_with_options(function: Callable, options: dict[str, object]) -> object:
    parameters = inspect.signature(function).parameters
    return function(
        **{
            name: (
                _call_with_options(PARAMETER_GROUPS[name], options)
                if name in PARAMETER_GROUPS
                else options[name]
            )
            for name in parameters
        }
    )


def _print_table(summary: DataFrame) -> None:
    for row in [summary.columns, *sorted(summary.collect())]:
        print(*row, sep="\t")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if the input was invalid or any date failed, otherwise 0."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = _call_with_options(
            args.command, {**vars(args), "spark": build_session()}
        )
    except (OSError, ValueError, AnalysisException) as error:
        log.error("%s", error)
        return 1
    if args.command in SUMMARY_COMMANDS:
        _print_table(result)
    if isinstance(result, RunReport):
        print(result)
        return 1 if result.failed else 0
    return 0
