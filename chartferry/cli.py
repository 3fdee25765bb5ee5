"""The command line: list the jobs, run one, run the nightly set, or load or pivot a CSV file."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from chartferry import jobs
from chartferry.invocation import call_job, parse_option
from chartferry.plans.conversion.convert import RECORD, VALUE
from chartferry.plans.conversion.wide import pivot_csv
from chartferry.plans.nightly import NIGHTLY_JOBS, nightly_run
from chartferry.settings import DEFAULTS, Settings
from chartferry.sources.csv_loads import load_csv
from chartferry.sources.csv_text import write_csv
from chartferry.sources.folders import write_table
from chartferry.sources.layout import PreparedWarehouse


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given by ``argv``, by default the process's arguments."""
    arguments = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("chartferry").setLevel(logging.INFO)
    arguments.command(arguments)


def _list(_: argparse.Namespace) -> None:
    purposes = {
        name: inspect.getdoc(getattr(jobs, name)).splitlines()[0]
        for name in jobs.__all__
    }
    print(
        "".join(f"{name:30} {purpose}\n" for name, purpose in purposes.items()), end=""
    )


def _run(arguments: argparse.Namespace) -> None:
    job = getattr(jobs, arguments.job)
    options = dict(_option(job, assignment) for assignment in arguments.set)
    folder = f"{arguments.output}/{arguments.job}"
    source = arguments.input
    if arguments.prepared:
        source = PreparedWarehouse(_session(), arguments.prepared, rest=source)
    rows = call_job(job, _session(), source, _settings(arguments), folder, **options)
    write = write_csv if arguments.format == "csv" else write_table
    write(rows, f"{folder}/rows")


def _nightly(arguments: argparse.Namespace) -> None:
    manifest = nightly_run(
        _session(),
        arguments.input,
        jobs=arguments.jobs,
        settings=_settings(arguments),
        out_dir=arguments.output,
    )
    manifest.show(truncate=False)


def _pivot(arguments: argparse.Namespace) -> None:
    columns = arguments.group_by, arguments.key, arguments.value
    wide = f"{arguments.output}/wide"
    quarantine = f"{arguments.output}/quarantine"
    pivot_csv(_session(), arguments.input, wide, *columns, quarantine)


def _load(arguments: argparse.Namespace) -> None:
    load_csv(_session(), arguments.input, out_dir=arguments.output)


def _option(job: Callable, assignment: str) -> tuple[str, object]:
    name, _, text = assignment.partition("=")
    parameters = inspect.signature(job).parameters.values()
    offered = [p.name for p in parameters if p.kind is p.KEYWORD_ONLY]
    offered = [option for option in offered if option not in ("settings", "out_dir")]
    if name not in offered:
        raise SystemExit(f"{job.__name__} has no option {name!r}; it has {offered}")
    try:
        return name, parse_option(text, typing.get_type_hints(job)[name])
    except (TypeError, ValueError) as error:
        raise SystemExit(f"cannot read {assignment!r}: {error}") from error


def _settings(arguments: argparse.Namespace) -> Settings:
    site = arguments.mrn_pool, arguments.username_issuer, arguments.multi_line_maps
    return Settings(arguments.as_of, *site)


def _session() -> SparkSession:
    return SparkSession.builder.appName("chartferry").getOrCreate()


def _parser() -> argparse.ArgumentParser:
    folders = argparse.ArgumentParser(add_help=False)
    folders.add_argument("--input", required=True, help="where to read from")
    folders.add_argument(
        "--output", required=True, help="the folder under which to write"
    )
    site = argparse.ArgumentParser(add_help=False)
    site.add_argument(
        "--as-of",
        required=True,
        type=datetime.fromisoformat,
        help="the clock: 2025-07-01T12:00",
    )
    site.add_argument("--mrn-pool", type=int, default=DEFAULTS.mrn_pool)
    site.add_argument("--username-issuer", default=DEFAULTS.username_issuer)
    site.add_argument(
        "--multi-line-maps",
        action="store_true",
        help="let quoted map fields hold line breaks",
    )

    parser = argparse.ArgumentParser(prog="chartferry", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="list the jobs").set_defaults(command=_list)

    run = commands.add_parser("run", parents=[folders, site], help="run one job")
    run.add_argument("job", choices=jobs.__all__, metavar="JOB")
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of the job",
    )
    run.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    run.add_argument(
        "--prepared", help="the output folder of an earlier prepare_warehouse"
    )
    run.set_defaults(command=_run)

    nightly = commands.add_parser(
        "nightly", parents=[folders, site], help="run the nightly jobs"
    )
    nightly.add_argument(
        "--jobs", nargs="+", choices=NIGHTLY_JOBS, default=list(NIGHTLY_JOBS)
    )
    nightly.set_defaults(command=_nightly)

    pivot = commands.add_parser(
        "pivot", parents=[folders], help="pivot long CSV files to wide"
    )
    pivot.add_argument("--group-by", nargs="+", default=RECORD)
    pivot.add_argument("--key", default="pivot_column")
    pivot.add_argument("--value", default=VALUE)
    pivot.set_defaults(command=_pivot)

    load = commands.add_parser(
        "load", parents=[folders], help="load a CSV file by its header"
    )
    load.set_defaults(command=_load)
    return parser
