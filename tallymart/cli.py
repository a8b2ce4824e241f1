"""Command-line interface to refresh or update a warehouse, or run a catalogue job."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallymart.filesystem import Location
from tallymart.jobs import (
    deliveries,
    dimensions,
    estimates,
    history,
    ingest,
    learning,
    marts,
    quality,
    reconciliation,
    refreshes,
    reports,
    shaping,
    shop,
    storage,
    streams,
)
from tallymart.jobs.extracts import CATALOGUE
from tallymart.parallel import MAX_CONCURRENCY
from tallymart.plans.incremental import IncrementalRefresh
from tallymart.plans.refresh import UnreadableDatesError, check_dates, refresh
from tallymart.plans.spec import Spec, SpecError, load_spec
from tallymart.session import build_session
from tallymart.sinks.catalog import Catalog
from tallymart.sinks.database import URL_SETTING, Database
from tallymart.sinks.publish import PublishError
from tallymart.sources.csv import HeaderError
from tallymart.sources.ingest import MissingSourceError, read_sources

# Errors with self-explanatory messages; all others are shown with a traceback.
_USER_FACING_ERRORS = (
    SpecError,
    MissingSourceError,
    HeaderError,
    UnreadableDatesError,
    PublishError,
)

_JOB_MODULES = (
    refreshes,
    reconciliation,
    ingest,
    shop,
    marts,
    shaping,
    dimensions,
    storage,
    quality,
    deliveries,
    history,
    reports,
    streams,
    estimates,
    learning,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the process exit code."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallymart").setLevel(logging.INFO)
    try:
        options.command(options)
    except _USER_FACING_ERRORS as error:
        print(f"tallymart: {error}", file=sys.stderr)
        return 1
    return 0


def _refresh(options: argparse.Namespace) -> None:
    spec = _resolve_spec(options)
    spark = build_session(dict(options.conf))
    if spark.conf.get(URL_SETTING, None):
        sink = Database.from_settings(spark)
    else:
        sink = _open_catalog(spark, options)
    warehouse = refresh(spark, spec, sink, options.at_once)
    warehouse.summary().show(len(warehouse.targets), truncate=False)


def _update(options: argparse.Namespace) -> None:
    spec = _resolve_spec(options)
    spark = build_session(dict(options.conf))
    warehouse = _open_published_warehouse(spark, spec, options)
    sources = {
        name: replace(source, optional=True) for name, source in spec.sources.items()
    }
    if not (delivery := read_sources(spark, sources)):
        raise MissingSourceError(f"None of the sources is in {options.input}")
    check_dates(spark, spec, delivery)
    warehouse.apply(delivery)


def _compact(options: argparse.Namespace) -> None:
    spec = load_spec(options.spec) if options.spec else CATALOGUE
    _open_published_warehouse(
        build_session(dict(options.conf)), spec, options
    ).compact()


def _open_published_warehouse(
    spark: SparkSession, spec: Spec, options: argparse.Namespace
) -> IncrementalRefresh:
    if spark.conf.get(URL_SETTING, None):
        raise SystemExit(
            f"tallymart: a database can only be refreshed, but {URL_SETTING} is set"
        )
    warehouse = IncrementalRefresh(_open_catalog(spark, options), spec)
    if missing := warehouse.missing_tables():
        raise SystemExit(
            f"tallymart: there is no table {missing}; refresh the warehouse first"
        )
    return warehouse


def _run(options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    spark = build_session(dict(options.conf))
    use_catalog = options.warehouse and "catalog" in inspect.signature(job).parameters
    job_kwargs = {"catalog": _open_catalog(spark, options)} if use_catalog else {}
    result_df = job(spark, options.data, **job_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _list(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:26}{inspect.getdoc(job).splitlines()[0].replace('``', '')}")


def _resolve_spec(options: argparse.Namespace) -> Spec:
    return (load_spec(options.spec) if options.spec else CATALOGUE).under(options.input)


def _open_catalog(spark: SparkSession, options: argparse.Namespace) -> Catalog:
    root = options.warehouse or spark.conf.get("spark.sql.warehouse.dir")
    return Catalog(spark, Location(spark, root).absolute())


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--warehouse", help="the folder in which new namespaces are stored"
    )
    common_parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting; may be repeated",
    )

    spec_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    spec_parser.add_argument(
        "--spec", help="a YAML spec; by default the anime catalogue's"
    )
    input_parser = argparse.ArgumentParser(add_help=False, parents=[spec_parser])
    input_parser.add_argument(
        "input", help="the folder against which the spec's paths are resolved"
    )

    parser = argparse.ArgumentParser(prog="tallymart", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    refresh_parser = subparsers.add_parser(
        "refresh", parents=[input_parser], help="rebuild a warehouse"
    )
    refresh_parser.add_argument(
        "--at-once",
        type=int,
        default=MAX_CONCURRENCY,
        help="how many writes may overlap",
    )
    refresh_parser.set_defaults(command=_refresh)

    update_parser = subparsers.add_parser(
        "update", parents=[input_parser], help="merge a delivery into it"
    )
    update_parser.set_defaults(command=_update)

    compact_parser = subparsers.add_parser(
        "compact", parents=[spec_parser], help="fold in its deliveries"
    )
    compact_parser.set_defaults(command=_compact)

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run one job"
    )
    run_parser.add_argument(
        "job", choices=JOBS, metavar="job", help="a name from 'tallymart jobs'"
    )
    run_parser.add_argument("data", help="the folder that holds the extracts")
    run_parser.add_argument(
        "--output", help="a new folder for the result; otherwise a preview is printed"
    )
    run_parser.set_defaults(command=_run)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list)
    return parser
