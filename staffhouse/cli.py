"""The command line: `python -m staffhouse <command>`."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from staffhouse.functions.dates import MONTH_NAMES
from staffhouse.jobs import JOBS
from staffhouse.plans.csv_loads import refresh_from_csv
from staffhouse.plans.incremental import compact_store, update_warehouse
from staffhouse.plans.publishing import publish_roles
from staffhouse.plans.refresh import (
    RefreshOptions,
    broken_constraints,
    layer_counts,
    refresh_warehouse,
)
from staffhouse.plans.retention import erase_employees
from staffhouse.session import build_session
from staffhouse.sources.catalog import Catalog
from staffhouse.sources.filesystem import LeftoverFiles
from staffhouse.sources.store import Store
from staffhouse.sources.tables import (
    CHANGES,
    ERASURE_REQUESTS,
    EXTRACT,
    SCHEMAS,
    literal_table,
    read_parquet,
)
from staffhouse.warehouse import star
from staffhouse.warehouse.access import GRANTS, AccessDenied, read_as


def refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rebuild the warehouse from a folder of CSV files or a Parquet extract."""
    how = RefreshOptions(options.language, options.strict)
    if options.format == "parquet":
        source = read_parquet(spark, options.source, SCHEMAS[EXTRACT])
        return layer_counts(refresh_warehouse(source, options.warehouse, how))
    delivery = refresh_from_csv(spark, options.source, options.warehouse, how)
    if not (refused := delivery.files.filter("NOT accepted")).isEmpty():
        refused.select("file_name", "accepted", "malformed", "first_record_no").show(
            100, truncate=False
        )
    if not delivery.accepted:
        raise SystemExit("No file was accepted, so nothing was loaded.")
    return layer_counts(delivery.release)


def apply_changes(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Bring the fact and its dimensions up to date with the changes not yet applied."""
    changes = read_parquet(spark, options.source, SCHEMAS[CHANGES])
    if options.since:
        changes = changes.filter(changes.changed_at >= options.since)
    return layer_counts(
        update_warehouse(Store(spark, options.warehouse), changes, options.batches)
    )


def check(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List the declared constraints that the standing warehouse breaks."""
    return broken_constraints(Store(spark, options.warehouse).current())


def compact(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rewrite the tables that incremental loads or a stopped stream have left in many parts."""
    before = Store(spark, options.destination).current()
    after = compact_store(before.store)
    parts = [
        (table, len(before.folders(table)), len(after.folders(table)))
        for table in after.names()
    ]
    return literal_table(
        spark, parts, "table_name string, parts_before int, parts_after int"
    )


def superseded(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List the folders of a warehouse that its current release no longer uses."""
    folders = Store(spark, options.destination).superseded_folders()
    return literal_table(spark, [(folder,) for folder in folders], "folder string")


def publish(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write to each role's folder the views that it may read."""
    return publish_roles(_load_catalog(spark, options), options.destination)


def erase(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Take the employees named in a table of requests out of the warehouse and the role folders."""
    requests = read_parquet(spark, options.requests, SCHEMAS[ERASURE_REQUESTS])
    return layer_counts(
        erase_employees(Store(spark, options.warehouse), options.role_folders, requests)
    )


def read(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Read one view as a role."""
    return read_as(_load_catalog(spark, options), options.role, options.view)


def sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a SQL statement over the warehouse's tables and views, as its owner."""
    return _load_catalog(spark, options).spark.sql(options.statement)


def run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one job on a folder of input tables."""
    return JOBS[options.job](spark, options.tables)


def _load_catalog(spark: SparkSession, options: argparse.Namespace) -> Catalog:
    return Catalog.for_store(
        star.register_all_in_catalog(Store(spark, options.warehouse).current()).store
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="staffhouse")
    commands = parser.add_subparsers(dest="name", required=True)
    commands.add_parser("jobs", help="List the jobs.")

    def command(action, *arguments: str) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            action.__name__.replace("_", "-"), help=action.__doc__
        )
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        for argument in arguments:
            subparser.add_argument(argument)
        return subparser

    refreshing = command(refresh, "source", "warehouse")
    refreshing.add_argument("--format", choices=["csv", "parquet"], default="csv")
    refreshing.add_argument(
        "--language",
        choices=MONTH_NAMES,
        default="en",
        help="of month and weekday names",
    )
    refreshing.add_argument(
        "--strict", action="store_true", help="fail on anything unreadable or disputed"
    )
    applying = command(apply_changes, "source", "warehouse")
    applying.add_argument("--batches", type=int, default=1)
    applying.add_argument(
        "--since",
        help="skip changes made before this time, which the extract already holds",
    )
    command(check, "warehouse")
    command(compact, "destination")
    command(superseded, "destination")
    command(publish, "warehouse", "destination")
    command(erase, "requests", "warehouse", "role_folders")
    command(read, "warehouse", "view").add_argument(
        "--role", choices=GRANTS, required=True
    )
    command(sql, "warehouse", "statement")
    running = command(run)
    running.add_argument("job", choices=JOBS, metavar="job")
    running.add_argument("tables")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    if options.name == "jobs":
        for name, job in JOBS.items():
            print(f"{name:30}{job.__doc__.splitlines()[0]}")
        return
    logging.basicConfig()
    logging.getLogger("staffhouse").setLevel(logging.INFO)
    try:
        result = options.action(
            SparkSession.getActiveSession() or build_session(), options
        )
    except (AccessDenied, LeftoverFiles) as refusal:
        raise SystemExit(str(refusal)) from refusal
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(30, truncate=False)
