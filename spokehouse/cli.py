"""Command-line interface with one subcommand per scheduled or manually triggered task."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from spokehouse.jobs import EXTRA_TABLES, JOB_GROUPS, JOBS, STREAMS, Job
from spokehouse.operators.checks import QualityError
from spokehouse.plans import bootstrap, daily
from spokehouse.plans.runs import Run
from spokehouse.session import build_session
from spokehouse.sources import change_capture, csv_exports, feeds, registration, seeding
from spokehouse.storage.warehouse import PREFIX_SETTING, Warehouse

EXIT_CHECKS_FAILED = 3
MAX_DISPLAY_ROWS = 100


def _utc(text: str) -> datetime:
    """Parse an ISO timestamp into a naive UTC datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


# Job argument parsers, keyed by the type of the parameter's default value.
_ARGUMENT_PARSERS = {
    bool: json.loads,
    int: int,
    date: date.fromisoformat,
    datetime: _utc,
}


def _parse_job_arguments(job: Job, assignments: Sequence[str]) -> dict[str, object]:
    """Parse strings such as ``cut_off=2025-04-01`` into keyword arguments for a job."""
    param_types = {
        name: type(p.default) for name, p in inspect.signature(job).parameters.items()
    }
    parsers = {
        name: _ARGUMENT_PARSERS[type_]
        for name, type_ in param_types.items()
        if type_ in _ARGUMENT_PARSERS
    }
    kwargs = {}
    for assignment in assignments:
        name, _, text = assignment.partition("=")
        if name not in parsers:
            raise SystemExit(
                f"{job.__name__} has no parameter {name!r}; it has {list(parsers)}"
            )
        kwargs[name] = parsers[name](text)
    return kwargs


def _get_session(options: Namespace) -> SparkSession:
    prefix_conf = (
        {PREFIX_SETTING: options.schema_prefix} if options.schema_prefix else {}
    )
    return build_session(options.master, prefix_conf)


def _open_warehouse(options: Namespace) -> Warehouse:
    return Warehouse(_get_session(options), options.warehouse)


def _open_change_logs(
    spark: SparkSession, options: Namespace
) -> dict[str, change_capture.ChangeLog]:
    return {
        system: change_capture.DatabaseLog(
            spark, json.loads(config_path.read_text()), options.time
        )
        for system, config_path in {
            feeds.CRM: options.crm,
            feeds.ERP: options.erp,
        }.items()
        if config_path
    }


def _read_export_lines(spark: SparkSession, options: Namespace) -> DataFrame:
    table_mapping = json.loads(options.tables.read_text()) if options.tables else None
    return csv_exports.read_file_lines(spark, options.folder, table_mapping)


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def load_csv(options: Namespace) -> None:
    """Load a directory of CSV exports into typed source tables."""
    warehouse = _open_warehouse(options)
    lines_df = _read_export_lines(warehouse.spark, options)
    _show(csv_exports.load_exports(warehouse, lines_df))


def seed(options: Namespace) -> None:
    """Seed a new feed directory from CSV exports. Rerun with the same --time to resume."""
    warehouse = _open_warehouse(options)
    lines_df = _read_export_lines(warehouse.spark, options)
    _show(seeding.seed_feeds(warehouse, lines_df, options.feeds, options.time))


def set_up(options: Namespace) -> int | None:
    """Bootstrap a full warehouse from CSV exports. Rerun with the same --time to resume."""
    warehouse = _open_warehouse(options)
    lines_df = _read_export_lines(warehouse.spark, options)
    result = bootstrap.bootstrap(warehouse, lines_df, options.time, Run(options.time))
    _show(bootstrap.verify_tables(warehouse))
    return EXIT_CHECKS_FAILED if result.status == daily.FAILED else None


def sync(options: Namespace) -> None:
    """Capture new changes from the source databases into a feed directory."""
    spark = _get_session(options)
    change_capture.sync_sources(spark, _open_change_logs(spark, options), options.feeds)
    _show(
        change_capture.sync_history(spark, options.feeds).orderBy(
            "sync_no", ascending=False
        )
    )


def register(options: Namespace) -> None:
    """Register the feeds as external bronze tables, and list their columns and files."""
    _show(registration.register_feeds(_open_warehouse(options), options.feeds))


def run_daily(options: Namespace) -> int | None:
    """Run sync, silver, gold, snapshot and quality checks. Rerun with the same --time to resume."""
    warehouse = _open_warehouse(options)
    run = Run(options.time)
    logs = _open_change_logs(warehouse.spark, options)
    result = daily.run_daily(
        warehouse,
        options.feeds,
        run,
        options.stages,
        logs=logs,
        full_refresh=options.full_refresh,
    )
    if result.status:
        _show(daily.run_summary(warehouse, run))
    return EXIT_CHECKS_FAILED if result.status == daily.FAILED else None


def update(options: Namespace) -> None:
    """Update a table that is not part of the daily job."""
    EXTRA_TABLES[options.table](
        _open_warehouse(options), options.feeds, Run(options.time)
    )


def follow(options: Namespace) -> None:
    """Process all available files into a streaming table, then stop."""
    STREAMS[options.stream](_open_warehouse(options), options.feeds)


def run_job(options: Namespace) -> None:
    """Run a built-in job and display or write its result."""
    job = JOBS[options.job]
    kwargs = _parse_job_arguments(job, options.parameters)
    result_df = job(_get_session(options), options.location, **kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        _show(result_df)


def list_jobs(options: Namespace) -> None:
    """List the built-in jobs. Jobs marked with * can also run against a warehouse."""
    for title, group in JOB_GROUPS.items():
        print(title)
        for job in group:
            marker = "*" if "location" in inspect.signature(job).parameters else " "
            print(f"  {job.__name__:30}{marker} {_docstring_summary(job)}")


def query(options: Namespace) -> None:
    """Run a SQL statement against a warehouse, using table names such as gold.fact_orders."""
    warehouse = _open_warehouse(options)
    warehouse.publish()
    _show(warehouse.spark.sql(options.statement))


def list_superseded(options: Namespace) -> None:
    """List the directories of superseded table versions and failed loads, for a retention job."""
    for table in _open_warehouse(options).stored_tables():
        for path in table.superseded():
            print(path)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "spokehouse", description="Build and query the retail warehouse."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument("--schema-prefix", help="put before the catalog's schema names")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    now = datetime.now(UTC).isoformat(timespec="seconds")

    def add_command(name: str, action: Callable, *arguments: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_docstring_summary(action),
            description=_docstring_summary(action),
        )
        subparser.set_defaults(action=action)
        for argument in arguments:
            choices = {"job": JOBS, "stream": STREAMS, "table": EXTRA_TABLES}.get(
                argument
            )
            help_text = "one of %(choices)s" if choices else None
            subparser.add_argument(
                argument, choices=choices, metavar=argument, help=help_text
            )
        return subparser

    load_parser = add_command("load-csv", load_csv, "folder", "warehouse")
    seed_parser = add_command("seed", seed, "folder", "feeds", "warehouse")
    bootstrap_parser = add_command("bootstrap", set_up, "folder", "warehouse")
    for subparser in (load_parser, seed_parser, bootstrap_parser):
        subparser.add_argument(
            "--tables", type=Path, help="JSON file that maps file names to tables"
        )
    sync_parser = add_command("sync", sync, "feeds")
    add_command("register", register, "feeds", "warehouse")
    daily_parser = add_command("daily", run_daily, "feeds", "warehouse")
    for subparser in (sync_parser, daily_parser):
        subparser.add_argument(
            "--crm", type=Path, help="JSON file with the CRM's JDBC options"
        )
        subparser.add_argument(
            "--erp", type=Path, help="JSON file with the ERP's JDBC options"
        )
    update_parser = add_command("update", update, "table", "feeds", "warehouse")
    for subparser in (
        seed_parser,
        bootstrap_parser,
        sync_parser,
        daily_parser,
        update_parser,
    ):
        subparser.add_argument(
            "--time", type=_utc, default=now, help="the run's time; by default now"
        )
    daily_parser.add_argument(
        "--stages", nargs="+", choices=daily.STAGES, default=daily.STAGES
    )
    daily_parser.add_argument(
        "--full-refresh", action="store_true", help="rebuild silver from all rows"
    )
    add_command("follow", follow, "stream", "feeds", "warehouse")
    run_parser = add_command("run", run_job, "job", "location")
    run_parser.add_argument("parameters", nargs="*", metavar="name=value")
    run_parser.add_argument("--output", help="a new Parquet folder")
    add_command("jobs", list_jobs)
    add_command("sql", query, "warehouse", "statement")
    add_command("superseded", list_superseded, "warehouse")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("spokehouse").setLevel(logging.INFO)
    options = build_parser().parse_args(argv)
    try:
        return options.action(options) or 0
    except QualityError as error:
        _show(error.report)
        return EXIT_CHECKS_FAILED
