"""Command-line interface. Exits with 1 if a report shows a skip, failure or freshness error."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from netweft import jobs
from netweft.functions.times import utc_now
from netweft.plans.ingest.loads import CsvFeed, append_csv_folder, load_csv_folder
from netweft.plans.metrics.requests import query_metrics
from netweft.plans.staging.models import Staged
from netweft.plans.warehouse.builds import check_stored_models
from netweft.plans.warehouse.models import MODELS, publish_models
from netweft.plans.warehouse.refresh import refresh_warehouse
from netweft.session import get_or_create_session
from netweft.settings import Settings
from netweft.sources.raw import RawSources
from netweft.sources.schemas import SCHEMAS
from netweft.sources.scratch import materialize
from netweft.sources.tables import Warehouse
from netweft.streaming import inventory, polls, syslog, tickets
from netweft.streaming.feeds import read_feed
from netweft.streaming.sinks import run_available_now

_STREAMED_SOURCES = (
    "interface_polls",
    "syslog_events",
    "incident_updates",
    "device_exports",
)
_FAILURE_STATUSES = ("skipped", "failed", "fail", "error")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "jobs":
        for name, job in jobs.JOBS.items():
            print(f"{name}: {_get_doc_summary(job)}")
        return 0

    try:
        result = options.action(
            SparkSession.getActiveSession() or get_or_create_session(), options
        )
    except (ValueError, FileNotFoundError, FileExistsError) as exc:
        parser.exit(2, f"{parser.prog}: error: {exc}\n")
    if result is None:
        return 0
    if options.has_verdict:
        result = materialize(result)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=False)
    is_failure = col("status").isin(*_FAILURE_STATUSES)
    return int(options.has_verdict and not result.where(is_failure).isEmpty())


def _build(spark: SparkSession, options: Namespace) -> DataFrame:
    """Build or update the warehouse and run its data checks."""
    ungated_build = partial(jobs.warehouse_build, skip_checks=options.skip_checks)
    return (jobs.gated_build if options.gated else ungated_build)(
        spark,
        options.sources,
        warehouse_dir=options.warehouse,
        select=options.select,
        as_of=options.as_of or utc_now(),
        full_refresh=options.full_refresh,
        settings=_build_settings(options),
    )


def _refresh(spark: SparkSession, options: Namespace) -> DataFrame:
    """Refresh every table without reading old telemetry, and report what changed."""
    as_of = options.as_of or utc_now()
    return refresh_warehouse(
        spark, options.sources, options.warehouse, as_of, _build_settings(options)
    )


def _check(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run the declared data checks without building anything."""
    staged = Staged.open(spark, options.sources)
    warehouse = Warehouse(spark, options.warehouse)
    return check_stored_models(staged, warehouse, _build_settings(options))


def _freshness(spark: SparkSession, options: Namespace) -> DataFrame:
    """Check whether the telemetry feeds are stale."""
    as_of = [options.as_of or utc_now()]
    return jobs.source_freshness(
        spark, options.sources, as_of=as_of, settings=_build_settings(options)
    )


def _metrics(spark: SparkSession, options: Namespace) -> DataFrame:
    """Report metrics from a built warehouse."""
    request = (
        options.metrics,
        options.by,
        options.grain,
        options.where,
        options.fill_gaps,
    )
    return query_metrics(Warehouse(spark, options.warehouse), *request)


def _sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a Spark SQL query with every model registered as a view."""
    publish_models(
        Staged.open(spark, options.sources), Warehouse(spark, options.warehouse)
    )
    return spark.sql(options.query)


def _load_csv(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load a folder of CSV files into a raw source, and count the quarantined rows."""
    sources = Warehouse(spark, options.into)
    feed = CsvFeed.of_source(options.source, options.prefix)
    (append_csv_folder if options.append else load_csv_folder)(
        sources, options.folder, feed
    )
    return (
        sources.table(feed.quarantine).read().groupBy("file_name", "rejection").count()
    )


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Stream a source's incoming Parquet files into its downstream tables."""
    raw = RawSources(spark, options.sources)
    warehouse = Warehouse(spark, options.warehouse)
    feed = read_feed(spark, options.folder, options.source)
    settings = _build_settings(options)
    if options.incidents and options.source != "syslog_events":
        raise ValueError("--incidents goes with the source syslog_events")
    if options.source == "interface_polls":
        writers = [
            polls.write_performance(feed, warehouse, raw, settings),
            polls.write_late_polls(feed, warehouse, settings),
            polls.write_last_polls(feed, warehouse),
        ]
    elif options.source == "syslog_events":
        writers = [syslog.write_critical_windows(feed, warehouse, settings)]
        if options.incidents:
            incidents = read_feed(spark, options.incidents, "incidents")
            writers.append(
                syslog.write_incident_events(incidents, feed, warehouse, raw, settings)
            )
    elif options.source == "incident_updates":
        writers = [tickets.write_correlation(feed, warehouse, raw, settings)]
    else:
        writers = [inventory.write_device_history(feed, warehouse)]

    for writer in writers:
        if options.follow:
            writer.start()
        else:
            run_available_now(spark, writer)
    if options.follow:
        spark.streams.awaitAnyTermination()


def _run(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run one of the jobs that the `jobs` command lists."""
    job = jobs.JOBS[options.job]
    optional_kwargs = {
        "warehouse_dir": options.warehouse,
        "settings": _build_settings(options),
    }
    accepted_params = optional_kwargs.keys() & inspect.signature(job).parameters
    return job(
        spark,
        options.sources,
        **{name: optional_kwargs[name] for name in accepted_params},
    )


def _build_settings(options: Namespace) -> Settings:
    values = {field.name: getattr(options, field.name) for field in fields(Settings)}
    return Settings(**{**values, "severities": tuple(options.severities)})


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="netweft", description="Network-operations analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="List the jobs.")

    def add_command(
        name: str, action: Callable, *dir_options: str, has_verdict=False
    ) -> ArgumentParser:
        sub = commands.add_parser(
            name, help=_get_doc_summary(action), description=_get_doc_summary(action)
        )
        sub.set_defaults(action=action, has_verdict=has_verdict)
        for dir_option in dir_options:
            sub.add_argument(f"--{dir_option}", required=True, metavar="DIR")
        sub.add_argument(
            "--output", metavar="DIR", help="write the result to a new Parquet folder"
        )
        sub.add_argument(
            "--show", type=int, default=100, metavar="N", help="rows to print instead"
        )
        if "sources" in dir_options:
            _add_settings_arguments(sub)
        return sub

    build = add_command("build", _build, "sources", "warehouse", has_verdict=True)
    build.add_argument("--select", nargs="+", choices=MODELS, metavar="MODEL")
    build.add_argument(
        "--full-refresh", action="store_true", help="rebuild incremental tables"
    )
    checks = build.add_mutually_exclusive_group()
    checks.add_argument(
        "--gated", action="store_true", help="let any failed check stop dependants"
    )
    checks.add_argument(
        "--skip-checks", action="store_true", help="run only the resolution gate"
    )
    build.add_argument("--as-of", type=datetime.fromisoformat, help="default: now")

    refresh = add_command("refresh", _refresh, "sources", "warehouse", has_verdict=True)
    refresh.add_argument("--as-of", type=datetime.fromisoformat, help="default: now")

    add_command("check", _check, "sources", "warehouse", has_verdict=True)

    freshness = add_command("freshness", _freshness, "sources", has_verdict=True)
    freshness.add_argument("--as-of", type=datetime.fromisoformat, help="default: now")

    metrics = add_command("metrics", _metrics, "warehouse")
    metrics.add_argument("metrics", nargs="+", metavar="METRIC")
    metrics.add_argument("--by", nargs="+", default=[], metavar="DIMENSION")
    metrics.add_argument("--grain", nargs="+", default=[])
    metrics.add_argument("--where", help="a SQL condition")
    metrics.add_argument(
        "--fill-gaps", action="store_true", help="list silent periods too"
    )

    add_command("sql", _sql, "sources", "warehouse").add_argument("query")

    load = add_command("load-csv", _load_csv, "into")
    load.add_argument("source", choices=SCHEMAS)
    load.add_argument("folder")
    load.add_argument(
        "--prefix", default="", help="load only the files whose names begin so"
    )
    load.add_argument(
        "--append", action="store_true", help="add only files not loaded before"
    )

    stream = add_command("stream", _stream, "sources", "warehouse")
    stream.add_argument("source", choices=_STREAMED_SOURCES)
    stream.add_argument("folder")
    stream.add_argument(
        "--incidents", metavar="DIR", help="incident files to join the syslog to"
    )
    stream.add_argument(
        "--follow", action="store_true", help="keep running after catching up"
    )

    run = add_command("run", _run, "sources")
    run.add_argument("job", choices=jobs.JOBS, metavar="JOB")
    run.add_argument(
        "--warehouse", metavar="DIR", help="where a job that stores tables puts them"
    )
    return parser


def _add_settings_arguments(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("settings")
    for field in fields(Settings):
        kwargs = {"nargs": "+"} if isinstance(field.default, tuple) else {"type": float}
        flag = "--" + field.name.replace("_", "-")
        group.add_argument(
            flag, default=field.default, help="default: %(default)s", **kwargs
        )
