"""Music-chart analytics on Apache Spark."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from hitparade import schema
from hitparade.charts.dashboard import Dashboard
from hitparade.charts.exploration import build_report_sections, write_report
from hitparade.charts.publishing import month_summary, publish_months
from hitparade.charts.slots import ChartStore
from hitparade.plans.catalog import JOBS
from hitparade.session import build_session
from hitparade.sources.csv_headers import MAX_COLUMNS
from hitparade.sources.csv_lines import stream_file_paths
from hitparade.sources.csv_loader import CsvTable, load_charts, load_csv, load_uploads
from hitparade.streaming.feed import CurrentCharts, HitFeed
from hitparade.streaming.ingest import CsvIngest
from hitparade.streaming.rolling import LiveRollingMean
from hitparade.streaming.totals import (
    DailyTotals,
    LiveTiles,
    MissingValueMonitor,
    WeeklyTitleCounts,
)

# Streaming jobs that read a Parquet source directory, each paired with its input schema.
_STREAMING_SINKS = {
    "tiles": (LiveTiles, schema.CHART_UPDATES_SCHEMA),
    "hits": (HitFeed, schema.CHART_UPDATES_SCHEMA),
    "daily-totals": (DailyTotals, schema.CHART_UPDATES_SCHEMA),
    "missing-values": (MissingValueMonitor, schema.CHART_UPDATES_SCHEMA),
    "current-charts": (CurrentCharts, schema.CHART_UPDATES_SCHEMA),
    "weekly-titles": (WeeklyTitleCounts, schema.CHART_DATA_SCHEMA),
    "rolling-means": (LiveRollingMean, schema.SERIES_POINTS_SCHEMA),
}


def _list_jobs(_: Namespace) -> None:
    """List the ready-made jobs."""
    width = max(map(len, JOBS))
    for name, job in JOBS.items():
        print(f"{name:{width}}  {inspect.getdoc(job).splitlines()[0]}")


def _run_job(given: Namespace) -> None:
    """Run a ready-made job, and show or store its result."""
    result = JOBS[given.job](build_session(), given.tables)
    if given.output is None:
        result.show(truncate=40)
    else:
        result.write.parquet(given.output)


def _load_chart_files(
    spark: SparkSession, given: Namespace, **options: str | bool
) -> CsvTable:
    return load_charts(
        spark,
        given.files,
        None if given.by_header else schema.CHART_CSV_SCHEMA,
        **options,
    )


def _print_load_summary(table: CsvTable) -> None:
    print(f"rows loaded: {table.rows().count()}")
    print(f"records quarantined: {table.quarantine().count()}")
    print(f"files with another header: {table.header_mismatches().count()}")
    print(f"files cut off or without a header: {table.broken_files().count()}")


def _load(given: Namespace) -> None:
    """Load chart CSV files into a typed table, in place of an earlier load."""
    _print_load_summary(
        _load_chart_files(
            build_session(), given, strict=given.strict, target=given.target
        )
    )


def _load_uploads(given: Namespace) -> None:
    """Load chart files that differ in columns and line ends, in place of an earlier load."""
    _print_load_summary(
        load_uploads(build_session(), given.files, given.strict, given.target)
    )


def _profile(given: Namespace) -> None:
    """Load any CSV files without a schema, and show each column's type and counts."""
    profile = load_csv(build_session(), given.files).column_profile()
    profile.orderBy("ordinal").show(MAX_COLUMNS, truncate=40)


def _dashboard(given: Namespace) -> None:
    """Show a role's dashboard page for chart CSV files."""
    with Dashboard(
        build_session(), lambda spark, _: _load_chart_files(spark, given).rows()
    ) as dashboard:
        dashboard.page(given.files, given.role).show(truncate=40)


def _explore(given: Namespace) -> None:
    """Write the exploration report of chart CSV files, in place of an earlier one."""
    write_report(
        build_report_sections(_load_chart_files(build_session(), given)), given.target
    ).show()


def _publish(given: Namespace) -> None:
    """Store chart entries in folders by month, replacing only the months published."""
    entries = (
        build_session().read.schema(schema.CHART_ENTRIES_SCHEMA).parquet(given.entries)
    )
    summary = month_summary(publish_months(entries, given.target, given.month))
    summary.orderBy("chart_month", ascending=False).show()


def _merge(given: Namespace) -> None:
    """Merge feed messages into the table of current chart places."""
    spark = build_session()
    store = ChartStore(spark, given.target)
    if given.start_from is not None:
        store.store(
            spark.read.schema(schema.CHART_ENTRIES_SCHEMA).parquet(given.start_from)
        )
    store.merge(spark.read.schema(schema.CHART_UPDATES_SCHEMA).parquet(given.messages))
    store.read().groupBy("outcome").count().show()


def _ingest(given: Namespace) -> None:
    """Load the chart CSV files that have landed since the last run."""
    spark = build_session()
    job = CsvIngest(spark, given.target)
    job.catch_up(stream_file_paths(spark, given.files))
    print(f"rows loaded so far: {job.result().count()}")
    print(f"broken files so far: {job.table.broken_files().count()}")


def _update_live_result(given: Namespace) -> None:
    """Update a live result with the Parquet files that have landed since the last run."""
    spark = build_session()
    job_class, source_schema = _STREAMING_SINKS[given.result]
    job = job_class(spark, given.target)
    job.catch_up(spark.readStream.schema(source_schema).parquet(given.source))
    job.result().show(truncate=40)


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="hitparade", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    positionals = {
        "job": {"choices": JOBS, "metavar": "job", "help": "a name from 'list'"},
        "result": {"choices": _STREAMING_SINKS},
        "tables": {"help": "folder of the input tables"},
        "files": {"help": "folder of CSV files"},
        "entries": {"help": "Parquet table of chart entries"},
        "messages": {"help": "Parquet table of feed messages"},
        "source": {"help": "folder in which Parquet files land"},
        "target": {"help": "folder that holds the result from run to run"},
    }

    def add_command(
        name: str, action: Callable[[Namespace], None], *arg_names: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **positionals[arg_name])
        return subparser

    add_command("list", _list_jobs)
    run_parser = add_command("run", _run_job, "job", "tables")
    run_parser.add_argument(
        "--output", help="new folder for the whole result, as Parquet"
    )
    load_parser = add_command("load", _load, "files", "target")
    uploads_parser = add_command("load-uploads", _load_uploads, "files", "target")
    for loader_parser in (load_parser, uploads_parser):
        loader_parser.add_argument(
            "--strict", action="store_true", help="fail instead of quarantining"
        )
    add_command("profile", _profile, "files")
    dashboard_parser = add_command("dashboard", _dashboard, "files")
    dashboard_parser.add_argument(
        "--role", default="user", help="'pro' gets the table, others the tiles"
    )
    explore_parser = add_command("explore", _explore, "files", "target")
    for reader_parser in (load_parser, dashboard_parser, explore_parser):
        reader_parser.add_argument(
            "--by-header",
            action="store_true",
            help="take columns from the header, not by place",
        )
    publish_parser = add_command("publish", _publish, "entries", "target")
    publish_parser.add_argument(
        "--month", action="append", help="only this yyyy-MM; may be repeated"
    )
    merge_parser = add_command("merge", _merge, "messages", "target")
    merge_parser.add_argument(
        "--start-from", metavar="ENTRIES", help="start the table from these entries"
    )
    add_command("ingest", _ingest, "files", "target")
    add_command("follow", _update_live_result, "result", "source", "target")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the command-line arguments."""
    args = _parser().parse_args(argv)
    args.action(args)


if __name__ == "__main__":
    main()
