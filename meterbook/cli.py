"""The command line: load a store, keep it current, and run queries on it."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.errors import MeterbookError
from meterbook.jobs.imports import import_bulk_csv, import_folder, import_records
from meterbook.jobs.migration import migrate_table
from meterbook.jobs.publishing import (
    publish_account_dashboards,
    publish_monthly_statements,
)
from meterbook.operators.dashboard import build_dashboard
from meterbook.operators.filters import NO_FILTERS, Filters
from meterbook.operators.listings import FIRST_PAGE, MAX_PAGE_ROWS, Page
from meterbook.queries import imports, ingestion, insights, reports, streams
from meterbook.schema import AMOUNT, COST, TABLES
from meterbook.session import build_session
from meterbook.sources.inputs import RECORDS
from meterbook.store.usage_store import UsageStore
from meterbook.streaming.ingest import watch_download_folder

_TABLE_BY_KIND = {spec.kind: spec for spec in TABLES}


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in (reports, ingestion, imports, streams, insights)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in available_queries().items():
            print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    try:
        args.run(
            UsageStore(
                SparkSession.getActiveSession() or build_session(args.master),
                args.store,
            ),
            args,
        )
    except (MeterbookError, AnalysisException, FileNotFoundError, ValueError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _import(store: UsageStore, args: argparse.Namespace) -> None:
    """Import a folder of ZIP and CSV downloads."""
    report = import_folder(
        store.spark,
        args.download_dir,
        store.location,
        args.strict,
        rewrite=not args.append,
    )
    row_counts = (
        F.sum(column).alias(column) for column in ("cost_rows", "amount_rows")
    )
    _show(
        report.groupBy("status")
        .agg(F.count("*").alias("downloads"), *row_counts)
        .orderBy("status")
    )
    if args.report:
        report.write.json(args.report)
    else:
        failures = report.where("status IN ('failed', 'rejected')").select(
            "user_id", "file_name", "status", "reason"
        )
        for download in failures.toLocalIterator():
            print(*download, sep="\t")


def _watch(store: UsageStore, args: argparse.Namespace) -> None:
    """Import the downloads that have arrived since the last run, once or continuously."""
    watch_download_folder(
        store, args.download_dir, args.every, processed_dir=args.processed_dir
    ).awaitTermination()


def _import_records(store: UsageStore, args: argparse.Namespace) -> None:
    """Import the parsed records in a data folder, skipping files that are already loaded."""
    for spec in TABLES:
        file_results = import_records(
            store, spec, RECORDS[spec].read(store.spark, args.data_dir)
        )
        _show(
            file_results.groupBy("kind", "accepted").agg(
                F.count("*").alias("new_files")
            )
        )


def _bulk_load(store: UsageStore, args: argparse.Namespace) -> None:
    """Import a folder of very large CSV files that share one header."""
    import_bulk_csv(store, _TABLE_BY_KIND[args.kind], args.folder)


def _migrate(store: UsageStore, args: argparse.Namespace) -> None:
    """Take over the tables of an older installation, rebuilding those that have other columns."""
    for spec in TABLES:
        row_results = migrate_table(store, spec, args.strict)
        summary = (
            "nothing to migrate"
            if row_results is None
            else dict(row_results.groupBy("status").count().collect())
        )
        print(f"{spec.name}: {summary}")


def _compact(store: UsageStore, args: argparse.Namespace) -> None:
    """Fold appended rows into their months, cluster those by day and account, and print the folders to expire."""
    for spec in TABLES:
        table = store.table(spec)
        table.compact(args.all_months)
        for folder in table.superseded_folders():
            print(folder)


def _dashboard(store: UsageStore, args: argparse.Namespace) -> None:
    """Print the store's dashboard as JSON, or write one for every account."""
    if args.per_account:
        publish_account_dashboards(store, args.per_account)
    else:
        dashboard = build_dashboard(store.read(COST), store.read(AMOUNT))
        print(
            dashboard.select(
                F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
            ).first()[0]
        )


def _statements(store: UsageStore, args: argparse.Namespace) -> None:
    """Publish every account's monthly statements."""
    publish_monthly_statements(store, args.output_dir, args.month)


def _query(store: UsageStore, args: argparse.Namespace) -> None:
    """Run one of the ready-made queries."""
    query = available_queries()[args.name]
    filters = Filters(
        **{field.name: getattr(args, field.name) for field in fields(Filters)}
    )
    page = Page.parse(args.limit, args.offset)
    month = args.month and date.fromisoformat(f"{args.month}-01")
    options = {
        "filters": filters,
        "page": page,
        "day": args.day,
        "month": month,
        "dates": args.as_of,
    }
    query_params = inspect.signature(query).parameters
    for name, value in options.items():
        if name not in query_params and value not in (None, NO_FILTERS, FIRST_PAGE):
            raise ValueError(f"{args.name} takes no {name}.")
    query_kwargs = {
        name: value
        for name, value in options.items()
        if name in query_params and value is not None
    }
    result = query(store.spark, store.location, **query_kwargs)
    if args.output:
        result.write.format(args.format).option("header", True).save(args.output)
    else:
        _show(result)


def _show(df: DataFrame) -> None:
    df.show(MAX_PAGE_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="meterbook", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit provides"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("queries", help="List the ready-made queries.")

    def add_command(
        name: str, handler: Callable[[UsageStore, argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("store", help="the store's folder")
        subparser.set_defaults(run=handler)
        return subparser

    import_parser = add_command("import", _import)
    import_parser.add_argument("download_dir")
    import_parser.add_argument(
        "--strict", action="store_true", help="store nothing if any download is bad"
    )
    import_parser.add_argument(
        "--report",
        metavar="NEW_FOLDER",
        help="write every outcome as JSON instead of printing",
    )
    import_parser.add_argument(
        "--append",
        action="store_true",
        help="leave rewriting months to a later 'compact'",
    )

    watch_parser = add_command("watch", _watch)
    watch_parser.add_argument("download_dir")
    watch_parser.add_argument(
        "--every", metavar="INTERVAL", help="keep running, e.g. '1 minute'"
    )
    watch_parser.add_argument(
        "--processed-dir", help="move imported archives to this folder"
    )

    add_command("import-records", _import_records).add_argument("data_dir")

    bulk_load_parser = add_command("bulk-load", _bulk_load)
    bulk_load_parser.add_argument("kind", choices=_TABLE_BY_KIND)
    bulk_load_parser.add_argument("folder")

    migrate_parser = add_command("migrate", _migrate)
    migrate_parser.add_argument(
        "--strict", action="store_true", help="stop if any row cannot be carried over"
    )

    compact_parser = add_command("compact", _compact)
    compact_parser.add_argument(
        "--all-months",
        action="store_true",
        help="also cluster months without appended rows",
    )

    add_command("dashboard", _dashboard).add_argument(
        "--per-account", metavar="NEW_FOLDER"
    )

    statements_parser = add_command("statements", _statements)
    statements_parser.add_argument("output_dir")
    statements_parser.add_argument(
        "--month", metavar="YYYY-MM", help="publish only this month"
    )

    query_parser = add_command("query", _query)
    query_parser.add_argument("name", choices=available_queries(), metavar="name")
    for field in fields(Filters):
        query_parser.add_argument(f"--{field.name.replace('_', '-')}")
    query_parser.add_argument("--limit", help="rows per page")
    query_parser.add_argument("--offset", help="rows before the page")
    query_parser.add_argument("--day", metavar="YYYY-MM-DD", help="the day to list")
    query_parser.add_argument("--month", metavar="YYYY-MM", help="the month to predict")
    query_parser.add_argument(
        "--as-of", metavar="YYYY-MM-DD", nargs="+", type=date.fromisoformat
    )
    query_parser.add_argument(
        "--output",
        metavar="NEW_FOLDER",
        help="write all rows instead of showing the first",
    )
    query_parser.add_argument(
        "--format", choices=("parquet", "json", "csv"), default="parquet"
    )
    return parser
