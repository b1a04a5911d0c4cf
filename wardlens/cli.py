"""Command-line interface. Run `python -m wardlens`, or pass `wardlens/__main__.py` to `spark-submit`."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardlens import catalog
from wardlens.cleaning.snapshot import Snapshot
from wardlens.plans import integrity, publish, refresh, repairs, upkeep
from wardlens.session import session_builder
from wardlens.sources.export import ParquetExport
from wardlens.sources.scratch import scratch_scope
from wardlens.sources.tables import ACTION_FEED, INCIDENT_FEED
from wardlens.sources.warehouse import Warehouse
from wardlens.streaming import jobs


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in catalog.queries().items():
            print(f"{name:33}{inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("wardlens").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    with scratch_scope(spark):
        args.run(spark, args)


def _build_parser() -> argparse.ArgumentParser:
    argument_specs = {
        "source": {"help": "folder that holds the exported tables as NAME.parquet"},
        "target": {"help": "root folder of the warehouse"},
        "name": {
            "choices": list(catalog.queries()),
            "metavar": "name",
            "help": "a query from the list",
        },
        "report": {
            "choices": sorted(publish.REPORTS_AND_AUDITS),
            "metavar": "report",
            "help": "a report_* or audit_* name",
        },
        "job": {"choices": list(jobs.JOBS_BY_NAME), "help": "a streaming job"},
        "inbox": {
            "help": "folder with a subfolder per streamed table, into which Parquet files are dropped"
        },
        "statement": {"help": "Spark SQL over the stored tables"},
        "--as-of": {
            "type": date.fromisoformat,
            "help": "day on which deadlines are judged (default: today)",
        },
        "--stop-after": {"choices": refresh.STAGES, "help": "last stage to run"},
        "--strict": {
            "action": "store_true",
            "help": "fail if any row breaks a constraint",
        },
        "--output": {
            "help": "new folder for the whole result as Parquet (default: print its first rows)"
        },
    }
    commands = {
        "refresh": (_refresh, "source", "target", "--as-of", "--stop-after"),
        "resume": (_resume, "source", "target"),
        "apply-feeds": (_apply_feeds, "source", "target", "--as-of"),
        "repair": (_repair, "target"),
        "report": (_report, "target", "report", "--output"),
        "check": (_check, "target", "--strict", "--output"),
        "stream": (_stream, "job", "inbox", "source", "target"),
        "compact": (_compact, "target"),
        "sql": (_sql, "target", "statement", "--output"),
        "query": (_query, "name", "source", "--output"),
    }
    parser = argparse.ArgumentParser(
        prog="wardlens", description="Clean and analyse hospital incident reports."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")
    for command, (handler, *arg_names) in commands.items():
        subparser = subparsers.add_parser(
            command, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for name in arg_names:
            subparser.add_argument(name, **argument_specs[name])
    return parser


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild all cleaned tables, reports and audits from an export."""
    refresh.refresh(spark, args.source, args.target, args.as_of, args.stop_after)


def _resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Resume an incomplete refresh."""
    refresh.summarize_stages(refresh.resume(spark, args.source, args.target)).show()


def _apply_feeds(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the incident and action change feeds into a refreshed warehouse, then republish."""
    export = ParquetExport(spark, args.source)
    upkeep.apply_feeds(
        Warehouse(spark, args.target),
        export.read(INCIDENT_FEED),
        export.read(ACTION_FEED),
        args.as_of,
    )


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fill missing values in the stored incidents from unambiguous repair proposals, then republish."""
    repairs.repair_incidents(Warehouse(spark, args.target)).groupBy(
        "column_name"
    ).count().show()


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a single report or audit against the current warehouse tables."""
    _write_or_show(
        publish.compute_report(Warehouse(spark, args.target), args.report), args.output
    )


def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate the keys, referential integrity and allowed values of the warehouse tables."""
    _write_or_show(
        integrity.check_warehouse(Warehouse(spark, args.target), args.strict),
        args.output,
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job over all available input files, using master data from the export."""
    jobs.JOBS_BY_NAME[args.job].catch_up(
        args.inbox, Snapshot(spark, args.source), Warehouse(spark, args.target)
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact each table's appends and merges into a single directory of plain Parquet."""
    warehouse = Warehouse(spark, args.target)
    for name in warehouse.table_names():
        warehouse.compact(warehouse.describe(name))


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL statement against the warehouse tables."""
    Warehouse(spark, args.target).create_views()
    _write_or_show(spark.sql(args.statement), args.output)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query against an export."""
    _write_or_show(catalog.queries()[args.name](spark, args.source), args.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(40, truncate=60)
