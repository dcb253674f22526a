"""Command-line interface for batch jobs, streaming jobs and queries."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dialscope.operators.reconciliation import reconcile
from dialscope.plans.bronze import TypeInferenceRules, load_bronze
from dialscope.plans.incremental import CallHistory, get_batch_table
from dialscope.plans.merges import CurrentCalls, KpiTable
from dialscope.plans.publication import publish_view, run_pipeline
from dialscope.plans.replay import replay_quarantine
from dialscope.plans.reports import read_report
from dialscope.plans.treatment import TransformOptions, run_transform
from dialscope.queries.inputs import read_enriched_calls, read_typed_calls
from dialscope.queries.listing import QUERIES
from dialscope.session import build_session
from dialscope.sources import catalog
from dialscope.sources.csv_files import csv_to_parquet
from dialscope.sources.exports import ingest_manifest
from dialscope.streaming import ingest, monitors, redialling

MAX_DISPLAY_ROWS = 100

STREAM_JOBS = {
    "treated-calls": ingest.CallIngestionJob,
    "distinct-calls": ingest.CallDeduplicationJob,
    "late-rows": ingest.LateRecordRoutingJob,
    "kpi-cells": monitors.KpiAggregationJob,
    "sla-alerts": monitors.SlaAlertJob,
    "quality-by-file": monitors.FileQualityJob,
    "dial-sessions": redialling.DialSessionizationJob,
    "unanswered-streaks": redialling.UnansweredStreakJob,
    "recovered-attempts": redialling.RedialMatchingJob,
}

_ARGUMENTS = {
    "exports": {"help": "folder of hourly export files"},
    "output": {"help": "folder to write to"},
    "csv": {"help": "CSV file with a header, or a folder of them"},
    "data_dir": {"help": "folder of input tables, such as cdr_calls.parquet"},
    "inbox": {"help": "folder to watch for new files"},
    "day": {"type": date.fromisoformat, "help": "start date, as yyyy-MM-dd"},
    "batch": {"help": "name of this batch; a name is taken in only once"},
    "relation": {"help": "a stored table or view, such as silver.call_kpis"},
    "quarantine": {"help": "stored table of rejected lines"},
    "job": {"choices": STREAM_JOBS},
    "name": {
        "choices": QUERIES,
        "metavar": "name",
        "help": "a query from `dialscope list`",
    },
    "--table": {
        "default": "bronze.calls",
        "help": "bronze table (default: %(default)s)",
    },
    "--view": {
        "default": "silver.call_kpis",
        "help": "KPI view (default: %(default)s)",
    },
    "--time-format": {
        "action": "append",
        "default": [],
        "help": "also accept times such as 'dd/MM/yyyy HH:mm:ss'",
    },
    "--multiline": {
        "action": "store_true",
        "help": "quoted fields may hold line breaks",
    },
    "--csv-reports": {
        "action": "store_true",
        "help": "write the reports as CSV and not as Parquet",
    },
    "--sampled-profile": {
        "action": "store_true",
        "help": "profile the columns of 10,000 records and not of all",
    },
    "--detect-dates": {
        "action": "store_true",
        "help": "store columns without a time of day as DATE",
    },
    "--pad-short-records": {
        "action": "store_true",
        "help": "fill up records with too few fields with nulls",
    },
    "--late": {"action": "store_true", "help": "count the batch's calls as late rows"},
    "--every": {
        "help": "keep running at this interval, such as '1 minute'; by default stop once caught up"
    },
    "--save": {
        "help": "write the result to this new Parquet folder in place of showing it"
    },
}
_TREATMENT_FLAGS = (
    "--time-format",
    "--multiline",
    "--csv-reports",
    "--sampled-profile",
)


def _get_treatment_options(args: argparse.Namespace) -> TransformOptions:
    return TransformOptions(
        args.time_format, args.multiline, args.csv_reports, args.sampled_profile
    )


def _treat(spark: SparkSession, args: argparse.Namespace) -> None:
    """Transform hourly exports into the cleaned CSV, the eight reports and the run metrics."""
    result = run_transform(
        spark, args.exports, args.output, _get_treatment_options(args)
    )
    read_report(
        spark, result.reports_folder, "executive_summary", args.csv_reports
    ).show(truncate=False)
    metrics_df = spark.read.parquet(result.figures_folder)
    metrics_df.orderBy(metrics_df.section == "FILES", "section", "subject").show(
        MAX_DISPLAY_ROWS, truncate=False
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite a bronze table from a CSV, inferring column types."""
    rules = TypeInferenceRules(
        detect_dates=args.detect_dates,
        time_formats=args.time_format,
        pad_short_records=args.pad_short_records,
    )
    load_bronze(spark, args.csv, args.table, rules)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create or replace the KPI view over a bronze table."""
    publish_view(spark, args.table, args.view)


def _read(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show a table or view saved by a previous run."""
    _save_or_show(catalog.read_table(spark, args.relation), args)


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reconcile the calls in a data directory against a bronze table and list the keys of mismatched rows."""
    _save_or_show(
        reconcile(
            read_enriched_calls(spark, args.data_dir),
            catalog.read_table(spark, args.table),
            "chave_unica",
        ),
        args,
    )


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair quarantined lines and append the recovered calls to a table of cleaned calls."""
    replay_quarantine(
        spark, args.quarantine, get_batch_table(spark, args.output)
    ).groupBy("replay_status").count().show()


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the full pipeline: transform, load and publish."""
    run_pipeline(
        spark,
        args.exports,
        args.output,
        args.table,
        args.view,
        _get_treatment_options(args),
    )


def _manifest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build an ingestion manifest covering every file in an export directory."""
    _save_or_show(ingest_manifest(spark, args.exports).orderBy("file_name"), args)


def _convert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert a CSV to Parquet files of bounded size."""
    csv_to_parquet(spark, args.csv, args.output)


def _append(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally load new daily deliveries into a table of cleaned calls."""
    print(
        "Loaded deliveries:",
        CallHistory(spark, args.output).load_new_deliveries(
            read_typed_calls(spark, args.data_dir)
        ),
    )


def _reprocess(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the calls for one start date in the table written by `append`."""
    CallHistory(spark, args.output).reprocess_date(
        read_typed_calls(spark, args.data_dir), args.day
    )


def _upsert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert calls into a table that stores the latest version of each attempt."""
    CurrentCalls(spark, args.output).upsert(
        args.batch, read_typed_calls(spark, args.data_dir)
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge calls into a table of KPI aggregates."""
    KpiTable(spark, args.output).add(
        args.batch, read_typed_calls(spark, args.data_dir), args.late
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job over the files that land in a directory."""
    job = STREAM_JOBS[args.job](spark, args.output)
    job.start(job.watch(args.inbox), args.every).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query."""
    _save_or_show(QUERIES[args.name](spark, args.data_dir), args)


def _save_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=40)


_COMMANDS = {
    "treat": (_treat, "exports", "output", *_TREATMENT_FLAGS),
    "load": (
        _load,
        "csv",
        "--table",
        "--detect-dates",
        "--time-format",
        "--pad-short-records",
    ),
    "publish": (_publish, "--table", "--view"),
    "read": (_read, "relation", "--save"),
    "reconcile": (_reconcile, "data_dir", "--table", "--save"),
    "replay": (_replay, "quarantine", "output"),
    "run": (_run, "exports", "output", "--table", "--view", *_TREATMENT_FLAGS),
    "manifest": (_manifest, "exports", "--save"),
    "convert": (_convert, "csv", "output"),
    "append": (_append, "data_dir", "output"),
    "reprocess": (_reprocess, "data_dir", "output", "day"),
    "upsert": (_upsert, "data_dir", "output", "batch"),
    "refresh": (_refresh, "data_dir", "output", "batch", "--late"),
    "stream": (_stream, "job", "inbox", "output", "--every"),
    "query": (_query, "name", "data_dir", "--save"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="dialscope", description="Clean, load and analyse dialer call records."
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; by default that of spark-submit",
    )
    parser.add_argument(
        "--warehouse",
        help="folder of the stored tables and views; by default that of the session",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, (handler, *arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate, so the process exits with a non-zero status on failure."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("dialscope").setLevel(logging.INFO)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:28} {query.__doc__}")
    else:
        spark_conf = (
            {"spark.sql.warehouse.dir": args.warehouse} if args.warehouse else {}
        )
        args.action(build_session(args.master, spark_conf), args)
