"""Land, audit and consolidate exports, or run any job on a data folder.

The exit status is 1 if the latest export of any table was not landed or not promoted, so that a
scheduler can alert on it.
"""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from weirhouse.jobs import all_jobs
from weirhouse.lake import Lake
from weirhouse.operators.checks import RowCountBetween
from weirhouse.operators.frames import inline_table
from weirhouse.plans.audit import OUTCOME_SCHEMA, Gate, Outcome, shop_requirements
from weirhouse.plans.landing import (
    LANDING_SCHEMA,
    Landing,
    land_archives,
    land_csv_files,
)
from weirhouse.plans.mart import consolidate
from weirhouse.plans.refresh import refresh
from weirhouse.quality.control_totals import reconcile
from weirhouse.quality.history import publish_report
from weirhouse.quality.suites import read_suite
from weirhouse.session import build_session, describe_error
from weirhouse.shop import DEFAULT_ROW_COUNT_CHECK, SCHEMAS
from weirhouse.sources.archives import build_csv_member_map, read_zip_files
from weirhouse.sources.compaction import compact
from weirhouse.sources.filesystem import StoragePath
from weirhouse.sources.tables import MissingTable, Table

MAX_DISPLAY_ROWS = 50
SUCCESS_OUTCOMES = {"landed", "promoted", "superseded"}


def _load_archives(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.archives:
        return spark.read.parquet(args.archives)
    return read_zip_files(spark, args.zips, args.export_date)


def _members(args: Namespace) -> dict[str, str]:
    return build_csv_member_map(SCHEMAS) | dict(args.member)


def _build_quality_gate(lake: Lake, args: Namespace) -> Gate:
    bounds = args.min_rows, args.max_rows
    row_count_check = (
        DEFAULT_ROW_COUNT_CHECK if bounds == (None, None) else RowCountBetween(*bounds)
    )
    requirements = {
        requirement.table_name: requirement
        for requirement in shop_requirements(row_count_check)
    }
    for table_name, path in args.suite:
        if table_name not in requirements:
            raise SystemExit(f"{table_name} is not an audited table")
        requirements[table_name] = replace(
            requirements[table_name], suite=read_suite(lake.spark, path)
        )
    return Gate(list(requirements.values()), lake.staging, lake.quality)


def _show_stage_report(
    spark: SparkSession, results: Sequence[Landing | Outcome], schema: str
) -> bool:
    """Print a stage report; return True if it is non-empty and each table's latest export succeeded."""
    inline_table(spark, results, schema).drop("run_time", "suite").show(
        len(results), truncate=False
    )
    latest_outcomes = {result.table_name: result.outcome for result in results}
    return bool(latest_outcomes) and SUCCESS_OUTCOMES.issuperset(
        latest_outcomes.values()
    )


def _land(lake: Lake, args: Namespace) -> bool:
    """Convert CSV exports to Parquet in the raw zone."""
    if args.csv:
        landings = land_csv_files(dict(args.csv), lake.raw, args.export_date)
    else:
        archives_df = _load_archives(lake.spark, args)
        landings = land_archives(archives_df, lake.raw, _members(args))
    return _show_stage_report(lake.spark, landings, LANDING_SCHEMA)


def _audit(lake: Lake, args: Namespace) -> bool:
    """Validate the raw zone's orders, customers and payments, and promote the tables that pass."""
    return _show_stage_report(
        lake.spark, _build_quality_gate(lake, args).audit_zone(lake.raw), OUTCOME_SCHEMA
    )


def _consolidate(lake: Lake, args: Namespace) -> bool:
    """Rebuild the order value mart from staging."""
    consolidate(lake.staging, lake.warehouse, args.run_id)
    return True


def _refresh(lake: Lake, args: Namespace) -> bool:
    """Land, audit and consolidate in a single run."""
    archives_df = _load_archives(lake.spark, args)
    report = refresh(
        archives_df,
        lake.raw,
        _build_quality_gate(lake, args),
        lake.warehouse,
        _members(args),
    )
    all_landed = _show_stage_report(lake.spark, report.landings, LANDING_SCHEMA)
    all_promoted = _show_stage_report(lake.spark, report.outcomes, OUTCOME_SCHEMA)
    return all_landed and all_promoted and report.mart_rebuilt


def _report(lake: Lake, args: Namespace) -> bool:
    """Summarize the audit history, store the summary and show the latest runs."""
    publish_report(lake.quality).read().orderBy("run_name", ascending=False).show(
        MAX_DISPLAY_ROWS
    )
    return True


def _reconcile(lake: Lake, args: Namespace) -> bool:
    """Reconcile the raw zone against its source archives and show any mismatches."""
    totals_df = reconcile(
        _load_archives(lake.spark, args), lake.raw.path.uri, _members(args)
    )
    mismatches_df = totals_df.filter("NOT agrees")
    mismatches_df.show(MAX_DISPLAY_ROWS, truncate=False)
    return mismatches_df.isEmpty()


def _unused(lake: Lake, args: Namespace) -> bool:
    """List the folders of superseded writes, for a retention job to expire."""
    for folder in lake.unused_folders():
        print(folder)
    return True


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return key, value


def _add_key_value_option(parser, flag: str, metavar: str, help_text: str) -> None:
    parser.add_argument(
        flag, metavar=metavar, type=_pair, action="append", default=[], help=help_text
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="weirhouse", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    subparsers.add_parser("jobs", help="List the jobs that run on a data folder.")
    run_parser = subparsers.add_parser("run", help="Run one of those jobs.")
    run_parser.add_argument("job", choices=all_jobs(), metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--output", help="write the result to this new Parquet folder"
    )
    compact_parser = subparsers.add_parser(
        "compact", help="Merge the small files of a table."
    )
    compact_parser.add_argument("table_dir")

    stage_parsers = {}
    for stage in (_land, _audit, _consolidate, _refresh, _reconcile, _report, _unused):
        stage_parsers[stage] = subparsers.add_parser(
            stage.__name__.lstrip("_"), help=stage.__doc__
        )
        stage_parsers[stage].add_argument(
            "root", help="the folder that holds the zones"
        )
        stage_parsers[stage].add_argument(
            "--prefix", default="shop", help="of the catalog databases"
        )
        stage_parsers[stage].set_defaults(stage=stage)
    for stage in (_land, _refresh, _reconcile):
        source_group = stage_parsers[stage].add_mutually_exclusive_group(required=True)
        source_group.add_argument("--archives", help="a Parquet table of archives")
        source_group.add_argument(
            "--zips", help="a folder or glob of zip files that form one export"
        )
        if stage is _land:
            _add_key_value_option(
                source_group, "--csv", "TABLE=PATH", "plain CSV files of one table"
            )
        stage_parsers[stage].add_argument(
            "--export-date", type=date.fromisoformat, default=date.today()
        )
        _add_key_value_option(
            stage_parsers[stage],
            "--member",
            "FILE=TABLE",
            "a member not called TABLE.csv",
        )
    for stage in (_audit, _refresh):
        stage_parsers[stage].add_argument(
            "--min-rows", type=int, help="replaces the preset row range"
        )
        stage_parsers[stage].add_argument(
            "--max-rows", type=int, help="replaces the preset row range"
        )
        _add_key_value_option(
            stage_parsers[stage],
            "--suite",
            "TABLE=FILE",
            "a JSON suite in place of the preset",
        )
    stage_parsers[_consolidate].add_argument(
        "--run-id", help="the same for every attempt at one run"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in sorted(all_jobs().items()):
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = build_session(args.master)
    if args.command == "run":
        result_df = all_jobs()[args.job](spark, args.data_dir)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show(MAX_DISPLAY_ROWS, truncate=False)
        return 0
    try:
        if args.command == "compact":
            compact(Table(StoragePath(spark, args.table_dir).absolute()))
            return 0
        return 0 if args.stage(Lake(spark, args.root, args.prefix), args) else 1
    except (MissingTable, AnalysisException) as error:
        raise SystemExit(describe_error(error)) from error
