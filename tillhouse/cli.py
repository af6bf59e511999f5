"""Run warehouse jobs. A location is a directory of Parquet tables or, where noted, a JDBC URL.

Database credentials come from the environment: TILLHOUSE_JDBC_USER and TILLHOUSE_JDBC_PASSWORD,
or TILLHOUSE_SOURCE_* and TILLHOUSE_TARGET_* when source and target need different credentials.
"""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog import DATED_REPORTS, REPORTS
from tillhouse.marts.inputs import MartInputs
from tillhouse.plans.chain import run_pipeline
from tillhouse.plans.denormalize import WIDE_SALES, denormalize_sales
from tillhouse.plans.ingest import OnDamage, load_staging
from tillhouse.plans.mart_refresh import refresh_marts
from tillhouse.plans.mart_updates import write_category_snapshot, update_monthly_trend
from tillhouse.plans.merge import merge_dimension
from tillhouse.plans.publish import publish_warehouse
from tillhouse.plans.snowflake import refresh_snowflake
from tillhouse.plans.upsert import CorrectedWarehouse, apply_feed
from tillhouse.quality.reconciliation import reconcile_marts
from tillhouse.runtime.scratch import materialize, scratch_scope
from tillhouse.runtime.session import build_session
from tillhouse.schema.members import SALE_DIMENSIONS
from tillhouse.schema.warehouse import FACT_FEED, SALES_FACT
from tillhouse.sources.csv_extracts import ExtractFolder
from tillhouse.sources.database import Database
from tillhouse.sources.lake import Lake
from tillhouse.sources.storage import Source, Storage
from tillhouse.streaming.extracts import start_extract_load
from tillhouse.streaming.feed import start_constraint_gate, start_store_daily_sales
from tillhouse.streaming.marts import start_monthly_trend, start_top_products
from tillhouse.streaming.snowflake import start_snowflake_load

log = logging.getLogger(__name__)

PREVIEW_ROWS = 50


class DataProblem(Exception):
    """Raised when a job completes but finds data quality issues that need manual review."""


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the staging table from a folder of CSV extracts. The target may be a database."""
    policy = OnDamage.SET_ASIDE if args.set_aside else OnDamage.STOP
    folder = ExtractFolder(args.source)
    first_error = load_staging(
        folder, _open_storage(spark, args, "target"), policy
    ).first_damage
    if first_error and policy is OnDamage.STOP:
        raise DataProblem(
            f"the load stopped at {first_error.file_name}, line {first_error.line_no}"
        )


def snowflake(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the six dimensions and fact table from staging. Either location may be a database."""
    _show_preview(
        refresh_snowflake(*_open_source_and_target(spark, args), args.row_grain)
    )


def marts(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the nineteen marts from the warehouse. Either side may be a database."""
    _show_preview(
        refresh_marts(
            _open_warehouse(spark, args),
            _open_storage(spark, args, "target"),
            args.as_of,
        )
    )


def load(spark: SparkSession, args: Namespace) -> None:
    """Run ingest, snowflake and marts in sequence, skipping corrupt files."""
    folder = ExtractFolder(args.source)
    _show_preview(
        run_pipeline(folder, Lake(spark, args.target), args.as_of, args.row_grain)
    )


def reconcile(spark: SparkSession, args: Namespace) -> None:
    """Reconcile target marts against the source fact table. Either location may be a database."""
    sales_df = _open_warehouse(spark, args).extract(SALES_FACT)
    reconciliation_df = materialize(
        reconcile_marts(sales_df, _open_storage(spark, args, "target")), "gaps"
    )
    _show_preview(reconciliation_df)
    if not reconciliation_df.filter("revenue_gap <> 0 OR orders_gap <> 0").isEmpty():
        raise DataProblem("the marts do not account for all sales")


def publish(spark: SparkSession, args: Namespace) -> None:
    """Copy the seven warehouse tables, parent tables first. Either location may be a database."""
    _show_preview(publish_warehouse(*_open_source_and_target(spark, args)))


def widen(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the denormalized sales table. Either location may be a database."""
    source, target = _open_source_and_target(spark, args)
    target.replace_all({WIDE_SALES: denormalize_sales(source)})


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge new members from staging into the target dimensions, preserving surrogate keys."""
    for dimension in SALE_DIMENSIONS:
        merge_dimension(*_open_lakes(spark, args), dimension)


def upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert new and corrected sales from the change feed into the target fact table."""
    source, target = _open_lakes(spark, args)
    apply_feed(source.read(FACT_FEED), source, target)


def trend(spark: SparkSession, args: Namespace) -> None:
    """Update the monthly trend for the months affected by the change feed."""
    source, target = _open_lakes(spark, args)
    update_monthly_trend(source.read(FACT_FEED), source, target)


def snapshot(spark: SparkSession, args: Namespace) -> None:
    """Write a dated snapshot of the category report, keeping earlier snapshots."""
    source, target = _open_lakes(spark, args)
    write_category_snapshot(MartInputs(source), target, args.as_of)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Process all new input and stop, or keep running with --every."""
    source, target = _open_lakes(spark, args)
    if args.stream == "extracts":
        query = start_extract_load(ExtractFolder(args.source), target, args.every)
    else:
        query = _TABLE_STREAMS[args.stream](source, target, args.every)
    query.awaitTermination()


def report(spark: SparkSession, args: Namespace) -> None:
    """Run a check, report or model, and preview the result or write it to --output."""
    report_fn = REPORTS[args.report]
    result_df = (
        report_fn(spark, args.source, args.as_of)
        if report_fn in DATED_REPORTS
        else report_fn(spark, args.source)
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _show_preview(result_df)


_TABLE_STREAMS = {
    "snowflake": start_snowflake_load,
    "monthly-trend": start_monthly_trend,
    "top-products": start_top_products,
    "gate": start_constraint_gate,
    "daily-sales": start_store_daily_sales,
}

_OPTIONS = {
    "--source": {"required": True, "help": "the location to read"},
    "--target": {"required": True, "help": "the location to write"},
    "--as-of": {
        "type": date.fromisoformat,
        "help": "the day of the run (default: today)",
    },
    "--corrected": {"help": "take the sales from the lake that `upsert` keeps current"},
    "--set-aside": {
        "action": "store_true",
        "help": "skip damaged files instead of stopping",
    },
    "--row-grain": {"action": "store_true", "help": "store a pet once per staging row"},
    "--every": {"help": "a trigger interval, such as '1 minute'"},
    "--output": {"help": "a new folder for the result as Parquet"},
    "stream": {"choices": ["extracts", *_TABLE_STREAMS]},
    "report": {
        "choices": REPORTS,
        "metavar": "REPORT",
        "help": "one of those listed below",
    },
}

_COMMANDS: dict[Callable[[SparkSession, Namespace], None], list[str]] = {
    ingest: ["--source", "--target", "--set-aside"],
    snowflake: ["--source", "--target", "--row-grain"],
    marts: ["--source", "--target", "--as-of", "--corrected"],
    load: ["--source", "--target", "--as-of", "--row-grain"],
    reconcile: ["--source", "--target", "--corrected"],
    publish: ["--source", "--target"],
    widen: ["--source", "--target"],
    merge: ["--source", "--target"],
    upsert: ["--source", "--target"],
    trend: ["--source", "--target"],
    snapshot: ["--source", "--target", "--as-of"],
    stream: ["stream", "--source", "--target", "--every"],
    report: ["report", "--source", "--output", "--as-of"],
}


def build_parser() -> ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = ArgumentParser(
        "tillhouse", description=__doc__, formatter_class=RawDescriptionHelpFormatter
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    choices_by_job = {
        report: REPORTS,
        stream: {"extracts": start_extract_load, **_TABLE_STREAMS},
    }
    for job, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            job.__name__,
            help=job.__doc__,
            description=job.__doc__,
            epilog=_format_help_listing(choices_by_job.get(job, {})),
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job, as_of=date.today())
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return its exit code: 0 on success, or 1 on a `DataProblem`."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(args.command)
    try:
        with scratch_scope():
            args.job(spark, args)
    except DataProblem as exc:
        log.error("%s", exc)
        return 1
    return 0


def _format_help_listing(functions: Mapping[str, Callable]) -> str:
    summaries = {
        name: function.__doc__.splitlines()[0] for name, function in functions.items()
    }
    return "\n".join(f"{name}\n    {summary}" for name, summary in summaries.items())


def _open_storage(spark: SparkSession, args: Namespace, role: str) -> Storage:
    location = getattr(args, role)
    if location.startswith("jdbc:"):
        return Database.at(spark, location, role)
    return Lake(spark, location)


def _open_warehouse(spark: SparkSession, args: Namespace) -> Source:
    source = _open_storage(spark, args, "source")
    return (
        CorrectedWarehouse(source, Lake(spark, args.corrected))
        if args.corrected
        else source
    )


def _open_source_and_target(
    spark: SparkSession, args: Namespace
) -> tuple[Storage, Storage]:
    return _open_storage(spark, args, "source"), _open_storage(spark, args, "target")


def _open_lakes(spark: SparkSession, args: Namespace) -> tuple[Lake, Lake]:
    return Lake(spark, args.source), Lake(spark, args.target)


def _show_preview(df: DataFrame) -> None:
    df.show(PREVIEW_ROWS, truncate=40)
