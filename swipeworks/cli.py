"""Command-line interface. See `python -m swipeworks --help`."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from swipeworks import schemas
from swipeworks.functions.dates import YEARS
from swipeworks.jobs import loading, lookups, workflow
from swipeworks.session import build_session
from swipeworks.sources.csv_exports import list_export_paths, read_export_lines
from swipeworks.sources.json_lines import JSON_OPTIONS
from swipeworks.sources.warehouse import Warehouse

_PREVIEW_ROWS = 10


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("swipeworks").setLevel(logging.INFO)
    try:
        return options.command(spark or build_session(), options)
    except (FileNotFoundError, ValueError) as error:
        logging.getLogger(__name__).error("%s", error)
        return 2


def _run(spark: SparkSession, options: argparse.Namespace) -> int:
    requests = None
    if options.requests:
        requests = spark.read.schema(schemas.REPORT_REQUESTS).parquet(options.requests)
    params = workflow.QueryParams(
        options.poi, options.month, options.day, options.poi_pair, requests
    )
    warehouse = workflow.run_steps(
        spark,
        options.warehouse,
        options.steps,
        lines=_read_lines(spark, options) if "load" in options.steps else None,
        questions=params,
        years=options.years,
        mini=options.mini,
    )
    for step in workflow.QUERY_STEPS:
        if step in options.steps:
            _print_preview(step, warehouse.answers[step].read())
    return 0


def _load_strict(spark: SparkSession, options: argparse.Namespace) -> int:
    lines = _read_lines(spark, options)
    if options.mini:
        lines = loading.limit_lines_per_year(lines, options.years)
    report = loading.load_years_strict(
        lines, _get_warehouse(spark, options), options.years
    )
    report.orderBy("source_year").show(len(options.years))
    return 0 if report.filter("status = 'refused'").isEmpty() else 1


def _manage_lookup(spark: SparkSession, options: argparse.Namespace) -> int:
    warehouse = _get_warehouse(spark, options)
    match options.action, options.lookup:
        case "create", "days":
            lookups.index_days(warehouse, options.years)
        case "create", "cards":
            lookups.index_cards(warehouse, options.pois)
        case "drop", "days":
            lookups.drop_poi_day_lookup(warehouse, options.years)
        case "drop", "cards":
            lookups.drop_poi_card_lookup(warehouse)
    return 0


def _run_plan(spark: SparkSession, options: argparse.Namespace) -> int:
    try:
        plan = resolve_name(f"swipeworks.plans.{options.plan}")
    except (AttributeError, ImportError) as error:
        raise ValueError(f"there is no query {options.plan}") from error
    plan(spark, options.data).write.parquet(options.output)
    return 0


def _list_unused(spark: SparkSession, options: argparse.Namespace) -> int:
    for table in _get_warehouse(spark, options).tables():
        for folder in table.unused_folders():
            print(folder)
    return 0


def _get_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, "mini" if options.mini else "full")


def _read_lines(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.exports is None:
        raise ValueError("loading needs --exports")
    # Loading a year with no input clears its partition, so fail fast in case the path is mistyped.
    if missing := sorted(
        set(options.years) - list_export_paths(spark, options.exports).keys()
    ):
        raise FileNotFoundError(
            f"{options.exports} has no file for {missing}; see --years"
        )
    return read_export_lines(spark, options.exports, options.years)


def _print_preview(title: str, df: DataFrame) -> None:
    print(f"{title}: {df.count()} rows")
    preview = df.orderBy(*df.columns[:2]).limit(_PREVIEW_ROWS)
    for (line,) in preview.select(to_json(struct("*"), JSON_OPTIONS)).collect():
        print(line)


def _parse_month(text: str) -> tuple[int, int]:
    month_start = date.fromisoformat(f"{text}-01")
    return month_start.year, month_start.month


def _build_parser() -> argparse.ArgumentParser:
    base_parser = argparse.ArgumentParser(add_help=False)
    base_parser.add_argument(
        "--warehouse", required=True, help="root folder of the stored tables"
    )
    base_parser.add_argument(
        "--mini", action="store_true", help="work on the small trial dataset"
    )

    load_parser = argparse.ArgumentParser(add_help=False, parents=[base_parser])
    load_parser.add_argument(
        "--exports", help="folder of yearly CSV files, such as swipes_2016.csv"
    )
    load_parser.add_argument(
        "--years", type=int, nargs="+", default=YEARS, metavar="YEAR"
    )

    parser = argparse.ArgumentParser(
        prog="swipeworks", description="Visitor-card analytics."
    )
    commands = parser.add_subparsers(required=True)

    run = commands.add_parser(
        "run", parents=[load_parser], help="build tables and answer questions"
    )
    run.add_argument(
        "steps", nargs="+", choices=workflow.STEPS, help="always run in this order"
    )
    run.add_argument("--poi", help="the POI for the step daily")
    run.add_argument(
        "--month",
        type=_parse_month,
        metavar="YYYY-MM",
        help="the month for the step daily",
    )
    run.add_argument(
        "--day", type=date.fromisoformat, help="the day for the least-visited steps"
    )
    run.add_argument(
        "--poi-pair", nargs=2, metavar="POI", help="the two POIs for the step both"
    )
    run.add_argument(
        "--requests", help="Parquet table of questions for the step requests"
    )
    run.set_defaults(command=_run)

    strict = commands.add_parser(
        "load-strictly",
        parents=[load_parser],
        help="load faultless files only; fail if any is refused",
    )
    strict.set_defaults(command=_load_strict)

    lookup = commands.add_parser(
        "lookup", parents=[base_parser], help="create or drop a lookup table"
    )
    lookup.add_argument("action", choices=["create", "drop"])
    lookup.add_argument("lookup", choices=["days", "cards"])
    lookup.add_argument(
        "--pois", nargs="+", metavar="POI", help="limit the card lookup to these"
    )
    lookup.add_argument(
        "--years", type=int, nargs="+", help="only these years of the day lookup"
    )
    lookup.set_defaults(command=_manage_lookup)

    query = commands.add_parser(
        "query", help="run a ready-made query on Parquet extracts"
    )
    query.add_argument("plan", help="such as traffic.peak_hour_load")
    query.add_argument("--data", required=True, help="folder of the extracts")
    query.add_argument(
        "--output", required=True, help="new folder for the result, as Parquet"
    )
    query.set_defaults(command=_run_plan)

    unused = commands.add_parser(
        "unused", parents=[base_parser], help="list folders no longer in use"
    )
    unused.set_defaults(command=_list_unused)
    return parser
