"""Run a job or a report: ``python -m tillwise <command> --input DIR [--output DIR]``."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from tillwise.operators.slices import select_slice
from tillwise.plans import (
    cross_validation,
    data_quality,
    demand_models,
    features,
    forecasts,
    loading,
    publishing,
    reordering,
    replenishment_runs,
    report_validation,
    sales_dashboards,
    sales_reports,
    segmentation,
    stock_planning,
    warehouse,
)
from tillwise.plans.job import Job
from tillwise.session import get_spark
from tillwise.sources.formats import FORMATS
from tillwise.sources.tables import SINGLE_LINE_CSV
from tillwise.streaming import alerts, sales

_MODULES = (
    loading,
    data_quality,
    warehouse,
    publishing,
    sales_reports,
    sales_dashboards,
    features,
    segmentation,
    demand_models,
    cross_validation,
    forecasts,
    reordering,
    stock_planning,
    replenishment_runs,
    report_validation,
    sales,
    alerts,
)

# Register every public function defined in _MODULES whose first parameters are (spark, input_dir).
COMMANDS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
}


def _options(function: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _is_job(function: Callable) -> bool:
    return "output_dir" in inspect.signature(function).parameters


def _add_option(parser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    """Add a CLI flag for a keyword-only parameter, inferring its type from the annotation."""
    flag = f"--{option.name.replace('_', '-')}"
    arg_type = option.annotation
    if arg_type is bool:
        parser.add_argument(flag, action="store_true")
        return
    is_multi_value = get_origin(arg_type) is tuple
    if is_multi_value or isinstance(arg_type, UnionType):
        arg_type = get_args(arg_type)[0]
    required = option.default is option.empty
    parser.add_argument(
        flag,
        type=date.fromisoformat if arg_type is date else arg_type,
        nargs="+" if is_multi_value else None,
        required=required,
        default=option.default,
        help=None if required else "default: %(default)s",
    )


def _filter(text: str) -> tuple[str, str]:
    column, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected COLUMN=VALUE")
    return column, value


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job or report."""
    parser = argparse.ArgumentParser(
        prog="tillwise", description="Retail analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in COMMANDS.items():
        doc = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "--input", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=_is_job(function), help="folder to publish in"
        )
        subparser.add_argument(
            "--where",
            action="append",
            default=[],
            type=_filter,
            metavar="COLUMN=VALUE",
            help="show or export only the result rows with this value",
        )
        subparser.add_argument(
            "--export", choices=FORMATS, help="publish the result in OUTPUT/exports"
        )
        subparser.add_argument(
            "--single-line-csv",
            action="store_true",
            help="no record of the input CSV files spans lines, so tasks may share a file",
        )
        for option in _options(function):
            _add_option(subparser, option)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Print an error and return 1 on a validation failure or output conflict."""
    parser = build_parser()
    args = parser.parse_args(argv)
    function = COMMANDS[args.command]
    if args.export and not args.output:
        parser.error("--export needs --output")
    options = {option.name: getattr(args, option.name) for option in _options(function)}
    export_format = args.export
    if _is_job(function):
        options["output_dir"] = args.output
    elif args.output:
        export_format = export_format or "parquet"

    spark = get_spark(
        settings={SINGLE_LINE_CSV: "true"} if args.single_line_csv else None
    )
    try:
        result_df = select_slice(
            function(spark, args.input, **options), **dict(args.where)
        )
        if export_format:
            job = Job(spark, args.input, f"{args.output}/exports")
            job.save(args.command, result_df, export_format)
            print(*job.dataset(args.command).latest().paths(args.command))
        else:
            result_df.show(truncate=60)
    except (ValueError, FileExistsError) as error:
        print(f"{args.command}: {error}", file=sys.stderr)
        return 1
    return 0
