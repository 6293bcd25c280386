"""Run a corpus query: ``python -m tillwise.llm <query> --input DIR [--output DIR]``."""

import argparse
import inspect
from collections.abc import Sequence

from tillwise.llm import queries
from tillwise.session import get_spark

# Every function defined in the queries module that takes an ``input_dir`` parameter.
COMMANDS = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
    and "input_dir" in inspect.signature(function).parameters
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query and show its first rows, or write the full result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="tillwise.llm", description="Corpus queries on Spark."
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="query")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(name, help=function.__doc__)
        subparser.add_argument(
            "--input", required=True, help="folder that holds documents.parquet"
        )
        subparser.add_argument("--output", help="new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    result_df = COMMANDS[args.query](get_spark(), args.input)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
