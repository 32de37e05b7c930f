"""Run one corpus query on a warehouse folder, and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tierwise.cli.main import iter_public_functions
from tierwise.llm import queries
from tierwise.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected query."""
    parser = argparse.ArgumentParser(prog="python -m tierwise.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in iter_public_functions(queries):
        name = query.__name__.replace("_", "-")
        summary = query.__doc__
        subparser = subparsers.add_parser(
            name, help=summary.replace("%", "%%"), description=summary
        )
        subparser.add_argument(
            "warehouse", help="the folder that holds each table as <name>.parquet"
        )
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.query(spark, args.warehouse).write.parquet(args.output)


if __name__ == "__main__":
    main()
