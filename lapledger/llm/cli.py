"""Command-line interface for corpus queries: `python -m lapledger.llm --help`."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lapledger.llm import queries
from lapledger.session import build_session

QUERIES = {
    name: member
    for name, member in inspect.getmembers(queries, inspect.isfunction)
    if member.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser("lapledger.llm", description=queries.__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives one"
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="query")
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(query).splitlines()[0]
        )
        subparser.add_argument("data", help="the folder that holds the corpus tables")
        subparser.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("lapledger").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    QUERIES[args.query](spark, args.data).write.parquet(args.output)
