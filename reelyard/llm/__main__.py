"""Run one of the training-data queries on a corpus folder and write its result as Parquet."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reelyard.llm import queries
from reelyard.session import scratch_space


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="reelyard.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.set_defaults(query=query)
            subparser.add_argument(
                "--data", required=True, help="folder with documents.parquet and so on"
            )
            subparser.add_argument(
                "--out",
                required=True,
                help="folder for the result, which must not exist",
            )
    options = parser.parse_args(argv)

    spark = SparkSession.builder.appName("reelyard").getOrCreate()
    with scratch_space(spark):
        options.query(spark, options.data).write.parquet(options.out)


if __name__ == "__main__":
    main()
