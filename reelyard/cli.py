"""Command-line interface for schedulers: one subcommand per job, each safe to rerun."""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelyard import commands
from reelyard.lake import Lake, NotStoredError
from reelyard.operators.genre_ratings import COMEDY, SCI_FI
from reelyard.plans.build import GENRE_TABLE
from reelyard.plans.landing import PART_BYTES
from reelyard.plans.run_all import STEPS
from reelyard.session import scratch_space
from reelyard.sources.layouts import SOURCE_FOLDERS

BUILD_DATABASE = "films"
EXTRACT_DATABASE = "film_extracts"

_EVERY_HELP = (
    'keep watching at this interval, such as "1 minute"; default: catch up and exit'
)


class _CommandRegistry:
    def __init__(self):
        self.parser = ArgumentParser(prog="reelyard", description=__doc__)
        self._commands = self.parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        self, name: str, job: Callable[[Lake, Namespace], object], **defaults: str
    ) -> ArgumentParser:
        """Register a subcommand with the common options, plus one option per entry in ``defaults``."""
        subparser = self._commands.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--lake", required=True, help="root folder of the lake, as a path or URI"
        )
        for option, default in {"database": BUILD_DATABASE, **defaults}.items():
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                default=default,
                help="default: %(default)s",
            )
        return subparser


def _add_workflow_commands(cli: _CommandRegistry) -> None:
    build = cli.add("build", commands.build_table, genre=SCI_FI, table=GENRE_TABLE)
    build.add_argument(
        "--replace",
        action="store_true",
        help="compute the table anew even if it is stored",
    )

    for name, job in (
        ("export", commands.export_files),
        ("verify", commands.verify_export),
    ):
        cli.add(name, job, table=GENRE_TABLE).add_argument(
            "--format", choices=commands.EXPORT_FORMATS, default="text"
        )

    extract = cli.add(
        "extract",
        commands.extract_genre,
        database=EXTRACT_DATABASE,
        genre=COMEDY,
        table="comedy",
    )
    extract.add_argument(
        "--keep-year", action="store_true", help="leave (YYYY) on the titles"
    )
    extract.add_argument("--folder", help="folder of the file; default: the genre")

    requests = cli.add(
        "extract-requests", commands.extract_requests, database=EXTRACT_DATABASE
    )
    requests.add_argument("requests", help="Parquet table of (table_name, genre)")

    extract_defaults = {
        "extract_database": EXTRACT_DATABASE,
        "extract_genre": COMEDY,
        "extract_table": "comedy",
    }
    run_all = cli.add(
        "run-all", commands.run_all, genre=SCI_FI, table=GENRE_TABLE, **extract_defaults
    )
    run_all.add_argument("--stop-after", choices=STEPS, default=STEPS[-1])

    cli.add("sql", commands.run_statement, results="results").add_argument("statement")


def _add_raw_folder_commands(cli: _CommandRegistry) -> None:
    unpack = cli.add("unpack", commands.unpack_files)
    unpack.add_argument("archive", help="Parquet table of (line_id, file_name, line)")
    unpack.add_argument("folder", choices=SOURCE_FOLDERS)
    unpack.add_argument(
        "--part-bytes",
        type=int,
        default=PART_BYTES,
        help="longer files are restored in parts",
    )

    cli.add("land", commands.land_ratings).add_argument(
        "ratings", help="Parquet table of typed ratings"
    )
    cli.add("ingest", commands.ingest_files).add_argument(
        "folder", choices=["movies", "ratings"]
    )
    cli.add("load", commands.load_files, table="loaded_ratings")
    cli.add(
        "watch", commands.watch_files, genre=SCI_FI, table="scifi_live"
    ).add_argument("--every", help=_EVERY_HELP)


def _add_data_folder_commands(cli: _CommandRegistry) -> None:
    merge = cli.add("merge", commands.merge_delivery)
    merge.add_argument("into", choices=["movies", "ratings"])
    refresh = cli.add(
        "refresh", commands.refresh_table, genre=SCI_FI, table="scifi_fed"
    )

    follow = cli.add(
        "follow", commands.follow_feeds, genre=SCI_FI, genre_table="scifi_streamed"
    )
    follow.add_argument("stream", choices=commands.STREAMS)
    follow.add_argument("--every", help=_EVERY_HELP)

    train = cli.add("train", commands.train_model, genre=SCI_FI)
    train.add_argument("model", choices=commands.MODELS)
    retrain = cli.add("retrain", commands.retrain_model)

    query = cli.add("query", commands.run_query)
    queries = commands.discover_queries()
    query.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    query.formatter_class = RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {function.__doc__}" for name, function in queries.items()
    )

    for command in (merge, refresh, retrain):
        command.add_argument("delivery", help="Parquet table of feed messages")
    for command in (merge, refresh, follow, train, retrain, query):
        command.add_argument(
            "--data",
            required=True,
            help="data folder with movies.parquet, ratings.parquet and so on",
        )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand. Return exit code 2 for invalid arguments or inputs; other errors propagate."""
    cli = _CommandRegistry()
    _add_workflow_commands(cli)
    _add_raw_folder_commands(cli)
    _add_data_folder_commands(cli)
    options = cli.parser.parse_args(argv)

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("reelyard").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("reelyard").getOrCreate()
    try:
        with scratch_space(spark):
            _print_result(
                options.job(Lake(spark, options.lake, options.database), options)
            )
    except (ValueError, NotStoredError, FileNotFoundError) as error:
        print(f"reelyard: {error}", file=sys.stderr)
        return 2
    return 0


def _print_result(result: object) -> None:
    if isinstance(result, DataFrame):
        result.show(truncate=60)
    else:
        print(result)
