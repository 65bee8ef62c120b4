"""CLI command handlers. Each handler's docstring is used as its help text, and its return value is printed."""

from __future__ import annotations

import importlib
import inspect
from argparse import Namespace
from collections.abc import Callable
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelyard.lake import Lake
from reelyard.models import film_models, rating_model
from reelyard.models.retraining import ModelRetrainer
from reelyard.models.segments import segment_users
from reelyard.paths import LakePath
from reelyard.plans import build, export, extract, ingest, landing
from reelyard.plans.refresh import GenreRefresh
from reelyard.plans.reopen import reopen_lakes
from reelyard.plans.run_all import AllFlows
from reelyard.plans.source_tables import BUILD_SOURCES, MOVIES_TABLE
from reelyard.plans.upserts import CurrentRatings, MovieCatalog
from reelyard.sinks.exports import export_table, save_result
from reelyard.sinks.formats import COMMA_TEXT, JSON_LINES, PARQUET
from reelyard.sources.datasets import load, load_stream
from reelyard.streaming import rating_feed
from reelyard.streaming.genre_tables import LiveGenreTable, follow_rating_files
from reelyard.streaming.tagged_ratings import pair_tags_with_ratings

EXPORT_FORMATS = {"text": COMMA_TEXT, "json": JSON_LINES}
MODELS = ("ratings", "ratings-tuned", "film-average", "film-genre", "segments")
STREAMS = ("landed", "latest", "sessions", "activity", "tagged", "genre")

_QUERY_PACKAGES = ("operators", "plans", "reports", "streaming", "models")


def unpack_files(lake: Lake, options: Namespace) -> LakePath:
    """Unpack the files in a line archive into a raw folder."""
    return landing.unpack_archive(
        lake,
        lake.spark.read.parquet(options.archive),
        options.folder,
        options.part_bytes,
    )


def land_ratings(lake: Lake, options: Namespace) -> LakePath:
    """Overwrite both rating folders with the rows of a typed ratings table."""
    landing.land_ratings(lake, lake.spark.read.parquet(options.ratings))
    return lake.root


def build_table(lake: Lake, options: Namespace) -> DataFrame:
    """Register the raw folders as tables and store a genre's average ratings."""
    return build.build(lake, options.genre, options.table, options.replace)


def export_files(lake: Lake, options: Namespace) -> LakePath:
    """Export a stored genre table and publish it as a single file."""
    return export.export(lake, options.table, EXPORT_FORMATS[options.format]).file


def verify_export(lake: Lake, options: Namespace) -> DataFrame:
    """Compare the export and the published file with the stored genre table and count mismatched rows."""
    return export.verify(lake, options.table, EXPORT_FORMATS[options.format])


def extract_genre(lake: Lake, options: Namespace) -> DataFrame:
    """Write a genre's average ratings to a sorted TSV file."""
    return extract.extract(
        lake, options.genre, options.table, options.keep_year, options.folder
    )


def extract_requests(lake: Lake, options: Namespace) -> str:
    """Write an extract for each valid request in a requests table."""
    tables, rejected = extract.extract_requests(
        lake, lake.spark.read.parquet(options.requests)
    )
    return f"extracted: {sorted(tables)}; refused: {sorted(rejected)}"


def run_all(lake: Lake, options: Namespace) -> DataFrame:
    """Run build, export and extract in order, and report the size of every output."""
    spec = extract.ExtractSpec(options.extract_genre, options.extract_table)
    flows = AllFlows(
        lake,
        lake.with_database(options.extract_database),
        options.genre,
        options.table,
        spec,
    )
    return flows.run(options.stop_after)


def ingest_files(lake: Lake, options: Namespace) -> DataFrame:
    """Validate and ingest new files into a typed table, quarantining invalid lines."""
    job = ingest.ingest_movies if options.folder == "movies" else ingest.ingest_ratings
    return job(lake).lines.groupBy("status").count()


def load_files(lake: Lake, options: Namespace) -> DataFrame:
    """Incrementally append new rating files to a stored table."""
    return ingest.load_rating_files(lake, options.table)


def watch_files(lake: Lake, options: Namespace) -> DataFrame:
    """Stream new rating files into a genre table and republish its file."""
    return follow_rating_files(lake, options.genre, options.table, options.every)


def merge_delivery(lake: Lake, options: Namespace) -> DataFrame:
    """Merge a batch of feed messages into the movie catalog or the current ratings table."""
    table = MovieCatalog(lake) if options.into == "movies" else CurrentRatings(lake)
    table.seed(load(lake.spark, options.data, options.into))
    table.apply(lake.spark.read.parquet(options.delivery))
    return table.read()


def refresh_table(lake: Lake, options: Namespace) -> LakePath:
    """Apply a batch from the rating feed to a genre table and republish its JSON file."""
    refresh = GenreRefresh(
        lake, load(lake.spark, options.data, "movies"), options.genre, options.table
    )
    refresh.seed(load(lake.spark, options.data, "ratings"))
    return refresh.apply(lake.spark.read.parquet(options.delivery))


def follow_feeds(lake: Lake, options: Namespace) -> DataFrame:
    """Keep a table up to date by streaming the feeds in a data folder."""
    batch = partial(load, lake.spark, options.data)
    stream = partial(load_stream, lake.spark, options.data)
    match options.stream:
        case "landed":
            return rating_feed.land_updates(
                lake, stream("rating_updates"), every=options.every
            )
        case "latest":
            return rating_feed.latest_ratings(
                lake, stream("rating_updates"), every=options.every
            )
        case "sessions":
            return rating_feed.rating_sessions(
                lake, stream("rating_updates"), every=options.every
            )
        case "activity":
            feed = stream("rating_updates")
            movies = batch("movies")
            return rating_feed.daily_genre_activity(
                lake, feed, movies, every=options.every
            )
        case "tagged":
            return pair_tags_with_ratings(
                lake, stream("movie_tags"), stream("ratings"), every=options.every
            )
    table = LiveGenreTable(lake, options.genre, options.genre_table)
    table.seed(batch("movies"), batch("ratings"))
    return table.follow(
        stream("rating_updates"), stream("movie_updates"), options.every
    )


def train_model(lake: Lake, options: Namespace) -> DataFrame:
    """Train a model on a data folder and save it to the lake."""
    load_table = partial(load, lake.spark, options.data)
    match options.model:
        case "ratings":
            return rating_model.train(lake, load_table("ratings"))
        case "ratings-tuned":
            return rating_model.tune(lake, load_table("ratings"))
        case "film-average":
            return film_models.predict_averages(
                lake, load_table("movies"), load_table("ratings")
            )
        case "film-genre":
            return film_models.predict_genre(
                lake, load_table("movies"), load_table("movie_tags"), options.genre
            )
    return segment_users(lake, load_table("movies"), load_table("ratings"))


def retrain_model(lake: Lake, options: Namespace) -> DataFrame:
    """Retrain the rating model on a batch from the rating feed and keep the better model."""
    retrainer = ModelRetrainer(lake)
    retrainer.seed(load(lake.spark, options.data, "ratings"))
    retrainer.apply(lake.spark.read.parquet(options.delivery))
    return retrainer.decisions()


def run_query(lake: Lake, options: Namespace) -> DataFrame:
    """Run a named query on a data folder and export its result to the lake as Parquet."""
    return export_table(
        lake,
        discover_queries()[options.name](lake.spark, options.data),
        options.name,
        PARQUET,
    )


def run_statement(lake: Lake, options: Namespace) -> LakePath:
    """Run a SQL statement on any lake tables, referenced as DATABASE.TABLE, and save the result as CSV."""
    reopen_lakes(lake.spark, str(lake.root))
    if not lake.has_table(MOVIES_TABLE):
        with suppress(FileNotFoundError):
            BUILD_SOURCES.register(lake)
    folder, _ = save_result(lake, options.statement, options.results)
    return folder


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in each query package's ``queries`` module, keyed by name."""
    modules = [
        importlib.import_module(f"reelyard.{package}.queries")
        for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.getmodule(function) is module and not name.startswith("_")
    }
