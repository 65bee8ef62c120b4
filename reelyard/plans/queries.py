"""End-to-end queries that each run a flow on a data folder in a scratch lake and return its output."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from reelyard.functions.fields import cast_field_sql
from reelyard.functions.text import relative_path
from reelyard.lake import Lake
from reelyard.operators.genre_ratings import (
    COMEDY,
    SCI_FI,
    genre_ratings,
    genre_sort_order,
)
from reelyard.operators.ranking import global_rank
from reelyard.paths import LakePath
from reelyard.plans.build import GENRE_TABLE, build, build_all_genres
from reelyard.plans.export import EXPORT_TABLE, export, get_published_path, verify
from reelyard.plans.extract import (
    ExtractSpec,
    extract,
    write_extracts,
    extract_requests,
)
from reelyard.plans.ingest import ingest_movies, ingest_ratings, load_rating_files
from reelyard.plans.landing import original_file_name, land_ratings
from reelyard.plans.lineage import get_genre_lineage
from reelyard.plans.refresh import GenreRefresh
from reelyard.plans.reopen import reopen_lakes
from reelyard.plans.replay import (
    ARCHIVES,
    deliver_files,
    split_feed_by_time,
    get_delivery_filters,
    create_lake_from_archives,
)
from reelyard.plans.run_all import AllFlows
from reelyard.plans.source_tables import (
    BUILD_SOURCES,
    MOVIES_TABLE,
    RATINGS_TABLE,
    VARCHAR_SOURCES,
)
from reelyard.plans.upserts import CurrentRatings, MovieCatalog
from reelyard.session import materialize
from reelyard.sinks.exports import save_result
from reelyard.sinks.formats import COMMA_TEXT, JSON_LINES
from reelyard.sinks.tables import SnapshotTable
from reelyard.sources import layouts
from reelyard.sources.datasets import MOVIE_SCHEMA, load, load_all
from reelyard.sources.delimited import TextLayout, parse_lines, read_delimited
from reelyard.sources.layouts import MOVIES_FOLDER, RATINGS_ALT_FOLDER, RATINGS_FOLDER
from reelyard.sources.lines import peek_lines, read_lines_with_position
from reelyard.sources.text_tables import register_text_table


def _union_with_label(
    label_column: str, dfs: Mapping[str | int, DataFrame]
) -> DataFrame:
    """Union ``dfs``, adding each DataFrame's key as a leading ``label_column``."""
    return reduce(
        DataFrame.union,
        (df.select(lit(key).alias(label_column), "*") for key, df in dfs.items()),
    )


def _sum_by(df: DataFrame, group_by: Sequence[Column], *metrics: str) -> DataFrame:
    return df.groupBy(*group_by).agg(
        *(F.sum(metric).alias(metric) for metric in metrics)
    )


def _original_relative_path(folder: LakePath) -> Column:
    return original_file_name(relative_path("file", str(folder))).alias("relative_path")


def _scan(
    spark: SparkSession, data_dir: str, folder: str, table: str, layout: TextLayout
) -> DataFrame:
    lake = create_lake_from_archives(spark, data_dir, folder)
    register_text_table(lake, table, lake.path(folder), layout)
    return lake.table(table)


def scan_movies_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the movie folder as a table with its declared schema, skipping headers."""
    return _scan(spark, data_dir, MOVIES_FOLDER, MOVIES_TABLE, layouts.MOVIES)


def scan_ratings_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rating folder as a table with integer columns, skipping headers."""
    return _scan(spark, data_dir, RATINGS_FOLDER, RATINGS_TABLE, layouts.RATINGS)


def scan_ratings_alt_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the alternate rating folder as a table with a timestamp column, without skipping headers."""
    return _scan(
        spark, data_dir, RATINGS_ALT_FOLDER, RATINGS_TABLE, layouts.RATINGS_ALT
    )


def rating_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and null ratings per file in both rating folders, to identify bad source files."""
    folder_layouts = {
        RATINGS_FOLDER: layouts.RATINGS,
        RATINGS_ALT_FOLDER: layouts.RATINGS_ALT,
    }
    lake = create_lake_from_archives(spark, data_dir, *folder_layouts)
    ratings, alt_ratings = (
        read_delimited(spark, lake.path(folder), layout, with_file=True).select(
            "file", "rating"
        )
        for folder, layout in folder_layouts.items()
    )
    counts = [
        count("*").alias("row_count"),
        count_if(col("rating").isNull()).alias("null_ratings"),
    ]
    part_counts = ratings.union(alt_ratings).groupBy("file").agg(*counts)
    return _sum_by(
        part_counts, [_original_relative_path(lake.root)], "row_count", "null_ratings"
    )


def locate_table_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source file of an arbitrary row in the rating table, relative to the table's folder."""
    folder = create_lake_from_archives(spark, data_dir, RATINGS_FOLDER).path(
        RATINGS_FOLDER
    )
    return peek_lines(spark, folder, layouts.RATINGS.header).select(
        _original_relative_path(folder)
    )


def trace_genre_sources(
    spark: SparkSession, data_dir: str, genre: str = SCI_FI
) -> DataFrame:
    """Return the source movie and rating files for each title in a genre, with rating totals per file pair."""
    lake = create_lake_from_archives(spark, data_dir, MOVIES_FOLDER, RATINGS_FOLDER)
    BUILD_SOURCES.register(lake)
    return get_genre_lineage(lake, genre)


def genre_ratings_varchar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Comedy ratings, newest titles first, from source tables with text columns limited to 100 characters."""
    lake = create_lake_from_archives(spark, data_dir, MOVIES_FOLDER, RATINGS_ALT_FOLDER)
    VARCHAR_SOURCES.register(lake)
    return genre_ratings(*VARCHAR_SOURCES.read(lake), COMEDY).orderBy(
        genre_sort_order()
    )


def build_genre_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Sci-Fi table from the raw folders and return it."""
    return build(
        create_lake_from_archives(spark, data_dir, MOVIES_FOLDER, RATINGS_FOLDER)
    )


def rebuild_genre_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun the Sci-Fi build after new files arrive and return the table without and with ``replace``."""
    lake, (first_filter, second_filter) = Lake.scratch(spark), get_delivery_filters()
    deliver_files(
        lake, data_dir, {MOVIES_FOLDER: lit(True), RATINGS_FOLDER: first_filter}
    )
    build(lake)
    deliver_files(lake, data_dir, {RATINGS_FOLDER: second_filter})
    return _union_with_label(
        "stage", {"kept": build(lake), "replaced": build(lake, replace=True)}
    )


def build_all_genre_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the table of average ratings for all genres."""
    return build_all_genres(
        Lake.scratch(spark), *load_all(spark, data_dir, "movies", "ratings")
    )


def export_genre_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the genre table as gzipped comma-delimited text and return the published rows."""
    lake = create_lake_from_archives(spark, data_dir, MOVIES_FOLDER, RATINGS_FOLDER)
    build(lake)
    return export(lake).published


def export_genre_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a genre table built from the typed tables as gzipped JSON Lines and return the published rows."""
    lake = Lake.scratch(spark)
    SnapshotTable(lake, GENRE_TABLE).replace(
        genre_ratings(*load_all(spark, data_dir, "movies", "ratings"), SCI_FI)
    )
    return export(lake, file_format=JSON_LINES).published


def reexport_genre_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a Comedy export with Horror and return the rows of the export table and the published file."""
    lake = create_lake_from_archives(spark, data_dir, MOVIES_FOLDER, RATINGS_FOLDER)
    for genre in (COMEDY, "Horror"):
        build(lake, genre, genre.lower())
        result = export(
            lake, genre.lower(), publish_as=get_published_path("featured", COMMA_TEXT)
        )
    return _union_with_label(
        "source", {"table": result.table, "file": result.published}
    )


def audit_stale_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a stale export with a Sci-Fi table that was rebuilt after new files arrived."""
    lake, (first_filter, second_filter) = Lake.scratch(spark), get_delivery_filters()
    deliver_files(
        lake, data_dir, {MOVIES_FOLDER: lit(True), RATINGS_FOLDER: first_filter}
    )
    build(lake)
    export(lake)
    deliver_files(lake, data_dir, {RATINGS_FOLDER: second_filter})
    build(lake, replace=True)
    return verify(lake)


def extract_genre_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Comedy extract and return it as a typed table."""
    return extract(
        create_lake_from_archives(spark, data_dir, MOVIES_FOLDER, RATINGS_ALT_FOLDER),
        COMEDY,
        "comedy",
    )


def extract_genre_full_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered lines of a Comedy extract whose titles include the year."""
    lake = create_lake_from_archives(spark, data_dir, MOVIES_FOLDER, RATINGS_ALT_FOLDER)
    spec = ExtractSpec(COMEDY, COMEDY)
    write_extracts(lake, [spec], keep_year=True)
    lines = global_rank(
        read_lines_with_position(spark, spec.file(lake)).drop("file"),
        ["position"],
        "line_no",
    )
    layout = TextLayout(
        {"title": "string", "year": "string", "avrating": "double"}, separator="\t"
    )
    return parse_lines(lines, layout, keep=["line_no"]).select(
        "line_no", *layout.columns
    )


def reextract_genre_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Action extract before and after new rating files arrive and return both results."""
    lake, (first_filter, second_filter) = Lake.scratch(spark), get_delivery_filters()
    deliver_files(
        lake, data_dir, {MOVIES_FOLDER: lit(True), RATINGS_ALT_FOLDER: first_filter}
    )
    first_extract = materialize(extract(lake, "Action", "action"))
    deliver_files(lake, data_dir, {RATINGS_ALT_FOLDER: second_filter})
    return _union_with_label(
        "run_no", {1: first_extract, 2: extract(lake, "Action", "action")}
    )


def extract_requested_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the extract tables of all accepted genre requests. Rejected requests are logged with a reason."""
    lake = create_lake_from_archives(spark, data_dir, MOVIES_FOLDER, RATINGS_ALT_FOLDER)
    tables, _ = extract_requests(lake, load(spark, data_dir, "genre_requests"))
    if not tables:
        return spark.createDataFrame(
            [], "table_name string, title string, year int, rating int"
        )
    return _union_with_label("table_name", tables)


def run_all_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all flows, stopping after the build flow and then resuming, and return each output's row count."""
    lake = create_lake_from_archives(spark, data_dir, *ARCHIVES)
    flows = AllFlows(lake, lake.with_database(f"{lake.database}_extracts"))
    flows.run(stop_after="build")
    return flows.run()


def query_reopened_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reopen a lake and return the title count and mean rating per year for its genre, export and extract tables."""
    main_lake = create_lake_from_archives(spark, data_dir, *ARCHIVES)
    extract_lake = main_lake.with_database(f"{main_lake.database}_extracts")
    AllFlows(main_lake, extract_lake).run()
    main_lake.close()
    extract_lake.close()

    reopen_lakes(spark, str(main_lake.root))
    year = cast_field_sql("year", "int")
    tables = [
        (main_lake, GENRE_TABLE, year, "avrating"),
        (main_lake, EXPORT_TABLE, year, "avrating"),
    ]
    summary_queries = [
        f"""SELECT '{name}' AS table_name, {year} AS release_year, count(*) AS title_count, avg({rating}) AS mean_rating
            FROM {lake.qualified(name)} GROUP BY release_year"""
        for lake, name, year, rating in [
            *tables,
            (extract_lake, "comedy", "year", "rating"),
        ]
    ]
    return spark.sql(" UNION ALL ".join(summary_queries))


def save_query_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the movie catalog for Comedy rows, save the result as CSV and read it back."""
    lake = Lake.scratch(spark)
    lake.create_table(
        MOVIES_TABLE,
        MOVIE_SCHEMA,
        "parquet",
        LakePath(spark, data_dir) / "movies.parquet",
    )
    query = (
        f"SELECT * FROM {lake.qualified(MOVIES_TABLE)} WHERE genres RLIKE '{COMEDY}'"
    )
    _, records = save_result(lake, query, "results")
    return records


def land_rating_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the typed rating table in both rating folders and read back their data rows."""
    lake = Lake.scratch(spark)
    land_ratings(lake, load(spark, data_dir, "ratings"))
    columns = {
        "user_id": "bigint",
        "movie_id": "bigint",
        "rating": "double",
        "time_text": "string",
    }
    layout = TextLayout(columns, header=True)
    folders = (RATINGS_FOLDER, RATINGS_ALT_FOLDER)
    return _union_with_label(
        "folder",
        {
            folder: read_delimited(spark, lake.path(folder), layout)
            for folder in folders
        },
    )


def ingest_movie_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the movie files and return every line: typed fields if accepted, raw text and reason if quarantined."""
    lines = ingest_movies(
        create_lake_from_archives(spark, data_dir, MOVIES_FOLDER)
    ).lines
    file_name = original_file_name("file_name").alias("file_name")
    return lines.select(file_name, "status", "movie_id", "title", "genres", "raw_line")


def ingest_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the rating files and summarize accepted lines by year and quarantined lines by reason."""
    lines = ingest_ratings(
        create_lake_from_archives(spark, data_dir, RATINGS_FOLDER)
    ).lines
    aggregates = [count("*").alias("line_count"), F.sum("rating").alias("rating_sum")]
    return lines.groupBy("status", "rating_year").agg(*aggregates)


def load_new_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file audit rows after two incremental loads and a third run that finds no new files."""
    lake = Lake.scratch(spark)
    for file_filter in get_delivery_filters():
        deliver_files(lake, data_dir, {RATINGS_FOLDER: file_filter})
        load_rating_files(lake)
    group_by = [
        original_file_name("file_name").alias("file_name"),
        col("run_no").alias("load_no"),
    ]
    return _sum_by(load_rating_files(lake), group_by, "row_count", "rating_sum")


def refresh_genre_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Sci-Fi table after applying the rating feed in two batches."""
    movies, ratings, feed = load_all(
        spark, data_dir, "movies", "ratings", "rating_updates"
    )
    refresh = GenreRefresh(Lake.scratch(spark), movies)
    refresh.seed(ratings)
    for batch in split_feed_by_time(feed):
        refresh.apply(batch)
    return refresh.table.read()


def upsert_movie_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie catalog after upserting the movie feed in two batches."""
    return _replay(
        MovieCatalog(Lake.scratch(spark)),
        *load_all(spark, data_dir, "movies", "movie_updates"),
    )


def upsert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating per user and movie after upserting the rating feed in two batches."""
    return _replay(
        CurrentRatings(Lake.scratch(spark)),
        *load_all(spark, data_dir, "ratings", "rating_updates"),
    )


def _replay(
    table: MovieCatalog | CurrentRatings, seed_df: DataFrame, feed: DataFrame
) -> DataFrame:
    table.seed(seed_df)
    for batch in split_feed_by_time(feed):
        table.apply(batch)
    return table.read()
