"""The lake's raw data folders and the text layouts each pipeline uses to read them."""

from __future__ import annotations

from dataclasses import replace

from reelyard.sources.delimited import TextLayout

MOVIES_FOLDER = "movies"
RATINGS_FOLDER = "ratings"
RATINGS_ALT_FOLDER = "ratings-alt"
SOURCE_FOLDERS = (MOVIES_FOLDER, RATINGS_FOLDER, RATINGS_ALT_FOLDER)

# The build pipeline skips the header line. It reads ratings as integers and timestamps as epoch seconds.
MOVIES = TextLayout(
    {"movie_id": "int", "title": "string", "genres": "string"}, header=True
)
RATINGS = TextLayout(
    {"user_id": "int", "movie_id": "int", "rating": "int", "rated_epoch": "bigint"},
    header=True,
)

# The extract pipeline does not skip headers. A header parses to a row with a null ID, which never matches in a join.
MOVIES_HEADERLESS = replace(MOVIES, header=False)
RATINGS_ALT = TextLayout(
    {"user_id": "int", "movie_id": "int", "rating": "int", "rated_at": "timestamp_ntz"}
)

# The ad hoc report declares its string columns with a maximum length.
MOVIES_VARCHAR = TextLayout(
    {"movie_id": "int", "title": "varchar(100)", "genres": "varchar(100)"}
)

# The data provider's intended format: quoted fields can contain commas, and half-star ratings are preserved.
MOVIES_QUOTED = replace(MOVIES, quoted=True)
RATINGS_QUOTED = TextLayout(
    {**RATINGS.columns, "rating": "double"}, header=True, quoted=True
)

# The table over an extract file casts the year and average rating to integers; the file keeps the full values.
EXTRACT = TextLayout(
    {"title": "string", "year": "int", "rating": "int"}, separator="\t"
)
