"""A small hand-written sample lake in which each line exercises one rule. All movies and ratings are fictional."""

from __future__ import annotations

from pathlib import Path

from reelyard import Lake

MOVIES = """movieId,title,genres
1,Orbit (1999),Action|Sci-Fi
2,"Signal, The (2004)",Sci-Fi
3,"The ""Blue"" Moon (2010)",Comedy|Sci-Fi
4,Orbit (1999),Sci-Fi
5,Orbit (2015),Sci-Fi
6,Drift (2001) ,Sci-Fi
7,Distant Stars,Sci-Fi
8,Up,Sci-Fi
9,Unrated (2020),Sci-Fi
10,Picnic (1999),Comedy
11,Static (1999),Sci-Fi
12,Lower (2003),sci-fi
13,"Love, Sci-Fi Style (1988)",Romance
"""

RATING_HEADER = "userId,movieId,rating,timestamp\n"
_RATINGS = r"1,1,4.5 2,1,3.0 3,1,\N 1,2,5.0 1,3,0.5 1,4,4.0 1,5,2.0 1,6,3.5 1,7,4.0 1,8,1.0 1,10,5.0 1,11,x 1,12,5.0"
RATINGS = RATING_HEADER + "".join(
    f"{row},1000000000\n" for row in f"{_RATINGS} 1,13,2.0 1,99,5.0".split()
)

FILES = {
    "movies/movies.csv": MOVIES,
    "ratings/ratings.csv": RATINGS,
    "ratings-alt/ratings.csv": RATINGS.replace("1000000000", "2001-09-09 01:46:40"),
}

EXPECTED_SCIFI_ROWS = [
    ("Distant", "Stars", 4.0),
    ("Orbit ", "2015", 2.0),
    ("The Blue Moon ", "2010", 0.0),
    ("Drift (", "2001", 3.0),
    ("Orbit ", "1999", 11 / 3),
    ("Static ", "1999", None),
    ("", "", 2.0),
    ("", "", 1.0),
]

# An incremental batch of ratings, and the row that it adds to the Sci-Fi table.
MORE_RATINGS = RATING_HEADER + "7,9,5.0,1600000000\n"
NEWLY_RATED_ROW = ("Unrated ", "2020", 5.0)


def write_files(root: Path, files: dict[str, str]) -> None:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content.encode())


def list_data_files(folder: Path) -> list[str]:
    """Return the sorted file names in the folder, excluding hidden and metadata files."""
    return sorted(path.name for path in folder.iterdir() if path.name[0] not in "._")


def simulate_restart(lake: Lake) -> Lake:
    """Simulate a process restart without a metastore: the lake keeps its files but has no registered tables."""
    lake.close()
    return lake.with_database(lake.database)
