"""Generate a small synthetic data folder consisting mostly of edge cases and deliberately malformed rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from reelyard.sources.datasets import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

TITLES = [
    *(f"Film {number} ({1990 + number % 7})" for number in range(25)),
    *(
        "",
        " ",
        '"',
        '""',
        "Up",
        "Go",
        "(1999)",
        "12345",
        "No year at all",
        "Span (1999-2001)",
        "Year (0000)",
    ),
    *(
        "Neg (-1.5)",
        " Pad (2001)",
        *(f"Pad (2001){space}" for space in " \t\x1f\xa0\N{IDEOGRAPHIC SPACE}"),
    ),
    *(
        "Signal, The (2004)",
        'The "Blue" Moon (2010)',
        "The Blue Moon (2010)",
        'Quoted "(2003)"',
        "Love, Sci-Fi (1988)",
    ),
    *(
        "Breaks\N{LINE SEPARATOR} (2001)\N{LINE SEPARATOR}",
        "Next\x85line (2002)\x85",
        "${variable} (2003)",
    ),
    *(
        "Back\\slash (2005)",
        "Ends in \\",
        "\\N",
        "Tab\tinside (2006)",
        "Control\x01\x00 (2007)",
        "#hash (2008)",
    ),
    *(
        "\N{POPCORN} (2009)",
        "\N{FULLWIDTH LATIN CAPITAL LETTER A} (2009)",
        "\N{POPCORN}" * 5,
        "Long " * 900 + "(2011)",
    ),
]
_TYPED_TITLES = [
    *TITLES,
    None,
    "Two\nlines (2012)",
    "Return\r\nand\rmore (2013)",
    "Feed (2014)\n",
]
_GENRES = [
    *["Sci-Fi", "Comedy|Sci-Fi", "Action|Horror|Sci-Fi"] * 4,
    *("Comedy", "Horror", "Action|Comedy", "Crime|Mystery", "", "|", "sci-fi", "SciFi"),
    *("Dark Comedy", "Comedy| Sci-Fi", "Comedy||Comedy"),
    *(
        "a/b=c%2F|\N{POPCORN}",
        "x" * 300 + "|Comedy",
        "__HIVE_DEFAULT_PARTITION__",
        "007|7",
    ),
]
_RATING_VALUES = [
    *[4.0, 4.5, 5.0] * 4,
    0.5,
    1.0,
    2.5,
    3.0,
    3.75,
    0.0,
    -1.5,
    5.5,
    2.0**-14,
    2.0**24,
    None,
]
_TIMESTAMPS = [
    datetime(2021, 3, 14, 2, 0),
    datetime(2021, 11, 7, 1, 0),
    datetime(2020, 3, 14, 2, 0),
    datetime(2020, 12, 31, 23, 0),
    datetime(2025, 1, 6, 23, 0),
    datetime(1969, 12, 31, 23, 0, 0, 500_000),
    datetime(1582, 10, 10, 1, 0),
    datetime(1, 1, 1, 3, 0),
    datetime(9999, 12, 30, 1, 0),
]
_TIME_GAPS = [
    timedelta(minutes=30 * steps, microseconds=micros)
    for steps in range(5)
    for micros in (0, 0, 1)
]
_TAGS = [
    "funny",
    "FUNNY",
    " Funny\t",
    "funny\xa0",
    "",
    " \t",
    None,
    "Tr\xc8s",
    "\N{POPCORN}",
    *"abcdefghijklmnopqrs",
]

_BAD_NUMBERS = [
    "",
    "x",
    " 4",
    "4 ",
    ".5",
    "1e0",
    "NaN",
    "\\N",
    '"\\N"',
    "4,5",
    "\N{THAI DIGIT FOUR}",
    "9" * 400,
]
_RATING_STRINGS = [
    *["4.5", "3.0", "0.5", "5"] * 6,
    "4.",
    "+3.50",
    "-1.5",
    "-0.5",
    "5.01",
    '"4.5"',
    "2147483647",
    "004.000",
]
_EPOCH_STRINGS = [
    *["1615687200"] * 9,
    "0",
    "-1",
    "4102444799",
    "4102444800",
    "1615687200000",
    "1609459199.9",
    "9" * 19,
]
_TIMESTAMP_STRINGS = [
    *["2021-03-14 02:00:00"] * 9,
    *(
        "2020-12-31 23:59:59.999999999",
        "1969-12-31 23:59:59.5",
        "2021-02-29 00:00:00",
        "2021-01-01 24:00:00",
    ),
    *(
        "2021-01-01 10:00:60",
        "2021-01-01T10:00:00",
        "2021-01-01",
        "2021",
        "2021-01-01 10:00:00.",
    ),
    "0000-01-01 00:00:00",
]
_MALFORMED_LINES = [
    "",
    "",
    " ",
    "\t \t",
    "\x01",
    ",",
    ",,,",
    "1;2;3",
    '7,"unclosed,Sci-Fi',
    "8",
    "a,b,c,d",
    "#1,2,3,4",
]
_REQUESTS = [
    *(("scifi", "Sci-Fi"), ("again", "Sci-Fi"), ("select", "Crime|Horror")),
    *(("nothing", "Puppetry"), ("lower", "sci-fi")),
    *(
        ("export", "export"),
        ("movies", "Comedy"),
        ("Upper", "Comedy"),
        ("a b", "Comedy"),
        ("z_last", "Comedy"),
    ),
    *(
        ("up", "../Comedy"),
        ("open", "Action("),
        ("unset", None),
        ("blank", ""),
        ("raw", "ratings"),
        ("nl", "War\n"),
    ),
]


def write_data_folder(folder: Path, seed: int = 7, empty: bool = False) -> str:
    for name, rows in _tables(random.Random(seed)).items():
        pq.write_table(
            to_arrow_table(name, [] if empty else rows),
            folder / f"{name}.parquet",
            row_group_size=200,
        )
    return str(folder)


def to_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Convert rows to an Arrow table using the schema of the dataset ``name``."""
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[name].split(","))
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def _tables(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice

    def random_id(count: int, skewed: bool = True) -> int | None:
        if skewed and rng.random() < 1 / 3:
            return 1
        return choice([*range(count), None, None, -3, 2**53 + 1, 2**63 - 1, -(2**63)])

    def random_time() -> datetime | None:
        return None if rng.random() < 0.05 else choice(_TIMESTAMPS) + choice(_TIME_GAPS)

    def make_movie() -> tuple:
        return (
            random_id(70, skewed=False),
            choice(_TYPED_TITLES),
            choice([*_GENRES, None]),
        )

    def make_rating() -> tuple:
        return random_id(40), random_id(60), choice(_RATING_VALUES), random_time()

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(rows, len(rows))

    def make_feed(payloads: list[tuple]) -> list[tuple]:
        return add_duplicates(
            [
                (n, datetime(2025, 1, rng.randint(6, 9)), *row)
                for n, row in enumerate(payloads)
            ]
        )

    def random_field(candidates: list[str]) -> str:
        return choice(_BAD_NUMBERS if rng.random() < 0.08 else candidates)

    def random_id_field(count: int, skewed: bool = True) -> str:
        value = random_id(count, skewed)
        return random_field([f"{value}"] * 12 + [f"{value}.9", f'"{value}"'])

    def make_movie_line() -> str:
        title = choice(TITLES)
        quoted = '"' + title.replace('"', '""') + '"'
        return f"{random_id_field(70, skewed=False)},{choice([title, quoted])},{choice(_GENRES)}{choice([''] * 12 + [',extra'])}"

    def make_rating_line(timestamps: list[str]) -> str:
        return f"{random_id_field(4)},{random_id_field(60)},{random_field(_RATING_STRINGS)},{random_field(timestamps)}{choice([''] * 12 + [','])}"

    def make_archive(prefix: str, make_line, count: int) -> list[tuple]:
        def make_body() -> list[str]:
            return [
                choice(_MALFORMED_LINES) if rng.random() < 0.1 else make_line()
                for _ in range(count)
            ]

        first_line = make_line()
        files = {
            f"{prefix}-2018 plain+%41.csv": ["id,header", *make_body(), "id,header"],
            f"{prefix}-2019-crlf.csv": [
                f"{line}\r" for line in ["id,header", *make_body()]
            ],
            f"{prefix}-2019-only-header.csv": ["id,header"],
            f"{prefix}-2020-mark.csv": ["\N{BYTE ORDER MARK}id,header", *make_body()],
            f"{prefix}-2021-no-header[1].csv": [first_line, first_line, *make_body()],
            f"{prefix}-2022-empty-first.csv": ["", "", " ", *make_body()],
            f"{prefix}-2023-blank-first.csv": ["  ", *make_body()],
            f"{prefix}-2024-one-empty-line.csv": [""],
        }
        rows = [
            (line_no * 10 + n, name, line)
            for n, name in enumerate(files)
            for line_no, line in enumerate(files[name])
        ]
        return rng.sample(rows, len(rows))

    return {
        "movies": add_duplicates([make_movie() for _ in range(110)]),
        "ratings": add_duplicates([make_rating() for _ in range(900)]),
        "movie_tags": add_duplicates(
            [
                (random_id(40), random_id(60), choice(_TAGS), random_time())
                for _ in range(300)
            ]
        ),
        "movie_updates": make_feed(
            [(*make_movie(), choice([True, False, False, None])) for _ in range(60)]
        ),
        "rating_updates": make_feed(
            [
                (random_id(45), random_id(70), choice(_RATING_VALUES), random_time())
                for _ in range(400)
            ]
        ),
        "genre_requests": _REQUESTS,
        "movie_lines": make_archive("movies", make_movie_line, 50),
        "rating_lines": make_archive(
            "ratings", lambda: make_rating_line(_EPOCH_STRINGS), 200
        ),
        "rating_alt_lines": make_archive(
            "ratings", lambda: make_rating_line(_TIMESTAMP_STRINGS), 200
        ),
    }
