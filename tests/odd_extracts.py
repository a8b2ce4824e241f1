"""Small synthetic extracts of edge-case values for the tests.

One title accounts for a third of the rows, every column contains nulls, and the strings, dates and
numbers are boundary values for the validation rules.
"""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallymart.jobs.extracts import RATINGS, STATUSES

HOT_ID = 7

EDGE_CASE_STRINGS = [
    *[
        "Plain",
        "plain",
        " PLAIN\t",
        "Two  words",
        "two\r\nwords",
        "Two\nWords ",
        "bare\rreturn",
    ],
    *[
        "",
        " ",
        "\t",
        "\n",
        "NA",
        "null",
        "\\N",
        "#hash",
        "${spark.master}",
        "it's; -- fine",
    ],
    *[
        '"',
        '""',
        '"quoted"',
        'say "hi", twice',
        '5" disk',
        'a","b',
        ",",
        "back\\",
        '\\"',
        "a\\,b",
    ],
    *["Éclair", "éclair", "éclair", "カナ \U0001f31f", "long " * 9000],
]
LOAD_DATES = [
    *[
        "2021-12-30",
        "2022-01-31 23:59:59",
        "2022-02-01",
        "2022-03-01 00:00:00.5",
        "2022-03-15junk",
    ],
    *[
        "2022-03-31T23:30:00-05:00",
        "2022-04-01T00:30:00+09:00",
        "2022-06-30",
        "2022-07-01",
    ],
]
AIR_DATES = [
    *[
        "0001-01-01",
        "1000-12-31",
        "1582-10-04",
        "1900-02-28",
        "1969-12-31",
        "1970-01-01",
    ],
    *[
        "2000-02-29",
        "2011-12-30",
        "2021-01-01",
        "2021-01-03",
        "2021-03-31",
        "2022-06-28",
    ],
    *["2050-01-01", "2050-01-02", "9999-12-31"],
]
INVALID_DATES = [
    *["2022-02-30", "0000-01-01", "2022-3-5", " 2022-03-05", "+022-03-05", "20220305"],
    *["", "?"],
]
NUMERIC_STRINGS = [
    *[" 7 ", "+3", "007", "\t4", "1.0", "1e2", ".5", "5."],
    *["1d", "12k", "Infinity", "9" * 20],
]

VALUES_BY_COLUMN = {
    "id": [HOT_ID] * 22 + [*range(1, 41), 0, -5, 2**32 + 7, 2**63 - 1],
    "title": EDGE_CASE_STRINGS,
    "status": [*STATUSES, *STATUSES, "finished airing", "Currently Airing ", ""],
    "rating": [*RATINGS, "g - all ages", ""],
    "airing": ["t", "t", "f", "f", "T", "true", " t", ""],
    "aired_from": AIR_DATES * 2 + INVALID_DATES,
    "aired_to": AIR_DATES + INVALID_DATES,
    "load_date": LOAD_DATES * 4 + INVALID_DATES,
    "bigint": [0, 0, 1, 1, 2, 5, 40, 1500, -1, 3_000_000_000],
    "double": [1.0, 10.0, 7.25, 7.25, 0.1, 0.0, -1.0, 78.0, 1e-7],
}
SCORES = [*range(1, 11), 0, -1, 11, 100]

# Raw CSV field values for the shop exports.
MIXED_FORMAT_DATES = [
    *["2022-03-05", " 2022/3/5 10:00 ", "20220305T1"],
    *["03.05.2022", "25/3/2022", "5-05-2022", "1/11/0001"],
    *[
        '"Mar 5, 2022"',
        "MARCH 5 2022",
        "5 may 1966",
        "05-Sep-2022",
        "02/30/2022",
        "13/13/2022",
    ],
    *[
        "2022-03/05",
        "0000-01-01",
        "Sept 5 2022",
        "2022-03-055",
        "1/2/22",
        "soon",
        "NA",
        "",
    ],
]
SHOP_VALUES_BY_COLUMN = {
    **dict.fromkeys(
        ["id", "release_id"], ["7"] * 12 + [*map(str, range(20)), "", "5000000000"]
    ),
    "Release Name": [
        '"Zelpa, complete" 7" disc',
        '12" disc',
        '"a\r\nb"',
        '"c\rd"',
        "NA",
        "カナ",
    ],
    "outlet": ["1", "01", "St. Olaf", "café `a`", '"x, y"', ""],
    **dict.fromkeys(["released", "load_date"], MIXED_FORMAT_DATES),
    **dict.fromkeys(["dubbed", "boxed"], ["True", "FALSE", ""]),
    **dict.fromkeys(["region", "discs", "price", "units"], ["1", "-2", " 30 ", ""]),
}

NOTES = [
    ("all_anime", None, "First"),
    (
        "all_anime",
        None,
        'It\'s "quoted"; back\\slash\\\r\n${spark.master} カ\U0001f31f {x} :y ?',
    ),
    ("all_anime", "score", "Withdrawn below"),
    ("all_anime", "score", None),
    ("all_anime", "Status", "The case is wrong"),
    ("ALL_ANIME", "status", "The case is wrong"),
    ("stats", None, ""),
    ("stats", "", "No such column"),
    ("stats", "total", " \\u0041 \\n 100% \\_ \\% /* not a comment */ "),
    ("anime_stats_and_scores_raw", "10", "Votes for ten"),
    ("nowhere", None, "No such table"),
]

ARROW_TYPES = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string()}


def write_table(
    directory: Path, name: str, columns: dict[str, str], rows: list
) -> None:
    """Write rows as ``<name>.parquet``."""
    schema = pa.schema(
        [(column, ARROW_TYPES[dtype]) for column, dtype in columns.items()]
    )
    table = pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
    pq.write_table(table, directory / f"{name}.parquet")


def _add_row_positions(rng: random.Random, rows: list[list]) -> list[list]:
    positions = rng.sample(range(-(2**40), 2**40), len(rows))
    return [[position, *row] for position, row in zip(positions, rows)]


def _generate_row(
    rng: random.Random, columns: dict[str, str], num_new_ids: int = 0
) -> list:
    def get_candidate_values(name: str, dtype: str) -> list:
        if name.endswith("id"):
            return VALUES_BY_COLUMN["id"] + list(range(-num_new_ids, 0))
        return (
            SCORES
            if (name, dtype) == ("score", "bigint")
            else VALUES_BY_COLUMN.get(name) or VALUES_BY_COLUMN[dtype]
        )

    return [
        None if rng.random() < 0.1 else rng.choice(get_candidate_values(name, dtype))
        for name, dtype in columns.items()
    ]


def _generate_csv_record(rng: random.Random, columns: dict[str, str]) -> str:
    fields = []
    for value, dtype in zip(_generate_row(rng, columns), columns.values()):
        if value is None:
            value = rng.choice(["", "NA", "#N/A N/A", "nan", "-1.#IND"])
        elif dtype != "string" and rng.random() < 0.1:
            value = rng.choice(NUMERIC_STRINGS)
        text = str(value)
        needs_quotes = text.startswith('"') or any(char in text for char in ",\r\n")
        quoted = '"' + text.replace('"', '""') + '"'
        fields.append(quoted if needs_quotes or rng.random() < 0.1 else text)

    corruption_draw = rng.random()
    if corruption_draw < 0.05:
        return rng.choice(["", "   ", '""', '" "', "\t", ",", ",".join(columns)])
    if corruption_draw < 0.12:
        fields = fields[: rng.randrange(1, len(fields))]
    elif corruption_draw < 0.2:
        fields += rng.choice([[""], ["extra"], ['"a,\nb"', "2"]])
    return ",".join(fields)


def _generate_shop_csv_record(rng: random.Random, header: list[str]) -> str:
    fields = [*(rng.choice(SHOP_VALUES_BY_COLUMN[name]) for name in header), "extra"]
    return ",".join(fields[: rng.choice([len(header)] * 20 + [0, 2, len(fields)])])
