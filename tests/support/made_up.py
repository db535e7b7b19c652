"""Builders for small test datasets. All users, posts and corrupt lines are synthetic."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession

from segmentry.bounded import create_small_df
from segmentry.sources.tables import DUMP_SCHEMA, POINT_WIDTH, SCHEMAS

ODD_IDS = ["-1", "007", "7", " 7", "7,2", "(7)", "Empty", "é", "1,2,3,4)", "7 ", "𝟕"]
ODD_NUMBERS = [
    "",
    " 31 ",
    *"n/a 1,024 NaN Infinity 1e999 +5 -3 2e1 1.5 1d 0x1p3 ٣ -0".split(),
]
ODD_DATES = [
    "",
    "2016",
    "2016-02-30T00:00:00.000",
    "2016-12-25",
    "2017-01-01T23:00:00-05:00",
    "2014-3-7T10:00",
    "?",
]
ODD_TAGS = [
    "",
    "&lt; java&gt;",
    *"<java> &lt;&gt; &lt;php &lt;JAVA&gt;&lt;java&gt; &lt;a&lt;php&gt; &LT;r&GT;".split(),
]
ODD_LINES = [
    "",
    " \t",
    "<rows>",
    '<?xml version="1.0" encoding="utf-8"?>',
    '"" = "',
    "<row Id='1' />",
]
TAGS = "scala java Java php javascript sql c# Données 文字列 😀 ｚ arrays css i/o r go".split()
VOCABULARY = ["scala", "java", "php", "c#", "données", "unused", "sql"]


def make_dump_line(**attributes: object) -> str:
    """Build a dump line from the given attributes, omitting those set to None."""
    return (
        "  <row "
        + "".join(
            f'{name}="{value}" '
            for name, value in attributes.items()
            if value is not None
        )
        + "/>"
    )


def format_tags(*names: str) -> str:
    """Format tag names as a Tags attribute value."""
    return "".join(f"&lt;{name}&gt;" for name in names)


def dump(spark: SparkSession, *lines: str | None) -> DataFrame:
    """Create a dump DataFrame with lines numbered from 1."""
    return create_small_df(spark, enumerate(lines, start=1), DUMP_SCHEMA)


def write_text(file: Path, lines: list[str]) -> str:
    """Write lines as a text dump."""
    file.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(file)


def points(spark: SparkSession, vectors: ArrayLike, partitions: int = 3) -> DataFrame:
    """Create a DataFrame of zero-based ``point_id`` and ``features`` from vectors."""
    rows = enumerate(np.asarray(vectors, dtype=float).tolist())
    return create_small_df(
        spark, rows, "point_id bigint, features array<double>"
    ).repartition(partitions)


def write_export(
    spark: SparkSession, folder: Path, tables: dict[str, list[tuple]]
) -> str:
    """Write rows as the Parquet tables of an export."""
    for name, rows in tables.items():
        table: pa.Table = create_small_df(spark, rows, SCHEMAS[name]).toArrow()
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def make_messy_tables(seed: int = 1, size: int = 300) -> dict[str, list[tuple]]:
    """Generate an export with frequent, varied corruption, skewed so one account, asker and vector have a third of the rows."""
    rng = random.Random(seed)
    tables = {
        "users_dump": _assign_random_ids(
            rng, [_random_user_line(rng, size) for _ in range(size)]
        ),
        "posts_dump": _assign_random_ids(
            rng, [_random_post_line(rng, size) for _ in range(3 * size)]
        ),
        "users_feed": _generate_messages(
            rng, [_random_user_line(rng, size) for _ in range(size // 2)]
        ),
        "posts_feed": _generate_messages(
            rng, [_random_post_line(rng, size) for _ in range(size)]
        ),
        "user_points": [
            (3 * n - 50, rng.choice([None, "", "7", str(n)]), _generate_vector(rng))
            for n in range(size)
        ],
        "start_centroids": _generate_initial_centroids(rng),
        "tag_vocabulary": [(tag, slot) for slot, tag in enumerate(VOCABULARY)],
    }
    return {
        name: rows + _boundary_rows().get(name, []) for name, rows in tables.items()
    }


def _boundary_rows() -> dict[str, list[tuple]]:
    """Return rows with boundary values for their data types."""
    int64_min, int64_max = -(2**63), 2**63 - 1
    return {
        "users_dump": [
            (
                int64_min,
                make_dump_line(
                    AccountId="first", CreationDate="0001-01-01", UpVotes=-900
                ),
            ),
            (int64_max, make_dump_line(AccountId="a\rb", CreationDate="9999-12-31")),
        ],
        "posts_dump": [
            (
                int64_min,
                make_dump_line(
                    Id=-5,
                    OwnerUserId="x",
                    CreationDate="0001-01-01",
                    Tags=format_tags("php", *map(str, range(60))),
                ),
            ),
            (
                int64_max,
                make_dump_line(
                    Id="9" * 18,
                    OwnerUserId=-1,
                    CreationDate="9999-12-31",
                    Tags=format_tags("scala", "a'b", "\\"),
                ),
            ),
        ],
        "users_feed": [
            (-4, -3, None, make_dump_line(AccountId="first")),
            (5, 2**31 - 1, None, make_dump_line(AccountId="z", Views="1e7")),
        ],
        "posts_feed": [
            (
                -4,
                1,
                datetime(1500, 1, 2),
                make_dump_line(Id=-5, OwnerUserId="y", Tags=format_tags("java")),
            )
        ],
        "user_points": [(int64_max, "tiny", [5e-324] * POINT_WIDTH)],
        "tag_vocabulary": [("", 50), ("a'b", 70)],
    }


def _maybe_corrupt(
    rng: random.Random, value: object, edge_cases: list, probability: float = 0.06
) -> object:
    return rng.choice([None, *edge_cases]) if rng.random() < probability else value


def _random_skewed_key(rng: random.Random, size: int) -> object:
    return (
        "-1"
        if rng.random() < 1 / 3
        else _maybe_corrupt(rng, rng.randrange(size), ["", *ODD_IDS], 0.2)
    )


def _random_date(rng: random.Random) -> object:
    day = date(rng.choice([2011, 2012, 2014, 2015, 2016]), 1, 1) + timedelta(
        rng.randrange(365)
    )
    return _maybe_corrupt(rng, f"{day}T10:00:00.000", ODD_DATES)


def _random_user_line(rng: random.Random, size: int) -> str:
    activity_level = rng.choice([0, rng.lognormvariate(2, 1.5)])
    counters = {
        name: _maybe_corrupt(
            rng, int(activity_level * rng.lognormvariate(0, 0.7)), ODD_NUMBERS
        )
        for name in ("Reputation", "Views", "UpVotes", "DownVotes")
    }
    name = _maybe_corrupt(rng, "someone", ["", "a & b", "my AccountId=", "x" * 30_000])
    dates = {"CreationDate": _random_date(rng), "LastAccessDate": _random_date(rng)}
    line = make_dump_line(
        Id=_random_skewed_key(rng, size),
        DisplayName=name,
        **dates,
        **counters,
        AccountId=_random_skewed_key(rng, size),
    )
    return _maybe_corrupt_line(rng, line)


def _random_post_line(rng: random.Random, size: int) -> str:
    line = make_dump_line(
        Id=_maybe_corrupt(
            rng, rng.randrange(3 * size), ["", "#4", "007", "7", "-0", "1" * 19]
        ),
        PostTypeId=_maybe_corrupt(rng, rng.choice([1, 1, 1, 2]), ["", "01", " 1"]),
        ParentId=_maybe_corrupt(rng, None, [4, "x"]),
        CreationDate=_random_date(rng),
        Score=_maybe_corrupt(rng, rng.randrange(-3, 9), ODD_NUMBERS),
        Body=_maybe_corrupt(
            rng, "text", [format_tags("php"), "why OwnerUserId=", "😀 größe", ""], 0.2
        ),
        OwnerUserId=_random_skewed_key(rng, size // 2),
        Title=_maybe_corrupt(rng, "title", ["", "a=", " "]),
        Tags=_maybe_corrupt(
            rng, format_tags(*rng.sample(TAGS, rng.randrange(1, 5))), ODD_TAGS, 0.1
        ),
    )
    return _maybe_corrupt_line(rng, line)


def _maybe_corrupt_line(rng: random.Random, line: str) -> str:
    split_index = rng.randrange(len(line))
    corrupt_lines = [
        line[:split_index],
        line[split_index:],
        line.replace('" ', '"\t'),
        line.replace('" ', '"'),
        line.replace('"', "", 1),
        line.replace(
            "/>", 'Views="9" Tags="&lt;php&gt;" upvotes="x" PostTypeId="1" />'
        ),
        rng.choice(ODD_LINES),
    ]
    return rng.choice(corrupt_lines) if rng.random() < 0.15 else line


def _assign_random_ids(rng: random.Random, lines: list[str]) -> list[tuple]:
    lines = lines + rng.sample(lines, len(lines) // 20)
    return list(zip(rng.sample(range(10**12), len(lines)), lines))


def _generate_messages(rng: random.Random, lines: list[str]) -> list[tuple]:
    def random_export_time() -> object:
        return _maybe_corrupt(
            rng, datetime(2017, 1, 2) + timedelta(hours=23 * rng.randrange(9)), [], 0.15
        )

    messages = [
        (
            feed_no,
            rng.choice([1, 2, 3, 5]),
            random_export_time(),
            _maybe_corrupt(rng, line, []),
        )
        for feed_no, line in enumerate(lines, start=10**10)
    ]
    return messages + rng.sample(messages, len(messages) // 5)


def _generate_clustered_point(rng: random.Random) -> list[float]:
    centroid_rng = random.Random(rng.randrange(5))
    return [centroid_rng.random() + rng.gauss(0, 0.15) for _ in range(POINT_WIDTH)]


def _generate_vector(rng: random.Random) -> object:
    if rng.random() < 1 / 3:
        return [rng.choice([0.0, -0.0])] * POINT_WIDTH
    valid = _generate_clustered_point(rng)
    non_finite = [
        valid[:3] + [invalid_value] + valid[4:]
        for invalid_value in (None, math.nan, math.inf, -math.inf)
    ]
    malformed = [[], valid[1:], valid + [None], [math.nan, None] + valid[2:]]
    edge_cases = [*malformed, [0.5] * POINT_WIDTH, [6 * x for x in valid], *non_finite]
    return _maybe_corrupt(rng, valid, edge_cases, 0.2)


def _generate_initial_centroids(rng: random.Random) -> list[tuple]:
    """Generate initial centroids. For k >= 5, the last two are a duplicate of the first and a distant outlier."""
    generators = {
        "100110": (lambda: [rng.random() ** 2 / 3 for _ in range(3)], range(3, 7)),
        "100011": (lambda: [rng.random() ** 2 / 3 for _ in range(3)], range(3, 7)),
        "language": (lambda: [80 * rng.random() for _ in range(3)], [3]),
        "points": (lambda: _generate_clustered_point(rng), [3, 4, 5, 6, 200]),
    }
    rows = []
    for feature_set, (make_centroid, k_values) in generators.items():
        for k in k_values:
            centroids = [make_centroid() for _ in range(k)]
            if k >= 5:
                centroids[-2:] = [centroids[0], [x + 50 for x in centroids[0]]]
            rows += [
                (feature_set, k, cluster, centroid)
                for cluster, centroid in enumerate(centroids)
            ]
    return rng.sample(rows, len(rows))
