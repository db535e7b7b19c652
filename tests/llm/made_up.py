"""Generators for small test corpora. All languages, insults, low-quality text and benchmark items are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from segmentry.bounded import create_small_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "aa": "ta ne ri so ma le di on ar el".split(),
    "bb": "sch ung ö ber ein tz keit au en ge".split(),
    "cc": "ка ро ми ст ен ол да ни за вы".split(),
}
INSULTS = ["dunderhead", "nincompoop", "blockhead"]
# Column names that the operators use internally.
CLASHING_COLUMNS = "id key row size rank draw label score weight target copies epoch keep found words seed _salt".split()


def random_word(chance: random.Random, lang: str = "aa") -> str:
    """Generate a random word of one to four syllables."""
    return "".join(chance.choices(SYLLABLES[lang], k=chance.randint(1, 4)))


def words(chance: random.Random, count: int, lang: str = "aa") -> list[str]:
    """Generate ``count`` random words."""
    return [random_word(chance, lang) for _ in range(count)]


def prose(chance: random.Random, lines: int = 3, lang: str = "aa") -> str:
    """Generate text with two sentences per line."""

    def make_sentence() -> str:
        return " ".join(words(chance, chance.randint(4, 12), lang)).capitalize() + "."

    return "\n".join(f"{make_sentence()} {make_sentence()}" for _ in range(lines))


def junk(chance: random.Random, lines: int = 3) -> str:
    """Generate low-quality text with all caps, repeated words or excessive symbols."""
    corrupt_word = chance.choice(
        [lambda w: w.upper() + "!!", lambda w: " ".join([w] * 5), lambda w: w + "$$$"]
    )
    return "\n".join(
        " ".join(map(corrupt_word, words(chance, 10))) for _ in range(lines)
    )


def insert_passage(chance: random.Random, text: str, passage: str) -> str:
    """Insert ``passage`` into ``text`` at a random word boundary."""
    parts = text.split(" ")
    parts.insert(chance.randrange(len(parts) + 1), passage)
    return " ".join(parts)


def replace_random_words(
    chance: random.Random, original: list[str], n_edits: int
) -> list[str]:
    """Return a copy of ``original`` with ``n_edits`` randomly chosen words replaced."""
    positions = set(chance.sample(range(len(original)), n_edits))
    return [
        f"x{chance.randrange(10**6)}" if i in positions else word
        for i, word in enumerate(original)
    ]


def documents(
    spark: SparkSession, texts: Iterable[str | None], partitions: int = 2
) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    rows = [(doc_id, text, "aa", "web") for doc_id, text in enumerate(texts)]
    return create_small_df(spark, rows, DOCUMENT_SCHEMA).repartition(partitions)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with internal column names, plus a map column with a dot in its name."""
    return df.withColumns(
        {name: lit("mine") for name in CLASHING_COLUMNS}
        | {"a.b": create_map(lit(1), lit(2))}
    )


def evaluate_column(spark: SparkSession, column, texts: Iterable[str | None]) -> list:
    """Evaluate a column expression for each text and return the values in input order."""
    rows = (
        with_clashing_columns(documents(spark, texts))
        .select("doc_id", column)
        .collect()
    )
    return [value for _, value in sorted(rows, key=lambda row: row[0])]
