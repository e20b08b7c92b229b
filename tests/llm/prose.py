"""Synthetic texts and document tables for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.made_up import create_df

SYLLABLES = {
    "ka": "ka ki ku mo mi na ne shi to ro yu wa".split(),
    "br": "br ach ung sch ei ver lich pf tz ö ü keit".split(),
    "ру": "пра ве ст но го ли ща дю ми жо ть ры".split(),
}

# Nulls in both columns, texts without words, a duplicate row, and an id with two different texts.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "x"),
    (9005, "Ünï\xa0cödé 限定 \U0001f600\x00 end\x1f"),
    (9006, "said twice"),
    (9006, "said twice"),
    (9007, "one id"),
    (9007, "two texts"),
    (None, "no id at all"),
    (None, None),
]


def words(seed: object, count: int, language: str = "ka") -> list[str]:
    rng = random.Random(f"{seed} {language}")
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_text(seed: object, count: int, language: str = "ka") -> str:
    return " ".join(words(seed, count, language))


def apply_random_edits(text: str, seed: object, num_edits: int) -> str:
    """Apply up to ``num_edits`` random word substitutions, deletions or insertions."""
    rng = random.Random(str(seed))
    tokens = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + rng.randint(0, 1)] = [
            f"new{rng.randrange(10**6)}"
        ] * rng.randint(0, 1)
    return " ".join(tokens)


def documents(
    spark: SparkSession, rows: list[tuple], *conflicting_names: str
) -> DataFrame:
    """Create a multi-partition DataFrame of ids and texts, with a dummy column for each of ``conflicting_names``."""
    dummy_columns = {name: F.lit("junk") for name in conflicting_names}
    return (
        create_df(spark, "doc_id long, text string", rows)
        .repartition(3)
        .withColumns(dummy_columns)
    )


def texts_by_id(rows: list[tuple]) -> dict[int, str]:
    """Map each non-null id to its lexicographically greatest text, treating null text as empty."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )
