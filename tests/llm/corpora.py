"""Synthetic document generators for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from forecourt.sources.literals import create_local_df

# Column names that the operators use internally, added to test inputs to catch name collisions.
CLASHING_NAMES = (
    "doc variant row key size keep kept line lines spans start end root n cell block hub blob holder rules findings "
    "quality votes copies target weight name item length ids piece offset sequence_id n_words component_id a.b"
).split()


def make_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with an extra column for each clashing name not already in the schema."""
    extra_columns = [
        lit(name).alias(name)
        for name in CLASHING_NAMES
        if f" {name} " not in f" {schema}"
    ]
    return (
        create_local_df(spark, rows, schema).repartition(3).select("*", *extra_columns)
    )


def random_words(seed: int, count: int) -> list[str]:
    """Generate ``count`` random, mostly distinct words."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghilmnoprstué", k=rng.randint(2, 10)))
        for _ in range(count)
    ]


def apply_random_edits(words: list[str], seed: int, num_edits: int) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` random replacements, deletions or duplications."""
    rng, words = random.Random(seed), list(words)
    for i in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + 1] = rng.choice(
            [[f"new{seed}x{i}"], [], [words[position]] * 2]
        )
    return words


def make_overlapping_docs(seed: int, count: int) -> list[tuple[int, str]]:
    """Generate documents with random IDs, shared passages of varying length, internal repeats and mixed whitespace."""
    rng = random.Random(seed)
    passages = [random_words(seed + i, 90) for i in range(4)] + [
        ["la"] * 70,
        ["to", "and", "fro"] * 30,
    ]
    texts = []
    for _ in range(count):
        words = []
        for _ in range(rng.randint(1, 4)):
            start = rng.choice([0, 0, rng.randrange(60)])
            words += rng.choice(passages)[
                start : start + rng.choice([5, 19, 20, 21, 40, 90])
            ]
            words += random_words(rng.randrange(1 << 30), rng.choice([0, 1, 1, 12]))
        texts.append(rng.choice([" ", " ", " ", "\n", " \t"]).join(words))
    return list(zip(rng.sample(range(-50, 10 * count), count), texts))


def make_edge_case_docs() -> list[tuple[int, str | None]]:
    """Generate null, empty, blank, short, non-ASCII and very long documents with unique IDs and some duplicate text."""
    long_text = " ".join(random_words(1, 60_000))
    unicode_text = "Ünï\u00a0cöde\u2003字 😀 İ\x00x \x1c\x85 " + " ".join(
        f"слово{i}" for i in range(60)
    )
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        None,
        "one",
        "One",
        "two words",
        "\n\nx\n",
        unicode_text,
        f" {unicode_text}\n",
        long_text,
    ]
    return list(
        enumerate([*texts, f"Before. {long_text[200_000:]} After."], start=100_000)
    )
