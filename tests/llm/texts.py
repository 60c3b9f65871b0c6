"""Small synthetic text corpora and DataFrame helpers for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "two words",
    "12 34 !!",
    "naïve 東京 🙂\u00a0x",
    "a " * 90,
    "z" * 700,
]


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 400) -> str:
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    words = text.split(" ")
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [f"e{rng.randrange(10**6)}"][
            : rng.randint(0, 2)
        ]
    return " ".join(words)


def generate_mixed_corpus(seed: int, num_originals: int = 40) -> list[Document]:
    """Generate a corpus with near and exact duplicates, shared passages and edge-case texts.

    It also contains a duplicate row, duplicate IDs and null IDs.
    """
    rng = random.Random(seed)
    passages = [generate_text(rng, length) for length in (8, 20, 36, 60, 130)]
    texts = [
        rng.choice(" \n\t").join(
            [
                generate_text(rng, rng.randint(0, 90)),
                rng.choice([*passages, "", ""]),
                generate_text(rng, 30),
            ]
        )
        for _ in range(num_originals)
    ]
    texts += [
        apply_random_edits(rng, rng.choice(texts[:12]), rng.randint(0, 6))
        for _ in range(num_originals)
    ]
    texts += [texts[0].upper(), f"{passages[4]} é {passages[4]}", *EDGE_CASE_TEXTS]
    rng.shuffle(texts)
    duplicate_text = generate_text(rng, 150)
    null_id_text = generate_text(rng, 120)
    return [
        *enumerate(texts, 10),
        (5, duplicate_text),
        (5, duplicate_text),
        (11, generate_text(rng, 50)),
        (None, null_id_text),
        (None, f"{null_id_text} end"),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Add literal columns, each with its own name as its value, to test column name collisions."""
    return df.selectExpr("*", *[f"'{name}' AS `{name}`" for name in column_names])


def sorted_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
