"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DocumentRows = list[tuple[int | None, str | None]]

_SYLLABLES = (
    "an ble ca de en ère fo ge ing ja lich mo ñe or pa que re st tion ung ver".split()
)

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "id",
    "block",
    "row",
    "carried",
    "node",
    "digest",
    "part",
    "seed",
    "original",
    "odd.name",
)


def generate_text(num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0] for word in words
    ).rstrip()


def mutate_text(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows() -> DocumentRows:
    """Return rows with null, empty, blank, very long, repetitive and non-ASCII text, duplicates, and repeated or extreme IDs."""
    shared_text = generate_text(120, 1)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "one"),
        (5, shared_text),
        (5, shared_text),
        (5, generate_text(70, 2)),
        (None, shared_text),
        (None, None),
        (None, generate_text(60, 3)),
        (-(2**63), generate_text(55, 4)),
        (2**62 + 1, generate_text(55, 4) + "\n\n" + shared_text.replace(" ", " \t ")),
        (6, "東京の空 🧭 İstanbul ΟΔΟΣ naïve é x y\x00z ▁mark <|endoftext|> " * 12),
        (7, "a" * 3000),
        (8, "a" * 70 + " la" * 400),
        (9, "la " * 90),
        (10, generate_text(40_000, 5) + " " + shared_text),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_columns: Iterable[str] = ()
) -> DataFrame:
    docs_df = spark.createDataFrame(_table(rows))
    return docs_df.select("*", *[F.lit("mine").alias(name) for name in extra_columns])


def write_documents(folder, rows: DocumentRows) -> str:
    pq.write_table(_table(rows), folder / "documents.parquet")
    return str(folder)


def assert_matches_documents_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql)
        assert actual.columns == expected.columns
        assert Counter(map(tuple, actual.collect())) == Counter(expected.fetchall())


def _table(rows: Iterable[tuple]) -> pa.Table:
    records = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    return pa.Table.from_pylist(
        records, pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    )
