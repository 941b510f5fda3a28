"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ka lo mi ne su ra ti ve do ba gu fe zo pa ré ñu ös chi an el".split()
# Column names that the operators use internally.
_CONFLICTING_COLUMNS = "row row_key found found_id block digest position score word length count key spans n_tokens toxic".split()


def words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(n_words: int, seed: object) -> str:
    return " ".join(words(n_words, seed))


def apply_random_edits(text: str, n_edits: int, seed: object) -> str:
    """Return the text with words randomly replaced, deleted or inserted."""
    rng = random.Random(str(seed))
    tokens = text.split(" ")
    for new_word in words(n_edits, f"new {seed}"):
        pos = rng.randrange(len(tokens) + 1)
        tokens[pos : pos + 1] = rng.choice(
            [[new_word], [], [new_word, *tokens[pos : pos + 1]]]
        )
    return " ".join(tokens)


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n "),
    (9004, "x"),
    (9005, generate_text(30, "repeated row")),
    (9005, generate_text(30, "repeated row")),
    (9006, generate_text(30, "shared id")),
    (9006, generate_text(30, "shared id, other text")),
    (None, generate_text(30, "shared id")),
    (None, generate_text(30, "no id")),
    (None, None),
    (9007, "😀 İstanbul ǅ \x00 日本語のテキスト ÉCOLE " * 3),
    (9008, "語" * 3000),
    (9009, generate_text(40_000, "very long")),
    (-(2**63), "smallest id"),
    (2**63 - 1, generate_text(30, "repeated row")),
]
# Two hot rows whose duplicates alone would overflow a 20 kB block, mixed with exact and near duplicates of their text.
SKEWED_ROWS = [
    *[(5, generate_text(60, "hot"))] * 300,
    *[(None, None)] * 900,
    *((i, apply_random_edits(generate_text(60, "hot"), i % 4, i)) for i in range(12)),
    *((i, generate_text(60, i)) for i in range(20, 100)),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, with extra columns to expose column name collisions."""
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return (
        spark.createDataFrame(table)
        .coalesce(3)
        .withColumns({name: lit(name) for name in _CONFLICTING_COLUMNS})
    )


def delivered(
    folder: str, table: str = "documents", columns: tuple[str, ...] = ("doc_id", "text")
) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{folder}/{table}.parquet", columns=[*columns]
        ).to_pylist()
    ]


def assert_columns_preserved(result: DataFrame, docs: DataFrame) -> None:
    assert result.dtypes == docs.dtypes
    assert {tuple(row) for row in result.select(*_CONFLICTING_COLUMNS).collect()} <= {
        tuple(_CONFLICTING_COLUMNS)
    }
