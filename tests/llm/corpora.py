"""Small test corpora. All texts and vectors here are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from functools import cache

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from spokehouse.llm.tokenizing import read_tokenizer
from spokehouse.operators.frames import literal_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t ",
    "x",
    "Hello, world! It's 2024; they'd've   come\n\nif   \n asked.  ",
    "naïve café    x  y　\n z\x85 \x1c w ᠎  v",
    "é ́ ΣΊΣΥΦΟΣ İstanbul 中文 句子 🙂🙂 \x00 end",
    "before<|endoftext|> after \n <|endoftext|><|endoftext| <|startoftext|>",
    "a" * 3001 + " " + "=" * 700 + " " * 300 + "9" * 500,
    "Repeated row.",
    "Repeated row.",
    " ".join(f"word{n % 997}" for n in range(60_000)),
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "shard start ids n_tokens queue size batch digest token group prefix vector node score rank "
    "query_id component_id code _origin _content"
).split()


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text[, source]) rows."""
    padded_rows = [(*row, None)[:3] for row in rows]
    df = literal_rows(spark, padded_rows, "doc_id bigint, text string, source string")
    return add_conflicting_columns(df.repartition(3))


def make_embeddings_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    df = literal_rows(spark, rows, "vec_id bigint, embedding array<float>")
    return add_conflicting_columns(df.repartition(3))


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random words replaced, deleted or inserted."""
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = [
            f"e{rng.randrange(3)}"
        ] * rng.randrange(2)
    return " ".join(words)


@cache
def library_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer(name))


def encode_with_reference_tokenizer(name: str, text: str | None) -> list[int]:
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def query_corpus(corpus_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'"
            )
        return connection.sql(sql).fetchall()
