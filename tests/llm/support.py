"""Test helpers for generating synthetic text and small DataFrames."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' intermediate columns, and one that needs quoting.
CLASHING_NAMES = (
    "key",
    "row",
    "member",
    "bucket",
    "size",
    "kept",
    "spans",
    "line",
    "n_words",
    "host",
    "digest",
    "a.b",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def generate_words(rng: random.Random, count: int) -> list[str]:
    syllables = "ka lo mi ru té so vi nu pä zo ti ly".split()
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def generate_prose(rng: random.Random, n_sentences: int = 10) -> str:
    """Generate a single line of twelve-word sentences."""
    template = "The {} of {} {} is {} {} and {} {} {}."
    return " ".join(
        template.format(*generate_words(rng, 8)) for _ in range(n_sentences)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(f"own {name}") for name in CLASHING_NAMES})


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from (id, text) pairs, with extra columns to catch name collisions."""
    return with_clashing_columns(
        spark.createDataFrame(list(rows), "doc_id long, text string")
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return create_documents_df(spark, enumerate(texts))


def collect_sorted(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts, sorted by the first column with nulls first."""
    return df.toArrow().sort_by(df.columns[0], null_placement="at_start").to_pylist()


def collect_column(df: DataFrame, column: str) -> list:
    return [row[column] for row in collect_sorted(df)]
