"""Corpus table readers and helpers for joining results back to their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.operators.joins import Lookup
from staycast.session import configure
from staycast.sources.inputs import table_path

# Half of Spark's minimum file split size: a table with less than this per core leaves most cores idle.
_BYTES_PER_CORE = 2 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``benchmark`` table with all of its columns."""
    return configure(spark).read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning across all cores only if it is too small for Spark to split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        docs.repartition(num_cores)
        if size_bytes <= num_cores * _BYTES_PER_CORE
        else docs
    )


def document_key() -> Column:
    """Build a key that distinguishes documents even with null or duplicate ids. It sorts by id, nulls first."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")


def content_digest(text: Column | str) -> Column:
    """Return a 16-byte MD5 digest to shuffle in place of the full text."""
    return F.unhex(F.md5(text))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack each document into a ``key`` and a ``row`` struct to avoid name collisions with intermediate columns."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def row_with_text(docs: DataFrame, text: Column) -> Column:
    """Replace the text in the packed ``row``, updating ``n_chars`` if the documents have that column."""
    row = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        return row.withField(
            "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
        )
    return row


def exclude_by_key(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose ``key`` does not appear in ``excluded``."""
    return (
        pack_documents(docs)
        .join(Lookup.stored(excluded.select("key")).hinted, "key", "left_anti")
        .select("row.*")
    )


def drop_duplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate rows by id and text. Texts are shuffled only if there are duplicate ids."""
    duplicate_ids = docs.select("doc_id").groupBy("doc_id").count().filter("count > 1")
    return docs if duplicate_ids.isEmpty() else docs.dropDuplicates(["doc_id", "text"])
