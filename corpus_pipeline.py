"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes a SparkSession, the previous stage's output, and the data directory. Extra columns
pass through regardless of name, IDs may be null or duplicated, and empty input yields empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staycast.llm.corpus import read_corpus_table, read_documents
from staycast.llm.decontamination import remove_contaminated
from staycast.llm.line_dedup import remove_duplicate_lines
from staycast.llm.mixing import MixPlan
from staycast.llm.near_dedup import remove_near_duplicates
from staycast.llm.quality import remove_low_quality
from staycast.session import configure
from staycast.sources.scratch import materialize, workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null, empty or very short text."""
    configure(spark)
    return remove_low_quality(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus, keeping the first occurrence by document ID and line position.

    Documents that lose all their lines are dropped. Null and blank texts are left unchanged, and
    fully duplicated rows are preserved.
    """
    configure(spark)
    return remove_duplicate_lines(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest ID. Documents with no words are all kept."""
    configure(spark)
    return remove_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the ``benchmark`` table in ``sf_dir``. Documents with no words are kept."""
    return remove_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the mix.

    Returns one row per sampled copy and excludes documents with no words. Adds ``epoch``, ``slot``
    and ``taken``, overwriting any existing columns with those names.
    """
    configure(spark)
    return MixPlan(docs).documents()


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each output to scratch storage."""
    docs = read_documents(spark, sf_dir)
    *filter_stages, (_, last_stage) = STAGES
    with workspace() as persist_result:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return persist_result(last_stage(spark, docs, sf_dir))
