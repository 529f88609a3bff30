"""Flat reports that run each operator on its full table with the standard parameters.

Lists of findings are represented by digests so that two runs can be compared row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.llm import pii, secret_scan
from staycast.llm.corpus import read_corpus_table, read_documents
from staycast.llm.decontamination import find_contamination
from staycast.llm.license_scan import find_licenses
from staycast.llm.line_dedup import dedup_lines
from staycast.llm.mixing import MixPlan
from staycast.llm.near_dedup import find_near_duplicate_groups
from staycast.llm.quality import score_quality
from staycast.llm.url_filter import apply_url_rules
from staycast.llm.warc import extract_page_id, read_warc, write_warc
from staycast.sources.scratch import output_folder

# URL filter rules for the pages table, as (verdict, host, path prefix).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and digest of strict-format matches, and all spans, including learned ones."""
    pii_df = pii.find_personal_data(read_documents(spark, data_dir))
    by_kind_df = pii_df.withColumn(
        "spans", F.concat(*(_filter_spans_by_kind("spans", kind) for kind in pii.KINDS))
    )
    return _build_span_report(
        by_kind_df.withColumn("base", F.filter("spans", lambda span: span.is_seed)),
        pii.KINDS,
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC, read them back, and report each record's metadata. A corrupt record fails the job."""
    warc_files = write_warc(
        read_corpus_table(spark, data_dir, "pages"), output_folder(spark, out_dir)
    )
    corruption_error = F.raise_error(
        F.concat_ws(" ", "problem", F.lit("in"), "file", F.lit("at"), "offset")
    )
    return read_warc(warc_files, with_payload=False).select(
        F.when(F.isnull("problem"), extract_page_id("record_id"))
        .otherwise(corruption_error)
        .alias("page_id"),
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        extract_page_id("refers_to").alias("refers_to"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shingle count, near-duplicate group, and whether deduplication retains it."""
    return find_near_duplicate_groups(read_documents(spark, data_dir)).drop("key")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and digest of base-rule matches, and the spans from all rules."""
    kinds = tuple(rule.kind for rule in secret_scan.BASE_RULES)
    secrets_df = secret_scan.find_secrets(read_documents(spark, data_dir))
    return _build_span_report(
        secrets_df.withColumn("base", _filter_spans_by_kind("spans", *kinds)), kinds
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's size, its source's size and target, and how many of its words are allocated to the mix."""
    return MixPlan(read_documents(spark, data_dir)).allocation()


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's host, path, matching URL rule, and whether it is allowed."""
    rules = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules_df = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rules))
        .toDF("verdict", "host", "path")
    )
    return apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules_df)


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's named or quoted licenses, maximum coverage, and spans as license:start:end:coverage."""
    spans = F.transform(
        "matches",
        lambda m: F.concat_ws(":", m.license, m.start, m.end, F.round(m.coverage, 3)),
    )
    return find_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        F.size("matches").cast("long").alias("n_matches"),
        F.array_join(F.sort_array(F.array_distinct("matches.license")), ",").alias(
            "licenses"
        ),
        F.array_max("matches.coverage").alias("coverage"),
        F.array_join(spans, ",").alias("spans"),
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark overlap per document: matched word count, matched items, and longest verbatim match."""
    overlap_df = find_contamination(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    item_ids = F.sort_array(
        F.array_distinct(F.col("matches.item_id").cast("array<string>"))
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.coalesce(F.array_max("matches.length"), F.lit(0)).alias("longest_match"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's duplicate line count, which lines were removed, and the deduplicated text."""
    deduped_df = dedup_lines(read_documents(spark, data_dir))
    return deduped_df.withColumn(
        "removed", F.array_join(F.col("removed").cast("array<string>"), ",")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic counts, filter decision, probability of being high quality, and failed rules."""
    return score_quality(read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        "quality",
        F.array_join("objections", ",").alias("objections"),
    )


def _filter_spans_by_kind(spans: str, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span.kind.isin(*kinds))


def _build_span_report(findings_df: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    def format_spans(spans: str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    counts = [
        F.size(_filter_spans_by_kind("base", kind)).cast("long").alias(f"n_{kind}")
        for kind in kinds
    ]
    digest = F.sha2(format_spans("base"), 256).alias("base_sha256")
    return findings_df.select(
        "doc_id", *counts, digest, format_spans("spans").alias("spans")
    )
