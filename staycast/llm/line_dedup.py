"""Exact and fuzzy line-level deduplication across the corpus.

If a line is split into ``max_edits + 1`` segments, any line within ``max_edits`` edits contains one of
them unchanged at a similar position (Li et al., "Pass-Join", 2011). Segments are therefore indexed,
substrings probe that index, and only lines that share a bucket are compared.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.llm.arrays import is_run_start
from staycast.llm.buckets import into_tiles, map_tiles, iter_candidate_pairs
from staycast.llm.corpus import (
    content_digest,
    document_key,
    pack_documents,
    row_with_text,
)
from staycast.llm.edit_distance import MAX_EDIT_DISTANCE, EncodedStrings
from staycast.operators.joins import Lookup
from staycast.sources.scratch import materialize, workspace

MAX_EDITS = 2
MIN_FUZZY_LENGTH = 20
BLOCK_LINES = 2_000

# Lines longer than this count as more than one line toward the block size.
_LINE_CHARS = 500

# Splitting a hot bucket may increase its pair count by this fraction, since it shortens the texts for the next split.
_SPLIT_SLACK = 0.1


def find_duplicate_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    min_length: int = MIN_FUZZY_LENGTH,
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """Return one row per duplicate line: its location (``place``), the ``original`` location and their edit ``distance``.

    A location is a document ``key`` and a zero-based ``line`` number, and defines the line order: null ids
    first, equal ids by text hash. The original is the first identical line or, for a first occurrence,
    the earliest line within ``max_edits`` code point insertions, deletions and substitutions.
    Lines shorter than ``min_length`` only match exactly. Blank lines and null texts match nothing.
    Rows with the same id and text are one document. ``block_lines`` controls task size and does not affect results.
    """
    if not 0 <= max_edits <= MAX_EDIT_DISTANCE:
        raise ValueError(f"max_edits must be between 0 and {MAX_EDIT_DISTANCE}")
    lines = (
        docs.select(document_key(), "text")
        .select("key", F.posexplode(F.split("text", "\n")).alias("line", "text"))
        .filter(_has_word(F.col("text")))
        .select(
            F.struct("key", "line").alias("place"),
            content_digest("text").alias("member"),
            "text",
        )
    )
    with workspace() as persist_result:
        signatures = materialize(
            _with_buckets(lines, "text", F.lit(0), max_edits).drop("text")
        )
        occurrences = signatures.groupBy("member").agg(
            F.min("place").alias("original"), F.count("*").alias("copies")
        )
        originals = Lookup.stored(occurrences.filter("copies > 1").drop("copies"))
        with_originals = originals.attach(signatures, ["member"], "left")
        exact_duplicates = with_originals.filter("place <> original").select(
            "place", "original", F.lit(0).alias("distance")
        )

        distinct_lines = with_originals.filter(
            f"(original IS NULL OR place = original) AND length >= {min_length}"
        )
        buckets_by_line = (
            _find_candidate_entries(distinct_lines, max_edits)
            .groupBy("place")
            .agg(F.expr("collect_set(struct(bucket, cut)) AS filed"))
        )
        entries = lines.join(Lookup.stored(buckets_by_line).hinted, "place").select(
            *lines.columns, F.inline("filed")
        )
        entries = _split_hot_buckets(materialize(entries), max_edits, block_lines)
        return persist_result(
            exact_duplicates.unionByName(
                _find_earliest_fuzzy_matches(entries, max_edits, block_lines)
            )
        )


def dedup_lines(docs: DataFrame, **options: int) -> DataFrame:
    """Return each row's ``doc_id``, non-blank ``n_lines``, duplicate counts (``n_exact``, ``n_near``) and deduplicated ``text``.

    ``removed`` lists the removed line numbers. A null text stays null, and duplicate rows get
    the same result. See :func:`find_duplicate_lines` for the matching rules and options.
    """
    return _apply_line_dedup(docs, options).select(
        "row.doc_id", "n_lines", "n_exact", "n_near", "removed", "row.text"
    )


def remove_duplicate_lines(docs: DataFrame, **options: int) -> DataFrame:
    """Deduplicate texts as in :func:`dedup_lines`, dropping documents whose non-blank lines were all removed."""
    return (
        _apply_line_dedup(docs, options)
        .filter("size(removed) = 0 OR size(removed) < n_lines")
        .select("row.*")
    )


def _has_word(line: Column) -> Column:
    return line.rlike(r"[^\x20\x09-\x0D]")


def _apply_line_dedup(docs: DataFrame, options: dict[str, int]) -> DataFrame:
    duplicates_by_doc = (
        find_duplicate_lines(docs, **options)
        .groupBy(F.col("place.key").alias("key"))
        .agg(
            F.sort_array(F.collect_set("place.line")).alias("removed"),
            F.expr("count_if(distance > 0) AS n_near"),
        )
    )
    docs_with_lines = (
        pack_documents(docs)
        .join(Lookup.stored(duplicates_by_doc).hinted, "key", "left")
        .select(
            "row",
            F.split("row.text", "\n").alias("lines"),
            F.coalesce("removed", F.array()).alias("removed"),
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
        )
    )
    retained_lines = F.expr(
        "transform(array_except(sequence(0, size(lines) - 1), removed), line -> lines[line])"
    )
    deduplicated_row = row_with_text(docs, F.array_join(retained_lines, "\n"))
    return docs_with_lines.select(
        F.when(F.size("removed") == 0, F.col("row"))
        .otherwise(deduplicated_row)
        .alias("row"),
        F.coalesce(F.array_size(F.filter("lines", _has_word)), F.lit(0))
        .cast("long")
        .alias("n_lines"),
        (F.size("removed") - F.col("n_near")).alias("n_exact"),
        "n_near",
        "removed",
    )


def _segment_width(length: Column, max_edits: int) -> Column:
    """Compute the segment width. Long lines of similar length share a width, so most lines probe only one index."""
    base_width = F.floor(F.greatest(length, F.lit(0)) / (max_edits + 1)).cast("int")
    return F.when(base_width >= 16, base_width - base_width % 8).otherwise(base_width)


def _segment_specs(max_edits: int) -> list[tuple[int, Column, Column]]:
    """Return (segment index, one-based start, width) for each substring used as a bucket key.

    The line's own segments come first, then its probes for lines of the same segment width, then the same specs
    for the narrower width. At least one unchanged segment has no more edits on either side than there are
    segments on that side, so each is anchored to the nearer end of the line and shifted by at most that count.
    """
    shifts = sorted(range(-max_edits, max_edits + 1), key=abs)
    specs = []
    for width, shift, n_before in product(
        [F.col("width"), F.col("narrower")], shifts, range(max_edits + 1)
    ):
        n_after = max_edits - n_before
        if abs(shift) <= min(n_before, n_after):
            start = (
                n_before * width
                if n_before <= n_after
                else F.col("length") - (n_after + 1) * width
            )
            specs.append((n_before, start + shift + 1, width))
    return specs


def _with_segment_widths(lines: DataFrame, text: str, max_edits: int) -> DataFrame:
    length = F.col("length")
    widths = {
        "width": _segment_width(length, max_edits),
        "narrower": _segment_width(length - max_edits, max_edits),
    }
    return lines.withColumn("length", F.length(text)).withColumns(widths)


def _with_buckets(
    lines: DataFrame, text: str, scope: Column, max_edits: int
) -> DataFrame:
    """Add the ``length`` of the named column and the hash ``buckets`` of its segments and probes."""
    hashes = [
        F.xxhash64(scope, F.lit(n), F.substr(text, start, width))
        for n, start, width in _segment_specs(max_edits)
    ]
    buckets = F.when(F.expr("narrower < width"), F.array(*hashes)).otherwise(
        F.array(*hashes[: len(hashes) // 2])
    )
    return _with_segment_widths(lines, text, max_edits).select(
        *lines.columns, "length", buckets.alias("buckets")
    )


def _find_candidate_entries(signatures: DataFrame, max_edits: int) -> DataFrame:
    """Return the entries of buckets where an indexed segment collides with another line. ``cut`` is the segment spec index."""
    entries = signatures.selectExpr("*", "posexplode(buckets) AS (cut, bucket)").drop(
        "buckets", "length"
    )
    bucket_collisions = entries.groupBy("bucket").agg(
        F.expr(f"min(cut) <= {max_edits} AND count(*) > 1 AS met")
    )
    return Lookup.stored(bucket_collisions.filter("met").select("bucket")).attach(
        entries, ["bucket"]
    )


def _split_hot_buckets(
    entries: DataFrame, max_edits: int, block_lines: int
) -> DataFrame:
    """Split hot buckets by reindexing each line's ``core``, the text left after removing what the whole bucket shares.

    Near-duplicate lines have near-duplicate cores, so no match is lost. A bucket is not split if that would add work.
    """
    columns, finalized_entries = entries.columns, []
    entries = entries.withColumn("core", F.col("text"))
    while (
        hot_buckets := Lookup.stored(
            entries.groupBy("bucket").count().filter(f"count > {block_lines}")
        )
    ).size:
        cores = _trim_cores(hot_buckets.attach(entries, ["bucket"]), max_edits)
        child_entries = materialize(
            _find_candidate_entries(
                _with_buckets(cores, "core", F.col("parent"), max_edits), max_edits
            )
        )
        child_sizes = child_entries.groupBy("parent", "bucket").count()
        pair_counts = child_sizes.groupBy(F.col("parent").alias("bucket")).agg(
            F.expr("sum(pow(count, 2)) AS pairs")
        )
        split_condition = f"coalesce(pairs, 0) <= {1 + _SPLIT_SLACK} * pow(count, 2)"
        buckets_to_split = Lookup.stored(
            hot_buckets.rows.join(pair_counts, "bucket", "left")
            .filter(split_condition)
            .select("bucket", "count")
        )
        finalized_entries.append(
            buckets_to_split.attach(entries, ["bucket"], "left")
            .filter("count IS NULL")
            .select(columns)
        )
        parent_buckets = Lookup(
            buckets_to_split.rows.selectExpr("bucket AS parent"), buckets_to_split.size
        )
        entries = materialize(
            parent_buckets.attach(child_entries, ["parent"]).drop("parent")
        )
    return reduce(DataFrame.union, finalized_entries, entries.select(columns))


def _trim_cores(entries: DataFrame, max_edits: int) -> DataFrame:
    """Strip the bucket's segment, common prefix and common suffix from each core, and rename ``bucket`` to ``parent``."""

    def common_prefix_length(text: str) -> Column:
        char_matches = f"zip_with(split(min({text}), ''), split(max({text}), ''), (x, y) -> x <=> y)"
        return F.expr(
            f"int(least(array_position(array_append({char_matches}, false), false) - 1, min(length({text}))))"
        )

    segment = F.get(
        F.array(
            *(F.array(start, width) for _, start, width in _segment_specs(max_edits))
        ),
        "cut",
    )
    remainder = F.overlay(
        "core", F.lit(""), F.greatest(segment[0], F.lit(1)), segment[1]
    )
    remainders = _with_segment_widths(entries, "core", max_edits).withColumn(
        "core", remainder
    )
    remainders = materialize(
        remainders.selectExpr(
            "bucket AS parent", "place", "member", "text", "core"
        ).distinct()
    )
    affix_lengths = remainders.groupBy("parent").agg(
        common_prefix_length("core").alias("head"),
        F.least(
            common_prefix_length("reverse(core)"),
            F.min(F.length("core")) - common_prefix_length("core"),
        ).alias("tail"),
    )
    trimmed_core = F.expr("substr(core, head + 1, length(core) - head - tail)")
    return materialize(
        Lookup.stored(affix_lengths)
        .attach(remainders, ["parent"])
        .withColumn("core", trimmed_core)
        .select(remainders.columns)
    )


def _find_earliest_fuzzy_matches(
    entries: DataFrame, max_edits: int, block_lines: int
) -> DataFrame:
    weighted_entries = entries.selectExpr(
        "*", "member AS party", f"greatest(length(text), {_LINE_CHARS}) AS weight"
    )
    tiles = into_tiles(weighted_entries, block_lines * _LINE_CHARS).drop(
        "bucket", "member", "weight"
    )
    location_type = entries.schema["place"].dataType.simpleString()
    schema = f"place {location_type}, original {location_type}, distance int"
    matches = map_tiles(
        tiles, ["place"], partial(_search_tiles, max_edits=max_edits), schema
    )
    return (
        matches.groupBy("place")
        .agg(F.min(F.struct("original", "distance")).alias("first"))
        .select("place", "first.*")
    )


def _search_tiles(tiles: pa.RecordBatch, max_edits: int) -> pa.RecordBatch:
    """For each line, find the earliest line in its tile that is within ``max_edits`` edits."""
    strings = EncodedStrings(tiles["text"])
    is_indexed = tiles["cut"].to_numpy() <= max_edits
    is_unmatched = np.ones(len(tiles), bool)
    originals = np.zeros(len(tiles), np.int64)
    distances = np.zeros(len(tiles), np.int32)
    for rows, candidates in iter_candidate_pairs(tiles, is_unmatched):
        has_indexed_segment = is_indexed[rows] | is_indexed[candidates]
        rows = rows[has_indexed_segment]
        candidates = candidates[has_indexed_segment]
        pair_distances = strings.distances(rows, candidates, max_edits)
        matches = np.flatnonzero(pair_distances <= max_edits)
        first_matches = matches[is_run_start(rows[matches])]
        originals[rows[first_matches]], distances[rows[first_matches]] = (
            candidates[first_matches],
            pair_distances[first_matches],
        )
        is_unmatched[rows[first_matches]] = False
    matched_rows = np.flatnonzero(~is_unmatched)
    locations = tiles["place"]
    return pa.record_batch(
        {
            "place": locations.take(matched_rows),
            "original": locations.take(originals[matched_rows]),
            "distance": distances[matched_rows],
        }
    )
