"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards and builds a word-level suffix array for each. Every suffix
of every benchmark item is looked up in every shard by binary search, and each match is extended to
its full length. The corpus is never shuffled; it is scanned once per size-bounded benchmark block.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.llm.arrays import (
    is_run_start,
    counts_to_offsets,
    to_list_array,
    batch_slices,
    concat_ranges,
    to_struct_array,
)
from staycast.llm.corpus import document_key, exclude_by_key
from staycast.llm.suffix_array import SuffixArray
from staycast.llm.words import ALPHANUMERIC, TokenizedTexts, map_texts
from staycast.sources.scratch import materialize

WINDOW_WORDS = 10
BLOCK_BYTES = 8 << 20

# A shard cannot span Arrow batches, so larger shards need a higher spark.sql.execution.arrow.maxBytesPerBatch.
SHARD_BYTES = 4 << 20

_ITEM_OVERHEAD_BYTES = 32
_MATCHES_PER_BATCH = 1 << 19
_NOT_FOUND = -1

# Spans from different blocks may overlap, so count only the words beyond the furthest end seen so far.
_SPAN_WORD_COUNT_SQL = """
    aggregate(spans, struct(0L AS hit, 0L AS reach), (seen, span) -> struct(
        seen.hit + greatest(span.end - greatest(span.start, seen.reach), 0) AS hit,
        greatest(seen.reach, span.end) AS reach)).hit"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, contaminated ``spans``, ``matches`` and ``key`` for each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. ``n_hit`` counts
    the words in ``spans``: those in a match of ``window_words`` consecutive item words, or of an entire shorter item.
    ``matches`` holds the longest verbatim match for each matching item, with ties going to the earliest:
    ``item_id``, ``item_start``, ``start`` and ``length``. All positions are zero-based word offsets.

    Null texts have no words, and an item without words matches nothing. Null ids are treated like any other id.
    Rows with the same id and text are one document. ``shard_bytes`` and ``block_bytes`` do not affect counts or matches.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.select(
        "item_id", F.coalesce("text", F.lit("")).alias("text")
    ).distinct()
    total_bytes = (
        items.select(F.sum(F.octet_length("text") + _ITEM_OVERHEAD_BYTES)).first()[0]
        or 1
    )
    n_blocks = math.ceil(total_bytes / block_bytes)
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    block_results = (
        _search_benchmark_block(
            docs, items.filter(block_id == i), window_words, shard_bytes
        )
        for i in range(n_blocks)
    )
    return (
        reduce(DataFrame.union, block_results)
        .distinct()
        .groupBy("key", "n_words")
        .agg(
            *(
                F.sort_array(F.flatten(F.collect_list(name))).alias(name)
                for name in ("spans", "matches")
            )
        )
        .select(
            "key.doc_id",
            "n_words",
            F.expr(_SPAN_WORD_COUNT_SQL).alias("n_hit"),
            "spans",
            "matches",
            "key",
        )
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, including their duplicates. Other rows are unchanged."""
    return exclude_by_key(
        docs, find_contamination(docs, benchmark, **options).filter("size(spans) > 0")
    )


def _search_benchmark_block(
    docs: DataFrame, items: DataFrame, window_words: int, shard_bytes: int
) -> DataFrame:
    """Scan the corpus once for matches against a single benchmark block."""
    block = _BenchmarkBlock(items.toArrow(), window_words)
    item_id_type = items.schema["item_id"].dataType.simpleString()
    schema = f"""n_words bigint, spans array<struct<start: bigint, end: bigint>>,
        matches array<struct<item_id: {item_id_type}, item_start: bigint, start: bigint, length: bigint>>"""
    search_result = map_texts(block.search, schema, shard_bytes)
    return materialize(
        docs.select(document_key(), search_result.alias("found")).select(
            "key", "found.*"
        )
    )


class _TokenLayout:
    """Word positions in a concatenated token array where each text is followed by a sentinel."""

    def __init__(self, words: TokenizedTexts):
        self.firsts = words.bounds + np.arange(len(words.bounds))
        self.positions = np.arange(len(words.ids)) + words.owners

    def tokens(
        self, word_tokens: np.ndarray, sentinels: np.ndarray | int
    ) -> np.ndarray:
        tokens = np.empty(self.firsts[-1], np.int64)
        tokens[self.positions], tokens[self.firsts[1:] - 1] = word_tokens, sentinels
        return tokens

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each position to its text index and its word offset within that text."""
        text_indices = np.searchsorted(self.firsts, positions, "right") - 1
        return text_indices, positions - self.firsts[text_indices]


class _BenchmarkBlock:
    """A block of benchmark items, split into the suffixes that are at least one window long."""

    def __init__(self, items: pa.Table, window_words: int):
        words = TokenizedTexts(items["text"].combine_chunks(), ALPHANUMERIC)
        widths = np.minimum(words.counts, window_words)[words.owners]
        has_full_window = words.remaining() >= widths
        self._item_ids = items["item_id"].combine_chunks()
        self._ids = words.ids
        self._vocabulary = words.vocabulary
        self._layout = _TokenLayout(words)
        self._depth = window_words
        self._starts = self._layout.positions[has_full_window]
        self._widths = widths[has_full_window]

    def search(self, shard: pa.Array) -> pa.StructArray:
        words = TokenizedTexts(shard, ALPHANUMERIC)
        layout = _TokenLayout(words)
        tokens = layout.tokens(words.ids, len(words.vocabulary) + np.arange(len(shard)))
        shard_token_ids = (
            pc.index_in(self._vocabulary, words.vocabulary)
            .fill_null(_NOT_FOUND)
            .to_numpy()
        )
        pattern = self._layout.tokens(shard_token_ids[self._ids], _NOT_FOUND)
        # Most windows contain a word missing from the shard's vocabulary and can be skipped.
        missing_prefix_sum = counts_to_offsets(pattern == _NOT_FOUND)
        is_candidate = (
            missing_prefix_sum[self._starts + self._widths]
            == missing_prefix_sum[self._starts]
        )
        index = SuffixArray(tokens, self._depth)
        query_starts = self._starts[is_candidate]
        low, high = index.find(pattern, query_starts, self._widths[is_candidate])

        counts = high - low
        coverage_deltas = np.zeros(len(tokens), np.int64)
        longest = np.empty((3, 0), np.int64)
        for batch in batch_slices(counts, _MATCHES_PER_BATCH):
            seed_matches = (
                np.repeat(query_starts[batch], counts[batch]),
                index.suffixes[concat_ranges(low[batch], counts[batch])],
            )
            matches = _, starts, lengths = _find_maximal_matches(
                pattern, tokens, *seed_matches
            )
            np.add.at(coverage_deltas, starts, 1)
            np.add.at(coverage_deltas, starts + lengths, -1)
            longest = self._longest(np.concatenate([longest, matches], axis=1), layout)

        span_text_indices, span_bounds = layout.locate(
            np.flatnonzero(np.diff(np.cumsum(coverage_deltas) > 0, prepend=False))
        )
        (item_indices, item_starts), (text_indices, starts) = self._layout.locate(
            longest[0]
        ), layout.locate(longest[1])
        matches = to_struct_array(
            item_id=self._item_ids.take(item_indices),
            item_start=item_starts,
            start=starts,
            length=longest[2],
        )
        return to_struct_array(
            n_words=words.counts,
            spans=to_list_array(
                to_struct_array(start=span_bounds[0::2], end=span_bounds[1::2]),
                span_text_indices[0::2],
                len(shard),
            ),
            matches=to_list_array(matches, text_indices, len(shard)),
        )

    def _longest(self, matches: np.ndarray, layout: _TokenLayout) -> np.ndarray:
        """Return the longest match for each document and item, ordered by document."""
        item_positions, shard_positions, lengths = matches
        item_indices = self._layout.locate(item_positions)[0]
        text_indices = layout.locate(shard_positions)[0]
        order = np.lexsort(
            (item_positions, shard_positions, -lengths, item_indices, text_indices)
        )
        return matches[:, order[is_run_start(text_indices[order], item_indices[order])]]


def _find_maximal_matches(
    pattern: np.ndarray,
    tokens: np.ndarray,
    item_positions: np.ndarray,
    shard_positions: np.ndarray,
) -> np.ndarray:
    """Return the position pairs that start a maximal match, with the match lengths. Sentinels never match."""
    is_match_start = pattern[item_positions - 1] != tokens[shard_positions - 1]
    item_positions = item_positions[is_match_start]
    shard_positions = shard_positions[is_match_start]
    lengths = np.zeros(len(item_positions), np.int64)
    active = np.arange(len(item_positions))
    depth = 0
    while len(
        active := active[
            pattern[item_positions[active] + depth]
            == tokens[shard_positions[active] + depth]
        ]
    ):
        depth += 1
        lengths[active] = depth
    return np.array([item_positions, shard_positions, lengths])
