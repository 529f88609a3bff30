"""Detect license text in documents.

Templates and documents are reduced to winnowed fingerprints (Schleimer et al., "Winnowing", 2003).
When enough of a template's fingerprints match at roughly the same offset, a banded local alignment
around that offset measures the template's coverage.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from staycast.llm.arrays import (
    is_run_start,
    counts_to_offsets,
    to_list_array,
    concat_ranges,
    to_struct_array,
)
from staycast.llm.license_templates import TEMPLATES, LicenseTemplate
from staycast.llm.words import ALPHANUMERIC, TokenizedTexts, map_texts

MIN_COVERAGE = 0.8
BAND_WORDS = 16

# Any three consecutive words shared with a template yield a common fingerprint, since notices can be that short.
_GRAM_WORDS, _WINDOW_GRAMS = 2, 2
_MIN_TEMPLATE_WORDS = _GRAM_WORDS + _WINDOW_GRAMS - 1

_MATCH_SCORE, _EDIT_PENALTY = 2, 1


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
    band_words: int = BAND_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``matches`` (``license``, ``coverage``, ``start`` and exclusive ``end``).

    Coverage is the fraction of a template's words found in order, ignoring case, punctuation and line
    breaks; insertions and deletions may shift them by up to ``band_words``. Overlapping matches are
    resolved by highest alignment score, then highest coverage, then template order.
    Spans are code point offsets, ordered by start. A null text has no matches. Rows are scanned
    independently without a shuffle, so ids may be null or duplicated.
    """
    index = _TemplateIndex(templates, min_coverage, band_words)
    matches = map_texts(
        index.scan,
        "array<struct<license: string, coverage: double, start: bigint, end: bigint>>",
    )
    return docs.select("doc_id", matches.alias("matches"))


def winnow(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the n-grams with the minimum hash in each window of a text."""
    hashes = words.window_hashes(_GRAM_WORDS)
    window_starts = min_positions = np.flatnonzero(
        words.remaining() >= _MIN_TEMPLATE_WORDS
    )
    for offset in range(1, _WINDOW_GRAMS):
        min_positions = np.where(
            hashes[window_starts + offset] <= hashes[min_positions],
            window_starts + offset,
            min_positions,
        )
    positions = min_positions[is_run_start(min_positions)]
    return positions, hashes[positions]


class Alignment(NamedTuple):
    """A local alignment. ``matched`` is a bitset of the template words found between ``start`` and ``stop`` in the text."""

    score: int = 0
    start: int = 0
    stop: int = 0
    matched: int = 0


def align(
    template: Sequence[str], text: Sequence[str], min_offset: int, max_offset: int
) -> Alignment:
    """Return the best Smith-Waterman alignment pairing word ``i`` only with words ``i + min_offset`` to ``i + max_offset``."""
    best = empty = Alignment()
    prev_row: dict[int, Alignment] = {}
    for i, word in enumerate(template):
        row = {}
        for j in range(max(i + min_offset, 0), min(i + max_offset + 1, len(text))):
            diagonal = prev_row.get(j - 1, empty)
            best_predecessor = max(
                diagonal, prev_row.get(j, empty), row.get(j - 1, empty)
            )
            if (
                word == text[j]
                and diagonal.score + _MATCH_SCORE
                >= best_predecessor.score - _EDIT_PENALTY
            ):
                start = diagonal.start if diagonal.score else j
                row[j] = Alignment(
                    diagonal.score + _MATCH_SCORE,
                    start,
                    j + 1,
                    diagonal.matched | 1 << i,
                )
                best = max(best, row[j])
            elif best_predecessor.score > _EDIT_PENALTY:
                row[j] = Alignment(
                    best_predecessor.score - _EDIT_PENALTY, *best_predecessor[1:]
                )
        prev_row = row
    return best


class _Match(NamedTuple):
    start: int
    stop: int
    template: int
    score: int
    coverage: float


class _TemplateIndex:
    """An inverted index from fingerprints to their positions in the templates."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], min_coverage: float, band_words: int
    ):
        words = TokenizedTexts(
            pa.array([template.text for template in templates], pa.string()),
            ALPHANUMERIC,
        )
        required = TokenizedTexts(
            pa.array([template.required for template in templates], pa.string()),
            ALPHANUMERIC,
        )
        if not templates or words.counts.min() < _MIN_TEMPLATE_WORDS:
            raise ValueError(
                f"templates of at least {_MIN_TEMPLATE_WORDS} words are needed"
            )
        self._licenses = pa.array([template.license for template in templates])
        self._words = [
            words.spelled(*words.bounds[n : n + 2]) for n in range(len(templates))
        ]
        self._required = [
            set(required.spelled(*required.bounds[n : n + 2]))
            for n in range(len(templates))
        ]
        self._min_coverage = min_coverage
        self._bands = np.minimum(words.counts // 2, band_words)

        positions, hashes = winnow(words)
        positions = positions[np.argsort(hashes)]
        self._hashes, counts = np.unique(hashes, return_counts=True)
        self._postings = counts_to_offsets(counts)
        self._templates = words.owners[positions]
        self._offsets = positions - words.bounds[self._templates]
        # A missing word changes the fingerprints of nearby windows, so the hit threshold is well below min_coverage.
        self._min_hits = np.ceil(
            np.bincount(self._templates) * min_coverage / 4
        ).astype(np.int64)

    def scan(self, texts: pa.Array) -> pa.ListArray:
        words = TokenizedTexts(texts, ALPHANUMERIC)
        verified_matches = [
            match
            for candidate in self._candidates(words)
            for match in self._verify(words, *candidate)
        ]
        is_covered = np.zeros(len(words.ids), bool)
        selected_matches = []
        for match in sorted(
            verified_matches,
            key=lambda match: (
                -match.score,
                -match.coverage,
                match.template,
                match.start,
            ),
        ):
            if not is_covered[match.start : match.stop].any():
                is_covered[match.start : match.stop] = True
                selected_matches.append(match)
        selected_matches.sort()
        word_starts, word_stops, template_indices = (
            np.array([match[:3] for match in selected_matches], np.int64)
            .reshape(-1, 3)
            .T
        )
        starts, ends = words.bytes.code_points(
            np.array([words.starts[word_starts], words.ends[word_stops - 1]])
        )
        coverage = np.array([match.coverage for match in selected_matches], float)
        matches = to_struct_array(
            license=self._licenses.take(template_indices),
            coverage=coverage,
            start=starts,
            end=ends,
        )
        return to_list_array(matches, words.owners[word_starts], len(texts))

    def _candidates(self, words: TokenizedTexts) -> Iterator[tuple[int, int, int, int]]:
        """Return (template index, text index, min start, max start) for each cluster with enough fingerprint hits."""
        positions, hashes = winnow(words)
        hash_indices = (
            pc.index_in(pa.array(hashes), pa.array(self._hashes))
            .fill_null(-1)
            .to_numpy()
        )
        positions = positions[hash_indices >= 0]
        hash_indices = hash_indices[hash_indices >= 0]
        counts = np.diff(self._postings)[hash_indices]
        postings = concat_ranges(self._postings[hash_indices], counts)
        positions = np.repeat(positions, counts)
        hits = np.array(
            [
                self._templates[postings],
                words.owners[positions],
                positions - self._offsets[postings],
            ]
        )
        template_indices, text_indices, starts = hits[:, np.lexsort(hits[::-1])]

        first = np.arange(len(starts))
        last = first + self._min_hits[template_indices] - 1
        first = first[last < len(starts)]
        last = last[last < len(starts)]
        is_same_group = (template_indices[first] == template_indices[last]) & (
            text_indices[first] == text_indices[last]
        )
        is_within_band = is_same_group & (
            starts[last] - starts[first] <= self._bands[template_indices[first]]
        )
        first = first[is_within_band]
        last = last[is_within_band]
        candidates = np.array(
            [template_indices[first], text_indices[first], starts[first], starts[last]]
        )
        return zip(*candidates[:, is_run_start(*candidates[:3])].tolist())

    def _verify(
        self,
        words: TokenizedTexts,
        template_index: int,
        text_index: int,
        min_start: int,
        max_start: int,
    ) -> Iterator[_Match]:
        template = self._words[template_index]
        required = self._required[template_index]
        band = int(self._bands[template_index])
        start = max(min_start - band, int(words.bounds[text_index]))
        candidate_words = words.spelled(
            start, min(max_start + band + len(template), words.bounds[text_index + 1])
        )
        vocabulary = set(candidate_words)
        if (
            required <= vocabulary
            and sum(word in vocabulary for word in template) / len(template)
            >= self._min_coverage
        ):
            alignment = align(
                template,
                candidate_words,
                min_start - band - start,
                max_start + band - start,
            )
            matched_words = [
                word for i, word in enumerate(template) if alignment.matched >> i & 1
            ]
            if (
                required <= set(matched_words)
                and (coverage := len(matched_words) / len(template))
                >= self._min_coverage
            ):
                yield _Match(
                    start + alignment.start,
                    start + alignment.stop,
                    template_index,
                    alignment.score,
                    coverage,
                )
