"""Vectorized byte operations, tokenization and n-gram hashing for text batches in Arrow tasks."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from staycast.llm.arrays import counts_to_offsets, batch_slices, splitmix64_mix

# Intermediate arrays use about 30 times as much memory as the input text, so process texts in batches.
SLICE_BYTES = 1 << 20

# Character classes that define which bytes belong to a token.
NON_SPACE = rb"[^\x20\x09-\x0D]"
ALPHANUMERIC = rb"[0-9A-Za-z\x80-\xFF]"

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_text_batches(
    texts: pa.Array, batch_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield batches of whole texts totaling about ``batch_bytes``, replacing nulls with empty strings."""
    texts = texts.fill_null("")
    return (
        texts[batch_slice]
        for batch_slice in batch_slices(pc.binary_length(texts).to_numpy(), batch_bytes)
    )


def map_texts(
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    batch_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``function`` to the ``text`` column in batches. It must return one value per text."""

    @F.arrow_udf(result_type)
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(batch) for batch in iter_text_batches(texts, batch_bytes)]
        )

    return apply_in_batches("text")


class TextBytes:
    """A buffer of concatenated UTF-8 texts. Text ``i`` starts at ``offsets[i]`` and is followed by one separator."""

    def __init__(self, texts: pa.Array, separator: bytes = b"\n"):
        encoded = texts.cast(pa.large_binary())
        self.raw = separator.join([*encoded.to_pylist(), b""])
        self.data = np.frombuffer(self.raw, np.uint8)
        self.offsets = counts_to_offsets(pc.binary_length(encoded).to_numpy() + 1)

    def mask(self, byte_class: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that match a regex character class."""
        matching_bytes = b"".join(re.findall(byte_class, bytes(range(256))))
        return np.frombuffer(
            self.raw.translate(bytes(byte in matching_bytes for byte in range(256))),
            bool,
        )

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def code_points(self, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions to code point offsets relative to the start of each text."""
        continuations = np.flatnonzero((self.data & 0xC0) == 0x80)
        text_starts = self.offsets[self.owners(positions)]
        n_continuations = np.searchsorted(continuations, positions) - np.searchsorted(
            continuations, text_starts
        )
        return positions - text_starts - n_continuations


def dictionary_encode(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode the strings delimited by ``offsets`` and return the indices and the dictionary."""
    strings = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    encoded = strings.dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


class TokenizedTexts:
    """A flattened token sequence for a batch of texts, where text ``i`` spans ``bounds[i]`` to ``bounds[i + 1]``.

    For each token, ``starts`` and ``ends`` hold its byte range, ``ids`` its index in ``vocabulary`` and
    ``owners`` the index of its text. Lowercasing is ASCII-only.
    """

    def __init__(self, texts: pa.Array, token_byte_class: bytes, lower: bool = True):
        self.bytes = TextBytes(pc.ascii_lower(texts) if lower else texts)
        token_mask = self.bytes.mask(token_byte_class)
        boundaries = np.flatnonzero(np.diff(token_mask, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.ids, self.vocabulary = dictionary_encode(
            self.bytes.data[token_mask], counts_to_offsets(self.ends - self.starts)
        )
        self.bounds = np.searchsorted(self.starts, self.bytes.offsets)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of tokens from each token (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.ids))

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text."""
        return np.diff(counts_to_offsets(values)[self.bounds])

    def spelled(self, start: int, stop: int) -> list[str]:
        """Decode the tokens in ``[start, stop)`` to strings."""
        return self.vocabulary.take(self.ids[start:stop]).to_pylist()

    def window_hashes(self, ngram_size: int) -> np.ndarray:
        """Return a deterministic 64-bit hash of the n-gram starting at each token, truncated at the end of its text."""
        token_hashes = pd.util.hash_array(
            self.vocabulary.to_numpy(zero_copy_only=False), categorize=False
        )[self.ids]
        remaining = self.remaining()
        ngram_hashes = token_hashes.copy()
        for offset in range(1, ngram_size):
            ngram_hashes *= _ODD_MULTIPLIER
            ngram_hashes[:-offset] += token_hashes[offset:] * (
                remaining[:-offset] > offset
            )
        return splitmix64_mix(ngram_hashes)
