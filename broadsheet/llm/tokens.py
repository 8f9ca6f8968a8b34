"""Vectorised tokenization and hashing of words, characters and n-grams for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from broadsheet.llm.arrays import GOLDEN_GAMMA, Ragged, mix64, concat_ranges

SPACE = ord(" ")
# Byte translation tables that lower-case A-Z and map word delimiters to spaces.
WHITESPACE_TRANSLATION = bytes(
    SPACE if bytes([byte]).isspace() else byte for byte in range(256)
).lower()
ALPHANUMERIC_TRANSLATION = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else SPACE for byte in range(256)
).lower()
# Latin-1 punctuation and spaces, plus the general and CJK punctuation blocks.
UNICODE_PUNCTUATION_PATTERN = r"[\x{80}-\x{bf}\x{2000}-\x{206f}\x{3000}-\x{303f}]"


@dataclass(frozen=True)
class WordSpans:
    """Byte offsets and lengths of the words in a batch of texts, with the word count of each text."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def hashes(self, prefix_bytes: int | None = None) -> Ragged:
        """Return a 64-bit hash of each word, or of its first `prefix_bytes` bytes, grouped by text."""
        lengths = (
            self.lengths
            if prefix_bytes is None
            else np.minimum(self.lengths, prefix_bytes)
        )
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)

        def read_chunks(offsets: np.ndarray, num_bytes: np.ndarray) -> np.ndarray:
            return uint64_view[offsets] << (8 * np.maximum(8 - num_bytes, 0)).astype(
                np.uint64
            )

        hashes = mix64(read_chunks(self.starts, lengths)) + lengths.astype(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        tail_chunk_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_chunk_counts)
        chunk_offsets = 8 * concat_ranges(
            np.ones_like(tail_chunk_counts), tail_chunk_counts
        )
        tail_hashes = mix64(
            read_chunks(
                self.starts[word_indices] + chunk_offsets,
                lengths[word_indices] - chunk_offsets,
            )
        ) + chunk_offsets.astype(np.uint64)
        hashes[long_words] += Ragged(mix64(tail_hashes), tail_chunk_counts).sums()
        return Ragged(mix64(hashes), self.counts)


def tokenize_whitespace(texts: pa.Array) -> WordSpans:
    """Split texts on ASCII whitespace and lower-case A-Z."""
    return _tokenize(texts, WHITESPACE_TRANSLATION)


def tokenize_alphanumeric(texts: pa.Array) -> WordSpans:
    """Split texts into lower-cased runs of letters and digits, dropping punctuation."""
    return _tokenize(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), UNICODE_PUNCTUATION_PATTERN, " "
        ),
        ALPHANUMERIC_TRANSLATION,
    )


def to_code_points(texts: pa.Array) -> Ragged:
    """Return the Unicode code points of each text."""
    encoded = "".join(texts.to_pylist()).encode("utf-32-le")
    return Ragged(
        np.frombuffer(encoded, "<u4"), pc.utf8_length(texts).to_numpy().astype(np.int64)
    )


def hash_ngrams(
    rows: Ragged, ngram_size: int, base: np.uint64 = GOLDEN_GAMMA
) -> Ragged:
    """Hash each n-gram as a polynomial in `base`, modulo 2**64.

    A row shorter than `ngram_size` is zero-padded to one n-gram, and an empty row yields none.
    """
    values = rows.values.astype(np.uint64, copy=False)
    sizes = rows.sizes
    padding = np.where(sizes > 0, np.maximum(ngram_size - sizes, 0), 0)
    if padding.any():
        values = np.insert(values, np.repeat(np.cumsum(sizes), padding), 0)
        sizes = sizes + padding
    hashes = values.copy()
    in_bounds = np.ones(len(values), bool)
    ends = np.cumsum(sizes)[sizes > 0]
    for offset in range(1, ngram_size):
        hashes *= base
        hashes[:-offset] += values[offset:]
        in_bounds[ends - offset] = False
    return Ragged(hashes[in_bounds], np.maximum(sizes - ngram_size + 1, 0))


def _tokenize(texts: pa.Array, translation: bytes) -> WordSpans:
    data = b" ".join(
        [b"", *texts.cast(pa.large_binary()).to_pylist(), b" " * 8]
    ).translate(translation)
    boundaries = np.flatnonzero(np.diff(np.frombuffer(data, np.uint8) != SPACE)) + 1
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2]
    text_ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1)
    return WordSpans(
        data,
        starts,
        ends - starts,
        np.diff(np.searchsorted(starts, text_ends), prepend=0),
    )
