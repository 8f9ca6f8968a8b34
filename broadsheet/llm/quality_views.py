"""Extract the two feature views used for co-training: text content and page metadata."""

import zlib
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase, digits, punctuation, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.arrays import Ragged
from broadsheet.llm.frames import struct_array, make_text_udf
from broadsheet.llm.tokens import hash_ngrams, tokenize_whitespace

CHARACTER_CLASSES = [ascii_lowercase, ascii_uppercase, digits, whitespace, *punctuation]
BYTE_TO_CHARACTER_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(CHARACTER_CLASSES)
            if chr(byte) in chars
        ),
        len(CHARACTER_CLASSES),
    )
    for byte in range(256)
)
WORD_BUCKETS, CATEGORY_BUCKETS = 64, 32
SHORT_LINE_BYTES = 40


def extract_features(docs: DataFrame, categorical_cols: Sequence[str]) -> DataFrame:
    """Return `doc_id` with the feature arrays `content` and `metadata`.

    The content view contains character class frequencies, hashed word frequencies and lexical diversity. The
    metadata view contains the hashed values of `categorical_cols` and the page's size, compressed size and layout.
    """
    views = make_text_udf(
        _compute_view_features, "content array<float>, layout array<float>"
    )("text")
    features = docs.select(
        "doc_id",
        views.alias("views"),
        _one_hot_encode(categorical_cols).alias("categories"),
    )
    return features.select(
        "doc_id",
        "views.content",
        F.concat("views.layout", "categories").alias("metadata"),
    )


def _one_hot_encode(categorical_cols: Sequence[str]) -> Column:
    buckets = F.array(
        *[
            F.pmod(F.xxhash64(F.lit(name), name), CATEGORY_BUCKETS)
            for name in categorical_cols
        ]
    )
    return F.aggregate(
        buckets.cast("array<int>"),
        F.array_repeat(F.lit(0).cast("float"), CATEGORY_BUCKETS),
        lambda acc, bucket: F.transform(
            acc, lambda value, i: value + (i == bucket).cast("float")
        ),
    )


def _compute_view_features(texts: pa.Array) -> pa.Array:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    words = tokenize_whitespace(texts).hashes()
    char_classes = np.frombuffer(
        b"".join(encoded).translate(BYTE_TO_CHARACTER_CLASS), np.uint8
    )
    char_freqs = _sqrt_frequencies(
        Ragged(char_classes, pc.binary_length(texts).to_numpy()),
        len(CHARACTER_CLASSES) + 1,
    )
    buckets = Ragged((words.values % WORD_BUCKETS).view(np.int64), words.sizes)
    diversity = [
        ngrams.distinct().sizes / np.maximum(ngrams.sizes, 1)
        for ngrams in (words, hash_ngrams(words, 3))
    ]
    content = np.column_stack(
        [char_freqs, _sqrt_frequencies(buckets, WORD_BUCKETS), *diversity]
    )
    layout = [
        _compute_layout_features(text, count)
        for text, count in zip(encoded, words.sizes.tolist())
    ]
    list_type = pa.list_(pa.float32())
    return struct_array(
        content=pa.array(list(content.astype(np.float32)), list_type),
        layout=pa.array(layout, list_type),
    )


def _sqrt_frequencies(rows: Ragged, width: int) -> np.ndarray:
    """Return the square root of each value's relative frequency per row.

    The square root stabilises the variance across rare and common values.
    """
    counts = np.bincount(
        rows.owners() * width + rows.values, minlength=len(rows.sizes) * width
    ).reshape(-1, width)
    return np.sqrt(counts / np.maximum(rows.sizes, 1)[:, None])


def _compute_layout_features(text: bytes, word_count: int) -> list[float]:
    line_lengths = [len(line) for line in text.split(b"\n")]
    sizes = np.log1p(
        [
            len(text),
            len(zlib.compress(text, 1)),
            word_count,
            len(line_lengths),
            max(line_lengths),
        ]
    ).tolist()
    short_line_ratio = sum(length < SHORT_LINE_BYTES for length in line_lengths) / len(
        line_lengths
    )
    return [
        *sizes,
        sizes[0] - sizes[1],
        sizes[0] - sizes[2],
        short_line_ratio,
        1 / (1 + word_count) ** 0.5,
    ]
