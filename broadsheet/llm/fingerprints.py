"""Homomorphic text fingerprints, computed as the sum of per-paragraph hash vectors modulo a power of two.

The sum is independent of paragraph order but sensitive to paragraph counts. A paragraph can be inserted
or deleted incrementally by adding or subtracting its vector, without reading the rest of the text. See Bellare and
Micciancio, "A new paradigm for collision-free hashing" (1997). Here each paragraph contributes a signed 16-bit
value to each 32-bit lane, so a fingerprint is also a random projection of the paragraph counts and can be
used to estimate text similarity. It resists accidental collisions but is not cryptographically secure.

Everything is implemented as column expressions, so there is no shuffle and no Python runs on the executors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LANES = 128
LANE_BITS, PARAGRAPH_BITS = 32, 16
HEX_DIGITS = LANE_BITS // 4


def fingerprint_documents(docs: DataFrame, lanes: int = LANES) -> DataFrame:
    """Return `doc_id` and a hex-encoded `fingerprint` for each input row (`doc_id`, `text`).

    Null texts and texts without paragraphs produce all zeros. Long texts are never truncated.
    Rows are processed independently, including those with null or duplicate IDs. Other columns are ignored,
    and empty input produces an empty result.
    """
    return docs.select(
        "doc_id", to_hex(fingerprint(F.col("text"), lanes)).alias("fingerprint")
    )


def fingerprint(text: Column, lanes: int = LANES) -> Column:
    """Compute the fingerprint of a text as an array of `lanes` signed integers."""
    return add_paragraphs(F.array_repeat(F.lit(0), lanes), text)


def add_paragraphs(fingerprint: Column, text: Column) -> Column:
    """Add the paragraphs of `text` to a fingerprint. Their position in the document does not matter."""
    return _add(fingerprint, text, 1)


def delete(fingerprint: Column, text: Column) -> Column:
    """Remove the paragraphs of `text` from a fingerprint."""
    return _add(fingerprint, text, -1)


def combine(left: Column, right: Column) -> Column:
    """Merge two fingerprints into the fingerprint of their combined texts."""
    return F.zip_with(left, right, lambda a, b: _wrap_signed(a.cast("bigint") + b))


def tanimoto_similarity(left: Column, right: Column) -> Column:
    """Estimate the paragraph overlap of two texts, from 0 to 1. Identical fingerprints score exactly 1.

    This is the Tanimoto coefficient, which equals Jaccard similarity for texts without duplicate
    paragraphs. With 128 lanes the standard error is about 0.05.
    """
    dot_product = _array_sum(F.zip_with(left, right, lambda a, b: a.cast("double") * b))
    squared_distance = _array_sum(
        F.zip_with(left, right, lambda a, b: F.pow(a.cast("double") - b, 2))
    )
    return F.when(left == right, 1.0).otherwise(
        1 / (1 + squared_distance / F.greatest(dot_product, F.lit(1e-300)))
    )


def to_hex(fingerprint: Column) -> Column:
    """Encode a fingerprint as a lowercase hex string."""
    digits = F.transform(
        fingerprint,
        lambda lane: F.lpad(F.hex(lane.bitwiseAND(2**LANE_BITS - 1)), HEX_DIGITS, "0"),
    )
    return F.lower(F.array_join(digits, ""))


def from_hex(text: Column) -> Column:
    """Decode a fingerprint from a hex string produced by `to_hex`."""
    lanes = F.regexp_extract_all(text, F.lit(f".{{{HEX_DIGITS}}}"), 0)
    return F.transform(
        lanes, lambda digits: _wrap_signed(F.conv(digits, 16, 10).cast("bigint"))
    )


def _add(fingerprint: Column, text: Column, sign: int) -> Column:
    """Add or subtract paragraphs (non-empty lines). Each is hashed once, and its lane values derive from the digest."""
    paragraphs = F.array_remove(F.split(F.coalesce(text, F.lit("")), "\n"), "")
    digests = F.transform(paragraphs, lambda paragraph: F.unhex(F.sha2(paragraph, 256)))

    def merge_digest(lanes: Column, digest: Column) -> Column:
        def update_lane(total: Column, lane_idx: Column) -> Column:
            value = F.shiftright(F.xxhash64(lane_idx, digest), 64 - PARAGRAPH_BITS)
            return total + value if sign > 0 else total - value

        return F.transform(lanes, update_lane)

    return F.aggregate(
        digests,
        fingerprint.cast("array<bigint>"),
        merge_digest,
        lambda lanes: F.transform(lanes, _wrap_signed),
    )


def _wrap_signed(value: Column) -> Column:
    """Reduce a value modulo `2**LANE_BITS` and return it as a signed integer."""
    return F.shiftright(F.shiftleft(value, 64 - LANE_BITS), 64 - LANE_BITS).cast("int")


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
