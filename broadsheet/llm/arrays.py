"""NumPy and Arrow array utilities for use inside Spark tasks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

SLICE_BYTES = 1 << 18
# Keeps intermediate arrays within the CPU cache for operations that use 64 bits per character.
SMALL_SLICE_BYTES = 1 << 16


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield one or more consecutive slices of about `target_bytes`, without splitting any text.

    Nulls become empty strings. Slicing bounds task memory, as intermediate arrays are many times the text size.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    return (
        texts[text_slice]
        for text_slice in split_by_weight(
            pc.binary_length(texts).to_numpy() + 1, target_bytes
        )
    )


def split_by_weight(weights: np.ndarray, target_weight: int) -> list[slice]:
    """Return one or more consecutive slices, each with a total weight of about `target_weight`."""
    split_points = np.flatnonzero(np.diff(np.cumsum(weights) // target_weight)) + 1
    return [
        slice(start, end) for start, end in pairwise([0, *split_points, len(weights)])
    ]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Combine batches into non-empty tables, yielding each once it reaches `min_rows`. The last may be smaller."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


@dataclass(frozen=True)
class Ragged:
    """A ragged array, stored as a flat array of values and the length of each row."""

    values: np.ndarray
    sizes: np.ndarray

    @classmethod
    def from_arrow(cls, list_array: pa.Array) -> "Ragged":
        """Build a ragged array from an Arrow list array, which must not contain nulls."""
        return cls(
            pc.list_flatten(list_array).to_numpy(),
            pc.list_value_length(list_array).to_numpy().astype(np.int64),
        )

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow list array, reinterpreting the 64-bit values as signed for Spark."""
        return pa.ListArray.from_arrays(
            self.offsets().astype(np.int32), self.values.view(np.int64)
        )

    def offsets(self) -> np.ndarray:
        """Return the start offset of each row, followed by the end offset of the last row."""
        return np.concatenate([[0], np.cumsum(self.sizes)])

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(
            self.values[indices], np.diff(np.searchsorted(indices, self.offsets()))
        )

    def heads(self, sizes: np.ndarray) -> "Ragged":
        """Truncate each row to at most the corresponding length in `sizes`."""
        sizes = np.minimum(sizes, self.sizes)
        return Ragged(self.values[concat_ranges(self.offsets()[:-1], sizes)], sizes)

    def sums(self) -> np.ndarray:
        """Return the sum of each row, with 0 for empty rows."""
        sums = np.zeros(len(self.sizes), self.values.dtype)
        non_empty = self.sizes > 0
        sums[non_empty] = np.add.reduceat(self.values, self.offsets()[:-1][non_empty])
        return sums

    def distinct(self) -> "Ragged":
        """Sort and deduplicate the values within each row."""
        values = self.values.copy()
        offsets = self.offsets()
        for start, end in pairwise(offsets.tolist()):
            values[start:end].sort()
        mask = run_start_mask(values)
        mask[offsets[:-1][self.sizes > 0]] = True
        return Ragged(values, self.sizes).where(mask)
