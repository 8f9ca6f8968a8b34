"""MinHash locality-sensitive hashing (LSH) of character shingles, to bucket candidate near-duplicate lines."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate
from math import ceil, comb, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from broadsheet.llm.arrays import (
    GOLDEN_GAMMA,
    SMALL_SLICE_BYTES,
    Ragged,
    coalesce_batches,
    mix64,
    run_start_mask,
    iter_text_slices,
)
from broadsheet.llm.lines import split_lines
from broadsheet.llm.tokens import to_code_points, hash_ngrams

EMPTY_BIN = np.uint32(0xFFFFFFFF)
LINES_PER_BATCH = 1 << 14
KEYS_PER_SHARD = 1 << 19
# Buckets with more lines than this are treated as oversized.
SMALL_BUCKET_SIZE = 8

SKETCH_BITS = 32
ENTRY_DTYPE = np.dtype([("key", "<u8"), ("id", "<u8"), ("sketch", "<u4")])


@dataclass(frozen=True)
class Banding:
    """LSH banding scheme with signatures of `bands * rows` MinHash values and a 1-bit sketch of a subset of them.

    Two lines are a candidate pair if they match on all rows of a band and their sketches differ in at most
    `sketch_errors` bits. The sketch filter removes most random collisions, which grow quadratically with
    corpus size (Li and König, "b-bit minwise hashing", 2010).
    """

    shingle_chars: int
    rows: int
    bands: int
    sketch_errors: int

    @classmethod
    def for_recall(
        cls, shingle_chars: int, rows: int, threshold: float, recall: float
    ) -> "Banding":
        """Choose parameters so that a pair with similarity `threshold` passes both filters with probability `recall`.

        More similar pairs pass with higher probability.
        """
        bands = (
            1 if threshold == 1 else ceil(log(1 - recall) / log(1 - threshold**rows))
        )
        bands = max(bands, ceil(SKETCH_BITS / rows))
        p_error = (1 - threshold) / 2
        pmf = (
            comb(SKETCH_BITS, n) * p_error**n * (1 - p_error) ** (SKETCH_BITS - n)
            for n in range(SKETCH_BITS)
        )
        band_recall = 1 - (1 - threshold**rows) ** bands
        return cls(
            shingle_chars,
            rows,
            bands,
            sum(band_recall * p_pass < recall for p_pass in accumulate(pmf)),
        )

    def shingles(self, lines: pa.Array) -> Ragged:
        """Return each line's shingle hashes, including duplicates. A line shorter than a shingle counts as one."""
        ngrams = hash_ngrams(to_code_points(lines), self.shingle_chars)
        return Ragged(mix64(ngrams.values), ngrams.sizes)

    def keys_and_sketches(self, lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return one key per band and a sketch for each line. Lines must be non-empty."""
        signatures = self._signatures(lines).reshape(len(lines), self.rows * self.bands)
        keys = np.tile(np.arange(self.bands, dtype=np.uint64), (len(lines), 1))
        for row in np.split(signatures, self.rows, axis=1):
            keys = keys * GOLDEN_GAMMA + row
        return mix64(keys), np.packbits(signatures[:, :SKETCH_BITS] & 1).view(np.uint32)

    def _signatures(self, lines: pa.Array) -> np.ndarray:
        """Compute signatures by one-permutation hashing: hash each shingle into one bin and keep each bin's minimum.

        An empty bin copies the first non-empty bin in its own probe sequence, which keeps the collision
        probability equal to the Jaccard similarity (Shrivastava, "Optimal densification", 2017).
        """
        shingles = self.shingles(lines)
        num_bins = self.rows * self.bands
        bin_indices = ((shingles.values >> 32) * num_bins >> 32).view(np.int64)
        bin_indices += np.repeat(np.arange(len(lines)) * num_bins, shingles.sizes)
        minima = np.full(len(lines) * num_bins, EMPTY_BIN)
        np.minimum.at(minima, bin_indices, shingles.values.astype(np.uint32) >> 1)
        signatures = minima.copy()
        empty_indices = np.flatnonzero(minima == EMPTY_BIN)
        empty_bins = empty_indices % num_bins
        for offsets in self.lenders:
            if not len(empty_indices):
                break
            signatures[empty_indices] = fill_values = minima[
                empty_indices + offsets[empty_bins]
            ]
            still_empty = np.flatnonzero(fill_values == EMPTY_BIN)
            empty_indices = empty_indices[still_empty]
            empty_bins = empty_bins[still_empty]
        return signatures

    @cached_property
    def lenders(self) -> np.ndarray:
        """Probe offsets for densification: for each attempt and bin, the offset of the bin to copy from."""
        bins = self.rows * self.bands
        return np.argsort(
            mix64(np.arange(bins * bins, dtype=np.uint64)).reshape(bins, bins), axis=0
        ) - np.arange(bins)


def find_candidate_buckets(
    docs: DataFrame, banding: Banding, line_count: int
) -> DataFrame:
    """Return (`bucket`, `id`) rows such that every candidate pair of lines shares a bucket.

    Nearly all band keys are unique, so they are shuffled as packed binary payloads to shards of bounded size,
    and only colliding keys become rows. To avoid skew, each batch sends just enough lines of an oversized bucket
    to its shard to mark it as oversized. The overflow is sharded by line id, so no task holds the whole bucket.
    """
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_shards = max(
        4 * num_partitions, ceil(line_count * banding.bands / KEYS_PER_SHARD)
    )
    build_payloads = partial(_build_shard_payloads, banding, num_shards)
    payloads = docs.select("doc_id", "text").mapInArrow(
        build_payloads, "shard long, crowded boolean, entries binary"
    )

    def find_shard_candidates(shard: pa.Table) -> pa.Table:
        keyed, overflow = (
            _unpack_entries(shard.filter(pc.field("crowded") == flag))
            for flag in (False, True)
        )
        buckets, ids = _find_candidates(keyed, banding.sketch_errors)
        columns = {
            "bucket": np.append(buckets, overflow["key"]),
            "id": np.append(ids, overflow["id"]),
        }
        return pa.table(
            {name: values.view(np.int64) for name, values in columns.items()}
        )

    return (
        payloads.groupBy("shard")
        .applyInArrow(find_shard_candidates, "bucket long, id long")
        .distinct()
    )


def _build_shard_payloads(
    banding: Banding, num_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for lines in coalesce_batches(
        _compute_line_signatures(banding, batches), LINES_PER_BATCH
    ):
        lines = lines.take(np.unique(lines["id"].to_numpy(), return_index=True)[1])
        keys = Ragged.from_arrow(lines["keys"]).values.view(np.uint64)
        order = np.argsort(keys)
        entries = np.empty(len(keys), ENTRY_DTYPE)
        line_indices = order // banding.bands
        keys = keys[order]
        entries["key"], entries["sketch"] = (
            keys,
            lines["sketch"].to_numpy()[line_indices],
        )
        entries["id"] = lines["id"].to_numpy().view(np.uint64)[line_indices]
        is_overflow = np.zeros(len(keys), bool)
        is_overflow[SMALL_BUCKET_SIZE + 1 :] = (
            keys[SMALL_BUCKET_SIZE + 1 :] == keys[: -SMALL_BUCKET_SIZE - 1]
        )
        yield _pack_by_shard(entries.compress(~is_overflow), "key", num_shards)
        yield _pack_by_shard(
            np.sort(entries.compress(is_overflow), order="id"), "id", num_shards
        )


def _compute_line_signatures(
    banding: Banding, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for lines in split_lines(batches):
        hashed_slices = map(
            banding.keys_and_sketches,
            iter_text_slices(lines["content"], SMALL_SLICE_BYTES),
        )
        keys, sketches = map(np.concatenate, zip(*hashed_slices))
        keys_by_line = Ragged(keys.ravel(), np.full(len(keys), banding.bands))
        yield pa.record_batch(
            {"id": lines["id"], "keys": keys_by_line.to_arrow(), "sketch": sketches}
        )


def _pack_by_shard(
    entries: np.ndarray, shard_by: str, num_shards: int
) -> pa.RecordBatch:
    """Range-partition entries into equal-width shards and pack each one. Entries must be sorted by `shard_by`."""
    shard = ((entries[shard_by] >> 32) * num_shards >> 32).view(np.int64)
    starts = np.flatnonzero(run_start_mask(shard))
    packed = pa.array(
        [part.tobytes() for part in np.split(entries, starts)[1:]], pa.binary()
    )
    return pa.record_batch(
        {
            "shard": shard[starts],
            "crowded": np.full(len(starts), shard_by == "id"),
            "entries": packed,
        }
    )


def _unpack_entries(payloads: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(payloads["entries"].to_pylist()), ENTRY_DTYPE)


def _find_candidates(
    entries: np.ndarray, sketch_errors: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return bucket and line ids for all lines in oversized buckets and for candidate pairs in small buckets.

    A small bucket's id is a hash of its line ids, so identical buckets from different bands can be deduplicated.
    """
    order = np.argsort(entries["key"])
    is_first = run_start_mask(entries["key"][order])
    collisions = entries.take(order[~(is_first & np.roll(is_first, -1))])
    keys, ids, sketches = (collisions[name].copy() for name in ENTRY_DTYPE.names)
    sizes = np.diff(np.flatnonzero(run_start_mask(keys)), append=len(keys))
    has_multiple_ids = (
        Ragged(run_start_mask(ids) & ~run_start_mask(keys), sizes).sums() > 0
    )
    is_oversized = np.repeat(has_multiple_ids & (sizes > SMALL_BUCKET_SIZE), sizes)
    is_candidate = is_oversized.copy()
    for offset in range(1, SMALL_BUCKET_SIZE):
        is_close = (
            np.bitwise_count(sketches[offset:] ^ sketches[:-offset]) <= sketch_errors
        )
        is_pair = (
            (keys[offset:] == keys[:-offset])
            & (ids[offset:] != ids[:-offset])
            & is_close
        )
        is_candidate[offset:] |= is_pair
        is_candidate[:-offset] |= is_pair
    bucket_hashes = np.repeat(Ragged(mix64(ids) * is_candidate, sizes).sums(), sizes)
    return np.where(is_oversized, keys, bucket_hashes)[is_candidate], ids[is_candidate]
