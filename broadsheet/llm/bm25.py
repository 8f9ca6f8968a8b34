"""A BM25 inverted index with batched block-max WAND search.

See Ding and Suel, "Faster top-k document retrieval using block-max indexes" (2011). Blocks are
aligned on entry IDs, as in Dimopoulos, Nepomnyachiy and Suel (2013), so a single sum gives an upper bound on
all scores in a block. Search uses a fixed threshold and returns every match that reaches it.
"""

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd

from broadsheet.llm.arrays import Ragged, concat_ranges, run_start_mask

# Standard BM25 parameters for term frequency saturation and length normalization.
K1, B = 1.2, 0.75
BLOCK_ENTRIES = 16
# Tolerance for floating-point rounding error in summed score bounds.
MARGIN = 1e-7


@dataclass(frozen=True)
class CollectionStats:
    """BM25 statistics across all shards. `holders` maps each term in one shard to its global document frequency."""

    entries: int
    mean_length: float
    holders: pd.Series


@dataclass(frozen=True)
class Bm25Index:
    """An inverted index with postings sorted by term and entry. A run is one term's postings within one block.

    Attributes:
        postings: Postings encoded as `term_id * entries + entry_id`.
        weights: BM25 weight of each posting, normalized by its entry's total so that an exact copy scores 1.
        run_offsets: Start offset of each run in `postings`, followed by the final end offset.
        run_maxima: Maximum weight in each run.
        term_offsets: Index of each term's first run, followed by the total number of runs.
    """

    terms: pd.Index
    entries: int
    postings: np.ndarray
    weights: np.ndarray
    run_offsets: np.ndarray
    run_blocks: np.ndarray
    run_maxima: np.ndarray
    term_offsets: np.ndarray

    @classmethod
    def build(
        cls, entries: Ragged, stats: CollectionStats | None = None
    ) -> "Bm25Index":
        """Index one or more rows of term hashes. For a shard, pass `stats` to weight terms over the full collection."""
        num_entries = len(entries.sizes)
        terms, inverse = np.unique(entries.values, return_inverse=True)
        postings, tf = np.unique(
            inverse * num_entries + entries.owners(), return_counts=True
        )
        term_ids, entry_ids = np.divmod(postings, num_entries)
        stats = stats or CollectionStats(
            num_entries, entries.sizes.mean(), pd.Series(np.bincount(term_ids), terms)
        )
        doc_freqs = stats.holders.loc[terms].to_numpy()[term_ids]
        idf = np.log1p((stats.entries - doc_freqs + 0.5) / (doc_freqs + 0.5))
        weights = (
            idf
            * tf
            * (K1 + 1)
            / (tf + K1 * (1 - B + B * entries.sizes[entry_ids] / stats.mean_length))
        )
        weights /= np.bincount(entry_ids, weights)[entry_ids]
        run_starts = np.flatnonzero(
            run_start_mask(term_ids) | run_start_mask(entry_ids // BLOCK_ENTRIES)
        )
        return cls(
            terms=pd.Index(terms),
            entries=num_entries,
            postings=postings,
            weights=weights,
            run_offsets=np.append(run_starts, len(postings)),
            run_blocks=entry_ids[run_starts] // BLOCK_ENTRIES,
            run_maxima=np.maximum.reduceat(weights, run_starts),
            term_offsets=np.searchsorted(
                term_ids[run_starts], np.arange(len(terms) + 1)
            ),
        )

    def weights_by_place(self, entries: Ragged) -> np.ndarray:
        """Return per-position weights for the indexed entries, splitting each posting evenly across its occurrences."""
        posting_keys = (
            self.terms.get_indexer(entries.values) * self.entries + entries.owners()
        )
        posting_indices = np.searchsorted(self.postings, posting_keys)
        return (
            self.weights[posting_indices]
            / np.bincount(posting_indices)[posting_indices]
        )

    def boosted(self, factors: np.ndarray) -> "Bm25Index":
        """Return a copy of the index with each entry's scores multiplied by its boost factor."""
        weights = self.weights * factors[self.postings % self.entries]
        return replace(
            self,
            weights=weights,
            run_maxima=np.maximum.reduceat(weights, self.run_offsets[:-1]),
        )

    def search(self, queries: Ragged, threshold: float) -> list[tuple[int, int, float]]:
        """Return every (query, entry, score) that reaches the positive threshold. Queries are rows of term hashes."""
        term_indices = self.terms.get_indexer(queries.values)
        known_terms = Ragged(term_indices, queries.sizes).where(term_indices >= 0)
        query_term_keys = np.sort(
            known_terms.owners() * len(self.terms) + known_terms.values
        )
        query_ids, term_ids = np.divmod(
            query_term_keys[run_start_mask(query_term_keys)], len(self.terms)
        )
        run_counts = self.term_offsets[term_ids + 1] - self.term_offsets[term_ids]
        run_ids = concat_ranges(self.term_offsets[term_ids], run_counts)
        query_ids = np.repeat(query_ids, run_counts)
        group_keys = (
            query_ids * (self.entries // BLOCK_ENTRIES + 1) + self.run_blocks[run_ids]
        )
        is_candidate = (
            np.bincount(group_keys, self.run_maxima[run_ids])[group_keys]
            >= threshold - MARGIN
        )
        return self._wand(
            group_keys[is_candidate],
            query_ids[is_candidate],
            run_ids[is_candidate],
            threshold,
        )

    def _wand(
        self,
        group_keys: np.ndarray,
        query_ids: np.ndarray,
        run_ids: np.ndarray,
        threshold: float,
    ) -> list:
        """Run WAND over all (query, block) groups in lockstep. Each has one cursor per term, confined to a run.

        The pivot is the first entry at which the cumulative upper bound of the cursors reaches the threshold.
        It is scored if no cursor precedes it; otherwise the preceding cursors skip to it.
        """
        hits, cursors = [], self.run_offsets[run_ids]
        while len(cursors):
            order = np.lexsort((self.postings[cursors] % self.entries, group_keys))
            group_keys = group_keys[order]
            query_ids = query_ids[order]
            run_ids = run_ids[order]
            cursors = cursors[order]
            term_ids, entry_ids = np.divmod(self.postings[cursors], self.entries)
            is_group_start = run_start_mask(group_keys)
            group_starts = np.flatnonzero(is_group_start)
            group_ids = np.cumsum(is_group_start) - 1
            bounds = np.cumsum(self.run_maxima[run_ids])
            meets_threshold = (
                bounds - (bounds - self.run_maxima[run_ids])[group_starts][group_ids]
                >= threshold - MARGIN
            )
            pivots = np.minimum.reduceat(
                np.where(meets_threshold, entry_ids, self.entries), group_starts
            )
            aligned = entry_ids[group_starts] == pivots
            scores = np.add.reduceat(
                self.weights[cursors] * (entry_ids == pivots[group_ids]), group_starts
            )
            is_hit = aligned & (scores >= threshold - MARGIN)
            hits += zip(
                query_ids[group_starts][is_hit].tolist(),
                pivots[is_hit].tolist(),
                scores[is_hit].tolist(),
            )
            cursors = np.maximum(
                cursors,
                np.searchsorted(
                    self.postings,
                    term_ids * self.entries + (pivots + aligned)[group_ids],
                ),
            )
            active = cursors < self.run_offsets[run_ids + 1]
            group_keys = group_keys[active]
            query_ids = query_ids[active]
            run_ids = run_ids[active]
            cursors = cursors[active]
        return hits
