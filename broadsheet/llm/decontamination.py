"""Detect benchmark contamination in training documents using BM25 retrieval and n-gram overlap verification."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.arrays import Ragged, concat_ranges
from broadsheet.llm.bm25 import Bm25Index, CollectionStats
from broadsheet.llm.frames import (
    deduplicate_by_doc_id,
    materialize_lookup_table,
    make_text_udf,
)
from broadsheet.llm.tokens import hash_ngrams, tokenize_alphanumeric
from broadsheet.operators.joins import union_all
from broadsheet.sources.scratch import materialize, temporary

# Terms are word bigrams: with unigrams, any long passage would match a sizable fraction of a short item.
TERM_WORDS = 2
# Entry and passage windows both overlap by 50%, so any copy of an index entry is fully contained in some passage.
ENTRY_TERMS, PASSAGE_TERMS = 32, 128
# An item's word counts as copied if it belongs to an n-gram of this length that also occurs in the document.
RUN_WORDS = 3
# Character budget for the benchmark items in one broadcast index.
MAX_INDEX_CHARS = 4_000_000

LEAK_SCHEMA = "item_id long, score double, question_overlap double, answer_overlap double, longest_excerpt long"
LEAK_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "score": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
        "longest_excerpt": pa.int64(),
    }
)


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for deciding whether a document leaks a benchmark item.

    Attributes:
        min_score: BM25 score, relative to an exact copy, at which a passage always retrieves an item.
            The threshold is lowered for entries where a lower-scoring passage could still be a leak.
        min_overlap: Minimum fraction of the question, the answer or both combined that must be copied.
        min_words: Minimum number of words in that overlap. Shorter matches can occur by chance.
        excerpt_words: Minimum length at which a contiguous excerpt is a leak, regardless of the overlap fraction.
    """

    min_score: float = 0.25
    min_overlap: float = 0.6
    min_words: int = 8
    excerpt_words: int = 13


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Word hashes of benchmark items and a BM25 index of their windows, with scores multiplied by `boosts`."""

    ids: np.ndarray
    words: list[np.ndarray]
    question_sizes: np.ndarray
    item_of_entry: np.ndarray
    index: Bm25Index
    boosts: np.ndarray


@dataclass(frozen=True)
class _BenchmarkShard:
    """The items for one index, plus the global `CollectionStats` values when there are multiple shards."""

    items: DataFrame
    holders: DataFrame | None = None
    entries: int = 0
    mean_length: float = 0

    def collection(self) -> CollectionStats | None:
        if self.holders is None:
            return None
        terms, doc_freqs = (
            column.to_numpy() for column in self.holders.toArrow().columns
        )
        return CollectionStats(
            self.entries, self.mean_length, pd.Series(doc_freqs, terms.view(np.uint64))
        )


def split_question_answer(benchmark: DataFrame) -> DataFrame:
    """Split `text` into `question` and `answer` (the last sentence). Single-sentence items get an empty answer."""
    text = F.coalesce("text", F.lit(""))
    leading_sentences = F.regexp_extract(text, r"(?s)^(.*[.?!:\n])\s*(?<=\s)\S", 1)
    question = F.when(leading_sentences != "", leading_sentences).otherwise(text)
    answer = F.substr(text, F.length(question) + 1)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    index_chars: int = MAX_INDEX_CHARS,
) -> DataFrame:
    """Return one row per document (`doc_id`, `text`) and item (`item_id`, `question`, `answer`) that it leaks.

    Each passage of each document is run as a query, and all retrieved items are verified against it, ignoring
    case and punctuation. The result contains both IDs, the highest BM25 `score`, the fractions of words copied
    (`question_overlap`, `answer_overlap`), and the `longest_excerpt` in words. The search never shuffles
    document text. The index is broadcast, so benchmarks larger than `index_chars` characters are sharded.
    Term weights use statistics from the full benchmark, so sharding does not affect the result.

    Null texts, questions and answers are treated as empty, and an empty question or answer has a null overlap.
    Items too short for the criteria never match, duplicate items count once, and items with a null ID are dropped.
    Null and duplicate document IDs are handled by `deduplicate_by_doc_id`. Other columns are ignored. The result
    is empty if either input is empty.
    """
    return _find_leaks_in_shards(
        deduplicate_by_doc_id(docs.select("doc_id", "text")),
        _shard_benchmark(items, index_chars),
        criteria,
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    index_chars: int = MAX_INDEX_CHARS,
) -> DataFrame:
    """Drop the documents that `find_leaks` would flag, preserving all columns.

    A benchmark that fits in one index is applied as a map-side filter, so no join is needed regardless of how
    many documents leak. For larger benchmarks, only the additional shards are searched first and anti-joined by ID.
    """
    docs, (first_shard, *other_shards) = deduplicate_by_doc_id(docs), _shard_benchmark(
        items, index_chars
    )
    if other_shards:
        docs = docs.join(
            materialize_lookup_table(
                _find_leaks_in_shards(docs, other_shards, criteria).select("doc_id")
            ),
            "doc_id",
            "left_anti",
        )
    return docs.where(F.size(_find_leaks_in_text(first_shard, criteria)) == 0)


def _shard_benchmark(items: DataFrame, index_chars: int) -> list[_BenchmarkShard]:
    """Deduplicate items, add their full text as `whole`, and split into shards of about `index_chars` characters."""
    items = (
        items.select("item_id", "question", "answer")
        .dropna(subset="item_id")
        .fillna("")
        .distinct()
    )
    items = items.withColumn("whole", F.concat_ws(" ", "question", "answer"))
    num_shards = ceil(
        (items.agg(F.sum(F.length("whole"))).first()[0] or 1) / index_chars
    )
    if num_shards == 1:
        return [_BenchmarkShard(items)]
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id", "whole"), num_shards))
    entries = items.select(
        "part",
        F.explode(
            make_text_udf(_build_index_entries, "array<array<long>>")("whole")
        ).alias("terms"),
    )
    with temporary(
        entries, entries=F.count("*"), mean_length=F.avg(F.size("terms"))
    ) as (entries, metrics):
        terms = entries.select(
            "part", F.explode(F.array_distinct("terms")).alias("term")
        ).groupBy("term")
        terms = materialize(
            terms.agg(
                F.count("*").alias("holders"), F.collect_set("part").alias("parts")
            )
        )
    doc_freqs = (
        terms.where(F.array_contains("parts", shard_id)).select("term", "holders")
        for shard_id in range(num_shards)
    )
    return [
        _BenchmarkShard(items.where(F.col("part") == shard_id), freqs, **metrics)
        for shard_id, freqs in enumerate(doc_freqs)
    ]


def _build_index_entries(item_texts: pa.Array) -> pa.Array:
    """Split each item's text into index entries, each a list of term hashes."""
    entries, item_of_entry, _ = _sliding_windows(
        hash_ngrams(tokenize_alphanumeric(item_texts).hashes(), TERM_WORDS), ENTRY_TERMS
    )
    offsets = np.searchsorted(item_of_entry, np.arange(len(item_texts) + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), entries.to_arrow())


def _find_leaks_in_shards(
    docs: DataFrame, shards: list[_BenchmarkShard], criteria: LeakCriteria
) -> DataFrame:
    shard_results = (
        docs.select("doc_id", _find_leaks_in_text(shard, criteria).alias("leaks"))
        for shard in shards
    )
    return union_all(
        materialize(df.select("doc_id", F.inline("leaks"))) for df in shard_results
    )


def _find_leaks_in_text(shard: _BenchmarkShard, criteria: LeakCriteria) -> Column:
    """Return an array column of the shard's items leaked by each row's `text`."""
    result_type = f"array<struct<{LEAK_SCHEMA}>>"
    if benchmark_index := _build_index(
        shard.items.toArrow(), shard.collection(), criteria
    ):
        return make_text_udf(
            partial(_search_index, benchmark_index, criteria), result_type
        )("text")
    return F.array().cast(result_type)


def _build_index(
    items: pa.Table, stats: CollectionStats | None, criteria: LeakCriteria
) -> _BenchmarkIndex | None:
    items = items.sort_by([("item_id", "ascending"), ("whole", "ascending")])
    words = tokenize_alphanumeric(items["whole"].combine_chunks()).hashes()
    if not len(words.values):
        return None
    entries, item_of_entry, starts = _sliding_windows(
        hash_ngrams(words, TERM_WORDS), ENTRY_TERMS
    )
    question_sizes = tokenize_alphanumeric(items["question"].combine_chunks()).counts
    words_by_item = np.split(words.values, words.offsets()[1:-1])
    index = Bm25Index.build(entries, stats)
    thresholds = np.full(len(starts), criteria.min_score, float)
    weights = np.split(index.weights_by_place(entries), entries.offsets()[1:-1])
    entry_offsets = np.searchsorted(item_of_entry, np.arange(len(items) + 1))
    for item_size, question_size, (first, end) in zip(
        words.sizes, question_sizes, pairwise(entry_offsets)
    ):
        for entry_idx, score in _compute_score_lower_bounds(
            item_size, question_size, starts[first:end], weights[first:end], criteria
        ):
            thresholds[first + entry_idx] = min(thresholds[first + entry_idx], score)
    boosts = criteria.min_score / thresholds
    return _BenchmarkIndex(
        items["item_id"].to_numpy(),
        words_by_item,
        question_sizes,
        item_of_entry,
        index.boosted(boosts),
        boosts,
    )


def _compute_score_lower_bounds(
    item_size: int,
    question_size: int,
    starts: np.ndarray,
    weights: list[np.ndarray],
    criteria: LeakCriteria,
) -> Iterator[tuple[int, float]]:
    """Yield (entry, score) lower bounds for one item. Any passage that `_verify_leak` accepts reaches at least one.

    An excerpt has a span of up to half an entry fully contained in some entry. Copied words match the fewest terms
    when they form disjoint n-grams, and at least one covering entry then contains an even share of those terms.
    """
    min_excerpt_words = max(criteria.excerpt_words, RUN_WORDS)
    if item_size >= min_excerpt_words:
        kernel = np.ones(min(min_excerpt_words - TERM_WORDS + 1, ENTRY_TERMS // 2))
        yield from enumerate(
            np.convolve(entry_weights, kernel, "valid").min()
            for entry_weights in weights
        )
    for begin, end in {(0, item_size), (0, question_size), (question_size, item_size)}:
        min_matched_words = ceil(
            max(criteria.min_words, criteria.min_overlap * (end - begin), 1)
        )
        if min_matched_words > end - begin or item_size < RUN_WORDS:
            continue
        min_terms = ceil(
            max(min_matched_words, RUN_WORDS) * (RUN_WORDS - TERM_WORDS + 1) / RUN_WORDS
        )
        # An n-gram may span the boundary between question and answer.
        position = max(begin - RUN_WORDS + 1, 0)
        stop = min(end + RUN_WORDS - 1, item_size) - TERM_WORDS + 1
        weights_by_entry, span_start = {}, position
        while position < stop:
            entry_idx = np.searchsorted(starts, position, "right") - 1
            weights_by_entry[entry_idx] = weights[entry_idx][
                max(span_start - starts[entry_idx], 0) : stop - starts[entry_idx]
            ]
            position = starts[entry_idx] + len(weights[entry_idx])
        terms_per_entry = ceil(min_terms / len(weights_by_entry))
        yield from (
            (entry_idx, np.sort(w)[:terms_per_entry].sum())
            for entry_idx, w in weights_by_entry.items()
            if len(w) >= terms_per_entry
        )


def _sliding_windows(
    rows: Ragged, window_size: int
) -> tuple[Ragged, np.ndarray, np.ndarray]:
    """Split rows into windows with 50% overlap. Return the windows, their row indices and their in-row offsets."""
    stride = window_size // 2
    last_starts = np.maximum(rows.sizes - window_size, 0)
    window_counts = -(-last_starts // stride) + (rows.sizes > 0)
    row_ids = np.repeat(np.arange(len(window_counts)), window_counts)
    starts = np.minimum(
        concat_ranges(np.zeros_like(window_counts), window_counts) * stride,
        last_starts[row_ids],
    )
    sizes = np.minimum(rows.sizes[row_ids], window_size)
    return (
        Ragged(
            rows.values[concat_ranges(rows.offsets()[row_ids] + starts, sizes)], sizes
        ),
        row_ids,
        starts,
    )


def _search_index(
    benchmark: _BenchmarkIndex, criteria: LeakCriteria, texts: pa.Array
) -> pa.Array:
    words = tokenize_alphanumeric(texts).hashes()
    passages, text_of_passage, starts = _sliding_windows(
        hash_ngrams(words, TERM_WORDS), PASSAGE_TERMS
    )
    offsets = words.offsets()
    ngrams = defaultdict(set)
    scores = defaultdict(float)
    for passage_idx, entry_idx, score in benchmark.index.search(
        passages, criteria.min_score
    ):
        text_idx = text_of_passage[passage_idx]
        item_idx = benchmark.item_of_entry[entry_idx]
        remaining_words = words.values[
            offsets[text_idx] + starts[passage_idx] : offsets[text_idx + 1]
        ]
        ngrams[text_idx, item_idx].update(
            _runs(remaining_words[: PASSAGE_TERMS + TERM_WORDS - 1])
        )
        scores[text_idx, item_idx] = max(
            scores[text_idx, item_idx], round(score / benchmark.boosts[entry_idx], 9)
        )
    leaks = [[] for _ in range(len(texts))]
    for (text_idx, item_idx), score in sorted(scores.items()):
        if overlaps := _verify_leak(
            benchmark.words[item_idx],
            benchmark.question_sizes[item_idx],
            ngrams[text_idx, item_idx],
            criteria,
        ):
            leaks[text_idx].append((benchmark.ids[item_idx], score, *overlaps))
    return pa.array(leaks, pa.list_(LEAK_TYPE))


def _runs(words: np.ndarray) -> list[tuple]:
    values = words.tolist()
    return list(zip(*(values[offset:] for offset in range(RUN_WORDS))))


def _verify_leak(
    item_words: np.ndarray,
    question_size: int,
    passage_ngrams: set[tuple],
    criteria: LeakCriteria,
) -> tuple | None:
    """Return (question overlap, answer overlap, longest excerpt) if the leak criteria are met, otherwise None."""
    matched = np.zeros(len(item_words), bool)
    longest_excerpt = 0
    consecutive_matches = 0
    for start, ngram in enumerate(_runs(item_words)):
        consecutive_matches = consecutive_matches + 1 if ngram in passage_ngrams else 0
        if consecutive_matches:
            matched[start : start + RUN_WORDS] = True
            longest_excerpt = max(longest_excerpt, consecutive_matches + RUN_WORDS - 1)
    question_mask = matched[:question_size]
    answer_mask = matched[question_size:]
    meets_overlap = (
        mask.sum() >= max(criteria.min_words, criteria.min_overlap * len(mask))
        for mask in (matched, question_mask, answer_mask)
    )
    if longest_excerpt < criteria.excerpt_words and not any(meets_overlap):
        return None
    return (
        *(mask.mean() if len(mask) else None for mask in (question_mask, answer_mask)),
        longest_excerpt,
    )
