"""Two interpolated Kneser-Ney bigram models, one per class, with shared backoff counts.

Independently trained models differ on every rare n-gram due to sampling noise, especially with imbalanced
classes. Here the discount and the continuation counts are pooled across both classes, and each count is
split between them by a smoothed class probability: a bigram is smoothed towards its second word, a word
towards its stem, and a stem towards the class prior. An n-gram without clear evidence is therefore
about equally likely under both models.

A bigram's log-probability is a sum of terms: for the stem of its second word, for that word, for its first
word as a context, and for the bigram itself. Terms for frequent keys (the head) are looked up map-side.
The remaining terms (the tail) are stored in a sharded table, so the models can be of any size.
Each text's keys are shuffled to those shards as arrays and reduced to partial sums there: one row per key
would cost several times as much as the key itself to shuffle, sort and aggregate.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.arrays import (
    Ragged,
    coalesce_batches,
    mix64,
    run_start_mask,
    iter_text_slices,
)
from broadsheet.llm.frames import (
    Workspace,
    freeing_shuffles,
    struct_array,
    make_text_udf,
)
from broadsheet.llm.tokens import tokenize_alphanumeric
from broadsheet.operators.joins import skew_aware_join, union_all
from broadsheet.sources.scratch import materialize, materialize_with_metrics

# A word ID is a 16-bit hash of the stem followed by a 16-bit hash of the full word. A bigram key packs two word IDs.
STEM_BYTES, STEM_BITS, WORD_BITS = 4, 16, 32
STEMS = 1 << STEM_BITS
LAST_WORD = (1 << WORD_BITS) - 1
SLICES_PER_COUNT = 32
# Candidate log-odds shifts for class-specific n-grams, and the expected fraction of such n-grams.
CLASS_SHIFTS = np.array([-4.0, -2.0, -1.0, 1.0, 2.0, 4.0, 6.0, 8.0])
MARKED_SHARE = 0.01
# Cap each word's contribution to its stem's class, so one offensive word does not bias others with the same stem.
VOTES_PER_WORD = 3
# The count at which a bigram's own class counts get half of their maximum weight.
HALF_TRUSTED_COUNT = 100
# A term is keyed by a bigram, its first word or its second word.
PAIR, CONTEXT, WORD = KINDS = range(3)
# Size in bits (a prime) of the bitmap filter that drops most non-matching keys before the join.
FILTER_BITS = (1 << 26) - 5
# Number of tail terms a task holds in memory when looking up keys and when partitioning terms into shards.
TERMS_PER_SHARD, TERMS_PER_DEAL = 1 << 22, 1 << 18
# A larger tail means more shuffled keys per text, so texts are scored in multiple passes to bound disk usage.
TERMS_PER_PASS, MOST_PASSES = 1 << 24, 4
# Payload types, in the order a shard reads them: tail terms, lookup keys, and per-text sums of head terms.
TERMS, KEYS, HEAD_SUMS = range(3)
PARCEL_ARRAYS = {
    "key": "long",
    "hash": "long",
    "length": "int",
    "size": "int",
    "log0": "double",
    "log1": "double",
}
PARCEL = "shard int, holds int, kind int, " + ", ".join(
    f"{name} array<{dtype}>" for name, dtype in PARCEL_ARRAYS.items()
)
ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64()}


@dataclass(frozen=True)
class Head:
    """Frequent terms held in memory by every task, with one column per class (0 and 1).

    Attributes:
        keys: The most frequent keys for each of `KINDS`.
        terms: The terms of those keys for each of `KINDS`.
        stem_terms: Per stem, the total log-probability of its words that have no term of their own.
    """

    keys: list[pd.Index]
    terms: list[np.ndarray]
    stem_terms: np.ndarray

    def sums(self, pairs: np.ndarray) -> np.ndarray:
        """Return the sum of the head terms for each bigram."""
        return self.search(pairs)[0]

    def search(self, pairs: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the `sums` and, for each of `KINDS`, the indices of bigrams whose key is missing from the head."""
        sums = self.stem_terms.take((pairs & LAST_WORD) >> STEM_BITS, axis=0)
        missing_indices = []
        for index, terms, keys in zip(self.keys, self.terms, _keys_by_kind(pairs)):
            rows = index.get_indexer(keys)
            missing_indices.append(np.flatnonzero(rows < 0))
            if len(index):
                sums += terms.take(rows, axis=0) * (rows >= 0)[:, None]
        return sums, missing_indices


@dataclass(frozen=True)
class Tail:
    """Infrequent terms that do not fit in the head.

    Attributes:
        terms: `term0` and `term1` for each (`kind`, `key`).
        bits: Bitmap filter set at each key modulo `FILTER_BITS`. Saturation enlarges the join but drops no matches.
        size: The number of terms.
    """

    terms: DataFrame
    bits: np.ndarray
    size: int


@dataclass(frozen=True)
class ClassModels:
    """Both class models. `tail` is None if all terms fit in `head`. `prior` is the prior probability of class 1."""

    head: Head
    tail: Tail | None
    prior: float


def extract_bigrams(texts: pa.Array) -> Ragged:
    """Return each text's bigram keys, deduplicated so that repetition adds no weight."""
    words = tokenize_alphanumeric(texts)
    stem_hashes = words.hashes(STEM_BYTES)
    word_hashes = words.hashes()
    word_ids = (stem_hashes.values >> (64 - STEM_BITS) << STEM_BITS) | (
        word_hashes.values >> (64 - STEM_BITS)
    )
    previous_ids = np.roll(word_ids, 1)
    previous_ids[word_hashes.offsets()[:-1][words.counts > 0]] = 0
    return Ragged(
        (previous_ids << WORD_BITS | word_ids).view(np.int64), words.counts
    ).distinct()


def fit_class_models(
    training_df: DataFrame, discount: float, pair_weight: float, max_entries: int
) -> ClassModels:
    """Fit both models on (`text`, `label`) rows, counting each bigram once per text.

    Every word seen in more than one context gets its own terms, as does every repeated bigram of such words.
    Singletons are used to estimate unseen n-grams through backoff. The head holds up to `max_entries`
    terms of each kind, and the tail is written under `spark.checkpoint.dir`.
    """
    with Workspace() as workspace:
        partial_counts = training_df.select("text", "label").mapInArrow(
            _count_bigrams, "key long, count long, marked long"
        )
        pairs = workspace.table(_aggregate_counts(partial_counts))
        second_word = F.col("key").bitwiseAND(LAST_WORD).alias("key")
        continuations = pairs.select(
            second_word, F.lit(1).alias("count"), F.expr("marked / count AS marked")
        )
        words = workspace.table(_aggregate_counts(continuations))
        capped_count = F.least("count", F.lit(VOTES_PER_WORD))
        stems = words.groupBy(F.shiftright("key", STEM_BITS).alias("key")).agg(
            F.sum("count").alias("count"),
            F.sum("marked").alias("marked"),
            F.count_if(F.col("count") == 1).alias("singles"),
            F.sum(capped_count).alias("votes"),
            F.sum(capped_count * F.col("marked") / F.col("count")).alias(
                "marked_votes"
            ),
        )
        stem_counts, stem_probs, prior = _compute_stem_counts(stems.toArrow())
        words, metrics = workspace.measured(
            words.where("count > 1").select(
                "key",
                "count",
                _word_class_probability(stem_probs, prior).alias("share"),
            ),
            **{
                f"class{label}": F.sum(
                    F.col("count") * _class_probability("share", label)
                )
                for label in (0, 1)
            },
        )
        class_sizes = stem_counts.sum(axis=0) + [
            metrics[f"class{label}"] or 0 for label in (0, 1)
        ]
        terms = [
            _compute_word_terms(words, stem_counts),
            *_compute_bigram_terms(
                workspace, pairs, words, class_sizes, discount, pair_weight
            ),
        ]
        head, tail = _split_head_tail(
            workspace.table(union_all(terms)),
            np.log(stem_counts / class_sizes),
            max_entries,
        )
        return ClassModels(head, tail, prior)


def with_log_likelihoods(texts: DataFrame, models: ClassModels) -> DataFrame:
    """Replace `text` with its distinct bigram count (`n_pairs`) and per-class log-likelihoods (`log0`, `log1`)."""
    passthrough_cols = texts.drop("text").columns
    if models.tail is None:
        head_sums = make_text_udf(
            partial(_sum_head_terms, models.head),
            "n_pairs long, log0 double, log1 double",
        )("text")
        return texts.select(*passthrough_cols, head_sums.alias("head")).select(
            *passthrough_cols, "head.*"
        )
    hashed_texts = texts.select("text", text_digest().alias("digest")).select(
        "text", "digest.*"
    )
    num_passes = min(ceil(models.tail.size / TERMS_PER_PASS), MOST_PASSES)
    with freeing_shuffles(texts.sparkSession):
        splits = [
            hashed_texts.where(F.pmod("hash", F.lit(num_passes)) == pass_index)
            for pass_index in range(num_passes)
        ]
        sums = union_all(
            [
                materialize(_sum_all_terms(split, models.head, models.tail))
                for split in splits
            ]
        )
    return skew_aware_join(
        texts.select(*passthrough_cols, text_digest().alias("digest")),
        sums,
        ["digest"],
        "left",
    ).drop("digest")


def text_digest() -> Column:
    """Build a join key for `text` from its 64-bit hash and byte length."""
    text = F.coalesce("text", F.lit(""))
    return F.struct(
        F.xxhash64(text).alias("hash"), F.octet_length(text).alias("length")
    )


def _keys_by_kind(pairs: np.ndarray) -> tuple[np.ndarray, ...]:
    return pairs, pairs >> WORD_BITS & LAST_WORD, pairs & LAST_WORD


def _sum_head_terms(head: Head, texts: pa.Array) -> pa.Array:
    pairs = extract_bigrams(texts)
    log0, log1 = (
        Ragged(column, pairs.sizes).sums() for column in head.sums(pairs.values).T
    )
    return struct_array(n_pairs=pairs.sizes, log0=log0, log1=log1)


def _sum_all_terms(texts: DataFrame, head: Head, tail: Tail) -> DataFrame:
    """Sum head and tail terms for (`text`, `hash`, `length`) rows, returning `n_pairs`, `log0` and `log1` per `digest`."""
    num_shards = max(
        ceil(tail.size / TERMS_PER_SHARD),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    term_payloads = tail.terms.mapInArrow(partial(_partition_terms, num_shards), PARCEL)
    payloads = term_payloads.union(
        texts.mapInArrow(partial(_partition_keys, head, tail.bits, num_shards), PARCEL)
    )
    payloads = payloads.repartitionById(num_shards, "shard").sortWithinPartitions(
        "shard", "holds"
    )
    partial_sums = payloads.mapInArrow(
        _answer, "hash long, length int, n_pairs long, log0 double, log1 double"
    )
    # Each copy of a text emits exactly one non-null `n_pairs`, so dividing by that count corrects for duplicates.
    log_likelihoods = [
        (F.sum(name) / F.count("n_pairs")).alias(name) for name in ("log0", "log1")
    ]
    sums = partial_sums.groupBy("hash", "length").agg(
        F.max("n_pairs").alias("n_pairs"), *log_likelihoods
    )
    return sums.select(
        F.struct("hash", "length").alias("digest"), "n_pairs", "log0", "log1"
    )


def _build_shard_payload(
    shard: int, holds: int, kind: int, **arrays: np.ndarray
) -> pa.RecordBatch:
    """Build a single-row batch with the `PARCEL` schema. Omitted arrays default to empty."""
    columns = {
        name: pa.array([value], pa.int32())
        for name, value in dict(shard=shard, holds=holds, kind=kind).items()
    }
    for name, dtype in PARCEL_ARRAYS.items():
        values = pa.array(arrays.get(name, []), ARROW_TYPES[dtype])
        columns[name] = pa.ListArray.from_arrays([0, len(values)], values)
    return pa.record_batch(columns)


def _group_by_shard(
    keys: np.ndarray, num_shards: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Hash-partition the keys and return each non-empty shard with its key indices in ascending order."""
    shard_ids = (mix64(keys.view(np.uint64)) % np.uint64(num_shards)).astype(
        np.min_scalar_type(num_shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    starts = np.flatnonzero(run_start_mask(shard_ids[order]))
    return zip(shard_ids[order[starts]].tolist(), np.split(order, starts[1:]))


def _partition_terms(
    num_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for terms in coalesce_batches(batches, TERMS_PER_DEAL):
        for kind in KINDS:
            kind_terms = terms.filter(pc.equal(terms["kind"], kind))
            keys, term0, term1 = (
                kind_terms[name].to_numpy() for name in ("key", "term0", "term1")
            )
            for shard, indices in _group_by_shard(keys, num_shards):
                yield _build_shard_payload(
                    shard,
                    TERMS,
                    kind,
                    key=keys[indices],
                    log0=term0[indices],
                    log1=term1[indices],
                )


def _partition_keys(
    head: Head, bits: np.ndarray, num_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield per-text head sums and each shard's candidate tail keys, with the key count per text in `size`."""
    for batch in filter(len, batches):
        hashes = batch["hash"].to_numpy()
        lengths = batch["length"].to_numpy()
        offset = 0
        head_totals = []
        lookups_by_kind = [[] for _ in KINDS]
        for text_slice in iter_text_slices(batch["text"]):
            pairs = extract_bigrams(text_slice)
            (sums, missing_indices), text_indices = (
                head.search(pairs.values),
                offset + pairs.owners(),
            )
            head_totals.append(
                (
                    pairs.sizes,
                    *(Ragged(column, pairs.sizes).sums() for column in sums.T),
                )
            )
            for lookups, indices, keys in zip(
                lookups_by_kind, missing_indices, _keys_by_kind(pairs.values)
            ):
                bit_positions = keys[indices] % FILTER_BITS
                indices = indices[
                    np.flatnonzero(bits[bit_positions >> 6] >> (bit_positions & 63) & 1)
                ]
                lookups.append((text_indices[indices], keys[indices]))
            offset += len(text_slice)
        sizes, log0, log1 = map(np.concatenate, zip(*head_totals))
        head_sums_shard = hash(tuple(hashes.tolist())) % num_shards
        payloads = [
            _build_shard_payload(
                head_sums_shard,
                HEAD_SUMS,
                PAIR,
                hash=hashes,
                length=lengths,
                size=sizes,
                log0=log0,
                log1=log1,
            )
        ]
        for kind, lookups in zip(KINDS, lookups_by_kind):
            text_indices, keys = map(np.concatenate, zip(*lookups))
            for shard, indices in _group_by_shard(keys, num_shards):
                run_starts = np.flatnonzero(run_start_mask(text_indices[indices]))
                text_rows = text_indices[indices[run_starts]]
                sizes = np.diff(run_starts, append=len(indices))
                digests = {"hash": hashes[text_rows], "length": lengths[text_rows]}
                payloads.append(
                    _build_shard_payload(
                        shard, KEYS, kind, key=keys[indices], size=sizes, **digests
                    )
                )
        yield pa.concat_batches(payloads)


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial sums for each text in each payload, holding a shard's terms in memory and streaming the lookups."""
    payloads = (batch.slice(row, 1) for batch in batches for row in range(len(batch)))
    for _, shard_payloads in groupby(
        payloads, lambda payload: payload["shard"][0].as_py()
    ):
        term_buffers = [[] for _ in KINDS]
        lookup_tables = {}
        for payload in shard_payloads:
            payload_type = payload["holds"][0].as_py()
            kind = payload["kind"][0].as_py()
            keys, hashes, lengths, sizes, *log_values = (
                payload[name].flatten().to_numpy() for name in PARCEL_ARRAYS
            )
            if payload_type == TERMS:
                term_buffers[kind].append(
                    (keys.copy(), *(values.astype(np.float32) for values in log_values))
                )
                continue
            if term_buffers[kind]:
                term_keys, *terms = map(np.concatenate, zip(*term_buffers[kind]))
                term_buffers[kind], lookup_tables[kind] = [], (
                    pd.Index(term_keys),
                    np.column_stack(terms),
                )
            if payload_type == HEAD_SUMS:
                n_pairs = pa.array(sizes, pa.int64())
            elif kind in lookup_tables:
                index, terms = lookup_tables[kind]
                rows = index.get_indexer(keys)
                n_pairs = pa.nulls(len(sizes), pa.int64())
                matched_terms = (
                    terms.take(rows, axis=0).astype(np.float64) * (rows >= 0)[:, None]
                )
                log_values = [
                    Ragged(column, sizes).sums() for column in matched_terms.T
                ]
            else:
                continue
            yield pa.record_batch(
                dict(
                    hash=hashes,
                    length=lengths,
                    n_pairs=n_pairs,
                    log0=log_values[0],
                    log1=log_values[1],
                )
            )


def _count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in (0, 1):
            texts = batch["text"].filter(pc.equal(batch["label"], label))
            for text_slices in batched(iter_text_slices(texts), SLICES_PER_COUNT):
                pairs = np.concatenate(
                    [extract_bigrams(text_slice).values for text_slice in text_slices]
                )
                keys, counts = np.unique(pairs, return_counts=True)
                yield pa.record_batch(
                    {"key": keys, "count": counts, "marked": counts * label}
                )


def _aggregate_counts(counts: DataFrame) -> DataFrame:
    """Sum the total count (`count`) and the class 1 count (`marked`) per `key`."""
    return counts.groupBy("key").agg(
        F.sum("count").alias("count"), F.sum("marked").alias("marked")
    )


def _compute_stem_counts(stems: pa.Table) -> tuple[np.ndarray, np.ndarray, float]:
    """Return out-of-vocabulary word counts by stem and class, the class 1 probability by stem, and the prior."""
    count, positive_count, singletons, capped_count, capped_positive_count = (
        np.bincount(stems["key"].to_numpy(), stems[name].to_numpy(), STEMS)
        for name in ("count", "marked", "singles", "votes", "marked_votes")
    )
    prior = float((positive_count.sum() + MARKED_SHARE) / (count.sum() + 1))
    stem_probs = _smoothed_class_probability(
        capped_positive_count, capped_count, prior, prior
    )
    return _split_counts_by_class(singletons + 1 / STEMS, stem_probs), stem_probs, prior


def _word_class_probability(stem_probs: np.ndarray, prior: float) -> Column:
    def estimate_probability(
        key: pa.Array, marked: pa.Array, count: pa.Array
    ) -> pa.Array:
        backoff_prob = stem_probs[key.to_numpy() >> STEM_BITS]
        return pa.array(
            _smoothed_class_probability(
                marked.to_numpy(), count.to_numpy(), backoff_prob, prior
            )
        )

    return F.arrow_udf(estimate_probability, "double")("key", "marked", "count")


def _compute_word_terms(words: DataFrame, stem_counts: np.ndarray) -> DataFrame:
    """Compute each word's continuation log-probability relative to the out-of-vocabulary words of its stem."""

    def compute_term(label: int) -> Column:
        def lookup_stem_count(key: pa.Array) -> pa.Array:
            return pa.array(stem_counts[key.to_numpy() >> STEM_BITS, label])

        return F.log(
            F.col("count")
            * _class_probability("share", label)
            / F.arrow_udf(lookup_stem_count, "double")("key")
        )

    return _select_terms(words, WORD, "key", [compute_term(0), compute_term(1)])


def _compute_bigram_terms(
    workspace: Workspace,
    pairs: DataFrame,
    words: DataFrame,
    class_sizes: np.ndarray,
    discount: float,
    pair_weight: float,
) -> tuple[DataFrame, DataFrame]:
    """Compute each context's log backoff weight and each bigram's log-probability gain over the backoff estimate."""
    count = F.col("count")
    total = float(class_sizes.sum())
    pairs = pairs.withColumn("first", F.shiftrightunsigned("key", WORD_BITS))
    second_words = words.selectExpr(
        "key AS second", "count AS word_count", "share AS word_share"
    )
    retained_pairs = (
        pairs.where(count > 1)
        .withColumn("second", F.col("key").bitwiseAND(LAST_WORD))
        .join(second_words, "second")
    )
    retained_pairs = retained_pairs.join(
        words.selectExpr("key AS first"), "first", "left_semi"
    )
    interpolation_weight = pair_weight * count / (count + HALF_TRUSTED_COUNT)
    positive_prob = (1 - interpolation_weight) * F.col(
        "word_share"
    ) + interpolation_weight * F.col("marked") / count
    retained_pairs = workspace.table(
        retained_pairs.select(
            "key",
            "first",
            "count",
            "word_count",
            "word_share",
            positive_prob.alias("share"),
        )
    )

    discounted = [
        (count - discount) * _class_probability("share", label) for label in (0, 1)
    ]
    contexts = retained_pairs.groupBy("first").agg(
        *[F.sum(discounted[label]).alias(f"stored{label}") for label in (0, 1)]
    )
    contexts = contexts.join(
        pairs.groupBy("first").agg(F.sum(count).alias("count")), "first"
    )
    contexts = workspace.table(
        contexts.withColumn("left_over", F.expr("count - stored0 - stored1") / total)
    )
    backoff_mass = F.col("left_over")
    word_count = F.col("word_count")
    backoff = [
        -F.log1p(F.col(f"stored{label}") / (backoff_mass * float(class_sizes[label])))
        for label in (0, 1)
    ]
    gain = [
        F.log1p(
            discounted[label]
            / (backoff_mass * word_count * _class_probability("word_share", label))
        )
        for label in (0, 1)
    ]
    retained_pairs = retained_pairs.join(contexts.select("first", "left_over"), "first")
    return _select_terms(contexts, CONTEXT, "first", backoff), _select_terms(
        retained_pairs, PAIR, "key", gain
    )


def _class_probability(prob_col: str, label: int) -> Column:
    return F.col(prob_col) if label else 1 - F.col(prob_col)


def _select_terms(df: DataFrame, kind: int, key: str, terms: list[Column]) -> DataFrame:
    term_cols = [
        term.cast("float").alias(f"term{label}") for label, term in enumerate(terms)
    ]
    return df.select(
        F.lit(kind).alias("kind"), F.col(key).alias("key"), "count", *term_cols
    )


def _split_head_tail(
    terms: DataFrame, stem_terms: np.ndarray, max_entries: int
) -> tuple[Head, Tail | None]:
    """Split each kind of term at the lowest count threshold that leaves at most `max_entries` in the head."""
    thresholds = [0 for _ in KINDS]
    cumulative_entries = [0 for _ in KINDS]
    histogram = terms.groupBy(F.col("count").alias("times"), "kind").count().collect()
    for frequency, kind, entries in sorted(histogram, reverse=True):
        cumulative_entries[kind] += entries
        if cumulative_entries[kind] > max_entries:
            thresholds[kind] = max(thresholds[kind], frequency)
    in_head = F.col("count") > F.lit(thresholds)[F.col("kind")]
    head_terms = terms.where(in_head).drop("count").toArrow().sort_by("key")
    terms_by_kind = [head_terms.filter(pc.field("kind") == kind) for kind in KINDS]
    head = Head(
        [pd.Index(table["key"].to_numpy()) for table in terms_by_kind],
        [
            np.column_stack([table["term0"].to_numpy(), table["term1"].to_numpy()])
            for table in terms_by_kind
        ],
        stem_terms,
    )
    if not any(thresholds):
        return head, None
    tail_terms, metrics = materialize_with_metrics(
        terms.where(~in_head).drop("count"), size=F.count("*")
    )
    return head, Tail(tail_terms, _build_filter_bitmap(tail_terms), metrics["size"])


def _build_filter_bitmap(terms: DataFrame) -> np.ndarray:
    bit_positions = terms.select(
        F.pmod("key", F.lit(FILTER_BITS)).cast("int").alias("place")
    )
    blocks = bit_positions.groupBy(F.shiftright("place", 6).alias("cell"))
    block_masks = blocks.agg(
        F.expr("bit_or(shiftleft(1L, place & 63)) AS bits")
    ).toArrow()
    bits = np.zeros(FILTER_BITS // 64 + 1, np.int64)
    bits[block_masks["cell"].to_numpy()] = block_masks["bits"].to_numpy()
    return bits


def _smoothed_class_probability(
    marked: np.ndarray,
    count: np.ndarray,
    backoff_prob: np.ndarray | float,
    prior: float,
) -> np.ndarray:
    """Return the posterior mean class 1 probability, assuming most n-grams follow `prior` or `backoff_prob`."""
    shifted_probs = 1 / (1 + np.exp(-CLASS_SHIFTS) * (1 - prior) / prior)
    components = [(prob, (1 - MARKED_SHARE) / 2) for prob in (prior, backoff_prob)]
    components += [
        (prob, MARKED_SHARE / len(shifted_probs))
        for prob in np.minimum(shifted_probs, 1 - 1e-12)
    ]
    log_evidence = log_weighted_sum = -np.inf
    for prob, weight in components:
        log_joint = (
            np.log(weight) + marked * np.log(prob) + (count - marked) * np.log1p(-prob)
        )
        log_evidence = np.logaddexp(log_evidence, log_joint)
        log_weighted_sum = np.logaddexp(log_weighted_sum, log_joint + np.log(prob))
    return np.exp(log_weighted_sum - log_evidence)


def _split_counts_by_class(counts: np.ndarray, positive_prob: np.ndarray) -> np.ndarray:
    return np.column_stack([counts * (1 - positive_prob), counts * positive_prob])
