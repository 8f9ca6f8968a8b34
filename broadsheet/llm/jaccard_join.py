"""Cluster near-duplicate documents with an exact Jaccard similarity join on word shingles.

Matches come from the metric-space join in `voronoi`. Unrelated texts are at a distance of nearly 1
from every pivot, so pivot partitioning alone would replicate them into every window. The join
therefore starts from neighbourhoods that are provably further apart than the join radius.

Shuffled shingles are many times larger than the source text. Large corpora are therefore processed in
passes, first by shingle and then by neighbourhood, and each pass frees its files before the next begins.
"""

from fractions import Fraction
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.llm.arrays import GOLDEN_GAMMA, Ragged, mix64
from broadsheet.llm.frames import (
    Workspace,
    deduplicate_by_doc_id,
    materialize_lookup_table,
    struct_array,
    make_text_udf,
)
from broadsheet.llm.tiles import threshold_to_fraction
from broadsheet.llm.tokens import hash_ngrams, tokenize_whitespace
from broadsheet.llm.union_find import union_find
from broadsheet.llm.voronoi import voronoi_join
from broadsheet.operators.joins import skew_aware_join, union_all
from broadsheet.sources.scratch import materialize

# Extend each set's prefix by one shingle per this many, beyond the number that a matching set may be missing.
SHINGLES_PER_WITNESS = 12
# Every pass rescans all sets, so the number of passes is capped and larger inputs get larger passes.
SHINGLES_PER_PASS, MOST_PASSES = 1 << 24, 16
# Whole sets shuffle far more compactly than exploded shingles, so comparison needs this many times fewer passes.
WHOLE_SET_SAVING = 3


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    pivots: int = 8,
    leaf_size: int = 256,
    neighbourhoods: bool = True,
) -> DataFrame:
    """Link documents (`doc_id`, `text`) whose shingle sets have a Jaccard similarity of at least `threshold`.

    Returns one row per document with `doc_id`, `n_shingles`, `component_id` (the smallest id in its
    connected component) and `n_links`. Text is split on ASCII whitespace, with A-Z lowercased, and
    shingles are compared by 64-bit hash. The last three parameters affect only performance. Disabling
    `neighbourhoods` makes the whole corpus the initial region, which suits only closely related texts.

    A text shorter than `shingle_words` words yields one shingle. A null or blank text yields none and
    matches nothing. Texts are never truncated, and the threshold is inclusive. Identical sets are
    deduplicated before the join. Null and duplicate ids are handled as in `deduplicate_by_doc_id`,
    other columns are ignored, and empty input returns no rows.
    """
    share = threshold_to_fraction(threshold)
    docs = deduplicate_by_doc_id(docs.select("doc_id", "text"))
    summary_udf = make_text_udf(
        partial(_summarize_shingle_sets, shingle_words),
        "size long, digest long, check long",
    )
    with Workspace() as workspace:
        summaries = workspace.table(
            docs.select("doc_id", summary_udf("text").alias("set")).select(
                "doc_id", "set.*"
            )
        )
        by_fingerprint = summaries.where("size > 0").groupBy("size", "digest", "check")
        distinct_sets = workspace.table(
            by_fingerprint.agg(
                F.min("doc_id").alias("id"), F.count("*").alias("copies")
            )
        )
        candidates = (
            _apply_prefix_filter(docs, distinct_sets, shingle_words, share)
            if neighbourhoods
            else distinct_sets
        )
        candidates, stats = workspace.measured(
            candidates.select("id", "size", "copies"),
            sets=F.count("*"),
            size=F.sum("size"),
        )
        passes = min(ceil((stats["size"] or 1) / SHINGLES_PER_PASS), MOST_PASSES)
        texts = docs.withColumnRenamed("doc_id", "id").join(
            workspace.lookup(candidates.select("id")), "id", "left_semi"
        )
        if neighbourhoods:
            candidate_edges = _build_candidate_edges(
                workspace, _with_shingle_sets(texts, shingle_words), share, passes
            )
            regions = union_find(workspace, candidate_edges).withColumnRenamed(
                "component", "region"
            )
        else:
            regions = candidates.select(
                "id", F.lit(0).alias("region"), F.lit(stats["sets"]).alias("members")
            )
        texts = texts.join(
            workspace.lookup(regions.join(candidates.drop("size"), "id")), "id"
        )
        links = _link_regions(
            workspace,
            texts,
            shingle_words,
            share,
            pivots,
            leaf_size,
            ceil(passes / WHOLE_SET_SAVING),
        )
        degrees = links.groupBy("id").agg(F.sum("links").alias("links"))
        components = distinct_sets.join(
            union_find(workspace, links), "id", "left"
        ).join(degrees, "id", "left")
        doc_components = summaries.join(
            components.where("copies > 1 OR links > 0"),
            ["size", "digest", "check"],
            "left",
        )
        return materialize(
            doc_components.selectExpr(
                "doc_id",
                "size AS n_shingles",
                "coalesce(component, id, doc_id) AS component_id",
                "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each `jaccard_join` component, preserving all columns."""
    docs = deduplicate_by_doc_id(docs)
    duplicate_ids = (
        jaccard_join(docs, shingle_words, threshold)
        .where("doc_id != component_id")
        .select("doc_id")
    )
    return docs.join(materialize_lookup_table(duplicate_ids), "doc_id", "left_anti")


def _build_shingle_sets(shingle_words: int, texts: pa.Array) -> Ragged:
    """Build sorted shingle hash sets. The top bits encode length, so long (usually rare) shingles sort first."""
    words = tokenize_whitespace(texts)
    hashes = hash_ngrams(words.hashes(), shingle_words)
    lengths = hash_ngrams(
        Ragged(words.lengths, words.counts), shingle_words, base=np.uint64(1)
    ).values
    return Ragged(
        (63 - np.minimum(lengths, 63)) << 58 | hashes.values >> 6, hashes.sizes
    ).distinct()


def _with_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Replace `text` with its shingle set (`content`) and shingle count (`size`)."""
    shingle_udf = make_text_udf(
        lambda batch: _build_shingle_sets(shingle_words, batch).to_arrow(),
        "array<long>",
    )
    return (
        texts.withColumn("content", shingle_udf("text"))
        .withColumn("size", F.size("content").cast("long"))
        .drop("text")
    )


def _summarize_shingle_sets(shingle_words: int, texts: pa.Array) -> pa.Array:
    sets = _build_shingle_sets(shingle_words, texts)
    checksums = Ragged(mix64(sets.values + GOLDEN_GAMMA), sets.sizes).sums()
    return struct_array(
        size=sets.sizes,
        digest=sets.sums().view(np.int64),
        check=checksums.view(np.int64),
    )


def _extract_prefixes(shingle_words: int, share: Fraction, texts: pa.Array) -> pa.Array:
    sets = _build_shingle_sets(shingle_words, texts)
    max_missing = (
        sets.sizes * (share.denominator - share.numerator) // share.denominator
    )
    prefixes = sets.heads(max_missing + sets.sizes // SHINGLES_PER_WITNESS + 1)
    return struct_array(digest=sets.sums().view(np.int64), shingles=prefixes.to_arrow())


def _max_missing_shingles(share: Fraction) -> Column:
    """Return the maximum number of a set's shingles that a matching set can be missing."""
    return F.expr(
        f"size * {share.denominator - share.numerator} div {share.denominator}"
    )


def _apply_prefix_filter(
    docs: DataFrame, distinct_sets: DataFrame, shingle_words: int, share: Fraction
) -> DataFrame:
    """Filter out distinct sets that provably have no match. Only the prefix of each set is shuffled.

    The first shingles shared by two matching sets, up to the smaller set's required overlap, appear in
    both prefixes. A set can therefore be pruned if too few of its prefix shingles occur in other prefixes.
    """
    prefix_udf = make_text_udf(
        partial(_extract_prefixes, shingle_words, share),
        "digest long, shingles array<long>",
    )
    prefixes = docs.select("doc_id", prefix_udf("text").alias("head"))
    by_shingle = prefixes.select(
        "doc_id", "head.digest", F.explode("head.shingles").alias("shingle")
    ).groupBy("shingle")
    by_shingle = by_shingle.agg(
        F.min("doc_id").alias("id"),
        (F.min("digest") == F.max("digest")).alias("is_private"),
    )
    unshared_counts = (
        by_shingle.where("is_private").groupBy("id").agg(F.count("*").alias("private"))
    )
    size = F.col("size")
    max_missing = _max_missing_shingles(share)
    prefix_len = F.least(size, max_missing + F.floor(size / SHINGLES_PER_WITNESS) + 1)
    min_overlap = F.floor((size - max_missing) / SHINGLES_PER_WITNESS) + 1
    return distinct_sets.join(unshared_counts, "id", "left").where(
        prefix_len - F.coalesce("private", F.lit(0)) >= min_overlap
    )


def _build_candidate_edges(
    workspace: Workspace, sets: DataFrame, share: Fraction, passes: int
) -> DataFrame:
    """Build edges (`id`, `other`) that connect all potentially matching sets, without enumerating pairs.

    With shingles ordered by ascending document frequency, matching sets share a shingle that is preceded
    in each set by at most `_max_missing_shingles` others. Shingles from widely quoted passages sort
    last, so they do not connect the texts that quote them.
    """
    with Workspace() as sets_workspace, Workspace() as runs_workspace:
        sets, prefix_runs = sets_workspace.table(sets), []
        for pass_index in range(passes):
            postings = sets.select("id", F.explode("content").alias("shingle")).where(
                _is_in_pass("shingle", pass_index, passes)
            )
            # Drop the previous pass's table as soon as this pass's table is written.
            with runs_workspace.pop_all(), Workspace() as scratch:
                prefix_runs = [
                    runs_workspace.table(
                        _filter_prefix_runs(
                            union_all([_runs(scratch, postings), *prefix_runs]),
                            sets,
                            share,
                        )
                    )
                ]
        shared_runs = workspace.table(prefix_runs[0].where("holders > 1").drop("count"))
    representatives = shared_runs.groupBy("holders", "first_holder").agg(
        F.min("id").alias("other")
    )
    return skew_aware_join(shared_runs, representatives, ["holders", "first_holder"])


def _runs(workspace: Workspace, postings: DataFrame) -> DataFrame:
    """Count each set's shingles by document frequency (`holders`) and smallest containing set id (`first_holder`)."""
    frequencies = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("id").alias("first_holder")
    )
    enriched = postings.join(
        workspace.table(frequencies.where("holders > 1")), "shingle", "left"
    )
    enriched = enriched.selectExpr(
        "id",
        "coalesce(holders, 1) AS holders",
        "coalesce(first_holder, id) AS first_holder",
    )
    return enriched.groupBy(*enriched.columns).count()


def _filter_prefix_runs(runs: DataFrame, sets: DataFrame, share: Fraction) -> DataFrame:
    """Keep each set's rarest runs. Adding shingles only increases offsets, so a pruned run never re-enters the prefix."""
    runs = runs.join(sets.select("id", "size").hint("merge"), "id")
    runs = runs.groupBy("id", "size", "holders", "first_holder").agg(
        F.sum("count").alias("count")
    )
    offset = F.sum("count").over(
        Window.partitionBy("id").orderBy("holders", "first_holder")
    ) - F.col("count")
    return (
        runs.withColumn("passed", offset)
        .where(F.col("passed") <= _max_missing_shingles(share))
        .drop("size", "passed")
    )


def _link_regions(
    workspace: Workspace,
    texts: DataFrame,
    shingle_words: int,
    share: Fraction,
    pivots: int,
    leaf_size: int,
    passes: int,
) -> DataFrame:
    """Run the Voronoi join on texts (`id`, `text`, `copies`, `region`, `members`) in batches of whole regions."""
    texts = workspace.table(texts) if passes > 1 else texts
    links = []
    for pass_index in range(passes):
        with Workspace() as scratch:
            sets = scratch.table(
                _with_shingle_sets(
                    texts.where(_is_in_pass("region", pass_index, passes)),
                    shingle_words,
                )
            )
            regions, sets = sets.select("id", "region", "members"), sets.drop(
                "region", "members"
            )
            links.append(
                workspace.table(
                    voronoi_join(scratch, sets, regions, share, pivots, leaf_size)
                )
            )
    return union_all(links)


def _is_in_pass(key: str, pass_index: int, passes: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(passes)), F.lit(passes)) == pass_index
