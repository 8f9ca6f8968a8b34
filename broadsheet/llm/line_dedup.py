"""Remove exact and near-duplicate lines across a corpus."""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.arrays import SMALL_SLICE_BYTES, Ragged, split_by_weight
from broadsheet.llm.frames import (
    Workspace,
    deduplicate_by_doc_id,
    materialize_lookup_table,
    unique_column_name,
)
from broadsheet.llm.lines import (
    TRIM_CHARS,
    slice_by_byte_offsets,
    extract_line_positions,
)
from broadsheet.llm.minhash import Banding, find_candidate_buckets
from broadsheet.llm.tiles import (
    TILE_SIDE,
    threshold_to_fraction,
    link_similar_sets_in_tiles,
    seat_in_tiles,
)
from broadsheet.llm.union_find import union_find
from broadsheet.operators.joins import skew_aware_join


def dedup_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_chars: int = 5,
    band_rows: int = 6,
    recall: float = 0.995,
    tile_side: int = TILE_SIDE,
    removed_column: str | None = None,
) -> DataFrame:
    """Deduplicate lines across `docs` (`doc_id`, `text`), keeping the first in each group of similar lines.

    Lines are split on `\\n` and trimmed before comparison. Two lines are similar if the Jaccard
    similarity of their character shingles is at least `threshold`, and groups are the connected
    components. MinHash finds a pair at the threshold with probability `recall`, and every edge is
    verified exactly. Increasing `band_rows` reduces false-positive candidates in a very large corpus but
    requires more bands. Exact duplicates are identified by a 64-bit hash. Lines are ordered by `doc_id`,
    then line number. If set, `removed_column` receives the zero-based numbers of the removed lines.

    Blank lines and null texts are preserved, and a text with every line removed becomes empty. Lines are
    never truncated. Null and duplicate IDs are handled as in `deduplicate_by_doc_id`. Other columns pass
    through regardless of their names, and empty input produces empty output.
    """
    min_similarity = threshold_to_fraction(threshold)
    banding = Banding.for_recall(shingle_chars, band_rows, threshold, recall)
    docs = deduplicate_by_doc_id(docs)
    with Workspace() as workspace:
        positions, metrics = workspace.measured(
            extract_line_positions(docs), count=F.count("*")
        )
        buckets = workspace.table(
            find_candidate_buckets(docs, banding, metrics["count"])
        )
        contents = workspace.table(
            _fetch_line_contents(
                workspace, docs, positions, buckets.select("id").distinct()
            )
        )
        components = union_find(
            workspace,
            _build_verified_edges(
                workspace, contents, buckets, banding, min_similarity, tile_side
            ),
        )
        return _remove_lines(
            docs,
            _find_duplicate_positions(workspace, positions, components),
            removed_column,
        )


def _fetch_line_contents(
    workspace: Workspace, docs: DataFrame, positions: DataFrame, ids: DataFrame
) -> DataFrame:
    """Fetch the `content` and `size` of each line `id` from one of its occurrences."""
    target_lines = positions.join(workspace.lookup(ids), "id", "left_semi").groupBy(
        "id"
    )
    target_lines = target_lines.agg(
        F.min(F.struct("doc_id", "start", "end")).alias("place")
    ).select("id", "place.*")
    target_lines = target_lines.groupBy("doc_id").agg(
        F.collect_list(F.struct("id", "start", "end")).alias("lines")
    )
    df = docs.select("doc_id", "text").join(
        workspace.lookup(target_lines, 40 * F.size("lines")), "doc_id"
    )
    line_texts = slice_by_byte_offsets("text", F.col("lines.start"), F.col("lines.end"))
    df = df.select(F.inline(F.arrays_zip("lines.id", line_texts)).alias("id", "line"))
    return df.select(
        "id",
        F.btrim("line", F.lit(TRIM_CHARS)).alias("content"),
        F.octet_length("line").alias("size"),
    )


def _build_verified_edges(
    workspace: Workspace,
    contents: DataFrame,
    buckets: DataFrame,
    banding: Banding,
    min_similarity: Fraction,
    tile_side: int,
) -> DataFrame:
    """Build edges (`id`, `other`) connecting all similar lines in each bucket, without enumerating every pair.

    Each line is first compared with its bucket's representative, which resolves groups of near-duplicates in
    linear time. If a bucket still spans multiple components, the lines outside the largest component
    are compared with all the others.
    """
    representatives = buckets.groupBy("bucket").agg(F.min("id").alias("other"))
    candidates = skew_aware_join(buckets, representatives, ["bucket"]).where(
        "id != other"
    )
    pairs = candidates.select("id", "other").distinct().join(contents, "id")
    pairs = pairs.join(
        contents.selectExpr("id AS other", "content AS other_content"), "other"
    )
    initial_edges = workspace.table(
        pairs.where(
            _make_similarity_udf(banding, min_similarity)("content", "other_content")
        ).select("id", "other")
    )

    memberships = buckets.join(
        workspace.lookup(union_find(workspace, initial_edges)), "id", "left"
    )
    memberships = memberships.selectExpr(
        "bucket",
        "id",
        "coalesce(component, id) AS component",
        "coalesce(members, 1) AS members",
    )
    bucket_status = memberships.groupBy("bucket").agg(
        F.max_by("component", F.struct("members", "component")).alias("region"),
        ((F.min("component") != F.max("component")) & (F.count("*") > 2)).alias(
            "is_open"
        ),
    )
    unresolved_lines = skew_aware_join(
        memberships, bucket_status.where("is_open"), ["bucket"]
    )
    unresolved_lines = unresolved_lines.selectExpr(
        "region",
        "region AS cell",
        "id",
        "true AS member",
        "component != region AS probe",
    )
    unresolved_lines = unresolved_lines.distinct().join(
        contents.select("id", "size"), "id"
    )
    tiled_lines = contents.withColumn("copies", F.lit(1)).join(
        seat_in_tiles(workspace, unresolved_lines, tile_side), "id"
    )
    remaining_edges = link_similar_sets_in_tiles(
        tiled_lines, lambda texts: banding.shingles(texts).distinct(), min_similarity
    )
    return initial_edges.unionByName(
        workspace.table(remaining_edges.select("id", "other"))
    )


def _make_similarity_udf(
    banding: Banding, min_similarity: Fraction
) -> Callable[..., Column]:
    """Create a UDF that checks whether the Jaccard similarity of two lines is at least `min_similarity`."""

    def is_similar(lines: pa.Array, other_lines: pa.Array) -> pa.Array:
        match_masks = []
        for chunk in split_by_weight(
            pc.add(pc.binary_length(lines), pc.binary_length(other_lines)).to_numpy(),
            SMALL_SLICE_BYTES,
        ):
            combined = pa.concat_arrays([lines[chunk], other_lines[chunk]])
            interleaved = combined.take(
                np.arange(len(combined)).reshape(2, -1).T.ravel()
            )
            shingle_sets = banding.shingles(interleaved).distinct()
            total_sizes = shingle_sets.sizes[0::2] + shingle_sets.sizes[1::2]
            union_sizes = Ragged(shingle_sets.values, total_sizes).distinct().sizes
            match_masks.append(
                (total_sizes - union_sizes) * min_similarity.denominator
                >= union_sizes * min_similarity.numerator
            )
        return pa.array(np.concatenate(match_masks))

    return F.arrow_udf(is_similar, "boolean").asNondeterministic()


def _find_duplicate_positions(
    workspace: Workspace, positions: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the positions of all lines except the first in each duplicate group."""
    grouped_lines = positions.join(
        workspace.lookup(components.select("id", "component")), "id", "left"
    )
    grouped_lines = grouped_lines.select(
        F.coalesce("component", "id").alias("group"),
        "doc_id",
        "line_no",
        "start",
        "end",
    )
    duplicate_groups = (
        grouped_lines.groupBy("group").count().where("count > 1").select("group")
    )
    grouped_lines = grouped_lines.join(
        workspace.lookup(duplicate_groups), "group", "left_semi"
    )
    position = F.struct("doc_id", "line_no")
    first_positions = grouped_lines.groupBy("group").agg(F.min(position).alias("first"))
    return skew_aware_join(grouped_lines, first_positions, ["group"]).where(
        position != F.col("first")
    )


def _remove_lines(
    docs: DataFrame, positions: DataFrame, removed_column: str | None
) -> DataFrame:
    """Remove the lines at the given positions by concatenating the text between them."""
    fields = ("line_no", "start", "end")
    temp_name = unique_column_name(docs, "removed")
    positions_by_doc = positions.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("lines")
    )
    position_arrays = F.struct(
        *[F.col("lines")[field].alias(field) for field in fields]
    )
    removed_lines = F.col(temp_name)
    removal_lookup = materialize_lookup_table(
        positions_by_doc.select("doc_id", position_arrays.alias(temp_name)),
        80 + 12 * F.size(removed_lines["line_no"]),
    )
    starts = F.array_prepend(F.transform(removed_lines["end"], lambda end: end + 1), 0)
    ends = F.array_append(
        F.transform(removed_lines["start"], lambda start: start - 1),
        F.octet_length("text"),
    )
    remaining_text = F.when(removed_lines.isNull(), F.col("text")).otherwise(
        F.array_join(slice_by_byte_offsets("text", starts, ends), "\n")
    )
    result_df = docs.join(removal_lookup, "doc_id", "left").withColumn(
        "text", remaining_text
    )
    if removed_column:
        result_df = result_df.withColumn(
            removed_column, F.coalesce(removed_lines["line_no"], F.array())
        )
    return result_df if removed_column == temp_name else result_df.drop(temp_name)
