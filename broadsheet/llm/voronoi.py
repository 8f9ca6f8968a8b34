"""Exact similarity self-join on Jaccard distance, using recursive Voronoi partitioning.

Every set is a *member* of one region, and a *probe* in each region that may contain a match for it.
A region is split by sampling pivots from its members and assigning each member to the nearest one. Given
the join radius `r`, the triangle inequality determines where a probe `x` must be replicated:

- to the cell of pivot `p` only if `d(x, p) <= d(x, nearest pivot) + 2r`, the boundary window;
- and only if `d(x, p)` is within `r` of the distances of that cell's members to `p`.

It also guarantees some matches: if `d(x, p)` plus the cell's radius is at most `r`, then `x` matches
every member. The members within `r / 2` of a pivot therefore form a separate cell, in which any
number of near-duplicates is linked without pairwise comparison. See Jacox and Samet, "Metric space
similarity joins" (2008), and Silva and Reed, "Exploiting MapReduce-based similarity joins" (2012).
"""

from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.arrays import Ragged
from broadsheet.llm.frames import Workspace
from broadsheet.llm.tiles import TILE_SIDE, link_similar_sets_in_tiles, seat_in_tiles
from broadsheet.operators.joins import skew_aware_join, filter_referenced, union_all

# Floating-point tolerance on every distance bound, so that borderline pairs go to the exact comparison.
MARGIN = 1e-9
# If more than this fraction of a region is in a cell's window, further pivots cannot separate those sets.
STALLED_SHARE = 0.75


def voronoi_join(
    workspace: Workspace,
    sets: DataFrame,
    regions: DataFrame,
    threshold: Fraction,
    pivots: int,
    leaf_size: int,
) -> DataFrame:
    """Link the sets (`id`, `size`, `copies`, `content`) that are similar and start in the same region.

    `regions` has `id`, `region` and the region's number of `members`. Cells are split recursively until
    they have at most `leaf_size` members or their windows stop shrinking, and are then compared
    exactly. The output edges (`id`, `other`) have the same connected components as the full similarity
    graph, and an id's `links` sum to the total copies of the sets it matches.
    """
    assignments = workspace.lookup(
        regions.selectExpr(
            "*", "members AS visitors", "true AS member", "true AS probe"
        )
    )
    levels = []
    for depth in count():
        pivot_ids = workspace.lookup(
            _sample_pivots(assignments, depth, pivots, leaf_size)
        )
        cells = _split_into_cells(
            workspace.table(_compute_pivot_distances(sets, assignments, pivot_ids)),
            float(1 - threshold),
            depth,
            leaf_size,
        )
        cells, metrics = workspace.measured(
            cells, waiting=F.count_if(F.col("split_again") & F.col("probe"))
        )
        levels.append(cells)
        if not metrics["waiting"]:
            break
        assignments = cells.where("split_again AND (member OR probe)").select(
            *assignments.columns
        )
        assignments = workspace.lookup(
            filter_referenced(assignments, assignments.where("probe"), "region")
        )
    cells = union_all(levels)
    leaves = cells.where("NOT split_again AND (member OR probe)")
    leaves = leaves.selectExpr(
        "tiled_with AS region", "region AS cell", "id", "size", "member", "probe"
    )
    tiled_sets = sets.join(
        seat_in_tiles(workspace, leaves, min(pivots * leaf_size, TILE_SIDE)), "id"
    )
    verified_links = link_similar_sets_in_tiles(
        tiled_sets, Ragged.from_arrow, threshold
    )
    return (
        cells.where("other IS NOT NULL")
        .select("id", "other", "links")
        .unionByName(verified_links)
    )


def _sample_pivots(
    assignments: DataFrame, depth: int, pivots: int, leaf_size: int
) -> DataFrame:
    """Sample up to `pivots` members per region, and proportionally fewer for regions smaller than `leaf_size`."""
    sample_hash = F.xxhash64("id", F.lit(depth))
    num_pivots = F.least(F.ceil(F.col("members") * pivots / leaf_size), F.lit(pivots))
    buckets = assignments.where("member").groupBy(
        "region", F.pmod(sample_hash, num_pivots)
    )
    return buckets.agg(F.min_by("id", sample_hash).alias("id")).select("region", "id")


def _compute_pivot_distances(
    sets: DataFrame, assignments: DataFrame, pivot_ids: DataFrame
) -> DataFrame:
    """Compute each assigned set's `distances` to its region's pivots, and drop its content."""

    def distance_to_pivot(pivot: Column) -> Column:
        total_size = F.col("size") + pivot["size"]
        tie_breaker = F.xxhash64("id", pivot["id"])
        distance = 2 - total_size / (
            total_size - F.size(F.array_intersect("content", pivot["content"]))
        )
        return F.struct(
            distance.alias("distance"),
            tie_breaker.alias("lot"),
            pivot["id"].alias("pivot"),
        )

    pivots = sets.join(pivot_ids, "id").groupBy("region")
    pivots = pivots.agg(
        F.collect_list(F.struct("id", "size", "content")).alias("pivots")
    )
    joined = skew_aware_join(sets.join(assignments, "id"), pivots, ["region"])
    return joined.select(
        *assignments.columns,
        "size",
        "copies",
        F.transform("pivots", distance_to_pivot).alias("distances")
    )


def _split_into_cells(
    pivot_distances: DataFrame, radius: float, depth: int, leaf_size: int
) -> DataFrame:
    """Return each set's member and probe roles in the new cells, and the links implied by its pivot distances.

    The stalled cells of a region have mostly the same probes, so they share a `tiled_with` key.
    """
    distance = F.col("distance")
    nearest = F.col("nearest")
    pivots_in_window = F.filter(
        "distances",
        lambda entry: entry["distance"] <= nearest["distance"] + 2 * radius + MARGIN,
    )
    candidates = pivot_distances.withColumn("nearest", F.array_min("distances")).select(
        "*", F.inline(pivots_in_window)
    )
    candidates = candidates.withColumn(
        "member", F.col("member") & (F.col("pivot") == nearest["pivot"])
    )
    in_core = distance <= radius / 2 - MARGIN
    cells = candidates.groupBy("region", "pivot", in_core.alias("is_core")).agg(
        F.expr("min(id) FILTER (WHERE member) AS cell"),
        F.expr("count_if(member) AS cell_members"),
        F.expr("count(*) AS cell_visitors"),
        F.expr("sum(copies) FILTER (WHERE member) AS cell_copies"),
        F.expr("min(distance) FILTER (WHERE member) AS innermost"),
        F.expr("max(distance) FILTER (WHERE member) AS outermost"),
    )
    member_count = F.col("cell_members")
    is_stalled = F.col("cell_visitors") > STALLED_SHARE * F.col("visitors")
    is_member = F.col("member") & (F.col("is_core") == in_core)
    may_match = distance.between(
        F.col("innermost") - radius - MARGIN, F.col("outermost") + radius + MARGIN
    )
    matches_all = F.col("probe") & (distance + F.col("outermost") <= radius - MARGIN)
    own_copies = F.when(is_member, F.col("copies")).otherwise(0)
    return skew_aware_join(
        candidates, cells.where(member_count > 0), ["region", "pivot"]
    ).select(
        F.col("cell").alias("region"),
        member_count.alias("members"),
        F.col("cell_visitors").alias("visitors"),
        ((member_count > leaf_size) & ~is_stalled).alias("split_again"),
        F.when(is_stalled, F.array("region", F.lit(depth)))
        .otherwise(F.array("cell"))
        .alias("tiled_with"),
        "id",
        "size",
        is_member.alias("member"),
        (
            F.col("probe")
            & may_match
            & ~matches_all
            & ~(is_member & (member_count == 1))
        ).alias("probe"),
        F.when(distance <= radius - MARGIN, F.col("pivot")).alias("other"),
        F.when(matches_all, F.col("cell_copies") - own_copies)
        .otherwise(0)
        .alias("links"),
    )
