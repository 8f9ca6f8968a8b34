"""Exact Jaccard verification, in tiles of bounded size, of the candidates left by cheaper filters."""

from collections.abc import Callable
from fractions import Fraction
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.arrays import Ragged, run_start_mask
from broadsheet.llm.frames import Workspace
from broadsheet.llm.union_find import find_component_roots

# Maximum and minimum tile side, and the target size of a tile of packed tiny regions, in capacity units ("places").
TILE_SIDE = 1024
LEAST_TILE_SIDE = 128
PACK_PLACES = 64
# A set uses one capacity unit, or proportionally more if it has more elements than this.
ELEMENTS_PER_PLACE = 512
MATRIX_COLUMNS = 2048


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction to avoid rounding errors for pairs exactly at the threshold."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The similarity threshold must be above 0 and at most 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(10_000)


def seat_in_tiles(
    workspace: Workspace, assignments: DataFrame, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Assign sets to tiles so that each probe of a cell is paired with each member of that cell exactly once.

    `assignments` has `region`, `cell`, `id`, the set's `size` and the flags `member` and `probe`. The result has
    `id`, `tile`, and the cells that the set probes (`probed`) and belongs to (`home`) in that tile.

    The cells of a region share a grid of tiles, with probes hashed to rows and members to columns, so a set that
    probes many cells is not shuffled separately for each. Larger tiles reduce replication, so tiles are as large
    as possible without leaving tasks idle, up to `tile_side` (Okcan and Riedewald, "Processing theta-joins using
    MapReduce", 2011). Tiny regions are packed together because each tile costs a Python call.
    """
    cell_by_role = {
        "probed": F.when(F.col("probe"), F.col("cell")),
        "home": F.when(F.col("member"), F.col("cell")),
    }
    roles = assignments.groupBy("region", "id", "size").agg(
        *[F.collect_set(cell_by_role[role]).alias(role) for role in cell_by_role]
    )
    roles = workspace.table(roles)
    capacity_units = F.greatest(F.col("size") / ELEMENTS_PER_PLACE, F.lit(1))
    totals = roles.groupBy("region").agg(
        F.sum(F.when(F.size("probed") > 0, capacity_units)).alias("rows"),
        F.sum(F.when(F.size("home") > 0, capacity_units)).alias("columns"),
        F.when(F.sum(capacity_units) <= PACK_PLACES / 4, F.sum(capacity_units)).alias(
            "tiny"
        ),
    )
    metric_exprs = {
        "area": F.sum(F.col("rows") * F.col("columns")),
        "tiny": F.sum("tiny"),
    }
    totals, metrics = workspace.measured(
        totals.dropna(subset=["rows", "columns"]), **metric_exprs
    )
    num_partitions = int(
        assignments.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    side = min(
        max(sqrt((metrics["area"] or 0) / num_partitions), LEAST_TILE_SIDE), tile_side
    )
    grids = totals.withColumns(
        {name: F.ceil(F.col(name) / side) for name in ("rows", "columns")}
    )
    probe_row = F.pmod(F.xxhash64("id"), "rows")
    member_column = F.pmod(F.xxhash64("id"), "columns")
    probe_tiles = F.transform(
        _block_ids_for_role("probed", "columns"),
        lambda column: _tile_key(probe_row, column),
    )
    member_tiles = F.transform(
        _block_ids_for_role("home", "rows"), lambda row: _tile_key(row, member_column)
    )
    packed_tile_id = F.pmod(
        F.xxhash64("region"), ceil((metrics["tiny"] or 1) / PACK_PLACES)
    )
    tile_assignments = roles.join(grids, "region").select(
        "*", F.inline(F.array_union(probe_tiles, member_tiles))
    )
    tile_assignments = tile_assignments.select(
        "id",
        F.when(F.isnull("tiny"), F.xxhash64("region", "row", "column"))
        .otherwise(packed_tile_id)
        .alias("tile"),
        F.when(F.col("row") == probe_row, F.col("probed"))
        .otherwise(F.array())
        .alias("probed"),
        F.when(F.col("column") == member_column, F.col("home"))
        .otherwise(F.array())
        .alias("home"),
    )
    return workspace.lookup(tile_assignments, 48 + 8 * F.size("probed"))


def link_similar_sets_in_tiles(
    tiled_sets: DataFrame,
    decode_sets: Callable[[pa.Array], Ragged],
    threshold: Fraction,
) -> DataFrame:
    """Compare the sets in each tile and link those whose Jaccard similarity is at least `threshold`.

    `tiled_sets` is the output of `seat_in_tiles` plus `copies` and the `content` that `decode_sets` reads.
    Instead of every matching pair, a tile emits for each linked `id` one `other` id in the same component,
    and `links`, the total copies of the members it matches.
    """

    def link_tile(tile: pa.Table) -> pa.Table:
        sets = decode_sets(tile["content"].combine_chunks())
        ids = tile["id"].to_numpy()
        probes, members, is_candidate = _build_probe_candidates(
            Ragged.from_arrow(tile["probed"]), Ragged.from_arrow(tile["home"])
        )
        intersection_sizes = _intersection_sizes(sets, probes, members)
        union_sizes = (
            sets.sizes[probes, None] + sets.sizes[members] - intersection_sizes
        )
        is_match = is_candidate & (
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        )
        left, right = np.nonzero(is_match)
        root_ids = ids[find_component_roots(len(ids), probes[left], members[right])]
        link_counts = np.zeros(len(ids), np.int64)
        link_counts[probes] = is_match @ tile["copies"].to_numpy()[members]
        output_mask = (root_ids != ids) | (link_counts > 0)
        return pa.table(
            {
                "id": ids[output_mask],
                "other": root_ids[output_mask],
                "links": link_counts[output_mask],
            }
        )

    tiles = tiled_sets.select(
        "tile", "id", "probed", "home", "copies", "content"
    ).groupBy("tile")
    return tiles.applyInArrow(link_tile, "id long, other long, links long")


def _build_probe_candidates(
    probed_cells: Ragged, member_cells: Ragged
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return probe indices, member indices, and a mask pairing each probe with the other members of cells it probes."""
    probes = np.flatnonzero(probed_cells.sizes)
    members = np.flatnonzero(member_cells.sizes)
    cells = np.union1d(probed_cells.values, member_cells.values)
    probe_mask = np.zeros((len(probed_cells.sizes), len(cells)), bool)
    probe_mask[probed_cells.owners(), cells.searchsorted(probed_cells.values)] = True
    return (
        probes,
        members,
        probe_mask[probes][:, cells.searchsorted(member_cells.values)]
        & (probes[:, None] != members),
    )


def _block_ids_for_role(role: str, count_column: str) -> Column:
    return F.when(
        F.size(role) > 0, F.sequence(F.lit(0), F.col(count_column) - 1)
    ).otherwise(F.array())


def _tile_key(row: Column, column: Column) -> Column:
    return F.struct(row.alias("row"), column.alias("column"))


def _intersection_sizes(
    sets: Ragged, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices, restricted to shared elements."""
    order = np.argsort(sets.values)
    is_first = run_start_mask(sets.values[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    set_indices = sets.owners()[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1
    sizes = np.zeros((len(left), len(right)), np.int64)
    width = columns.max(initial=-1) + 1
    for start in range(0, width, MATRIX_COLUMNS):
        chunk = slice(*np.searchsorted(columns, [start, start + MATRIX_COLUMNS]))
        incidence = np.zeros(
            (len(sets.sizes), min(MATRIX_COLUMNS, width - start)), np.float32
        )
        incidence[set_indices[chunk], columns[chunk] - start] = 1
        sizes += (incidence[left] @ incidence[right].T).astype(np.int64)
    return sizes
