"""Distributed union-find: each task finds local components, then conflicting roots are merged iteratively."""

from collections.abc import Iterator
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.llm.arrays import coalesce_batches, mix64
from broadsheet.llm.frames import Workspace
from broadsheet.operators.joins import skew_aware_join

LINKS_PER_TASK = 1 << 19


def union_find(
    workspace: Workspace, links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each `id` in `links` (`id`, `other`) with its component's smallest id (`component`) and size (`members`).

    A task holds about `links_per_task` edges at a time and emits each id once, so a high-degree node costs one
    row per task. When tasks assign an id different roots, those roots form the next iteration's smaller graph.
    Roots are chosen by a hash of the id, which makes even a long chain shrink geometrically.
    """
    # Sort so that a retried task batches the same edges together as the first attempt.
    links = (
        links.select("id", "other")
        .where("id != other")
        .sortWithinPartitions("other", "id")
    )
    levels = []
    rank_window = Window.partitionBy("id").orderBy("rank")
    while True:
        roots = links.mapInArrow(
            partial(_union_find_batches, links_per_task),
            "id long, root long, rank long",
        )
        roots = (
            roots.repartition("id")
            .distinct()
            .select("id", "root", F.first("root").over(rank_window).alias("parent"))
        )
        roots, metrics = workspace.measured(
            roots, disputed=F.count_if(F.col("root") != F.col("parent"))
        )
        levels.append(roots.where("root = parent").select("id", "parent"))
        if not metrics["disputed"]:
            break
        links = roots.where("root != parent").selectExpr(
            "root AS id", "parent AS other"
        )
        links = links.coalesce(ceil(metrics["disputed"] / links_per_task))
    resolved = (
        workspace.table(reduce(_resolve_parents, reversed(levels)))
        if len(levels) > 1
        else levels[0]
    )
    components = resolved.groupBy("parent").agg(
        F.min("id").alias("component"), F.count("*").alias("members")
    )
    return skew_aware_join(resolved, components, ["parent"]).drop("parent")


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Map each node in `range(num_nodes)` to the smallest node in its component, given edges `(left[i], right[i])`."""
    parent = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    return parent


def _union_find_batches(
    links_per_task: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return map(_find_batch_roots, coalesce_batches(batches, links_per_task))


def _find_batch_roots(links: pa.Table) -> pa.RecordBatch:
    endpoints = np.concatenate([links["id"].to_numpy(), links["other"].to_numpy()])
    ranks, first_indices, nodes = np.unique(
        mix64(endpoints.view(np.uint64)).view(np.int64),
        return_index=True,
        return_inverse=True,
    )
    ids = endpoints[first_indices]
    roots = find_component_roots(len(ranks), *np.split(nodes, 2))
    return pa.record_batch({"id": ids, "root": ids[roots], "rank": ranks[roots]})


def _resolve_parents(later: DataFrame, earlier: DataFrame) -> DataFrame:
    grandparents = later.selectExpr("id AS parent", "parent AS grandparent")
    return earlier.join(grandparents, "parent", "left").select(
        "id", F.coalesce("grandparent", "parent").alias("parent")
    )
