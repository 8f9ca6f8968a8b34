"""Graph algorithms implemented with joins and aggregations.

Each iteration is materialized to shared storage and retained until the result is written. This keeps
query plans short, limits recomputation after an executor failure to one iteration, and gives each join
plain table scans as inputs, so adaptive query execution can split the skewed partitions of hub nodes.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.operators.joins import skew_aware_join, union_all
from broadsheet.sources.scratch import Scratch, materialize


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute the PageRank `score` of each `node` from the edges (`src`, `dst`, `weight`).

    Initial scores are uniform and sum to 1. Dangling nodes distribute their score evenly over all nodes.
    Like the random jump, this adds the same amount to every node, so it is applied as a scalar, not a join.
    Every iteration reads `edges`, so pass a materialized table.
    """
    endpoints = edges.selectExpr(
        "stack(2, src, weight, dst, weight * 0) AS (node, out_weight)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.sum("out_weight").alias("out_weight"), F.lit(0.0).alias("received")
    )
    with Scratch() as scratch:
        nodes, metrics = scratch.measured(nodes, count=F.count("*"))
        node_count = metrics["count"] or 1
        score = F.lit(1 / node_count)
        for _ in range(iterations):
            src_scores = nodes.select(
                F.col("node").alias("src"),
                F.try_divide(score, "out_weight").alias("per_weight"),
            )
            contributions = edges.join(src_scores, "src").selectExpr(
                "dst AS node", "weight * per_weight AS received"
            )
            grouped = union_all(
                [contributions, nodes.withColumn("received", F.lit(0.0))]
            ).groupBy("node")
            nodes = grouped.agg(
                F.sum("out_weight").alias("out_weight"),
                F.sum("received").alias("received"),
            )
            nodes, metrics = scratch.measured(nodes, passed_on=F.sum("received"))
            score = (
                damping * F.col("received")
                + (1 - damping * (metrics["passed_on"] or 0.0)) / node_count
            )
        return materialize(nodes.select("node", score.alias("score")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`src`, `dst`) with its `component` and the component's `size`.

    A component is identified by its smallest node. Each iteration contracts every node into its
    neighbour with the smallest hash, using a new seed each time.
    The graph shrinks by a constant factor on average, so even a long chain takes only a logarithmic
    number of iterations (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    with Scratch() as scratch:
        edges = scratch.table(edges.select("src", "dst"))
        mappings = []
        for seed in count():
            neighbours = edges.selectExpr(
                "stack(4, src, src, src, dst, dst, src, dst, dst) AS (node, candidate)"
            )
            representative = F.min_by(
                "candidate", F.struct(F.xxhash64(F.lit(seed), "candidate"), "candidate")
            )
            mappings.append(
                scratch.table(
                    neighbours.groupBy("node").agg(representative.alias("merged_into"))
                )
            )
            contracted = _relabel_nodes(
                _relabel_nodes(edges, "src", mappings[-1]), "dst", mappings[-1]
            ).where("src != dst")
            contracted = contracted.selectExpr(
                "least(src, dst) AS src", "greatest(src, dst) AS dst"
            ).distinct()
            edges, metrics = scratch.measured(contracted, count=F.count("*"))
            if metrics["count"] == 0:
                break
        roots = reduce(
            lambda acc, mapping: _relabel_nodes(mapping, "merged_into", acc),
            reversed(mappings),
        )
        roots = materialize(roots)
    components = roots.groupBy("merged_into").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return skew_aware_join(roots, components, ["merged_into"]).drop("merged_into")


def traverse_chain(links: DataFrame, is_start: Column) -> DataFrame:
    """Return every `node` reachable from a start node via `next`, which must be acyclic and end in null.

    Uses pointer jumping: each iteration doubles both the visited prefix and the distance each link spans.
    """
    nodes = links.select("node", "next", is_start.alias("on_chain"))
    with Scratch() as scratch:
        while True:
            nodes, metrics = scratch.measured(
                nodes, open=F.count_if(F.col("on_chain") & F.col("next").isNotNull())
            )
            if metrics["open"] == 0:
                return materialize(nodes.where("on_chain").select("node"))
            next_hops = nodes.selectExpr("node AS next", "next AS after_next")
            doubled = nodes.join(next_hops, "next", "left").selectExpr(
                "node", "after_next AS next", "on_chain"
            )
            reached = nodes.where("on_chain AND next IS NOT NULL")
            reached = reached.selectExpr("next AS node", "NULL AS next", "on_chain")
            grouped = doubled.unionByName(reached).groupBy("node")
            nodes = grouped.agg(
                F.max("next").alias("next"), F.max("on_chain").alias("on_chain")
            )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in `column` with the node it was merged into, if any."""
    new_labels = mapping.select(
        F.col("node").alias(column), F.col("merged_into").alias("_new_name")
    )
    return (
        df.join(new_labels, column, "left")
        .withColumn(column, F.coalesce("_new_name", column))
        .drop("_new_name")
    )
