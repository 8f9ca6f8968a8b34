"""Reports on article-to-article transitions within a reading session."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.operators.graph import connected_components, page_rank
from broadsheet.operators.windows import SplitWindow, lag_scan, top_per_group
from broadsheet.reports.audience import is_same_session
from broadsheet.sources.scratch import materialize


def count_transitions(reads: DataFrame) -> DataFrame:
    """Count direct, same-session transitions from article `src` to a different article `dst` as `weight`.

    The result is materialized because each downstream report scans it several times.
    """
    valid_reads = reads.where(
        F.col("reader_id").isNotNull() & F.col("article_id").isNotNull()
    )
    window = SplitWindow.over(valid_reads, ["reader_id"], ["read_at", "impression_id"])
    with_previous = window.with_columns(
        before=lag_scan(F.struct("article_id", "read_at"))
    ).rows()
    src = F.col("before.article_id")
    dst = F.col("article_id")
    transitions = with_previous.where(
        (src != dst) & is_same_session(F.col("before.read_at"), F.col("read_at"))
    )
    return materialize(
        transitions.groupBy(src.alias("src"), dst.alias("dst")).agg(
            F.count("*").alias("weight")
        )
    )


def get_top_next_articles(transitions: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each article's most frequent next articles, with their share of its outgoing transitions."""
    return _top_outgoing_edges(transitions, top_n).selectExpr(
        "src AS article_id",
        "place",
        "dst AS next_article_id",
        "weight AS moves",
        "weight / total AS move_share",
    )


def compute_navigation_rank(transitions: DataFrame, iterations: int = 10) -> DataFrame:
    """Score articles by running weighted PageRank on the transition graph."""
    return page_rank(transitions, iterations).withColumnRenamed("node", "article_id")


def story_threads(
    transitions: DataFrame, min_weight: int = 2, share_denominator: int = 20
) -> DataFrame:
    """Cluster articles into story threads using connected components over strong edges.

    An edge is strong if its weight, summed over both directions, is at least `min_weight` and at least
    1 / `share_denominator` of each endpoint's total weight. Only an article's top `share_denominator`
    edges can reach that share.
    """
    bidirectional = transitions.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)", "weight"
    )
    undirected = bidirectional.groupBy("src", "dst").agg(
        F.sum("weight").alias("weight")
    )
    weight = F.col("weight")
    candidate_edges = _top_outgoing_edges(undirected, share_denominator).where(
        (weight >= min_weight) & (weight * share_denominator >= F.col("total"))
    )
    endpoint_counts = candidate_edges.groupBy(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    ).count()
    components = connected_components(endpoint_counts.where("count = 2"))
    return components.selectExpr(
        "node AS article_id", "component AS thread_id", "size AS thread_size"
    )


def _top_outgoing_edges(edges: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` edges by weight for each `src`, with the `total` weight of all its outgoing edges."""
    totals = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    return top_per_group(edges, ["src"], [F.desc("weight"), "dst"], top_n).join(
        totals, "src"
    )
