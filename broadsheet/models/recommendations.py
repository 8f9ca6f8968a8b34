"""Recommend unread articles to each reader.

The model is a Markov chain over reading histories with a popularity prior. An article's score is
the number of readers who read it directly after this reader's latest article, plus `PRIOR_WEIGHT`
times its share of all history rows.

The exact top articles are computed without scoring every reader-article pair. Candidates come from
two ranked lists: successors of the latest article, and popular articles. For a reader who has read
`n` articles, only the top `n + count` entries of each list are needed. Most readers need far fewer,
so a first pass uses a shortlist, which takes one row per reader.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.operators.joins import skew_aware_join, semi_join, anti_join
from broadsheet.operators.windows import (
    SplitWindow,
    lead_scan,
    row_number,
    running_min,
    top_per_group,
)
from broadsheet.sources.scratch import materialize, materialize_with_metrics

PRIOR_WEIGHT = 100.0
# Shortlist entries per recommendation, and the longest history the shortlist pass can handle in one row.
PLACES_PER_OFFER, ARTICLES_PER_ROW = 2, 1000

PAIR = ["reader_id", "article_id"]


def build_reading_history(reads: DataFrame) -> DataFrame:
    """Return one row per reader and article, with the time of the first read."""
    valid_reads = reads.where(
        F.col("reader_id").isNotNull() & F.col("article_id").isNotNull()
    )
    return valid_reads.groupBy(*PAIR).agg(F.min("read_at").alias("first_read_at"))


def get_holdout_articles(history: DataFrame) -> DataFrame:
    """Return the latest article of each reader with at least two, as a holdout set for model evaluation."""
    latest_article = F.max(F.struct("first_read_at", "article_id"))["article_id"]
    readers = history.groupBy("reader_id").agg(
        latest_article.alias("article_id"), F.count("*").alias("articles")
    )
    return readers.where("articles >= 2").select(*PAIR)


def recommend(history: DataFrame, count: int = 10) -> DataFrame:
    """Return each reader's top `count` unread articles among those read by other readers."""
    ranked_history, metrics = materialize_with_metrics(
        _rank_history_by_recency(history), pairs=F.count("*")
    )
    candidates = materialize(_build_candidate_lists(ranked_history, metrics["pairs"]))
    readers = materialize(_recommend_from_shortlists(ranked_history, candidates, count))
    shortlist_results = readers.select("reader_id", F.posexplode("offers")).selectExpr(
        "reader_id", "pos + 1 AS place", "col.article_id", "-col.loss AS score"
    )
    fallback_history = semi_join(
        ranked_history,
        materialize(readers.where("offers IS NULL").select("reader_id")),
        ["reader_id"],
    )
    return shortlist_results.unionByName(
        _from_whole_lists(fallback_history, candidates, count)
    )


def _recommend_from_shortlists(
    ranked_history: DataFrame, candidates: DataFrame, count: int
) -> DataFrame:
    """Return each reader's top `count` unread articles as `offers`, or null if the shortlist is insufficient."""
    shortlist_size = PLACES_PER_OFFER * count
    sorted_by_score = F.sort_array(
        F.collect_list(F.struct((-F.col("score")).alias("loss"), "article_id"))
    )
    top_candidates = candidates.where(F.col("rank") <= shortlist_size)
    successors = (
        top_candidates.where("NOT is_popular")
        .groupBy(F.col("after").alias("latest"))
        .agg(sorted_by_score.alias("next"))
    )
    histories = ranked_history.where(F.col("turn") <= ARTICLES_PER_ROW + 1).groupBy(
        "reader_id", "latest"
    )
    readers = skew_aware_join(
        histories.agg(F.collect_list("article_id").alias("read")),
        successors,
        ["latest"],
        "left",
    )
    readers = readers.withColumns(
        {
            "next": F.coalesce("next", F.array()),
            "popular": top_candidates.where("is_popular").agg(sorted_by_score).scalar(),
        }
    )
    shortlist = F.slice(
        F.sort_array(
            F.concat(
                "next", _exclude_articles(F.col("popular"), F.col("next.article_id"))
            )
        ),
        1,
        shortlist_size,
    )
    readers = readers.withColumn(
        "offers", F.slice(_exclude_articles(shortlist, F.col("read")), 1, count)
    )
    is_exact = (F.size("offers") == count) & (F.size("read") <= ARTICLES_PER_ROW)
    return readers.select(
        "reader_id", F.when(is_exact, F.col("offers")).alias("offers")
    )


def _exclude_articles(candidates: Column, articles: Column) -> Column:
    return F.filter(
        candidates,
        lambda candidate: ~F.array_contains(articles, candidate["article_id"]),
    )


def _from_whole_lists(
    ranked_history: DataFrame, candidates: DataFrame, count: int
) -> DataFrame:
    # Each history row looks up one more rank in both lists, so no single task explodes a long history.
    recency_rank = F.col("turn")
    ranks = F.sequence(
        F.when(recency_rank == 1, recency_rank).otherwise(recency_rank + count),
        recency_rank + count,
    )
    lookup_keys = ranked_history.withColumn("rank", F.explode(ranks)).selectExpr(
        "reader_id", "rank", "stack(2, false, latest, true, '') AS (is_popular, after)"
    )
    scored = (
        lookup_keys.join(candidates, ["is_popular", "after", "rank"])
        .groupBy(*PAIR)
        .agg(F.max("score").alias("score"))
    )
    top_unread = top_per_group(
        anti_join(scored, ranked_history, PAIR),
        ["reader_id"],
        [F.desc("score"), "article_id"],
        count,
    )
    return top_unread.select("reader_id", "place", "article_id", "score")


def _rank_history_by_recency(history: DataFrame) -> DataFrame:
    """Rank each history newest first (`turn`), adding the reader's `latest` article and the previous one (`before`)."""
    order = ["age", "article_id"]
    window = SplitWindow.over(
        history.withColumn("age", -F.unix_micros("first_read_at")), ["reader_id"], order
    )
    ranked = window.with_columns(
        turn=row_number(),
        newest=running_min(F.struct(*order)),
        before=lead_scan(F.col("article_id")),
    )
    return ranked.rows().select(
        *PAIR, "turn", "before", F.col("newest.article_id").alias("latest")
    )


def _build_candidate_lists(ranked_history: DataFrame, pairs: int) -> DataFrame:
    """Build the global popularity ranking and a ranked list of successors per article, keyed by `after`."""
    popularity = ranked_history.groupBy("article_id").agg(
        (F.count("*") * PRIOR_WEIGHT / max(pairs, 1)).alias("score")
    )
    transition_counts = (
        ranked_history.where(F.col("before").isNotNull())
        .groupBy("before", "article_id")
        .count()
    )
    scored = materialize(
        skew_aware_join(transition_counts, popularity, ["article_id"])
        .selectExpr(
            "false AS is_popular",
            "before AS after",
            "article_id",
            "count + score AS score",
        )
        .unionByName(
            popularity.selectExpr(
                "true AS is_popular", "'' AS after", "article_id", "score"
            )
        )
    )
    with_sort_key = scored.withColumn("loss", -F.col("score"))
    window = SplitWindow.over(
        with_sort_key, ["is_popular", "after"], ["loss", "article_id"]
    )
    return window.with_columns(rank=row_number()).rows().drop("loss")
