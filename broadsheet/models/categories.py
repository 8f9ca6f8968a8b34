"""Article category classification with multinomial naive Bayes.

Each category's word counts are smoothed towards those of all articles. Additive (Laplace)
smoothing, which MLlib's model uses, would overwhelm the counts of small categories.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.labels import CATEGORIES
from broadsheet.sources.scratch import materialize_with_metrics

# Words are hashed into this many buckets, which bounds the model size regardless of vocabulary.
WORD_BUCKETS = 1 << 18

# Scores are summed as fixed-point integers so that summation order cannot affect ties.
SCORE_SCALE = 1_000_000


def has_valid_category() -> Column:
    """Return whether an article's category exactly matches one of `CATEGORIES`. Never null."""
    return F.col("category").isin(*CATEGORIES).eqNullSafe(True)


def suggest_categories(training: DataFrame, articles: DataFrame) -> DataFrame:
    """Train on the full text of `training` and predict a category for each row of `articles`.

    The result has `id`, `category` and `predicted_category`. The prediction is null without training examples.
    """
    count_exprs = [
        F.count_if(F.col("category") == category).alias(category)
        for category in CATEGORIES
    ]
    class_counts = {
        category: count
        for category, count in training.agg(*count_exprs).first().asDict().items()
        if count
    }
    if not class_counts:
        return articles.select(
            "id", "category", F.lit(None).cast("string").alias("predicted_category")
        )

    log_probs = _compute_word_log_probs(
        _explode_word_buckets(training)
        .where(F.col("word").isNotNull())
        .groupBy("word")
        .agg(*count_exprs)
    )
    scores = [
        F.struct(
            (
                F.coalesce(F.sum(category), F.lit(0))
                + round(math.log(count) * SCORE_SCALE)
            ).alias("score"),
            F.lit(category).alias("name"),
        )
        for category, count in class_counts.items()
    ]
    word_scores = _explode_word_buckets(articles).join(
        F.broadcast(log_probs), "word", "left"
    )
    return word_scores.groupBy("id", "category").agg(
        F.array_max(F.array(*scores))["name"].alias("predicted_category")
    )


def _explode_word_buckets(articles: DataFrame) -> DataFrame:
    """Explode title and content into one row per hashed word. An article without words gets one null `word`."""
    words = F.regexp_extract_all(
        F.lower(F.concat_ws(" ", "title", "content")), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    word = F.col("word")
    exploded = articles.select("id", "category", F.explode_outer(words).alias("word"))
    return exploded.withColumn(
        "word", F.when(word.isNotNull(), F.pmod(F.hash(word), F.lit(WORD_BUCKETS)))
    )


def _compute_word_log_probs(counts: DataFrame) -> DataFrame:
    """Convert per-category word counts to smoothed log probabilities, scaled by `SCORE_SCALE`."""
    counts, totals = materialize_with_metrics(
        counts, **{category: F.sum(category) for category in CATEGORIES}
    )
    totals = {category: total or 0 for category, total in totals.items()}
    # Smooth each category's counts by adding the mean count across all categories.
    pseudocount = sum(map(F.col, CATEGORIES)) / len(CATEGORIES)
    pseudocount_total = sum(totals.values()) / len(CATEGORIES)
    probabilities = {
        category: (F.col(category) + pseudocount) / (total + pseudocount_total)
        for category, total in totals.items()
    }
    return counts.withColumns(
        {
            name: (F.log(probability) * SCORE_SCALE).cast("bigint")
            for name, probability in probabilities.items()
        }
    )
