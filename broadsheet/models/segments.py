"""Audience segmentation: cluster readers by the distribution of their reads across categories."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.labels import CATEGORIES
from broadsheet.sources.scratch import materialize_with_metrics


def build_reader_profiles(reads: DataFrame, articles: DataFrame) -> DataFrame:
    """Count each reader's reads in valid categories, with each category's share of them as `profile`."""
    categories = articles.where(F.col("category").isin(*CATEGORIES)).selectExpr(
        "id AS article_id", "category"
    )
    shares = [
        F.count_if(F.col("category") == category) / F.count("*")
        for category in CATEGORIES
    ]
    reads_by_reader = (
        reads.where(F.col("reader_id").isNotNull())
        .join(categories, "article_id")
        .groupBy("reader_id")
    )
    return reads_by_reader.agg(
        F.count("*").alias("total_reads"), F.array(*shares).alias("profile")
    )


def assign_segments(
    profiles: DataFrame, num_segments: int = 8, seed: int = 0
) -> DataFrame:
    """Add a k-means `segment` from 0 to `num_segments` - 1. Identical profiles get the same segment."""
    profiles, metrics = materialize_with_metrics(
        profiles, differ=F.min("profile") != F.max("profile")
    )
    if not metrics["differ"]:
        return profiles.withColumn("segment", F.lit(0))
    features_df = profiles.withColumn("features", array_to_vector("profile"))
    model = KMeans(k=num_segments, seed=seed, predictionCol="segment").fit(features_df)
    return model.transform(features_df).drop("features")
