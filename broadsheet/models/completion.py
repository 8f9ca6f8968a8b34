"""Read completion prediction from features available when the read starts."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.labels import device_class
from broadsheet.functions.text import word_count
from broadsheet.sources.scratch import materialize_with_metrics, new_scratch_folder

FEATURES = [
    "device_class",
    "platform",
    "membership_type",
    "category",
    "length_band",
    "log_length",
]


def with_features(
    reads: DataFrame, articles: DataFrame, readers: DataFrame
) -> DataFrame:
    """Add the feature columns. Columns joined from an unknown article or reader are null."""
    log_length = F.round(F.log1p(word_count(F.col("content"))), 1)
    article_features = articles.select(
        F.col("id").alias("article_id"), "category", log_length.alias("log_length")
    )
    return (
        reads.join(article_features, "article_id", "left")
        .join(readers.select("reader_id", "membership_type"), "reader_id", "left")
        .withColumn("device_class", device_class(F.col("device_type")))
        .withColumn(
            "length_band",
            F.coalesce(F.floor("log_length").cast("string"), F.lit("unknown")),
        )
    )


def predict_completion_probability(
    training: DataFrame, to_score: DataFrame
) -> DataFrame:
    """Fit a logistic regression on the labelled training reads, and add its `probability` to `to_score`.

    Reads with the same features and label are aggregated into one weighted row, so the optimiser iterates over
    a small table regardless of input size. Without labelled reads, the probability is 0.5.
    """
    labelled = training.where(F.col("is_completed").isNotNull())
    weighted_examples = labelled.groupBy(
        *FEATURES, F.col("is_completed").cast("double").alias("label")
    ).count()
    weighted_examples, metrics = materialize_with_metrics(
        weighted_examples, count=F.count("*")
    )
    if not metrics["count"]:
        return to_score.withColumn("probability", F.lit(0.5))
    hasher = FeatureHasher(
        inputCols=FEATURES, outputCol="features", numFeatures=1 << 14
    )
    regression = LogisticRegression(
        family="binomial", weightCol="count", regParam=1e-3, maxIter=30, tol=1e-4
    )
    # Save and reload before scoring: a newly fitted model references the session, which is not serializable.
    model_dir = new_scratch_folder(training.sparkSession, "completion_model")
    regression.fit(hasher.transform(weighted_examples)).save(model_dir)
    scored = LogisticRegressionModel.load(model_dir).transform(
        hasher.transform(to_score)
    )
    return scored.select(
        *to_score.columns, vector_to_array("probability")[1].alias("probability")
    )
