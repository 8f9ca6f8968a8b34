"""Toxicity scoring with two language models: one trained on toxic documents and one on ordinary documents."""

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.frames import (
    Workspace,
    materialize_lookup_table,
    unique_column_name,
    with_labels,
)
from broadsheet.llm.kneser_ney import (
    ClassModels,
    fit_class_models,
    with_log_likelihoods,
    text_digest,
)

# Length normalisation: a text's effective bigram count saturates at this value.
REFERENCE_PAIRS = 200


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    discount: float = 0.75,
    bigram_weight: float = 0.1,
    max_entries: int = 500_000,
) -> ClassModels:
    """Fit Kneser-Ney models on all documents (`doc_id`, `text`) that have a label (`doc_id`, `label`; 1 is toxic).

    `bigram_weight` (below 1) controls how much the classes can differ on a bigram beyond their unigram differences.
    The default is low because a heavily duplicated document would otherwise make all its bigrams typical of its class.
    `max_entries` limits the model entries that tasks hold in memory. The rest are joined, so it does not
    affect scores. Null labels are ignored, and without toxic examples nothing is classified as toxic.
    """
    with Workspace() as workspace:
        labelled = with_labels(workspace, docs.select("doc_id", "text"), labels)
        return fit_class_models(labelled, discount, bigram_weight, max_entries)


def score_toxicity(docs: DataFrame, models: ClassModels) -> DataFrame:
    """Return each row's `doc_id`, `score` (0 to 1), bigram count `n_pairs`, and per-bigram log-likelihoods.

    The score is based on the length-normalised likelihood ratio, and is at least 0.5 when toxic is the likelier
    class. Texts are never truncated, and each distinct bigram counts once. A null or wordless text gets
    the toxic class prior as its score and has null likelihoods. Rows are scored independently, even if
    their ids are null or duplicated. Other columns are ignored, and empty input gives empty output.
    """
    return with_log_likelihoods(docs.select("doc_id", "text"), models).select(
        "doc_id",
        _score(models).alias("score"),
        "n_pairs",
        F.try_divide("log1", "n_pairs").alias("toxic_log_likelihood"),
        F.try_divide("log0", "n_pairs").alias("ordinary_log_likelihood"),
    )


def drop_toxic(
    docs: DataFrame, models: ClassModels, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below the threshold, preserving all columns.

    If the models have no `tail`, this is a map-side filter. Otherwise it is an anti join on the toxic texts' digests.
    """
    if models.tail is None:
        scored = with_log_likelihoods(
            docs.select(F.struct("*").alias("row"), "text"), models
        )
        return scored.where(_score(models) < threshold).select("row.*")
    digest_column = unique_column_name(docs, "toxic_digest")
    toxic = with_log_likelihoods(
        docs.select(text_digest().alias(digest_column), "text"), models
    ).where(_score(models) >= threshold)
    return docs.join(
        materialize_lookup_table(toxic.select(digest_column).distinct(), 24),
        text_digest() == F.col(digest_column),
        "left_anti",
    )


def _score(models: ClassModels) -> Column:
    log_odds = F.col("log1") - F.col("log0") + log(models.prior / (1 - models.prior))
    return 1 / (1 + F.exp(-log_odds / (1 + F.col("n_pairs") / REFERENCE_PAIRS)))
