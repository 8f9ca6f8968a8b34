"""Score document quality by co-training: two classifiers on separate feature views pseudo-label data for each other.

See Blum and Mitchell, "Combining labeled and unlabeled data with co-training" (1998).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.frames import Workspace, deduplicate_by_doc_id, lot, with_labels
from broadsheet.llm.logistic import Linear, calibrate, fit_logistic, probability
from broadsheet.llm.quality_views import extract_features
from broadsheet.sources.scratch import materialize

TEACHER_BY_VIEW = {"content": "metadata", "metadata": "content"}
CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class _ViewClassifier:
    """A view's calibrated classifier and its out-of-fold log-odds for the labelled rows."""

    model: Linear
    unseen_log_odds: np.ndarray


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    categorical_cols: Sequence[str] = ("source", "lang"),
    exchanges: int = 3,
    confidence: float = 0.95,
    max_labelled: int = 10_000,
    max_pseudo_labelled: int = 6_000,
) -> DataFrame:
    """Score all documents (`doc_id`, `text`, `categorical_cols`) from a labelled subset (`doc_id`, `label`; 1 is good).

    Runs `exchanges` rounds of co-training. In each round, each view pseudo-labels the unlabelled documents
    it predicts with probability at least `confidence`, and the other view is refitted on a growing sample
    of them. Each fit uses at most `max_labelled` true labels and `max_pseudo_labelled` pseudo-labels. The
    views are calibrated, and finally combined, using out-of-fold predictions for the true labels.

    Returns `doc_id` and the probabilities `score`, `content_score` and `metadata_score` for each document. Null
    text is treated as empty, texts are never truncated, and null is treated as a regular category. Null labels
    are ignored, and all scores are 0.5 if there are no labels. Null and duplicate ids are handled as in
    `deduplicate_by_doc_id`, other columns are ignored, and empty input yields an empty result.
    """
    docs = deduplicate_by_doc_id(docs.select("doc_id", "text", *categorical_cols))
    with Workspace() as workspace:
        features = with_labels(
            workspace, extract_features(docs, categorical_cols), labels, "left"
        )
        features, metrics = workspace.measured(features, n=F.count("label"))
        if not metrics["n"]:
            return docs.selectExpr(
                "doc_id",
                "0.5D AS score",
                "0.5D AS content_score",
                "0.5D AS metadata_score",
            )
        features = features.withColumn("lot", lot("doc_id"))
        sampled = features.where(
            F.col("label").isNotNull()
            & (F.col("lot") <= (2 * max_labelled + 50) / metrics["n"])
        )
        labelled = sampled.orderBy("lot", "doc_id").limit(max_labelled).toArrow()
        targets = labelled["label"].to_numpy()
        learners = {
            view: _fit_view_classifier(labelled, labelled[:0], view)
            for view in TEACHER_BY_VIEW
        }
        for iteration in range(1, exchanges + 1):
            max_rows = (
                min(max_pseudo_labelled, exchanges * len(labelled))
                * iteration
                // exchanges
            )
            pseudo_labelled = _select_pseudo_labels(
                workspace,
                features.where("label IS NULL"),
                learners,
                confidence,
                max_rows,
                targets.mean(),
            )
            learners = {
                view: _fit_view_classifier(labelled, pseudo_labelled[view], view)
                for view in TEACHER_BY_VIEW
            }
        ensemble = calibrate(
            np.column_stack([learner.unseen_log_odds for learner in learners.values()]),
            targets,
        )
        log_odds = features.withColumns(
            {view: learner.model.column(view) for view, learner in learners.items()}
        )
        view_scores = [
            probability(F.col(view)).alias(f"{view}_score") for view in learners
        ]
        score = probability(ensemble.column(F.array(*learners))).alias("score")
        return materialize(log_odds.select("doc_id", score, *view_scores))


def _fit_view_classifier(
    labelled: pa.Table, pseudo_labelled: pa.Table, view: str
) -> _ViewClassifier:
    examples = pa.concat_tables(
        table.select([view, "label"]) for table in (labelled, pseudo_labelled)
    )
    features = (
        pc.list_flatten(examples[view])
        .to_numpy()
        .reshape(len(examples), -1)
        .astype(np.float64)
    )
    targets = examples["label"].to_numpy()
    indices = np.arange(len(examples))
    oof_log_odds = np.zeros((len(labelled), 1))
    for fold in range(CALIBRATION_FOLDS):
        in_fold = (indices < len(labelled)) & (indices % CALIBRATION_FOLDS == fold)
        oof_log_odds[indices[in_fold], 0] = fit_logistic(
            features[~in_fold], targets[~in_fold]
        ).log_odds(features[in_fold])
    calibration = calibrate(oof_log_odds, targets[: len(labelled)])
    return _ViewClassifier(
        fit_logistic(features, targets).then(calibration),
        calibration.log_odds(oof_log_odds),
    )


def _select_pseudo_labels(
    workspace: Workspace,
    unlabelled: DataFrame,
    learners: dict[str, _ViewClassifier],
    confidence: float,
    max_rows: int,
    positive_rate: float,
) -> dict[str, pa.Table]:
    """For each view, sample up to `max_rows` rows that the other view labels with high confidence.

    Sampling is stratified to match the `positive_rate` of the true labels, so the majority class cannot take over.
    """
    threshold = log(confidence / (1 - confidence))
    teacher_log_odds = [
        learners[teacher].model.column(teacher).alias(view)
        for view, teacher in TEACHER_BY_VIEW.items()
    ]
    predictions = unlabelled.select("doc_id", "lot", *teacher_log_odds).withColumns(
        {
            view: F.when(F.col(view) >= threshold, 1).when(F.col(view) <= -threshold, 0)
            for view in TEACHER_BY_VIEW
        }
    )
    count_exprs = {
        f"{view}_{label}": F.count_if(F.col(view) == label)
        for view in TEACHER_BY_VIEW
        for label in (0, 1)
    }
    predictions, counts = workspace.measured(predictions, **count_exprs)
    pseudo_labelled = {}
    for view in TEACHER_BY_VIEW:
        fractions = [
            max_rows * prior / (counts[f"{view}_{label}"] or 1)
            for label, prior in enumerate([1 - positive_rate, positive_rate])
        ]
        sampled = (
            predictions.where(F.col("lot") < F.get(F.lit(np.array(fractions)), view))
            .orderBy("lot")
            .limit(max_rows)
        )
        sampled = F.broadcast(sampled.select("doc_id", F.col(view).alias("label")))
        examples = unlabelled.select("doc_id", view).join(sampled, "doc_id")
        pseudo_labelled[view] = examples.toArrow().sort_by("doc_id")
    return pseudo_labelled
