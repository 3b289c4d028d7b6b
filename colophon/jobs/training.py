"""Jobs that train a research classifier on curated labels and save it for the classification jobs.

``lines`` are raw index lines or the output of ``prepare_training_inputs``.
``labels`` has the columns ``label_id``, ``work_id``, ``is_research`` and ``labeled_at``.
``model_folder`` must not already exist, so a model in use is never overwritten.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colophon.models import training
from colophon.models.adapters import SparkMlModel
from colophon.models.linear import BASELINE_MODEL, LinearModel
from colophon.models.store import load_model, save_model
from colophon.models.training import ValidationResult
from colophon.operators.classify import classify, current_inputs, build_model_inputs
from colophon.sources.workspace import materialize

log = logging.getLogger(__name__)
_INSUFFICIENT_LABELS_MESSAGE = (
    "No model is stored in %s: training needs works with each of the two verdicts"
)


def train_classifier(
    lines: DataFrame,
    labels: DataFrame,
    model_folder: str,
    last_training_year: int,
    fit: Callable[[DataFrame], LinearModel | SparkMlModel] = training.fit_logistic,
) -> DataFrame:
    """Train on labeled works up to ``last_training_year``, save the model, and score all current works.

    The result includes a ``split`` column so the model can be evaluated on the held-out later
    years. Returns an empty DataFrame if the training set does not contain both classes.
    """
    spark = lines.sparkSession
    works = materialize(
        _join_curated_labels(lines, labels).withColumn(
            "split", training.split_by_year(last_training_year)
        )
    )
    training_set = works.filter("split = 'train'")
    if training.has_both_classes(training_set):
        save_model(spark, fit(training_set), model_folder)
        scored = classify(works, load_model(spark, model_folder))
    else:
        log.warning(_INSUFFICIENT_LABELS_MESSAGE, model_folder)
        scored = classify(works.filter(F.lit(False)), BASELINE_MODEL)
    return scored.select("work_id", "split", "verdict", "model_proba", "is_research")


def tune_classifier(
    lines: DataFrame, labels: DataFrame, model_folder: str, penalties: Sequence[float]
) -> list[ValidationResult]:
    """Cross-validate each penalty, then fit and save a logistic model on all labeled works using the best one."""
    labeled_works = materialize(
        _join_curated_labels(lines, labels).filter("verdict IS NOT NULL")
    )
    results = training.cross_validate(labeled_works, penalties)
    if training.has_both_classes(labeled_works):
        model = training.fit_logistic(
            labeled_works, training.best_validation(results).penalty
        )
        save_model(lines.sparkSession, model, model_folder)
    else:
        log.warning(_INSUFFICIENT_LABELS_MESSAGE, model_folder)
    return results


def prepare_training_inputs(lines: DataFrame) -> DataFrame:
    """Parse index lines into the columns needed for training. Already parsed input is returned unchanged."""
    return (
        build_model_inputs(lines, ["publication_year"]).drop("doi")
        if "line_text" in lines.columns
        else lines
    )


def _join_curated_labels(lines: DataFrame, labels: DataFrame) -> DataFrame:
    works = current_inputs(prepare_training_inputs(lines)).filter("eligible")
    return training.with_verdicts(works, labels)
