"""Train research classifiers on curator labels with Spark ML."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.models.adapters import SparkMlModel, feature_vector_column
from colophon.models.linear import LinearModel
from colophon.operators.newest import get_latest_records

DEFAULT_PENALTY = 0.005
_PARALLEL_FITS = 5


@dataclass(frozen=True)
class ValidationResult:
    """Cross-validation metrics for one regularisation penalty, measured on held-out works."""

    penalty: float
    scored_works: int
    log_loss: float | None


def with_verdicts(works: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each work's latest non-null curator label as ``verdict``, or null if it has none."""
    non_null_labels = labels.filter("is_research IS NOT NULL").selectExpr(
        "work_id", "labeled_at", "label_id", "is_research AS verdict"
    )
    verdicts = get_latest_records(
        non_null_labels, ["work_id"], ["labeled_at", "label_id"]
    ).select("work_id", "verdict")
    return works.join(verdicts, "work_id", "left")


def split_by_year(last_training_year: int) -> Column:
    """Assign 'train' or 'test' by publication year, or 'unlabeled' if there is no verdict.

    The split is temporal because models are applied to works published after their training data.
    """
    is_train = F.col("publication_year") <= last_training_year
    return (
        F.when(F.isnull("verdict"), "unlabeled")
        .when(is_train, "train")
        .otherwise("test")
    )


def has_both_classes(labelled: DataFrame) -> bool:
    """Return whether the data contains both positive and negative labels."""
    return bool(
        labelled.agg(F.expr("bool_or(verdict) AND bool_or(NOT verdict)")).first()[0]
    )


def fit_logistic(labelled: DataFrame, penalty: float = DEFAULT_PENALTY) -> LinearModel:
    """Fit an L2-regularised logistic regression on ln(1 + feature).

    The objective is the mean log loss plus ``penalty`` times the sum of squared weights.
    """
    # Double the penalty because Spark ML halves its regularisation parameter.
    estimator = LogisticRegression(
        regParam=2 * penalty,
        standardization=False,
        maxIter=300,
        tol=1e-7,
        family="binomial",
    )
    fitted = estimator.fit(_to_training_data(labelled, log_scale=True))
    return LinearModel(
        fitted.intercept, tuple(fitted.coefficients.toArray().tolist()), log_scale=True
    )


def fit_forest(
    labelled: DataFrame, trees: int = 40, depth: int = 8, seed: int = 0
) -> SparkMlModel:
    """Fit a random forest. Unlike boosting, it trains all trees together in a few passes over the data."""
    estimator = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, minInstancesPerNode=5, seed=seed
    )
    return SparkMlModel(estimator.fit(_to_training_data(labelled, log_scale=False)))


def cross_validate(
    labelled: DataFrame, penalties: Sequence[float], num_folds: int = 3
) -> list[ValidationResult]:
    """Compute each penalty's pooled out-of-fold log loss, assigning folds by publication year modulo ``num_folds``.

    A fold is skipped unless the remaining folds contain both classes. ``labelled`` should be materialized.
    """
    labelled = labelled.withColumn("fold", F.pmod("publication_year", F.lit(num_folds)))
    fold_verdicts = labelled.agg(F.collect_set(F.struct("fold", "verdict"))).first()[0]
    valid_folds = [
        held_out
        for held_out in sorted({fold for fold, _ in fold_verdicts})
        if len({verdict for fold, verdict in fold_verdicts if fold != held_out}) == 2
    ]
    with ThreadPoolExecutor(_PARALLEL_FITS) as pool:
        futures = {
            (penalty, fold): pool.submit(
                fit_logistic, labelled.filter(F.col("fold") != fold), penalty
            )
            for penalty in penalties
            for fold in valid_folds
        }

    def held_out_loss(penalty: float) -> Column:
        losses = (
            F.when(F.col("fold") == fold, _log_loss(futures[penalty, fold].result()))
            for fold in valid_folds
        )
        return F.avg(F.coalesce(*losses, F.lit(None).cast("double")))

    validation_data = labelled.filter(F.col("fold").isin(valid_folds))
    scored_count, *losses = validation_data.agg(
        F.count("*"), *map(held_out_loss, penalties)
    ).first()
    return [
        ValidationResult(penalty, scored_count, loss)
        for penalty, loss in zip(penalties, losses)
    ]


def best_validation(results: Sequence[ValidationResult]) -> ValidationResult:
    """Return the result with the lowest log loss, breaking ties by highest penalty (the simplest model)."""
    return min(results, key=lambda result: (result.log_loss or 0.0, -result.penalty))


def _to_training_data(labelled: DataFrame, log_scale: bool) -> DataFrame:
    return labelled.select(
        feature_vector_column(log_scale).alias("features"),
        F.expr("double(verdict) AS label"),
    )


def _log_loss(model: LinearModel) -> Column:
    # Numerically stable softplus, ln(1 + e^margin), to avoid overflow on confident misclassifications.
    margin = model.log_odds() * F.expr("IF(verdict, -1, 1)")
    return F.greatest(margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))
