"""Plans for scoring, evaluating and training research classifier models."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.jobs.training import train_classifier, tune_classifier
from colophon.models import evaluation, training
from colophon.models.adapters import EstimatorModel, SuppliedModel
from colophon.models.forest import ForestModel
from colophon.models.linear import BASELINE_MODEL, read_linear_models
from colophon.models.neighbors import predict_knn
from colophon.operators.classify import classify, is_research, apply_overrides
from colophon.plans.dataset import Dataset
from colophon.sources.workspace import materialize

LAST_TRAINING_YEAR = 2022
REG_PARAMS = (0.0005, 0.005, 0.05)


def score_with_supplied_model(
    spark: SparkSession,
    data_dir: str,
    model: SuppliedModel = EstimatorModel(BASELINE_MODEL),
) -> DataFrame:
    """Score every eligible line with a pre-trained model, then apply the override rules and decision threshold.

    Defaults to the baseline model, called through the scikit-learn ``predict_proba`` interface.
    """
    scored = classify(Dataset(spark, data_dir).eligible_inputs(), model)
    return scored.select(
        "line_id",
        "work_id",
        "doi",
        "model_proba",
        "override_rule",
        "proba",
        "is_research",
    )


def score_with_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every eligible line with the tree ensemble loaded from the ``forest_nodes`` table."""
    forest = ForestModel.from_table(Dataset(spark, data_dir).read("forest_nodes"))
    return score_with_supplied_model(spark, data_dir, forest).drop(
        "doi", "override_rule"
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the predicted labels that each supplied logistic model would change, by publication year."""
    data = Dataset(spark, data_dir)
    models = read_linear_models(data.read("linear_models"))
    return evaluation.label_changes(data.scored_works("publication_year"), models)


def evaluate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the classifier against curator labels at nine thresholds, with and without override rules."""
    data = Dataset(spark, data_dir)
    return evaluation.confusion_by_threshold(
        training.with_verdicts(data.scored_works(), data.read("work_labels"))
    )


def override_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the issue names that trigger an override rule and count the research predictions they reverse."""
    return evaluation.override_effects(
        Dataset(spark, data_dir).scored_works("issue", "source_id")
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift in each month's partitions relative to the full dump."""
    return evaluation.monthly_drift(Dataset(spark, data_dir).eligible_inputs())


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the count features, by predicted class."""
    return evaluation.feature_quantiles(Dataset(spark, data_dir).scored_works())


def classifier_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute model calibration metrics over ten equal-width probability bins."""
    data = Dataset(spark, data_dir)
    return evaluation.calibration(
        training.with_verdicts(data.scored_works(), data.read("work_labels"))
    )


def curator_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inter-annotator agreement per curator, which bounds achievable model performance."""
    return evaluation.agreement_by_curator(Dataset(spark, data_dir).read("work_labels"))


def label_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count works whose predicted label differs between their first and last eligible version, by publication year."""
    scored_lines = classify(
        Dataset(spark, data_dir).eligible_inputs("publication_year"), BASELINE_MODEL
    )
    return evaluation.label_flips(scored_lines)


def train_research_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a logistic model on labelled works up to 2022, then score all current works."""
    return train_classifier(
        *_prepare_training_inputs(spark, data_dir),
        LAST_TRAINING_YEAR,
        training.fit_logistic
    )


def train_tree_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest on labelled works up to 2022, then score all current works."""
    return train_classifier(
        *_prepare_training_inputs(spark, data_dir),
        LAST_TRAINING_YEAR,
        training.fit_forest
    )


def cross_validate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune regularisation by cross-validation over years, and save the best model refitted on all labelled works."""
    results = tune_classifier(*_prepare_training_inputs(spark, data_dir), REG_PARAMS)
    report = {
        "penalty_no": pa.array(range(1, len(results) + 1), pa.int32()),
        "penalty": [result.penalty for result in results],
        "scored_works": [result.scored_works for result in results],
        "log_loss": pa.array([result.log_loss for result in results], pa.float64()),
        "is_best": [result is training.best_validation(results) for result in results],
    }
    return spark.createDataFrame(pa.table(report))


def nearest_neighbor_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify unlabelled works using the curator labels of their k nearest neighbours (k = 15)."""
    data = Dataset(spark, data_dir)
    works = training.with_verdicts(
        data.current_inputs().filter("eligible"), data.read("work_labels")
    )
    prediction = is_research(apply_overrides(F.col("model_proba"))).alias("is_research")
    return predict_knn(materialize(works)).select(
        "work_id", "neighbors", "model_proba", prediction
    )


def _prepare_training_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, str]:
    data = Dataset(spark, data_dir)
    return data.index_lines(), data.read("work_labels"), data.workspace.folder("model")
