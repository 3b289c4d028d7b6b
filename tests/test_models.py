import numpy as np
import pytest

from colophon.models import neighbors
from colophon.models.adapters import as_model
from colophon.models.forest import ForestModel
from colophon.models.linear import LinearModel
from colophon.models.training import (
    ValidationResult,
    best_validation,
    cross_validate,
    has_both_classes,
)
from colophon.operators.classify import classify
from colophon.operators.features import FEATURES
from colophon.plans import modelling
from colophon.plans.modelling_sql import NEAREST_NEIGHBOR_LABELS, WORKS_WITH_VERDICTS
from tests.builders import make_df, collect_sorted_rows
from tests.comparison import run_sql

WORKS_SCHEMA = f"work_id string, verdict boolean, publication_year int, {', '.join(f'{name} bigint' for name in FEATURES)}"
NODES_SCHEMA = "node_id int, is_root boolean, feature string, threshold double, left_id int, right_id int, leaf_proba double"


def fit_reference_logistic(train_pdf, reg_param: float):
    """Fit L2-regularised logistic regression with full-batch Newton's method and return a function that predicts probabilities."""

    def build_design_matrix(pdf) -> np.ndarray:
        return np.column_stack([np.ones(len(pdf)), np.log1p(np.stack(pdf.features))])

    inputs = build_design_matrix(train_pdf)
    labels = train_pdf.verdict.to_numpy(float)
    ridge, weights = np.diag([0.0] + [2 * reg_param] * 10), np.zeros(11)
    for _ in range(30):
        proba = 1 / (1 + np.exp(-inputs @ weights))
        hessian = (inputs.T * proba * (1 - proba)) @ inputs / len(labels) + ridge
        weights -= np.linalg.solve(
            hessian, inputs.T @ (proba - labels) / len(labels) + ridge @ weights
        )
    return lambda pdf: 1 / (1 + np.exp(-build_design_matrix(pdf) @ weights))


def test_logistic_model_matches_reference_fit_on_training_years(spark, data_dir):
    works_pdf = (
        run_sql(WORKS_WITH_VERDICTS, data_dir).to_pandas().sort_values("work_id")
    )
    split = np.where(
        works_pdf.verdict.isna(),
        "unlabeled",
        np.where(works_pdf.publication_year <= 2022, "train", "test"),
    )
    result_pdf = (
        modelling.train_research_classifier(spark, data_dir)
        .toPandas()
        .sort_values("work_id")
    )

    assert list(result_pdf.split) == list(split)
    assert list(result_pdf.model_proba) == pytest.approx(
        fit_reference_logistic(works_pdf[split == "train"], 0.005)(works_pdf), abs=0.002
    )
    assert list(result_pdf.is_research) == list(
        (result_pdf.model_proba.to_numpy() >= 0.5) & works_pdf.override_rule.isna()
    )


def test_cross_validation_pools_log_loss_across_folds(spark, data_dir):
    works_pdf = (
        run_sql(WORKS_WITH_VERDICTS, data_dir).to_pandas().dropna(subset="verdict")
    )

    def compute_pooled_loss(reg_param: float) -> float:
        total_loss = 0.0
        for _, validation_pdf in works_pdf.groupby(works_pdf.publication_year % 3):
            proba = fit_reference_logistic(
                works_pdf.drop(validation_pdf.index), reg_param
            )(validation_pdf)
            total_loss -= np.log(
                np.where(validation_pdf.verdict, proba, 1 - proba)
            ).sum()
        return total_loss / len(works_pdf)

    expected = [compute_pooled_loss(reg_param) for reg_param in modelling.REG_PARAMS]
    rows = sorted(modelling.cross_validate_classifier(spark, data_dir).collect())
    assert [row.log_loss for row in rows] == pytest.approx(expected, rel=0.002)
    assert [row.is_best for row in rows] == [loss == min(expected) for loss in expected]
    assert {row.scored_works for row in rows} == {len(works_pdf)}


def test_cross_validation_skips_single_class_data(spark):
    works_df = make_df(
        spark,
        WORKS_SCHEMA,
        [(f"W{year}", True, year, *range(10)) for year in range(2014, 2020)],
    )
    results = cross_validate(works_df, [0.1, 0.3, 0.2])
    assert not has_both_classes(works_df)
    assert best_validation(results) == ValidationResult(0.3, 0, None)


def test_forest_outperforms_constant_baseline_on_test_years(spark, large_data_dir):
    result_pdf = modelling.train_tree_classifier(spark, large_data_dir).toPandas()
    train_pdf, test_pdf = (
        result_pdf[result_pdf.split == name].astype({"verdict": float})
        for name in ("train", "test")
    )
    assert len(train_pdf) >= 1000 and len(test_pdf) >= 300
    assert ((test_pdf.model_proba - test_pdf.verdict) ** 2).mean() <= 0.8 * (
        (train_pdf.verdict.mean() - test_pdf.verdict) ** 2
    ).mean()


def test_estimator_receives_integer_features_in_model_order(spark):
    class FeatureEchoEstimator:
        def predict_proba(self, features):
            assert features.dtype == np.int64
            research_probas = [float("0." + "".join(map(str, row))) for row in features]
            return [[1 - proba, proba] for proba in research_probas]

    works_df = make_df(spark, WORKS_SCHEMA, [("W1", None, 2020, *range(10))])
    assert collect_sorted_rows(
        as_model(FeatureEchoEstimator()).score(works_df), "model_proba"
    ) == [(0.0123456789,)]


def test_invalid_models_are_rejected(spark):
    with pytest.raises(TypeError):
        as_model("model.pkl")
    with pytest.raises(ValueError):
        LinearModel(0.0, (1.0,))
    with pytest.raises(ValueError, match="cycle"):
        ForestModel.from_table(
            make_df(spark, NODES_SCHEMA, [(1, True, "page_count", 1.0, 1, 1, None)])
        )


def test_forest_averages_trees_of_different_depths(spark):
    def make_leaf(node_id: int, proba: float, is_root: bool = False) -> tuple:
        return node_id, is_root, None, None, None, None, proba

    split_nodes = [
        (9, True, "author_count", 1.0, 2, 3, None),
        (3, False, "has_oa_url", 2.5, 4, 5, None),
    ]
    nodes_df = make_df(
        spark,
        NODES_SCHEMA,
        [
            *split_nodes,
            make_leaf(2, 0.0),
            make_leaf(4, 0.25),
            make_leaf(5, 1.0),
            make_leaf(7, 0.5, is_root=True),
        ],
    )
    works_df = make_df(
        spark,
        WORKS_SCHEMA,
        [(f"W{value}", None, 2020, *[value] * 10) for value in (1, 2, 3)],
    )
    assert collect_sorted_rows(
        ForestModel.from_table(nodes_df).score(works_df), "model_proba"
    ) == [(0.25,), (0.375,), (0.75,)]


def test_forest_skips_tree_when_decision_path_is_incomplete(spark, caplog):
    incomplete_tree = [
        (1, True, "author_count", 1.0, None, 2, None),
        (2, False, None, None, None, None, 1.0),
    ]
    forest = ForestModel.from_table(
        make_df(
            spark,
            NODES_SCHEMA,
            [*incomplete_tree, (3, True, None, None, None, None, 0.5)],
        )
    )
    works_df = make_df(
        spark,
        WORKS_SCHEMA,
        [(f"W{value}", None, 2020, *[value] * 10) for value in (1, 2)],
    )
    assert collect_sorted_rows(forest.score(works_df), "work_id", "model_proba") == [
        ("W1", 0.5),
        ("W2", 0.75),
    ]
    assert "1 of the forest's 3 nodes are incomplete" in caplog.text


def test_node_with_probability_is_a_leaf_and_unscored_work_is_not_research(spark):
    nodes = [
        (1, True, "author_count", 1.0, 2, 3, None),
        (2, False, "page_count", 0.0, 3, 3, 0.75),
    ]
    forest = ForestModel.from_table(
        make_df(
            spark,
            NODES_SCHEMA,
            [*nodes, (3, False, "shoe_size", 1.0, None, None, None)],
        )
    )
    works_df = make_df(
        spark,
        WORKS_SCHEMA,
        [(f"W{value}", None, 2020, *[value] * 10) for value in (1, 2)],
    )
    labels_df = classify(
        works_df.selectExpr("*", "string(NULL) AS override_rule"), forest
    )
    assert collect_sorted_rows(labels_df, "proba", "is_research") == [
        (None, False),
        (0.75, True),
    ]


def test_neighbor_search_approximates_exact_knn_with_bounded_comparisons(
    spark, large_data_dir, monkeypatch
):
    monkeypatch.setattr(neighbors, "POINTS_PER_CELL", 128)
    comparison_counts = []
    original_search = neighbors._search

    def spy_search(probes_df, points_df, count):
        comparison_counts.append(
            probes_df.join(points_df.select("cell"), "cell").count()
        )
        return original_search(probes_df, points_df, count)

    monkeypatch.setattr(neighbors, "_search", spy_search)
    approx_probas = dict(
        collect_sorted_rows(
            modelling.nearest_neighbor_labels(spark, large_data_dir),
            "work_id",
            "model_proba",
        )
    )
    exact_rows = run_sql(NEAREST_NEIGHBOR_LABELS, large_data_dir).to_pylist()
    assert sum(
        abs(approx_probas[row["work_id"]] - row["model_proba"]) <= 0.07
        for row in exact_rows
    ) >= 0.95 * len(exact_rows)
    assert (
        sum(comparison_counts)
        <= len(exact_rows) * neighbors.CELLS_PER_PROBE * neighbors.POINTS_PER_CELL
    )


def test_neighbor_search_probes_more_cells_when_recall_is_low(spark, monkeypatch):
    search_results = []
    original_search = neighbors._search
    monkeypatch.setattr(
        neighbors,
        "_search",
        lambda *args: search_results.append(original_search(*args))
        or search_results[-1],
    )
    features = np.random.default_rng(5).integers(50, size=(30_200, 10))
    labelled_count = 30_000
    rows = [
        (f"{idx:05d}", idx < labelled_count or None, 2020, *values)
        for idx, values in enumerate(features.tolist())
    ]
    neighbors.predict_knn(make_df(spark, WORKS_SCHEMA, rows))

    retrieved_pairs = {
        (*row[:10], int(work_id))
        for row in search_results[0].collect()
        for work_id in row.work_id
    }
    log_features, hits = np.log1p(features), []
    for idx in range(labelled_count, len(rows)):
        nearest_indices = (
            np.abs(log_features[:labelled_count] - log_features[idx])
            .sum(axis=1)
            .round(10)
            .argsort(kind="stable")[:15]
        )
        hits += [
            (*rows[idx][3:], neighbor_idx) in retrieved_pairs
            for neighbor_idx in nearest_indices.tolist()
        ]
    assert np.mean(hits) >= 0.9, np.mean(hits)


@pytest.mark.parametrize("labelled_count", [0, 4, 700])
def test_neighbor_search_is_exact_when_all_cells_are_probed(
    spark, monkeypatch, labelled_count
):
    monkeypatch.setattr(neighbors, "CELLS_PER_PROBE", 40)
    monkeypatch.setattr(neighbors, "POINTS_PER_CELL", 40)
    monkeypatch.setattr(neighbors, "PROBES_PER_TASK", 60)
    rng = np.random.default_rng(3)
    features = rng.geometric(0.5, (labelled_count + 200, 10)) - 1
    features[::3] = 1
    labels = rng.random(labelled_count) < 0.5
    rows = [
        (
            f"W{idx:04d}",
            bool(labels[idx]) if idx < labelled_count else None,
            2020,
            *values,
        )
        for idx, values in enumerate(features.tolist())
    ]

    expected, log_features = [], np.log1p(features)
    for idx in range(labelled_count, len(rows) if labelled_count else 0):
        nearest_indices = (
            np.abs(log_features[:labelled_count] - log_features[idx])
            .sum(axis=1)
            .round(10)
            .argsort(kind="stable")[:15]
        )
        expected.append(
            (rows[idx][0], len(nearest_indices), labels[nearest_indices].mean())
        )
    predictions_df = neighbors.predict_knn(make_df(spark, WORKS_SCHEMA, rows))
    assert (
        collect_sorted_rows(predictions_df, "work_id", "neighbors", "model_proba")
        == expected
    )
