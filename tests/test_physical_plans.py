"""Check physical plan properties that matter at scale but do not show up in results on small datasets."""

import pytest
from pyspark.sql import DataFrame

from colophon.models.linear import BASELINE_MODEL
from colophon.operators.classify import classify, build_model_inputs
from colophon.operators.registry_works import get_accepted_works, validate_works
from colophon.plans import modelling, registry, reports
from colophon.plans.dataset import Dataset
from colophon.schemas import works_schema


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)
    configure("spark.sql.debug.maxToStringFields", 1_000)

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_classification_and_normalisation_run_in_one_pass_without_shuffles_or_python_udfs(
    spark, data_dir, plan_of
):
    dataset = Dataset(spark, data_dir)
    labels_df = classify(
        build_model_inputs(dataset.index_lines()).filter("eligible"), BASELINE_MODEL
    ).filter("is_research")
    works_df = get_accepted_works(validate_works(dataset.shards(), works_schema()))
    for plan_text in map(
        plan_of, (labels_df, works_df, modelling.score_with_forest(spark, data_dir))
    ):
        assert "Exchange" not in plan_text and "Python" not in plan_text
        assert plan_text.count("from_json(") == 1


def test_report_pushes_down_snapshot_filter_and_prunes_unused_fields(
    spark, data_dir, plan_of
):
    plan_text = plan_of(reports.publication_delay(spark, data_dir))
    assert (
        "PushedFilters: [IsNotNull(file_path), StringStartsWith(file_path," in plan_text
    )
    assert (
        "accepted" in plan_text
        and "author" not in plan_text
        and "landed_at" not in plan_text
    )


@pytest.mark.parametrize(
    "plan",
    [
        registry.snapshot_diff,
        modelling.feature_drift,
        reports.institution_collaboration,
    ],
)
def test_plan_parses_json_once_and_avoids_self_joins(spark, data_dir, plan_of, plan):
    plan_text = plan_of(plan(spark, data_dir))
    assert plan_text.count("from_json(") == 1 and "Join" not in plan_text
