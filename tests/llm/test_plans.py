import pytest

from colophon.llm import plans, plans_sql
from tests.comparison import assert_matches_sql


@pytest.mark.parametrize(
    "name",
    [
        "substring_dedup",
        "exact_dedup",
        "warc_round_trip",
        "near_dedup",
        "importance_resampling",
    ],
)
def test_plan_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(
        getattr(plans, name)(spark, data_dir),
        getattr(plans_sql, name.upper()),
        data_dir,
    )


@pytest.mark.parametrize(
    "plan",
    [plans.language_id, plans.byte_bpe, plans.decontamination, plans.secret_scan],
)
def test_per_document_operators_prune_columns_and_do_not_shuffle(
    spark, data_dir, capsys, plan
):
    plan(spark, data_dir).explain()
    physical_plan = capsys.readouterr().out
    assert (
        "Exchange" not in physical_plan
        and "ReadSchema: struct<doc_id:bigint,text:string>" in physical_plan
    )
    assert physical_plan.count("apply(") == 1
