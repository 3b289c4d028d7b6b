from pyspark.sql import functions as F

from colophon.llm.ranking import with_group_positions
from colophon.llm.scratch import ScratchStore


def test_positions_are_exact_and_skewed_ties_span_range_partitions(spark, monkeypatch):
    scratch, stored_dfs = ScratchStore(spark), []
    original_store = scratch.store
    monkeypatch.setattr(
        scratch,
        "store",
        lambda df: stored_dfs.append(original_store(df)) or stored_dfs[-1],
    )
    columns = (
        "IF(id < 4000, 0, id % 7) AS kind",
        "IF(id < 3000, 50, hash(id) % 100) AS value",
    )
    input_df = spark.range(6_000).selectExpr(*columns)

    result_rows = (
        with_group_positions(input_df, "kind", [F.desc("value")], scratch)
        .orderBy("kind", "position")
        .collect()
    )
    for kind in range(7):
        group_rows = [row for row in result_rows if row.kind == kind]
        assert [(row.position, row.size) for row in group_rows] == [
            (n, len(group_rows)) for n in range(len(group_rows))
        ]
        assert [row.value for row in group_rows] == sorted(
            (row.value for row in group_rows), reverse=True
        )
    assert len(result_rows) == 6_000
    assert stored_dfs[-1].filter("value = 50").select("range").distinct().count() > 1
