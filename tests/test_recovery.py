"""Test recovery from executor loss, which causes task retries and lost cached blocks."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from colophon.jobs.classification import classify_snapshot, read_classifications
from colophon.sources.landing import land_shards, write_line_files
from colophon.sources.tables import write_table
from colophon.sources.workspace import materialize, get_shared_dir
from tests.builders import (
    read_gzip_lines,
    collect_sorted_rows,
    make_work_line,
    write_files,
)


@pytest.fixture
def interrupted(configure):
    """Return a transform that fails the first attempt of every task after it has emitted some rows."""
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 5)

    def fail_first_attempt(batches):
        for batch_idx, batch in enumerate(batches):
            if batch_idx == 3 and TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("made-up executor loss")
            yield batch

    return lambda df: df.mapInArrow(fail_first_attempt, df.schema)


def test_retried_tasks_write_and_count_each_row_once(spark, table, interrupted):
    assert write_table(interrupted(spark.range(100, numPartitions=2)), table) == 100
    assert collect_sorted_rows(spark.table(table)) == [(n,) for n in range(100)]


def test_retried_tasks_land_each_file_once(spark, tmp_path, interrupted):
    ids_df = spark.range(100, numPartitions=2)
    shards_df = ids_df.selectExpr("id || '.gz' AS file_path", "string(id) AS file_text")
    lines_df = ids_df.selectExpr(
        "id AS line_id", "'all.gz' AS file_path", "string(id) AS line_text"
    )
    land_shards(interrupted(shards_df), str(tmp_path / "shards"))
    write_line_files(interrupted(lines_df), str(tmp_path / "lines"))
    assert (
        read_gzip_lines(tmp_path / "shards")
        == read_gzip_lines(tmp_path / "lines")
        == sorted(map(str, range(100)))
    )


def test_classification_recovers_from_task_failures_during_scoring(
    spark, tmp_path, configure
):
    class FailOnceEstimator:
        calls = 0

        def predict_proba(self, features):
            self.calls += 1
            if self.calls == 3 and TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("made-up executor loss")
            return [[0.0, 1.0]] * len(features)

    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    work_ids = sorted(f"W{n}" for n in range(40))
    snapshot_dir = write_files(
        tmp_path / "dump",
        {f"updated_date={date(2024, 7, 1)}/a.gz": list(map(make_work_line, work_ids))},
    )
    classify_snapshot(spark, snapshot_dir, f"{tmp_path}/out", FailOnceEstimator())
    assert collect_sorted_rows(
        read_classifications(spark, f"{tmp_path}/out"), "work_id"
    ) == [(work_id,) for work_id in work_ids]


def test_materialize_truncates_lineage_with_reliable_checkpoint(spark, tmp_path):
    materialized_df = materialize(
        spark.read.text(write_files(tmp_path, {"a.txt": ["kept"]}))
    )
    write_files(tmp_path, {"a.txt": ["lost"]})
    spark.catalog.clearCache()
    assert collect_sorted_rows(materialized_df) == [("kept",)]
    assert "ReliableCheckpointRDD" in materialized_df.rdd.toDebugString().decode()


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
