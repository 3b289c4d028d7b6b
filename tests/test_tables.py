from contextlib import suppress
from datetime import timedelta
from itertools import count
from pathlib import Path
from urllib.parse import urlsplit

import pytest

from colophon.errors import TableNotEmpty
from colophon.sources.tables import (
    RETENTION_HOURS_KEY,
    WriteDisposition,
    drop_table,
    quarantine_table_name,
    recover_table,
    drop_expired_versions,
    replace_and_quarantine,
    get_table_description,
    write_table,
)


def collect_ids(spark, table: str) -> list[int]:
    return sorted(row.id for row in spark.table(table).collect())


def make_failing_df(spark):
    return spark.range(100, numPartitions=4).selectExpr(
        "IF(id = 99, raise_error('made-up failure'), id) AS id"
    )


def list_data_dirs(spark, table: str) -> list[str]:
    location = spark.catalog.getDatabase(table.split(".")[0]).locationUri
    directories = Path(urlsplit(location).path).iterdir()
    return sorted(
        directory.name.split("__data_")[0]
        for directory in directories
        if any(directory.rglob("part-*"))
    )


def test_default_disposition_requires_empty_table(spark, table):
    assert write_table(spark.range(0), table) == 0
    assert write_table(spark.range(3), table) == 3
    with pytest.raises(TableNotEmpty):
        write_table(spark.range(5), table, description="refused")
    assert (collect_ids(spark, table), get_table_description(spark, table)) == (
        [0, 1, 2],
        None,
    )


def test_append_creates_the_table_and_keeps_duplicates(spark, table):
    for _ in range(2):
        write_table(spark.range(2), table, "WRITE_APPEND")
    assert collect_ids(spark, table) == [0, 0, 1, 1]


def test_truncate_replaces_rows_columns_and_description(spark, table):
    spark.range(3).selectExpr("id", "id % 2 AS part").write.partitionBy(
        "part"
    ).saveAsTable(table)
    spark.sql(f"COMMENT ON TABLE {table} IS 'old'")
    write_table(
        spark.table(table).selectExpr("id + 10 AS id"),
        table,
        "WRITE_TRUNCATE",
        "it's ${new} \\",
    )
    assert (spark.table(table).columns, collect_ids(spark, table)) == (
        ["id"],
        [10, 11, 12],
    )
    assert get_table_description(spark, table) == "it's ${new} \\"
    assert list_data_dirs(spark, table) == ["target"]


@pytest.mark.parametrize(
    "disposition", [WriteDisposition.WRITE_APPEND, WriteDisposition.WRITE_TRUNCATE]
)
def test_failed_write_leaves_table_unchanged(spark, table, disposition):
    write_table(spark.range(2), table, description="old")
    with pytest.raises(Exception, match="made-up failure"):
        write_table(make_failing_df(spark), table, disposition, "new")
    assert (collect_ids(spark, table), get_table_description(spark, table)) == (
        [0, 1],
        "old",
    )


def test_failed_first_write_creates_no_table_and_can_be_retried(spark, table):
    with pytest.raises(Exception, match="made-up failure"):
        write_table(make_failing_df(spark), table)
    assert not spark.catalog.tableExists(table)
    assert write_table(spark.range(2), table) == 2


@pytest.mark.parametrize(
    "columns", [["id"], ["id", "id AS added"]], ids=["same columns", "new columns"]
)
def test_overwrite_is_recoverable_after_interruption_at_any_step(
    spark, table, monkeypatch, configure, columns
):
    configure(RETENTION_HOURS_KEY, 0)
    original_sql = spark.sql
    old_state = ([0, 1], "old token")
    new_state = ([0, 1, 2], "new")
    for statement_limit in count():
        write_table(spark.range(2), table, "WRITE_TRUNCATE", "old token")
        assert list_data_dirs(spark, table) == ["target"]
        statements = []

        def fail_after_limit(statement: str):
            statements.append(statement)
            if (
                sum(not sql.startswith(("SHOW", "DESCRIBE")) for sql in statements)
                > statement_limit
            ):
                raise InterruptedError("made-up kill")
            return original_sql(statement)

        finished = False
        with monkeypatch.context() as patch, suppress(InterruptedError):
            patch.setattr(spark, "sql", fail_after_limit)
            finished = write_table(
                spark.range(3).selectExpr(*columns), table, "WRITE_TRUNCATE", "new"
            )
        if len(columns) == 1:
            assert (collect_ids(spark, table), get_table_description(spark, table)) in (
                old_state,
                new_state,
                (old_state[0], None),
                (new_state[0], None),
            )
        recover_table(spark, table)
        assert (collect_ids(spark, table), get_table_description(spark, table)) in (
            old_state,
            new_state,
        )
        if finished:
            break
    assert collect_ids(spark, table) == [0, 1, 2]


def test_failed_description_update_rolls_back_write(spark, table, monkeypatch):
    write_table(spark.range(2), table, description="old")
    original_sql = spark.sql

    def fail_on_description_update(statement: str):
        if "'new'" in statement:
            raise ConnectionError("made-up catalog failure")
        return original_sql(statement)

    monkeypatch.setattr(spark, "sql", fail_on_description_update)
    for disposition in (WriteDisposition.WRITE_TRUNCATE, WriteDisposition.WRITE_APPEND):
        with pytest.raises(ConnectionError):
            write_table(spark.range(3), table, disposition, "new")
        assert (collect_ids(spark, table), get_table_description(spark, table)) == (
            [0, 1],
            "old",
        )
    assert list_data_dirs(spark, table) == ["target"]


@pytest.mark.parametrize(
    "columns", [["id"], ["id", "id AS added"]], ids=["same columns", "new columns"]
)
def test_overwritten_versions_remain_available_to_active_reader_until_expired(
    spark, table, columns
):
    write_table(spark.range(40, numPartitions=4), table)
    reader = spark.table(table).toLocalIterator()
    seen_ids = [next(reader).id]
    for row_count in (2, 3):
        write_table(
            spark.range(row_count).selectExpr(*columns), table, "WRITE_TRUNCATE"
        )
    assert sorted(seen_ids + [row.id for row in reader]) == list(range(40))

    assert [
        drop_expired_versions(spark, table, retention)
        for retention in (None, timedelta(0))
    ] == [0, 2]
    assert (collect_ids(spark, table), list_data_dirs(spark, table)) == (
        [0, 1, 2],
        ["target"],
    )


def test_single_write_routes_rows_to_target_and_quarantine_tables(spark, table):
    def make_flagged_df(reject_condition: str):
        return spark.range(4).selectExpr(
            "id", f"IF({reject_condition}, struct(id), NULL) AS why"
        )

    def fail_validation(rejected_df):
        raise ValueError(f"{rejected_df.count()} rejections")

    assert replace_and_quarantine(make_flagged_df("true"), table, "why").isEmpty()
    assert replace_and_quarantine(
        make_flagged_df("id = 3"), table, "why", "routed"
    ).columns == ["id"]
    with pytest.raises(ValueError, match="2 rejections"):
        replace_and_quarantine(
            make_flagged_df("id < 2"), table, "why", "refused", fail_validation
        )
    write_table(spark.range(1), table, "WRITE_APPEND")
    assert (
        collect_ids(spark, table),
        collect_ids(spark, quarantine_table_name(table)),
    ) == ([0, 0, 1, 2], [3])
    assert get_table_description(spark, table) == "routed"
    drop_table(spark, table)
    assert set(list_data_dirs(spark, table)) == {"target_quarantine"}


def test_database_location_with_special_characters(spark, tmp_path, configure):
    configure(RETENTION_HOURS_KEY, 0)
    spark.sql("CREATE DATABASE oddly_placed LOCATION ?", [f"{tmp_path}/my tables 100%"])
    for row_count in (1, 2):
        write_table(spark.range(row_count), "oddly_placed.`Works`", "WRITE_TRUNCATE")
    assert collect_ids(spark, "oddly_placed.works") == [0, 1]
    assert len(list((tmp_path / "my tables 100%").iterdir())) == 1


def test_three_part_names(spark, table):
    for row_count in (1, 2):
        write_table(
            spark.range(row_count),
            f"spark_catalog.{table}",
            "WRITE_TRUNCATE",
            "described",
        )
    assert collect_ids(spark, table) == [0, 1]


def test_drop_removes_only_target_table_data(spark, table):
    for table_name in (table, f"{table}_other"):
        write_table(spark.range(2), table_name)
    for _ in range(2):
        drop_table(spark, table)
    assert not spark.catalog.tableExists(table)
    assert list_data_dirs(spark, table) == ["target_other"]


def test_unknown_disposition_is_rejected(spark, table):
    with pytest.raises(ValueError, match="WRITE_SOMETIMES"):
        write_table(spark.range(1), table, "WRITE_SOMETIMES")
