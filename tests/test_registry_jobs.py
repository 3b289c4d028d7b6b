import gzip
import json
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from colophon.errors import RejectedInput, SnapshotNotFound, UnsafeOutputFolder
from colophon.jobs.registry import (
    REJECTION,
    get_exported_items,
    merge_feed,
    normalize_snapshot,
    read_snapshot_items,
    refresh_works_table,
    start_current_works_table,
    read_rejected_shards,
)
from colophon.operators.normalize import normalize_items
from colophon.operators.registry_dates import extract_dates
from colophon.operators.registry_items import read_shard_items
from colophon.schemas import works_schema
from colophon.sources.shards import SnapshotFiles
from colophon.sources.tables import quarantine_table_name, get_table_description
from tests.builders import (
    SHARDS_SCHEMA,
    UPDATES_SCHEMA,
    make_date_parts,
    make_df,
    read_gzip_lines,
    make_shard_json,
    collect_sorted_rows,
    write_files,
)


def make_nested_record(depth: int, leaf: dict) -> dict:
    return {"in": [make_nested_record(depth - 1, leaf)]} if depth else leaf


def test_export_normalises_fields_at_any_depth_and_preserves_other_data(
    spark, tmp_path
):
    item = {
        "DOI": "10.1/Ä",
        "CODEN": None,
        "a-b": [3, "x-y"],
        "deep": make_nested_record(12, {"URL": "u", "end": make_date_parts(2020, 5)}),
    }
    root = write_files(
        tmp_path / "in [1] +%",
        {"2025/01/a b.json.gz": make_shard_json(7, item, "{}", None, {})},
    )
    records_df = get_exported_items(
        normalize_snapshot(spark, root, str(tmp_path / "out"))
    )

    expected_nested = make_nested_record(12, {"url": "u", "end": "2020-05-01"})
    expected = {
        "doi": "10.1/Ä",
        "CODEN": None,
        "a_b": [3, "x-y"],
        "deep": expected_nested,
    }
    lines = read_gzip_lines(tmp_path / "out")
    assert list(map(json.loads, lines)) == [expected, {}]
    assert "Ä" in lines[0]
    assert collect_sorted_rows(records_df) == [
        ("2025/01/a b.json.gz", 2, lines[0]),
        ("2025/01/a b.json.gz", 5, lines[1]),
    ]


def test_export_preserves_unpaired_surrogates_and_numeric_literals(spark, tmp_path):
    # Synthetic title truncated in the middle of an emoji's surrogate pair.
    item = r'{"title":"cut \ud83d","n":[1e999,0.12345678901234567890123,1.50,2.5,123456789012345678901234567890]}'
    shards = {
        "2025/01/7.json.gz": f'{{"items": [{item}]}}',
        "2025/01/_8.json.gz": make_shard_json({}),
    }
    root = write_files(tmp_path / "in", shards)
    exported_df = normalize_snapshot(spark, root, str(tmp_path / "out"))
    assert collect_sorted_rows(exported_df, "output_name", "records") == [
        ("7.jsonl.gz", [item]),
        ("_8.jsonl.gz", ["{}"]),
    ]
    assert read_gzip_lines(tmp_path / "out", "*.jsonl.gz") == [item, "{}"]


def test_read_error_fails_the_run_instead_of_dropping_the_shard(spark, tmp_path):
    files = SnapshotFiles(
        spark,
        write_files(tmp_path, {"2025/01/1.json.gz": make_shard_json({})}),
        "2025/01",
    )
    # Write a mismatched checksum file so that reading the otherwise valid shard fails.
    (tmp_path / "2025/01/.1.json.gz.crc").write_bytes(
        b"crc\0" + (512).to_bytes(4) + bytes(4)
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        files.shards().collect()


def test_unreadable_shards_are_quarantined_or_raise_in_strict_mode(
    spark, table, tmp_path
):
    # Simulate corrupt downloads.
    valid_json = make_shard_json({"DOI": "10.1/a"}, {"DOI": "10.1/b"})
    files = {
        "good": valid_json,
        "cut": valid_json[:-5],
        "error": '{"status": "error"}',
        "twice": valid_json * 2,
    }
    root = write_files(
        tmp_path / "in",
        {f"2025/01/{name}.json.gz": text for name, text in files.items()},
    )
    (tmp_path / "in/2025/01/stream.json.gz").write_bytes(
        gzip.compress(valid_json.encode())[:-12]
    )
    (tmp_path / "in/2025/01/zero.json.gz").touch()
    latin1_bytes = '{"items": [{"DOI": "10.1/c"},\n{"unused": "Müller"}]}'.encode(
        "latin-1"
    )
    (tmp_path / "in/2025/01/latin.json.gz").write_bytes(gzip.compress(latin1_bytes))

    normalize_snapshot(spark, root, str(tmp_path / "out"))
    quarantined = map(json.loads, read_gzip_lines(tmp_path / "out/_quarantine"))
    assert {row["file_path"][8:-8]: row["reason"] for row in quarantined} == {
        "cut": "malformed",
        "twice": "malformed",
        "error": "no_items",
        "stream": "damaged file",
        "zero": "empty file",
        "latin": "text is not UTF-8",
    }
    rejected_shards = collect_sorted_rows(
        read_rejected_shards(spark, str(tmp_path / "out"))
    )
    assert ("2025/01/latin.json.gz", "text is not UTF-8", 2) in rejected_shards
    items_df = read_snapshot_items(spark, root, VariantType())
    assert items_df.filter("item IS NOT NULL").count() == 2
    assert (
        collect_sorted_rows(items_df.filter("item IS NULL"), f"{REJECTION}.*")
        == rejected_shards
    )
    assert (
        refresh_works_table(spark, root, table, schema=works_schema("doi")).count() == 2
    )
    assert (
        collect_sorted_rows(
            spark.table(quarantine_table_name(table)),
            "file_path",
            "reason",
            "first_bad_line",
        )
        == rejected_shards
    )
    with pytest.raises(RejectedInput, match="2025/01"):
        normalize_snapshot(spark, root, str(tmp_path / "out"), strict=True)
    assert len(read_gzip_lines(tmp_path / "out")) == 2


@pytest.mark.parametrize("later_files", [{"2025/02/1.json.gz": make_shard_json()}, {}])
def test_rerun_overwrites_previous_output_even_when_input_is_empty(
    spark, tmp_path, later_files
):
    output_dir = write_files(
        tmp_path / "out", {"part-00007.txt.gz": ["left by a stopped run"]}
    )
    assert get_exported_items(
        normalize_snapshot(spark, write_files(tmp_path / "in", later_files), output_dir)
    ).isEmpty()
    assert (
        len(list((tmp_path / "out").glob("*.gz"))) == len(later_files)
        and read_gzip_lines(tmp_path / "out") == []
    )


@pytest.mark.parametrize(
    "output", ["in", "in/2025", ".", "notes", "notes/todo.txt", "table"]
)
def test_output_never_overwrites_input_or_unrelated_files(spark, tmp_path, output):
    write_files(
        tmp_path,
        {
            "in/2025/01/1.json.gz": make_shard_json({}),
            "notes/todo.txt": "keep me",
            "table/part-0.parquet": "",
        },
    )
    with pytest.raises(UnsafeOutputFolder):
        normalize_snapshot(spark, str(tmp_path / "in"), str(tmp_path / output))


def test_refresh_loads_latest_or_requested_snapshot_and_preserves_table_on_failure(
    spark, table, tmp_path
):
    items = [
        {
            "DOI": "10.1/new",
            "member": "7",
            "title": ["A", "B"],
            "license": [{"start": make_date_parts(2020), "applies-to": 1}],
        },
        {"DOI": "10.1/bad", "license": [{"delay-in-days": "soon"}]},
        {"DOI": {"nested": True}},
        {"member": 12.0},
    ]
    files = {
        "2025/01/1.json.gz": make_shard_json(*items),
        "2024/12/1.json.gz": make_shard_json({"DOI": "10.1/old"}),
        "2025/13/1.json": "",
    }
    root = write_files(tmp_path, files)
    (tmp_path / "2025/02").mkdir()

    works_df = refresh_works_table(spark, root, table)
    assert works_df.columns == works_schema().names
    assert collect_sorted_rows(works_df, "doi", "member", "title", "license.start") == [
        ("10.1/new", 7, "A", [date(2020, 1, 1)])
    ]
    assert collect_sorted_rows(
        spark.table(quarantine_table_name(table)), "item_no", "reason"
    ) == [
        (2, "unconvertible value at license.delay-in-days"),
        (3, "unconvertible value at DOI"),
        (4, "unconvertible value at member"),
    ]

    schema = works_schema("doi", "license")
    refresh_works_table(spark, root, table, 2024, 12, schema)
    with pytest.raises(SnapshotNotFound):
        refresh_works_table(spark, root, table, 2025, 2, schema)
    with pytest.raises(SnapshotNotFound):
        refresh_works_table(spark, f"{root}/mistyped", table)
    with pytest.raises(RejectedInput):
        refresh_works_table(spark, root, table, schema=schema, strict=True)
    assert collect_sorted_rows(spark.table(table), "doi") == [("10.1/old",)]
    assert get_table_description(spark, table) == "2024/12/all.json.tar.gz"


def test_feed_merge_is_incremental_and_idempotent(spark, table):
    def make_update(
        update_id: int, doi: str | None, day: int, item_json: str = '{"title": ["new"]}'
    ) -> tuple:
        changed_at = datetime(2025, 2, day, 23, 30, tzinfo=UTC)
        return update_id, doi, None, changed_at, changed_at, item_json

    schema = works_schema("doi", "indexed", "title", "member")
    items = (
        {
            "DOI": doi,
            "indexed": make_date_parts(2025, 2, 10),
            "title": ["old"],
            "member": 1,
        }
        for doi in ("A", "b", "c")
    )
    start_current_works_table(
        make_df(spark, SHARDS_SCHEMA, [("2025/01/1.json.gz", make_shard_json(*items))]),
        table,
        schema,
    )
    first_batch = [
        make_update(1, "a", 10),
        make_update(2, "b", 9),
        make_update(3, "D", 5),
        make_update(4, None, 11),
        make_update(5, "c", 11, "{"),
    ]
    late_batch = [make_update(6, "d", 4, '{"title": ["stale"]}')]

    for batch in (first_batch, late_batch, first_batch + late_batch):
        merged_df = merge_feed(make_df(spark, UPDATES_SCHEMA, batch), table, schema)
        assert collect_sorted_rows(
            merged_df, "doi", "origin", "update_id", "title", "member"
        ) == [
            ("a", "updated", 1, "new", None),
            ("b", "snapshot", None, "old", 1),
            ("c", "snapshot", None, "old", 1),
            ("d", "inserted", 3, "new", None),
        ]
    assert collect_sorted_rows(
        spark.table(quarantine_table_name(table)), "update_id"
    ) == [(4,), (5,)]


def test_normalises_items_with_inferred_schema(spark, tmp_path):
    item = {
        "ISSN": ["b", "a"],
        "abstract": "",
        "event": {"title": ["T"], "role-end": make_date_parts(2021, 3)},
    }
    raw_df = spark.read.json(write_files(tmp_path, {"items.json": json.dumps(item)}))
    normalized_df = normalize_items(raw_df.select(F.struct("*").alias("item")))
    assert collect_sorted_rows(normalized_df, "issn", "abstract", "event") == [
        ("a,b", False, {"role_end": date(2021, 3, 1), "title": "T"})
    ]


def test_extracts_dates_at_any_depth(spark):
    shards_df = make_df(
        spark,
        SHARDS_SCHEMA,
        [
            (
                "1.json",
                make_shard_json(
                    *(
                        make_nested_record(depth, {"start": make_date_parts(2020)})
                        for depth in range(12)
                    )
                ),
            )
        ],
    )
    assert collect_sorted_rows(
        extract_dates(read_shard_items(shards_df)), "item_no", "key_path", "date_value"
    ) == [
        (depth + 1, "in.1." * depth + "start", date(2020, 1, 1)) for depth in range(12)
    ]
