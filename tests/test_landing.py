import gzip
import random
from datetime import date

import pytest

from colophon.sources.folders import read_index_dump
from colophon.sources.landing import land_index_dump, land_shards, write_line_files
from colophon.sources.shards import ALL_SNAPSHOTS, SnapshotFiles
from tests.builders import (
    INDEX_LINES_SCHEMA,
    SHARDS_SCHEMA,
    make_df,
    read_gzip_lines,
    collect_sorted_rows,
)


def test_shards_round_trip(spark, tmp_path):
    shards = [
        ("2024/12/a b.json.gz", '{\r\n "items": ["ü"]\n}'),
        ("2025/01/more/2.json", "cut of"),
    ]
    land_shards(
        make_df(spark, SHARDS_SCHEMA, [*shards, ("incoming/3.json.gz", "")]),
        str(tmp_path),
    )
    assert collect_sorted_rows(
        SnapshotFiles(spark, str(tmp_path), ALL_SNAPSHOTS).shards()
    ) == [(*row, None) for row in shards]
    assert gzip.decompress((tmp_path / "incoming/3.json.gz").read_bytes()) == b""


def test_index_lines_round_trip_with_date_partitions(spark, tmp_path):
    lines = [
        (1, date(2024, 7, 1), "a.jsonl.gz", ""),
        (2, date(2024, 7, 2), "_b", "ü"),
        (3, None, "c.gz", "root"),
    ]
    land_index_dump(make_df(spark, INDEX_LINES_SCHEMA, lines), str(tmp_path))
    index_df = read_index_dump(spark, str(tmp_path))
    assert collect_sorted_rows(index_df, "updated_date", "line_text") == [
        (updated_date, text) for _, updated_date, _, text in lines[:2]
    ]
    assert read_gzip_lines(tmp_path) == ["root"]


def test_parallel_write_produces_one_file_per_path_in_line_order(
    spark, tmp_path, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    paths = ["csv/long.csv", "jsonl/long.jsonl.gz"]
    lines = [
        (line_id, paths[line_id % 2], f"line {line_id}")
        for line_id in random.Random(5).sample(range(2000), 2000)
    ]
    write_line_files(
        make_df(spark, "line_id bigint, file_path string, line_text string", lines),
        str(tmp_path),
    )

    assert (
        sorted(
            str(path.relative_to(tmp_path))
            for path in tmp_path.rglob("*")
            if path.is_file()
        )
        == paths
    )
    contents = [
        (tmp_path / paths[0]).read_text(),
        gzip.decompress((tmp_path / paths[1]).read_bytes()).decode(),
    ]
    assert contents == [
        "".join(f"line {line_id}\n" for line_id in range(start, 2000, 2))
        for start in (0, 1)
    ]


def test_land_shards_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="not a plain relative path"):
        land_shards(
            make_df(spark, SHARDS_SCHEMA, [("../escaped.json", "{}")]),
            str(tmp_path / "root"),
        )
    assert not (tmp_path / "escaped.json").exists()
