"""Check that jobs read their input only once, as measured by Hadoop FileSystem statistics."""

import json
import random
from collections.abc import Callable

import pytest

from colophon.jobs.classification import classify_snapshot, refresh_document_types_table
from colophon.jobs.load import LoadOptions, load_table_from_glob
from colophon.jobs.registry import refresh_works_table
from colophon.models.linear import BASELINE_MODEL
from colophon.operators.csv_records import CsvDialect
from colophon.schemas import from_ddl, works_schema
from tests.builders import make_shard_json, make_work_line, write_files

# Every job drops this padding, so any intermediate data it writes and rereads is small relative to the input.
PADDING = [random.Random(seed).randbytes(20_000).hex() for seed in range(100)]


@pytest.fixture
def assert_read_once(spark, tmp_path) -> Callable:
    """Return a helper that writes input files, runs a job on them, and compares bytes read with the input size."""

    def get_bytes_read() -> int:
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(
            stats.getBytesRead() for stats in fs_stats if stats.getScheme() == "file"
        )

    def check_bytes_read(files: dict, job: Callable[[str], object]) -> None:
        root = write_files(tmp_path / "in", files)
        bytes_before = get_bytes_read()
        job(root)
        # Allow some overhead: when a file is split, each task reads slightly past the end of its split.
        assert (
            1
            <= (get_bytes_read() - bytes_before)
            / sum((tmp_path / "in" / name).stat().st_size for name in files)
            < 1.25
        )

    return check_bytes_read


def test_classification_reads_input_once(spark, table, tmp_path, assert_read_once):
    files = dict.fromkeys(
        ["day/a.gz", "day/b.jsonl"],
        [make_work_line(unused=text) for text in PADDING] + ["{"],
    )
    assert_read_once(
        files,
        lambda root: classify_snapshot(spark, root, f"{tmp_path}/out", BASELINE_MODEL),
    )
    assert_read_once(
        files,
        lambda root: refresh_document_types_table(spark, root, BASELINE_MODEL, table),
    )


def test_works_refresh_reads_input_once_without_caching(
    spark, table, assert_read_once, monkeypatch
):
    for method in ("persist", "cache", "checkpoint"):
        monkeypatch.setattr(type(spark.range(1)), method, None)
    shards = {
        "2025/01/1.json.gz": make_shard_json(
            {"member": "n/a"}, *({"unused": text} for text in PADDING)
        )
    }
    assert_read_once(
        shards,
        lambda root: refresh_works_table(
            spark, root, table, schema=works_schema("member")
        ),
    )


@pytest.mark.parametrize(
    ("source_format", "dialect"),
    [("jsonl", CsvDialect()), ("csv", CsvDialect(skip_leading_rows=3))],
    ids=["jsonl", "csv with headings"],
)
def test_text_loads_read_input_once(
    spark, table, assert_read_once, source_format, dialect
):
    lines = [
        (
            json.dumps({"member": 1, "unused": text})
            if source_format == "jsonl"
            else f"1,{text}"
        )
        for text in PADDING
    ]
    options = LoadOptions(source_format, ignore_unknown_values=True, csv=dialect)
    files = dict.fromkeys(["a.gz", "b"], lines)
    schema = from_ddl("member bigint")
    assert_read_once(
        files, lambda root: load_table_from_glob(spark, root, table, schema, options)
    )
