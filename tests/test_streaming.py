"""Test that streaming jobs produce correct results despite out-of-order input and mid-batch failures.

All records, including the corrupt ones, are synthetic.
"""

import gzip
from datetime import UTC, date, datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from colophon.models.linear import BASELINE_MODEL
from colophon.schemas import from_ddl, works_schema
from colophon.sources.tables import quarantine_table_name
from colophon.streaming import ingest, monitors, sources
from colophon.streaming.sinks import BatchTable, KeyedTable
from tests.builders import (
    INDEX_LINES_SCHEMA,
    SHARDS_SCHEMA,
    UPDATES_SCHEMA,
    make_df,
    make_shard_json,
    collect_sorted_rows,
    make_work_line,
    write_files,
)

MONTH_END = datetime(2025, 2, 28, 23, 0, tzinfo=UTC)


@pytest.fixture
def feed(spark, table, tmp_path, monkeypatch, configure):
    """Run a streaming job over micro-batches, failing the second after its first write and then retrying it."""
    configure("spark.sql.shuffle.partitions", 2)
    original_append = BatchTable.append

    def append_then_fail(*args, **kwargs):
        original_append(*args, **kwargs)
        raise InterruptedError("made-up stop")

    def run_batches(job, schema: str, *batches: list[tuple]):
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()

        def process_available_input():
            stream = spark.readStream.schema(schema).parquet(str(input_dir))
            writer = job(stream, table=table, checkpoint=str(tmp_path / "checkpoint"))
            writer.trigger(availableNow=True).start().awaitTermination()

        for batch_index, rows in enumerate(batches):
            make_df(spark, schema, rows).coalesce(1).write.mode("append").parquet(
                str(input_dir)
            )
            if batch_index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="made-up stop"
                ):
                    patch.setattr(BatchTable, "append", append_then_fail)
                    process_available_input()
            process_available_input()
        return spark.table(table)

    return run_batches


def timestamp_at(minutes: float) -> datetime:
    return MONTH_END + timedelta(minutes=minutes)


def update(
    update_id: int,
    minutes: float,
    doi: str | None = "a",
    member: int | None = 1,
    lag_hours: float = 0,
) -> tuple:
    return (
        update_id,
        doi,
        member,
        timestamp_at(minutes),
        timestamp_at(minutes + 60 * lag_hours),
        f'{{"title": ["v{update_id}"]}}',
    )


def test_shards_are_appended_by_snapshot(spark, table, feed):
    works = feed(
        partial(ingest.normalize_shards, schema=works_schema("doi", "member")),
        SHARDS_SCHEMA,
        [
            ("2025/01/1.json", make_shard_json({"DOI": "a"}, {"DOI": "a"})),
            ("incoming/2.json", make_shard_json({"DOI": "x"})),
        ],
        [
            ("2024/12/3.json", make_shard_json({"member": "n/a"}, {"DOI": "b"})),
            ("2025/01/4.json", '{"items": ['),
        ],
    )
    assert collect_sorted_rows(works, "snapshot", "item_no", "doi") == [
        ("2024/12", 2, "b"),
        ("2025/01", 1, "a"),
        ("2025/01", 2, "a"),
    ]
    reasons = collect_sorted_rows(spark.table(quarantine_table_name(table)), "reason")
    assert reasons == [("malformed",), ("unconvertible value at member",)]


def test_load_deliveries_quarantines_only_invalid_lines(spark, table, feed):
    loaded = feed(
        partial(ingest.load_deliveries, schema=from_ddl("member bigint")),
        "line_id bigint, file_path string, line_text string",
        [(1, "a", '{"member": "1", "extra": 2}'), (2, "a", " ")],
        [(3, "a", '{"member": "x"}'), (4, "a", '{"member": 1}')],
    )
    assert collect_sorted_rows(loaded, "line_id", "member") == [(1, 1), (4, 1)]
    assert collect_sorted_rows(
        spark.table(quarantine_table_name(table)), "file_path", "reason", "line_text"
    ) == [("a", "unconvertible value at member", '{"member": "x"}')]


def test_upsert_ignores_stale_and_duplicate_updates(spark, table, feed):
    works = feed(
        partial(
            ingest.upsert_works, schema=works_schema("doi", "title"), compact_after=1
        ),
        UPDATES_SCHEMA,
        [update(1, 0, "A"), update(2, 0, "b"), update(3, 0, "c")],
        [update(4, 0, "a"), update(5, -1, "b"), update(1, 0, "A"), update(6, 9, "")],
    )
    assert collect_sorted_rows(works, "doi", "title") == [
        ("a", "v4"),
        ("b", "v2"),
        ("c", "v3"),
    ]
    assert collect_sorted_rows(
        spark.table(quarantine_table_name(table)), "update_id", "reason"
    ) == [(6, "no DOI")]


def test_stale_version_does_not_restore_deleted_work(spark, table, feed):
    def make_index_row(line_id: int, day: int, text: str) -> tuple:
        return line_id, date(2024, 7, day), "a.jsonl.gz", text

    labels = feed(
        partial(ingest.classify_works, model=BASELINE_MODEL, compact_after=1),
        INDEX_LINES_SCHEMA,
        [
            make_index_row(1, 2, make_work_line("gone")),
            make_index_row(2, 2, make_work_line("stays")),
        ],
        [
            make_index_row(3, 3, make_work_line("gone", type="letter")),
            make_index_row(4, 2, make_work_line("stays")),
            make_index_row(5, 3, "{"),
        ],
        [
            make_index_row(6, 1, make_work_line("gone")),
            make_index_row(7, 1, make_work_line("stays", type="letter")),
            make_index_row(8, 4, make_work_line(None)),
        ],
    )
    assert collect_sorted_rows(labels, "work_id", "line_id") == [("stays", 4)]
    assert collect_sorted_rows(
        spark.table(quarantine_table_name(table)), "line_text"
    ) == [("{",)]


@pytest.mark.parametrize("disorder", [None, "30 days"])
def test_daily_counts_deduplicate_updates(feed, disorder):
    counts = feed(
        partial(monitors.count_daily_updates, disorder=disorder),
        UPDATES_SCHEMA,
        [update(1, 0, lag_hours=48), update(2, 61, member=None)],
        [
            update(1, 0, lag_hours=48),
            update(3, 59, lag_hours=48.0001),
            update(4, 60, member=None, lag_hours=1),
        ],
    )
    assert collect_sorted_rows(counts.drop("month", "batch_id")) == [
        (date(2025, 2, 28), 1, 2, 1, 48 * 3600),
        (date(2025, 3, 1), None, 2, 0, 3600),
    ]


def test_update_between_two_bursts_merges_them_across_months(feed):
    bursts = feed(
        monitors.detect_bursts,
        UPDATES_SCHEMA,
        [
            update(1, 10),
            update(2, 30, "b"),
            update(3, 90, "A"),
            update(4, 120.01, None),
        ],
        [
            update(5, 60, ""),
            update(2, 30, "b"),
            update(6, 100, lag_hours=49),
            update(7, 100, member=None),
        ],
        [update(8, 140), update(9, 140, member=2)],
    )
    assert collect_sorted_rows(bursts.drop("month", "batch_id")) == [
        (1, timestamp_at(10), timestamp_at(90), 4, 2),
        (1, timestamp_at(120.01), timestamp_at(140), 2, 1),
        (2, timestamp_at(140), timestamp_at(140), 1, 1),
    ]


def test_each_update_is_tagged_once(spark, feed):
    labels = make_df(
        spark,
        "doi string, work_id string, is_research boolean, proba double",
        [("a", "W1", True, 0.9)],
    )
    tagged = feed(
        partial(monitors.tag_updates, labels=labels),
        UPDATES_SCHEMA,
        [update(1, 0, "A"), update(1, 0, "A")],
        [update(1, 0, "A"), update(2, 0, ""), update(3, 0, None)],
    )
    assert collect_sorted_rows(tagged, "update_id", "doi", "work_id") == [
        (1, "a", "W1"),
        (2, "", None),
        (3, None, None),
    ]


def test_upsert_preserves_existing_files_until_compaction(spark, table):
    initial_df = spark.range(40).selectExpr("id", "0 AS version")
    keyed_table = KeyedTable(
        spark, table, initial_df.schema, "id", ["version"], compact_after=2
    )
    keyed_table.upsert(initial_df, batch_id=0)
    initial_files = set(spark.table(f"{table}_log").inputFiles())
    keyed_table.upsert(spark.range(1).selectExpr("id", "1 AS version"), batch_id=1)
    assert (
        initial_files < set(spark.table(f"{table}_log").inputFiles())
        and spark.table(f"{table}_log").count() == 41
    )

    keyed_table.upsert(spark.range(1).selectExpr("id", "2 AS version"), batch_id=2)
    assert collect_sorted_rows(
        spark.table(f"{table}_log").groupBy("batch_id").count()
    ) == [(2, 40)]
    keyed_table.upsert(spark.range(1).selectExpr("id", "2 AS version"), batch_id=2)
    assert collect_sorted_rows(spark.table(table)) == [
        (0, 2),
        *((key, 0) for key in range(1, 40)),
    ]


def test_late_update_recomputes_bursts_only_for_its_publisher(feed, monkeypatch):
    member_ids_per_call = []
    original_deposit_bursts = monitors.deposit_bursts

    def spy_deposit_bursts(deposits):
        member_ids_per_call.append(collect_sorted_rows(deposits, "member_id"))
        return original_deposit_bursts(deposits)

    monkeypatch.setattr(monitors, "deposit_bursts", spy_deposit_bursts)
    bursts = feed(
        monitors.detect_bursts,
        UPDATES_SCHEMA,
        [update(1, 10), update(2, 20, member=2)],
        [update(3, 0)],
    )
    assert member_ids_per_call[-1] == [(1,), (1,)]
    assert collect_sorted_rows(bursts, "member_id", "updates") == [(1, 2), (2, 1)]


def test_burst_detection_compacts_log_and_skips_old_weeks(
    spark, table, feed, monkeypatch
):
    captured_logs = []
    original_deposits_to_revisit = monitors._deposits_to_revisit

    def spy_deposits_to_revisit(log, *args):
        # After the first call, fail on any read of a row from February's last week.
        guarded_log = log.withColumn(
            "micros", F.expr("IF(week < '2025-03-01', raise_error('old week'), micros)")
        )
        captured_logs.append(log)
        return original_deposits_to_revisit(
            guarded_log if len(captured_logs) > 1 else log, *args
        )

    monkeypatch.setattr(monitors, "_deposits_to_revisit", spy_deposits_to_revisit)
    later_batches = ([update(update_id, 30_000 + update_id)] for update_id in (2, 3, 4))
    bursts = feed(
        partial(monitors.detect_bursts, compact_after=2),
        UPDATES_SCHEMA,
        [update(1, 0)],
        *later_batches,
    )
    assert collect_sorted_rows(bursts, "updates") == [(1,), (3,)]
    assert collect_sorted_rows(
        spark.table(f"{table}_log").groupBy("batch_id").count()
    ) == [(0, 1), (3, 3)]


def test_streams_ingest_from_landing_directories(spark, table, tmp_path):
    snapshots_dir = write_files(
        tmp_path / "snapshots",
        {f"2025/01/{doi}.json.gz": make_shard_json({"DOI": doi}) for doi in "ab"},
    )
    versions = [make_work_line(doi=f"10.1/{number}") for number in range(50)]
    dump_dir = write_files(
        tmp_path / "dump",
        {"updated_date=2024-07-01/a.jsonl.gz": versions, "20240702/a.gz": versions},
    )
    truncated_gzip = gzip.compress(
        "".join(
            f"{make_work_line(f'W{number}')}\n" for number in range(20_000)
        ).encode()
    )[:-9]
    for path in ("snapshots/2025/01/cut.json.gz", "dump/20240702/cut.gz"):
        (tmp_path / path).write_bytes(truncated_gzip)
    shards = sources.read_shard_stream(spark, snapshots_dir, 2)
    lines = sources.read_index_stream(spark, dump_dir, 2)
    for writer in (
        ingest.normalize_shards(
            shards, f"{table}_works", f"{tmp_path}/works", works_schema("doi")
        ),
        ingest.classify_works(lines, table, f"{tmp_path}/labels", BASELINE_MODEL),
    ):
        writer.trigger(availableNow=True).start().awaitTermination()
    assert collect_sorted_rows(spark.table(f"{table}_works"), "snapshot", "doi") == [
        ("2025/01", "a"),
        ("2025/01", "b"),
    ]
    assert collect_sorted_rows(
        spark.table(table), "work_id", "updated_date", "doi"
    ) == [("W1", date(2024, 7, 2), "10.1/49")]
    for table_name in (table, f"{table}_works"):
        assert collect_sorted_rows(
            spark.table(quarantine_table_name(table_name)), "reason"
        ) == [("damaged file",)]


def test_index_stream_reads_arbitrarily_named_subdirectories_once(spark, tmp_path):
    dump_dir = tmp_path / "dump [1]"
    output_dir = str(tmp_path / "lines")

    def write_and_ingest(subdirs):
        for subdir in subdirs:
            (dump_dir / subdir).mkdir(parents=True)
            (dump_dir / subdir / "part.gz").write_bytes(
                gzip.compress(f"{subdir}\n".encode())
            )
            (dump_dir / subdir / "_unfinished.gz").write_bytes(b"")
        (dump_dir / "leftover.jsonl").write_text("in no folder\n")
        writer = sources.read_index_stream(spark, str(dump_dir)).writeStream.trigger(
            availableNow=True
        )
        writer.start(
            output_dir, checkpointLocation=str(tmp_path / "checkpoint")
        ).awaitTermination()
        return collect_sorted_rows(
            spark.read.parquet(output_dir), "folder", "line_text"
        )

    initial_dirs = ["2024-01-01T10:30", "updated_date=2024-01-02", "a*b"]
    new_dirs = ["_finished", "_x,{y}[z]", "12:00"]
    assert write_and_ingest(initial_dirs) == sorted(zip(initial_dirs, initial_dirs))
    assert write_and_ingest(new_dirs) == sorted(
        zip(initial_dirs + new_dirs, initial_dirs + new_dirs)
    )
