import gzip
import json
import math
from datetime import date

import pytest

from colophon.errors import RejectedInput
from colophon.jobs import classification as jobs
from colophon.jobs.classification import ClassifyOptions
from colophon.models.linear import BASELINE_MODEL, LinearModel
from colophon.operators.classify import build_model_inputs
from colophon.operators.features import FEATURES
from colophon.operators.index_works import get_current_works
from colophon.sources.folders import read_index_dump
from colophon.sources.tables import quarantine_table_name, get_table_description
from tests.builders import (
    INDEX_LINES_SCHEMA,
    get_file_mtimes,
    make_df,
    read_gzip_lines,
    collect_sorted_rows,
    make_work_line,
    write_files,
)

DAYS = [date(2024, 7, day) for day in (1, 2, 3)]
FOLDERS = [f"updated_date={day}" for day in DAYS]
ZERO_WEIGHT_MODEL = LinearModel(0.0, (0.0,) * 10)


@pytest.fixture
def dump(tmp_path) -> str:
    # The truncated line is synthetic.
    return write_files(
        tmp_path / "dump",
        {
            "leftover.jsonl.gz": [make_work_line("root")],
            f"updated_date={DAYS[0]}/a.jsonl.gz": [
                make_work_line("Wä"),
                "",
                "[1]",
                make_work_line("cut")[:-9],
            ],
            f"updated_date={DAYS[1]}/b.jsonl.gz": [
                make_work_line("W2", doi="https://doi.org/10.1/b", is_paratext=True)
            ]
            * 2,
            f"updated_date={DAYS[2]}/c.jsonl.gz": [
                make_work_line("old", publication_year=2013)
            ],
        },
    )


@pytest.fixture
def output(tmp_path):
    return tmp_path / "labels"


def test_extracts_features_from_complete_and_minimal_works(spark):
    complete_line = make_work_line(
        authorships=[None, {}, {}],
        license="open",
        cited_by_count=4,
        referenced_works=["W2", "W2", None, "W3", "W4"],
        grants=[None],
        biblio={"first_page": 10, "last_page": "15"},
        abstract_inverted_index={"word": [0]},
        title="one\xa0two",
        institutions_distinct_count=7,
        open_access={"is_oa": True},
    )
    minimal_line = make_work_line(
        license="", grants=[], biblio=None, open_access=None, abstract_inverted_index={}
    )
    lines_df = make_df(
        spark,
        INDEX_LINES_SCHEMA,
        [
            (1, DAYS[0], "a", complete_line),
            (2, DAYS[0], "a", minimal_line.replace("{}", "{ }")),
        ],
    )
    assert collect_sorted_rows(build_model_inputs(lines_df), *FEATURES) == [
        (0, 0, 0, 0, 0, 1, 0, 0, 0, 0),
        (3, 1, 4, 5, 1, 6, 1, 2, 7, 1),
    ]


def test_output_partitions_match_input_partitions(spark, dump, output):
    write_files(output, {"updated_date=2020-01-01/part-00000.json.gz": ["{}"]})
    jobs.classify_snapshot(spark, dump, str(output), BASELINE_MODEL)

    assert sorted(path.name[-10:] for path in output.glob("updated_date=*")) == [
        str(day) for day in DAYS
    ]
    (line,) = read_gzip_lines(output / f"updated_date={DAYS[0]}")
    assert line.startswith('{"work_id":"Wä","doi":null,"is_research":false,"proba":')
    assert json.loads(line)["proba"] == pytest.approx(1 / (1 + math.exp(2.005 - 0.02)))
    labels = collect_sorted_rows(
        jobs.read_classifications(spark, str(output)).drop("folder")
    )
    assert labels[1:] == [(DAYS[1], "W2", "10.1/b", False, 0, None)] * 2
    assert collect_sorted_rows(jobs.read_quarantine(spark, str(output))) == [
        (
            FOLDERS[0],
            DAYS[0],
            "a.jsonl.gz",
            make_work_line("cut")[:-9],
            "malformed line",
            None,
        )
    ]


def test_reads_subfolders_and_files_with_special_names(spark, tmp_path, output, table):
    folder_names = [
        "2024-01-01",
        "batch 20240102",
        "_20240103",
        ".x",
        "a,b [1] 100%",
        "{ü}\\*",
        "2024-01-01T10:30",
    ]
    folder_names += ["_finished", "_quarantine"]
    file_names = ("a.gz", "_b.gz", "more/_c/d.jsonl", "10:30 %3A+.gz")
    files = {
        f"{folder}/{file}": [make_work_line(folder)]
        for folder in folder_names
        for file in file_names
    }
    dump = write_files(
        tmp_path / "dump",
        files | {"nothing eligible/a.gz": ["{}"], "nothing eligible/_SUCCESS": "{"},
    )
    jobs.classify_snapshot(
        spark, dump, str(output), BASELINE_MODEL, ClassifyOptions(strict=True)
    )

    assert {path.name for path in output.iterdir()} == {
        *folder_names,
        "nothing eligible",
    }
    labels_df = jobs.read_classifications(spark, str(output))
    assert collect_sorted_rows(labels_df, "folder", "work_id") == sorted(
        [(folder, folder) for folder in folder_names] * len(file_names)
    )
    assert {
        day and day.day for (day,) in collect_sorted_rows(labels_df, "updated_date")
    } == {1, 2, 3, None}
    assert jobs.refresh_document_types_table(
        spark, dump, BASELINE_MODEL, table
    ).count() == len(files)


def test_corrupt_file_is_quarantined_and_failed_rerun_preserves_output(
    spark, tmp_path, dump, output
):
    class FailingModel:
        def predict_proba(self, features):
            raise RuntimeError("made-up model failure")

    # Simulate a download truncated after many complete lines.
    lines = "".join(f"{make_work_line(f'W{i}')}\n" for i in range(10, 5_000))
    (tmp_path / "dump" / FOLDERS[2] / "cut off.gz").write_bytes(
        gzip.compress(lines.encode())[:-500]
    )
    jobs.classify_snapshot(spark, dump, str(output), BASELINE_MODEL)
    assert jobs.read_classifications(spark, str(output)).count() == 3
    (quarantine_record,) = map(
        json.loads,
        read_gzip_lines(tmp_path / "labels.records/_quarantine" / FOLDERS[2]),
    )
    assert quarantine_record == {
        "file_name": "cut off.gz",
        "line_text": None,
        "reason": "damaged file",
        "first_bad_line": None,
    }

    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(Exception, match="made-up model failure"):
        jobs.classify_snapshot(spark, dump, str(output), FailingModel())
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_empty_and_non_utf8_files_are_quarantined_and_fail_strict_refresh(
    spark, tmp_path, table
):
    # Synthetic Latin-1 export whose first invalid UTF-8 byte is in a line ineligible for classification.
    latin1_bytes = (
        f"{make_work_line('latin')}\n\n{make_work_line(type='Müller')}\n".encode(
            "latin-1"
        )
    )
    invalid_files = {
        "zero.gz": b"",
        "latin.gz": gzip.compress(latin1_bytes),
        "latin.jsonl": latin1_bytes,
    }
    dump = write_files(
        tmp_path, {"batch/sound.gz": [make_work_line()], "batch/no lines.gz": []}
    )
    for name, content in invalid_files.items():
        (tmp_path / "batch" / name).write_bytes(content)

    jobs.refresh_document_types_table(spark, dump, ZERO_WEIGHT_MODEL, table)
    assert collect_sorted_rows(
        spark.table(quarantine_table_name(table)),
        "file_name",
        "reason",
        "first_bad_line",
    ) == [
        ("latin.gz", "text is not UTF-8", 3),
        ("latin.jsonl", "text is not UTF-8", 3),
        ("zero.gz", "empty file", None),
    ]
    write_files(tmp_path, {"batch/latin.gz": [], "batch/latin.jsonl": [""]})
    with pytest.raises(RejectedInput, match="zero.gz, reason=empty file"):
        jobs.refresh_document_types_table(
            spark, dump, BASELINE_MODEL, table, options=ClassifyOptions(strict=True)
        )
    assert collect_sorted_rows(spark.table(table)) == [("W1", None, True, 0.5)]


def test_writes_one_label_file_per_input_file_in_line_order(
    spark, tmp_path, output, configure
):
    configure("spark.sql.files.maxPartitionBytes", 4_000)
    work_ids = [f"W{i * 37 % 100}" for i in range(100)]
    files = {
        "_finished/a.jsonl": list(map(make_work_line, work_ids)),
        "10:30/b.jsonl.gz": ["{}"],
        "10:30/c.gz": ["{"],
    }
    dump = write_files(tmp_path / "dump", files)
    (tmp_path / "dump/unfilled").mkdir()
    jobs.classify_files(spark, dump, str(output), ZERO_WEIGHT_MODEL)
    content_before = (output / "_finished/a.jsonll.gz").read_bytes()

    write_files(tmp_path / "dump", {"10:30/c.gz": [make_work_line(None)]})
    jobs.classify_files(
        spark, dump, str(output), ZERO_WEIGHT_MODEL, ClassifyOptions(strict=True)
    )
    output_paths = {str(path.relative_to(output)) for path in output.rglob("*")}
    assert output_paths == {
        "_finished",
        "10:30",
        "unfilled",
        *(f"{name}l.gz" for name in files),
    }
    assert gzip.decompress(
        (output / "_finished/a.jsonll.gz").read_bytes()
    ) == gzip.decompress(content_before)
    assert read_gzip_lines(output / "10:30") == [
        '{"work_id":null,"doi":null,"is_research":true,"proba":0.5}'
    ]
    assert collect_sorted_rows(
        jobs.read_label_files(spark, str(output)), "output_name", "row_no", "work_id"
    ) == [
        *(
            ("a.jsonll.gz", row_no, work_id)
            for row_no, work_id in enumerate(work_ids, 1)
        ),
        ("b.jsonl.gzl.gz", 0, None),
        ("c.gzl.gz", 1, None),
    ]


def test_deduplication_keeps_last_line_per_work_within_file(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 9_000)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    lines = [
        make_work_line(f"W{i}", title=str(version))
        for version in range(5)
        for i in range(30)
    ]
    dump = write_files(tmp_path, {f"{FOLDERS[0]}/a.jsonl": lines})
    assert (
        collect_sorted_rows(
            get_current_works(read_index_dump(spark, dump), ["title"]), "title"
        )
        == [("4",)] * 30
    )


def test_strict_mode_fails_before_writing(spark, dump, output):
    with pytest.raises(RejectedInput, match=r"a\.jsonl\.gz"):
        jobs.classify_snapshot(
            spark, dump, str(output), BASELINE_MODEL, ClassifyOptions(strict=True)
        )
    assert not output.exists()


def test_empty_dump_produces_empty_output_and_missing_dump_raises(
    spark, tmp_path, output
):
    jobs.classify_snapshot(
        spark, write_files(tmp_path / "dump", {}), str(output), BASELINE_MODEL
    )
    assert jobs.read_classifications(spark, str(output)).isEmpty()
    with pytest.raises(FileNotFoundError):
        jobs.classify_snapshot(
            spark, str(tmp_path / "mistyped"), str(output), BASELINE_MODEL
        )


def test_resume_after_interruption_skips_finished_folders(
    spark, dump, output, monkeypatch
):
    original_record_finished = jobs._record_finished

    def fail_on_second_folder(inputs, output_dir, folder_names, run):
        if folder_names == [FOLDERS[1]]:
            raise InterruptedError
        original_record_finished(inputs, output_dir, folder_names, run)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(jobs, "_record_finished", fail_on_second_folder)
        jobs.resume_classification(
            spark, dump, str(output), BASELINE_MODEL, folders_per_step=1
        )
    finished_mtimes = get_file_mtimes(output / f"updated_date={DAYS[0]}")

    assert (
        jobs.resume_classification(spark, dump, str(output), BASELINE_MODEL)
        == FOLDERS[1:]
    )
    assert get_file_mtimes(output / f"updated_date={DAYS[0]}") == finished_mtimes
    assert collect_sorted_rows(
        jobs.read_classifications(spark, str(output)), "work_id"
    ) == [("W2",), ("W2",), ("Wä",)]
    finished_folders_df = jobs.read_finished_folders(spark, str(output)).drop("folder")
    assert collect_sorted_rows(finished_folders_df) == [
        (DAYS[0], 1, 4),
        (DAYS[1], 2, 2),
        (DAYS[2], 2, 1),
    ]

    all_mtimes = get_file_mtimes(output.parent)
    assert jobs.resume_classification(spark, dump, str(output), BASELINE_MODEL) == []
    assert get_file_mtimes(output.parent) == all_mtimes


def test_reclassify_overwrites_only_date_range_even_if_result_is_empty(
    spark, tmp_path, dump, output
):
    jobs.classify_snapshot(
        spark, dump, str(output), BASELINE_MODEL, ClassifyOptions(model_name="old")
    )
    out_of_range_mtimes = get_file_mtimes(output / f"updated_date={DAYS[1]}")

    def reclassify() -> list[tuple]:
        options = ClassifyOptions(model_name="new")
        jobs.reclassify_folders(
            spark, dump, str(output), ZERO_WEIGHT_MODEL, date.min, DAYS[0], options
        )
        return collect_sorted_rows(
            jobs.read_classifications(spark, str(output)), "model_name", "proba"
        )

    assert reclassify() == reclassify() == [("new", 0.5), ("old", 0), ("old", 0)]
    write_files(
        tmp_path / "dump",
        {f"updated_date={DAYS[0]}/a.jsonl.gz": [make_work_line(type="letter")]},
    )
    assert reclassify() == [("old", 0), ("old", 0)]
    assert jobs.read_quarantine(spark, str(output)).isEmpty()
    assert get_file_mtimes(output / f"updated_date={DAYS[1]}") == out_of_range_mtimes


def test_refresh_overwrites_table_only_on_success(spark, dump, table):
    class FailingModel:
        def predict_proba(self, features):
            raise RuntimeError("made-up model failure")

    for model in (BASELINE_MODEL, ZERO_WEIGHT_MODEL):
        jobs.refresh_document_types_table(spark, dump, model, table)
    with pytest.raises(Exception, match="made-up model failure"):
        jobs.refresh_document_types_table(spark, dump, FailingModel(), table)
    assert collect_sorted_rows(spark.table(table)) == [
        *[("W2", "10.1/b", False, 0)] * 2,
        ("Wä", None, True, 0.5),
    ]
    assert get_table_description(spark, table) == "Document Type Classification"
    assert collect_sorted_rows(
        spark.table(quarantine_table_name(table)), "updated_date", "file_name"
    ) == [(DAYS[0], "a.jsonl.gz")]


def test_merge_upserts_and_deletes_idempotently(spark, table):
    def make_lines_df(day: date, texts: list[str]):
        return make_df(
            spark,
            INDEX_LINES_SCHEMA,
            [(day.day * 10 + i, day, "a", text) for i, text in enumerate(texts)],
        )

    jobs.merge_classifications(
        make_lines_df(
            DAYS[1], [make_work_line(work_id) for work_id in ("kept", "same", "gone")]
        ),
        ZERO_WEIGHT_MODEL,
        table,
    )
    updates_df = make_lines_df(
        DAYS[2],
        [
            make_work_line("same"),
            make_work_line("gone"),
            make_work_line("gone", type="letter"),
            make_work_line("new"),
        ],
    )
    stale_df = make_lines_df(DAYS[0], [make_work_line("kept", type=None)])
    for _ in range(2):
        merged_df = jobs.merge_classifications(
            updates_df.union(stale_df), ZERO_WEIGHT_MODEL, table
        )
        assert collect_sorted_rows(
            merged_df, "work_id", "updated_date", "merge_action"
        ) == [
            ("kept", DAYS[1], "kept"),
            ("new", DAYS[2], "inserted"),
            ("same", DAYS[2], "updated"),
        ]


def test_replaying_old_partition_does_not_reinsert_deleted_work(spark, table):
    january_row = (1, date(2024, 1, 1), "a", make_work_line())
    february_row = (2, date(2024, 2, 1), "a", make_work_line(type="letter"))
    batches = (
        make_df(spark, INDEX_LINES_SCHEMA, [row])
        for row in (january_row, february_row, january_row)
    )
    assert [
        jobs.merge_classifications(batch_df, ZERO_WEIGHT_MODEL, table).count()
        for batch_df in batches
    ] == [1, 0, 0]


def test_validation_quarantines_malformed_lines_in_date_partitions(spark, table):
    # Synthetic line containing two JSON values.
    concatenated_json = make_work_line() + ',{"__end_of_text__":true}'
    lines_df = make_df(
        spark,
        INDEX_LINES_SCHEMA,
        [(1, None, "root", "{"), (2, DAYS[0], "a", "{"), (3, DAYS[0], "a", " ")],
    )
    lines_df = lines_df.union(
        make_df(spark, INDEX_LINES_SCHEMA, [(4, DAYS[0], "a", concatenated_json)])
    )
    outcomes = collect_sorted_rows(
        jobs.validate_index_dump(lines_df, table), "outcome", "line_count"
    )
    assert outcomes == [("blank", 1), ("malformed", 2), ("root_file", 1)]
    assert collect_sorted_rows(spark.table(table)) == [
        (DAYS[0], "a", "{"),
        (DAYS[0], "a", concatenated_json),
    ]
