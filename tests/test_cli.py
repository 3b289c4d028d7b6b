import json
import pickle

import pytest

from colophon.cli import main
from colophon.models.linear import LinearModel
from colophon.models.store import save_model
from tests.builders import (
    read_gzip_lines,
    make_shard_json,
    collect_sorted_rows,
    make_work_line,
    write_files,
)

ZERO_WEIGHT_MODEL = LinearModel(0.0, (0.0,) * 10)


@pytest.fixture
def root(spark, tmp_path) -> str:
    files = {
        "snapshots/2024/12/1.json.gz": make_shard_json({"DOI": "10.1/old"}),
        "snapshots/2025/01/1.json.gz": make_shard_json({"DOI": "10.1/new"}),
        "dump/updated_date=2024-07-30/a.jsonl.gz": [make_work_line()],
        "schema.json": json.dumps(
            [{"name": "doi", "type": "STRING"}, {"name": "member", "type": "INTEGER"}]
        ),
        "in/a.csv": ["doi;member", "10.1/a;1"],
        "in/b.csv": ["doi;member", "10.1/b;x"],
    }
    return write_files(tmp_path, files)


def test_registry_commands(spark, root, table, tmp_path):
    main(
        [
            "normalize",
            f"{root}/snapshots",
            f"{root}/out",
            "--snapshot",
            "2024/12",
            "--strict",
        ]
    )
    assert read_gzip_lines(tmp_path / "out") == ['{"doi":"10.1/old"}']
    main(
        ["refresh-works", f"{root}/snapshots", table, "--schema", f"{root}/schema.json"]
    )
    assert collect_sorted_rows(spark.table(table)) == [("10.1/new", None)]
    with pytest.raises(SystemExit, match="2023/01 has not landed"):
        main(["refresh-works", f"{root}/snapshots", table, "--snapshot", "2023/01"])


def test_classification_commands_accept_all_model_sources(spark, root, table, tmp_path):
    save_model(spark, ZERO_WEIGHT_MODEL, f"{root}/model")
    (tmp_path / "model.pkl").write_bytes(pickle.dumps(ZERO_WEIGHT_MODEL))

    main(["classify", f"{root}/dump", f"{root}/out", "--baseline", "--resumable"])
    main(
        [
            "reclassify",
            f"{root}/dump",
            f"{root}/out",
            "2024-07-01",
            "2024-07-31",
            "--model",
            f"{root}/model",
        ]
    )
    assert [
        json.loads(line)["proba"]
        for line in read_gzip_lines(tmp_path / "out", "updated_date=*/*.gz")
    ] == [0.5]
    main(
        [
            "refresh-document-types",
            f"{root}/dump",
            table,
            "--pickled-estimator",
            f"{root}/model.pkl",
        ]
    )
    assert collect_sorted_rows(spark.table(table)) == [("W1", None, True, 0.5)]


@pytest.mark.parametrize("kind", ["logistic", "forest"])
def test_classify_command_accepts_trained_model(spark, tmp_path, capsys, kind):
    research_fields = {
        "cited_by_count": 50,
        "authorships": [{}] * 5,
        "license": "open",
        "title": "A long study",
    }
    lines = [
        make_work_line(f"W{i}", **(research_fields if i % 2 else {})) for i in range(60)
    ]
    dump = write_files(tmp_path / "dump", {"updated_date=2024-07-30/a.jsonl.gz": lines})
    label_exprs = (
        "id AS label_id",
        "'W' || id AS work_id",
        "id % 2 = 1 AS is_research",
        "now() AS labeled_at",
    )
    spark.range(40).selectExpr(*label_exprs).write.parquet(f"{tmp_path}/labels")

    main(
        [
            "train",
            dump,
            f"{tmp_path}/labels",
            f"{tmp_path}/model",
            "--kind",
            kind,
            "--last-training-year",
            "2022",
        ]
    )
    assert capsys.readouterr().out == "Accuracy on train works: 1.000\n"
    main(["classify", dump, f"{tmp_path}/out", "--model", f"{tmp_path}/model"])
    labels = map(json.loads, read_gzip_lines(tmp_path / "out", "updated_date=*/*.gz"))
    assert {label["work_id"]: label["is_research"] for label in labels} == {
        f"W{i}": i % 2 == 1 for i in range(60)
    }


def test_per_file_abstract_and_release_commands(spark, table, tmp_path, capsys):
    dump = write_files(
        tmp_path / "dump",
        {"batch/a.jsonl.gz": [make_work_line(abstract_inverted_index={"Moss": [0]})]},
    )
    main(["classify", dump, f"{tmp_path}/out", "--baseline", "--per-file"])
    assert len(read_gzip_lines(tmp_path / "out", "batch/a.jsonl.gzl.gz")) == 1
    for _ in range(2):
        main(["refresh-abstracts", dump, table])
    main(["release", table])
    assert capsys.readouterr().out.startswith("Released 1 earlier")
    assert collect_sorted_rows(spark.table(table), "work_id", "abstract_text") == [
        ("W1", "Moss")
    ]


def test_load_and_drop_commands(spark, root, table):
    options = [
        "--schema",
        f"{root}/schema.json",
        "--format",
        "csv",
        "--delimiter",
        ";",
        "--skip-leading-rows",
        "1",
    ]
    with pytest.raises(SystemExit, match="1 of 2 files failed"):
        main(
            [
                "load",
                f"{root}/in/*.csv",
                table,
                *options,
                "--manifest-table",
                f"{table}_files",
            ]
        )
    assert collect_sorted_rows(spark.table(table)) == [("10.1/a", 1)]
    assert collect_sorted_rows(
        spark.table(f"{table}_files"), "status", "loaded_rows"
    ) == [("loaded", 1), ("unconvertible", 0)]
    main(["drop", table])
    assert not spark.catalog.tableExists(table)
