import csv
import gzip
import io
import json
import random
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest

from colophon.errors import FormatUnavailable, LoadFailed, TableNotEmpty
from colophon.functions.conversions import from_text_sql
from colophon.jobs.load import (
    LoadOptions,
    load_table_from_folders,
    load_table_from_glob,
    load_table_from_uri,
    read_valid_records,
)
from colophon.operators import csv_records, joins
from colophon.operators.csv_records import CsvDialect
from colophon.schemas import BigNumericText, from_ddl, parse_schema_json
from colophon.sources import deliveries, text_files
from colophon.sources.deliveries import SourceFormat, get_spark_format
from colophon.sources.tables import get_table_description
from tests.builders import (
    evaluate_expression,
    make_df,
    collect_sorted_rows,
    write_files,
)

NESTED_SCHEMA = "title string COMMENT 'As printed.', member bigint, author array<struct<name: string, since: date>>"
FLAT_SCHEMA = "title string, member bigint"


@pytest.fixture
def load(spark, table, tmp_path):
    """Provide a function that loads test files and returns the table rows and failure reasons by file name."""

    def run_load(
        files: dict, schema_spec: str | list[dict], source_format: str, **options
    ):
        root = write_files(tmp_path / "in", files)
        options = LoadOptions(source_format, **options)
        schema = (
            from_ddl(schema_spec)
            if isinstance(schema_spec, str)
            else parse_schema_json(json.dumps(schema_spec))
        )
        result = load_table_from_glob(spark, f"{root}/*", table, schema, options)
        failures = collect_sorted_rows(result.failed_files, "file_path", "reason")
        return collect_sorted_rows(spark.table(table)), {
            path.rsplit("/", 1)[1]: reason for path, reason in failures
        }

    return run_load


def test_jsonl_load_applies_schema_names_order_and_types(spark, table, load):
    files = {
        "a.jsonl": [
            '{"member": "7", "title": 1.50, "author": [null, {"since": "2020-01-31"}]}',
            " \t",
            "",
        ],
        "b.jsonl.gz": ['{"author": [], "title": "größer"}', "{}", "{}"],
    }
    rows, failures = load(files, NESTED_SCHEMA, "jsonl", description="Deliveries")
    assert rows == [
        (None, None, None),
        (None, None, None),
        ("1.50", 7, [None, {"name": None, "since": date(2020, 1, 31)}]),
        ("größer", None, []),
    ]
    assert (failures, get_table_description(spark, table)) == ({}, "Deliveries")
    assert spark.catalog.listColumns(table)[0].description == "As printed."


# Synthetic invalid records mapped to their expected failure reasons.
JSON_ERROR_CASES = {
    '{"title": "cut off': "malformed JSON record",
    '{"title": "a"} {"title": "b"}': "malformed JSON record",
    '[{"title": "a"}]': "malformed JSON record",
    '{"member": 12.0}': "unconvertible value at member",
    '{"member": ""}': "unconvertible value at member",
    '{"title": ["a"]}': "unconvertible value at title",
    '{"author": {"name": "a"}}': "unconvertible value at author",
    '{"author": ["a"]}': "unconvertible value at author",
    '{"author": [{"since": "2021-02-30"}]}': "unconvertible value at author.since",
    '{"Title": "a"}': "undeclared field Title",
    '{"author": [{"name": "a", "role": null}]}': "undeclared field author.role",
}


@pytest.mark.parametrize("ignore_unknown_values", [False, True])
def test_invalid_json_record_fails_only_its_file(load, ignore_unknown_values):
    files = {
        f"{i}.jsonl": ['{"title": "[sound]"}', line]
        for i, line in enumerate(JSON_ERROR_CASES)
    }
    rows, failures = load(
        files | {"good.jsonl": ["{}"]},
        NESTED_SCHEMA,
        "jsonl",
        ignore_unknown_values=ignore_unknown_values,
    )
    assert failures == {
        name: reason
        for name, reason in zip(files, JSON_ERROR_CASES.values())
        if not (ignore_unknown_values and reason.startswith("undeclared"))
    }
    assert len(rows) == 1 + 2 * (len(files) - len(failures))


def test_failed_files_are_excluded_above_broadcast_threshold(load, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    rows, failures = load(
        {"a.csv": ["a,1"], "b.csv": ["b,2", "b,x"]}, FLAT_SCHEMA, "csv"
    )
    assert (rows, list(failures)) == ([("a", 1)], ["b.csv"])


def test_write_disposition_applies_once_per_load(load):
    files = {"a.csv": ["a,1"], "b.csv": ["b,2"]}
    for _ in range(2):
        assert load(files, FLAT_SCHEMA, "csv", disposition="WRITE_TRUNCATE")[0] == [
            ("a", 1),
            ("b", 2),
        ]
    with pytest.raises(TableNotEmpty):
        load(files, FLAT_SCHEMA, "csv")
    invalid_files = dict.fromkeys(files, ["x,y"])
    assert load(invalid_files, FLAT_SCHEMA, "csv", disposition="WRITE_TRUNCATE")[0] == [
        ("a", 1),
        ("b", 2),
    ]


def test_csv_quoting(load):
    quoted_cases = {
        '"a, ""b"""': 'a, "b"',
        '"c:\\"': "c:\\",
        '"a"b"': 'ab"',
        '""': None,
    }
    cases = quoted_cases | {text: text for text in ('say "hi', ' "x" ')}
    rows, failures = load(
        {"a.csv": ["", *(f'{cell},"{n}"' for n, cell in enumerate(cases))]},
        FLAT_SCHEMA,
        "csv",
    )
    assert ({member: title for title, member in rows}, failures) == (
        dict(enumerate(cases.values())),
        {},
    )


def test_invalid_csv_records_report_failure_reasons(load):
    # Synthetic invalid records.
    error_cases = {
        'a,"1': "unclosed quote",
        '"a"",1': "unclosed quote",
        "a,1,": "record has 3 cells instead of 2",
        " ": "record has 1 cells instead of 2",
        "a, 1": "unconvertible value at member",
    }
    files = {f"{i}.csv": ["sound,1", line] for i, line in enumerate(error_cases)}
    assert load(files, FLAT_SCHEMA, "csv") == (
        [],
        dict(zip(files, error_cases.values())),
    )


def test_csv_with_quoting_disabled_and_extra_columns(load):
    options = {"csv": CsvDialect("|", ""), "ignore_unknown_values": True}
    rows, failures = load(
        {"a.csv": ['"a|1|extra'], "b.csv": ["short"]}, FLAT_SCHEMA, "csv", **options
    )
    assert (rows, list(failures)) == ([('"a', 1)], ["b.csv"])


def test_skips_leading_rows_per_file_regardless_of_partitioning(
    load, configure, monkeypatch
):
    stored_results = []
    original_materialize = csv_records.materialize_with
    monkeypatch.setattr(
        csv_records,
        "materialize_with",
        lambda *args: stored_results.append(original_materialize(*args))
        or stored_results[-1],
    )
    configure("spark.sql.files.maxPartitionBytes", 64)
    header_lines = ['an "odd heading, ' * 10, "", "title,member"]
    files = {
        "a.csv": [*header_lines, *(f"a,{n}" for n in range(40))],
        "b.csv.gz": [*header_lines, "b,1"],
        "short.csv": ["x"],
    }
    rows, failures = load(
        files, FLAT_SCHEMA, "csv", csv=CsvDialect(skip_leading_rows=3)
    )
    assert (rows, failures) == ([*(("a", n) for n in range(40)), ("b", 1)], {})
    assert sum(count for _, count in stored_results) <= len(header_lines)


@pytest.mark.parametrize("lines_per_chunk", [1, 7])
def test_preserves_quoted_newlines_across_partitions_and_chunks(
    load, configure, monkeypatch, lines_per_chunk
):
    configure("spark.sql.files.maxPartitionBytes", 500)
    original_join_lines = csv_records.join_quoted_lines
    monkeypatch.setattr(
        csv_records,
        "join_quoted_lines",
        lambda *args, **_: original_join_lines(*args, lines_per_chunk),
    )
    rng = random.Random(lines_per_chunk)
    records = [
        (n, *("".join(rng.choices("ab;'\"\n\n \\", k=rng.randint(1, 6))) for _ in "12"))
        for n in range(300)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";", quotechar="'", lineterminator="\n\n").writerows(
        records
    )
    files = {
        "a.csv": buffer.getvalue() + "300;it's;it's\n",
        "open.csv": ["1;a;b", "2;a;'never closed", "3;a;b"],
    }
    dialect = CsvDialect(";", "'", allow_quoted_newlines=True)
    rows, failures = load(files, "n bigint, a string, b string", "csv", csv=dialect)
    assert (rows, failures) == (
        [*records, (300, "it's", "it's")],
        {"open.csv": "unclosed quote"},
    )


@pytest.mark.parametrize(
    "source_format", [SourceFormat.PARQUET, SourceFormat.ORC, SourceFormat.AVRO]
)
def test_columnar_fields_match_by_name_and_invalid_record_fails_its_folder(
    spark, table, tmp_path, source_format
):
    source_schema = "author array<struct<role: string, name: string>>, member string"
    files = [
        ("good", ([{"role": "r", "name": "a"}, None], "7")),
        ("bad", ([], "8")),
        ("bad", (None, "n/a")),
    ]
    for folder, row in files:
        writer = (
            make_df(spark, source_schema, [row])
            .coalesce(1)
            .write.format(get_spark_format(spark, source_format))
        )
        writer.mode("append").save(str(tmp_path / folder))

    strict_result = load_table_from_folders(
        spark,
        f"{tmp_path}/*",
        table,
        from_ddl(NESTED_SCHEMA),
        LoadOptions(source_format),
    )
    assert strict_result.output_rows == 0
    assert (
        collect_sorted_rows(strict_result.failed_files, "reason")
        == [("undeclared field author.role",)] * 3
    )
    options = LoadOptions(source_format, ignore_unknown_values=True)
    lenient_result = load_table_from_folders(
        spark, f"{tmp_path}/*", table, from_ddl(NESTED_SCHEMA), options
    )
    assert collect_sorted_rows(lenient_result.failed_files, "reason") == [
        ("unconvertible value at member",)
    ]
    assert collect_sorted_rows(spark.table(table)) == [
        (None, 7, [{"name": "a", "since": None}, None])
    ]


@pytest.mark.parametrize(
    "source_format", [SourceFormat.PARQUET, SourceFormat.ORC, SourceFormat.AVRO]
)
def test_loads_columnar_files_with_different_schemas(
    spark, table, tmp_path, source_format
):
    for column_expr in ("'a' AS title", "7L AS member"):
        writer = (
            spark.range(1, numPartitions=1)
            .selectExpr(column_expr)
            .write.format(get_spark_format(spark, source_format))
        )
        writer.mode("append").save(str(tmp_path))
    load_table_from_glob(
        spark,
        f"{tmp_path}/part-*",
        table,
        from_ddl(FLAT_SCHEMA),
        LoadOptions(source_format),
    )
    assert collect_sorted_rows(spark.table(table)) == [(None, 7), ("a", None)]


@pytest.mark.parametrize(
    "source_format", [SourceFormat.PARQUET, SourceFormat.ORC, SourceFormat.AVRO]
)
@pytest.mark.parametrize("odd_folder", ["a", "z"])
def test_columnar_schema_is_validated_per_folder(
    spark, table, tmp_path, source_format, odd_folder
):
    exprs_by_folder = {
        "m": ["'7' AS member"],
        "n": ["8L AS member"],
        odd_folder: ["9L AS member", "1 AS extra"],
    }
    for folder, column_exprs in exprs_by_folder.items():
        writer = (
            spark.range(1, numPartitions=1)
            .selectExpr(*column_exprs)
            .write.format(get_spark_format(spark, source_format))
        )
        writer.save(str(tmp_path / folder))
    write_files(tmp_path, {"o/part-0": "made-up junk"})
    result = load_table_from_folders(
        spark, f"{tmp_path}/*", table, from_ddl(FLAT_SCHEMA), LoadOptions(source_format)
    )
    assert collect_sorted_rows(spark.table(table), "member") == [(7,), (8,)]
    assert collect_sorted_rows(result.failed_files, "reason") == [
        ("damaged file",),
        ("undeclared field extra",),
    ]


@pytest.mark.parametrize("batch_bytes", [1 << 10, 1 << 20], ids=["streamed", "whole"])
def test_truncated_gzip_file_does_not_fail_other_files(
    spark, table, load, tmp_path, monkeypatch, batch_bytes
):
    monkeypatch.setattr(text_files, "BATCH_BYTES", batch_bytes)
    # Simulate downloads truncated after many complete lines.
    truncated_gzip = gzip.compress(
        "".join(f'{{"member": {i}}}\n' for i in range(9_000)).encode()
    )[:-500]
    write_files(tmp_path / "in", {"_SUCCESS": "{", ".hidden": "{"})
    for name in ("cut 1.jsonl.gz", "_cut.jsonl.gz"):
        (tmp_path / "in" / name).write_bytes(truncated_gzip)
    rows, failures = load(
        {"a.jsonl.gz": ['{"title": "a"}'], "_b.jsonl": ['{"title": "b"}']},
        FLAT_SCHEMA,
        "jsonl",
    )
    assert rows == [("a", None), ("b", None)]
    assert failures == dict.fromkeys(
        ["cut%201.jsonl.gz", "_cut.jsonl.gz"], "damaged file"
    )
    with pytest.raises(LoadFailed, match="2 of 4 files"):
        load_table_from_uri(
            spark,
            f"file://{tmp_path}/in/*",
            f"{table}_whole",
            from_ddl(FLAT_SCHEMA),
            LoadOptions("jsonl"),
        )


def test_read_valid_records_drops_and_reports_invalid_records(spark, table, tmp_path):
    root = write_files(tmp_path, {"a.csv": ["a,1", "b,x", "c,y"]})
    valid_df = read_valid_records(
        spark, root, table, from_ddl(FLAT_SCHEMA), LoadOptions("csv")
    )
    assert collect_sorted_rows(valid_df, "record.title") == [("a",)]
    assert collect_sorted_rows(spark.table(table), "reason", "faulty_records") == [
        ("unconvertible value at member", 2)
    ]


def test_validates_nested_required_timestamp_decimal_and_bytes_fields(load):
    field_types = {
        "at": "TIMESTAMP",
        "clock": "DATETIME",
        "amount": "NUMERIC",
        "blob": "BYTES",
    }
    required_field = {"name": "id", "type": "STRING", "mode": "REQUIRED"}
    fields = [
        required_field,
        *(
            {"name": name, "type": field_type}
            for name, field_type in field_types.items()
        ),
    ]
    schema = [
        required_field,
        {"name": "parts", "type": "RECORD", "mode": "REPEATED", "fields": fields},
    ]
    valid_parts = [
        {
            "id": "",
            "at": "2025-02-01T05:30:00.000001+05:30",
            "amount": "-0.0000000005",
            "blob": "/wA=",
        },
        {
            "id": "",
            "at": "2025-02-01 00:00:00",
            "clock": "2024-09-29T02:30:00.5",
            "amount": 1e3,
            "blob": "",
        },
        None,
    ]
    # Synthetic invalid values.
    invalid_values = {
        "id": None,
        "at": "2025-02-30 00:00:00",
        "clock": "2025-02-01T00:00:00Z",
        "amount": "1e29",
        "blob": "a",
    }
    files = {
        name: [json.dumps({"id": "x", "parts": [{"id": "y", name: value}]})]
        for name, value in invalid_values.items()
    }
    rows, failures = load(
        files
        | {"absent": ["{}"], "good": [json.dumps({"id": "", "parts": valid_parts})]},
        schema,
        "jsonl",
    )

    midnight = datetime(2025, 2, 1, tzinfo=UTC)
    assert [
        part and list(part.values())[1:] for _, parts in rows for part in parts
    ] == [
        [midnight.replace(microsecond=1), None, Decimal("-0.000000001"), b"\xff\x00"],
        [midnight, datetime(2024, 9, 29, 2, 30, 0, 500_000), Decimal(1_000), b""],
        None,
    ]
    assert failures == {
        "absent": "missing required value at id",
        "id": "missing required value at parts.id",
        **{name: f"unconvertible value at parts.{name}" for name in field_types},
    }


LOSSLESS_FIELDS = [
    {"name": name, "type": field_type}
    for name, field_type in {"any": "JSON", "at": "TIME", "sum": "BIGNUMERIC"}.items()
]


def test_validates_nested_json_time_and_bignumeric_fields(load):
    schema = [
        {
            "name": "parts",
            "type": "RECORD",
            "mode": "REPEATED",
            "fields": LOSSLESS_FIELDS,
        }
    ]
    schema += [{"name": "tags", "type": "JSON", "mode": "REPEATED"}]
    raw_json = '{"a":[1.50,"1.50",1e999,123456789012345678901234567890123456789012],"b":{"c":null}}'
    parts = f'{{"any": {raw_json}, "at": "23:59:59.000001", "sum": -{"9" * 38}.5}}, {{"any": null, "at": "00:00:00"}}, null'
    # Synthetic invalid values.
    invalid_values = [
        ("at", "24:00:00"),
        ("at", "12:60:00"),
        ("at", "12:00:00.1234567"),
        ("sum", "n/a"),
        ("sum", "1e38"),
    ]
    files = {
        f"{name}{n}": [json.dumps({"parts": [{name: value}]})]
        for n, (name, value) in enumerate(invalid_values)
    }
    rows, failures = load(
        files | {"good": [f'{{"parts": [{parts}], "tags": ["7", 7, [], null]}}']},
        schema,
        "jsonl",
    )

    expected_first_part = {
        "any": raw_json,
        "at": "23:59:59.000001",
        "sum": f"-{'9' * 38}.5{'0' * 37}",
    }
    assert rows == [
        (
            [
                expected_first_part,
                {"any": None, "at": "00:00:00.000000", "sum": None},
                None,
            ],
            ['"7"', "7", "[]", None],
        )
    ]
    assert failures == {
        name: f"unconvertible value at parts.{name[:-1]}" for name in files
    }


def test_loads_json_time_and_bignumeric_from_csv_and_parquet(
    spark, table, load, tmp_path
):
    files = {
        "good.csv": ['"[1, 2]",01:02:03.5,1e-1', "null,,"],
        "bad.csv": ["{,01:02:03,1"],
    }
    expected = ["01:02:03.500000", f"0.1{'0' * 37}"]
    assert load(files, LOSSLESS_FIELDS, "csv") == (
        [(None, None, None), ("[1, 2]", *expected)],
        {"bad.csv": "unconvertible value at any"},
    )
    spark.sql(
        "SELECT array(1, 2) AS any, '01:02:03.5' AS at, 0.1 AS sum"
    ).write.parquet(f"{tmp_path}/columns")
    schema = parse_schema_json(json.dumps(LOSSLESS_FIELDS))
    options = LoadOptions("parquet", "WRITE_TRUNCATE")
    load_table_from_glob(spark, f"{tmp_path}/columns", table, schema, options)
    assert collect_sorted_rows(spark.table(table)) == [("[1,2]", *expected)]


def test_bignumeric_rounding_matches_python_decimal(spark):
    rng = random.Random(8)

    def generate_digits() -> str:
        return "".join(
            rng.choices(
                rng.choice(["9", "0", "09", "0123456789"]),
                k=rng.choice([1, 2, 37, 38, 39, 45]),
            )
        )

    def round_with_decimal(text: str) -> str | None:
        value = Decimal(text).quantize(
            Decimal("1e-38"), ROUND_HALF_UP, Context(prec=500)
        )
        return (
            None
            if value.copy_abs() >= 10**38
            else f"{value if value else value.copy_abs():f}"
        )

    exponents = ["", "", "e0", "E+3", "e-40", "e40", "e-200"]
    texts = [
        f"{rng.choice(['', '-', '+'])}{generate_digits()}.{generate_digits()}{rng.choice(exponents)}"
        for _ in range(3_000)
    ]
    texts += ["0", "-0", ".5", "5.", "12", "5e-39", "-4e-39"]
    assert evaluate_expression(
        spark, from_text_sql("text", BigNumericText()), texts
    ) == list(map(round_with_decimal, texts))


def test_missing_avro_provider_error_names_required_package(load, monkeypatch):
    monkeypatch.setattr(deliveries, "AVRO_PROVIDERS", ("no.such.Provider",))
    with pytest.raises(FormatUnavailable, match="spark-avro"):
        load({"a.avro": ""}, FLAT_SCHEMA, "avro")


def test_uri_load_is_atomic(spark, table, tmp_path):
    write_files(
        tmp_path,
        {"good/a.csv": ["a,1"], "good/b.csv.gz": ["b,2"], "bad/c.csv": ["c,x"]},
    )
    schema = from_ddl(FLAT_SCHEMA)
    options = LoadOptions("csv", "WRITE_TRUNCATE")
    with pytest.raises(
        LoadFailed, match=r"c\.csv \(unconvertible value at member\)"
    ) as exc_info:
        load_table_from_uri(spark, f"file://{tmp_path}/*/*", table, schema, options)
    assert (exc_info.value.input_files, spark.catalog.tableExists(table)) == (3, False)

    result = load_table_from_uri(
        spark, f"file://{tmp_path}/good/*", table, schema, options
    )
    assert (result.input_files, result.output_rows) == (2, 2)
    with pytest.raises(LoadFailed):
        load_table_from_uri(spark, f"file://{tmp_path}/*/*", table, schema, options)
    assert collect_sorted_rows(spark.table(table)) == [("a", 1), ("b", 2)]


@pytest.mark.parametrize(
    "uri", ["/no/scheme/*", "pigeon://loft/*", "https://files.example/*"]
)
def test_rejects_unsupported_uri_schemes(spark, table, uri):
    with pytest.raises(ValueError, match="scheme"):
        load_table_from_uri(
            spark, uri, table, from_ddl(FLAT_SCHEMA), LoadOptions("csv")
        )


def test_raises_when_no_files_match(load):
    with pytest.raises(FileNotFoundError):
        load({}, FLAT_SCHEMA, "csv")


@pytest.mark.parametrize(
    "make",
    [
        lambda: LoadOptions("xml"),
        lambda: LoadOptions("csv", "WRITE_SOMETIMES"),
        lambda: CsvDialect(delimiter="||"),
        lambda: CsvDialect(delimiter='"'),
        lambda: CsvDialect(skip_leading_rows=-1),
    ],
)
def test_rejects_invalid_options(make):
    with pytest.raises(ValueError):
        make()
