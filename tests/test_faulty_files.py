"""Test that every matching file is either fully loaded or reported. All files and corruption are synthetic."""

import gzip
import random
from contextlib import suppress
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import parquet

from colophon.errors import LoadFailed, TransientStorageError
from colophon.jobs.load import (
    LoadOptions,
    load_table_from_folders,
    load_table_from_glob,
    load_table_from_uri,
)
from colophon.operators.csv_records import CsvDialect
from colophon.schemas import from_ddl
from colophon.sources import deliveries, text_files
from colophon.sources.columnar_files import ColumnarScan
from colophon.sources.deliveries import SourceFormat, get_spark_format
from colophon.sources.file_faults import CorruptFileError
from colophon.sources.file_sets import FileSet
from colophon.sources.files import matches
from colophon.sources.footers import (
    read_avro_metadata,
    read_orc_footer,
    read_parquet_footer,
)
from colophon.sources.text_files import TextScan
from colophon.sources.workspace import materialize
from tests.builders import collect_sorted_rows, write_files

FLAT_SCHEMA = "title string, member bigint"
FOOTER_READERS = {
    "parquet": read_parquet_footer,
    "orc": read_orc_footer,
    "avro": read_avro_metadata,
}
NUM_ROWS = 30_000
# Write many row groups and stripes so that a file has valid rows before the corrupt section.
SMALL_BLOCK_OPTIONS = {"parquet.block.size": 100_000, "orc.stripe.row.count": 5_000}


@pytest.fixture(scope="module", params=FOOTER_READERS)
def columnar(request, spark, tmp_path_factory) -> tuple[str, bytes, bytes]:
    """Return the format name and the bytes of two valid files: one with ``NUM_ROWS`` rows and one with none."""
    contents = []
    for row_count in (NUM_ROWS, 0):
        output_dir = tmp_path_factory.mktemp("sound") / "rows"
        df = spark.range(row_count, numPartitions=1).selectExpr(
            "md5(string(id)) AS title", "id AS member"
        )
        df.write.format(get_spark_format(spark, SourceFormat(request.param))).options(
            **SMALL_BLOCK_OPTIONS
        ).save(str(output_dir))
        contents.append(next(output_dir.glob("part-*")).read_bytes())
    return request.param, *contents


def write_bytes(root: Path, files: dict[str, bytes]) -> None:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)


def collect_file_outcomes(manifest_df, root: Path, *columns: str) -> dict[str, tuple]:
    return {
        path.partition(f"{root}/")[2]: tuple(values)
        for path, *values in collect_sorted_rows(manifest_df, "file_path", *columns)
    }


def corrupt_bytes(content: bytes, fraction: float) -> bytes:
    start = len(content) * 2 // 3
    length = max(int(len(content) * fraction), 8)
    return content[:start] + b"\xff" * length + content[start + length :]


def test_corrupt_columnar_file_fails_file_folder_or_load_depending_on_loader(
    spark, table, tmp_path, configure, columnar
):
    configure("spark.sql.files.maxPartitionBytes", 300_000)
    source_format, valid_bytes, zero_row_bytes = columnar
    # For Avro, corrupt only a few bytes so that the block framing stays intact.
    corrupted = corrupt_bytes(valid_bytes, 0 if source_format == "avro" else 0.2)
    assert FOOTER_READERS[source_format](pa.BufferReader(corrupted)).rows == NUM_ROWS
    files = {
        "a/sound": valid_bytes,
        "a/no_rows": zero_row_bytes,
        "b/sound": valid_bytes,
        "b/body": corrupted,
        "c/cut": valid_bytes[:-20],
        "c/0": b"",
    }
    write_bytes(tmp_path, files)
    expected = {"b/body": ("damaged", 0), "c/cut": ("damaged", 0), "c/0": ("empty", 0)}
    expected |= {
        "a/sound": ("loaded", NUM_ROWS),
        "a/no_rows": ("loaded", 0),
        "b/sound": ("loaded", NUM_ROWS),
    }
    options = LoadOptions(
        source_format, "WRITE_TRUNCATE", manifest_table=f"{table}_files"
    )
    load_args = spark, f"file://{tmp_path}/*/*", table, from_ddl(FLAT_SCHEMA), options

    def read_manifest() -> dict[str, tuple]:
        return collect_file_outcomes(
            spark.table(options.manifest_table), tmp_path, "status", "loaded_rows"
        )

    assert (load_table_from_glob(*load_args).output_rows, read_manifest()) == (
        2 * NUM_ROWS,
        expected,
    )
    expected["b/sound"] = "withheld", 0
    assert (load_table_from_folders(*load_args).output_rows, read_manifest()) == (
        NUM_ROWS,
        expected,
    )
    with pytest.raises(LoadFailed, match=r"3 of 6 files.*b/body \(damaged file\)"):
        load_table_from_uri(*load_args)
    assert read_manifest() == expected | dict.fromkeys(
        ["a/sound", "a/no_rows"], ("withheld", 0)
    )
    assert spark.table(table).filter("title = md5(string(member))").count() == NUM_ROWS


@pytest.mark.parametrize("source_format", FOOTER_READERS)
def test_single_byte_corruption_never_aborts_load_or_partially_loads_file(
    spark, table, tmp_path, source_format
):
    df = spark.range(300, numPartitions=1).selectExpr(
        "'title ' || hash(id) % 9 AS title", "hash(id) % 17L AS member"
    )
    if source_format == "parquet":
        # Write with PyArrow because, unlike Spark, it adds no checksums.
        (tmp_path / "sound").mkdir()
        parquet.write_table(df.toArrow(), tmp_path / "sound/part-0", store_schema=False)
    else:
        df.write.format(get_spark_format(spark, SourceFormat(source_format))).save(
            f"{tmp_path}/sound"
        )
    valid_bytes = next(tmp_path.glob("sound/part-*")).read_bytes()
    rng = random.Random(2)
    offsets = rng.sample(range(len(valid_bytes)), 100)
    corrupt_files = {
        str(i): valid_bytes[:i]
        + bytes([valid_bytes[i] ^ rng.randrange(1, 256)])
        + valid_bytes[i + 1 :]
        for i in offsets
    }
    write_bytes(tmp_path / "in", corrupt_files | {"sound": valid_bytes})

    result = load_table_from_glob(
        spark,
        f"{tmp_path}/in",
        table,
        from_ddl(FLAT_SCHEMA),
        LoadOptions(source_format),
    )
    outcomes = collect_file_outcomes(result.manifest, tmp_path, "status", "loaded_rows")
    assert len(outcomes) == 101 and outcomes["in/sound"] == ("loaded", 300)
    assert (
        {("damaged", 0)}
        < set(outcomes.values())
        <= {("loaded", 300), ("damaged", 0), ("unconvertible", 0)}
    )
    assert sum(row_count for _, row_count in outcomes.values()) == result.output_rows


def test_footer_readers_detect_truncated_files(columnar):
    source_format, valid_bytes, _ = columnar
    readable_count = 0
    for size in (
        *range(400),
        *random.Random(0).sample(range(len(valid_bytes)), 300),
        *range(len(valid_bytes) - 300, len(valid_bytes)),
    ):
        with suppress(CorruptFileError):
            assert (
                FOOTER_READERS[source_format](pa.BufferReader(valid_bytes[:size])).rows
                == 0
            )
            readable_count += 1
    # A header-only Avro file is valid.
    assert readable_count == (source_format == "avro")


def test_missing_rows_from_valid_file_raise_transient_storage_error(
    spark, tmp_path, columnar
):
    source_format, valid_bytes, _ = columnar
    write_bytes(tmp_path, {"sound": valid_bytes})
    spark_format = get_spark_format(spark, SourceFormat(source_format))
    scan = ColumnarScan(
        FileSet(spark, [str(tmp_path)]), spark_format, FOOTER_READERS[source_format]
    )
    with pytest.raises(TransientStorageError):
        scan.settle(scan.parts[0].filter("raw.member < 100"), f"{tmp_path}_staging")


def test_unsupported_column_type_fails_only_its_file(spark, table, tmp_path):
    parquet.write_table(pa.table({"member": [7]}), tmp_path / "plain")
    parquet.write_table(
        pa.table({"member": pa.array([7], pa.time64("ns"))}), tmp_path / "odd"
    )
    result = load_table_from_glob(
        spark, f"{tmp_path}/*", table, from_ddl(FLAT_SCHEMA), LoadOptions("parquet")
    )
    assert collect_file_outcomes(result.manifest, tmp_path, "status") == {
        "plain": ("loaded",),
        "odd": ("unconvertible",),
    }


@pytest.mark.parametrize("source_format", FOOTER_READERS)
def test_valid_column_types_are_not_reported_as_corrupt(
    spark, table, tmp_path, source_format
):
    values = [
        "TIMESTAMP '1999-01-01 01:02:03'",
        "TIMESTAMP_NTZ '1999-01-01'",
        "DATE '1999-01-01'",
        "1.5",
        "X'FF'",
    ]
    values += [
        "map('a', array(struct(1Y)))",
        "INTERVAL 1 DAY",
        *["parse_json('[1]')"] * (source_format == "parquet"),
    ]
    column_exprs = (f"{value} AS c{i}" for i, value in enumerate(values))
    df = spark.range(1).selectExpr(
        "id AS member", "1 AS file_path", "2 AS raw", *column_exprs
    )
    df.write.format(get_spark_format(spark, SourceFormat(source_format))).save(
        f"{tmp_path}/in"
    )
    options = LoadOptions(source_format, ignore_unknown_values=True)
    assert (
        load_table_from_uri(
            spark, f"file://{tmp_path}/in", table, from_ddl(FLAT_SCHEMA), options
        ).output_rows
        == 1
    )


def test_spark_schema_read_failure_does_not_affect_other_files(
    spark, table, tmp_path, monkeypatch
):
    for name in "abcde":
        parquet.write_table(pa.table({"title": [name]}), tmp_path / name)
    # Stub the reader with a valid footer to simulate PyArrow accepting a file that Spark rejects.
    valid_footer = read_parquet_footer(pa.BufferReader((tmp_path / "b").read_bytes()))
    monkeypatch.setitem(
        deliveries._FOOTER_READERS, SourceFormat.PARQUET, lambda _: valid_footer
    )
    write_bytes(tmp_path, {"a": b"no footer"})
    load_table_from_glob(
        spark, f"{tmp_path}/*", table, from_ddl(FLAT_SCHEMA), LoadOptions("parquet")
    )
    assert collect_sorted_rows(spark.table(table), "title") == [
        (name,) for name in "bcde"
    ]


def test_detects_corruption_in_ignored_column(spark, table, tmp_path):
    parquet.write_table(
        pa.table({"extra": ["x"], "title": ["a"], "member": ["7"]}),
        path := tmp_path / "a",
    )
    path.write_bytes(b"PAR1" + b"\xff" * 8 + path.read_bytes()[12:])
    options = LoadOptions("parquet", ignore_unknown_values=True)
    result = load_table_from_glob(
        spark, str(path), table, from_ddl(FLAT_SCHEMA), options
    )
    assert collect_sorted_rows(result.manifest, "status") == [("damaged",)]


def test_loads_from_hadoop_only_filesystem(spark, table, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.deliveries.link./in", tmp_path.as_uri()
    )
    parquet.write_table(pa.table({"member": [7]}), tmp_path / "a.parquet")
    write_bytes(
        tmp_path,
        {
            "b.parquet": b"PAR1",
            "c.parquet": b"",
            "a.csv.gz": gzip.compress(b",7"),
            "c.csv": b"",
        },
    )
    write_bytes(tmp_path, {"b.csv.gz": gzip.compress(b",7")[:-1]})
    for source_format in ("parquet", "csv"):
        pattern = f"viewfs://deliveries/in/*.{source_format}*"
        options = LoadOptions(source_format, "WRITE_APPEND")
        result = load_table_from_glob(
            spark, pattern, table, from_ddl(FLAT_SCHEMA), options
        )
        assert [row[1] for row in collect_sorted_rows(result.manifest)] == [
            "loaded",
            "damaged",
            "empty",
        ]
    assert collect_sorted_rows(spark.table(table), "member") == [(7,), (7,)]


def test_gzip_and_uncompressed_files_yield_same_lines(
    spark, tmp_path, monkeypatch, configure
):
    monkeypatch.setattr(text_files, "BATCH_BYTES", 1_001)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    rng, files = random.Random(1), {}
    for i, size in enumerate([0, 1, 2, 3, 5, 8, 50, 50, 50, 5_000, 60_000, 60_000]):
        content = (
            "\N{BOM}" * (i % 2)
            + "a"
            + "".join(rng.choices('"",,a😀\x85\x0b\n\r', k=size))
        ).encode()
        # Two gzip members that can split a multibyte character. Stored (level 0) members contain many raw line delimiters.
        members = (
            gzip.compress(chunk, i % 3) for chunk in (content[:size], content[size:])
        )
        files |= {f"{i}.txt": content, f"{i}.txt.gz": b"".join(members)}
    write_bytes(tmp_path, files)
    lines = collect_sorted_rows(TextScan(FileSet(spark, [str(tmp_path)])).lines)
    gzip_lines = [
        (path.removesuffix(".gz"), *rest)
        for path, *rest in lines
        if path.endswith(".gz")
    ]
    assert gzip_lines == [line for line in lines if line[0].endswith(".txt")]
    assert len(gzip_lines) > 20_000 and not any(line[-1] for line in gzip_lines)


def test_error_at_end_of_text_file_rejects_entire_file(
    spark, tmp_path, monkeypatch, configure
):
    monkeypatch.setattr(text_files, "BATCH_BYTES", 1_000)
    configure("spark.sql.files.maxPartitionBytes", 9_000)
    valid_bytes = "line ü \N{REPLACEMENT CHARACTER}\rstill the same\n".encode() * 700
    invalid_utf8 = {
        "latin": b"M\xfcller",
        "surrogate": b"\xed\xa0\x80",
        "overlong": b"\xc0\xaf",
        "halved": b"\xf0\x9f",
    }
    non_utf8_files = {
        name: valid_bytes + b"\n" + sequence + b"\n" + valid_bytes + sequence
        for name, sequence in invalid_utf8.items()
    }
    non_utf8_files |= {
        f"{name}.gz": gzip.compress(content) for name, content in non_utf8_files.items()
    }
    valid_gzip = gzip.compress(valid_bytes, 0)
    corrupt_files = {
        "cut.gz": valid_gzip[:-1],
        "flipped.gz": corrupt_bytes(valid_gzip, 0),
        "junk.gz": valid_gzip + b"junk",
        "plain.gz": valid_bytes,
    }
    write_bytes(
        tmp_path,
        non_utf8_files
        | corrupt_files
        | {"sound": valid_bytes, "sound.gz": valid_gzip, "zero": b"", "_zero.gz": b""},
    )

    scan = TextScan(FileSet(spark, [str(tmp_path)]))
    line_counts_df = scan.settle(materialize(scan.lines)).groupBy("file_path").count()
    assert collect_file_outcomes(line_counts_df, tmp_path, "count") == {
        "sound": (1_400,),
        "sound.gz": (1_400,),
    }
    assert collect_file_outcomes(
        scan.refused, tmp_path, "reason", "first_bad_line"
    ) == {
        **dict.fromkeys(non_utf8_files, ("text is not UTF-8", 702)),
        **dict.fromkeys(corrupt_files, ("damaged file", None)),
        **dict.fromkeys(["zero", "_zero.gz"], ("empty file", None)),
    }


@pytest.mark.parametrize("multiline", [False, True])
def test_invalid_utf8_in_skipped_header_rejects_csv_file(
    spark, table, tmp_path, multiline
):
    write_bytes(
        tmp_path,
        {
            "latin.csv": b"M\xfcller\na,1\n",
            "sound.csv": "Müller\nü,2\n".encode(),
            "short.csv": b"x",
        },
    )
    options = LoadOptions(
        "csv", csv=CsvDialect(allow_quoted_newlines=multiline, skip_leading_rows=1)
    )
    result = load_table_from_glob(
        spark, f"{tmp_path}/*.csv", table, from_ddl(FLAT_SCHEMA), options
    )
    assert collect_sorted_rows(spark.table(table)) == [("ü", 2)]
    assert collect_file_outcomes(
        result.manifest, tmp_path, "status", "loaded_rows", "first_bad_line"
    ) == {
        "latin.csv": ("not_utf8", 0, 1),
        "short.csv": ("loaded", 0, None),
        "sound.csv": ("loaded", 1, None),
    }


def test_decompressed_batch_size_is_bounded_regardless_of_compression_ratio():
    shards = {
        "file_path": [f"{i}.gz" for i in range(40)],
        "content": [gzip.compress(b" " * 300_000)] * 40,
    }
    batches = list(text_files._decompress_files([pa.record_batch(shards)]))
    assert (
        sum(map(len, batches)) == 40
        and max(batch.nbytes for batch in batches) <= text_files.BATCH_BYTES
    )


def test_glob_matches_files_in_folders_with_special_characters(spark, tmp_path):
    write_files(
        tmp_path,
        dict.fromkeys(
            ["10:30/a.csv", "10:30/b.tmp", "[x]/c.csv", "d.csv", "e/f/g.csv"], "x"
        ),
    )
    cases = {
        "*/*.csv": ["10:30/a.csv", "[x]/c.csv"],
        r"\[x\]/?.{csv,tmp}": ["[x]/c.csv"],
        "{e/f,missing}/g.csv": ["e/f/g.csv"],
        "*/b.tmp": ["10:30/b.tmp"],
        "d.csv/*": [],
    }
    for pattern, expected_paths in cases.items():
        assert matches(spark, f"{tmp_path}/{pattern}") == [
            f"file:{tmp_path}/{path}" for path in expected_paths
        ]
