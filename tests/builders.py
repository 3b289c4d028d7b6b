"""Test data builders. All names, identifiers and corrupt texts used in the tests are synthetic."""

import gzip
import json
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from colophon.schemas import from_ddl

INDEX_LINES_SCHEMA = (
    "line_id bigint, updated_date date, file_name string, line_text string"
)
SHARDS_SCHEMA = "file_path string, file_text string"
UPDATES_SCHEMA = "update_id bigint, doi string, member_id bigint, indexed_at timestamp, received_at timestamp, item_json string"


def make_df(spark: SparkSession, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    schema = to_arrow_schema(from_ddl(schema_ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nested structs as dictionaries."""
    table = df.select(*(columns or ["*"])).toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=_nulls_first_key
    )


def _nulls_first_key(row: tuple) -> list[tuple]:
    return [
        (value is not None, repr(value) if isinstance(value, (list, dict)) else value)
        for value in row
    ]


def evaluate_expression(
    spark: SparkSession, expression: Column | str, texts: list[str | None]
) -> list:
    """Evaluate an expression over the ``text`` column for each text, preserving input order."""
    column = F.expr(expression) if isinstance(expression, str) else expression
    indexed_df = make_df(
        spark, "position int, text string", list(enumerate(texts))
    ).repartition(1)
    return [
        value
        for _, value in collect_sorted_rows(
            indexed_df.select("position", column.alias("value"))
        )
    ]


def make_work_line(work_id: str | None = "W1", **fields: object) -> str:
    """Build a JSON line for an eligible index work."""
    source = {"source": {"id": "S1", "type": "journal"}}
    work = {
        "id": work_id,
        "type": "article",
        "publication_year": 2020,
        "primary_location": source,
    }
    return json.dumps(work | fields, ensure_ascii=False)


def make_shard_json(*items: object) -> str:
    return json.dumps({"items": items}, ensure_ascii=False)


def make_date_parts(*parts: object) -> dict:
    return {"date-parts": [list(parts)]}


def write_files(root: Path, files: dict[str, str | list[str]]) -> str:
    """Write strings or lists of lines to files under ``root``, compressing those whose names end in ``.gz``."""
    root.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        data = (
            content
            if isinstance(content, str)
            else "".join(f"{line}\n" for line in content)
        ).encode()
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(gzip.compress(data) if name.endswith(".gz") else data)
    return str(root)


def read_gzip_lines(directory: Path, pattern: str = "*.gz") -> list[str]:
    texts = (
        gzip.decompress(path.read_bytes()).decode() for path in directory.glob(pattern)
    )
    return sorted(line for text in texts for line in text.split("\n") if line)


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of every file under a directory."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }
