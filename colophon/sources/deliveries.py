"""Read delivered files in any supported format as typed records with their validation errors."""

from enum import StrEnum
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from colophon.errors import FormatUnavailable
from colophon.functions.expressions import quote_literal
from colophon.operators.conform import (
    check_required,
    cast_sql,
    schema_mismatch_sql,
    undeclared_fields,
)
from colophon.operators.csv_records import CsvDialect, parse_csv_records
from colophon.operators.json_records import parse_json_records
from colophon.schemas import type_to_sql
from colophon.sources.columnar_files import ColumnarScan
from colophon.sources.file_sets import FileSet
from colophon.sources.footers import (
    read_avro_metadata,
    read_orc_footer,
    read_parquet_footer,
)
from colophon.sources.text_files import TextScan
from colophon.sources.workspace import stage_as_parquet

# The short name requires the spark-avro module. Spark 4 ships the class itself with Spark SQL.
AVRO_PROVIDERS = ("avro", "org.apache.spark.sql.avro.AvroFileFormat")


class SourceFormat(StrEnum):
    """Supported input file formats."""

    JSONL = "jsonl"
    CSV = "csv"
    PARQUET = "parquet"
    ORC = "orc"
    AVRO = "avro"


_FOOTER_READERS = {
    SourceFormat.PARQUET: read_parquet_footer,
    SourceFormat.ORC: read_orc_footer,
    SourceFormat.AVRO: read_avro_metadata,
}


def get_spark_format(spark: SparkSession, source_format: SourceFormat) -> str:
    """Return the name of the Spark data source used to read this format."""
    if source_format in (SourceFormat.JSONL, SourceFormat.CSV):
        return "text"
    if source_format != SourceFormat.AVRO:
        return str(source_format)
    for provider in AVRO_PROVIDERS:
        try:
            spark.read.format(provider).schema("probe string").load([])
        except (PySparkException, Py4JJavaError):
            continue
        return provider
    raise FormatUnavailable(
        "This Spark cannot read Avro; add the org.apache.spark:spark-avro package"
    )


def read_records(
    file_set: FileSet,
    staging_dir: str,
    schema: StructType,
    source_format: SourceFormat,
    ignore_unknown_values: bool,
    csv: CsvDialect = CsvDialect(),
) -> tuple[DataFrame, DataFrame]:
    """Read the files once into the new directory ``staging_dir`` and return the records and the rejected files.

    Each record has a ``file_path``, a typed ``record`` and a nullable ``fault``. Text files ending in ``.gz`` are
    decompressed, and each columnar file is validated using its own schema. Empty, corrupt or non-UTF-8 files
    produce no records and are reported with their ``file_path``, ``reason`` and ``first_bad_line``.
    """
    if source_format in _FOOTER_READERS:
        columnar_scan = ColumnarScan(
            file_set,
            get_spark_format(file_set.spark, source_format),
            _FOOTER_READERS[source_format],
        )
        if part_dfs := [
            _conform_columnar_records(df, schema, ignore_unknown_values)
            for df in columnar_scan.parts
        ]:
            records_df = columnar_scan.settle(
                reduce(DataFrame.union, part_dfs), staging_dir
            )
        else:
            records_df = file_set.spark.createDataFrame(
                [], f"file_path string, record {type_to_sql(schema)}, fault string"
            )
        return records_df, columnar_scan.refused.withColumn(
            "first_bad_line", F.lit(None).cast("long")
        )

    text_scan = TextScan(file_set)

    def stage_rows(rows: DataFrame) -> DataFrame:
        return text_scan.settle(stage_as_parquet(rows, staging_dir))

    if source_format == SourceFormat.CSV:
        records_df = parse_csv_records(
            text_scan.lines, schema, csv, ignore_unknown_values, stage_rows
        )
    else:
        lines_df = text_scan.lines.drop("line_no")
        records_df = stage_rows(
            parse_json_records(
                lines_df,
                schema,
                ignore_unknown_values,
                keep=["file_path", "file_fault"],
            )
        )
    return records_df, text_scan.refused


def _conform_columnar_records(
    rows: DataFrame, schema: StructType, ignore_unknown_values: bool
) -> DataFrame:
    source_schema = rows.schema["raw"].dataType
    unknown_fields = (
        [] if ignore_unknown_values else undeclared_fields(source_schema, schema)
    )
    if unknown_fields:
        error_expr = quote_literal(f"undeclared field {unknown_fields[0]}")
    else:
        error_expr = f"concat('unconvertible value at ', {schema_mismatch_sql(source_schema, schema, 'raw.')})"
    records_df = rows.selectExpr(
        "file_path",
        f"{cast_sql('raw', source_schema, schema)} AS record",
        f"{error_expr} AS fault",
    )
    return check_required(records_df, schema)
