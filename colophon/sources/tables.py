"""Write and drop Parquet tables. Assumes a single writer per table at a time.

A table's data is stored in a managed backing table ``<table>__data_<id>``, so that the catalog owns all files,
and the table's own catalog entry points to that location. An overwrite populates a new backing table and swaps
the location. No data files are renamed, and the table name stays resolvable. The previous version is retained
so that in-flight queries can finish, and a later write drops it once it has expired.

The catalog updates location and description in separate steps. During the swap the description is cleared, so
it never describes the wrong data, and rollback state is stored in a table property. Only a schema change needs
a new catalog entry, which is staged as ``<table>__next`` and renamed right after the old entry is dropped. If
a run is killed during either operation, ``recover_table`` or the next write completes it or rolls it back.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from enum import StrEnum

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from colophon.errors import TableNotEmpty
from colophon.functions.expressions import quote_literal
from colophon.session import temporary_defaults

# The session config key and default for how many hours replaced versions are retained.
RETENTION_HOURS_KEY = "spark.colophon.keepReplacedHours"
_DEFAULT_RETENTION_HOURS = "6"

_DATA_SUFFIX = re.compile(r"__data_[0-9a-f]{12}")
_REPLACED_AT_PREFIX = "Replaced at "
_ROLLBACK_PROPERTY = "colophon.undo"
_OUTCOME_COLUMN = "load_outcome"


class WriteDisposition(StrEnum):
    """How a write handles existing rows in the target table."""

    WRITE_EMPTY = "WRITE_EMPTY"
    WRITE_APPEND = "WRITE_APPEND"
    WRITE_TRUNCATE = "WRITE_TRUNCATE"


def write_table(
    df: DataFrame,
    table: str,
    disposition: WriteDisposition | str = WriteDisposition.WRITE_EMPTY,
    description: str = "",
) -> int:
    """Write a DataFrame to a table, creating it if needed, and return the number of rows written.

    WRITE_EMPTY raises ``TableNotEmpty`` if the table has rows, WRITE_APPEND appends to them and
    WRITE_TRUNCATE overwrites the data, schema and description. A failed write leaves the table unchanged.
    """
    spark = df.sparkSession
    disposition = WriteDisposition(disposition)
    check_write_disposition(spark, table, disposition)
    observation = Observation()
    writer = df.observe(observation, F.count("*").alias("rows")).write.format("parquet")

    if (
        disposition is not WriteDisposition.WRITE_TRUNCATE
        and spark.catalog.tableExists(table)
    ):
        with _description_with_rollback(spark, table, description):
            writer.mode("append").saveAsTable(table)
    else:
        with _staged_data_table(spark, table, df.schema) as data_table:
            writer.insertInto(data_table)
            _swap_table_data(
                spark,
                table,
                _get_table_location(spark, data_table),
                spark.table(data_table).schema,
                description,
            )
    return observation.get["rows"]


def replace_table(df: DataFrame, table: str, description: str = "") -> DataFrame:
    """Overwrite a table with the DataFrame and return the table."""
    write_table(df, table, WriteDisposition.WRITE_TRUNCATE, description)
    return df.sparkSession.table(table)


def replace_and_quarantine(
    df: DataFrame,
    table: str,
    rejection_col: str,
    description: str = "",
    validate: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Overwrite a table and its quarantine table in a single pass over the input, and return the table.

    Rows with a null ``rejection_col`` struct are accepted; otherwise the struct's fields are quarantined.
    One write partitions the rows by outcome, and the table then points to the accepted partition. Before that,
    ``validate`` is called with the rejections and may raise, which leaves both tables unchanged.
    """
    spark = df.sparkSession
    labeled_df = df.withColumn(
        _OUTCOME_COLUMN,
        F.when(F.isnull(rejection_col), "accepted").otherwise("rejected"),
    )
    with _staged_data_table(
        spark, table, labeled_df.schema, _OUTCOME_COLUMN
    ) as data_table:
        # Concurrent output writers let each task skip sorting by the partition column.
        with temporary_defaults(spark, {"spark.sql.maxConcurrentOutputFileWriters": 4}):
            labeled_df.write.insertInto(data_table)
        rejected_df = (
            spark.table(data_table)
            .filter(F.col(_OUTCOME_COLUMN) == "rejected")
            .select(f"{rejection_col}.*")
        )
        if validate:
            validate(rejected_df)
        replace_table(rejected_df, quarantine_table_name(table))
        spark.sql(
            f"ALTER TABLE {data_table} ADD IF NOT EXISTS PARTITION ({_OUTCOME_COLUMN} = 'accepted')"
        )
        schema = spark.table(data_table).drop(_OUTCOME_COLUMN, rejection_col).schema
        _swap_table_data(
            spark,
            table,
            f"{_get_table_location(spark, data_table)}/{_OUTCOME_COLUMN}=accepted",
            schema,
            description,
        )
    return spark.table(table)


def check_write_disposition(
    spark: SparkSession, table: str, disposition: WriteDisposition
) -> None:
    """Raise ``TableNotEmpty`` if the disposition is WRITE_EMPTY and the table already has rows."""
    recover_table(spark, table)
    if disposition is WriteDisposition.WRITE_EMPTY and spark.catalog.tableExists(table):
        spark.catalog.refreshTable(table)
        if not spark.table(table).isEmpty():
            raise TableNotEmpty(
                f"Table {table} has rows; use WRITE_APPEND or WRITE_TRUNCATE"
            )


def get_table_description(spark: SparkSession, table: str) -> str | None:
    """Return the table's description, or None if it has none."""
    return spark.catalog.getTable(table).description or None


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop a table, if it exists, and all of its backing tables."""
    recover_table(spark, table)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    drop_expired_versions(spark, table, timedelta.min)


def drop_expired_versions(
    spark: SparkSession, table: str, retention: timedelta | None = None
) -> int:
    """Drop the versions that were replaced at least ``retention`` ago, and return the number dropped.

    Retention defaults to the session's ``RETENTION_HOURS_KEY`` setting. Backing tables orphaned by a failed
    write are dropped immediately.
    """
    database, _, name = table.rpartition(".")
    if database and not spark.catalog.databaseExists(database):
        return 0
    if retention is None:
        retention = timedelta(
            hours=float(spark.conf.get(RETENTION_HOURS_KEY, _DEFAULT_RETENTION_HOURS))
        )
    recover_table(spark, table)
    name, active_suffix, dropped_count = (
        name.strip("`"),
        _get_data_suffix(spark, table),
        0,
    )
    tables_df = spark.sql(
        f"SHOW TABLES {database and 'IN ' + database} LIKE {quote_literal(name + '__data_*')}"
    )
    for suffix in (row.tableName[len(name) :] for row in tables_df.collect()):
        if suffix == active_suffix or not _DATA_SUFFIX.fullmatch(suffix):
            continue
        description = get_table_description(
            spark, data_table := sibling_table_name(table, suffix)
        )
        if (
            not description
            or datetime.now(UTC)
            - datetime.fromisoformat(description.removeprefix(_REPLACED_AT_PREFIX))
            >= retention
        ):
            spark.sql(f"DROP TABLE {data_table}")
            dropped_count += 1
    return dropped_count


def ensure_view(
    spark: SparkSession, name: str, query: str, description: str = ""
) -> None:
    """Create a view if it does not exist. Fails if a table with the same name exists."""
    if (
        not spark.catalog.tableExists(name)
        or spark.catalog.getTable(name).tableType != "VIEW"
    ):
        spark.sql(f"CREATE VIEW {name} COMMENT {quote_literal(description)} AS {query}")


def sibling_table_name(table: str, suffix: str) -> str:
    """Append a suffix to a table name, preserving its database and backtick quoting."""
    return f"{table[:-1]}{suffix}`" if table.endswith("`") else f"{table}{suffix}"


def quarantine_table_name(table: str) -> str:
    """Return the name of the quarantine table that holds the input rejected from ``table``."""
    return sibling_table_name(table, "_quarantine")


def recover_table(spark: SparkSession, table: str) -> None:
    """Recover an interrupted overwrite: complete it if the old catalog entry was dropped, otherwise roll it back."""
    next_table = sibling_table_name(table, "__next")
    if spark.catalog.tableExists(table):
        if spark.catalog.tableExists(next_table):
            spark.sql(f"DROP TABLE {next_table}")
        if rollback_state := dict(
            spark.sql(f"SHOW TBLPROPERTIES {table}").collect()
        ).get(_ROLLBACK_PROPERTY):
            _set_table_location(
                spark, table, *json.loads(bytes.fromhex(rollback_state))
            )
    elif spark.catalog.tableExists(next_table):
        # A rename stays within the catalog, so the new name must omit the catalog prefix.
        spark.sql(
            f"ALTER TABLE {next_table} RENAME TO {'.'.join(table.split('.')[-2:])}"
        )


@contextmanager
def _staged_data_table(
    spark: SparkSession, table: str, schema: StructType, partition: str | None = None
) -> Iterator[str]:
    """Yield an empty backing table to populate and swap in.

    This avoids Spark's overwrite mode, which drops the table before computing any rows.
    """
    data_table = sibling_table_name(table, f"__data_{uuid.uuid4().hex[:12]}")
    # Register the table before populating it, so that the next write can clean up after a killed run.
    if partition:
        empty_df = spark.createDataFrame([], schema.toNullable()).limit(0)
        empty_df.write.saveAsTable(data_table, "parquet", partitionBy=partition)
    else:
        spark.catalog.createTable(
            data_table, source="parquet", schema=schema.toNullable()
        )
    try:
        yield data_table
    finally:
        drop_expired_versions(spark, table)


def _swap_table_data(
    spark: SparkSession, table: str, location: str, schema: StructType, description: str
) -> None:
    if active_suffix := _get_data_suffix(spark, table):
        _set_description(
            spark,
            sibling_table_name(table, active_suffix),
            f"{_REPLACED_AT_PREFIX}{datetime.now(UTC).isoformat()}",
        )
    if active_suffix and spark.table(table).schema == schema:
        # Hex-encode the state, because Spark redacts property values that look like secrets.
        rollback_state = (
            json.dumps(
                [
                    _get_table_location(spark, table),
                    get_table_description(spark, table) or "",
                ]
            )
            .encode()
            .hex()
        )
        _set_description(spark, table, "", rollback_state)
        _set_table_location(spark, table, location, description)
    elif spark.catalog.tableExists(table):
        spark.catalog.createTable(
            sibling_table_name(table, "__next"),
            location,
            "parquet",
            schema,
            description,
        )
        spark.sql(f"DROP TABLE {table}")
        recover_table(spark, table)
    else:
        spark.catalog.createTable(table, location, "parquet", schema, description)


def _set_table_location(
    spark: SparkSession, table: str, location: str, description: str
) -> None:
    spark.sql(f"ALTER TABLE {table} SET LOCATION {quote_literal(location)}")
    spark.catalog.refreshTable(table)
    _set_description(spark, table, description)


@contextmanager
def _description_with_rollback(
    spark: SparkSession, table: str, description: str
) -> Iterator[None]:
    """Set the table description, if one is given, and restore the previous one if the block fails."""
    previous_description = get_table_description(spark, table) or ""
    if description:
        _set_description(spark, table, description)
    try:
        yield
    except BaseException:
        _set_description(spark, table, previous_description)
        raise


def _get_data_suffix(spark: SparkSession, table: str) -> str | None:
    """Return the suffix of the active backing table, or None if the table is missing or not created by this module."""
    location = (
        _get_table_location(spark, table) if spark.catalog.tableExists(table) else ""
    )
    match = _DATA_SUFFIX.search(
        location.removesuffix(f"/{_OUTCOME_COLUMN}=accepted").rpartition("/")[2]
    )
    return match and match[0]


def _get_table_location(spark: SparkSession, table: str) -> str:
    return {
        row[0]: row[1]
        for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    }.get("Location", "")


def _set_description(
    spark: SparkSession, table: str, description: str, rollback_state: str = ""
) -> None:
    """Set the description and store or clear the rollback state in a single statement."""
    spark.sql(
        f"ALTER TABLE {table} SET TBLPROPERTIES ('comment' = {quote_literal(description)}, '{_ROLLBACK_PROPERTY}' = '{rollback_state}')"
    )
