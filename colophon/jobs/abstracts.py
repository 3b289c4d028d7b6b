"""Build the table of plain-text abstracts, used for search and for label review by curators."""

from pyspark.sql import DataFrame, SparkSession

from colophon.operators.abstracts import get_current_abstracts, extract_abstracts
from colophon.sources.folders import read_index_dump
from colophon.sources.tables import quarantine_table_name, replace_table

TABLE_DESCRIPTION = "Abstracts of the index's works"


def refresh_abstracts_table(
    spark: SparkSession, input_folder: str, table: str
) -> DataFrame:
    """Replace a table with the abstract of each work in the dump that has one, and return the table.

    Files that are empty, corrupt or not valid UTF-8 are listed in the quarantine table.
    """
    abstract_versions = read_index_dump(
        spark,
        input_folder,
        reduce_lines=extract_abstracts,
        quarantine=quarantine_table_name(table),
    )
    return store_abstracts(abstract_versions, table)


def store_abstracts(abstract_versions: DataFrame, table: str) -> DataFrame:
    """Replace a table with each work's current abstract from ``extract_abstracts`` output, and return the table."""
    return replace_table(
        get_current_abstracts(abstract_versions), table, TABLE_DESCRIPTION
    )
