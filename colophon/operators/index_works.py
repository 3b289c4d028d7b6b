"""Parse the index dump (one JSON work per line) into flat columns."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.functions.expressions import quote_literals, evaluate_once
from colophon.functions.json_text import is_blank_sql, is_json_sql, parse_object_sql
from colophon.functions.text import DOI_RESOLVER, strip_doi_prefix
from colophon.operators.newest import get_latest_records
from colophon.schemas import from_ddl, prune_schema

# Eligibility criteria for classification.
ELIGIBLE_SOURCE_TYPE = "journal"
ELIGIBLE_WORK_TYPES = ("article", "review")
FIRST_ELIGIBLE_YEAR = 2014

# Ordering columns for deduplication: the line with the highest values is a work's current version.
LINE_VERSION = ("updated_date", "line_id")
ELIGIBILITY_ATTRIBUTES = ("source_type", "work_type", "publication_year")

# The abstract is only checked for emptiness, so it is read as an unparsed JSON string.
_WORK_SCHEMA = """
    id STRING, doi STRING, title STRING, type STRING, field STRING, license STRING, language STRING,
    publication_year INT, cited_by_count BIGINT, institutions_distinct_count BIGINT,
    is_paratext BOOLEAN, is_retracted BOOLEAN,
    primary_location STRUCT<source: STRUCT<id: STRING, type: STRING>>,
    open_access STRUCT<is_oa: BOOLEAN>,
    biblio STRUCT<issue: STRING, first_page: STRING, last_page: STRING>,
    abstract_inverted_index STRING,
    authorships ARRAY<STRUCT<
        author: STRUCT<id: STRING>, institutions: ARRAY<STRUCT<id: STRING, country_code: STRING>>>>,
    grants ARRAY<STRUCT<funder: STRING>>,
    referenced_works ARRAY<STRING>
"""

# The JSON path of each attribute that is not a top-level key of the same name.
_ATTRIBUTE_PATHS = {
    "work_id": "id",
    "work_type": "type",
    "field_name": "field",
    "source_id": "primary_location.source.id",
    "source_type": "primary_location.source.type",
    "is_oa": "open_access.is_oa",
    "issue": "biblio.issue",
    "first_page": "biblio.first_page",
    "last_page": "biblio.last_page",
    "author_entries": "authorships.#",
    "author_ids": "authorships.author.id",
    "author_institutions": "authorships.institutions",
}


def parse_lines(
    lines: DataFrame, attributes: Iterable[str], resolver: str = DOI_RESOLVER
) -> DataFrame:
    """Parse only the requested attributes from the JSON in ``line_text`` and add them as columns.

    Also adds ``line_kind``: 'work', 'blank', 'not_object' or 'malformed'. The attributes are null
    unless it is 'work'. The resolver prefix is stripped from ``doi``.
    """
    paths = {name: _ATTRIBUTE_PATHS.get(name, name) for name in attributes}
    parsed = lines.withColumn(
        "_work",
        evaluate_once(
            parse_object_sql(
                "line_text", prune_schema(from_ddl(_WORK_SCHEMA), paths.values())
            )
        ),
    )
    columns = {
        name: F.col(f"_work.{path.removesuffix('.#')}") for name, path in paths.items()
    }
    if "doi" in columns:
        columns["doi"] = strip_doi_prefix(columns["doi"], resolver)
    columns["line_kind"] = F.expr(f"""CASE
        WHEN _work IS NOT NULL THEN 'work'
        WHEN {is_blank_sql("line_text")} THEN 'blank'
        WHEN {is_json_sql("line_text")} THEN 'not_object'
        ELSE 'malformed' END""")
    return parsed.withColumns(columns).drop("_work")


def line_outcome() -> Column:
    """Return 'eligible', or the first reason a parsed line is excluded from classification."""
    return F.expr(f"""CASE
        WHEN updated_date IS NULL THEN 'root_file'
        WHEN line_kind != 'work' THEN line_kind
        WHEN source_type IS DISTINCT FROM '{ELIGIBLE_SOURCE_TYPE}' THEN 'not_journal'
        WHEN work_type IS NULL OR work_type NOT IN ({quote_literals(ELIGIBLE_WORK_TYPES)}) THEN 'other_type'
        WHEN publication_year IS NULL THEN 'no_year'
        WHEN publication_year < {FIRST_ELIGIBLE_YEAR} THEN 'too_old'
        ELSE 'eligible' END""")


def is_eligible() -> Column:
    """Return true for journal articles and reviews from 2014 onward, otherwise false. Case-sensitive."""
    return F.expr(f"""coalesce(
        source_type = '{ELIGIBLE_SOURCE_TYPE}'
        AND work_type IN ({quote_literals(ELIGIBLE_WORK_TYPES)})
        AND publication_year >= {FIRST_ELIGIBLE_YEAR}, false)""")


def filter_dated_lines(lines: DataFrame) -> DataFrame:
    """Keep lines with a ``folder`` (``updated_date`` for archives), excluding leftover files in the dump root."""
    return lines.filter(
        F.isnotnull("folder" if "folder" in lines.columns else "updated_date")
    )


def get_eligible_lines(
    lines: DataFrame, attributes: Iterable[str], resolver: str = DOI_RESOLVER
) -> DataFrame:
    """Return all dated lines containing an eligible work, including older versions and duplicates."""
    parsed = parse_lines(
        filter_dated_lines(lines), [*attributes, *ELIGIBILITY_ATTRIBUTES], resolver
    )
    return parsed.filter(is_eligible()).drop("line_text", "line_kind")


def get_work_versions(
    lines: DataFrame, attributes: Iterable[str], resolver: str = DOI_RESOLVER
) -> DataFrame:
    """Return all dated lines containing a work with an ID, regardless of eligibility."""
    attributes = list(dict.fromkeys(["work_id", *attributes]))
    parsed = parse_lines(filter_dated_lines(lines), attributes, resolver)
    return parsed.filter("work_id IS NOT NULL").select(*LINE_VERSION, *attributes)


def get_current_works(
    lines: DataFrame, attributes: Iterable[str], resolver: str = DOI_RESOLVER
) -> DataFrame:
    """Return the latest version of each work, with its version count in ``versions``.

    Folder date takes precedence over arrival order, so a late-arriving old version never replaces a newer one.
    """
    return get_latest_records(
        get_work_versions(lines, attributes, resolver),
        ["work_id"],
        LINE_VERSION,
        count_as="versions",
    )
