"""DuckDB reference queries for the expected results of ``loading`` and ``loading_steps``."""

from colophon.plans.classification_sql import INDEX
from colophon.plans.registry_sql import declared_paths_cte

# SQL predicates that check whether a string parses as each declared type; ``@`` is a placeholder for the string.
_TYPE_CHECKS = {
    "INTEGER": "regexp_full_match(@, '-?[0-9]+') AND try_cast(@ AS BIGINT) NOTNULL",
    "DATE": r"regexp_full_match(@, '\d{4}-\d\d-\d\d') AND try_cast(@ AS DATE) NOTNULL",
    "BOOLEAN": "lower(@) IN ('true', 'false')",
    "float": r"regexp_full_match(@, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')",
}
_NODE_TYPE_CHECKS = " ".join(
    f"WHEN '{dtype}' THEN {check.replace('@', 'text')}"
    for dtype, check in _TYPE_CHECKS.items()
)


def _first_invalid_column_sql(**column_types: str) -> str:
    checks = {
        name: _TYPE_CHECKS[dtype].replace("@", name)
        for name, dtype in column_types.items()
    }
    cases = (
        f"WHEN {name} NOTNULL AND NOT ({check}) THEN '{name}'"
        for name, check in checks.items()
    )
    return f"CASE {' '.join(cases)} END"


# Recursive common table expressions that validate each delivered JSON line and parse it into a typed record.
JSON_DELIVERIES = rf"""{declared_paths_cte("delivery_nested")},
delivered AS MATERIALIZED (
    SELECT line_id, file_path, regexp_full_match(line_text, '[ \t]*') AS blank,
        regexp_full_match(file_path, 'jsonl/[^/]*/[^/]*\.jsonl(\.gz)?') AS matches_glob,
        CASE WHEN json_valid(line_text) THEN IF(json_type(line_text) = 'OBJECT', line_text::JSON, NULL) END AS j
    FROM delivery_lines WHERE starts_with(file_path, 'jsonl/')),
nodes AS (
    SELECT line_id, regexp_replace(node.fullkey[3:], '\[\d+\]|"', '', 'g') AS path, node.type AS kind,
        node.value ->> '$' AS text, ends_with(node.fullkey, ']') AS is_element
    FROM delivered, json_tree(j) AS node WHERE node.fullkey != '$'),
faults AS (
    SELECT line_id, min(path) FILTER (field ISNULL) AS undeclared,
        bool_or(field NOTNULL AND kind != 'NULL' AND NOT CASE
            WHEN (field ->> 'mode') = 'REPEATED' AND NOT is_element THEN kind = 'ARRAY'
            ELSE CASE field ->> 'type' WHEN 'RECORD' THEN kind = 'OBJECT' {_NODE_TYPE_CHECKS}
                ELSE kind NOT IN ('ARRAY', 'OBJECT') END END) AS misfit
    FROM nodes LEFT JOIN declared USING (path) GROUP BY line_id),
checked AS (
    SELECT *, j NOTNULL AND misfit IS NOT TRUE AS sound, from_json(j, '{{
        "doi": "TEXT", "title": "TEXT", "member": "BIGINT", "issued": "DATE", "abstract": "BOOL", "score": "DOUBLE",
        "subject": ["TEXT"], "author": [{{"given": "TEXT", "family": "TEXT", "affiliation": [{{"name": "TEXT"}}]}}],
        "journal_issue": {{"issue": "TEXT", "published_print": "DATE"}}}}') AS record
    FROM delivered LEFT JOIN faults USING (line_id))"""

_WITH_JSON = f"WITH RECURSIVE {JSON_DELIVERIES}"

VALIDATE_DELIVERIES = f"""{_WITH_JSON}
SELECT file_path, count(*) FILTER (NOT blank) AS records, count(*) FILTER (NOT blank AND j ISNULL) AS malformed,
    count(undeclared) AS with_unknown, count(*) FILTER (misfit) AS unconvertible
FROM checked GROUP BY file_path"""

LOAD_TABLE_FROM_GLOB = f"""{_WITH_JSON}
SELECT unnest(record) FROM checked
WHERE matches_glob AND NOT blank AND file_path NOT IN (SELECT file_path FROM checked WHERE NOT blank AND NOT sound)"""

LOAD_JSONL_STRICT = f"""{LOAD_TABLE_FROM_GLOB}
    AND file_path NOT IN (SELECT file_path FROM checked WHERE undeclared NOTNULL)"""

LOAD_TABLE_FROM_URI = f"""{_WITH_JSON},
loads AS (
    SELECT provider, unnest([true, false]) AS ignore_unknown_values
    FROM unnest(['alder', 'birch', 'cedar', 'dogwood']) AS providers (provider))
SELECT provider, ignore_unknown_values,
    bool_and(blank OR sound AND (ignore_unknown_values OR undeclared ISNULL)) IS TRUE AS succeeded,
    count(DISTINCT file_path) AS input_files, IF(succeeded, count(j), 0) AS output_rows,
    IF(succeeded, provider, NULL) AS table_description
FROM loads LEFT JOIN checked ON split_part(file_path, '/', 2) = provider GROUP BY 1, 2"""


def build_csv_load_sql(
    folder: str,
    delimiter: str = ",",
    quote: str = '"',
    skip: int = 0,
    widths: str = "= 6",
    multiline: bool = False,
    keep: str = "",
) -> str:
    """Build a query that loads a folder's CSV files, prepending the columns in ``keep`` to the select list."""
    quote = quote.replace("'", "''")
    quoted_re = f"{quote}(?:[^{quote}]|{quote}{quote})*{quote}"
    field_re = rf"(?:{quoted_re}(?:[^{quote}{delimiter}\n][^{delimiter}\n]*)?|[^{quote}{delimiter}\n][^{delimiter}\n]*|)"
    record_re = (
        rf"{field_re}(?:{delimiter}{field_re})*\n|[^\n]*\n"
        if multiline
        else r"[^\n]*\n"
    )
    columns = ("doi", "title", "member", "issued", "abstract", "score")
    return rf"""WITH
    files AS (
        SELECT file_path, array_to_string(list(line_text ORDER BY line_id)[{skip + 1}:], chr(10)) || chr(10) AS content
        FROM delivery_lines WHERE regexp_full_match(file_path, '{folder}/[^/]*/[^/]*\.csv') GROUP BY file_path),
    records AS (
        SELECT file_path, unnest(regexp_extract_all(content, '{record_re}'))[:-2] || '{delimiter}' AS record FROM files),
    split AS (
        SELECT file_path, regexp_full_match(record, '(?:{field_re}{delimiter})*') AS closed,
            [nullif(IF(x[1] = '{quote}', replace(x[2:-2], '{quote}{quote}', '{quote}'), x), '')
                FOR x IN regexp_extract_all(record, '({field_re}){delimiter}', 1)] AS cells
        FROM records WHERE record != '{delimiter}'),
    named AS (SELECT *, {", ".join(f"cells[{i}] AS {name}" for i, name in enumerate(columns, 1))} FROM split)
    SELECT {keep} doi, title, member::BIGINT AS member, issued::DATE AS issued, abstract::BOOL AS abstract,
        score::DOUBLE AS score
    FROM (FROM named QUALIFY bool_and(closed AND len(cells) {widths}
        AND {_first_invalid_column_sql(member="INTEGER", issued="DATE", abstract="BOOLEAN", score="float")} ISNULL)
        OVER (PARTITION BY file_path))"""


LOAD_CSV = build_csv_load_sql("csv")
LOAD_CSV_QUOTED_NEWLINES = build_csv_load_sql("csv_semicolon", ";", "'", multiline=True)
LOAD_CSV_SKIP_ROWS = build_csv_load_sql("csv_report", skip=3, widths=">= 6")

CONFORMED = f"""WITH checked AS (
    SELECT provider, {_first_invalid_column_sql(member="INTEGER", issued="DATE", abstract="BOOLEAN")} AS misfit, doi, title,
        IF({_first_invalid_column_sql(member="INTEGER")} ISNULL, try_cast(member AS BIGINT), NULL) AS member,
        IF({_first_invalid_column_sql(issued="DATE")} ISNULL, try_cast(issued AS DATE), NULL) AS issued,
        IF({_first_invalid_column_sql(abstract="BOOLEAN")} ISNULL, try_cast(abstract AS BOOL), NULL) AS abstract,
        score::DOUBLE AS score, subject,
        author::STRUCT(given TEXT, family TEXT, affiliation STRUCT(name TEXT)[])[] AS author,
        NULL::STRUCT(issue TEXT, published_print DATE) AS journal_issue
    FROM delivery_rows)"""

LOAD_PARQUET = f"""{CONFORMED}
SELECT * EXCLUDE (provider, misfit) FROM checked QUALIFY count(misfit) OVER (PARTITION BY provider) = 0"""
LOAD_ORC = LOAD_PARQUET
LOAD_AVRO = LOAD_PARQUET

CONFORM_TO_SCHEMA = f"{CONFORMED} SELECT * EXCLUDE (provider) FROM checked"
LOAD_JSONL = (
    f"{_WITH_JSON} SELECT unnest(record) FROM checked WHERE sound AND matches_glob"
)
UNION_SHARDS = f"""{_WITH_JSON}
SELECT record.doi, count(*) AS records, count(DISTINCT file_path) AS files
FROM checked WHERE sound AND matches_glob GROUP BY 1"""
DROP_UNKNOWN_FIELDS = f"{_WITH_JSON} SELECT line_id, record.author, record.journal_issue FROM checked WHERE sound"
REJECT_UNKNOWN_FIELDS = f"{_WITH_JSON} SELECT line_id, file_path, undeclared FROM checked WHERE undeclared NOTNULL"
WRITE_JSONL_GZ = "SELECT * FROM delivery_rows"
WRITE_PARTITIONED = (
    f"WITH {INDEX} SELECT line_id, work_id, doi, updated_date FROM eligible"
)
TABLE_DESCRIPTION = """
SELECT provider, count(*) AS row_count, 'Providers'' deliveries' AS table_description FROM delivery_rows GROUP BY 1"""
