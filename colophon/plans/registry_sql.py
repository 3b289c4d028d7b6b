"""DuckDB reference queries for the ``registry`` and ``registry_steps`` plans."""

_ID = [{"id": "text", "id-type": "text", "asserted-by": "text"}]
_AFFILIATION = [
    {
        "acronym": ["text"],
        "name": "text",
        "id": _ID,
        "place": ["text"],
        "department": ["text"],
    }
]
_TYPED_VALUE = [{"type": "text", "value": "text"}]
_REFERENCE_STRING_FIELDS = """article-title author component doi-asserted-by edition first-page isbn-type issn-type issue
    journal-title key series-title standard-designator standards-body unstructured volume volume-title year"""
_REVIEW_STRING_FIELDS = "competing-interest-statement language recommendation revision revision-round running-number stage type"

# Maps the raw JSON key of each works table column to the type used to parse it.
_RAW_WORK_SCHEMA = {
    "DOI": "text",
    "ISBN": ["text"],
    "ISSN": "joined",
    "URL": "text",
    "abstract": "flag",
    "accepted": "date",
    "approved": "date",
    "author": [
        {
            "ORCID": "text",
            "affiliation": _AFFILIATION,
            "authenticated-orcid": "boolean",
            **dict.fromkeys(["family", "given", "name", "sequence", "suffix"], "text"),
        }
    ],
    "created": "date",
    "deposited": "date",
    "edition-number": "text",
    "funder": [
        {"DOI": "text", "award": ["text"], "doi-asserted-by": "text", "name": "text"}
    ],
    "indexed": "date",
    "institution": [
        {
            "acronym": ["text"],
            "department": ["text"],
            "name": "text",
            "id": _ID,
            "place": ["text"],
        }
    ],
    "is-referenced-by-count": "integer",
    "isbn-type": _TYPED_VALUE,
    "issn-type": _TYPED_VALUE,
    "issue": "text",
    "issued": "date",
    "journal-issue": {
        "issue": "text",
        "published-print": "date",
        "published-online": "date",
    },
    "language": "text",
    "license": [
        {
            "URL": "text",
            "content-version": "text",
            "delay-in-days": "integer",
            "start": "date",
        }
    ],
    "link": [
        dict.fromkeys(
            ["URL", "content-type", "content-version", "intended-application"], "text"
        )
    ],
    "member": "integer",
    "original-title": ["text"],
    "page": "text",
    **dict.fromkeys(
        ["posted", "published", "published-online", "published-print"], "date"
    ),
    "publisher": "text",
    "publisher-location": "text",
    "reference": [
        {
            "DOI": "text",
            "ISBN": "text",
            "ISSN": "joined",
            **dict.fromkeys(_REFERENCE_STRING_FIELDS.split(), "text"),
        }
    ],
    "reference-count": "integer",
    "references-count": "integer",
    "review": dict.fromkeys(_REVIEW_STRING_FIELDS.split(), "text"),
    "subject": ["text"],
    "subtitle": ["text"],
    "subtype": "text",
    "title": "first",
    "type": "text",
    "update-to": [{"DOI": "text", "label": "text", "type": "text", "updated": "date"}],
    "volume": "text",
}

# SQL parsing template for each field type; ``@`` is the placeholder for the JSON expression.
_PARSE_TEMPLATES = {
    "text": "(@ ->> '$')",
    "boolean": "try_cast(@ ->> '$' AS BOOL)",
    "integer": "try_cast(regexp_extract(@ ->> '$', '^-?[0-9]+$') AS BIGINT)",
    "first": "IF(json_type(@) = 'ARRAY', @ ->> 0, @ ->> '$')",
    "joined": """IF(json_type(@) = 'ARRAY',
        coalesce(array_to_string(list_sort(list_distinct(@ ->> '$[*]')), ','), ''), @ ->> '$')""",
    "flag": """(@::TEXT NOT IN ('null', '""'))""",
    "date": r"""try_strptime(
        replace(regexp_extract(@ -> '$."date-parts"[0]', '^\[("?[1-9]\d{3}"?(,"?\d\d?"?){0,2})\]$', 1), '"', ''),
        ['%Y,%m,%d', '%Y,%m', '%Y'])::DATE""",
}


def _read(expr: str, field_type: str | list | dict, depth: int = 0) -> str:
    if isinstance(field_type, str):
        return _PARSE_TEMPLATES[field_type].replace("@", f"({expr})")
    if isinstance(field_type, list):
        return f"[{_read(f'x{depth}', field_type[0], depth + 1)} FOR x{depth} IN try_cast({expr} AS JSON[])]"
    fields = (
        f"'{_name(key)}': {_read(f'''({expr} -> '{key}')''', child, depth)}"
        for key, child in field_type.items()
    )
    return f"IF(json_type({expr}) = 'OBJECT', {{{', '.join(fields)}}}, NULL)"


def _columns(item: str, schema: dict) -> str:
    return ", ".join(
        f'''{_read(f"({item} -> '{key}')", field_type)} AS "{_name(key)}"'''
        for key, field_type in schema.items()
    )


def _name(key: str) -> str:
    return key.lower().replace("-", "_")


_COLUMNS = [f'"{_name(key)}"' for key in _RAW_WORK_SCHEMA]
_DATE_KEYS = """accepted approved award-end award-planned-end award-start content-created content-updated created
    deposited end indexed issued posted published published-online published-print role-end role-start start
    updated""".split()

# CTEs that parse the raw files in ``registry_shards`` and deduplicate works by DOI.
REGISTRY = f"""
files AS MATERIALIZED (
    SELECT file_path, nullif(regexp_extract(file_path, '^([0-9]{{4}}/(0[1-9]|1[0-2]))/', 1), '') AS snapshot,
        CASE WHEN json_valid(file_text) THEN file_text::JSON END AS doc,
        CASE WHEN doc ISNULL THEN 'malformed' WHEN json_type(doc, '$.items') = 'ARRAY' THEN 'ok'
            ELSE 'no_items' END AS status
    FROM registry_shards),
elements AS (
    SELECT file_path, snapshot, snapshot = (SELECT max(snapshot) FROM files) AS is_latest,
        unnest(list) AS item, generate_subscripts(list, 1)::INT AS item_no
    FROM (SELECT file_path, snapshot, doc -> '$.items[*]' AS list FROM files WHERE status = 'ok')),
items AS MATERIALIZED (SELECT * FROM elements WHERE json_type(item) = 'OBJECT'),
typed AS (
    SELECT file_path, snapshot, is_latest, item_no,
        {_columns("item", {**_RAW_WORK_SCHEMA, "container-title": "first", "archive": "joined"})},
        list_bool_or([x::TEXT != 'null' AND {_read("x", "integer")} ISNULL FOR x IN
            [item -> 'member', item -> 'is-referenced-by-count', item -> 'reference-count', item -> 'references-count']
            || (item -> '$.license[*]."delay-in-days"')]) IS TRUE AS unconvertible
    FROM items),
per_snapshot AS (
    SELECT * REPLACE (lower(doi) AS doi), count(*) OVER same_doi AS copies
    FROM typed WHERE doi != '' AND snapshot NOTNULL WINDOW same_doi AS (PARTITION BY snapshot, lower(typed.doi))
    QUALIFY row_number() OVER (same_doi ORDER BY "indexed" DESC NULLS LAST, file_path DESC, item_no DESC) = 1),
works AS (SELECT * FROM per_snapshot WHERE is_latest),
dates AS (
    SELECT file_path, item_no, {_read("item -> 'member'", "integer")} AS member, node.key AS date_key,
        array_to_string([IF(step[1] = '[', (try_cast(trim(step, '[]') AS INT) + 1)::TEXT, trim(step, '."'))
            FOR step IN regexp_extract_all(node.fullkey, '\\[\\d+\\]|\\.[^.\\[]+')], '.') AS key_path,
        {_read("node.value", "date")} AS date_value,
        len(try_cast(node.value -> '$."date-parts"[0]' AS JSON[]))::INT AS parts
    FROM items, json_tree(item) AS node WHERE is_latest AND node.key IN {tuple(_DATE_KEYS)})"""


def _latest_items_sql(columns: str) -> str:
    return f"WITH {REGISTRY} SELECT file_path, item_no, {columns} FROM typed WHERE is_latest"


# All export columns except ``record``, whose key order and whitespace are unspecified.
EXPORTED_FIELDS = _latest_items_sql(
    "doi, title, container_title, issn, archive, abstract, issued"
)

EXPORT_SHARD_FILES = rf"""WITH {REGISTRY}
SELECT regexp_replace(file_path[9:], '\.gz$', '') || 'l.gz' AS output_name, count(item_no) AS line_count,
    coalesce(list(doi ORDER BY item_no) FILTER (item_no NOTNULL), []) AS dois
FROM files LEFT JOIN typed USING (file_path, snapshot)
WHERE status = 'ok' AND snapshot = (SELECT max(snapshot) FROM files) GROUP BY file_path"""

REFRESH_WORKS_TABLE = f"WITH {REGISTRY} SELECT {', '.join(_COLUMNS)} FROM typed WHERE is_latest AND NOT unconvertible"

REFRESH_REQUESTED_SNAPSHOT = f"""WITH {REGISTRY}
SELECT doi, title, member, issued, "indexed", is_referenced_by_count,
    snapshot || '/all.json.tar.gz' AS table_description
FROM typed
WHERE NOT unconvertible
    AND snapshot = (SELECT IF(bool_or(snapshot = '2024/12'), '2024/12', max(snapshot)) FROM files)"""

DEDUPE_REGISTRY_WORKS = f"""WITH {REGISTRY}
SELECT doi, file_path, item_no, copies, title, member, issued, "indexed" FROM works"""

_FEED_COLUMNS = {
    key: _RAW_WORK_SCHEMA[key]
    for key in ("title", "member", "issued", "is-referenced-by-count")
}

# The latest valid message for each DOI in ``registry_updates``.
LATEST_FEED_UPDATES = f"""
usable AS MATERIALIZED (
    SELECT * FROM registry_updates
    WHERE doi != '' AND indexed_at NOTNULL
        AND CASE WHEN json_valid(item_json) THEN json_type(item_json) END = 'OBJECT'),
winners AS (
    SELECT lower(doi) AS doi, update_id, indexed_at,
        {_columns("item_json", _FEED_COLUMNS)}
    FROM usable QUALIFY row_number() OVER (PARTITION BY lower(usable.doi) ORDER BY indexed_at DESC,
        update_id DESC) = 1)"""

UPSERT_WORKS_UPDATES = f"""WITH {REGISTRY}, {LATEST_FEED_UPDATES},
applied AS (
    SELECT doi, IF(works.doi ISNULL, 'inserted', 'updated') AS origin, winners.* EXCLUDE (doi, indexed_at)
    FROM winners LEFT JOIN works USING (doi)
    WHERE "indexed" ISNULL OR make_timestamp(epoch_us(indexed_at)) >= "indexed")
SELECT * FROM applied
UNION ALL SELECT doi, 'snapshot', NULL, title, member, issued, is_referenced_by_count
FROM works ANTI JOIN applied USING (doi)"""

LIST_SNAPSHOTS = f"""WITH {REGISTRY}
SELECT snapshot, count(*) AS shards, count(*) FILTER (status != 'ok') AS unreadable_shards,
    (SELECT count(*) FROM items WHERE items.snapshot = files.snapshot) AS item_count,
    snapshot = max(snapshot) OVER () AS is_latest
FROM files WHERE snapshot NOTNULL GROUP BY snapshot"""

VALIDATE_SHARDS = f"""WITH {REGISTRY}
SELECT file_path, status, count(item_no) AS item_count,
    count(item_no) FILTER (coalesce(doi, '') = '') AS items_without_doi,
    count(item_no) FILTER (unconvertible) AS unconvertible_items
FROM files LEFT JOIN typed USING (file_path) GROUP BY ALL"""


def declared_paths_cte(schema_key: str) -> str:
    """Build a recursive CTE named ``declared`` that lists the dotted ``path`` of each field in a schema."""
    return f"""declared AS (
        SELECT field ->> 'name' AS path, field
        FROM (SELECT unnest(schema_json::JSON[]) AS field FROM table_schemas WHERE schema_key = '{schema_key}')
        UNION ALL
        SELECT path || '.' || (child ->> 'name'), child
        FROM (SELECT path, unnest(field -> '$.fields[*]') AS child FROM declared))"""


SCHEMA_DRIFT = rf"""WITH RECURSIVE {declared_paths_cte("works")}, {REGISTRY},
paths AS (
    SELECT DISTINCT snapshot, file_path, item_no,
        [IF(name IN ('DOI', 'URL', 'ISBN', 'ORCID', 'ISSN'), lower(name), replace(name, '-', '_'))
            FOR name IN regexp_extract_all(node.fullkey, '\."?([^."\[]+)', 1)] AS names
    FROM items, json_tree(item) AS node WHERE snapshot NOTNULL)
SELECT snapshot, array_to_string(names, '.') AS field_path, count(*) AS item_count,
    snapshot = min(snapshot) OVER (PARTITION BY field_path) AS is_new
FROM paths
WHERE field_path NOT IN (SELECT path FROM declared) AND (len(names) = 1
    OR array_to_string(names[:-2], '.') IN (SELECT path FROM declared WHERE (field ->> 'type') = 'RECORD'))
GROUP BY 1, 2"""

REGISTRY_DATES = (
    f"WITH {REGISTRY} SELECT file_path, item_no, key_path, date_value FROM dates"
)

DATE_QUALITY = f"""WITH {REGISTRY}
SELECT member, date_key, count(*) AS occurrences, count(date_value) FILTER (parts = 3) AS full_dates,
    count(date_value) FILTER (parts = 2) AS month_only, count(date_value) FILTER (parts = 1) AS year_only,
    count(*) - count(date_value) AS unusable, min(date_value) AS earliest, max(date_value) AS latest
FROM dates GROUP BY ALL"""

FIELD_FILL_RATES = rf"""WITH RECURSIVE {declared_paths_cte("works")}, {REGISTRY},
loaded AS MATERIALIZED (
    SELECT file_path, item_no, to_json(typed) AS work FROM typed WHERE is_latest AND NOT unconvertible),
filled AS (
    SELECT DISTINCT file_path, item_no, regexp_replace(node.fullkey[3:], '\[\d+\]|"', '', 'g') AS path
    FROM loaded, json_tree(work) AS node WHERE node.value::TEXT NOT IN ('null', '""', '[]'))
SELECT path AS field_path, count(item_no) AS filled_works,
    count(item_no) / nullif((SELECT count(*) FROM loaded), 0) AS fill_rate
FROM declared LEFT JOIN filled USING (path) GROUP BY path"""

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"IF(earlier.{column} IS DISTINCT FROM works.{column}, '{column[1:-1]}', NULL)"
    for column in _COLUMNS
    if column not in ('"doi"', '"indexed"')
)

SNAPSHOT_DIFF = f"""WITH {REGISTRY},
earlier AS (
    SELECT * FROM per_snapshot
    WHERE snapshot = (SELECT max(snapshot) FROM files WHERE snapshot < (SELECT max(snapshot) FROM files)))
SELECT doi,
    CASE WHEN earlier.doi ISNULL THEN 'added' WHEN works.doi ISNULL THEN 'removed' ELSE 'changed' END AS change_kind,
    IF(change_kind = 'changed', list_sort(list_distinct([{_CHANGED_COLUMN_EXPRS}])), []) AS changed_columns
FROM earlier FULL JOIN works USING (doi) WHERE change_kind != 'changed' OR changed_columns != []"""

WORKS_HISTORY = f"""WITH {REGISTRY},
snapshots AS (
    SELECT snapshot, row_number() OVER (ORDER BY snapshot) AS place,
        lead(snapshot) OVER (ORDER BY snapshot) AS successor
    FROM (SELECT DISTINCT snapshot FROM files WHERE snapshot NOTNULL)),
islands AS (
    SELECT doi, title, member, publisher, snapshot, successor,
        place - row_number() OVER (PARTITION BY doi, title, member, publisher ORDER BY place) AS island
    FROM per_snapshot JOIN snapshots USING (snapshot))
SELECT doi, row_number() OVER (PARTITION BY doi ORDER BY min(snapshot))::INT AS version_no, min(snapshot) AS valid_from,
    last(successor ORDER BY snapshot) AS valid_to, title, member, publisher
FROM islands GROUP BY doi, title, member, publisher, island"""

SELECT_SNAPSHOT = f"WITH {REGISTRY} SELECT snapshot, file_path FROM files QUALIFY snapshot = max(snapshot) OVER ()"
SCAN_JSON_ENVELOPE = _latest_items_sql("doi")
RENAME_IDENTIFIER_KEYS = _latest_items_sql(
    "doi, isbn, issn, url, [{'orcid': a.orcid} FOR a IN author] AS author"
)
UNDERSCORE_KEYS = _latest_items_sql(
    "is_referenced_by_count, [{'content_type': l.content_type} FOR l IN link] AS link, publisher_location"
)
NORMALIZE_NESTED = _latest_items_sql(
    "[{'affiliation': [{'id': f.id} FOR f IN a.affiliation]} FOR a IN author] AS author, journal_issue, license"
)
FIRST_TITLE = _latest_items_sql("title")
FIRST_CONTAINER_TITLE = _latest_items_sql("container_title")
JOIN_DISTINCT_ISSN = _latest_items_sql("issn")
JOIN_DISTINCT_ARCHIVE = _latest_items_sql("archive")
ABSTRACT_FLAG = _latest_items_sql("abstract")
DATE_FROM_PARTS = _latest_items_sql(
    'accepted, approved, created, deposited, "indexed", issued, posted, published, published_online, published_print'
)
INVALID_DATE_TO_NULL = f"WITH {REGISTRY} SELECT file_path, item_no, key_path, parts FROM dates WHERE date_value ISNULL"
