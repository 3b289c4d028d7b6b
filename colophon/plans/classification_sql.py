"""DuckDB reference queries for the expected results of ``classification`` and ``classification_steps``."""

FEATURE_COLUMNS = """author_count, has_license, is_referenced_by_count, references_count, has_funder,
    page_count, has_abstract, title_word_length, inst_count, has_oa_url"""

# Common table expressions over ``index_lines``, from the raw lines to the current labels.
INDEX = r"""
json_lines AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(line_text) THEN line_text::JSON END AS j FROM index_lines),
work_lines AS MATERIALIZED (
    SELECT line_id, updated_date, j,
        j ->> 'id' AS work_id,
        ltrim(j ->> 'doi', 'https://doi.example.org/') AS doi,
        j ->> 'title' AS title,
        j ->> 'type' AS work_type,
        (j ->> 'publication_year')::INT AS publication_year,
        (j ->> 'cited_by_count')::BIGINT AS cited_by_count,
        (j ->> 'is_paratext')::BOOL AS is_paratext,
        (j -> 'referenced_works')::VARCHAR[] AS referenced_works,
        j ->> '$.primary_location.source.id' AS source_id,
        j ->> '$.primary_location.source.type' AS source_type,
        j ->> '$.biblio.issue' AS issue,
        j ->> '$.biblio.first_page' AS first_page,
        j ->> '$.biblio.last_page' AS last_page
    FROM json_lines WHERE json_type(j) = 'OBJECT'),
current_lines AS (
    SELECT *, count(*) OVER (PARTITION BY work_id) AS versions
    FROM work_lines WHERE updated_date NOTNULL AND work_id NOTNULL
    QUALIFY row_number() OVER (PARTITION BY work_id ORDER BY updated_date DESC, line_id DESC) = 1),
eligible AS (
    SELECT *,
        CASE WHEN first_page != '' THEN first_page || coalesce('-' || nullif(last_page, ''), '') END AS page_range,
        page_range.regexp_replace('\.e\p{Nd}*', '', 'g').regexp_replace('\.\p{Nd}*', '', 'g')
            .regexp_replace('(\p{Nd})(?:e\p{Nd}+)*e?', '\1', 'g').regexp_replace('[^\p{Nd}-]', '', 'g') AS cleaned_range
    FROM work_lines
    WHERE updated_date NOTNULL AND source_type = 'journal' AND work_type IN ('article', 'review')
        AND publication_year >= 2014),
featured AS (
    SELECT *,
        coalesce(json_array_length(j, '$.authorships'), 0)::BIGINT AS author_count,
        coalesce((j ->> 'license') != '', false)::BIGINT AS has_license,
        coalesce(cited_by_count, 0) AS is_referenced_by_count,
        coalesce(len(referenced_works), 0) AS references_count,
        coalesce(json_array_length(j, '$.grants') > 0, false)::BIGINT AS has_funder,
        coalesce(CASE WHEN contains(page_range, '-')
            AND regexp_full_match(cleaned_range, '-*(0+|[1-9][0-9]*)(-+(0+|[1-9][0-9]*))*')
            THEN try_cast(1 + abs(list_sum([
                try_cast(ltrim(term, '-') AS HUGEINT) * (1 - 2 * ((len(term) - len(ltrim(term, '-'))) % 2))
                FOR term IN regexp_extract_all(cleaned_range, '-*[0-9]+')])) AS BIGINT) END, 1) AS page_count,
        coalesce(len(json_keys(j, '$.abstract_inverted_index')) > 0, false)::BIGINT AS has_abstract,
        coalesce(len(regexp_extract_all(title, '[^\pZ\t-\r\x1c-\x1f\x85]+')), 0) AS title_word_length,
        coalesce((j ->> 'institutions_distinct_count')::BIGINT, 0) AS inst_count,
        coalesce((j ->> '$.open_access.is_oa')::BOOL, false)::BIGINT AS has_oa_url
    FROM eligible),
labelled_lines AS MATERIALIZED (
    SELECT *,
        1 / (1 + exp(2.005 - 15e-2 * author_count - 30e-2 * has_license - 1e-2 * is_referenced_by_count
            - 4e-2 * references_count - 40e-2 * has_funder - 2e-2 * page_count - 60e-2 * has_abstract
            - 3e-2 * title_word_length - 10e-2 * inst_count - 10e-2 * has_oa_url)) AS model_proba,
        CASE WHEN is_paratext THEN 'paratext' WHEN issue ILIKE '%sup%' THEN 'supplement'
            WHEN issue ILIKE '%meet%' THEN 'meeting' END AS override_rule,
        IF(override_rule ISNULL, model_proba, 0) AS proba,
        proba >= 0.5 AS is_research
    FROM featured),
scored AS (SELECT * FROM labelled_lines SEMI JOIN current_lines USING (line_id)),
doi_labels AS (
    SELECT lower(doi) AS doi, count(*) OVER same_doi AS match_count, work_id, is_research, proba
    FROM scored WHERE scored.doi != '' WINDOW same_doi AS (PARTITION BY lower(scored.doi))
    QUALIFY work_id = min(work_id) OVER same_doi)"""


def _build_query(columns: str, source: str = "labelled_lines") -> str:
    return f"WITH {INDEX} SELECT {columns} FROM {source}"


CLASSIFY_SNAPSHOT = _build_query("updated_date, work_id, doi, is_research, proba")
REFRESH_DOCUMENT_TYPES_TABLE = _build_query("work_id, doi, is_research, proba")
ELIGIBLE_WORKS = _build_query(
    "line_id, work_id, doi, work_type, publication_year, source_id, title"
)
PAGE_COUNTS = _build_query("line_id, page_range, page_count")
WORK_FEATURES = _build_query(f"line_id, work_id, {FEATURE_COLUMNS}")
SCORE_WORKS = _build_query(
    "work_id, doi, model_proba, override_rule, proba, is_research", "scored"
)
LATEST_INDEX_WORKS = _build_query(
    "work_id, line_id, updated_date, versions, work_type, publication_year, cited_by_count",
    "current_lines",
)

REBUILD_ABSTRACTS = f"""WITH {INDEX},
occurrences AS (
    SELECT DISTINCT work_id, title, j ->> 'language' AS language, entry.key AS word,
        unnest(entry.value::BIGINT[]) AS place
    FROM current_lines, json_each(j, '$.abstract_inverted_index') AS entry)
SELECT work_id, title, language, string_agg(word, ' ' ORDER BY place, word) AS abstract_text, count(*) AS word_count
FROM occurrences WHERE place NOTNULL GROUP BY ALL"""

# Predicted probability for a row, using the coefficients joined from ``linear_models``.
SUPPLIED_PROBA = """IF(override_rule NOTNULL, 0, 1 / (1 + exp(-(intercept
    + w_author_count * author_count + w_has_license * has_license
    + w_is_referenced_by_count * is_referenced_by_count + w_references_count * references_count
    + w_has_funder * has_funder + w_page_count * page_count + w_has_abstract * has_abstract
    + w_title_word_length * title_word_length + w_inst_count * inst_count + w_has_oa_url * has_oa_url))))"""

RECLASSIFY_FOLDERS = f"""WITH {INDEX},
relabelled AS (
    SELECT updated_date, work_id, coalesce(model_name, 'baseline') AS model_name,
        IF(linear_models.model_name ISNULL, proba, {SUPPLIED_PROBA}) AS proba
    FROM labelled_lines LEFT JOIN linear_models
        ON model_name = 'candidate' AND updated_date BETWEEN '2024-09-01' AND '2024-11-30')
SELECT updated_date, work_id, model_name, proba >= 0.5 AS is_research, proba FROM relabelled"""

MERGE_NEW_CLASSIFICATIONS = f"""WITH {INDEX},
earlier AS (
    SELECT work_id, line_id FROM work_lines WHERE updated_date <= '2024-10-31' AND work_id NOTNULL
    QUALIFY row_number() OVER (PARTITION BY work_id ORDER BY updated_date DESC, line_id DESC) = 1)
SELECT work_id, updated_date, doi, is_research, proba,
    CASE WHEN updated_date <= '2024-10-31' THEN 'kept'
        WHEN work_id IN (SELECT work_id FROM earlier SEMI JOIN eligible USING (line_id)) THEN 'updated'
        ELSE 'inserted' END AS merge_action
FROM scored"""

_LINE_KIND = r"""CASE WHEN regexp_full_match(line_text, '[ \t]*') THEN 'blank' WHEN json_lines.j ISNULL THEN 'malformed'
    WHEN json_type(json_lines.j) != 'OBJECT' THEN 'not_object' END"""

VALIDATE_INDEX_LINES = f"""WITH {INDEX}
SELECT json_lines.updated_date,
    coalesce(IF(json_lines.updated_date ISNULL, 'root_file', NULL), {_LINE_KIND}, CASE
        WHEN coalesce(source_type, '') != 'journal' THEN 'not_journal'
        WHEN coalesce(work_type, '') NOT IN ('article', 'review') THEN 'other_type'
        WHEN publication_year >= 2014 THEN 'eligible' WHEN publication_year < 2014 THEN 'too_old'
        ELSE 'no_year' END) AS outcome,
    count(*) AS line_count, count(DISTINCT file_name) AS file_count
FROM json_lines LEFT JOIN work_lines USING (line_id) GROUP BY 1, 2"""

SCAN_JSONL_GZ = _build_query(
    f"updated_date, coalesce({_LINE_KIND}, 'work') AS line_kind, j ->> '$.id' AS work_id",
    "json_lines WHERE updated_date NOTNULL",
)
SCAN_PARTITIONED = """
SELECT updated_date, count(*) AS line_count, sum(len(line_text))::BIGINT AS characters
FROM index_lines WHERE updated_date NOTNULL GROUP BY 1"""
FILTER_JSON_OBJECTS = _build_query("line_id, work_id", "work_lines")
EXTRACT_SOURCE_TYPE = _build_query("line_id, source_type", "work_lines")
FILTER_JOURNAL_ARTICLES = _build_query(
    "line_id, source_type, work_type, publication_year"
)
PROJECT_WORK_FIELDS = _build_query("""line_id, work_id, doi, is_paratext, issue,
    from_json(j -> 'authorships',
        '[{"author": {"id": "TEXT"}, "institutions": [{"id": "TEXT", "country_code": "TEXT"}]}]') AS authorships,
    j ->> 'license' AS license, cited_by_count, referenced_works,
    from_json(j -> 'grants', '[{"funder": "TEXT"}]') AS grants, first_page, last_page,
    j ->> 'abstract_inverted_index' AS abstract_inverted_index, title,
    (j ->> 'institutions_distinct_count')::BIGINT AS institutions_distinct_count,
    (j ->> '$.open_access.is_oa')::BOOL AS is_oa""")
STRIP_DOI_PREFIX = _build_query("line_id, j ->> 'doi' AS raw_doi, doi", "work_lines")
PAGE_RANGE = _build_query("line_id, first_page, last_page, page_range")
CLEAN_PAGE_RANGE = _build_query("line_id, page_range, cleaned_range")
PAGE_COUNT = _build_query("line_id, first_page, last_page, page_count")
AUTHOR_COUNT = _build_query("line_id, author_count")
REFERENCE_COUNT = _build_query("line_id, references_count")
PRESENCE_FLAGS = _build_query(
    "line_id, coalesce(is_paratext, false) AS is_paratext, has_license, has_funder, has_abstract, has_oa_url"
)
TITLE_WORD_COUNT = _build_query("line_id, title, title_word_length")
INSTITUTION_COUNT = _build_query(
    "line_id, (j ->> 'institutions_distinct_count')::BIGINT AS institutions_distinct_count, inst_count"
)
FEATURE_VECTOR = _build_query(f"line_id, [{FEATURE_COLUMNS}] AS features")
PREDICT_PROBA = _build_query("line_id, model_proba")
SUPPLEMENT_OVERRIDE = _build_query(
    "line_id, issue, override_rule, model_proba, proba",
    "labelled_lines WHERE override_rule IN ('supplement', 'meeting')",
)
PARATEXT_OVERRIDE = _build_query(
    "line_id, model_proba, proba", "labelled_lines WHERE is_paratext"
)
RESEARCH_LABEL = _build_query("line_id, proba, is_research")
