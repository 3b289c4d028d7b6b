"""Brute-force DuckDB reference queries for the ``matching`` plans whose results can be computed exactly."""

from colophon.plans.classification_sql import INDEX
from colophon.plans.registry_sql import REGISTRY

MATCH_STRUCTURED_REFERENCES = f"""WITH {REGISTRY},
entries AS (
    SELECT doi AS citing_doi, generate_subscripts(reference, 1)::INT AS reference_no, unnest(reference) AS entry
    FROM works)
SELECT citing_doi, reference_no, count(doi) AS candidates, IF(candidates = 1, min(doi), NULL) AS matched_doi
FROM entries LEFT JOIN works
    ON lower(trim(container_title, ' ')) = lower(trim(entry.journal_title, ' '))
    AND lower(trim(volume, ' ')) = lower(trim(entry.volume, ' '))
    AND lower(trim(string_split(page, '-')[1], ' ')) = lower(trim(entry.first_page, ' '))
    AND year(issued)::TEXT = entry.year[:4]
WHERE coalesce(entry.doi, '') = '' AND (entry.journal_title || entry.volume || entry.first_page || entry.year) NOTNULL
GROUP BY 1, 2"""

_TITLE_TOKENS = r"list_distinct(regexp_extract_all(lower(title), '[\pL\p{Nd}]+'))"

MATCH_WORKS_WITHOUT_DOI = f"""WITH {INDEX}, {REGISTRY},
wanted AS MATERIALIZED (
    SELECT work_id, publication_year, {_TITLE_TOKENS} AS a FROM current_lines WHERE coalesce(doi, '') = ''),
offered AS MATERIALIZED (SELECT doi, year(issued) AS year, {_TITLE_TOKENS} AS b FROM works)
SELECT work_id, doi, len(list_intersect(a, b)) / len(list_distinct(a || b)) AS similarity
FROM wanted JOIN offered ON abs(publication_year - year) <= 1 WHERE len(a) >= 4 AND len(b) >= 4 AND similarity >= 0.8"""

MATCH_AFFILIATIONS = rf"""WITH {REGISTRY},
authors AS (SELECT doi, generate_subscripts(author, 1)::INT AS author_no, unnest(author) AS person FROM works),
entries AS (
    SELECT doi, author_no, generate_subscripts(person.affiliation, 1)::INT AS affiliation_no,
        unnest(person.affiliation) AS entry
    FROM authors),
named AS MATERIALIZED (
    SELECT *, regexp_extract_all(lower(entry.name), '[\pL\p{{Nd}}]+') AS words,
        ' ' || array_to_string(words, ' ') || ' ' AS phrase,
        [x.id FOR x IN entry.id IF x.id != '' AND x.id_type = 'ORG'][1] AS deposited
    FROM entries),
known AS (SELECT DISTINCT phrase AS part, len(words) AS size, deposited AS id FROM named WHERE id NOTNULL AND size > 0),
longest AS (
    SELECT phrase, id FROM (SELECT DISTINCT phrase FROM named) JOIN known ON contains(phrase, part)
    QUALIFY size = max(size) OVER (PARTITION BY phrase))
SELECT doi, author_no, affiliation_no, coalesce(deposited, IF(len(ids) = 1, ids[1], NULL)) AS org_id,
    CASE WHEN deposited NOTNULL THEN 'deposited' WHEN len(ids) = 1 THEN 'matched' WHEN len(ids) > 1 THEN 'ambiguous'
        ELSE 'unmatched' END AS origin
FROM named LEFT JOIN (SELECT phrase, list(DISTINCT id) AS ids FROM longest GROUP BY phrase) USING (phrase)"""
