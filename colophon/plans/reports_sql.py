"""DuckDB reference SQL for the expected results of ``reports``."""

from colophon.plans.classification_sql import INDEX
from colophon.plans.registry_sql import REGISTRY

_WITH_JOINED_SOURCES = f"WITH {INDEX}, {REGISTRY}, joined AS (SELECT * FROM works LEFT JOIN doi_labels USING (doi))"

CLASSIFIED_WORKS = f"""{_WITH_JOINED_SOURCES}
SELECT doi, type AS registry_type, member, issued, coalesce(match_count, 0) AS match_count, work_id, is_research, proba
FROM joined"""

SOURCE_OVERLAP = f"""{_WITH_JOINED_SOURCES},
index_dois AS (SELECT lower(doi) AS doi, list(publication_year) AS years FROM current_lines WHERE doi != '' GROUP BY 1)
SELECT split_part(doi, '/', 1) AS doi_prefix, count(*) FILTER (works.doi = index_dois.doi) AS in_both,
    count(*) FILTER (index_dois.doi ISNULL) AS registry_only, count(*) FILTER (works.doi ISNULL) AS index_only,
    count(*) FILTER (list_bool_or([y != year(issued) FOR y IN years])) AS year_conflicts
FROM works FULL JOIN index_dois USING (doi) GROUP BY 1"""

RESEARCH_SHARE_BY_PUBLISHER = f"""{_WITH_JOINED_SOURCES},
articles AS (
    SELECT *, count(publisher) OVER (PARTITION BY member, publisher) AS uses
    FROM joined WHERE type = 'journal-article' AND member NOTNULL AND year(issued) >= 2014)
SELECT member, first(publisher ORDER BY uses DESC, publisher) AS publisher, count(*) AS articles,
    count(work_id) AS classified, count(*) FILTER (is_research) AS research_articles,
    research_articles / nullif(classified, 0) AS research_share,
    rank() OVER (ORDER BY research_articles DESC) AS research_rank
FROM articles GROUP BY member"""

FUNDER_OUTPUT = f"""{_WITH_JOINED_SOURCES},
entries AS (SELECT doi, is_research, is_referenced_by_count, unnest(funder) AS entry FROM joined),
credits AS (
    SELECT lower(entry.doi) AS funder_doi, doi, is_research, is_referenced_by_count,
        flatten(list(entry.award)) AS awards
    FROM entries WHERE entry.doi != '' GROUP BY 1, 2, 3, 4)
SELECT funder_doi, count(*) AS works, count(*) FILTER (is_research) AS research_works,
    sum(coalesce(is_referenced_by_count, 0))::BIGINT AS citations,
    len(list_distinct([nullif(upper(trim(a, ' ')), '') FOR a IN flatten(list(awards))])) AS awards
FROM credits GROUP BY funder_doi"""

PUBLISHER_COMPLETENESS = f"""WITH {REGISTRY}
SELECT member, type AS work_type, count(*) AS works, avg((abstract IS TRUE)::INT) AS abstract_share,
    avg((len(reference) > 0 IS TRUE)::INT) AS reference_share, avg((len(license) > 0 IS TRUE)::INT) AS license_share,
    avg((len(funder) > 0 IS TRUE)::INT) AS funder_share,
    avg((list_bool_or([a.orcid != '' FOR a IN author]) IS TRUE)::INT) AS orcid_share,
    avg((list_bool_or([len(a.affiliation) > 0 FOR a IN author]) IS TRUE)::INT) AS affiliation_share
FROM works GROUP BY 1, 2"""

OPEN_LICENSE_UPTAKE = f"""WITH {REGISTRY},
articles AS (
    SELECT member, year(issued)::INT AS issued_year, [l.delay_in_days FOR l IN license
        IF l.url ILIKE '%open-licenses.example/%' AND l.content_version IN ('vor', 'unspecified')] AS delays
    FROM works WHERE type = 'journal-article' AND issued NOTNULL)
SELECT member, issued_year, count(*) AS articles, count(*) FILTER (list_min(delays) <= 0) AS immediate_open,
    count(*) FILTER (list_min(delays) > 0) AS delayed_open,
    count(*) FILTER (len(delays) > 0 AND list_count(delays) = 0) AS unknown_delay,
    immediate_open / count(*) AS immediate_share
FROM articles GROUP BY 1, 2"""

PUBLICATION_DELAY = f"""WITH {REGISTRY},
delays AS (SELECT member, list_min([published_online, published_print]) - accepted AS delay FROM works)
SELECT member, count(*) FILTER (delay >= 0) AS works, count(*) FILTER (delay < 0) AS negative_delays,
    quantile_cont(delay, 0.5) FILTER (delay >= 0) AS median_days,
        quantile_cont(delay, 0.9) FILTER (delay >= 0) AS p90_days
FROM delays WHERE member NOTNULL AND delay NOTNULL GROUP BY member"""

AUTHOR_AFFILIATIONS = f"""WITH {REGISTRY},
authors AS (SELECT doi, generate_subscripts(author, 1)::INT AS author_no, unnest(author) AS person FROM works),
places AS (
    SELECT *, unnest(IF(len(person.affiliation) > 0, generate_series(1, len(person.affiliation)), [NULL]))::INT
        AS affiliation_no
    FROM authors),
ids AS (
    SELECT *, unnest(IF(len(place.id) > 0, generate_series(1, len(place.id)), [NULL]))::INT AS id_no
    FROM (SELECT *, person.affiliation[affiliation_no] AS place FROM places))
SELECT doi, author_no, affiliation_no, id_no, person.family, person.given, person.orcid, place.name AS affiliation_name,
    place.id[id_no].id AS org_id, place.id[id_no].id_type AS org_id_type
FROM ids"""

JOURNAL_ISSN_GROUPS = f"""WITH RECURSIVE {REGISTRY},
carried AS MATERIALIZED (
    SELECT DISTINCT * FROM (SELECT doi, upper(trim(unnest(string_split(issn, ',')), ' ')) AS issn FROM works)
    WHERE issn != ''),
together AS MATERIALIZED (SELECT DISTINCT a.issn, b.issn AS other FROM carried a JOIN carried b USING (doi)),
reach AS (
    FROM together UNION SELECT reach.issn, together.other FROM reach JOIN together ON reach.other = together.issn),
journals AS (SELECT issn, min(other) AS journal_issn, count(*) AS issn_count FROM reach GROUP BY issn)
SELECT DISTINCT issn, journal_issn, issn_count, count(*) OVER (PARTITION BY issn) AS issn_works,
    count(DISTINCT doi) OVER (PARTITION BY journal_issn) AS journal_works
FROM journals JOIN carried USING (issn)"""

RESEARCH_SHARE_BY_JOURNAL = f"""WITH {INDEX}
SELECT source_id, publication_year, count(*) AS works, count(*) FILTER (is_research) AS research_works,
    count(override_rule) AS overridden_works, avg(is_research::INT) AS research_share, avg(proba) AS mean_proba
FROM scored GROUP BY 1, 2"""

OPEN_ACCESS_BY_COUNTRY = f"""WITH {INDEX},
located AS (
    SELECT publication_year, has_oa_url, list_distinct(j ->> '$.authorships[*].institutions[*].country_code') AS known,
        IF(known = [], [NULL], known) AS countries
    FROM scored WHERE is_research)
SELECT country_code, publication_year, count(*) AS works, sum(has_oa_url)::BIGINT AS open_works,
    avg(has_oa_url) AS open_share, sum(1 / len(countries)) AS fractional_works
FROM (SELECT *, unnest(countries) AS country_code FROM located) GROUP BY 1, 2"""

FIELD_NORMALIZED_CITATIONS = f"""WITH {INDEX}
SELECT work_id, field_name, publication_year, citations, count(*) OVER same AS peers,
    citations / nullif(avg(citations) OVER same, 0) AS normalized_citations,
    (rank() OVER (same ORDER BY citations) - 1) / peers AS share_below,
    citations > 0 AND 10 * (rank() OVER (same ORDER BY citations DESC) - 1) < peers AS top_decile
FROM (SELECT *, j ->> 'field' AS field_name, is_referenced_by_count AS citations FROM scored)
WHERE is_research AND field_name NOTNULL WINDOW same AS (PARTITION BY field_name, publication_year)"""

_AUTHOR_IDS = "list_distinct(j ->> '$.authorships[*].author.id')"

AUTHOR_H_INDEX = f"""WITH {INDEX},
authors AS (
    SELECT author_id, list(citations ORDER BY citations DESC) AS every,
        coalesce(list(citations ORDER BY citations DESC) FILTER (is_research), []) AS research
    FROM (SELECT unnest({_AUTHOR_IDS}) AS author_id, is_referenced_by_count AS citations, is_research FROM scored)
    GROUP BY author_id)
SELECT author_id, len(every) AS works, len(list_filter(every, lambda c, i: c >= i)) AS h_index,
    len(research) AS research_works, len(list_filter(research, lambda c, i: c >= i)) AS research_h_index
FROM authors"""

INSTITUTION_COLLABORATION = f"""WITH {INDEX},
members AS (
    SELECT work_id, publication_year AS year, len(team) AS size, unnest(team) AS institution
    FROM (SELECT *, list_distinct(j ->> '$.authorships[*].institutions[*].id') AS team FROM scored WHERE is_research))
SELECT a.institution AS institution_a, b.institution AS institution_b, count(*) AS joint_works,
    sum(1 / (a.size - 1)) AS link_strength, min(a.year) AS first_year, max(a.year) AS last_year
FROM members a JOIN members b ON a.work_id = b.work_id AND a.institution < b.institution GROUP BY 1, 2"""

# The exact counts that ``approx_distinct_authors`` estimates.
EXACT_DISTINCT_AUTHORS = f"""WITH {INDEX}
SELECT source_id, publication_year, count(*) AS works, len(list_distinct(flatten(list({_AUTHOR_IDS})))) AS authors
FROM scored WHERE is_research AND source_id NOTNULL GROUP BY source_id, ROLLUP (publication_year)"""
