"""DuckDB reference queries for the expected results of ``citations``."""

from colophon.plans.classification_sql import INDEX
from colophon.plans.registry_sql import REGISTRY

_DOI_LINKS = f"""WITH {REGISTRY},
links AS (
    SELECT doi AS citing_doi, lower(entry.doi) AS cited_doi, issued, member, count(*) AS mentions
    FROM (SELECT doi, issued, member, unnest(reference) AS entry FROM works)
    WHERE cited_doi NOT IN ('', doi) GROUP BY ALL)"""

CITATION_LINKS = f"""{_DOI_LINKS}
SELECT citing_doi, cited_doi, mentions, works.doi NOTNULL AS resolved, (links.issued - works.issued)::INT AS lag_days,
    links.member = works.member AS same_member
FROM links LEFT JOIN works ON cited_doi = works.doi"""

CITATIONS_AFTER_RETRACTION = f"""{_DOI_LINKS},
retracted AS (
    SELECT lower(entry.doi) AS retracted_doi, list(DISTINCT doi) AS notice_dois, min(entry.updated) AS retracted_on
    FROM (SELECT doi, unnest(update_to) AS entry FROM works)
    WHERE lower(entry.type) = 'retraction' AND entry.doi != '' GROUP BY 1)
SELECT retracted_doi, len(notice_dois) AS notices, retracted_on, count(citing_doi) AS citing_works,
    count(*) FILTER (issued > retracted_on) AS citing_after
FROM retracted LEFT JOIN links ON cited_doi = retracted_doi AND NOT list_contains(notice_dois, citing_doi)
GROUP BY ALL"""

# The exact counts that ``approx_most_cited`` estimates.
EXACT_MENTIONS = f"""WITH {REGISTRY}
SELECT lower(entry.doi) AS cited_doi, count(*) AS mentions
FROM (SELECT unnest(reference) AS entry FROM typed WHERE is_latest) WHERE entry.doi != '' GROUP BY 1"""

_GRAPH = f"""WITH RECURSIVE {INDEX},
links AS MATERIALIZED (
    SELECT DISTINCT * FROM (SELECT work_id AS source, unnest(referenced_works) AS target FROM current_lines)
    WHERE source != target AND target IN (SELECT work_id FROM current_lines))"""

JOURNAL_IMPACT = f"""{_GRAPH},
citable AS (
    SELECT work_id, source_id, publication_year + unnest([1, 2]) AS impact_year
    FROM scored WHERE is_research AND source_id NOTNULL),
citing AS (SELECT target, publication_year, source_id AS journal FROM links JOIN current_lines ON source = work_id)
SELECT source_id, impact_year, count(DISTINCT work_id) AS citable_works, count(target) AS citations,
    count(*) FILTER (journal = source_id) AS journal_self_citations, citations / citable_works AS impact
FROM citable LEFT JOIN citing ON target = work_id AND publication_year = impact_year GROUP BY 1, 2"""

CITATION_RANK = f"""{_GRAPH},
research AS MATERIALIZED (SELECT work_id FROM scored WHERE is_research),
edges AS MATERIALIZED (SELECT * FROM links WHERE source IN (FROM research) AND target IN (FROM research)),
nodes AS MATERIALIZED (
    SELECT work_id, (SELECT count(*) FROM edges WHERE target = work_id) AS in_links,
        (SELECT count(*) FROM edges WHERE source = work_id) AS out_links, count(*) OVER () AS size
    FROM research),
ranks AS (
    SELECT 0 AS step, work_id, in_links, out_links, size, 1 / size AS score FROM nodes
    UNION ALL
    SELECT step + 1, work_id, in_links, out_links, size,
        15e-2 / size + 85e-2 * (coalesce(inflow, 0) + sum(IF(out_links = 0, score, 0)) OVER () / size)
    FROM ranks LEFT JOIN (
        SELECT target AS work_id, sum(score / out_links) AS inflow FROM ranks JOIN edges ON source = work_id GROUP BY 1
    ) USING (work_id) WHERE step < 20)
SELECT work_id, in_links, out_links, score FROM ranks WHERE step = 20"""

CITATION_COMPONENTS = f"""{_GRAPH},
edges AS MATERIALIZED (
    FROM links UNION SELECT target, source FROM links UNION SELECT work_id, work_id FROM current_lines),
spread AS (
    SELECT work_id, work_id AS label, true AS changed FROM current_lines
    UNION ALL
    SELECT target, min(label), min(label) < min(label) FILTER (source = target)
    FROM spread JOIN edges ON source = work_id WHERE (SELECT bool_or(changed) FROM spread) GROUP BY target)
SELECT work_id, min(label) AS component_id, count(*) OVER (PARTITION BY min(label)) AS component_size
FROM spread GROUP BY work_id"""

RETRACTION_REACH = f"""{_GRAPH},
reached (work_id, distance, nearest_retracted) USING KEY (work_id) AS (
    SELECT work_id, 0, work_id FROM current_lines WHERE (j ->> 'is_retracted') = 'true'
    UNION ALL
    SELECT source, min(distance) + 1, min(nearest_retracted) FROM reached JOIN links ON target = work_id
    WHERE source NOT IN (SELECT work_id FROM recurring.reached) GROUP BY source)
FROM reached"""

MERGE_CITATION_SOURCES = f"""{_DOI_LINKS}, {INDEX},
named AS MATERIALIZED (SELECT work_id, lower(doi) AS doi, referenced_works FROM current_lines WHERE doi != ''),
shared AS (SELECT doi FROM works INTERSECT SELECT doi FROM named),
both_sources AS (
    SELECT citing_doi, cited_doi, true AS deposited FROM links
    UNION ALL
    SELECT citing_doi, doi, false
    FROM (SELECT doi AS citing_doi, unnest(referenced_works) AS work_id FROM named) JOIN named USING (work_id)
    WHERE citing_doi != doi)
SELECT citing_doi, cited_doi, bool_or(deposited) AS in_registry, bool_or(NOT deposited) AS in_index,
    citing_doi IN (FROM shared) AND cited_doi IN (FROM shared) AS comparable
FROM both_sources GROUP BY 1, 2"""

CO_CITED_WORKS = f"""{_GRAPH},
cited AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY target) AS citers
    FROM links WHERE target IN (SELECT work_id FROM scored WHERE is_research))
SELECT a.target AS work_id,
    row_number() OVER (PARTITION BY a.target ORDER BY count(*) DESC, b.target)::INT AS related_rank,
    b.target AS related_id, count(*) AS co_citations, count(*) / sqrt(max(a.citers * b.citers)) AS similarity
FROM cited AS a JOIN cited AS b ON a.source = b.source AND a.target != b.target
GROUP BY a.target, b.target QUALIFY related_rank <= 10"""
