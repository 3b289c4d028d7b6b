"""DuckDB reference SQL for the expected contents of the ``streams`` tables after all input is processed."""

from colophon.plans.classification_sql import INDEX
from colophon.plans.loading_sql import JSON_DELIVERIES
from colophon.plans.registry_sql import LATEST_FEED_UPDATES, REGISTRY

_MESSAGES = """messages AS (
    SELECT DISTINCT update_id, lower(doi) AS doi, member_id, indexed_at,
        epoch_us(received_at) - epoch_us(indexed_at) AS lag,
        lag > 48 * 3600e6 AS late
    FROM registry_updates)"""

STREAM_NORMALIZE_SHARDS = f"""WITH {REGISTRY}
SELECT snapshot, file_path, item_no, doi, title, issn, abstract, member, issued
FROM typed WHERE snapshot NOTNULL AND NOT unconvertible"""

STREAM_CLASSIFY_WORKS = f"WITH {INDEX} SELECT work_id, updated_date, line_id, doi, is_research, proba FROM scored"

STREAM_UPSERT_WORKS = f"WITH {LATEST_FEED_UPDATES} FROM winners"

STREAM_LOAD_DELIVERIES = f"""WITH RECURSIVE {JSON_DELIVERIES}
SELECT line_id, unnest(record) FROM checked WHERE matches_glob AND sound"""

STREAM_DAILY_UPDATES = f"""WITH {_MESSAGES}
SELECT make_timestamp(epoch_us(indexed_at))::DATE AS indexed_day, member_id, count(*) AS updates,
    count(*) FILTER (late) AS late_updates, floor(max(lag) / 1e6)::BIGINT AS max_lag_seconds
FROM messages WHERE indexed_at NOTNULL GROUP BY 1, 2"""

STREAM_DEPOSIT_BURSTS = f"""WITH {_MESSAGES},
pauses AS (
    SELECT *,
        epoch_us(indexed_at) - lag(epoch_us(indexed_at)) OVER (PARTITION BY member_id ORDER BY indexed_at) AS pause
    FROM messages WHERE member_id NOTNULL AND NOT late),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800e6) OVER (PARTITION BY member_id ORDER BY indexed_at) AS burst FROM pauses)
SELECT member_id, min(indexed_at) AS first_at, max(indexed_at) AS last_at, count(*) AS updates,
    count(DISTINCT nullif(doi, '')) AS works
FROM numbered GROUP BY member_id, burst"""

STREAM_TAG_UPDATES = f"""WITH {INDEX}, {_MESSAGES}
SELECT update_id, doi, indexed_at, work_id, is_research, proba FROM messages LEFT JOIN doi_labels USING (doi)"""
