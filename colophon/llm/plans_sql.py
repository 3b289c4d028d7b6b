"""Brute-force DuckDB reference queries for the ``plans`` that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

_LOWER_TEXT = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_WORD = r"'[^\x20\x09-\x0D]+'"

SUBSTRING_DEDUP = f"""WITH
split AS (SELECT doc_id, regexp_extract_all(text, {_WORD}) AS list FROM documents),
words AS (SELECT doc_id, generate_subscripts(list, 1) AS place, unnest(list) AS word FROM split),
windows AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS run
    FROM words),
judged AS (
    SELECT *, len(run) = 20 AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS repeats
    FROM windows),
covered AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""

EXACT_DEDUP = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
    sha256(content) AS text_sha256
FROM (SELECT doc_id, {_LOWER_TEXT} AS content FROM documents) WINDOW copies AS (PARTITION BY content)"""

WARC_ROUND_TRIP = """WITH
payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
responses AS (
    SELECT *, IF(strlen(payload) >= 1000, max(page_id) OVER (PARTITION BY payload), page_id) AS response FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    IF(response = page_id, 'response', 'revisit') AS record_type, nullif(response, page_id) AS refers_to
FROM responses"""

NEAR_DEDUP = f"""WITH RECURSIVE
sets AS MATERIALIZED (
    SELECT doc_id, list_distinct([
        array_to_string(words[start:start + 3], ' ')
        FOR start IN generate_series(1, greatest(len(words) - 3, least(len(words), 1)))]) AS shingles
    FROM (SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, {_WORD}) AS words FROM documents)),
entries AS MATERIALIZED (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS source, b.doc_id AS target FROM entries AS a JOIN entries AS b USING (shingle)
    GROUP BY 1, 2 HAVING 100 * count(*) >= 80 * (max(a.size + b.size) - count(*))),
reachable AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION
    SELECT doc_id, target FROM reachable JOIN links ON source = other)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reachable GROUP BY doc_id) USING (doc_id)"""

# DuckDB has no CRC-32, so it is computed bit by bit; 3988292384 is the reversed polynomial.
IMPORTANCE_RESAMPLING = rf"""WITH
texts AS (SELECT doc_id, text FROM documents UNION ALL SELECT NULL, text FROM benchmark),
words AS MATERIALIZED (
    SELECT doc_id, unnest(regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS word FROM texts),
spellings AS (
    SELECT word, flatten([
        [('0x' || pair)::BIGINT >> place & 1 FOR place IN range(8)]
        FOR pair IN regexp_extract_all(hex(encode(word)), '..')]) AS bits
    FROM (SELECT DISTINCT word FROM words)),
hashed AS (
    SELECT word, xor(4294967295, list_reduce(
        bits, lambda crc, digit: xor(crc >> 1, (xor(crc, digit) & 1) * 3988292384), 4294967295)) % 10000 AS bucket
    FROM spellings),
features AS MATERIALIZED (SELECT doc_id, bucket FROM words JOIN hashed USING (word)),
gains AS (
    SELECT bucket, floor(1000 * ln(
        (t + 1)::DOUBLE * (sum(s) OVER () + 10000) / ((s + 1)::DOUBLE * (sum(t) OVER () + 10000)))) AS gain
    FROM (SELECT bucket, count(doc_id) AS s, count(*) - s AS t FROM features GROUP BY bucket)),
scores AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(floor(sum(gain) / n_features), 0)::BIGINT AS weight,
        weight + floor(-1000 * ln(-ln(
            (('0x' || sha256('2024:' || doc_id)[:8])::BIGINT + 0.5::DOUBLE) / 4294967296)))::BIGINT AS score
    FROM documents LEFT JOIN features USING (doc_id) LEFT JOIN gains USING (bucket) GROUP BY doc_id),
drawn AS (
    SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank FROM scores WHERE n_features >= 20
    QUALIFY rank <= 10 * count(*) OVER () // 100)
SELECT * FROM scores LEFT JOIN drawn USING (doc_id)"""
