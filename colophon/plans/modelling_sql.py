"""DuckDB reference queries for the ``modelling`` plans whose results can be reproduced exactly."""

from colophon.plans.classification_sql import FEATURE_COLUMNS, INDEX, SUPPLIED_PROBA

_FEATURE_VALUES = f"""feature_values AS MATERIALIZED (
    SELECT * FROM (SELECT line_id, updated_date, {FEATURE_COLUMNS} FROM labelled_lines)
    UNPIVOT (value FOR feature IN ({FEATURE_COLUMNS})))"""

_WITH_VERDICTS = f"""WITH {INDEX},
verdicts AS (
    SELECT work_id, last(is_research ORDER BY labeled_at, label_id) AS verdict
    FROM work_labels WHERE is_research NOTNULL GROUP BY work_id),
curated AS (SELECT * FROM scored LEFT JOIN verdicts USING (work_id))"""

# Input data for the training plans.
WORKS_WITH_VERDICTS = f"""{_WITH_VERDICTS}
SELECT work_id, publication_year, verdict, override_rule, is_research, [{FEATURE_COLUMNS}] AS features FROM curated"""

SCORE_WITH_SUPPLIED_MODEL = f"""WITH {INDEX}
SELECT line_id, work_id, doi, model_proba, override_rule, proba, is_research FROM labelled_lines"""

SCORE_WITH_FOREST = f"""WITH RECURSIVE {INDEX}, {_FEATURE_VALUES},
walk AS (
    SELECT line_id, unnest((SELECT list(node_id) FROM forest_nodes WHERE is_root)) AS node_id FROM labelled_lines
    UNION ALL
    SELECT line_id, IF(value <= threshold, left_id, right_id)
    FROM walk JOIN forest_nodes USING (node_id) JOIN feature_values USING (line_id, feature) WHERE leaf_proba ISNULL),
means AS (SELECT line_id, avg(leaf_proba) AS mean FROM walk JOIN forest_nodes USING (node_id) GROUP BY line_id)
SELECT line_id, work_id, mean AS model_proba, IF(override_rule ISNULL, mean, 0) AS proba,
    (override_rule ISNULL AND mean >= 0.5) IS TRUE AS is_research
FROM means JOIN labelled_lines USING (line_id)"""

COMPARE_MODELS = f"""WITH {INDEX},
rescored AS (
    SELECT *, {SUPPLIED_PROBA} AS other
    FROM (SELECT *, unnest((SELECT list(linear_models) FROM linear_models), max_depth := 2) FROM scored))
SELECT model_name, publication_year, count(*) AS works, count(*) FILTER (other >= 0.5) AS research_works,
    count(*) FILTER (other >= 0.5 AND proba < 0.5) AS to_research,
    count(*) FILTER (other < 0.5 AND proba >= 0.5) AS to_editorial, avg(abs(other - proba)) AS mean_abs_change
FROM rescored GROUP BY 1, 2"""

EVALUATE_CLASSIFIER = f"""{_WITH_VERDICTS},
settings AS (SELECT unnest([true, false]) AS with_overrides, range::INT AS threshold_pct FROM range(10, 100, 10)),
predictions AS (
    SELECT with_overrides, threshold_pct, verdict,
        IF(with_overrides, proba, model_proba) >= threshold_pct / 100 AS predicted
    FROM settings LEFT JOIN curated ON verdict NOTNULL)
SELECT with_overrides, threshold_pct,
    count(*) FILTER (predicted AND verdict) AS true_pos, count(*) FILTER (predicted AND NOT verdict) AS false_pos,
    count(*) FILTER (NOT predicted AND verdict) AS false_neg,
        count(*) FILTER (NOT predicted AND NOT verdict) AS true_neg,
    true_pos / nullif(true_pos + false_pos, 0) AS precision_score,
        true_pos / nullif(true_pos + false_neg, 0) AS recall_score,
    2 * true_pos / nullif(2 * true_pos + false_pos + false_neg, 0) AS f1_score
FROM predictions GROUP BY 1, 2"""

OVERRIDE_AUDIT = f"""WITH {INDEX}
SELECT override_rule, lower(issue) AS issue_text, count(*) AS works, count(DISTINCT source_id) AS journals,
    count(*) FILTER (model_proba >= 0.5) AS reversed_works, avg(model_proba) AS mean_model_proba
FROM scored WHERE override_rule NOTNULL GROUP BY 1, 2"""

FEATURE_DRIFT = f"""WITH {INDEX}, {_FEATURE_VALUES},
cells AS (
    SELECT strftime(updated_date, '%Y-%m') AS updated_month, feature, bin, count(*) AS line_count,
        count(*) FILTER (bin = IF(value <= 0, 0, least(len(bin(value)), 6))) AS hits
    FROM (SELECT *, unnest(range(7)) AS bin FROM feature_values) GROUP BY 1, 2, 3),
shares AS (
    SELECT *, (hits + 1) / (line_count + 7) AS p, (sum(hits) OVER whole + 1) / (sum(line_count) OVER whole + 7) AS q
    FROM cells WINDOW whole AS (PARTITION BY feature, bin))
SELECT updated_month, feature, line_count, sum((p - q) * ln(p / q)) AS drift FROM shares GROUP BY ALL"""

CLASSIFIER_CALIBRATION = f"""{_WITH_VERDICTS}
SELECT least(floor(model_proba * 10) + 1, 10)::INT AS decile, count(*) AS works, avg(model_proba) AS mean_proba,
    count(*) FILTER (verdict) / count(*) AS research_share,
    avg(IF(verdict, 1 - model_proba, model_proba) ** 2) AS brier_score
FROM curated WHERE verdict NOTNULL GROUP BY 1"""

CURATOR_AGREEMENT = """WITH latest AS (
    SELECT work_id, curator, last(is_research ORDER BY labeled_at, label_id) AS verdict
    FROM work_labels WHERE work_id NOTNULL AND curator NOTNULL AND is_research NOTNULL GROUP BY 1, 2)
SELECT own.curator, count(DISTINCT own.work_id) AS works, count(other.verdict) AS other_verdicts,
    count(*) FILTER (own.verdict = other.verdict) AS agreeing, avg((own.verdict = other.verdict)::INT) AS agreement
FROM latest own LEFT JOIN latest other ON own.work_id = other.work_id AND own.curator != other.curator GROUP BY 1"""

LABEL_STABILITY = f"""WITH {INDEX},
histories AS (
    SELECT list({{'day': updated_date, 'year': publication_year, 'label': is_research}}
        ORDER BY updated_date, line_id) AS h
    FROM labelled_lines WHERE work_id NOTNULL GROUP BY work_id)
SELECT h[-1].year AS publication_year, count(*) AS works, count(*) FILTER (h[1].day != h[-1].day) AS revised_works,
    count(*) FILTER (h[1].label < h[-1].label) AS to_research,
        count(*) FILTER (h[1].label > h[-1].label) AS to_editorial
FROM histories GROUP BY 1"""

NEAREST_NEIGHBOR_LABELS = f"""{_WITH_VERDICTS},
points AS MATERIALIZED (
    SELECT work_id, verdict, override_rule, [ln(1 + x) FOR x IN [{FEATURE_COLUMNS}]] AS place FROM curated),
nearest AS (
    SELECT a.work_id, a.override_rule, b.verdict FROM points a JOIN points b ON a.verdict ISNULL AND b.verdict NOTNULL
    QUALIFY row_number() OVER (PARTITION BY a.work_id
        ORDER BY round(list_sum([abs(a.place[i] - b.place[i]) FOR i IN range(1, 11)]), 10), b.work_id) <= 15)
SELECT work_id, count(*)::INT AS neighbors, avg(verdict::INT) AS model_proba,
    model_proba >= 0.5 AND override_rule ISNULL AS is_research
FROM nearest GROUP BY work_id, override_rule"""
