"""DuckDB reference queries for the jobs in :mod:`nthwise.jobs.classification`."""

from nthwise.jobs.inputs_sql import (
    ANIMAL_CELLS,
    IS_VALID_LABEL,
    LABELLED,
    MARKER_VALIDATION_ERROR,
    MARKER_EXAMPLES,
    TRAIT_EXAMPLES,
    naive_bayes_ctes,
    ranked_sql,
    percentile_sql,
)

TRAIT_MODEL = f"""{naive_bayes_ctes(TRAIT_EXAMPLES, TRAIT_EXAMPLES, 32)},
    all_pairs AS (
        SELECT label, feature::INT AS feature, c, coalesce(m, 0) AS set_rows, log_prior, (set_rows + 1) / (c + 2) AS p
        FROM (SELECT *, unnest(range(32)) AS feature FROM classes) LEFT JOIN seen USING (label, feature))"""
_MARKER_MODEL = naive_bayes_ctes(MARKER_EXAMPLES, MARKER_EXAMPLES, 4096)

VALIDATE_EXAMPLES = f"""
SELECT panel_id, label::DOUBLE AS label, coalesce(
    {MARKER_VALIDATION_ERROR}, CASE WHEN label IS NULL THEN 'unlabelled' WHEN {IS_VALID_LABEL} THEN 'ok' ELSE 'bad_label' END) AS status
FROM marker_panels"""

ACTIVE_FEATURES = f"""
SELECT source, id AS example_id, unnest(active)::INT AS feature, label FROM (
    SELECT 'trait_sheets' AS source, id, label, active FROM {TRAIT_EXAMPLES}
    UNION ALL SELECT 'marker_panels', id, label, active FROM {MARKER_EXAMPLES})
WHERE {LABELLED}"""

TRAINING_SUMMARY = f"""
SELECT count(*) AS total_rows, count(active) AS usable_rows, count(*) FILTER ({LABELLED}) AS training_rows,
       (max(label) FILTER ({LABELLED}) + 1)::INT AS num_classes,
       (count(DISTINCT label) FILTER ({LABELLED}))::INT AS classes_present,
       (SELECT min(len(features))::INT FROM trait_sheets) AS min_width,
       (SELECT max(len(features))::INT FROM trait_sheets) AS max_width
FROM {TRAIT_EXAMPLES}"""

CLASS_PRIORS = f"""
WITH {TRAIT_MODEL}
SELECT label, coalesce(c, 0) AS class_rows, log_prior
FROM (SELECT unnest(range(max(label)::INT + 1))::DOUBLE AS label FROM classes) LEFT JOIN classes USING (label)"""

NB_FIT = f"""
WITH {TRAIT_MODEL}
SELECT label, feature, c AS class_rows, set_rows, log_prior, ln(p) AS log_likelihood FROM all_pairs"""

NB_SPARSE_FIT = f"""
WITH {_MARKER_MODEL}
SELECT label, feature, c AS class_rows, m AS set_rows, log_prior, ln((m + 1) / (c + 2)) AS log_likelihood
FROM (SELECT label, feature, m FROM seen UNION ALL SELECT label, -1, 0 FROM classes) JOIN classes USING (label)"""

NB_PREDICT = f"""
WITH {TRAIT_MODEL} SELECT sheet_id, prediction, score FROM trait_sheets LEFT JOIN winners ON id = sheet_id"""

NB_SPARSE_PREDICT = f"""
WITH {_MARKER_MODEL} SELECT panel_id, prediction, score FROM marker_panels LEFT JOIN winners ON id = panel_id"""

NB_MEDIAN_SPLIT_CLASSIFY = f"""
WITH cells AS (FROM {ANIMAL_CELLS} WHERE isfinite(value)),
medians AS (SELECT col_index, {percentile_sql(50)} AS median FROM {ranked_sql("cells", "col_index")} GROUP BY col_index),
above AS (
    SELECT animal_id, list(col_index) AS listed
    FROM cells JOIN medians USING (col_index) WHERE value > median GROUP BY ALL),
examples AS (
    SELECT animal_id AS id, species::DOUBLE AS label, coalesce(listed, []) AS active
    FROM animals LEFT JOIN above USING (animal_id)),
{naive_bayes_ctes("examples", "examples", 8)}
SELECT id AS animal_id, prediction, score FROM winners"""

NB_WEIGHTS = f"""
WITH {TRAIT_MODEL}
SELECT label, feature, ln(1 - p) AS log_absent, ln(p / (1 - p)) AS weight,
       sum(ln(1 - p)) OVER (PARTITION BY label) AS absent_sum, absent_sum + log_prior AS intercept
FROM all_pairs"""

NB_RAW_SCORES = f"WITH {TRAIT_MODEL} SELECT id AS sheet_id, label, score FROM scores"

NB_TOP_FEATURES = f"""
WITH {_MARKER_MODEL},
contrasts AS (SELECT label, feature, m, (sum(m) OVER (PARTITION BY feature) - m)::BIGINT AS r FROM seen)
SELECT label, (row_number() OVER (PARTITION BY label ORDER BY (m + 1) / (r + 1) DESC, feature))::INT AS place,
       feature, m AS set_rows, r AS other_rows,
       ((m + 1) / (c + 2)) / ((r + 1) / ((SELECT count(*) FROM training) - c + 2)) AS ratio
FROM contrasts JOIN classes USING (label) QUALIFY place <= 20"""

NB_EXPLAIN_PREDICTIONS = f"""
WITH {TRAIT_MODEL},
pulls AS (
    SELECT id, prediction, second.label AS runner_up, won.feature,
           CASE WHEN list_contains(active, won.feature) THEN ln(won.p) - ln(lost.p)
                ELSE ln(1 - won.p) - ln(1 - lost.p) END AS pull
    FROM probes JOIN winners USING (id) JOIN (FROM scores WHERE place = 2) AS second USING (id)
    JOIN all_pairs AS won ON won.label = prediction
    JOIN all_pairs AS lost ON lost.label = second.label AND lost.feature = won.feature
    WHERE probes.label IS NULL)
SELECT id AS sheet_id, prediction, runner_up, feature, pull FROM pulls
QUALIFY row_number() OVER (PARTITION BY id ORDER BY round(pull, 9) DESC, feature) = 1"""

NB_LABEL_AUDIT = f"""
WITH answers AS (
    SELECT id, label, feature, list_contains(active, feature)::INT AS answer
    FROM (SELECT *, unnest(range(32)) AS feature FROM {TRAIT_EXAMPLES} WHERE {LABELLED})),
counts AS (SELECT label AS class, feature, count(*) AS class_rows, sum(answer) AS set_rows FROM answers GROUP BY ALL),
of_others AS (
    SELECT id, label, class, answer, (class = label)::INT AS own, class_rows - own AS c, set_rows - own * answer AS m
    FROM answers JOIN counts USING (feature)),
scores AS (
    SELECT id, label, class, ln(c) + sum(ln(if(answer = 1, m + 1, c - m + 1) / (c + 2))) AS score
    FROM of_others WHERE c > 0 GROUP BY id, label, class, c)
SELECT id AS sheet_id, label, first(class ORDER BY round(score, 9) DESC, class) AS suggested_label,
       max(score) - max(score) FILTER (class = label) AS margin
FROM scores GROUP BY id, label HAVING margin > ln(100)"""

BEST_SPLIT_THRESHOLDS = f"""
WITH counts AS (
    SELECT col_name, species, value, count(*) AS here
    FROM {ANIMAL_CELLS} JOIN animals USING (animal_id) WHERE species IS NOT NULL AND isfinite(value) GROUP BY ALL),
sides AS (
    SELECT col_name, value, sum(coalesce(here, 0)) OVER (PARTITION BY col_name, species ORDER BY value) AS below,
           sum(here) OVER (PARTITION BY col_name, species) - below AS above
    FROM (SELECT DISTINCT col_name, species FROM counts)
    JOIN (SELECT DISTINCT col_name, value FROM counts) USING (col_name)
    LEFT JOIN counts USING (col_name, species, value)),
candidates AS (
    SELECT col_name, sum(below + above)::BIGINT AS n, value AS threshold, sum(above)::BIGINT AS n_above,
           (sum(below) * (1 - sum(below ** 2) / sum(below) ** 2)
               + sum(above) * (1 - sum(above ** 2) / sum(above) ** 2)) / n AS impurity
    FROM sides GROUP BY col_name, value HAVING n_above > 0)
FROM candidates QUALIFY row_number() OVER (PARTITION BY col_name ORDER BY round(impurity, 9), threshold) = 1"""
