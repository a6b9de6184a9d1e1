"""DuckDB reference queries for the jobs in :mod:`nthwise.jobs.evaluation`."""

from nthwise.jobs.inputs_sql import (
    LABELLED,
    MARKER_EXAMPLES,
    TRAIT_EXAMPLES,
    held_out,
    naive_bayes_ctes,
)

_HELD_OUT_PROBABILITIES = f"""{naive_bayes_ctes(*held_out(TRAIT_EXAMPLES), 32)},
    probabilities AS (SELECT *, exp(score) / sum(exp(score)) OVER (PARTITION BY id) AS p FROM scores)"""

NB_CROSS_VALIDATION = f"""
WITH tested AS (SELECT id, label, active, (id % 5 + 5) % 5 AS fold FROM {TRAIT_EXAMPLES} WHERE {LABELLED}),
others AS (SELECT label, active, unnest(list_filter(range(5), lambda other: other <> tested.fold)) AS fold FROM tested),
{naive_bayes_ctes("others", "tested", 32, model="fold")}
SELECT model::INT AS fold, truth AS label, prediction, count(*) AS n FROM winners GROUP BY ALL"""

NB_DAILY_BACKTEST = f"""
WITH tested AS (FROM {TRAIT_EXAMPLES} WHERE {LABELLED}),
earlier AS (
    SELECT days.day, label, active
    FROM (SELECT DISTINCT day FROM tested) AS days JOIN tested ON tested.day < days.day),
{naive_bayes_ctes("earlier", "tested", 32, model="day")}
SELECT model AS day, training_rows, count(*) AS tested, count(*) FILTER (prediction = truth) AS correct
FROM winners JOIN (SELECT model, count(*) AS training_rows FROM training GROUP BY ALL) USING (model) GROUP BY ALL"""

NB_CLASS_AUC = f"""
WITH {_HELD_OUT_PROBABILITIES},
ranked AS (
    SELECT label, truth = label AS positive, (rank() OVER upwards + count(*) OVER upwards) / 2 AS mean_rank
    FROM probabilities WINDOW upwards AS (PARTITION BY label ORDER BY round(p, 9)))
SELECT label, count(*) FILTER (positive) AS positives, count(*) FILTER (NOT positive) AS negatives,
       (sum(mean_rank) FILTER (positive) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM classes LEFT JOIN ranked USING (label) GROUP BY label"""

NB_CONFIDENCE_DECILES = f"""
WITH {_HELD_OUT_PROBABILITIES},
ranked AS (
    SELECT *, row_number() OVER (ORDER BY round(p, 9), id) AS rank, count(*) OVER () AS total
    FROM probabilities WHERE place = 1)
SELECT ((10 * rank + total - 1) // total)::INT AS decile, count(*) AS n,
       count(*) FILTER (label = truth) AS correct, avg(p) AS mean_confidence
FROM ranked GROUP BY ALL"""

NB_SMOOTHING_SEARCH = f"""
WITH examples AS (SELECT *, unnest([0.01, 0.1, 0.5, 1, 2]::DOUBLE[]) AS strength FROM {MARKER_EXAMPLES}),
{naive_bayes_ctes(*held_out("examples"), 4096, smoothing="model", model="strength")}
SELECT model AS smoothing, count(*) AS tested, count(*) FILTER (prediction = truth) AS correct,
       row_number() OVER (ORDER BY correct DESC, model DESC) = 1 AS best
FROM winners GROUP BY model"""
