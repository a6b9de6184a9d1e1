"""DuckDB SQL equivalents of the jobs in :mod:`nthwise.jobs.standings`."""

from nthwise.jobs.inputs import ATTRIBUTES
from nthwise.jobs.inputs_sql import ANIMAL_CELLS, deduplicated_readings_sql

_PERCENTILE_RANKS = ",\n".join(
    f"CASE WHEN {name} IS NOT NULL THEN "
    f"count({name}) OVER (ORDER BY {name} + 0.0) / count({name}) OVER () END AS {name}"
    for name in ATTRIBUTES
)

VALUE_STANDING = f"""
WITH population AS (
    SELECT weight, count(*) AS n, sum(n) OVER (ORDER BY weight) AS at_or_below
    FROM (SELECT weight_kg + 0.0 AS weight FROM animals WHERE weight_kg IS NOT NULL) GROUP BY weight),
placed AS (
    SELECT reading_id, coalesce(at_or_below, 0) AS at_or_below, CASE WHEN weight = value THEN n ELSE 0 END AS ties
    FROM {deduplicated_readings_sql("true")} ASOF LEFT JOIN population ON value >= weight)
SELECT reading_id, (at_or_below - ties + 1)::BIGINT AS rank, ties FROM placed"""

PERCENTILE_RANK_TRANSFORM = f"SELECT animal_id, {_PERCENTILE_RANKS} FROM animals"

RANK_CORRELATIONS = f"""
WITH used AS (
    FROM {ANIMAL_CELLS} WHERE col_name <> 'swim_speed' AND isfinite(value)
    QUALIFY count(*) OVER (PARTITION BY animal_id) = 7),
ranked AS (
    SELECT animal_id, col_index, col_name, (rank() OVER upwards + count(*) OVER upwards) / 2 AS mean_rank
    FROM used WINDOW upwards AS (PARTITION BY col_index ORDER BY value))
SELECT a.col_name AS col_a, b.col_name AS col_b, count(*) AS n, nullif(corr(a.mean_rank, b.mean_rank), 'NaN') AS rho
FROM ranked AS a JOIN ranked AS b ON a.animal_id = b.animal_id AND a.col_index < b.col_index GROUP BY ALL"""

OVERALL_RANKING = """
SELECT animal_id, place_sum, rank() OVER (ORDER BY place_sum) AS overall_rank FROM (
    SELECT animal_id, rank() OVER (ORDER BY weight_kg + 0.0 DESC) + rank() OVER (ORDER BY softness + 0.0 DESC)
           + rank() OVER (ORDER BY range_km + 0.0 DESC) + rank() OVER (ORDER BY temper + 0.0 DESC) AS place_sum
    FROM animals WHERE isfinite(weight_kg) AND isfinite(softness) AND isfinite(range_km) AND isfinite(temper))"""

DISTRIBUTION_DRIFT = f"""
WITH weekly AS (
    SELECT station, date_trunc('week', day)::DATE AS week_start, value
    FROM {deduplicated_readings_sql("station IS NOT NULL AND measured_at IS NOT NULL AND isfinite(value)")}),
pooled AS (SELECT *, 1 AS later FROM weekly UNION ALL SELECT station, week_start + 7, value, 0 FROM weekly),
shares AS (
    SELECT station, week_start, sum(1 - later) OVER both_weeks AS n_before, sum(later) OVER both_weeks AS n,
           sum(1 - later) OVER upwards / n_before AS share_before, sum(later) OVER upwards / n AS share_now
    FROM pooled
    WINDOW both_weeks AS (PARTITION BY station, week_start),
           upwards AS (PARTITION BY station, week_start ORDER BY value))
SELECT station, week_start, n_before::BIGINT AS n_before, n::BIGINT AS n, max(abs(share_now - share_before)) AS distance
FROM shares WHERE n > 0 AND n_before > 0 GROUP BY ALL"""

SPECIES_RANK_TESTS = f"""
WITH ranked AS (
    SELECT col_name, species, (rank() OVER upwards + count(*) OVER upwards) / 2 AS mean_rank,
           count(*) OVER (PARTITION BY col_name, value) AS tied
    FROM {ANIMAL_CELLS} JOIN animals USING (animal_id) WHERE species IS NOT NULL AND isfinite(value)
    WINDOW upwards AS (PARTITION BY col_name ORDER BY value)),
per_species AS (
    SELECT col_name, count(*) AS size, sum(mean_rank) AS rank_sum, sum(tied * tied - 1) AS tie_term
    FROM ranked GROUP BY col_name, species)
SELECT col_name, count(*) AS "groups", sum(size)::BIGINT AS n,
       (12 / (n * (n + 1)) * sum(rank_sum ** 2 / size) - 3 * (n + 1))
           / nullif(1 - sum(tie_term) / nullif(n ** 3 - n, 0), 0) AS h_statistic,
       h_statistic / (n - 1) AS effect
FROM per_species GROUP BY col_name"""

STATION_CALIBRATION = f"""
WITH used AS {deduplicated_readings_sql("station IS NOT NULL AND isfinite(value)")},
placed AS (
    SELECT *, count(*) OVER (PARTITION BY station) AS n,
           (count(*) OVER (PARTITION BY station ORDER BY value) * count(*) OVER () + n - 1) // n AS rank
    FROM used)
SELECT reading_id, station, value, calibrated
FROM placed JOIN (SELECT row_number() OVER (ORDER BY value) AS rank, value AS calibrated FROM used) USING (rank)"""

_IS_DOMINATED = """rival.point <> own.point AND rival.weight_kg >= own.weight_kg AND rival.softness >= own.softness
    AND rival.range_km >= own.range_km AND rival.temper >= own.temper"""

PARETO_FRONTS = f"""
WITH everyone AS (
    SELECT animal_id, weight_kg, softness, range_km, temper, [weight_kg, softness, range_km, temper] AS point
    FROM animals WHERE isfinite(weight_kg) AND isfinite(softness) AND isfinite(range_km) AND isfinite(temper)),
behind_first AS (FROM everyone AS own SEMI JOIN everyone AS rival ON {_IS_DOMINATED}),
behind_second AS (FROM behind_first AS own SEMI JOIN behind_first AS rival ON {_IS_DOMINATED}),
behind_third AS (FROM behind_second AS own SEMI JOIN behind_second AS rival ON {_IS_DOMINATED})
SELECT animal_id, count(*)::INT AS front, weight_kg, softness, range_km, temper
FROM (FROM everyone UNION ALL FROM behind_first UNION ALL FROM behind_second UNION ALL FROM behind_third)
GROUP BY ALL HAVING front <= 3"""

KEY_TRENDS = f"""
WITH used AS (
    SELECT DISTINCT reading_id, animal_id, measured_at, value + 0.0 AS value
    FROM readings WHERE animal_id IS NOT NULL AND measured_at IS NOT NULL AND isfinite(value))
SELECT animal_id, count(*) FILTER (a.reading_id = b.reading_id) AS n,
       count(*) FILTER (a.measured_at < b.measured_at AND a.value < b.value) AS rising,
       count(*) FILTER (a.measured_at < b.measured_at AND a.value > b.value) AS falling,
       (rising - falling) / nullif(sqrt(
           (count(*) FILTER (a.measured_at < b.measured_at))::DOUBLE * count(*) FILTER (a.value < b.value)), 0) AS tau
FROM used AS a JOIN used AS b USING (animal_id) GROUP BY animal_id HAVING n > 1"""
