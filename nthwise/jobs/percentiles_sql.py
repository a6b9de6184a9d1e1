"""DuckDB reference queries for the jobs in :mod:`nthwise.jobs.percentiles`."""

from nthwise.jobs.inputs import ATTRIBUTES
from nthwise.jobs.inputs_sql import (
    ANIMAL_CELLS,
    TALLY_RANK_RANGES,
    ranked_sql,
    percentile_sql,
    deduplicated_readings_sql,
)

_FINITE_BY_STATION = deduplicated_readings_sql(
    "station IS NOT NULL AND isfinite(value)"
)

COLUMN_PERCENTILES = f"""
WITH ranked AS {ranked_sql(ANIMAL_CELLS, "col_name")},
wanted AS (SELECT col_name, unnest(range(1, 101)) AS p, total FROM ranked WHERE rank = 1)
SELECT col_name, p::INT AS "percent", total AS n, value
FROM (SELECT col_name, p, (p * total + 99) // 100 AS rank FROM wanted) JOIN ranked USING (col_name, rank)"""

KEY_QUARTILES = f"""
SELECT animal_id, count(*) AS n, min(value) AS min_value, {percentile_sql(25)} AS q1, {percentile_sql(50)} AS median,
       {percentile_sql(75)} AS q3, max(value) AS max_value
FROM {ranked_sql(deduplicated_readings_sql("animal_id IS NOT NULL"), "animal_id")} GROUP BY animal_id"""

WEIGHTED_PERCENTILES = f"""
SELECT col_index, p AS "percent", total::BIGINT AS total, ((p * total + 99) // 100)::BIGINT AS rank, value
FROM (SELECT *, unnest([1, 5, 25, 50, 75, 95, 99]) AS p FROM {TALLY_RANK_RANGES})
WHERE rank BETWEEN first_rank AND last_rank"""

GROUP_MEDIAN_ROLLUP = f"""
WITH housed AS (SELECT site, species, value FROM {deduplicated_readings_sql("true")} LEFT JOIN animals USING (animal_id)),
levels AS (
    SELECT 'species' AS level, site, species, value FROM housed
    UNION ALL SELECT 'site', site, NULL, value FROM housed
    UNION ALL SELECT 'all', NULL, NULL, value FROM housed)
SELECT level, site, species, count(*) AS n, {percentile_sql(50)} AS median
FROM {ranked_sql("levels", "level, site, species")} GROUP BY level, site, species"""

MEDIAN_CONFIDENCE_INTERVALS = f"""
WITH ranked AS (
    SELECT *, floor((total - 1.959963984540054 * sqrt(total)) / 2) AS places
    FROM {ranked_sql(deduplicated_readings_sql("station IS NOT NULL"), "station")})
SELECT station, count(*) AS n, max(value) FILTER (rank = places) AS low, {percentile_sql(50)} AS median,
       max(value) FILTER (rank = total + 1 - places) AS high
FROM ranked GROUP BY station"""

ROLLING_WEEK_PERCENTILES = f"""
WITH used AS {deduplicated_readings_sql("station IS NOT NULL AND measured_at IS NOT NULL")},
covered AS (
    SELECT days.station, days.day, value FROM (SELECT DISTINCT station, day FROM used) AS days
    JOIN used ON used.station = days.station AND used.day BETWEEN days.day - 6 AND days.day)
SELECT station, day, count(*) AS n, {percentile_sql(50)} AS median, {percentile_sql(95)} AS p95
FROM {ranked_sql("covered", "station, day")} GROUP BY station, day"""

TRIMMED_MEANS = f"""
WITH ranked AS {ranked_sql(_FINITE_BY_STATION, "station")},
trimmed AS (
    SELECT station, min(value) AS low, max(value) AS high, favg(value) AS trimmed_mean
    FROM ranked WHERE rank > total // 20 AND rank <= total - total // 20 GROUP BY station)
SELECT station, count(*) AS n, low, high, trimmed_mean, favg(least(greatest(value, low), high)) AS winsorized_mean
FROM ranked JOIN trimmed USING (station) GROUP BY ALL"""

KEY_OUTLIERS = f"""
WITH used AS {deduplicated_readings_sql("animal_id IS NOT NULL AND isfinite(value)")},
medians AS (
    SELECT animal_id, {percentile_sql(50)} AS median FROM {ranked_sql("used", "animal_id")}
    GROUP BY animal_id HAVING count(*) >= 8),
distances AS (SELECT animal_id, abs(value - median) AS value FROM used JOIN medians USING (animal_id)),
mads AS (SELECT animal_id, {percentile_sql(50)} AS mad FROM {ranked_sql("distances", "animal_id")} GROUP BY animal_id)
SELECT reading_id, animal_id, value, median, mad FROM used JOIN medians USING (animal_id) JOIN mads USING (animal_id)
WHERE mad > 0 AND abs(value - median) > 5 * mad"""

REPEATED_OUTLIER_TRIMMING = f"""
WITH RECURSIVE passes(station, n, kept, rounds) AS (
    SELECT station, count(*), list(value ORDER BY value), 0 FROM {_FINITE_BY_STATION} GROUP BY station
    UNION ALL
    SELECT station, n, inside, rounds + 1 FROM (
        SELECT *, list_filter(kept, lambda x: x BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)) AS inside
        FROM (SELECT *, kept[(len(kept) + 3) // 4] AS q1, kept[(3 * len(kept) + 3) // 4] AS q3 FROM passes))
    WHERE len(inside) < len(kept))
SELECT station, n, len(kept) AS kept, rounds, passes.kept[1] AS low, passes.kept[-1] AS high
FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY station)"""

_IMPUTED_CELLS = ",\n".join(
    f"""coalesce(if(isfinite({name}), {name} + 0.0, NULL),
        if(species IS NULL, NULL, quantile_disc({name}, 0.5) FILTER (isfinite({name})) OVER (PARTITION BY species)),
        quantile_disc({name}, 0.5) FILTER (isfinite({name})) OVER ()) AS {name}"""
    for name in ATTRIBUTES
)
_CELL_LIST = f"[{', '.join(ATTRIBUTES)}]"

MEDIAN_IMPUTATION = f"""
SELECT * EXCLUDE (sound), (list_count({_CELL_LIST}) - sound)::INT AS filled
FROM (SELECT animal_id, len(list_filter({_CELL_LIST}, lambda x: isfinite(x))) AS sound, {_IMPUTED_CELLS} FROM animals)"""
