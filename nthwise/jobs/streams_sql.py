"""DuckDB SQL batch queries that compute the final results of :mod:`nthwise.jobs.streams` from the full tables."""

from nthwise.jobs.classification_sql import NB_FIT, TRAIT_MODEL
from nthwise.jobs.inputs_sql import (
    TRAIT_EXAMPLES,
    ranked_sql,
    percentile_sql,
    deduplicated_readings_sql,
)

_STATION_PAIRS = "(SELECT station, value + 0.0 AS value FROM readings WHERE station IS NOT NULL AND value IS NOT NULL)"
_WEIGHTS = (
    "(SELECT species, weight_kg + 0.0 AS value FROM animals WHERE isfinite(weight_kg))"
)

STREAM_RANK_STATISTICS = f"""
SELECT station, rank, total AS n, value
FROM {ranked_sql(_STATION_PAIRS, "station")} WHERE rank IN (8, 1000, 20000000, (total + 1) // 2)"""

STREAM_KEY_TOP_VALUES = f"""
SELECT animal_id, rank, reading_id, value
FROM {ranked_sql(deduplicated_readings_sql("animal_id IS NOT NULL AND isfinite(value)"), "animal_id", "value DESC, reading_id")}
WHERE rank <= 3"""

STREAM_HOURLY_MEDIANS = f"""
SELECT hour_start, count(*) AS n, min(value) AS min_value, {percentile_sql(50)} AS median, max(value) AS max_value
FROM {ranked_sql(deduplicated_readings_sql("measured_at IS NOT NULL AND isfinite(value)"), "hour_start")} GROUP BY hour_start"""

STREAM_RANK_ALERTS = f"""
SELECT reading_id, animal_id, species, value, threshold
FROM {deduplicated_readings_sql("isfinite(value)")} JOIN animals USING (animal_id)
JOIN (SELECT species, {percentile_sql(99)} AS threshold FROM {ranked_sql(_WEIGHTS, "species")} GROUP BY species)
    USING (species)
WHERE value > threshold"""

STREAM_NB_TRAINING = NB_FIT

STREAM_NB_SCORING = f"""
WITH {TRAIT_MODEL}
SELECT day, coalesce(prediction, -1) AS prediction, count(*) AS n, count(*) FILTER (prediction = truth) AS agreeing
FROM {TRAIT_EXAMPLES} LEFT JOIN winners USING (id) GROUP BY ALL"""
