"""DuckDB SQL equivalents of the jobs in :mod:`nthwise.jobs.storage`."""

from nthwise.jobs.inputs_sql import (
    ANIMAL_CELLS,
    COUNTED_TALLIES,
    READING_PAIRS,
    ranked_sql,
    parse_double_sql,
    percentile_sql,
    deduplicated_readings_sql,
)

LOAD_PAIRS = rf"""
WITH parsed AS (
    SELECT line_id, string_split(line, ',') AS fields, {parse_double_sql("fields[2]")} + 0.0 AS number,
           try_cast(regexp_extract(fields[1], '^[\x00-\x20]*([+-]?[0-9]+)[\x00-\x20]*$', 1) AS INT) AS whole
    FROM logger_lines)
SELECT line_id, coalesce(len(fields) = 2 AND whole IS NOT NULL AND number IS NOT NULL, false) AS accepted,
       CASE WHEN accepted THEN whole END AS channel, CASE WHEN accepted THEN number END AS value
FROM parsed"""

LOAD_DECLARED_SCHEMA = "SELECT application_id, date_of_application, pledge, NULL::VARCHAR AS referee FROM applications"

KEY_SORTED_EXPORT = f"""
SELECT animal_id, abs(animal_id % 10)::INT AS shard, count(*) AS n, min(value) AS min_value, max(value) AS max_value
FROM {READING_PAIRS} GROUP BY ALL"""

VALUE_SORTED_EXPORT = f"""
SELECT row_number() OVER (ORDER BY value, col_index) AS position, value, col_index FROM {ANIMAL_CELLS}"""

COUNT_STORE_MERGE = f"""
SELECT col_index, value, sum(n)::BIGINT AS n, count(DISTINCT batch_id) AS batches FROM {COUNTED_TALLIES} GROUP BY ALL"""

CORRECTED_RANK_STATISTICS = f"""
WITH latest AS (FROM reading_fixes QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY fix_id DESC) = 1),
fixed AS (
    SELECT animal_id, fix_id, CASE WHEN fix_id IS NULL THEN stored.value ELSE latest.value END + 0.0 AS value
    FROM (SELECT DISTINCT reading_id, animal_id, value FROM readings) AS stored LEFT JOIN latest USING (reading_id)),
used AS (FROM fixed WHERE animal_id IS NOT NULL AND value IS NOT NULL)
SELECT animal_id, count(*) AS n, count(fix_id) AS n_fixed,
       min(value) AS min_value, {percentile_sql(50)} AS median, max(value) AS max_value
FROM {ranked_sql("used", "animal_id")} GROUP BY animal_id"""

DAILY_PERCENTILE_REFRESH = f"""
SELECT station, day, count(*) AS n, {percentile_sql(50)} AS median, {percentile_sql(95)} AS p95
FROM {ranked_sql(deduplicated_readings_sql("station IS NOT NULL AND measured_at IS NOT NULL"), "station, day")}
GROUP BY station, day"""
