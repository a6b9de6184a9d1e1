"""DuckDB reference queries for :mod:`nthwise.jobs.cells`."""

from nthwise.jobs.inputs import ATTRIBUTES
from nthwise.jobs.inputs_sql import (
    ANIMAL_CELLS,
    APPLICATION_CELLS,
    COUNTED_TALLIES,
    ranked_sql,
    parse_double_sql,
)

_BUCKET = "len(list_filter([0, 0.5, 1, 3, 10, 100, 1000]::DOUBLE[], lambda boundary: boundary <= value))::INT"
_FINITE_CELLS = f"(FROM {ANIMAL_CELLS} WHERE isfinite(value))"


def _histogram_sql(columns_sql: str, counts_sql: str) -> str:
    return f"""
    SELECT col_index, bucket, coalesce(size, 0)::BIGINT AS n,
           (sum(coalesce(size, 0)) OVER (PARTITION BY col_index ORDER BY bucket) - n)::BIGINT AS rows_before
    FROM (SELECT col_index, unnest(range(8))::INT AS bucket FROM {columns_sql})
    LEFT JOIN (SELECT col_index, {_BUCKET} AS bucket, sum(n) AS size FROM {counts_sql} GROUP BY ALL)
        USING (col_index, bucket)"""


UNPIVOT_CELLS = f"SELECT animal_id, col_index, col_name, value FROM {ANIMAL_CELLS}"

COERCE_CELLS = f"""
SELECT application_id, col_index, {parse_double_sql("text")} + 0.0 AS value,
       CASE WHEN text IS NULL THEN 'missing' WHEN value IS NULL THEN 'bad' ELSE 'ok' END AS status
FROM {APPLICATION_CELLS}"""

VALUE_COUNTS = (
    f"SELECT col_index, value, count(*) AS n FROM {ANIMAL_CELLS} GROUP BY ALL"
)

COLUMN_PROFILE = f"""
SELECT col_name, ((SELECT count(*) FROM animals) - coalesce(sum(n), 0))::BIGINT AS nulls,
       coalesce(sum(n) FILTER (isnan(value)), 0)::BIGINT AS nans,
       coalesce(sum(n) FILTER (isinf(value)), 0)::BIGINT AS infinite,
       coalesce(sum(n) FILTER (isfinite(value)), 0)::BIGINT AS finite,
       count(*) FILTER (isfinite(value)) AS distinct_values,
       min(value) FILTER (isfinite(value)) AS min_value, max(value) FILTER (isfinite(value)) AS max_value,
       first(value ORDER BY n DESC, value) FILTER (isfinite(value)) AS mode_value,
       coalesce(max(n) FILTER (isfinite(value)), 0) AS mode_count
FROM (SELECT unnest({list(ATTRIBUTES)}) AS col_name)
LEFT JOIN (SELECT col_name, value, count(*) AS n FROM {ANIMAL_CELLS} GROUP BY ALL) USING (col_name)
GROUP BY col_name"""

CUMULATIVE_HISTOGRAM = _histogram_sql(
    "(SELECT range::INT AS col_index FROM range(2, 10))", f"({VALUE_COUNTS})"
)

WEIGHTED_HISTOGRAM = _histogram_sql(
    f"(SELECT DISTINCT col_index FROM {COUNTED_TALLIES})", COUNTED_TALLIES
)

LOCATE_RANKS = f"""
SELECT col_index, rank, bucket, row_number() OVER (PARTITION BY col_index, bucket ORDER BY rank) AS local_rank, value
FROM (SELECT *, {_BUCKET} AS bucket FROM {ranked_sql(ANIMAL_CELLS, "col_index")}) QUALIFY bit_count(rank) = 1"""

EQUAL_DEPTH_BINS = f"""
SELECT col_name, ((10 * rank + total - 1) // total)::INT AS bin, count(*) AS n,
       min(value) AS low, max(value) AS high, favg(value) AS mean
FROM {ranked_sql(_FINITE_CELLS, "col_name")} GROUP BY ALL"""
