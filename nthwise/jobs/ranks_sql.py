"""DuckDB reference queries for the jobs in :mod:`nthwise.jobs.ranks`."""

from nthwise.jobs.inputs_sql import (
    ANIMAL_CELLS,
    APPLICATION_CELLS,
    READING_PAIRS,
    TALLY_RANK_RANGES,
    unpivot_sql,
    ranked_sql,
    parse_double_sql,
)

_SCORE_CELLS = """(
    SELECT col_name[2:]::INT + 1 AS col_index, col_name, cell + 0.0 AS value
    FROM (UNPIVOT scorecards ON COLUMNS(* EXCLUDE card_id) INTO NAME col_name VALUE cell))"""
_FIGURES = f"(FROM (SELECT *, {parse_double_sql('text')} + 0.0 AS value FROM {APPLICATION_CELLS}) WHERE value IS NOT NULL)"
_MEASURES = unpivot_sql(
    "lineitem", ["l_quantity", "l_extendedprice", "l_discount", "l_tax"], 4
)
_COMPARABLE_CELLS = f"(FROM {ANIMAL_CELLS} WHERE NOT isnan(value))"

COLUMN_RANK_STATISTICS = f"""
SELECT col_index, col_name, rank, value FROM {ranked_sql(ANIMAL_CELLS, "col_index")} WHERE rank IN (8, 1000, 20000000)"""

WIDE_RANK_STATISTICS = f"""
SELECT col_index, col_name, list(rank ORDER BY rank) AS found_ranks, list(value ORDER BY rank) AS rank_values
FROM {ranked_sql(_SCORE_CELLS, "col_index")} WHERE rank IN (2, 4, 8, 1000, 30000, 20000000) GROUP BY ALL"""

MIXED_TYPE_RANK_STATISTICS = f"""
SELECT col_index, col_name, rank, value FROM {ranked_sql(_FIGURES, "col_index")} WHERE bit_count(rank) = 1"""

REPEATED_VALUE_RANK_STATISTICS = f"""
SELECT col_index, col_name, rank, value, min(rank) OVER equals AS first_rank, max(rank) OVER equals AS last_rank
FROM {ranked_sql(_MEASURES, "col_index")} WINDOW equals AS (PARTITION BY col_index, value)
QUALIFY rank IN (1, 8, 1000, 3000, 6000, 50000, 500000, 20000000)"""

KEY_RANK_STATISTICS = f"""
SELECT animal_id, rank, value FROM {ranked_sql(READING_PAIRS, "animal_id")} WHERE rank IN (2, 4, 8, 1000, 20000000)"""

KEY_TOP_VALUES = f"""
SELECT animal_id, rank, value FROM {ranked_sql(READING_PAIRS, "animal_id", "value DESC")} WHERE rank <= 3"""

WEIGHTED_RANK_STATISTICS = f"""
SELECT col_index, rank, value
FROM {TALLY_RANK_RANGES} JOIN (SELECT 1::BIGINT << range AS rank FROM range(63)) ON rank BETWEEN first_rank AND last_rank"""

RANK_REQUEST_ANSWERS = f"""
WITH asked AS (
    SELECT request_id, coalesce(largest_first, false) AS largest_first, unnest(list_distinct(ranks)) AS rank
    FROM rank_requests WHERE list_count(ranks) = len(ranks) AND list_min(ranks) >= 1),
both_ways AS (
    SELECT false AS largest_first, col_index, rank, value FROM {ranked_sql(ANIMAL_CELLS, "col_index")}
    UNION ALL SELECT true, col_index, rank, value FROM {ranked_sql(ANIMAL_CELLS, "col_index", "value DESC")})
SELECT request_id, col_index, list(rank ORDER BY rank) AS found_ranks, list(value ORDER BY rank) AS rank_values
FROM asked JOIN both_ways USING (largest_first, rank) GROUP BY ALL"""

KEY_RANK_LOOKUPS = f"""
SELECT lookup_id,
       CASE WHEN animal_id IS NULL OR target_rank IS NULL OR target_rank < 1 THEN 'invalid'
            WHEN value IS NULL THEN 'out_of_range' ELSE 'found' END AS status,
       coalesce(size, 0) AS n, value
FROM rank_lookups
LEFT JOIN (SELECT animal_id, count(*) AS size FROM {READING_PAIRS} GROUP BY ALL) USING (animal_id)
LEFT JOIN (SELECT animal_id, rank AS target_rank, value FROM {ranked_sql(READING_PAIRS, "animal_id")})
    USING (animal_id, target_rank)"""

NTH_DISTINCT_VALUES = f"""
SELECT col_name, row_number() OVER downwards AS rank, value, n, (sum(n) OVER downwards - n)::BIGINT AS cells_above
FROM (SELECT col_name, value, count(*) AS n FROM {_COMPARABLE_CELLS} GROUP BY ALL)
WINDOW downwards AS (PARTITION BY col_name ORDER BY value DESC) QUALIFY rank IN (1, 2, 3, 8, 1000, 20000000)"""

RANK_HOLDERS = f"""
SELECT col_name, rank, animal_id, name, value
FROM {ranked_sql(_COMPARABLE_CELLS, "col_name", "value DESC, animal_id")} WHERE rank IN (1, 8, 1000, 20000000)"""

SITE_LEADERBOARDS = f"""
SELECT site, col_name, rank, animal_id, name, value
FROM {ranked_sql(_COMPARABLE_CELLS, "site, col_name", "value DESC, animal_id")} WHERE rank <= 3 AND site IS NOT NULL"""

GLOBAL_POSITIONS = """
SELECT row_number() OVER (ORDER BY weight_kg + 0.0, animal_id) AS position, weight_kg + 0.0 AS value, animal_id
FROM animals WHERE weight_kg IS NOT NULL"""

POSITIONS_IN_KEY = f"SELECT animal_id, rank AS position, value FROM {ranked_sql(READING_PAIRS, 'animal_id')}"
