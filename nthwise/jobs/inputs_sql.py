"""SQL fragments shared by the DuckDB reference queries. They are written for clarity, not for scale."""

from __future__ import annotations

from collections.abc import Sequence

from nthwise.jobs.inputs import ATTRIBUTES


def unpivot_sql(
    table: str, columns: Sequence[str], start_index: int, keep: str = ""
) -> str:
    """Build a subquery that unpivots adjacent columns to ``col_index``, ``col_name`` and non-null ``value``."""
    selects = (
        f"SELECT {keep} {col_index} AS col_index, '{name}' AS col_name, {name} + 0.0 AS value "
        f"FROM {table} WHERE {name} IS NOT NULL"
        for col_index, name in enumerate(columns, start_index)
    )
    return "(" + "\nUNION ALL ".join(selects) + ")"


def ranked_sql(relation: str, partition_by: str, order_by: str = "value") -> str:
    """Build a subquery that adds the row number (``rank``) and row count (``total``) within each partition."""
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS rank,
               count(*) OVER (PARTITION BY {partition_by}) AS total
        FROM {relation})"""


def percentile_sql(percent: int) -> str:
    """Build a nearest-rank percentile aggregate over the output of :func:`ranked_sql`."""
    return f"max(value) FILTER (rank = ({percent} * total + 99) // 100)"


def deduplicated_readings_sql(condition: str) -> str:
    """Build a subquery of deduplicated non-null readings matching ``condition``, with UTC ``hour_start`` and ``day``."""
    return f"""(
        SELECT DISTINCT reading_id, animal_id, station, value + 0.0 AS value,
               date_trunc('hour', timezone('UTC', measured_at)) AS hour_start, hour_start::DATE AS day
        FROM readings WHERE value IS NOT NULL AND {condition})"""


def parse_double_sql(string_expr: str) -> str:
    """Build an expression that parses a string as a double, yielding null if it is not numeric."""
    number_pattern = (
        r"[+-]?(?:NaN|Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
    )
    return rf"try_cast(regexp_extract({string_expr}, '^[\x00-\x20]*({number_pattern})[\x00-\x20]*$', 1) AS DOUBLE)"


ANIMAL_CELLS = unpivot_sql("animals", ATTRIBUTES, 2, keep="animal_id, name, site,")

APPLICATION_CELLS = """(
    SELECT application_id, 2 AS col_index, 'household_size' AS col_name, household_size::VARCHAR AS text
    FROM applications
    UNION ALL SELECT application_id, 3, 'income_cents', income_cents::VARCHAR FROM applications
    UNION ALL SELECT application_id, 4, 'yard_hectares',
        replace(replace(yard_hectares::VARCHAR, 'nan', 'NaN'), 'inf', 'Infinity') FROM applications
    UNION ALL SELECT application_id, 5, 'pledge', pledge::VARCHAR FROM applications
    UNION ALL SELECT application_id, 6, 'distance_km', distance_km FROM applications)"""

READING_PAIRS = """(
    SELECT animal_id, value + 0.0 AS value FROM readings WHERE animal_id IS NOT NULL AND value IS NOT NULL)"""

COUNTED_TALLIES = """(
    SELECT batch_id, col_index, value + 0.0 AS value, n FROM tallies
    WHERE col_index IS NOT NULL AND value IS NOT NULL AND n >= 1)"""

TALLY_RANK_RANGES = f"""(
    SELECT col_index, value, sum(sum(n)) OVER (PARTITION BY col_index ORDER BY value) AS last_rank,
           last_rank - sum(n) + 1 AS first_rank, sum(sum(n)) OVER (PARTITION BY col_index) AS total
    FROM {COUNTED_TALLIES} GROUP BY col_index, value)"""

IS_VALID_LABEL = "label BETWEEN 0 AND 99 AND label = floor(label)"
LABELLED = f"active IS NOT NULL AND {IS_VALID_LABEL}"

TRAIT_EXAMPLES = """(
    SELECT sheet_id AS id, label, timezone('UTC', received_at)::DATE AS day,
           CASE WHEN len(features) = 32 AND len(list_filter(features, lambda x: x IN (0, 1))) = 32
                THEN list_filter(range(32), lambda j: features[j + 1] = 1) END AS active
    FROM trait_sheets)"""

MARKER_VALIDATION_ERROR = """CASE
    WHEN features.size IS NULL OR features.indices IS NULL OR features."values" IS NULL
         OR list_count(features.indices) < len(features.indices)
         OR list_count(features."values") < len(features."values") THEN 'missing'
    WHEN features.size <> 4096 THEN 'wrong_width'
    WHEN len(features.indices) <> len(features."values")
         OR len(list_filter(features.indices, lambda j, i:
                j NOT BETWEEN 0 AND 4095 OR (i > 1 AND j <= features.indices[i - 1]))) > 0 THEN 'bad_indices'
    WHEN len(list_filter(features."values", lambda x: x NOT IN (0, 1))) > 0 THEN 'not_binary' END"""

MARKER_EXAMPLES = f"""(
    SELECT panel_id AS id, label::DOUBLE AS label,
           CASE WHEN {MARKER_VALIDATION_ERROR} IS NULL
                THEN list_filter(features.indices, lambda j, i: features."values"[i] = 1) END AS active
    FROM marker_panels)"""


def naive_bayes_ctes(
    train_set: str,
    scoring_set: str,
    num_features: int | str,
    smoothing: str = "1.0",
    model: str = "0",
) -> str:
    """Build naive Bayes CTEs ending in ``scores`` (per example and class) and ``winners`` (the predictions).

    ``train_set`` and ``scoring_set`` are relations of examples. ``model`` is a grouping key expression for fitting
    several models at once; ``num_features`` and ``smoothing`` may reference it through the alias ``model``.
    """
    return f"""
    training AS (SELECT {model} AS model, label, active FROM {train_set} WHERE {LABELLED}),
    probes AS (SELECT {model} AS model, id, label, active FROM {scoring_set} WHERE active IS NOT NULL),
    classes AS (
        SELECT model, label, count(*) AS c, ({smoothing})::DOUBLE AS a,
               ln(c / (sum(c) OVER (PARTITION BY model) + max(label) OVER (PARTITION BY model) + 1)) AS log_prior
        FROM training GROUP BY model, label),
    seen AS (
        SELECT model, label, feature, count(*) AS m
        FROM (SELECT model, label, unnest(active) AS feature FROM training) GROUP BY ALL),
    nothing_set AS (
        SELECT model, label, c, a, log_prior + coalesce(sum(ln(1 - (m + a) / (c + 2 * a))), 0)
               + ({num_features} - count(m)) * ln(1 - a / (c + 2 * a)) AS base
        FROM classes LEFT JOIN seen USING (model, label) GROUP BY model, label, c, a, log_prior),
    gains AS (
        SELECT model, id, label, sum(ln((coalesce(m, 0) + a) / (c - coalesce(m, 0) + a))) AS gain
        FROM (SELECT model, id, unnest(active) AS feature FROM probes)
        JOIN classes USING (model) LEFT JOIN seen USING (model, label, feature) GROUP BY ALL),
    scores AS (
        SELECT model, id, truth, label, base + coalesce(gain, 0) AS score,
               row_number() OVER (PARTITION BY model, id ORDER BY round(score, 9) DESC, label) AS place
        FROM (SELECT model, id, label AS truth FROM probes)
        JOIN nothing_set USING (model) LEFT JOIN gains USING (model, id, label)),
    winners AS (SELECT model, id, truth, label AS prediction, score FROM scores WHERE place = 1)"""


def held_out(examples: str) -> tuple[str, str]:
    """Return train and test subqueries split by ``id % 5``; the test set contains only labelled examples."""
    return (
        f"(FROM {examples} WHERE id % 5 <> 0)",
        f"(FROM {examples} WHERE id % 5 = 0 AND {LABELLED})",
    )
