"""Shared schemas, constants and loaders for the sanctuary tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nthwise.functions.times import utc_day, utc_hour, week_start
from nthwise.ml.examples import as_examples, invalidate_labels_above
from nthwise.plans.skew import repartition_if_small
from nthwise.plans.workspace import materialize, new_path
from nthwise.sources.tables import read_table

ATTRIBUTES = (
    "weight_kg",
    "age_days",
    "softness",
    "range_km",
    "temper",
    "vet_cost",
    "growth_rate",
    "swim_speed",
)
APPLICATION_FIGURES = (
    "household_size",
    "income_cents",
    "yard_hectares",
    "pledge",
    "distance_km",
)

TRAIT_WIDTH = 32
MARKER_WIDTH = 4096

# In these tables, labels above this value are error codes such as 999.
MAX_CLASS_LABEL = 99

READINGS_SCHEMA = "reading_id bigint, animal_id bigint, value double, station string, measured_at timestamp, received_at timestamp"
TRAIT_SHEETS_SCHEMA = (
    "sheet_id bigint, label double, features array<double>, received_at timestamp"
)

_log = logging.getLogger(__name__)


def resolve_output_dir(spark: SparkSession, out_dir: str | None, job_name: str) -> str:
    """Return ``out_dir`` if provided, otherwise a new path for the job's output in the shared workspace."""
    resolved_dir = out_dir or new_path(spark, job_name)
    _log.info("%s writes to %s", job_name, resolved_dir)
    return resolved_dir


def with_time_buckets(readings: DataFrame) -> DataFrame:
    """Add UTC ``hour_start``, ``day`` and ``week_start`` columns derived from ``measured_at``."""
    measured_at = F.col("measured_at")
    day = utc_day(measured_at)
    return readings.withColumns(
        {"hour_start": utc_hour(measured_at), "day": day, "week_start": week_start(day)}
    )


def load_deduplicated_readings(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load ``value`` and the given columns from the readings, dropping null values and duplicate deliveries."""
    readings = with_time_buckets(read_table(spark, data_dir, "readings")).filter(
        F.isnotnull("value")
    )
    deduplicated = readings.select(
        F.col("reading_id").alias("_delivered"), "value", *columns
    ).distinct()
    return materialize(deduplicated.drop("_delivered"))


def load_trait_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trait sheets as classifier examples, keeping ``sheet_id`` and ``received_at``."""
    sheets = invalidate_labels_above(
        repartition_if_small(read_table(spark, data_dir, "trait_sheets")),
        MAX_CLASS_LABEL,
    )
    return as_examples(sheets, TRAIT_WIDTH, keep=["sheet_id", "received_at"])


def load_marker_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the marker panels as classifier examples, keeping ``panel_id``."""
    panels = invalidate_labels_above(
        repartition_if_small(read_table(spark, data_dir, "marker_panels")),
        MAX_CLASS_LABEL,
    )
    return as_examples(panels, MARKER_WIDTH, keep="panel_id")
