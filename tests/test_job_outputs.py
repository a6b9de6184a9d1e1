"""Tests for the side outputs that jobs write alongside their results."""

import json

import pyarrow.parquet as pq

from nthwise.jobs import classification, classification_sql, ranks
from nthwise.jobs.inputs import MARKER_WIDTH
from tests.helpers import collect_sorted_rows, run_sql


def test_training_quarantines_bad_rows_and_saves_the_model(
    spark, hostile_dir, tmp_path
):
    classification.nb_sparse_fit(spark, str(hostile_dir), out_dir=str(tmp_path))
    statuses = collect_sorted_rows(
        run_sql(hostile_dir, classification_sql.VALIDATE_EXAMPLES).select(
            ["panel_id", "status"]
        )
    )
    quarantined = collect_sorted_rows(
        pq.read_table(tmp_path / "quarantine", columns=["panel_id", "status"])
    )
    assert quarantined == [
        row for row in statuses if row[1] not in ("ok", "unlabelled")
    ]
    metadata = json.loads((tmp_path / "model" / "metadata" / "part-00000").read_text())
    assert (metadata["numClasses"], metadata["numFeatures"]) == (100, MARKER_WIDTH)


def test_validation_leaves_features_unchanged(spark, hostile_dir, tmp_path):
    def read_features(*paths):
        return {
            row["panel_id"]: repr(row["features"])
            for path in paths
            for row in pq.read_table(path).to_pylist()
        }

    classification.validate_examples(spark, str(hostile_dir), out_dir=str(tmp_path))
    assert read_features(tmp_path / "panels") == read_features(
        hostile_dir / "marker_panels.parquet"
    )
    assert (
        pq.read_table(tmp_path / "panels" / "status=ok").schema.field("label").type
        == "double"
    )


def test_reports_non_numeric_strings(spark, hostile_dir, tmp_path):
    ranks.mixed_type_rank_statistics(spark, str(hostile_dir), out_dir=str(tmp_path))
    parse_errors = pq.read_table(tmp_path / "unreadable_cells")
    assert set(parse_errors["col_name"].to_pylist()) == {"distance_km"}
    assert {"", "inf", "1d", "12 km", "7", "NaN"} & set(
        parse_errors["text"].to_pylist()
    ) == {"", "inf", "1d", "12 km"}
