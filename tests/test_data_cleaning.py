"""Tests for missing-value imputation, split selection and label auditing."""

import math
import random

import pyarrow.parquet as pq

from nthwise.jobs import classification
from nthwise.ml import BernoulliNBModel
from nthwise.ml.audit import find_suspect_labels
from nthwise.ml.bayes import BayesCounts
from nthwise.ml.examples import as_examples
from nthwise.ml.splits import best_splits
from nthwise.operators.imputation import fill_gaps, group_medians
from tests.helpers import INF, NAN, assert_rows, table
from tests.plain_bayes import Example, ReferenceBayes, load_valid_sheets


def test_saved_medians_impute_new_rows_and_unseen_groups(spark, tmp_path):
    schema = "`a.b` string, median double, empty double"
    rows = [
        ("x", 1.0, None),
        ("x", 2.0, NAN),
        ("y", INF, None),
        (None, 7.0, None),
        ("z", 8.0, None),
        ("z", 9.0, None),
    ]
    group_medians(table(spark, schema, rows), "a.b", ["median", "empty"]).write.parquet(
        str(tmp_path / "medians")
    )

    new_df = table(
        spark,
        schema,
        [("x", NAN, 3.0), ("y", None, INF), ("unseen", -INF, None), (None, 5.0, None)],
    )
    assert_rows(
        fill_gaps(new_df, "a.b", spark.read.parquet(str(tmp_path / "medians"))),
        [
            ("x", 1.0, 3.0, 1),
            ("y", 7.0, None, 1),
            ("unseen", 7.0, None, 1),
            (None, 5.0, None, 0),
        ],
    )


def test_best_splits_match_known_values(spark):
    rows = [
        ("a", 1, 1, 5),
        ("a", 2, 4, 5),
        ("b", 3, 2, 5),
        ("b", 4, 3, 5),
        (None, 0, 0, 0),
    ]
    splits_df = best_splits(
        table(spark, "n string, clean int, tied int, constant int", rows), "n"
    )
    assert_rows(splits_df, [("clean", 4, 2.0, 2, 0.0), ("tied", 4, 1.0, 3, 1 / 3)])


def test_label_audit_uses_leave_one_out_scores(spark):
    rng = random.Random(6)
    rows = [
        Example(
            float(n % 3), [1.0, 0.0, *(float(rng.random() < 0.5) for _ in range(4))]
        )
        for n in range(40)
    ]
    rows.append(Example(7.0, rows[0].features))
    expected = []
    for index, row in enumerate(rows[:-1]):
        reference = ReferenceBayes(rows[:index] + rows[index + 1 :], smoothing=0.5)
        label, score = reference.winner(row.features)
        if (margin := score - reference.scores(row.features)[row.label]) > math.log(
            1.5
        ):
            expected.append((index, row.label, label, margin))

    sheets_df = table(
        spark,
        "id int, label double, features array<double>",
        [(n, *row) for n, row in enumerate(rows)],
    )
    examples_df = as_examples(sheets_df, 6, keep="id")
    assert expected
    assert_rows(
        find_suspect_labels(
            examples_df, BayesCounts.fit(examples_df, 6, 0.5), odds=1.5
        ).drop("active"),
        expected,
    )
    singleton_classes_df = examples_df.filter("id < 3")
    assert find_suspect_labels(
        singleton_classes_df, BayesCounts.fit(singleton_classes_df, 6), odds=1
    ).isEmpty()


def test_label_audit_saves_flagged_rows_and_excludes_them_from_model(
    spark, data_root, tmp_path
):
    classification.nb_label_audit(
        spark, str(data_root / "sf0.01"), out_dir=str(tmp_path)
    )
    flagged_ids = set(pq.read_table(tmp_path / "review")["sheet_id"].to_pylist())
    sheets = load_valid_sheets(data_root / "sf0.01" / "trait_sheets.parquet")
    reference = ReferenceBayes(
        [example for key, example in sheets.items() if key not in flagged_ids]
    )

    model = BernoulliNBModel.load(str(tmp_path / "model"))
    assert flagged_ids and model.getNumFeatures() == 32
    assert_rows(
        model.pi,
        [(label, math.log(prior)) for label, prior in reference.priors.items()],
    )
    assert_rows(
        model.theta,
        [
            (label, j, math.log(p))
            for label, probs in reference.chances.items()
            for j, p in enumerate(probs)
        ],
    )
