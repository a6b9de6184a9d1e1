import math

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import functions as F

from nthwise import settings
from nthwise.jobs import classification, evaluation, evaluation_sql
from nthwise.ml import BernoulliNB, BernoulliNBModel, MedianBinarizer
from nthwise.ml.explanation import top_discriminative_features
from nthwise.plans.workspace import scratch_scope
from tests.helpers import (
    INF,
    NAN,
    assert_rows,
    column,
    configured,
    collect_sorted_rows,
    run_sql,
    table,
)
from tests.plain_bayes import ReferenceBayes, has_class, load_valid_sheets

SCHEMA = "label double, features array<double>"
TRAINING = [
    (0, [1, 0, 0]),
    (0, [1, 1, 0]),
    (0, [1, 0, 0]),
    (1, [0, 1, 1]),
    (1, [0, 0, 1]),
]
PROBES = [(0, [1, 0, 0]), (1, [0, 1, 1]), (2, [0, 0, 0])]
PROBE_SCORES = [(-1.804411, -4.718499), (-4.982464, -2.521274), (-3.190705, -3.619887)]


def make_examples_in_layout(spark, rows, layout):
    if layout == "list":
        return table(spark, "label int, features array<int>", rows)
    if layout == "struct":
        structs = [(label, (3, [0, 1, 2], values)) for label, values in rows]
        return table(
            spark,
            "label int, features struct<size:int, indices:array<int>, values:array<double>>",
            structs,
        )
    vectors = [
        Vectors.dense(values) if values[0] else Vectors.sparse(3, enumerate(values))
        for _, values in rows
    ]
    return spark.createDataFrame(
        zip([label for label, _ in rows], vectors), ["label", "features"]
    )


@pytest.mark.parametrize("layout", ["list", "struct", "vector"])
def test_scores_match_known_values(spark, layout, any_scale):
    model = BernoulliNB().fit(make_examples_in_layout(spark, TRAINING, layout))
    scored_rows = (
        model.transform(make_examples_in_layout(spark, PROBES, layout))
        .orderBy("label")
        .collect()
    )
    assert [row.prediction for row in scored_rows] == [0, 1, 0]
    np.testing.assert_allclose(
        [row.rawPrediction for row in scored_rows], PROBE_SCORES, atol=1e-6
    )
    np.testing.assert_allclose(
        [row.score for row in scored_rows], np.max(PROBE_SCORES, axis=1), atol=1e-6
    )


def test_parameters_match_known_values(spark):
    expected = [
        (0, 3, 3 / 7, [(3, 0.8), (1, 0.4), (0, 0.2)]),
        (1, 2, 2 / 7, [(0, 0.25), (1, 0.5), (2, 0.75)]),
    ]
    bayes = BernoulliNB().fit(table(spark, SCHEMA, TRAINING)).bayes
    assert_rows(
        bayes.parameter_table(dense=True),
        [
            (
                label,
                feature,
                class_count,
                feature_count,
                math.log(prior),
                math.log(likelihood),
            )
            for label, class_count, prior, features in expected
            for feature, (feature_count, likelihood) in enumerate(features)
        ],
    )
    assert bayes.weight_table().filter("label = 1 AND feature = 1").first().weight == 0


def test_likelihoods_match_spark_ml(spark, data_root):
    binary_features = F.transform("embedding", lambda x: (x > 0).cast("double"))
    embeddings_df = spark.read.parquet(
        str(data_root / "sf0.001" / "embeddings.parquet")
    )
    train_df = embeddings_df.select(
        "label", array_to_vector(binary_features).alias("features")
    )
    expected = (
        NaiveBayes(modelType="bernoulli", smoothing=0.5).fit(train_df).theta.toArray()
    )
    result_df = (
        BernoulliNB(smoothing=0.5).fit(train_df).bayes.parameter_table(dense=True)
    )
    assert_rows(
        result_df.select("label", "feature", "log_likelihood"),
        [(*index, x) for index, x in np.ndenumerate(expected)],
    )


def test_preserves_label_values_and_breaks_ties_by_lowest_label(spark):
    model = BernoulliNB().fit(table(spark, SCHEMA, [(3, [1, 0]), (1, [0, 1])]))
    test_df = table(
        spark,
        "id int, features array<double>",
        enumerate([[1, 0], [0, 1], [1, 1], [0, 0]]),
    )
    scored_rows = model.transform(test_df).orderBy("id").collect()
    assert [row.prediction for row in scored_rows] == [3, 1, 1, 1]
    assert model.numClasses == 4 and list(np.isinf(scored_rows[0].rawPrediction)) == [
        True,
        False,
        True,
        False,
    ]


@pytest.mark.parametrize(
    ("row", "reason"),
    [
        ((0, None), "missing"),
        ((0, [1, 0]), "wrong_width"),
        ((0, [1, 0, NAN]), "not_binary"),
        ((None, [1, 0, 0]), "unlabelled"),
        ((1.5, [1, 0, 0]), "bad_label"),
    ],
)
def test_invalid_rows_fail_training_by_default(spark, row, reason):
    with pytest.raises(PySparkException, match=reason):
        BernoulliNB(numFeatures=3).fit(table(spark, SCHEMA, [*TRAINING, row]))


def test_rejects_invalid_training_sets(spark):
    with pytest.raises(ValueError, match="empty"):
        BernoulliNB(handleInvalid="skip").fit(
            table(spark, SCHEMA, [(None, [1, 0]), (-1, [0, 1])])
        )
    with pytest.raises(ValueError, match="widths range from 1 to 2"):
        BernoulliNB().fit(table(spark, SCHEMA, [(0, [1]), (1, [0, 1])]))
    with pytest.raises(TypeError, match="features must be"):
        BernoulliNB().fit(table(spark, "label int, features string", [(0, "1")]))


def test_loaded_model_scores_unlabelled_data_with_custom_columns(spark, tmp_path):
    train_df = table(spark, "kind int, answers array<double>", TRAINING)
    BernoulliNB(labelCol="kind", featuresCol="answers", smoothing=0.5).fit(
        train_df
    ).save(str(tmp_path / "model"))
    model = (
        BernoulliNBModel.load(str(tmp_path / "model"))
        .setFeaturesCol("v")
        .setPredictionCol("guess")
    )
    assert (model.numClasses, model.bayes.width, model.bayes.smoothing) == (2, 3, 0.5)
    scored_df = model.transform(column(spark, [[0, 1, 1]], "array<double>"))
    assert_rows(
        scored_df.select("guess", "score"),
        [(1, math.log(2 / 7 * 2.5 / 3 * 1.5 / 3 * 2.5 / 3))],
    )


def test_estimator_supports_spark_ml_tuning(spark):
    estimator = BernoulliNB()
    grid = ParamGridBuilder().addGrid(estimator.smoothing, [1e6, 1.0]).build()
    evaluator = MulticlassClassificationEvaluator(metricName="accuracy")
    search = TrainValidationSplit(
        estimator=estimator, estimatorParamMaps=grid, evaluator=evaluator, seed=1
    )
    assert (
        search.fit(table(spark, SCHEMA, TRAINING * 20)).bestModel.bayes.smoothing == 1.0
    )


def test_medians_are_saved_with_the_model(spark, tmp_path):
    rows = [
        (0, 1.0, None),
        (0, 2.0, NAN),
        (1, 3.0, None),
        (1, 4.0, None),
        (0, INF, None),
    ]
    stages = [
        MedianBinarizer(inputCols=["size", "unknown"], outputCol="features"),
        BernoulliNB(),
    ]
    train_df = table(spark, "label int, size double, unknown double", rows)
    Pipeline(stages=stages).fit(train_df).save(str(tmp_path / "chain"))
    test_df = table(
        spark, "size double, unknown double", [(2.0, 1.0), (2.1, 1.0), (500.0, None)]
    )
    scored_df = PipelineModel.load(str(tmp_path / "chain")).transform(test_df)
    expected = [(2.0, [0, 0], 0), (2.1, [1, 0], 1), (500.0, [1, 0], 1)]
    assert_rows(scored_df.select("size", "features", "prediction"), expected)


def test_backtest_falls_back_to_join_when_models_exceed_inline_limit(
    spark, hostile_dir
):
    with configured(spark, {settings.MAX_INLINE_WEIGHTS.key: 0}):
        backtest_df = evaluation.nb_daily_backtest(spark, str(hostile_dir))
    assert_rows(backtest_df, run_sql(hostile_dir, evaluation_sql.NB_DAILY_BACKTEST))


def test_top_discriminative_features_compares_fractions_exactly(spark):
    n = 10**15
    counts = [
        (0, -1, 2 * n),
        (1, -1, 2 * n),
        (0, 0, n + 1),
        (1, 0, n),
        (0, 1, n),
        (1, 1, n - 1),
    ]
    top_features_df = top_discriminative_features(
        table(spark, "label double, feature int, n long", counts), places=1
    )
    assert_rows(top_features_df.select("label", "feature"), [(0, 1), (1, 0)])


def test_self_training_matches_reference(spark, hostile_dir):
    sheets = load_valid_sheets(hostile_dir / "trait_sheets.parquet")
    expected = {
        key: (key, None, None) for key, sheet in sheets.items() if sheet.label is None
    }
    for iteration in range(1, 11):
        model = ReferenceBayes(sheets.values())
        for key in [key for key, sheet in sheets.items() if sheet.label is None]:
            label, score = model.winner(sheets[key].features)
            if (
                math.exp(score)
                / sum(map(math.exp, model.scores(sheets[key].features).values()))
                >= 0.9
            ):
                sheets[key], expected[key] = sheets[key]._replace(label=label), (
                    key,
                    label,
                    iteration,
                )
    assert {1, 2, None} <= {iteration for _, _, iteration in expected.values()}
    assert_rows(
        classification.nb_self_training(spark, str(hostile_dir)), expected.values()
    )


def test_forward_selection_matches_reference(spark, hostile_dir):
    sheets = load_valid_sheets(hostile_dir / "trait_sheets.parquet")
    model = ReferenceBayes(sheet for key, sheet in sheets.items() if key % 5)
    holdout = [
        sheet for key, sheet in sheets.items() if key % 5 == 0 and has_class(sheet)
    ]
    selected, expected = [], []
    for step in range(1, 9):
        correct_counts = {
            feature: sum(
                model.winner(sheet.features, [*selected, feature])[0] == sheet.label
                for sheet in holdout
            )
            for feature in range(32)
            if feature not in selected
        }
        selected.append(max(correct_counts, key=correct_counts.get))
        expected.append(
            (step, selected[-1], len(holdout), correct_counts[selected[-1]])
        )
    assert (
        collect_sorted_rows(evaluation.nb_forward_selection(spark, str(hostile_dir)))
        == expected
    )


def test_setters_and_parameter_tables(spark):
    df = table(spark, "kind double, answers array<double>", TRAINING)
    model = (
        BernoulliNB()
        .setLabelCol("kind")
        .setFeaturesCol("answers")
        .setNumFeatures(3)
        .setSmoothing(1.0)
        .fit(df)
    )
    assert (model.numClasses, model.getNumFeatures()) == (2, 3)
    assert_rows(model.pi, [(0, math.log(3 / 7)), (1, math.log(2 / 7))])
    likelihoods = [[4 / 5, 2 / 5, 1 / 5], [1 / 4, 2 / 4, 3 / 4]]
    assert_rows(
        model.theta,
        [
            (k, j, math.log(p))
            for k, row in enumerate(likelihoods)
            for j, p in enumerate(row)
        ],
    )
    updated_model = (
        model.setPredictionCol("guess").setScoreCol("best").setRawPredictionCol("all")
    )
    assert updated_model.transform(df).columns == [
        "kind",
        "answers",
        "all",
        "guess",
        "best",
    ]


def test_model_remains_usable_after_scratch_scope_exits(spark, any_scale):
    df = table(spark, SCHEMA, TRAINING)
    with scratch_scope():
        model = BernoulliNB().fit(df)
    assert model.transform(df).filter("prediction = label").count() == len(TRAINING)
