import numpy as np
import pytest

from nthwise.llm.additive_model import AdditiveModel, BoostingConfig, fit_additive_model
from nthwise.llm.quality_classifier import (
    sample_excerpt,
    fit_quality_model,
    score_quality,
)
from tests.helpers import assert_rows, table
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, generate_prose

LABELS_SCHEMA = "doc_id bigint, quality int"


def text_of(number: int) -> str:
    """Generate a synthetic text, which is low quality when `number` is a multiple of three."""
    text = generate_prose(number, 30 + number % 50)
    return text if number % 3 else text.upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def model(spark):
    labels = table(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(200)]
    )
    return fit_quality_model(documents(spark, map(text_of, range(200))), labels)


def test_pairwise_interactions_learn_xor_but_main_effects_do_not():
    features = np.random.default_rng(1).normal(size=(4000, 5))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(float)
    models = [
        fit_additive_model(features[:3000], labels[:3000], BoostingConfig(pairs=pairs))
        for pairs in (0, 1)
    ]
    main_effects_accuracy, pairwise_accuracy = (
        np.mean((model.probabilities(features[3000:]) > 0.5) == labels[3000:])
        for model in models
    )
    assert (
        main_effects_accuracy < 0.6
        and pairwise_accuracy > 0.95
        and models[1].terms[-1].features == (1, 3)
    )


def test_binning_separates_nonzero_values_of_sparse_feature():
    sparse_feature = np.concatenate([np.zeros(9800), np.linspace(1, 2, 200)])
    model = fit_additive_model(
        sparse_feature[:, None], (sparse_feature < 1.5).astype(float)
    )
    assert (model.probabilities(np.array([[0], [1.2], [1.8]])) > 0.5).tolist() == [
        True,
        True,
        False,
    ]


def test_score_is_sigmoid_of_summed_terms_after_json_round_trip():
    features = np.random.default_rng(2).normal(size=(500, 3))
    model = fit_additive_model(features, (np.abs(features[:, 0]) > 1).astype(float))
    for row, score in zip(
        features[:20], AdditiveModel.from_json(model.to_json()).probabilities(features)
    ):
        bins = [
            sum(value > edge for edge in edges)
            for value, edges in zip(row, model.edges)
        ]
        logit = model.intercept + sum(
            term.table[tuple(bins[feature] for feature in term.features)]
            for term in model.terms
        )
        assert score == pytest.approx(1 / (1 + np.exp(-logit)))


def test_classifies_unseen_documents(spark, model):
    scores = collect_by_id(
        score_quality(
            documents(spark, [(n, text_of(n)) for n in range(200, 300)]), model
        ),
        "score",
    )
    assert {doc_id: score >= 0.7 for doc_id, score in scores.items()} == {
        n: n % 3 > 0 for n in range(200, 300)
    }


def test_excerpt_is_contiguous_and_preserves_whole_words_and_line_breaks():
    text = generate_prose(1, 200).replace(". ", ".\n").encode()
    excerpt = sample_excerpt(text, 30)
    assert (
        excerpt in text
        and b"\n" in excerpt
        and len(excerpt.split()) == 30
        and set(excerpt.split()) <= set(text.split())
    )
    assert [
        sample_excerpt(short_text) for short_text in (b"", b" \n", b" two  words ")
    ] == [b"", b"", b"two  words"]


def test_edge_case_scores_depend_only_on_text(spark, model):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(1, 200_000)]),
        (None, text_of(1)),
        (50, text_of(1)),
        (50, text_of(1)),
    ]
    scored_rows = score_quality(documents(spark, rows), model).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[0] == scores[1] and scores[None] == scores[50]


def test_training_sample_is_capped_and_independent_of_partitioning(spark):
    texts, labels = list(map(text_of, range(60))), table(
        spark, LABELS_SCHEMA, [(doc_id, 1) for doc_id in range(60)] * 2
    )
    capped_model = fit_quality_model(
        documents(spark, texts), labels, max_training_rows=9
    )
    assert capped_model.intercept == pytest.approx(np.log(10))
    labels = table(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(60)]
    )
    model_a, model_b = (
        fit_quality_model(
            documents(spark, texts, n_partitions), labels, max_training_rows=30
        )
        for n_partitions in (1, 5)
    )
    assert model_a.to_json() == model_b.to_json()


def test_scores_default_to_half_without_valid_labels(spark):
    docs = documents(spark, ["a", "b", "c"])
    labels = table(
        spark, LABELS_SCHEMA, [(0, None), (1, 0), (1, 1), (2, 7), (None, 1), (99, 1)]
    )
    assert_rows(
        score_quality(docs, fit_quality_model(docs, labels)),
        [(0, 0.5), (1, 0.5), (2, 0.5)],
    )
    empty_df = documents(spark, [])
    assert (
        score_quality(empty_df, fit_quality_model(empty_df, labels.limit(0))).collect()
        == []
    )
