"""A generalised additive model with pairwise interactions, for binary classification.

A row's log-odds are the sum of an intercept, one table lookup per binned feature, and one per selected feature pair.
The tables are fitted by cyclic gradient boosting, which updates each in turn with a shallow tree over its bins.
See Lou, Caruana, Gehrke and Hooker, "Accurate intelligible models with pairwise interactions" (KDD 2013).
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

# Added to each leaf's Hessian sum to prevent large updates from leaves with few rows.
_L2_PENALTY = 1.0
_SEED = 0


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for fitting the lookup tables.

    The model is averaged over ``bags`` bootstrap samples, each boosted with the terms in a random order.
    Otherwise a single feature would absorb the whole effect when several separate the classes.
    """

    bins: int = 48
    cycles: int = 60
    learning_rate: float = 0.2
    pairs: int = 6
    bags: int = 8


@dataclass(frozen=True)
class Term:
    """A main effect or pairwise interaction, stored as a lookup table with one axis per feature."""

    features: tuple[int, ...]
    table: np.ndarray

    def cells(self, bins: Sequence[np.ndarray]) -> np.ndarray:
        """Return each row's index into the flattened table, given the bin indices of all features."""
        return np.ravel_multi_index(
            [bins[feature] for feature in self.features], self.table.shape
        )


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted additive model. ``edges`` holds each feature's ascending bin edges; bins are right-inclusive."""

    intercept: float
    edges: Sequence[np.ndarray]
    terms: Sequence[Term]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of a feature matrix."""
        return _logistic(self.log_odds(features))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        bins = _bin_features(features, self.edges)
        log_odds = np.full(len(features), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(bins)]
        return log_odds

    def to_json(self) -> str:
        terms = [[term.features, term.table.tolist()] for term in self.terms]
        edges = [bin_edges.tolist() for bin_edges in self.edges]
        return json.dumps({"intercept": self.intercept, "edges": edges, "terms": terms})

    @classmethod
    def from_json(cls, text: str) -> AdditiveModel:
        payload = json.loads(text)
        terms = [
            Term(tuple(features), np.array(table))
            for features, table in payload["terms"]
        ]
        return cls(
            payload["intercept"],
            [np.array(bin_edges) for bin_edges in payload["edges"]],
            terms,
        )


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit a main effect per feature, then the pairwise interactions that best explain the residuals.

    If either class is missing, return an intercept-only model: the log-odds of the class counts with add-one smoothing.
    """
    positives = int(labels.sum())
    intercept = float(np.log((positives + 1) / (len(labels) - positives + 1)))
    if positives in (0, len(labels)):
        return AdditiveModel(intercept, [np.empty(0)] * features.shape[1], [])
    quantiles = np.linspace(0, 1, config.bins + 1)[1:-1]
    edges = [_compute_bin_edges(values, quantiles) for values in features.T]
    bins = _bin_features(features, edges)
    non_constant = [
        feature for feature, bin_edges in enumerate(edges) if len(bin_edges)
    ]

    def init_term(*feature_indices: int) -> Term:
        return Term(
            feature_indices,
            np.zeros([len(edges[feature]) + 1 for feature in feature_indices]),
        )

    def fit_bagged(terms: list[Term], log_odds: np.ndarray) -> list[Term]:
        rng = np.random.default_rng(_SEED)
        for _ in range(config.bags):
            sample = rng.integers(len(labels), size=len(labels))
            shuffled_terms = [terms[index] for index in rng.permutation(len(terms))]
            _boost(
                shuffled_terms,
                [column[sample] for column in bins],
                labels[sample],
                log_odds[sample],
                config,
            )
        return [Term(term.features, term.table / config.bags) for term in terms]

    main_effects = fit_bagged(
        [init_term(feature) for feature in non_constant],
        np.full(len(labels), intercept),
    )
    log_odds = AdditiveModel(intercept, edges, main_effects).log_odds(features)
    pairs = [init_term(*pair) for pair in combinations(non_constant, 2)]
    pairs.sort(
        key=lambda term: -_quadrant_gains(
            _gradient_histogram(term, term.cells(bins), labels, log_odds)
        ).max()
    )
    return AdditiveModel(
        intercept, edges, main_effects + fit_bagged(pairs[: config.pairs], log_odds)
    )


def _boost(
    terms: Sequence[Term],
    bins: Sequence[np.ndarray],
    labels: np.ndarray,
    log_odds: np.ndarray,
    config: BoostingConfig,
) -> None:
    """Run cyclic gradient boosting from the initial ``log_odds``, updating the terms' tables in place."""
    term_cells = [(term, term.cells(bins)) for term in terms]
    for _ in range(config.cycles):
        for term, cells in term_cells:
            step = config.learning_rate * _fit_tree(
                _gradient_histogram(term, cells, labels, log_odds), depth=2
            )
            term.table[...] += step
            log_odds = log_odds + step.ravel()[cells]


def _gradient_histogram(
    term: Term, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    probs = _logistic(log_odds)
    sums = [
        np.bincount(cells, weights, term.table.size)
        for weights in (labels - probs, probs * (1 - probs))
    ]
    return np.stack(sums, axis=-1).reshape(*term.table.shape, 2)


def _compute_bin_edges(values: np.ndarray, quantiles: np.ndarray) -> np.ndarray:
    """Return bin edges midway between each quantile of the distinct values and the next larger value.

    Quantiles over all rows would leave a mostly-zero feature with almost no bins for its informative values.
    """
    distinct = np.unique(values)
    indices = np.unique(
        np.searchsorted(distinct, np.quantile(distinct, quantiles, method="lower"))
    )
    indices = indices[indices < len(distinct) - 1]
    return (distinct[indices] + distinct[indices + 1]) / 2


def _bin_features(
    features: np.ndarray, edges: Sequence[np.ndarray]
) -> list[np.ndarray]:
    return [
        np.searchsorted(bin_edges, values)
        for bin_edges, values in zip(edges, features.T, strict=True)
    ]


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _gain(sums: np.ndarray) -> np.ndarray:
    """Return a leaf's loss reduction. The last axis of ``sums`` holds its residual sum and Hessian sum."""
    return sums[..., 0] ** 2 / (sums[..., 1] + _L2_PENALTY)


def _quadrant_gains(histogram: np.ndarray) -> np.ndarray:
    """Return the total gain of the four leaves for every pair of split points, one on each axis."""
    cum_sums = histogram.cumsum(0).cumsum(1)
    corner = cum_sums[:-1, :-1]
    rows = cum_sums[:-1, -1:]
    columns = cum_sums[-1:, :-1]
    total = cum_sums[-1, -1]
    return (
        _gain(corner)
        + _gain(rows - corner)
        + _gain(columns - corner)
        + _gain(total - rows - columns + corner)
    )


def _fit_tree(histogram: np.ndarray, depth: int) -> np.ndarray:
    """Fit a shallow tree and return its Newton step per histogram cell. Splitting an axis uses one level of depth."""
    shape = histogram.shape[:-1]
    if depth < len(shape) or min(shape) < 2:
        residual, hessian = histogram.reshape(-1, 2).sum(0)
        return np.full(shape, residual / (hessian + _L2_PENALTY))
    if len(shape) == 1:
        cum_sums = histogram.cumsum(0)
        split_index = 1 + np.argmax(
            _gain(cum_sums[:-1]) + _gain(cum_sums[-1] - cum_sums[:-1])
        )
        return np.concatenate(
            [
                _fit_tree(child, depth - 1)
                for child in np.split(histogram, [split_index])
            ]
        )
    gains = _quadrant_gains(histogram)
    row, column = np.unravel_index(np.argmax(gains), gains.shape)
    halves = np.split(histogram, [row + 1])
    return np.block(
        [
            [
                _fit_tree(quadrant, depth - 2)
                for quadrant in np.split(half, [column + 1], 1)
            ]
            for half in halves
        ]
    )
