"""Bernoulli naive Bayes on binary features: input validation, training, scoring and evaluation."""

from nthwise.ml.classifier import BernoulliNB, BernoulliNBModel
from nthwise.ml.features import (
    MedianBinarizer,
    MedianBinarizerModel,
    TermHasher,
    TextTokenizer,
)

__all__ = [
    "BernoulliNB",
    "BernoulliNBModel",
    "MedianBinarizer",
    "MedianBinarizerModel",
    "TermHasher",
    "TextTokenizer",
]
