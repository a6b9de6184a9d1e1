"""Pure-Python reference implementation of Bernoulli naive Bayes, used to verify classifier results."""

import math
from collections import namedtuple

import pyarrow.parquet as pq

Example = namedtuple("Example", "label features")


def load_valid_sheets(path) -> dict[int, Example]:
    return {
        row["sheet_id"]: Example(row["label"], row["features"])
        for row in pq.read_table(path).to_pylist()
        if len(row["features"] or []) == 32
        and all(value in (0, 1) for value in row["features"])
    }


def has_class(example: Example) -> bool:
    return example.label in range(100)


class ReferenceBayes:
    def __init__(self, examples, smoothing=1.0):
        training = list(filter(has_class, examples))
        labels = sorted({example.label for example in training})
        self.priors, self.chances = {}, {}
        for label in labels:
            rows = [example.features for example in training if example.label == label]
            self.priors[label] = len(rows) / (len(training) + labels[-1] + 1)
            self.chances[label] = [
                (sum(values) + smoothing) / (len(rows) + 2 * smoothing)
                for values in zip(*rows)
            ]

    def scores(self, features, feature_indices=None) -> dict[float, float]:
        indices = range(len(features)) if feature_indices is None else feature_indices
        return {
            label: math.log(self.priors[label])
            + sum(math.log(p[j] if features[j] else 1 - p[j]) for j in indices)
            for label, p in self.chances.items()
        }

    def winner(self, features, feature_indices=None) -> tuple[float, float]:
        return max(
            self.scores(features, feature_indices).items(),
            key=lambda item: round(item[1], 9),
        )
