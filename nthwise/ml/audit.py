"""Detect mislabelled training rows using leave-one-out scoring.

Leaving a row out changes only the counts of its own class, in a way determined by its features. One additional set
of weights therefore represents all the leave-one-out models, and no retraining is needed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nthwise.ml.bayes import BayesCounts
from nthwise.ml.examples import filter_labelled
from nthwise.ml.scoring import TIE_TOLERANCE, best_class, with_scores
from nthwise.plans.search import evaluate_once


class _LeaveOneOutModel(BayesCounts):
    """Model that scores a row's own class as if that row had been held out. Single-row classes are excluded.

    Priors keep the full model's denominator. This shifts all classes equally, so both models' scores are comparable.
    """

    def terms(self) -> DataFrame:
        return super().terms().filter(F.col("class_rows") > 1)

    def _logarithms(self) -> dict[str, Column]:
        other_rows = F.col("class_rows") - 1
        set_rows = F.col("set_rows")
        log_p, log_not_p = (
            F.ln(
                (F.greatest(count, F.lit(0)) + self.smoothing)
                / (other_rows + 2 * self.smoothing)
            )
            for count in (set_rows - 1, other_rows - set_rows)
        )
        log_prior = F.col("log_prior") + F.log1p(-1 / F.col("class_rows"))
        return {
            "log_likelihood": log_p,
            "log_absent": log_not_p,
            "weight": log_p - log_not_p,
            "log_prior": log_prior,
        }


def find_suspect_labels(
    examples: DataFrame, model: BayesCounts, odds: float = 100.0
) -> DataFrame:
    """Return labelled examples for which leave-one-out scoring rates another class more than ``odds`` times as likely.

    ``model`` must have been trained on exactly these examples. Adds the best other class as ``suggested_label`` and
    the score difference as ``margin``. An example that is the only one in its class is never flagged.
    """
    if not odds >= 1:
        raise ValueError(f"odds must be at least 1, got {odds!r}")
    loo_model = _LeaveOneOutModel(
        model.counts, model.width, model.smoothing, model.keys
    )
    scored = with_scores(
        with_scores(filter_labelled(examples), model, name="_trained"),
        loo_model,
        name="_left_out",
    )

    label = F.col("label")
    labelled_class = F.get(F.filter("_left_out", lambda x: x["label"] == label), 0)
    with_alternative = evaluate_once(
        scored,
        "_rival",
        best_class(F.filter("_trained", lambda x: x["label"] != label)),
    )
    with_margin = with_alternative.select(
        *examples.columns,
        F.col("_rival.label").alias("suggested_label"),
        (F.col("_rival.score") - labelled_class["score"]).alias("margin"),
    )
    return with_margin.filter(F.col("margin") > math.log(odds) + TIE_TOLERANCE)
