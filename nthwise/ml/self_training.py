"""Self-training: pseudo-label unlabelled examples with the classifier's high-confidence predictions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nthwise.arguments import require_positive
from nthwise.ml.bayes import BayesCounts
from nthwise.ml.examples import filter_labelled, unlabelled
from nthwise.ml.scoring import probability, with_prediction
from nthwise.plans.workspace import materialize


def self_train(
    examples: DataFrame,
    id_column: str,
    width: int,
    *,
    confidence: float = 0.9,
    max_passes: int = 10,
) -> DataFrame:
    """Iteratively assign pseudo-labels to unlabelled examples.

    In each iteration, predictions with a probability of at least ``confidence`` become permanent labels and
    are used for further training. The loop stops when no labels are assigned or after ``max_passes``. Each
    iteration reads only the remaining unlabelled examples, since the model's counts are updated incrementally.

    Returns each unlabelled example's ID, its assigned ``label`` and the 1-based iteration ``round_adopted``.
    The last two are null if no label was assigned.
    """
    require_positive("max_passes", max_passes)
    model = BayesCounts.fit(examples, width)
    unlabelled_df = unlabelled(examples)
    labelled_batches = []
    pseudo_label = F.when(
        probability(F.col("score"), F.col("scores")) >= confidence, F.col("prediction")
    )
    for iteration in range(1, max_passes + 1):
        predictions = materialize(
            with_prediction(unlabelled_df, model).select(
                id_column, "active", pseudo_label.alias("label")
            )
        )
        labelled_df = filter_labelled(predictions)
        unlabelled_df = unlabelled(predictions)
        labelled_batches.append(
            labelled_df.withColumn("round_adopted", F.lit(iteration))
        )
        if iteration == max_passes or labelled_df.isEmpty():
            break
        model = model.plus(labelled_df)
    result_df = reduce(DataFrame.unionByName, labelled_batches).unionByName(
        unlabelled_df, allowMissingColumns=True
    )
    return result_df.select(id_column, "label", "round_adopted")
