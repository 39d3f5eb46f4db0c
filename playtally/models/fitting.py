"""Training and evaluation helpers for the predictive models."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.operators.ranking import add_running_totals
from playtally.runtime import cached

# Features are clipped to this many standard deviations, so that an outlier, such as a shared guest ID
# with a third of all events, neither dominates the fit nor gets an extreme prediction.
MAX_DEVIATIONS = 5.0
# Strength of the prior, as a number of pseudo-observations.
PRIOR_EXAMPLES = 5


class ModelOutput(NamedTuple):
    """A model's ``result``, and a small ``report`` of evaluation metrics."""

    result: DataFrame
    report: DataFrame


def fit_logistic(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a ridge logistic regression and return the probability of ``label`` as a column expression.

    If the label or all features are constant, return the base rate, or 0 if there are no examples.
    """
    examples = examples.withColumn("label", label.cast("double"))
    moments = F.array(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    )
    num_examples, base_rate, feature_stats = examples.agg(
        F.count("*"), F.avg("label"), moments
    ).first()
    scaled_features = [
        F.greatest(
            F.lit(-MAX_DEVIATIONS),
            F.least(F.lit(MAX_DEVIATIONS), (feature - mean) / stddev),
        )
        for feature, (mean, stddev) in zip(features, feature_stats)
        if stddev and stddev > 1e-9
    ]
    if not scaled_features or base_rate in (0, 1):
        return F.lit(base_rate or 0.0)

    with cached(
        examples.select(
            array_to_vector(F.array(*scaled_features)).alias("features"), "label"
        )
    ) as train_df:
        model = GeneralizedLinearRegression(
            family="binomial", regParam=PRIOR_EXAMPLES / num_examples, tol=1e-4
        ).fit(train_df)
    logit = sum(
        (
            float(weight) * value
            for weight, value in zip(model.coefficients, scaled_features)
        ),
        F.lit(model.intercept),
    )
    return 1 / (1 + F.exp(-logit))


def evaluate_ranking(
    predictions: DataFrame, label: Column, score_col: str
) -> DataFrame:
    """Return one row of metrics: ``users``, ``positive_share``, ``mean_score`` and the exact ROC ``auc``.

    ``auc`` is null unless both classes are present.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    user_count = F.sum(positives + negatives)
    counts_by_score = predictions.groupBy(score_col).agg(
        F.count_if(label).alias("positives"), F.count_if(~label).alias("negatives")
    )
    u_statistic = F.sum(positives * (F.col("running_negatives") - negatives / 2))
    return add_running_totals(counts_by_score, [], score_col, ["negatives"]).agg(
        F.coalesce(user_count, F.lit(0)).alias("users"),
        (F.sum(positives) / user_count).alias("positive_share"),
        (F.sum((positives + negatives) * F.col(score_col)) / user_count).alias(
            "mean_score"
        ),
        F.try_divide(
            u_statistic, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("auc"),
    )
