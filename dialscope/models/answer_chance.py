"""Predict the probability that a call attempt is answered, using features available before dialling."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, exp, expr, greatest, least, lit, zeroifnull

from dialscope.operators.skew import SkewAwareLookup
from dialscope.schema import GROUP_COLUMN
from dialscope.scratch import checkpoint

# Call context features, encoded as small category indices. Groups are hashed to keep the model size fixed; later
# attempts share a bucket because they are rare; and phone number length distinguishes mobile from landline.
_CONTEXT_FEATURES = {
    "group_bucket": f"pmod(hash({GROUP_COLUMN}), 2048)",
    "start_hour": "coalesce(hour(callstartdt), 24)",
    "attempt": "greatest(least(coalesce(seqnum, 0), 8), 0)",
    "number_length": "least(coalesce(length(dialednum), 0), 20)",
}

# Prior variances of the per-category and per-number effects, on the log-odds scale.
_CATEGORY_VARIANCE = 0.3
_NUMBER_VARIANCE = 0.3

# Clip log-odds to keep probabilities strictly between 0 and 1.
_MAX_LOG_ODDS = 12.0


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (
        1 + exp(-greatest(least(log_odds, lit(_MAX_LOG_ODDS)), lit(-_MAX_LOG_ODDS)))
    )


def _fit_context_model(calls: DataFrame) -> Column:
    """Fit a logistic regression on the context features and return the answer log-odds as a column expression."""
    feature_cols = [expr(sql).alias(name) for name, sql in _CONTEXT_FEATURES.items()]
    training_df = calls.groupBy(*feature_cols, "atendida").agg(
        count("*").alias("weight")
    )
    # A pseudocount of 0.5 per class keeps the fit finite when all calls, or none, were answered.
    prior_df = calls.sparkSession.range(2, numPartitions=1).selectExpr(
        "id AS atendida", "0.5D AS weight"
    )
    training_df = checkpoint(
        training_df.unionByName(prior_df, allowMissingColumns=True).fillna(0)
    )
    (total_weight,) = training_df.agg(F.sum("weight")).first()

    encoded_cols = [f"{name}_code" for name in _CONTEXT_FEATURES]
    l2_penalty = 1 / (_CATEGORY_VARIANCE * total_weight)
    stages = [
        OneHotEncoder(
            inputCols=list(_CONTEXT_FEATURES),
            outputCols=encoded_cols,
            dropLast=False,
            handleInvalid="keep",
        ),
        VectorAssembler(inputCols=encoded_cols, outputCol="features"),
        LogisticRegression(
            labelCol="atendida",
            weightCol="weight",
            regParam=l2_penalty,
            standardization=False,
            tol=1e-4,
        ),
    ]
    encoder, _, regression = Pipeline(stages=stages).fit(training_df).stages

    # The encoder reserves one extra slot per input column for unseen categories.
    effects = np.split(
        regression.coefficients.toArray(), np.cumsum(np.add(encoder.categorySizes, 1))
    )
    terms = [
        f"coalesce(get(array({', '.join(f'{effect}D' for effect in category_effects)}), CAST({sql} AS INT)), 0)"
        for sql, category_effects in zip(_CONTEXT_FEATURES.values(), effects)
    ]
    return expr(" + ".join(terms)) + regression.intercept


@dataclass(frozen=True)
class AnswerModel:
    """A logistic regression on group, hour, attempt and phone number type, plus an offset for each known number."""

    log_odds: Column
    number_offsets: SkewAwareLookup

    @classmethod
    def fit(cls, calls: DataFrame) -> Self:
        """Fit the model on preprocessed calls."""
        log_odds = _fit_context_model(calls)
        # Take one Newton step from zero. The prior shrinks the offset for numbers with few observations.
        offset = expr(
            f"sum(atendida - expected) / (sum(expected * (1 - expected)) + {1 / _NUMBER_VARIANCE})"
        )
        offsets = (
            calls.withColumn("expected", _sigmoid(log_odds))
            .groupBy("dialednum")
            .agg(offset.alias("offset"))
        )
        return cls(log_odds, SkewAwareLookup(checkpoint(offsets), "dialednum"))

    def predict(self, calls: DataFrame) -> DataFrame:
        """Add `answer_chance`, using only each call's start time, attempt number, dialled number and group."""
        probability = _sigmoid(self.log_odds + zeroifnull("offset"))
        return self.number_offsets.attach(calls).select(
            *calls.columns, probability.alias("answer_chance")
        )
