"""Per-call anomaly scoring to detect faults that rule-based checks miss."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import log2, struct, when, xxhash64

from dialscope.models.features import timing_band
from dialscope.operators.skew import SkewAwareLookup
from dialscope.schema import DURATIONS, GROUP_COLUMN, OUTCOME_COLUMN
from dialscope.scratch import checkpoint

# Maps each feature to the parent feature it is conditioned on.
_PARENT_FEATURES = {
    "group": None,
    "outcome": "group",
    **dict.fromkeys(DURATIONS, "outcome"),
}


def _with_features(calls: DataFrame) -> DataFrame:
    """Add `traits`, a struct of numeric features, and `mix`, a hash key for that feature combination."""
    bands = [timing_band(name, per_doubling=1).alias(name) for name in DURATIONS]
    features = struct(
        xxhash64(GROUP_COLUMN).alias("group"),
        xxhash64(OUTCOME_COLUMN).alias("outcome"),
        *bands,
    )
    return calls.withColumn("traits", features).withColumn("mix", xxhash64("traits"))


def _score_feature_combinations(combinations: DataFrame) -> DataFrame:
    """Sum each combination's feature scores, defined as log2(mode count / value count) given the parent feature."""
    stack_args = ", ".join(
        f"'{name}', {f'traits.{parent}' if parent else '0L'}, traits.{name}"
        for name, parent in _PARENT_FEATURES.items()
    )
    unpivoted = combinations.selectExpr(
        "mix",
        "count",
        f"stack({len(_PARENT_FEATURES)}, {stack_args}) AS (trait, context, value)",
    )
    mode_count = F.max(F.sum("count")).over(Window.partitionBy("trait", "context"))
    feature_scores = unpivoted.groupBy("trait", "context", "value").agg(
        log2(mode_count / F.sum("count")).alias("bits")
    )
    return (
        unpivoted.join(feature_scores, ["trait", "context", "value"])
        .groupBy("mix")
        .agg(
            F.sum("bits").alias("unusual_score"),
            when(F.max("bits") > 0, F.max(struct("bits", "trait"))["trait"]).alias(
                "main_reason"
            ),
        )
    )


def score_calls(calls: DataFrame) -> DataFrame:
    """Add `unusual_score` and its top contributing feature, `main_reason`, to cleaned calls.

    The score sums the relative surprisal, in bits, of the group, the outcome given the group, and each
    duration given the outcome. A call with the most frequent value for every feature scores 0 and has a
    null reason. A two-second sale scores high even though neither sales nor short calls are rare.
    """
    featurized = _with_features(calls)
    scores = _score_feature_combinations(
        checkpoint(featurized.groupBy("mix", "traits").count())
    )
    return (
        SkewAwareLookup(checkpoint(scores), "mix")
        .attach(featurized)
        .drop("mix", "traits")
    )
