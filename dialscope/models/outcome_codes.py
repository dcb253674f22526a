"""Predict outcome codes from call timings for records with a missing or unknown code."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, isnotnull, lit

from dialscope.models.features import timing_band
from dialscope.operators.skew import SkewAwareLookup
from dialscope.scratch import checkpoint

# Timing features and their resolution in bands per doubling. Zero reduces a timing to a presence
# indicator: for `setup_sec`, whether the phone rang at all.
_BANDS_PER_DOUBLING = {
    "call_duration_sec": 4,
    "connected_sec": 4,
    "detection_sec": 4,
    "recognition_sec": 1,
    "setup_sec": 0,
}
_BAND_COLUMNS = [f"{name}_band" for name in _BANDS_PER_DOUBLING]


def with_known_code(calls: DataFrame, codes: DataFrame) -> DataFrame:
    """Add `known_code`: the call's code if it exists in the dialer's lookup table, otherwise null."""
    return SkewAwareLookup(
        codes.selectExpr("disp_c", "disp_c AS known_code"), "disp_c"
    ).attach(calls)


def _with_bands(calls: DataFrame) -> DataFrame:
    return calls.withColumns(
        {
            f"{name}_band": timing_band(name, per_doubling)
            for name, per_doubling in _BANDS_PER_DOUBLING.items()
        }
    )


@dataclass(frozen=True)
class OutcomeModel:
    """Decision tree classifier over bucketed timings. `stages` is None if the training set was empty."""

    stages: PipelineModel | None

    @classmethod
    def fit(cls, calls: DataFrame, max_depth: int = 8) -> Self:
        """Train on calls with a non-null `known_code`."""
        labelled = _with_bands(calls.filter(isnotnull("known_code")))
        weighted_samples = checkpoint(
            labelled.groupBy(*_BAND_COLUMNS, "known_code").agg(
                count("*").alias("weight")
            )
        )
        if weighted_samples.isEmpty():
            return cls(None)
        indexer = StringIndexer(
            inputCol="known_code", outputCol="label", stringOrderType="alphabetAsc"
        ).fit(weighted_samples)
        stages = [
            VectorAssembler(inputCols=_BAND_COLUMNS, outputCol="features"),
            DecisionTreeClassifier(
                weightCol="weight",
                maxDepth=max_depth,
                maxBins=128,
                minWeightFractionPerNode=0.001,
                seed=1,
            ),
            IndexToString(
                inputCol="prediction", outputCol="predicted_code", labels=indexer.labels
            ),
        ]
        return cls(Pipeline(stages=stages).fit(indexer.transform(weighted_samples)))

    def predict(self, calls: DataFrame) -> DataFrame:
        """Add `predicted_code`, one of the codes seen in training. The call's own code and label are not used."""
        if self.stages is None:
            return calls.withColumn("predicted_code", lit(None).cast("string"))
        return self.stages.transform(_with_bands(calls)).select(
            *calls.columns, "predicted_code"
        )
