"""Predict agent talk time for a call that has just been answered."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expm1,
    isnotnull,
    lit,
    log1p,
    posexplode,
    xxhash64,
    zeroifnull,
)

from dialscope.models.features import timing_band
from dialscope.operators.skew import SkewAwareLookup
from dialscope.schema import GROUP_COLUMN
from dialscope.scratch import checkpoint

# Prior strength: the call count at which a segment's mean and its parent's mean have equal weight.
_PRIOR_CALLS = 5


def _segments() -> list[Column]:
    """Return segment keys from coarsest to finest. Voice recognition time separates humans from machines."""
    recognition_band = timing_band("recognition_sec", per_doubling=4)
    return [xxhash64(recognition_band), xxhash64(recognition_band, GROUP_COLUMN)]


@dataclass(frozen=True)
class TalkTimeModel:
    """Hierarchical model of mean ln(1 + talk time), with each segment shrunk towards its parent.

    The log transform prevents outliers, such as calls stuck for hours, from dominating the mean.
    """

    overall_mean: float
    segment_totals: SkewAwareLookup

    @classmethod
    def fit(cls, calls: DataFrame) -> Self:
        """Train on cleaned calls with a valid talk time."""
        totals = checkpoint(
            calls.filter(isnotnull("talk_time_sec"))
            .select(
                "talk_time_sec",
                posexplode(array(*_segments())).alias("depth", "segment"),
            )
            .groupBy("depth", "segment")
            .agg(
                F.sum(log1p("talk_time_sec")).alias("log_total"),
                count("*").alias("seen"),
            )
        )
        (overall_mean,) = (
            totals.filter("depth = 0")
            .agg(zeroifnull(F.sum("log_total") / F.sum("seen")))
            .first()
        )
        return cls(overall_mean, SkewAwareLookup(totals.drop("depth"), "segment"))

    def predict(self, calls: DataFrame) -> DataFrame:
        """Add `predicted_sec`. Only a call's group, answer time and detection time are used."""
        estimates = calls.withColumn("log_mean", lit(self.overall_mean))
        smoothed_mean = (zeroifnull("log_total") + col("log_mean") * _PRIOR_CALLS) / (
            zeroifnull("seen") + _PRIOR_CALLS
        )
        for segment in _segments():
            joined = self.segment_totals.attach(
                estimates.withColumn("segment", segment)
            )
            estimates = joined.select(*calls.columns, smoothed_mean.alias("log_mean"))
        return estimates.select(
            *calls.columns, expm1("log_mean").alias("predicted_sec")
        )
