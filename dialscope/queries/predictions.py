"""Queries that apply a model. Predictive queries hold out the last week as a test set and train on the rest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from dialscope.models.answer_chance import AnswerModel
from dialscope.models.dial_advice import recommend_dial_times
from dialscope.models.features import get_test_start_date, starts_before
from dialscope.models.outcome_codes import OutcomeModel, with_known_code
from dialscope.models.shift_templates import cluster_profiles
from dialscope.models.talk_time import TalkTimeModel
from dialscope.models.unusual_calls import score_calls
from dialscope.models.volume_forecast import forecast_volume
from dialscope.queries.inputs import read_enriched_calls, read_typed_calls
from dialscope.schema import DURATIONS, GROUP_COLUMN, OUTCOME_COLUMN
from dialscope.sources.datasets import read_dataset

_ATTEMPT_COLUMNS = ("callid", "seqnum", "callstartdt")


def answer_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each attempt's answer probability from pre-dial features, alongside the actual result."""
    calls = read_enriched_calls(spark, data_dir).select(
        *_ATTEMPT_COLUMNS, "dialednum", "atendida", GROUP_COLUMN
    )
    is_train = starts_before(get_test_start_date(calls))
    return (
        AnswerModel.fit(calls.filter(is_train))
        .predict(calls.filter(~is_train))
        .drop(GROUP_COLUMN)
    )


def talk_time_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each answered call's talk time from features known at answer time, alongside the actual value."""
    calls = read_enriched_calls(spark, data_dir)
    is_train = starts_before(get_test_start_date(calls))
    answered_calls = calls.select(
        *_ATTEMPT_COLUMNS, "talk_time_sec", GROUP_COLUMN, "answerdt", "detectiondt"
    ).dropna(subset="talk_time_sec")
    predictions = TalkTimeModel.fit(answered_calls.filter(is_train)).predict(
        answered_calls.filter(~is_train)
    )
    return predictions.select(*_ATTEMPT_COLUMNS, "talk_time_sec", "predicted_sec")


def fill_missing_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict outcome codes for calls without a known code, and for the last week's labelled calls as validation."""
    calls = read_typed_calls(spark, data_dir)
    is_train = starts_before(get_test_start_date(calls))
    calls_with_codes = with_known_code(
        calls, read_dataset(spark, data_dir, "disposition_codes")
    )
    predictions = OutcomeModel.fit(calls_with_codes.filter(is_train)).predict(
        calls_with_codes.filter(isnull("known_code") | ~is_train)
    )
    return predictions.select(*_ATTEMPT_COLUMNS, "known_code", "predicted_code")


def hourly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast one week of call volume per group and operating hour, alongside the actual counts."""
    calls = read_enriched_calls(spark, data_dir)
    return forecast_volume(calls, get_test_start_date(calls))


def group_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each (group, date) pair to one of three clusters based on its hourly traffic profile."""
    return cluster_profiles(read_enriched_calls(spark, data_dir))


def unusual_call_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each call's anomaly score from its durations, outcome and group, with the main contributing factor."""
    scored = score_calls(read_enriched_calls(spark, data_dir))
    return scored.select(
        *_ATTEMPT_COLUMNS,
        GROUP_COLUMN,
        OUTCOME_COLUMN,
        *DURATIONS,
        "unusual_score",
        "main_reason"
    )


def best_hour_to_dial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend, for each phone number, the hour and redial delay most likely to reach a person."""
    return recommend_dial_times(
        read_typed_calls(spark, data_dir),
        read_dataset(spark, data_dir, "disposition_codes"),
    )
