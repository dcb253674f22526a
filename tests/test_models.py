"""Test that models beat their baselines on the holdout week, avoid target leakage and handle edge cases."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, to_date

from dialscope.models.answer_chance import AnswerModel
from dialscope.models.dial_advice import recommend_dial_times
from dialscope.models.outcome_codes import OutcomeModel, with_known_code
from dialscope.models.shift_templates import cluster_profiles
from dialscope.models.talk_time import TalkTimeModel
from dialscope.models.unusual_calls import score_calls
from dialscope.models.volume_forecast import forecast_volume
from dialscope.queries import predictions
from dialscope.queries.inputs import read_enriched_calls
from dialscope.schema import GROUP_COLUMN, OUTCOME_COLUMN
from dialscope.sources.datasets import SCHEMAS, read_dataset
from tests.builders import (
    make_timestamp,
    make_call,
    make_edge_case_calls,
    table,
    make_enriched_df,
    collect_tuples,
    make_typed_df,
)
from tests.comparison import assert_same_rows

parametrize_training_sets = pytest.mark.parametrize(
    "training",
    [make_edge_case_calls(seed=8, count=300), [make_call(ring=1, disp_c="11")], []],
    ids=["odd", "one call", "none"],
)
UNSEEN_CALLS = [
    {},
    make_call(
        ring=3,
        seqnum=-(2**63),
        dialednum="9" * 99,
        resourcegroupdesc="new",
        detectiondt=make_timestamp(),
    ),
]


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def calls(spark, data_dir) -> pd.DataFrame:
    return (
        read_enriched_calls(spark, data_dir).toArrow().to_pandas().dropna(subset="data")
    )


@pytest.fixture(scope="module")
def earlier(calls) -> pd.DataFrame:
    return calls[calls.data < calls.data.max() - timedelta(days=6)]


@pytest.fixture
def codes(spark):
    return table(
        spark,
        SCHEMAS["disposition_codes"],
        [("11", "SALE", "HUMAN"), ("31", "BUSY", "NO_ANSWER")],
    )


def test_answer_model_beats_base_rate(spark, data_dir, calls, earlier):
    holdout_pdf = predictions.answer_propensity(spark, data_dir).toPandas()
    answered = holdout_pdf.atendida == 1

    def log_loss(probability):
        return -np.log(np.where(answered, probability, 1 - probability)).mean()

    auc = (
        holdout_pdf.answer_chance.rank()[answered].mean() - (answered.sum() + 1) / 2
    ) / (~answered).sum()
    assert len(holdout_pdf) == len(calls) - len(earlier)
    assert auc >= 0.65
    assert log_loss(holdout_pdf.answer_chance) <= 0.95 * log_loss(
        earlier.atendida.mean()
    )


@parametrize_training_sets
def test_answer_model_requires_only_pre_dial_features(spark, training):
    features_df = make_enriched_df(spark, UNSEEN_CALLS).select(
        "callstartdt", "seqnum", "dialednum", GROUP_COLUMN
    )
    predicted = (
        AnswerModel.fit(make_enriched_df(spark, training))
        .predict(features_df)
        .collect()
    )
    assert [0 < row.answer_chance < 1 for row in predicted] == [True, True]


def test_talk_time_model_beats_mean_baseline(spark, data_dir, earlier):
    holdout_pdf = predictions.talk_time_estimate(spark, data_dir).toPandas()

    def rmsle(log_estimate):
        return math.sqrt(
            ((np.log1p(holdout_pdf.talk_time_sec) - log_estimate) ** 2).mean()
        )

    assert rmsle(np.log1p(holdout_pdf.predicted_sec)) <= 0.7 * rmsle(
        np.log1p(earlier.talk_time_sec).mean()
    )


@parametrize_training_sets
def test_talk_time_model_requires_only_features_known_at_answer_time(spark, training):
    features_df = make_enriched_df(spark, UNSEEN_CALLS).select(
        "answerdt", "detectiondt", GROUP_COLUMN
    )
    predicted = (
        TalkTimeModel.fit(make_enriched_df(spark, training))
        .predict(features_df)
        .collect()
    )
    assert [0 <= row.predicted_sec < math.inf for row in predicted] == [True, True]


def test_outcome_model_meets_minimum_accuracy(spark, data_dir):
    predicted_pdf = predictions.fill_missing_outcomes(spark, data_dir).toPandas()
    labeled_pdf = predicted_pdf.dropna(subset="known_code")
    assert 0 < len(labeled_pdf) < len(predicted_pdf)
    assert (labeled_pdf.known_code == labeled_pdf.predicted_code).mean() >= 0.65


@parametrize_training_sets
def test_outcome_model_predicts_training_labels_without_target_columns(
    spark, codes, training
):
    model = OutcomeModel.fit(with_known_code(make_typed_df(spark, training), codes))
    predicted = model.predict(
        make_typed_df(spark, UNSEEN_CALLS).drop("disp_c", OUTCOME_COLUMN)
    ).collect()
    training_codes = {record.get("disp_c") for record in training} & {"11", "31"}
    assert [row.predicted_code in (training_codes or {None}) for row in predicted] == [
        True,
        True,
    ]


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir, calls, earlier):
    holdout_pdf = predictions.hourly_volume_forecast(spark, data_dir).toPandas()
    counts = calls.groupby([GROUP_COLUMN, "data", "hora"]).size().to_dict()
    keys = list(zip(holdout_pdf[GROUP_COLUMN], holdout_pdf.data, holdout_pdf.hora))
    baseline = [
        counts.get((group, day - timedelta(days=7), hour), 0)
        for group, day, hour in keys
    ]
    assert len(holdout_pdf) == earlier[GROUP_COLUMN].nunique() * 7 * 16
    assert list(holdout_pdf.actual_calls) == [counts.get(key, 0) for key in keys]
    assert (
        (holdout_pdf.actual_calls - holdout_pdf.forecast_calls) ** 2
    ).sum() <= 0.7 * ((holdout_pdf.actual_calls - baseline) ** 2).sum()


def test_forecast_ignores_holdout_data_and_predicts_zero_on_inactive_days(spark):
    history = [
        make_call(make_timestamp(days=day, hours=9)) for day in range(14) if day % 7 < 5
    ] * 10 + [make_call(None)]
    without_holdout, with_holdout = (
        collect_tuples(
            forecast_volume(
                make_enriched_df(spark, history + holdout_calls),
                make_timestamp(days=14).date(),
            ).drop("actual_calls")
        )
        for holdout_calls in (
            [],
            [
                make_call(make_timestamp(days=15, hours=9), resourcegroupdesc=group)
                for group in "AB"
            ]
            * 99,
        )
    )
    assert_same_rows(without_holdout, with_holdout)
    expected = [
        ("A", make_timestamp(days=day).date(), 9, 10.0) for day in range(14, 19)
    ]
    assert_same_rows([row for row in without_holdout if row[-1] != 0], expected)


def test_forecast_weights_all_weeks_by_recency(spark):
    def forecast_next_monday(volumes):
        history = [
            make_call(make_timestamp(days=7 * week, hours=9))
            for week, volume in enumerate(volumes)
            for _ in range(volume)
        ]
        forecast_df = forecast_volume(
            make_enriched_df(spark, history),
            make_timestamp(days=7 * len(volumes)).date(),
            days=1,
            hours=[9],
        )
        return forecast_df.first().forecast_calls

    assert forecast_next_monday([10] * 20 + [12] * 3) == pytest.approx(10)
    assert forecast_next_monday([10] * 3 + [12] * 3) == pytest.approx(12)


def test_profiles_are_assigned_to_nearest_centroid(spark, data_dir, calls):
    clustered_pdf = (
        predictions.group_profile_clusters(spark, data_dir)
        .toPandas()
        .set_index([GROUP_COLUMN, "data"])
    )
    profiles = pd.crosstab(
        [calls[GROUP_COLUMN], calls.data], calls.hora, normalize="index"
    ).loc[clustered_pdf.index]
    centroids = profiles.groupby(clustered_pdf.cluster_id).mean()
    distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2]
    assert clustered_pdf.distance.to_numpy() == pytest.approx(distances.min(axis=1))
    assert (
        clustered_pdf.distance.sum()
        <= 0.9 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize("shapes", [0, 1, 2, 3])
def test_cluster_count_matches_distinct_profile_count_up_to_k(spark, shapes):
    hours = [9] * 200 + list(range(10, 9 + shapes)) if shapes else []
    clustered_df = cluster_profiles(
        make_enriched_df(
            spark,
            [
                make_call(make_timestamp(days=day, hours=hour))
                for day, hour in enumerate(hours)
            ],
        )
    )
    assert set(collect_tuples(clustered_df, "cluster_id", "distance")) == {
        (cluster, 0.0) for cluster in range(shapes)
    }


def test_rare_combination_of_common_values_gets_highest_anomaly_score(spark):
    sales = [make_call(ring=5, talk=200, disposition_desc="SALE")] * 64
    machine_calls = [make_call(ring=5, talk=2, disposition_desc="MACHINE")] * 64
    short_sale = make_call(ring=5, talk=2, disposition_desc="SALE", callid=2)
    scored_df = score_calls(
        make_enriched_df(spark, [*sales, *machine_calls, short_sale])
    )
    assert_same_rows(
        collect_tuples(scored_df, "callid", "unusual_score", "main_reason"),
        [(1, 0.0, None)] * 64
        + [(1, math.log2(65 / 64), "outcome")] * 64
        + [(2, 12.0, "talk_time_sec")],
    )


def test_scores_all_edge_case_calls(spark):
    calls = make_edge_case_calls(seed=9, count=300)
    assert score_calls(make_enriched_df(spark, calls)).where(
        "unusual_score >= 0"
    ).count() == len(calls)


def test_recommendations_use_number_history_and_fall_back_to_global_prior(spark, codes):
    trials = [
        (f"crowd{n}", hour, n % contact_interval == 0)
        for n in range(200)
        for hour, contact_interval in [(10, 2), (19, 5)]
    ]
    trials += [("night owl", hour, hour == 19) for _ in range(30) for hour in (10, 19)]
    calls = [make_call(None, dialednum="new", callid=None)]
    for callid, (number, hour, reached) in enumerate(trials):
        wait_minutes = 70 if reached else 6
        common_fields = {"callid": callid, "dialednum": number}
        calls.append(
            make_call(
                None,
                callenddt=make_timestamp(hours=hour, minutes=-wait_minutes),
                **common_fields,
            )
        )
        calls.append(
            make_call(
                make_timestamp(hours=hour),
                seqnum=2,
                disp_c="11" if reached else "31",
                **common_fields,
            )
        )
    recommendations = {
        row.dialednum: row
        for row in recommend_dial_times(make_typed_df(spark, calls), codes).collect()
    }
    assert [
        recommendations[number].best_hour for number in ("night owl", "crowd5", "new")
    ] == [19, 10, 10]
    assert {row.wait_minutes for row in recommendations.values()} == {60}
    assert all(
        0 < row.hour_chance < 1 and 0 < row.wait_chance <= 1
        for row in recommendations.values()
    )


def test_recommended_hour_improves_contact_rate_on_randomized_holdout(spark, data_root):
    dials_df, codes_df = (
        read_dataset(spark, str(data_root / "sf0.1"), name)
        for name in ("dial_history", "disposition_codes")
    )
    is_training = to_date("callstartdt") < make_timestamp(days=21).date()
    recommendations_df = recommend_dial_times(
        make_typed_df(spark, []).unionByName(
            dials_df.where(is_training), allowMissingColumns=True
        ),
        codes_df,
    )
    holdout_df = (
        dials_df.where(~is_training)
        .join(recommendations_df, "dialednum")
        .join(codes_df, "disp_c")
    )
    contact_rate = avg((col("outcome_class") == "HUMAN").cast("int"))
    rates = dict(
        holdout_df.groupBy(F.hour("callstartdt") == col("best_hour"))
        .agg(contact_rate)
        .collect()
    )
    assert rates[True] > 1.1 * rates[False], rates
